"""Warehouse merge statement and SQL views."""

import datetime as dt
import os
import tempfile

from caskline.plans.tables import read
from caskline.plans.views import register_views
from caskline.sources.warehouse import merge_statement
from caskline.sources.workspace import new_workspace
from caskline.operators.checks import is_flagged
from caskline.operators.collapse import collapse_duplicate_keys
from caskline.operators.upsert import upsert_rows


def test_merge_statement_updates_six_columns():
    sql = merge_statement("sales", "sales_stage")
    assert sql.startswith("MERGE INTO sales t USING sales_stage s ON t.invoice_item_number = s.invoice_item_number")
    sets = sql.split("UPDATE SET ")[1].split(" WHEN NOT MATCHED")[0]
    assert [p.split(" = ")[0] for p in sets.split(", ")] == [
        "sale_date", "store_name", "bottles_sold", "sale_dollars", "volume_sold_liters", "volume_sold_gallons",
        "_loaded_at"]
    assert sql.count("s.") == 7 + 1 + 25


def test_views(spark, tables):
    names = register_views(spark, read(spark, tables, "sales_history"), prefix="t_")
    assert names == ["t_sales", "t_v_daily_sales", "t_v_top_categories"]
    n = spark.sql("SELECT sum(transaction_count) FROM t_v_daily_sales").collect()[0][0]
    assert n == spark.sql("SELECT count(*) FROM t_sales").collect()[0][0]
