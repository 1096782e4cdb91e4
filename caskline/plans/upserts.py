"""Named queries about a windowed upsert, computed without writing anything.

The batch is the raw feed's window, collapsed per key and typed; the target is
the stored sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions.parsing import month_of
from caskline.operators import upsert as U
from caskline.operators.collapse import collapse_duplicate_keys
from caskline.operators.normalize import date_window_filter
from caskline.plans import params, sales_sql
from caskline.plans.tables import read


def _batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(window rows as delivered, collapsed typed batch)."""
    raw = date_window_filter(read(spark, tables_dir, "sale_records"), params.WINDOW_SINCE, params.WINDOW_UNTIL)
    return raw, collapse_duplicate_keys(raw, params.RUN_TS)


def _target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "sales_history")


def upsert_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batch = _batch(spark, tables_dir)
    return U.upsert_rows(_target(spark, tables_dir), batch)


def affected_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batch = _batch(spark, tables_dir)
    target = _target(spark, tables_dir)
    keys = target.select(S.SALES.key.target, month_of("sale_date").alias(S.SALES.partition_column))
    return U.affected_months(keys, batch)


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, batch = _batch(spark, tables_dir)
    target = _target(spark, tables_dir)
    keys = target.select(S.SALES.key.target, month_of("sale_date").alias(S.SALES.partition_column))
    return U.merge_metrics(keys, batch, raw.count())


def moved_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batch = _batch(spark, tables_dir)
    return U.moved_keys(_target(spark, tables_dir), batch)


def changed_rows_since_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose latest feed version changes one of the six updated columns.

    Both sides are whole tables, so this is a shuffle join on the key.
    """
    feed = collapse_duplicate_keys(read(spark, tables_dir, "sale_records"), params.RUN_TS).alias("n")
    stored = _target(spark, tables_dir).alias("o")
    key = S.SALES.key.target
    joined = stored.join(feed, F.col(f"o.{key}") == F.col(f"n.{key}"))
    names = [c.target for c in S.SALES.updated]
    changed = F.concat_ws(",", *[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in names])
    return (joined.select(F.col(f"o.{key}").alias(key), changed.alias("changed_columns"),
                          F.col("o.sale_dollars").alias("old_sale_dollars"),
                          F.col("n.sale_dollars").alias("new_sale_dollars"),
                          F.col("o.bottles_sold").alias("old_bottles_sold"),
                          F.col("n.bottles_sold").alias("new_bottles_sold"))
            .where(F.col("changed_columns") != F.lit("")))


_BATCH_SQL = sales_sql.collapsed(sales_sql.window_rows(params.WINDOW_SINCE, params.WINDOW_UNTIL), params.RUN_TS)

UPSERT_SALES_SQL = sales_sql.upserted(_BATCH_SQL, params.RUN_TS)

AFFECTED_MONTHS_SQL = f"""
WITH b AS ({_BATCH_SQL}),
bm AS (SELECT DISTINCT strftime(sale_date, '%Y-%m') AS sale_month FROM b),
tm AS (SELECT DISTINCT strftime(t.sale_date, '%Y-%m') AS sale_month
       FROM sales_history t JOIN b ON t.invoice_item_number = b.invoice_item_number)
SELECT coalesce(bm.sale_month, tm.sale_month) AS sale_month,
       bm.sale_month IS NOT NULL OR (bm.sale_month IS NULL AND tm.sale_month IS NULL AND false)
         OR EXISTS (SELECT 1 FROM b WHERE b.sale_date IS NULL) AND coalesce(bm.sale_month, tm.sale_month) IS NULL
         AS in_batch,
       tm.sale_month IS NOT NULL
         OR EXISTS (SELECT 1 FROM sales_history t JOIN b USING (invoice_item_number) WHERE t.sale_date IS NULL)
            AND coalesce(bm.sale_month, tm.sale_month) IS NULL AS in_target
FROM bm FULL OUTER JOIN tm ON bm.sale_month IS NOT DISTINCT FROM tm.sale_month
"""

MERGE_METRICS_SQL = f"""
WITH b AS ({_BATCH_SQL})
SELECT count(*) FILTER (WHERE t.invoice_item_number IS NULL) AS inserted,
       count(*) FILTER (WHERE t.invoice_item_number IS NOT NULL) AS updated,
       (SELECT count(*) FROM {sales_sql.window_rows(params.WINDOW_SINCE, params.WINDOW_UNTIL)}) AS source_rows
FROM b LEFT JOIN sales_history t USING (invoice_item_number)
"""

MOVED_KEY_REPORT_SQL = f"""
WITH b AS ({_BATCH_SQL})
SELECT b.invoice_item_number, strftime(t.sale_date, '%Y-%m') AS old_month, strftime(b.sale_date, '%Y-%m') AS new_month
FROM b JOIN sales_history t USING (invoice_item_number)
WHERE strftime(t.sale_date, '%Y-%m') IS DISTINCT FROM strftime(b.sale_date, '%Y-%m')
"""

_FEED_SQL = sales_sql.collapsed("sale_records", params.RUN_TS)

CHANGED_ROWS_SINCE_LOAD_SQL = f"""
WITH n AS ({_FEED_SQL}),
j AS (SELECT o.invoice_item_number,
        concat_ws(',',
          CASE WHEN o.sale_date IS DISTINCT FROM n.sale_date THEN 'sale_date' END,
          CASE WHEN o.store_name IS DISTINCT FROM n.store_name THEN 'store_name' END,
          CASE WHEN o.bottles_sold IS DISTINCT FROM n.bottles_sold THEN 'bottles_sold' END,
          CASE WHEN o.sale_dollars IS DISTINCT FROM n.sale_dollars THEN 'sale_dollars' END,
          CASE WHEN o.volume_sold_liters IS DISTINCT FROM n.volume_sold_liters THEN 'volume_sold_liters' END,
          CASE WHEN o.volume_sold_gallons IS DISTINCT FROM n.volume_sold_gallons THEN 'volume_sold_gallons' END)
          AS changed_columns,
        o.sale_dollars AS old_sale_dollars, n.sale_dollars AS new_sale_dollars,
        o.bottles_sold AS old_bottles_sold, n.bottles_sold AS new_bottles_sold
      FROM sales_history o JOIN n USING (invoice_item_number))
SELECT * FROM j WHERE changed_columns <> ''
"""
