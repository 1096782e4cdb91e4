"""Named report queries over the stored sales table.

Each ``*_SQL`` constant states, in DuckDB SQL over the same tables, what the
query beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskline.operators import reports as R
from caskline.plans.tables import read


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "sales_history")


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_sales(_sales(spark, tables_dir))


DAILY_SALES_SQL = """
SELECT sale_date,
       CAST(sum(sale_dollars) AS DECIMAL(22,2)) AS total_sale_dollars,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold,
       CAST(sum(volume_sold_liters) AS DECIMAL(20,2)) AS total_volume_liters,
       count(*) AS transaction_count
FROM sales_history GROUP BY sale_date ORDER BY sale_date DESC NULLS LAST
"""


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_categories(_sales(spark, tables_dir))


TOP_CATEGORIES_SQL = """
SELECT category_name,
       CAST(sum(sale_dollars) AS DECIMAL(22,2)) AS total_sale_dollars,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold
FROM sales_history GROUP BY category_name
ORDER BY total_sale_dollars DESC NULLS LAST, category_name ASC NULLS FIRST
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.row_count(_sales(spark, tables_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM sales_history"


def latest_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_daily_sales(_sales(spark, tables_dir))


LATEST_DAILY_SALES_SQL = DAILY_SALES_SQL.strip() + "\nLIMIT 30"


def monthly_county_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_county_sales(_sales(spark, tables_dir))


MONTHLY_COUNTY_SALES_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS sale_month,
       regexp_replace(county_number, '^0+(.)', '\\1') AS county_number,
       CAST(sum(sale_dollars) AS DECIMAL(22,2)) AS dollars,
       CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       CAST(sum(volume_sold_liters) AS DECIMAL(20,2)) AS liters,
       count(*) AS lines
FROM sales_history GROUP BY 1, 2
"""


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.store_daily_sales(_sales(spark, tables_dir))


STORE_DAILY_SALES_SQL = """
SELECT store_number, sale_date,
       CAST(sum(sale_dollars) AS DECIMAL(22,2)) AS dollars,
       CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       count(*) AS lines
FROM sales_history GROUP BY 1, 2
"""


def category_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_monthly_trend(_sales(spark, tables_dir))


CATEGORY_MONTHLY_TREND_SQL = """
WITH per AS (
  SELECT strftime(sale_date, '%Y-%m') AS sale_month, category,
         CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars
  FROM sales_history WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT sale_month, category, dollars,
       CASE WHEN sum(dollars) OVER (PARTITION BY sale_month) <> 0
            THEN CAST(dollars AS DOUBLE) / CAST(sum(dollars) OVER (PARTITION BY sale_month) AS DOUBLE) END AS share
FROM per
"""


def vendor_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.vendor_category_share(_sales(spark, tables_dir))


VENDOR_CATEGORY_SHARE_SQL = """
WITH per AS (
  SELECT category, vendor_number, CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars
  FROM sales_history GROUP BY 1, 2)
SELECT category, vendor_number, dollars,
       CASE WHEN sum(dollars) OVER (PARTITION BY category) <> 0
            THEN CAST(dollars AS DOUBLE) / CAST(sum(dollars) OVER (PARTITION BY category) AS DOUBLE) END AS share,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY dollars DESC) AS INTEGER) AS rank
FROM per
"""


def top_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_items_per_category(_sales(spark, tables_dir))


TOP_ITEMS_PER_CATEGORY_SQL = """
WITH per AS (
  SELECT category, item_number, CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars,
         CAST(sum(bottles_sold) AS BIGINT) AS bottles
  FROM sales_history GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY dollars DESC, item_number ASC NULLS LAST) AS INTEGER) AS rank
  FROM per)
SELECT category, rank, item_number, dollars, bottles FROM ranked WHERE rank <= 10
"""
