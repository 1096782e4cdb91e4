"""Sales reports over the stored table.

Every report is a grouped aggregate that Spark plans as partial aggregation,
one exchange on the group key and a final aggregate, reading only the columns
it names from Parquet. Sorting happens after aggregation, on the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.parsing import month_of, strip_leading_zeros


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per sale date (null dates one group): dollars, bottles, liters, invoice lines; newest first."""
    return (sales.groupBy("sale_date")
            .agg(F.sum("sale_dollars").alias("total_sale_dollars"),
                 F.sum("bottles_sold").alias("total_bottles_sold"),
                 F.sum("volume_sold_liters").alias("total_volume_liters"),
                 F.count(F.lit(1)).alias("transaction_count"))
            .orderBy(F.desc_nulls_last("sale_date")))


def top_categories(sales: DataFrame) -> DataFrame:
    """Per category name (exact text, null one group): dollars and bottles, highest dollars first."""
    return (sales.groupBy("category_name")
            .agg(F.sum("sale_dollars").alias("total_sale_dollars"),
                 F.sum("bottles_sold").alias("total_bottles_sold"))
            .orderBy(F.desc_nulls_last("total_sale_dollars"), F.asc_nulls_first("category_name")))


def row_count(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("row_count"))


def latest_daily_sales(sales: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` rows of the daily report; planned as a top-k, not a full sort."""
    return daily_sales(sales).limit(n)


def monthly_county_sales(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(month_of("sale_date").alias("sale_month"),
                          strip_leading_zeros("county_number").alias("county_number"))
            .agg(F.sum("sale_dollars").alias("dollars"), F.sum("bottles_sold").alias("bottles"),
                 F.sum("volume_sold_liters").alias("liters"), F.count(F.lit(1)).alias("lines")))


def store_daily_sales(sales: DataFrame) -> DataFrame:
    """Per store and date. A store holding a tenth of all rows is spread by the
    date in the group key, and partial aggregation shrinks it map-side."""
    return (sales.groupBy("store_number", "sale_date")
            .agg(F.sum("sale_dollars").alias("dollars"), F.sum("bottles_sold").alias("bottles"),
                 F.count(F.lit(1)).alias("lines")))


def _dollars0():
    return F.coalesce(F.sum("sale_dollars"), F.lit(0).cast("decimal(22,2)")).alias("dollars")


def category_monthly_trend(sales: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    per = (sales.where(F.col("sale_date").isNotNull())
           .groupBy(month_of("sale_date").alias("sale_month"), "category").agg(_dollars0()))
    total = F.sum("dollars").over(Window.partitionBy("sale_month"))
    return per.withColumn("share", F.when(total != 0, F.col("dollars").cast("double") / total.cast("double")))


def vendor_category_share(sales: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    per = sales.groupBy("category", "vendor_number").agg(_dollars0())
    w = Window.partitionBy("category")
    total = F.sum("dollars").over(w)
    return (per.withColumn("share", F.when(total != 0, F.col("dollars").cast("double") / total.cast("double")))
            .withColumn("rank", F.dense_rank().over(w.orderBy(F.desc("dollars"))).cast("int")))


def top_items_per_category(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items by dollars per category. The window sorts per-item totals,
    not sale lines, so its input is one row per (category, item)."""
    from pyspark.sql import Window
    per = (sales.groupBy("category", "item_number")
           .agg(_dollars0(), F.sum("bottles_sold").alias("bottles")))
    w = Window.partitionBy("category").orderBy(F.desc("dollars"), F.asc_nulls_last("item_number"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("category", "rank", "item_number", "dollars", "bottles"))
