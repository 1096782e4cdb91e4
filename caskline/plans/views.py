"""SQL views over a stored sales table, for users who query with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskline.operators import reports as R


def register_views(spark: SparkSession, sales: DataFrame, prefix: str = "") -> list[str]:
    """Register the sales table and its two report views as temporary views.

    ``<prefix>sales``, ``<prefix>v_daily_sales`` and ``<prefix>v_top_categories``;
    the report views are plain views, recomputed from the table when queried.
    """
    views = {
        f"{prefix}sales": sales,
        f"{prefix}v_daily_sales": R.daily_sales(sales),
        f"{prefix}v_top_categories": R.top_categories(sales),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
