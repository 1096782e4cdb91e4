"""The reporting model: sale lines with the version of each dimension that was valid on their date.

A busy store has many lines and a busy item many price versions, so lines are never joined
to versions by range. The version of every (store, date) that has sales is found first, by
carrying the last one forward over the dates; lines then pick theirs up by an equality join
on number and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTS = ("invoice_item_number", "sale_date", "store_number", "store_version", "item_number", "price_version",
         "bottles_sold", "sale_dollars", "volume_sold_liters")


def version_by_date(sales: DataFrame, versions: DataFrame, entity: str, name: str) -> DataFrame:
    """(entity, sale_date, ``name``): the version that the latest ``valid_from`` up to each date of sales began."""
    dates = sales.where(F.col(entity).isNotNull() & F.col("sale_date").isNotNull()).select(entity, "sale_date").distinct()
    begun = versions.select(entity, F.col("valid_from").alias("sale_date"), F.col("version").alias("_begun"))
    so_far = Window.partitionBy(entity).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return (dates.join(begun, [entity, "sale_date"], "left")
            .select(entity, "sale_date", F.last("_begun", ignorenulls=True).over(so_far).alias(name)))


def sales_facts(sales: DataFrame, stores: DataFrame, prices: DataFrame) -> DataFrame:
    """One row for each row of ``sales``, with its ``store_version`` and ``price_version``.

    ``stores`` and ``prices`` are versioned histories by store_number and item_number. A
    version applies until the next begins. It is null where the line has no date or number,
    or no version had begun.
    """
    facts = sales.select(*(c for c in FACTS if not c.endswith("_version")))
    for versions, entity, name in ((stores, "store_number", "store_version"), (prices, "item_number", "price_version")):
        facts = facts.join(version_by_date(sales, versions, entity, name), [entity, "sale_date"], "left")
    return facts.select(*FACTS)
