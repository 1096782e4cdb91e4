"""Items that are bought together: pairs that a given share of all baskets holds.

A pair is no more frequent than either of its items, so items below the threshold go before
any pairs are made. A basket of b items is then in at most 1 / share of them on average, and
the items left are at most b / share in number however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

PER_MILLE = 1           # of all baskets that must hold a pair
BASKET_SLICE = 64       # items of a basket whose pairs one row makes


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (store_number, sale_date, item_number) of bottles sold; a basket is a store's day."""
    return (sales.where(F.col("store_number").isNotNull() & F.col("sale_date").isNotNull() & F.col("item_number").isNotNull()
                        & (F.col("bottles_sold") > 0))
            .select("store_number", "sale_date", "item_number").distinct())


def bought_together(sales: DataFrame, per_mille: int = PER_MILLE) -> DataFrame:
    """Every pair of items in at least ``per_mille`` thousandths of the baskets, with support, confidence and lift."""
    spark, path = sales.sparkSession, new_workspace(sales.sparkSession, "baskets")
    basket = ["store_number", "sale_date"]
    basket_items(sales).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    total = items.select(*basket).distinct().count()
    (items.groupBy("item_number").agg(F.count(F.lit(1)).alias("n")).where(1000 * F.col("n") >= per_mille * total)
     .write.parquet(f"{path}/frequent"))
    frequent = spark.read.parquet(f"{path}/frequent")
    held = (items.join(frequent.select("item_number"), "item_number").groupBy(*basket)
            .agg(F.sort_array(F.collect_list("item_number")).alias("items")).where(F.size("items") > 1))
    # Each item is paired with those after it. The items of a large basket are dealt to several
    # rows, which go to tasks of their own.
    sliced = held.select(*basket, "items", F.explode(F.sequence(F.lit(0), F.size("items") - 1, F.lit(BASKET_SLICE))).alias("start"))
    pairs = (sliced.repartition(*basket, "start")
             .select("items", "start", F.posexplode(F.slice("items", F.col("start") + 1, F.lit(BASKET_SLICE))).alias("at", "item_a"))
             .select("item_a", F.explode(F.slice("items", F.col("start") + F.col("at") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(1000 * F.col("baskets") >= per_mille * total))
    for side in ("a", "b"):
        pairs = pairs.join(frequent.select(F.col("item_number").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    both = F.col("baskets")
    return pairs.select("item_a", "item_b", "baskets", (both / F.lit(total)).alias("support"),
                        (both / F.col("n_a")).alias("confidence_ab"), (both / F.col("n_b")).alias("confidence_ba"),
                        ((both / F.lit(total)) / ((F.col("n_a") / F.lit(total)) * (F.col("n_b") / F.lit(total)))).alias("lift"))
