"""Approximate aggregates, exact quantiles and stratified sampling.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so their cost does not depend on how rows are spread over
groups. The exact quantiles and the sample avoid putting one group's rows in
one task: quantiles work on (group, value, count) rows, and the sample ranks
only the rows of one narrow hash bucket per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.parsing import month_of


def approx_distinct_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy(month_of("sale_date").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("store_number", rsd).cast("double").alias("stores_est"),
                 F.approx_count_distinct("item_number", rsd).cast("double").alias("items_est")))


def approx_sale_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("sale_dollars").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = (sales.where(F.col("sale_dollars").isNotNull()).groupBy("category")
           .agg(F.count(F.lit(1)).alias("lines"), q.alias("q")))
    return per.select("category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_items(raw: DataFrame, share: float = 0.005) -> DataFrame:
    """Items with at least ``share`` of all lines that name an item.

    Counts are exact: a grouped count combines map-side into one row per item
    per task, which is as cheap as a frequency sketch and has no error.
    """
    rows = raw.where(F.col("itemno").isNotNull())
    n = rows.count()
    counts = rows.groupBy("itemno").agg(F.count(F.lit(1)).alias("est_rows"))
    return (counts.where(F.col("est_rows") >= F.lit(share * n))
            .select("itemno", "est_rows", (F.col("est_rows") / F.lit(float(max(n, 1)))).alias("est_share")))


def exact_median_p90(sales: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of line dollars per category.

    Values are counted per (category, value) first; a running count over the
    distinct values of each category then locates the middle ranks.
    """
    vals = (sales.where(F.col("sale_dollars").isNotNull())
            .groupBy("category", "sale_dollars").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("category").orderBy("sale_dollars")
    cum = vals.withColumn("hi", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("n", F.sum("cnt").over(Window.partitionBy("category"))) \
        .withColumn("lo", F.col("hi") - F.col("cnt") + 1)
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    p90_rank = F.ceil(F.col("n") * 9 / 10)

    def covers(rank):
        return (F.col("lo") <= rank) & (F.col("hi") >= rank)

    return cum.groupBy("category").agg(
        F.first("n").alias("lines"),
        ((F.max(F.when(covers(lo_rank), F.col("sale_dollars"))).cast("double")
          + F.max(F.when(covers(hi_rank), F.col("sale_dollars"))).cast("double")) / 2).alias("median_dollars"),
        F.max(F.when(covers(p90_rank), F.col("sale_dollars"))).cast("decimal(12,2)").alias("p90_dollars"))


def stratified_sample(sales: DataFrame, stratum: str, key: str, fraction: float, seed: int,
                      buckets: int = 4096) -> DataFrame:
    """Exactly ceil(n * fraction) rows per stratum, uniformly without replacement, reproducibly.

    Each row gets a pseudo-random number u in [0, 1) from a hash of its key
    and the seed, and a stratum keeps its rows with the smallest u. To avoid
    sorting a whole stratum in one task, u is cut into ``buckets`` ranges:
    bucket counts per stratum (a small aggregate) show in which bucket the last
    chosen row lies. The buckets before it are taken whole; only its own rows
    are ranked. That is one small row per stratum, which is broadcast, so the
    rows that aren't chosen never leave their tasks.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))
    rows = sales.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    counts = rows.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_b")
    cum = (counts.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(stratum)))
           .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("long")))
    last = F.min(F.struct("_b", (F.col("_k") - F.col("_hi") + F.col("_c")).alias("_left")))
    plan = (cum.where(F.col("_hi") >= F.col("_k")).groupBy(F.col(stratum).alias("_stratum")).agg(last.alias("_last"))
            .select("_stratum", F.col("_last._b").alias("_cut"), F.col("_last._left").alias("_left")))
    joined = rows.join(F.broadcast(plan), F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_b") <= F.col("_cut")))
    rank = Window.partitionBy(stratum).orderBy("_u", key)
    cut = (joined.where(F.col("_b") == F.col("_cut")).withColumn("_r", F.row_number().over(rank))
           .where(F.col("_r") <= F.col("_left")).drop("_r"))
    return joined.where(F.col("_b") < F.col("_cut")).unionByName(cut).drop("_u", "_b", "_stratum", "_cut", "_left")


def sample_fraction_ok(fraction: float) -> None:
    if not (0 < fraction <= 1) or math.isnan(fraction):
        raise ValueError("fraction must be in (0, 1]")
