"""Mixing the sources of a corpus to target weights.

Every source has a weight; together the sources supply a fixed multiple of the
corpus, measured in words. A source's target is its share by weight but at most
``max_copies`` times its size; what it cannot supply is shared among the others.

A target of 1.3 times a source's size takes one certain copy of each document and
draws the other 0.3 by Pareto order sampling: documents are ranked by random odds
over inclusion odds and taken from the top until the words are reached, so the size
of the sample is fixed although documents differ in their chances. A source is
ranked by a histogram of its ranking values; only the bin in which the sample ends
is sorted. Each document then decides for itself against its source's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

WEIGHTS = (3.0, 1.0, 2.0)   # of the sources in order of their names, over and over
SHARE = 1.5                 # size of the mix over that of the corpus
MAX_COPIES = 2.0
BINS = 4096                 # of a source's ranking values

_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Filling by weight stops at a level: sources whose cap lies below it are full, the
    others get the level times their weight. With the sources ordered by cap over
    weight, the level is found from running sums. These windows hold one row a source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("order") % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    full_before = Window.orderBy("fills_at", "order").rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(full_before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0)))
    return (per_source.withColumn("order", order).withColumn("weight", weight)
            .withColumn("cap", max_copies * F.col("source_size"))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            # The first source that is not full tells the level; without one, all are full.
            .withColumn("level", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "order", "level")))
                        .over(every)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def by_length(size: Column) -> Column:
    """Preference for documents in which more can be learned from context: the logarithm of their words."""
    return F.log2(size + 2)


def _odds(preference: Column, seed: int) -> Column:
    """Random odds of a document over its preference."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return uniform / (1 - uniform) / preference


def _ranking(odds: Column) -> Column:
    """Random odds over the inclusion odds of the source, as a value from 0 to 1 that keeps their order."""
    part = F.col("_part")
    return odds * (1 - part) / (odds * (1 - part) + part)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_copies: float = MAX_COPIES, preference: Column | None = None, seed: int = 1) -> DataFrame:
    """``docs`` with ``size``, ``source_size`` and ``target`` in words and the ``copies`` the mix takes.

    ``preference``, a positive factor on a document's inclusion odds, favours some
    documents of a source over others. Words taken end within one document of the
    target. Reruns agree: the random numbers are hashes of doc_id and text. Rows
    equal in both are drawn together, so repeated rows can miss the target by their
    common size. A null source is a source of its own, the last in order; documents
    without words are taken as often as others but count nothing. Columns of ``docs``
    named like the added ones are replaced.
    """
    spark = docs.sparkSession
    odds = _odds(F.lit(1.0) if preference is None else preference, seed)
    path = new_workspace(spark, "source-mix")
    docs.select("source", count_words("text").alias("size"), odds.alias("odds")).write.parquet(f"{path}/drawn")
    drawn = spark.read.parquet(f"{path}/drawn")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    (source_targets(drawn, weights, share, max_copies)
     .select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
             F.floor(rate).alias("_whole"), (rate - F.floor(rate)).alias("_part")).write.parquet(f"{path}/rates"))
    _cuts(drawn, spark.read.parquet(f"{path}/rates")).write.parquet(f"{path}/cuts")

    cuts = spark.read.parquet(f"{path}/cuts")
    extra = F.when((F.col("_part") > 0) & (_ranking(odds) <= F.col("_cut")), 1).otherwise(0)
    added = {"size": count_words("text"), "source_size": F.col("_source_size"), "target": F.col("_target"),
             "copies": (F.col("_whole") + extra).cast("int")}
    return (docs.join(cuts, docs["source"].eqNullSafe(cuts["_source"]))
            .select(*(docs[c] for c in docs.columns if c not in added), *(x.alias(c) for c, x in added.items())))


def _cuts(drawn: DataFrame, rates: DataFrame) -> DataFrame:
    """``rates`` with ``_cut``: the last ranking value of each source that its sample takes."""
    ranked = (drawn.where("size > 0").join(rates.where("_part > 0"), drawn["source"].eqNullSafe(rates["_source"]))
              .select("_source", "size", (F.col("_target") - F.col("_whole") * F.col("_source_size")).alias("wanted"),
                      _ranking(F.col("odds")).alias("ranking")).withColumn("bin", F.floor(F.col("ranking") * BINS)))
    bins = ranked.groupBy("_source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    earlier = Window.partitionBy("_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last = (bins.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .where("before < wanted AND wanted <= before + words")
            .select(F.col("_source").alias("s"), F.col("bin").alias("last_bin"), "before"))
    so_far = Window.partitionBy("_source").orderBy("ranking")       # rows of one ranking value come together
    cut = (ranked.join(last, F.col("_source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("last_bin")))
           .withColumn("reached", F.col("before") + F.sum("size").over(so_far))
           # A document is taken if at least half of it lies within the wanted words.
           .groupBy("s").agg(F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("wanted"), F.col("ranking")))
                             .alias("inside"), F.first("last_bin").alias("last_bin"))
           .select("s", F.coalesce("inside", F.col("last_bin") / BINS).alias("_cut")))
    return rates.join(cut, F.col("_source").eqNullSafe(F.col("s")), "left").drop("s")
