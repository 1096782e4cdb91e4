"""Exact search for the largest inner products, by a three-phase uniform threshold.

The components of all vectors are dealt into lists, and each list scores its own
components alone: a score is the sum of what the lists give. No list knows it whole.

1. Every list names its best candidates for a query. Their whole scores are resolved,
   and the k-th best of them is a safe cutoff: no worse row can be among the k best.
2. The cutoff goes to all lists. A row whose part stays below the cutoff divided by the
   number of lists in every list stays below the cutoff as a whole, so each list only
   collects the rows that reach this share.
3. The whole scores of the collected rows are resolved, and the best are ranked.

Rows lie in shards of bounded size. A shard's rows go to its task once, and the queries
stream past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.llm.whole_vectors import scaled, sound
from caskline.sources.workspace import new_workspace

LISTS = 2               # more lists collect more rows
SHARD_ROWS = 8192
QUERY_ROWS = 256        # scored at a time
PLACE = ("dimensions", "shard", "list")


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], int, pa.RecordBatch]]:
    """(rows of a shard, shard, queries that visit it); a shard's rows come before its queries."""
    place, parts, held = None, [], {}
    for batch in batches:
        keys = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in (*PLACE, "is_query")], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in zip(edges[:-1], edges[1:]):
            if start == end:
                continue
            run, here = batch.slice(start, end - start), tuple(keys[start, :3])
            if here != place:
                place, parts, held = here, [], {}
            if not keys[start, 3]:
                parts.append(run)
                continue
            if parts:
                rows = pa.Table.from_batches(parts)
                held = {"row": rows["row"].to_numpy(), "id": rows["id"].to_numpy(),
                        "numbers": np.concatenate([_matrix(part) for part in parts])}
                order = np.argsort(held["row"])
                held, parts = {name: x[order] for name, x in held.items()}, []
            if held:
                for at in range(0, len(run), QUERY_ROWS):
                    yield held, int(here[1]), run.slice(at, QUERY_ROWS)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["numbers"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)     # exact up to 2 ** 53


def _lists(k: int | None):
    """Per query and list: its ``k`` best rows, or without ``k`` all that reach the list's share of the cutoff."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, shard, queries in _visits(batches):
            parts = _matrix(queries) @ held["numbers"].T
            parts[queries["id"].to_numpy()[:, None] == held["id"]] = -np.inf        # a query is no answer to itself
            if k is None:
                cutoff = queries["cutoff"].to_numpy(zero_copy_only=False).astype(np.float64)     # none: every row counts
                chosen = (parts * LISTS >= np.where(np.isnan(cutoff), -np.finfo(float).max, cutoff)[:, None])
            else:
                chosen = np.zeros(parts.shape, bool)
                np.put_along_axis(chosen, np.argpartition(-parts, min(k, parts.shape[1]) - 1, axis=1)[:, :k], True, axis=1)
                chosen &= np.isfinite(parts)
            who, what = np.nonzero(chosen)
            starts = np.searchsorted(who, np.arange(len(queries) + 1)).astype(np.int32)
            yield pa.record_batch({"query_id": queries["id"], "dimensions": queries["dimensions"],
                                   "shard": pa.array(np.full(len(queries), shard, np.int32)),
                                   "wanted": pa.ListArray.from_arrays(starts, pa.array(held["row"][what]))})
    return score


def _resolved(k: int):
    """Per query and shard: the ``k`` best of the wanted rows by their whole scores."""
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, _, queries in _visits(batches):
            for query_id, numbers, wanted in zip(queries["id"].to_pylist(), _matrix(queries), queries["wanted"], strict=True):
                at = np.searchsorted(held["row"], wanted.values.to_numpy())
                scores, ids = (held["numbers"][at] @ numbers).astype(np.int64), held["id"][at]
                best = np.lexsort((ids, -scores))[:k]
                yield pa.record_batch({"query_id": pa.array(np.full(len(best), query_id)), "vec_id": pa.array(ids[best]),
                                       "score": pa.array(scores[best])})
    return resolve


def _meet(rows: DataFrame, queries: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` where the queries of a shard and list meet its rows."""
    both = rows.withColumn("is_query", F.lit(False)).unionByName(queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True)
    return both.repartition(*PLACE).sortWithinPartitions(*PLACE, "is_query").mapInArrow(work, schema)


def _listed(numbers: Column | str) -> Column:
    """(list, its components) for every list."""
    width = F.ceil(F.size(numbers) / LISTS).cast("int")
    return F.inline(F.transform(F.sequence(F.lit(0), F.lit(LISTS - 1)), lambda i: F.struct(
        i.alias("list"), F.slice(numbers, i * width + 1, width).alias("numbers"))))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, scale: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` of ``vectors`` with the largest inner products for each of ``queries``.

    Both have an integer ``id`` and a ``vector``, whose components become floor(scale * x).
    Equal scores come by smaller id; fewer than ``k`` rows if there are no more. Rows with
    a query's own id are no answers. Vectors that aren't ``sound`` or lack an id take no
    part, and vectors of different length never meet. Repeated rows are answers each for
    themselves; a query id that comes repeatedly is searched once, by its least vector.
    """
    spark, path = vectors.sparkSession, new_workspace(vectors.sparkSession, "threshold-search")

    def whole(frame: DataFrame) -> DataFrame:
        return frame.where(sound("vector") & F.col("id").isNotNull()).select(
            F.col("id").cast("long").alias("id"), scaled("vector", scale).alias("numbers"))

    whole(vectors).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    (whole(queries).groupBy("id").agg(F.min("numbers").alias("numbers")).write.parquet(f"{path}/queries"))
    rows, asked = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/queries")
    shards = 1 + rows.count() // SHARD_ROWS
    rows = rows.withColumns({"dimensions": F.size("numbers"), "shard": F.pmod("row", F.lit(shards)).cast("int")})
    asked = asked.withColumn("dimensions", F.size("numbers"))

    def collected(queries: DataFrame, best: int | None) -> DataFrame:
        everywhere = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return _meet(rows.select("dimensions", "shard", "row", "id", _listed("numbers")),
                     everywhere.select(*(c for c in everywhere.columns if c != "numbers"), _listed("numbers")),
                     _lists(best), "query_id long, dimensions int, shard int, wanted array<long>")

    def resolved(found: DataFrame) -> DataFrame:
        # What several lists name is resolved once.
        wanted = (found.where(F.size("wanted") > 0).groupBy("query_id", "dimensions", "shard")
                  .agg(F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("wanted")))
        whole_queries = wanted.join(asked.select(F.col("id").alias("query_id"), "numbers"), "query_id").withColumnRenamed("query_id", "id")
        return _meet(rows.withColumn("list", F.lit(0)), whole_queries.withColumn("list", F.lit(0)),
                     _resolved(k), "query_id long, vec_id long, score long")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    (resolved(collected(asked, k)).withColumn("rank", rank).where(F.col("rank") == k)
     .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")).write.parquet(f"{path}/cutoffs"))
    cutoffs = spark.read.parquet(f"{path}/cutoffs")
    return (resolved(collected(asked.join(cutoffs, "id", "left"), None)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
