"""Nearest neighbours by cosine, with a vantage-point tree for each shard of the vectors.

On unit vectors the Euclidean distance orders neighbours as the cosine does, and it
obeys the triangle inequality, which a tree needs to skip branches. A branch is
skipped when its least possible distance times ``factor`` exceeds the distance of the
worst neighbour held. With factor one the search is exact; a larger factor skips more
and may miss some.

Vectors are dealt to shards of bounded size by a hash of their id. Query vectors are
packed into blocks, and every block visits every shard; each visit is one task's work
over one tree and one block. A tree is stored as its rows in tree order: each node
covers a range of rows and splits it in the middle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

SHARD_ROWS = 4096       # vectors in a tree, about
BLOCK_ROWS = 512        # queries in a block, about
LEAF_ROWS = 64
FACTOR = 1.0
_SLACK = 1e-6           # distances of nearly equal vectors are off by the rounding of their cosine


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class VantageTree:
    """A balanced tree over unit vectors.

    ``order`` lists the rows in tree order. Node k covers ``order[a:b]``; its first half,
    nearest to the vantage point, is node 2k+1 and the rest is node 2k+2.
    """

    def __init__(self, units: np.ndarray, ids: np.ndarray):
        self.order = np.arange(len(units))
        self.vantage: dict[int, np.ndarray] = {}
        self.bounds: dict[int, tuple[float, float, float]] = {}     # end of the near half, the far half's start and end
        self._build(units, ids, 0, 0, len(units))
        self.units, self.ids = units[self.order], ids[self.order]

    def _build(self, units: np.ndarray, ids: np.ndarray, node: int, a: int, b: int) -> None:
        rows = self.order[a:b]
        if b - a <= LEAF_ROWS:
            self.order[a:b] = rows[np.argsort(ids[rows], kind="stable")]    # equal cosines then come by id
            return
        # The row farthest from the range's first one lies at its edge and splits it well.
        point = units[rows[np.argmin(units[rows] @ units[rows[0]])]]
        distances = _distances(units[rows] @ point)
        by_distance = np.argsort(distances, kind="stable")
        self.order[a:b], distances = rows[by_distance], distances[by_distance]
        half = (b - a) // 2
        self.vantage[node], self.bounds[node] = point, (distances[half - 1], distances[half], distances[-1])
        self._build(units, ids, 2 * node + 1, a, a + half)
        self._build(units, ids, 2 * node + 2, a + half, b)


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class TreeSearch:
    """The ``k`` nearest rows of one tree for each of a block of queries."""

    def __init__(self, tree: VantageTree, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float):
        self.tree, self.queries, self.query_ids, self.factor = tree, queries, query_ids, factor
        self.cosines = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.home = np.full(len(queries), -1)       # leaf already looked through
        everyone = np.arange(len(queries))
        self._descend(0, 0, len(tree.units), everyone)
        self._visit(0, 0, len(tree.units), everyone)

    def _descend(self, node: int, a: int, b: int, who: np.ndarray) -> None:
        """Take each query to the leaf on its side of every split: near neighbours to start with."""
        if not len(who):
            return
        if node not in self.tree.vantage:
            self._scan(a, b, who)
            self.home[who] = node
            return
        near_end, far_start, _ = self.tree.bounds[node]
        near = _distances(self.queries[who] @ self.tree.vantage[node]) <= (near_end + far_start) / 2
        half = a + (b - a) // 2
        self._descend(2 * node + 1, a, half, who[near])
        self._descend(2 * node + 2, half, b, who[~near])

    def _visit(self, node: int, a: int, b: int, who: np.ndarray) -> None:
        if node not in self.tree.vantage:
            self._scan(a, b, who[self.home[who] != node])
            return
        near_end, far_start, far_end = self.tree.bounds[node]
        distance = _distances(self.queries[who] @ self.tree.vantage[node])
        half = a + (b - a) // 2
        for child, start, end, least in ((2 * node + 1, a, half, distance - near_end),
                                         (2 * node + 2, half, b, np.maximum(far_start - distance, distance - far_end))):
            within = least * self.factor <= _distances(self.cosines[who, -1]) + _SLACK
            if within.any():
                self._visit(child, start, end, who[within])

    def _scan(self, a: int, b: int, who: np.ndarray) -> None:
        cosines = np.round(self.queries[who] @ self.tree.units[a:b].T, 12)
        cosines[self.query_ids[who, None] == self.tree.ids[None, a:b]] = -np.inf
        better = cosines.max(axis=1, initial=-np.inf) >= self.cosines[who, -1]
        who, cosines = who[better], cosines[better]
        all_cosines = np.hstack([self.cosines[who], cosines])
        all_rows = np.hstack([self.rows[who], np.broadcast_to(np.arange(a, b), cosines.shape)])
        best = np.lexsort((self.tree.ids[all_rows], -all_cosines), axis=1)[:, :self.cosines.shape[1]]
        self.cosines[who] = np.take_along_axis(all_cosines, best, axis=1)
        self.rows[who] = np.take_along_axis(all_rows, best, axis=1)


def _packed(vectors: DataFrame, rows_each: int, name: str) -> DataFrame:
    """Rows (dimensions, name, ids, vectors), each about ``rows_each`` vectors of one length as binary values."""
    parts = max(1, -(-vectors.count() // rows_each))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        held = table["vector"].combine_chunks().flatten().to_numpy().astype("<f8")
        return pa.table({"dimensions": pa.array([key[0].as_py()], pa.int32()), name: pa.array([key[1].as_py()], pa.int32()),
                         "ids": [table["id"].to_numpy().astype("<i8").tobytes()], "vectors": [held.tobytes()]})

    return (vectors.withColumn("dimensions", F.size("vector"))
            .withColumn(name, F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int"))
            .groupBy("dimensions", name)
            .applyInArrow(lambda key, table: pack(key, table), f"dimensions int, {name} int, ids binary, vectors binary"))


def _search(k: int, factor: float):
    def unpack(row: dict, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row[ids], "<i8"), np.frombuffer(row[vectors], "<f8").reshape(-1, row["dimensions"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, originals = None, None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if held != (row["dimensions"], row["shard"]):       # blocks that visit one shard come together
                    ids, originals = unpack(row, "ids", "vectors")
                    held, tree = (row["dimensions"], row["shard"]), VantageTree(_unit(originals), ids)
                query_ids, queries = unpack(row, "query_ids", "query_vectors")
                found = TreeSearch(tree, _unit(queries), query_ids, k, factor)
                who, place = np.nonzero(np.isfinite(found.cosines))
                rows = found.rows[who, place]
                # The score comes from the original vectors, in the same way for every pair.
                ours, theirs = queries[who], originals[tree.order[rows]]
                scores = (ours * theirs).sum(axis=1) / np.sqrt((ours * ours).sum(axis=1) * (theirs * theirs).sum(axis=1))
                yield pa.record_batch({"query_id": query_ids[who], "vec_id": tree.ids[rows], "score": scores})
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have an integer ``id`` and a ``vector``. Neighbours come by cosine, computed in
    double precision, ties by smaller id; fewer than ``k`` if there are no more. Rows with
    a query's own id are no neighbours of it. Vectors that aren't ``usable`` or lack an id
    take no part, and vectors of different length are never compared. Repeated rows are
    neighbours each for themselves.
    """
    path = new_workspace(vectors.sparkSession, "vector-trees")
    for name, rows, each in (("shard", vectors, SHARD_ROWS), ("block", queries, BLOCK_ROWS)):
        sound = rows.where(usable("vector") & F.col("id").isNotNull()).select("id", "vector")
        _packed(sound, each, name).write.parquet(f"{path}/{name}")
    spark = vectors.sparkSession
    shards, blocks = spark.read.parquet(f"{path}/shard"), spark.read.parquet(f"{path}/block")
    visits = (blocks.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})
              .join(shards.select("dimensions", "shard"), "dimensions"))        # ids only: which block visits which shard
    found = (visits.join(shards, ["dimensions", "shard"])
             .mapInArrow(_search(k, factor), "query_id long, vec_id long, score double"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
