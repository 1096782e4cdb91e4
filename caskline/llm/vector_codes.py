"""Compressing vectors to codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by repeated assignment and averaging. Most parts lie deep inside the
reach of one entry, so they needn't be compared with every entry one by one. The parts of
each shard of vectors are held in metric trees, one for each position:

* Anchors are chosen among the points, each as far as possible from those before it, and
  take over the points nearest to them; the triangle inequality says which points can't
  change hands. The anchors' balls are joined two by two into the upper tree, and divided
  by anchors of their own into the lower one: the tree is built from the middle out.
* Every ball caches the sum and count of its points.
* A round walks down each tree with the list of entries that may own points of a ball. A
  ball inherits the list of its parent and drops the entries that are too far from it.
  When one entry is left, it takes the ball's sum and count whole.

Trees are built once and stored. A round returns one row for each entry and task. All sums and
final distances are in whole numbers, so the codes don't depend on shards or order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.llm.whole_vectors import scaled, sound
from caskline.sources.workspace import new_workspace

PARTS = 8
ENTRIES = 16            # of a codebook, one for each part position
ROUNDS = 6
SHARD_ROWS = 4096       # vectors whose parts share a tree
LEAF_ROWS = 64

_SLACK = 1e-9           # relative error allowed to distances when an entry is ruled out


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


def anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """``points`` divided among about as many anchors as the root of their number; each goes to its nearest."""
    anchors, owner, reach = [points[0]], np.zeros(len(points), int), _distances(points, points[0])
    while len(anchors) ** 2 < len(points) and reach.max() > 0:
        new = points[reach.argmax()]
        # Points closer to their anchor than half its distance from the new one stay.
        between = _distances(np.array(anchors), new)
        open_ = np.flatnonzero(reach > between[owner] / 2)
        far = _distances(points[open_], new)
        taken = far < reach[open_]
        owner[open_[taken]], reach[open_[taken]] = len(anchors), far[taken]
        anchors.append(new)
    return [rows for rows in (np.flatnonzero(owner == k) for k in range(len(anchors))) if len(rows)]


class AnchorTree:
    """Balls over the rows of ``points`` (whole numbers).

    ``balls`` has a row for each ball: where its points begin and end in ``order``, its two
    children (-1 for a leaf), and the sum of its points. Ball 0 holds all.
    """

    def __init__(self, order: np.ndarray, balls: np.ndarray, radii: np.ndarray):
        self.order, self.balls, self.radii = order, balls, radii

    @classmethod
    def grow(cls, points: np.ndarray) -> AnchorTree:
        order, balls, radii = [], [], []

        def lay(ball: tuple) -> int:
            """Number the balls from the top and put their points in order."""
            rows, children, total, count, radius = ball
            at, start = len(balls), sum(map(len, order))
            balls.append(None)
            radii.append(radius)
            if rows is not None:
                order.append(rows)
            sides = [lay(child) for child in children] or [-1, -1]
            balls[at] = [start, start + count, *sides, *total]
            return at

        lay(_ball(points, np.arange(len(points))))
        return cls(np.concatenate(order).astype(np.int32), np.array(balls, np.int64), np.array(radii))

    def settle(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(balls, which entries may own their points, whether each has a single owner) until all points are covered."""
        balls = np.zeros(1, int)
        # Of equal entries only the first can own anything.
        first = np.array([not (entries[:k] == entry).all(axis=1).any() for k, entry in enumerate(entries)])
        within = first[None, :]
        while len(balls):
            begin, end, left, right = self.balls[balls, :4].T
            centres, radii = self.balls[balls, 4:] / (end - begin)[:, None], self.radii[balls]
            far = np.where(within, _distances(centres[:, None], entries), np.inf)
            within = far <= ((far.min(axis=1) + 2 * radii) * (1 + _SLACK) + _SLACK)[:, None]
            sole = within.sum(axis=1) == 1
            yield balls[sole], within[sole], True
            yield balls[~sole & (left < 0)], within[~sole & (left < 0)], False
            deeper = ~sole & (left >= 0)
            balls, within = np.concatenate([left[deeper], right[deeper]]), np.concatenate([within[deeper]] * 2)

    def points_of(self, balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the points in ``balls``, and to which of these balls each belongs."""
        begin, end = self.balls[balls, 0], self.balls[balls, 1]
        of = np.repeat(np.arange(len(balls)), end - begin)
        return self.order[np.arange(len(of)) - np.repeat(np.cumsum(end - begin) - end, end - begin)], of


def _ball(points: np.ndarray, rows: np.ndarray) -> tuple:
    """(rows if a leaf, children, sum, count, radius) over some rows of ``points``."""
    mine = points[rows]
    total = mine.sum(axis=0)
    radius = _distances(mine, total / len(rows)).max()
    groups = anchor_groups(mine.astype(float)) if len(rows) > LEAF_ROWS and radius > 0 else []
    if len(groups) < 2:
        return rows, (), total, len(rows), radius
    balls = [_ball(points, rows[group]) for group in groups]
    centres, radii = np.array([ball[2] / ball[3] for ball in balls]), np.array([ball[4] for ball in balls])
    # Join the two balls that the smallest ball encloses, until one is left.
    size = (_distances(centres[:, None], centres) + radii[:, None] + radii) / 2
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = sorted(divmod(int(size.argmin()), len(balls)))
        total, count = balls[a][2] + balls[b][2], balls[a][3] + balls[b][3]
        radius = max(float(_distances(centres[x], total / count)) + radii[x] for x in (a, b))
        balls[a] = (None, (balls[a], balls[b]), total, count, radius)
        centres[a], radii[a] = total / count, radius
        size[b] = size[:, b] = np.inf
        open_ = np.isfinite(size[a])
        size[a, open_] = size[open_, a] = ((_distances(centres, centres[a]) + radii + radius) / 2)[open_]
        last = balls[a]
    return last


def _nearest(points: np.ndarray, entries: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The nearest entry of each point among those it may belong to, ties to the first; exact."""
    far = ((points[:, None] - entries) ** 2).sum(axis=2)
    return np.where(within, far, np.iinfo(np.int64).max).argmin(axis=1)


def _sums(tree: AnchorTree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Count and sum of the points that each entry owns."""
    found = np.zeros((len(entries), 1 + points.shape[1]), np.int64)
    for balls, within, owned in tree.settle(entries):
        if owned:
            held = tree.balls[balls]
            np.add.at(found, within.argmax(axis=1), np.column_stack([held[:, 1] - held[:, 0], held[:, 4:]]))
        elif len(balls):
            rows, of = tree.points_of(balls)
            np.add.at(found, _nearest(points[rows], entries, within[of]), np.column_stack([np.ones(len(rows), int), points[rows]]))
    return found


def _owners(tree: AnchorTree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entry that owns each point."""
    found = np.zeros(len(points), np.int64)
    for balls, within, owned in tree.settle(entries):
        if len(balls):
            rows, of = tree.points_of(balls)
            found[rows] = within.argmax(axis=1)[of] if owned else _nearest(points[rows], entries, within[of])
    return found


def _slices(dimensions: int, parts: int) -> list[slice]:
    edges = [dimensions * k // parts for k in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _planted(parts: list[slice]) -> Callable:
    """One row for each shard: its vectors, their other columns, and a tree for each part position."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (batch.slice(at, SHARD_ROWS) for at in range(0, len(batch), SHARD_ROWS)):
                numbers = shard["numbers"].flatten().to_numpy().reshape(len(shard), -1)
                trees = [AnchorTree.grow(numbers[:, part].astype(np.int64)) for part in parts]
                yield pa.record_batch({
                    "rows": pa.ListArray.from_arrays(pa.array([0, len(shard)], pa.int32()), _compact(shard["rest"])),
                    "numbers": pa.array([numbers.astype("<i4").tobytes()], pa.binary()),
                    "trees": pa.array([[[x.tobytes() for x in (t.order, t.balls, t.radii)] for t in trees]], pa.list_(pa.list_(pa.binary())))})
    return plant


def _compact(column: pa.Array) -> pa.Array:
    return column.take(pa.array(np.arange(len(column))))


def _shards(batches: Iterator[pa.RecordBatch], parts: list[slice]) -> Iterator[tuple[pa.Array, np.ndarray, list[AnchorTree]]]:
    for batch in batches:
        for at in range(len(batch)):
            numbers = np.frombuffer(batch["numbers"][at].as_buffer(), "<i4").reshape(-1, parts[-1].stop).astype(np.int64)
            trees = [AnchorTree(np.frombuffer(order, np.int32), np.frombuffer(balls, np.int64).reshape(-1, 4 + part.stop - part.start),
                                np.frombuffer(radii)) for (order, balls, radii), part in zip(batch["trees"][at].as_py(), parts, strict=True)]
            yield batch["rows"][at].values if "rows" in batch.schema.names else None, numbers, trees


def _next_codebooks(trees: DataFrame, codebooks: list[np.ndarray], parts: list[slice]) -> list[np.ndarray]:
    """Each entry moved to the mean of the parts it owns, rounded down; entries that own none stay."""
    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in codebooks]
        for _, numbers, grown in _shards(batches, parts):
            for k, part in enumerate(parts):
                found[k] += _sums(grown[k], numbers[:, part], codebooks[k])
        for k, sums in enumerate(found):
            yield pa.record_batch({"part": pa.array(np.full(len(sums), k, np.int32)), "entry": pa.array(np.arange(len(sums), dtype=np.int32)),
                                   "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    width = 1 + max(book.shape[1] for book in codebooks)
    moved = [book.copy() for book in codebooks]
    totals = (trees.select("numbers", "trees").mapInArrow(owned, "part int, entry int, sums array<long>").groupBy("part", "entry")
              .agg(*(F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width))))
    for part, entry, count, *sums in totals.collect():     # one row for each entry
        if count:
            moved[part][entry] = [int(total) // int(count) for total in sums[:moved[part].shape[1]]]
    return moved


def _coded(codebooks: list[np.ndarray], parts: list[slice], names: list[str]) -> Callable:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rest, numbers, trees in _shards(batches, parts):
            codes, error = np.empty((len(numbers), len(parts)), np.uint8), np.zeros(len(numbers), np.int64)
            for k, part in enumerate(parts):
                owner = _owners(trees[k], numbers[:, part], codebooks[k])
                codes[:, k] = owner
                error += ((numbers[:, part] - codebooks[k][owner]) ** 2).sum(axis=1)
            yield pa.record_batch([*rest.flatten(), pa.array([row.tobytes().hex() for row in codes]), pa.array(error)], [*names, "code", "error"])
    return code


def compress_vectors(vectors: DataFrame, scale: int, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` (id, vector and any other columns) without the vector but with ``code`` and ``error``; and the codebooks.

    Components become floor(scale * x). ``code`` has two hex digits for each part, ``error`` is
    the squared distance between the vector and what its code stands for. The codebooks start
    from the vectors with the smallest ids. Parts as near to two entries go to the first.

    Vectors that aren't ``sound`` or lack an id are left out, and so are those of another
    length than the first one's. Repeated rows count each. With fewer vectors than entries the
    codebooks are shorter; without any the result is empty. Columns named like the results
    are replaced. At most 256 entries.
    """
    path, names = new_workspace(vectors.sparkSession, "vector-codes"), [c for c in vectors.columns if c not in ("vector", "code", "error")]
    schema = T.StructType([*(vectors.schema[c] for c in names), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    whole = vectors.where(sound("vector") & F.col("id").isNotNull()).select(F.struct(*names).alias("rest"), scaled("vector", scale).alias("numbers"))
    first = [row.numbers for row in whole.orderBy("rest.id", "numbers").limit(entries).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    alike = [numbers for numbers in first if len(numbers) == len(first[0])]
    cut = _slices(len(first[0]), parts)
    codebooks = [np.array(alike, np.int64)[:, part] for part in cut]
    rest = T.StructType([T.StructField("rows", T.ArrayType(T.StructType([vectors.schema[c] for c in names]))),
                         T.StructField("numbers", T.BinaryType()), T.StructField("trees", T.ArrayType(T.ArrayType(T.BinaryType())))])
    (whole.where(F.size("numbers") == len(first[0])).coalesce(1 + vectors.count() // SHARD_ROWS).mapInArrow(_planted(cut), rest)
     .write.parquet(f"{path}/trees"))
    trees = vectors.sparkSession.read.parquet(f"{path}/trees")
    for _ in range(rounds):
        codebooks = _next_codebooks(trees, codebooks, cut)
    trees.mapInArrow(_coded(codebooks, cut, names), schema).write.parquet(f"{path}/codes")
    return vectors.sparkSession.read.parquet(f"{path}/codes"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components, as decimal numbers joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
