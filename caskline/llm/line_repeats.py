"""Removing lines that repeat across documents.

A line is compared by its key: surrounding white space stripped, A-Z lower-cased.
A key that enough documents share goes from all of them but one.

Nearly all lines are unique, so they should not be shuffled. A first pass over the
texts builds two Bloom filters, of line hashes seen once and of those seen twice;
each task fills its own pair and the pairs are merged by segment of the bit range.
In a second pass only lines in the twice-seen filter leave their task. They are
then counted exactly, by a 128-bit hash, which also settles which document keeps
the line. Texts are shuffled only if they may lose a line, by a third filter of such
documents; the others pass where they are read. The filters grow with the corpus up to
a fixed size. They decide what is shuffled, never the result: a corpus too large for
them only shuffles more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 40              # shorter keys are never removed
MIN_DOCUMENTS = 5           # documents that must share a key
MAX_FILTER_BITS = 1 << 29   # 64 MB for a filter
SEGMENT_BITS = 1 << 21      # unit in which the filters of tasks are merged


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> list[tuple[int, bytes]]:
    """(line number, key) of the lines of ``text`` whose key has at least ``min_chars`` code points."""
    lines = (text or "").split("\n")
    return [(i, key.encode().lower()) for i, line in enumerate(lines)
            if len(line) >= min_chars and len(key := line.strip(BLANKS)) >= min_chars]


def _filter_positions(min_chars: int, bits: int, segment_bits: int):
    """Per task: bits that one document set and bits that several set, by segment."""
    schema = pa.schema([("segment", pa.int32()), ("once", pa.list_(pa.int32())), ("twice", pa.list_(pa.int32()))])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.fromiter((h for text in batch.column(0).to_pylist()
                                  for h in {xxhash.xxh3_64_intdigest(key) for _, key in line_keys(text, min_chars)}),
                                 np.uint64)
            where, times = np.unique(hashes % np.uint64(bits), return_counts=True)
            segment, inside = where // segment_bits, (where % segment_bits).astype(np.int32)
            starts = np.flatnonzero(np.diff(segment, prepend=-1.0))
            groups = [slice(a, b) for a, b in pairwise([*starts, len(where)])]
            yield pa.record_batch([pa.array([int(segment[g.start]) for g in groups], pa.int32()),
                                   pa.array([inside[g][times[g] == 1] for g in groups], pa.list_(pa.int32())),
                                   pa.array([inside[g][times[g] > 1] for g in groups], pa.list_(pa.int32()))],
                                  schema=schema)
    return positions


def _merge_segment(segment_bits: int):
    """Fold the positions of all tasks into the two filters of one segment; memory does not grow with tasks."""
    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(segment_bits, bool), np.zeros(segment_bits, bool)
        for batch in batches:
            for row in range(batch.num_rows):
                seen = batch.column("once")[row].values.to_numpy()
                twice[seen[once[seen]]] = True
                once[seen] = True
                both = batch.column("twice")[row].values.to_numpy()
                once[both] = twice[both] = True
        yield pa.record_batch({"segment": pa.array([key[0].as_py()], pa.int32()),
                               "bits": pa.array([np.packbits(twice).tobytes()], pa.binary())})
    return merge


def filter_size(items: float) -> int:
    """Bits for a filter of so many items: at least eight for each up to MAX_FILTER_BITS, a power of two."""
    return min(MAX_FILTER_BITS, 1 << max(15, math.ceil(math.log2(8 * items + 1))))


def twice_seen_filter(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The packed filter, of ``bits`` bits, of long line keys that more than one row of the one-column frame ``texts`` holds."""
    segment_bits = min(bits, SEGMENT_BITS)
    merged = (texts.mapInArrow(_filter_positions(min_chars, bits, segment_bits),
                               "segment int, once array<int>, twice array<int>")
              .groupBy("segment").applyInArrow(_merge_segment(segment_bits), "segment int, bits binary"))
    packed = np.zeros(bits // 8, np.uint8)
    for segment, held in merged.toLocalIterator():
        at = segment * segment_bits // 8
        packed[at:at + segment_bits // 8] = np.frombuffer(held, np.uint8)
    return packed


def repeated_line_owners(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                         bits: int | None = None) -> DataFrame:
    """(doc_id, keys), stored: per document, the hashes of the line keys it must lose.

    ``bits`` is the size of the line filters, by default that for as many lines as the
    corpus would have if a quarter of its text were lines of ``min_chars``.
    """
    spark = docs.sparkSession
    if bits is None:
        bits = filter_size((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / (4 * max(min_chars, 1)))
    texts = docs.select("text", "doc_id")
    seen_twice = spark.sparkContext.broadcast(twice_seen_filter(texts.select("text"), min_chars, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = seen_twice.value
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(0).to_pylist()):
                for key in {key for _, key in line_keys(text, min_chars)}:
                    at = xxhash.xxh3_64_intdigest(key) % bits
                    if packed[at >> 3] & 128 >> (at & 7):
                        rows.append(row)
                        keys.append(xxhash.xxh3_128_digest(key))
            yield pa.record_batch({"doc_id": batch.column(1).take(pa.array(rows, pa.int64())),
                                   "key": pa.array(keys, pa.binary())})

    path = new_workspace(spark, "line-suspects")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts.mapInArrow(suspects, f"doc_id {id_type}, key binary").write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    # Stored before the join, so that Spark can split a key that very many documents share.
    (found.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
     .where(F.col("documents") >= min_documents).select("key", "keeper").write.parquet(f"{path}/repeated"))
    repeated = spark.read.parquet(f"{path}/repeated")
    (found.join(repeated, "key").where(F.col("doc_id") < F.col("keeper"))
     .groupBy("doc_id").agg(F.collect_set("key").alias("keys")).write.parquet(f"{path}/lost"))
    return spark.read.parquet(f"{path}/lost")


def _may_be_among(ids: DataFrame) -> Column:
    """Whether the doc_id of a row may be one of those in ``ids``; never false for one that is."""
    bits = filter_size(ids.count())
    at = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    segments = (ids.select((at + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("segment"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    packed = np.zeros(bits // 8, np.uint8)
    for segment, held in segments.toLocalIterator():        # each has 4096 bytes
        packed[(segment - 1) * 4096:segment * 4096] = np.frombuffer(held, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(packed)

    def test(positions: pa.Array) -> pa.Array:
        where = positions.to_numpy()
        return pa.array((shared.value[where >> 3] >> (where & 7).astype(np.uint8) & 1).astype(bool))
    return F.arrow_udf(test, "boolean")(at)


def _drop_lines(min_chars: int):
    def drop(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for text, gone in zip(texts.to_pylist(), keys.to_pylist(), strict=True):
            lost: set[int] = set()
            if gone:
                gone = set(gone)
                lost = {i for i, key in line_keys(text, min_chars) if xxhash.xxh3_128_digest(key) in gone}
            kept.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in lost) if lost else text)
            dropped.append(len(lost))
        return pc.make_struct(pa.array(kept, pa.string()), pa.array(dropped, pa.int64()),
                              field_names=["text", "n_dropped"])
    return F.arrow_udf(drop, "text string, n_dropped bigint")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        bits: int | None = None) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` (before) and ``n_dropped`` added.

    Keys of at least ``min_chars`` code points found in at least ``min_documents``
    rows lose all their lines, except in the largest doc_id that holds them.

    A null text counts one empty line and stays null. Rows that repeat a doc_id count
    as documents of their own and share their fate. A row without a doc_id counts
    towards the documents but keeps its lines. Columns of ``docs`` named like the
    added ones are replaced.
    """
    owners = repeated_line_owners(docs, min_chars, min_documents, bits)
    marked = docs.withColumn("n_lines", count_lines("text")).withColumn("_loses", _may_be_among(owners.select("doc_id")))
    whole = marked.where(~F.col("_loses")).drop("_loses").withColumn("n_dropped", F.lit(0).cast("long"))
    lost = owners.select(F.col("doc_id").alias("_lost_id"), F.col("keys").alias("_lost_keys"))
    cut = (marked.where("_loses").drop("_loses").join(lost.hint("shuffle_hash"), F.col("doc_id") == F.col("_lost_id"), "left")
           .withColumn("_kept", _drop_lines(min_chars)("text", "_lost_keys")))
    return whole.unionByName(cut.withColumn("n_dropped", F.col("_kept.n_dropped")).withColumn("text", F.col("_kept.text"))
                             .drop("_kept", "_lost_id", "_lost_keys"))


def count_lines(text: str) -> Column:
    """Lines of a text: one more than its line breaks; one for a null."""
    return F.coalesce(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))), F.lit(0)).cast("long") + 1
