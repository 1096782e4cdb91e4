"""Finding near copies of documents.

Documents are compared by their five-word shingles, weighted by TF-IDF: two are near
copies when their weighted Jaccard similarity is at least 0.8.

* A signature of each document is drawn by improved consistent weighted sampling: two
  documents share a sample with a probability equal to their weighted similarity.
* Samples are banded. Documents that share a band are candidates. Two neighbouring bands
  together make a narrow band, which hardly any but near copies share.
* First every document is held against one leader in each of its bands, which joins most
  families at little cost. A sketch of four bits a sample rules out most of these pairs
  inside the join; for the others the true similarity is computed from the shingles.
* Then all candidates that still belong to different classes are compared completely. The
  members of a band are dealt into parts, and every two parts that may hold such a pair
  meet in a task of their own. Pairs within the largest class of a band need no comparing,
  so a family costs as much as the documents in its bands that do not belong to it.

Exact copies (the same words) are one text to all of this and join at the end.

Shingles take about as much room as the texts, and most texts share no band with another.
So the first reading of the corpus keeps only the band keys, and shingles are made in a
second one, for the texts that will be compared.

The inverse document frequency is smoothed by twice the size of the corpus. Its weights
stay within a third of each other, so a family of near copies that fills a large part
of the corpus is still recognised by what its members share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.operators.graph import connected_components
from caskline.sources.workspace import new_workspace

WORDS = 5               # in a shingle
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 4     # a pair at the least similarity shares a band with probability 0.9998
SKETCH_BITS = 4         # of each sample
SKETCH_DIFFERENCES = 28     # samples of 64 that may differ: at the least similarity 12 do, with a deviation of 3
FREQUENCY_BUCKETS = 1 << 16     # shingles that share a bucket share their document frequency
BLOCK_BYTES = 1 << 20           # text handled at a time
CHOICE_BITS = 1 << 25           # of the bitmap by which the second reading passes over most other texts
PART_TEXTS, PART_BYTES = 256, 1 << 22       # of a band's members and their shingles that meet another part at once

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


class Shingler:
    """Hashes the shingles of many texts at once.

    A word's hash is the difference of two running sums over the bytes of all texts,
    shifted to the same power of the base wherever the word stands.
    """

    def __init__(self):
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes of all texts, sorted within each, and where each text's begin (one more entry at the end).

        Words are what lies between blanks, in lower case. A text of one to four words
        is a single shingle.
        """
        parts = [(text or "").lower().encode() for text in texts]
        data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
        if len(data) > len(self._powers):
            self._powers, self._inverses = _powers(_BASE, 2 * len(data)), _powers(_BASE_INVERSE, 2 * len(data))
        blank = _BLANK[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        begin, end = edges[::2], edges[1::2]
        sums = np.cumsum((data + np.uint64(1)) * self._powers[:len(data)])
        words = _scrambled((sums[end - 1] - sums[begin - 1]) * self._inverses[begin])
        ends = np.cumsum([len(part) + 1 for part in parts])
        first = np.searchsorted(begin, np.concatenate([[0], ends]) + 1)     # first word of each text
        length = np.diff(first)
        owner = np.repeat(np.arange(len(parts)), length)
        position = np.arange(len(words)) - first[owner]
        kept = position <= np.maximum(length[owner] - WORDS, 0)
        shingle = np.zeros(len(words), np.uint64)
        padded, owners = np.append(words, np.zeros(WORDS, np.uint64)), np.append(owner, np.full(WORDS, -1))
        for k in range(WORDS):
            inside = owners[k:k + len(words)] == owner
            shingle = shingle * _BASE + np.where(inside, padded[k:k + len(words)], np.uint64(0))
        hashes = owner[kept].astype(np.uint64) << np.uint64(32) | _scrambled(shingle[kept]) >> np.uint64(32)
        hashes.sort()
        return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(
            hashes, np.arange(len(parts) + 1, dtype=np.uint64) << np.uint64(32))


def _blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about BLOCK_BYTES."""
    block, size = [], 0
    for text in texts.to_pylist():
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counted(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs, and where each text's begin."""
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.append(at, len(hashes))), np.searchsorted(at, starts)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint32(16)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler, documents = Shingler(), np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        for block in _blocks(batch.column(0)):
            documents += np.bincount(_bucket(_counted(*shingler(block))[0]), minlength=FREQUENCY_BUCKETS)
    at = np.flatnonzero(documents)
    yield pa.record_batch({"bucket": at.astype(np.int32), "documents": documents[at]})


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """Weight of the shingles in each of FREQUENCY_BUCKETS buckets, counted over all ``docs``."""
    counts = (docs.select("text").mapInArrow(_document_frequency, "bucket int, documents long")
              .groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow())
    documents, corpus = np.zeros(FREQUENCY_BUCKETS), docs.count()
    documents[counts["bucket"].to_numpy()] = counts["documents"].to_numpy()
    return np.log1p(corpus / np.maximum(documents + 2 * corpus, 1))


class WeightedSampler:
    """Improved consistent weighted sampling.

    For a shingle of weight w, with r and c drawn from Gamma(2, 1) and b uniformly, all
    fixed by shingle and sample number: t = floor(log w / r + b), and the shingle with
    the least log c - r (t - b + 1) is the sample, together with its t. The draws come
    from one table, which a different multiple of the shingle's hash enters for each sample.
    """

    def __init__(self, samples: int = BANDS * BAND_SAMPLES, seed: int = 7):
        draws = np.random.default_rng(seed)
        self._r = draws.gamma(2, size=1 << 16).astype(np.float32)
        self._log_c = np.log(draws.gamma(2, size=1 << 16)).astype(np.float32)
        self._b = draws.random(1 << 16, np.float32)
        self._turns = draws.integers(0, 1 << 31, samples, np.uint32) * np.uint32(2) + np.uint32(1)

    def __call__(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of samples (32-bit names) for each text; no text may be empty."""
        log_w, out = np.log(weights).astype(np.float32), np.empty((len(starts), len(self._turns)), np.uint32)
        for sample, turn in enumerate(self._turns):
            name = hashes * turn
            draw = name >> np.uint32(16)
            r, b = self._r[draw], self._b[draw]
            t = np.floor(log_w / r + b)
            value = self._log_c[draw] - r * (t - b + np.float32(1))
            name = (name ^ t.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
            ranked = ((np.clip(value, -63, 63) + np.float32(64)) * np.float32(1 << 25)).astype(np.uint64) << np.uint64(32) | name
            out[:, sample] = np.minimum.reduceat(ranked, starts).astype(np.uint32)
        return out


def _described(idf, chosen=None) -> object:
    """Per document: a digest of its words and a key for each band.

    With ``chosen``, a broadcast bitmap, only for the documents whose ``place`` is set in it, and
    with their shingles and the sketch of their samples.
    """
    names = ["doc_id", "digest", "bands"] + ["shingles", "sketch"] * (chosen is not None)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, sampler = Shingler(), WeightedSampler()
        for batch in batches:
            if chosen is not None:
                place = batch.column("place").to_numpy()
                batch = batch.filter(pa.array((chosen.value[place >> 6] >> (place & 63) & 1).astype(bool)))
            at = 0
            for block in _blocks(batch.column("text")):
                hashes, starts = shingler(block)
                distinct, times, firsts = _counted(hashes, starts)
                some = np.flatnonzero(np.diff(firsts) > 0)
                keys, sketch = np.zeros((len(some), BANDS), np.uint64), np.zeros((len(some), SKETCH_BITS), np.int64)
                if len(some):
                    samples = sampler(distinct, times * idf.value[_bucket(distinct)], firsts[some]).astype(np.uint64)
                    for k in range(SKETCH_BITS):
                        sketch[:, k] = np.packbits(samples >> np.uint64(31 - k) & np.uint64(1), axis=1).view(np.int64)[:, 0]
                    for k in range(BAND_SAMPLES):
                        keys = _scrambled(keys + samples[:, k::BAND_SAMPLES] + np.arange(1, BANDS + 1, dtype=np.uint64))
                keys = np.hstack([keys, _scrambled(keys * _BASE + np.roll(keys, 1, axis=1))])
                bands: list[np.ndarray | None] = [None] * len(block)
                sketches: list[np.ndarray | None] = [None] * len(block)
                for row, key, bits in zip(some, keys.view(np.int64), sketch, strict=True):
                    bands[row], sketches[row] = key, bits
                digests = [xxhash.xxh3_128_digest(" ".join((text or "").lower().split())) for text in block]
                columns = [batch.column("doc_id").slice(at, len(block)), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                if chosen is not None:
                    columns += [pa.array([hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                                pa.array(sketches, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=names)
                at += len(block)
    return describe


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(CHOICE_BITS))


def _bitmap(ids: DataFrame) -> np.ndarray:
    """The places of all ``text_id`` as bits of CHOICE_BITS / 64 words, whatever their number."""
    place = _place("text_id")
    words = (ids.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow())
    bitmap = np.zeros(CHOICE_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def weighted_jaccard(a: bytes, b: bytes, idf: np.ndarray) -> float:
    """Similarity of two packed, sorted lists of shingles."""
    (x, n), (y, m) = (np.unique(np.frombuffer(side, np.uint32), return_counts=True) for side in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = (np.minimum(n[i], m[j]) * idf[_bucket(x[i])]).sum()
    every = (n * idf[_bucket(x)]).sum() + (m * idf[_bucket(y)]).sum() - common
    return float(common / every) if every else 0.0


def _linked(idf, similarity: float) -> object:
    """Links between the classes in two parts of a band (the same part twice: within it)."""

    def link(table: pa.Table) -> pa.Table:
        band, low, high = (table[name][0].as_py() for name in ("band", "low", "high"))
        table = table.take(pa.array(np.argsort(table["part"].to_numpy(), kind="stable"))).combine_chunks()
        others = 0 if low == high else int((table["part"].to_numpy() == low).sum())      # where the second part begins
        root = table["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        bands = np.array(table["bands"].to_pylist(), np.int64)
        packed = [np.frombuffer(shingles, np.uint32) for shingles in table["shingles"].to_pylist()]
        hashes, times, starts = _counted(np.concatenate(packed), np.cumsum([0, *map(len, packed)]))
        weight, (names, name) = idf.value[_bucket(hashes)], np.unique(hashes, return_inverse=True)
        total, own, left, right = np.add.reduceat(times * weight, starts[:-1]), np.zeros(len(names), np.int64), [], []
        for x in range(others or len(root)):
            y = max(x + 1, others)
            # A pair that shares several bands is compared in the one with the least key.
            open_ = np.flatnonzero(root[y:] != root[x])
            open_ = open_[~((bands[y + open_] == bands[x]) & (bands[x] < band)).any(axis=1)]
            if not len(open_):
                continue
            mine, theirs = slice(starts[x], starts[x + 1]), slice(starts[y], None)
            own[name[mine]] = times[mine]
            common = np.add.reduceat(np.minimum(times[theirs], own[name[theirs]]) * weight[theirs], starts[y:-1] - starts[y])
            own[name[mine]] = 0
            alike = y + open_[(common / (total[x] + total[y:] - common))[open_] >= similarity]
            classes, first = np.unique(root[alike], return_index=True)
            left += [x] * len(first)
            right += alike[first].tolist()
            root[np.isin(root, classes)] = root[x]
        texts = table["text_id"]
        return pa.table({"a": texts.take(pa.array(left, pa.int64())), "b": texts.take(pa.array(right, pa.int64()))})
    return link


def _differences(a: str, b: str) -> Column:
    """In how many samples two sketches differ."""
    differing = reduce(Column.bitwiseOR, (F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(SKETCH_BITS)))
    return F.bit_count(differing)


def copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): the class of each row of ``docs`` (doc_id, text), named by its smallest doc_id.

    Documents with the same words in the same order are copies, whatever their case and
    blanks; so are all texts without words, null ones included. Texts of fewer than five
    words are near copies only if they are the same. A row without a doc_id gets the
    class of its copies, or none.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "near-copies")
    idf = spark.sparkContext.broadcast(inverse_document_frequency(docs))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = f"doc_id {id_type}, digest binary, bands array<long>"
    docs.select("doc_id", "text").mapInArrow(_described(idf), described).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    documents.groupBy("digest").agg(F.min("doc_id").alias("text_id")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts").where("text_id IS NOT NULL")
    first = documents.join(texts, (documents["doc_id"] == texts["text_id"]) & (documents["digest"] == texts["digest"]), "left_semi")
    (first.where("bands IS NOT NULL").select(F.col("doc_id").alias("text_id"), F.posexplode("bands").alias("number", "band"))
     .select("text_id", "band", (F.col("number") < BANDS).alias("wide")).distinct().write.parquet(f"{path}/bands"))
    bands = spark.read.parquet(f"{path}/bands")
    # Small sides of joins are stored first: Spark then knows their size, and splits the bands and
    # digests that many rows share instead of joining them where they were counted.
    (bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
     .write.parquet(f"{path}/shared_bands"))
    bands.join(spark.read.parquet(f"{path}/shared_bands"), "band").write.parquet(f"{path}/shared")

    similar = F.arrow_udf(lambda a, b: pa.array([weighted_jaccard(x, y, idf.value) for x, y in
                                                 zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64()), "double")
    # Only texts that share a band are ever compared. The bitmap may let others through; the join does not.
    shared = spark.read.parquet(f"{path}/shared")
    (shared.select("text_id").distinct().join(texts, "text_id").select("text_id", "digest")
     .write.parquet(f"{path}/candidates"))
    candidates = spark.read.parquet(f"{path}/candidates")
    chosen = spark.sparkContext.broadcast(_bitmap(candidates))
    compared = (docs.select("doc_id", "text", _place("doc_id").alias("place"))
                .mapInArrow(_described(idf, chosen), f"{described}, shingles binary, sketch array<long>"))
    (compared.join(candidates, (compared["doc_id"] == candidates["text_id"]) & (compared["digest"] == candidates["digest"]), "left_semi")
     .select(F.col("doc_id").alias("text_id"), "shingles", "sketch", "bands").write.parquet(f"{path}/shingles"))
    shingles = spark.read.parquet(f"{path}/shingles")
    shared.join(shingles.select("text_id", "sketch", F.length("shingles").alias("size")), "text_id").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    # The same leader in as many bands as possible.
    leaders = members.groupBy("band").agg(F.min_by(F.struct("text_id", "sketch"), F.struct(F.xxhash64("text_id"), "text_id")).alias("leader"))
    leaders.write.parquet(f"{path}/leaders")
    (members.join(spark.read.parquet(f"{path}/leaders"), "band")
     .where((F.col("text_id") != F.col("leader.text_id")) & (_differences("sketch", "leader.sketch") <= SKETCH_DIFFERENCES))
     .select(F.least("text_id", "leader.text_id").alias("a"), F.greatest("text_id", "leader.text_id").alias("b"))
     .distinct().write.parquet(f"{path}/pairs"))
    # Each text's shingles go to its pairs.
    sides = spark.read.parquet(f"{path}/pairs").select(F.explode(F.array("a", "b")).alias("text_id"), "a", "b")
    (shingles.select("text_id", "shingles").join(sides, "text_id").groupBy("a", "b")
     .agg(F.min_by("shingles", "text_id").alias("x"), F.max_by("shingles", "text_id").alias("y"))
     .where(similar("x", "y") >= similarity).select("a", "b").write.parquet(f"{path}/links/turn=0"))
    connected_components(spark.read.parquet(f"{path}/links/turn=0")).write.parquet(f"{path}/families")
    families = spark.read.parquet(f"{path}/families")
    # Texts that share a narrow band also share a wide one, so these are enough.
    (members.where("wide").join(families, F.col("text_id") == F.col("node"), "left")
     .select("text_id", "band", "size", F.coalesce("root", "text_id").alias("root")).write.parquet(f"{path}/rooted"))
    rooted = spark.read.parquet(f"{path}/rooted")

    # The largest class of each band, and into how many parts its members and all others are dealt.
    def parts(texts: Column, size: Column) -> Column:
        return F.greatest(F.ceil(texts / PART_TEXTS), F.ceil(size / PART_BYTES)).cast("int")

    largest = F.max(F.struct("n", "root", "size"))
    (rooted.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
     .groupBy("band").agg(largest.alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size")).where("n > most.n")
     .select("band", F.col("most.root").alias("main"), parts(F.col("most.n"), F.col("most.size")).alias("main_parts"),
             parts(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("other_parts"))
     .write.parquet(f"{path}/mixed"))
    in_main, place = F.col("root") == F.col("main"), F.xxhash64("text_id")
    dealt = (rooted.join(spark.read.parquet(f"{path}/mixed"), "band")
             .withColumn("part", F.when(in_main, F.col("other_parts") + F.pmod(place, "main_parts")).otherwise(F.pmod(place, "other_parts")))
             .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1 + F.when(in_main, 0).otherwise(F.col("main_parts")))))
             .select("text_id", "band", "root", "part", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high")))
    (dealt.join(shingles.select("text_id", "shingles", F.slice("bands", 1, BANDS).alias("bands")), "text_id").groupBy("band", "low", "high")
     .applyInArrow(_linked(idf, similarity), f"a {id_type}, b {id_type}").write.parquet(f"{path}/links/turn=1"))
    connected_components(spark.read.parquet(f"{path}/links").select("a", "b")).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    named = texts.select("digest", F.col("text_id").alias("class_id"))
    named = named.join(classes, named["class_id"] == classes["node"], "left").select("digest", F.coalesce("root", "class_id").alias("class_id"))
    return documents.select("doc_id", "digest").join(named, "digest", "left").select("doc_id", "class_id")
