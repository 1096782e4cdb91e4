"""Phrases whose words come together more often than chance.

Counting every phrase of a corpus exactly would shuffle mostly phrases that occur once.
The corpus is therefore mined in two passes over a few shards:

1. Each shard is mined completely: every phrase of one to three words is tallied by its
   hash, and those that reach the shard's part of the support are locally frequent. A
   phrase with the full support in the corpus reaches that part in one shard at least.
2. The locally frequent phrases of all shards are joined into one filter. A second pass
   over the texts counts exactly those phrases, as text, in the whole corpus.

The filter decides only which phrases are counted, never a count: what it lets through
by chance falls to the support in the end.

A shard is the work of many tasks. Tallies are grouped by shard and by range of hashes,
so that no group grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

SUPPORT = 10                # occurrences in a language
LONGEST = 3                 # words in a phrase
COVERED_PERCENT = 50        # a phrase goes if one longer phrase holds this share of its occurrences
SHARDS = 3                  # a phrase with the support occurs SUPPORT / SHARDS times in one of them
TOP = 2000                  # phrases reported for a language
UNKNOWN = "und"             # language of documents that have none

RANGE_PHRASES = 1 << 21     # tallied in one group, about
RANGE_BITS = 1 << 19        # of the filter, for each range of hashes
FILTER_BITS = 1 << 30       # of the whole filter at most: 128 MB
PROBES = 4                  # bits of the filter for one phrase
BLOCK_BYTES = 2 << 20       # text handled at a time

_END = re.compile("[.,;:!?\n\v\f\r]")       # no phrase reaches across these
_ENDS, _BLANK = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\v\f\r")] = _BLANK[list(b" \t.,;:!?\n\v\f\r")] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


class Words:
    """The words of a block of texts, and a hash of every phrase that starts at each of them."""

    _growing = _shrinking = np.zeros(0, np.uint64)      # powers of the base, kept for the next block

    def __init__(self, texts: list[str], langs: list[str]):
        parts = [text.encode().lower() for text in texts]      # lower-cases A-Z only
        self.bytes = b"\n" + b"\n".join(parts) + b"\n"
        data = np.frombuffer(self.bytes, np.uint8)
        if len(data) > len(Words._growing):
            Words._growing, Words._shrinking = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
        edges = np.flatnonzero(np.diff(_BLANK[data])) + 1
        self.begin, self.end = edges[::2], edges[1::2]
        # A word's hash is the difference of two running sums, wherever the word stands.
        sums = np.cumsum((data + np.uint64(1)) * Words._growing[:len(data)])
        self._words = _scrambled((sums[self.end - 1] - sums[self.begin - 1]) * Words._shrinking[self.begin])
        self._piece = np.cumsum(_ENDS[data], dtype=np.int64)[self.begin]
        self.text = np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), self.begin)     # of each word
        named = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
        self._lang = np.array([named[lang] for lang in langs], np.uint64)[self.text]

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, number of the first word, hash) of the phrases of each length."""
        hashes = self._lang
        for length in range(1, LONGEST + 1):
            n = max(len(self._words) - length + 1, 0)
            hashes = _scrambled(hashes[:n] * _BASE + self._words[length - 1:])
            first = np.flatnonzero(self._piece[:n] == self._piece[length - 1:])
            yield length, first, hashes[first]

    def written(self, first: int, length: int) -> str:
        return b" ".join(self.bytes[self.begin[i]:self.end[i]] for i in range(first, first + length)).decode()


def _pieces(text: str) -> Iterator[str]:
    """``text`` in parts of about BLOCK_BYTES characters, cut only where no phrase reaches across."""
    start = 0
    while len(text) - start > BLOCK_BYTES and (cut := _END.search(text, start + BLOCK_BYTES)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[str]]]:
    """Texts and languages of (text, lang) in blocks of about BLOCK_BYTES."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1), strict=True):
            for piece in _pieces(text.as_py() or ""):
                texts.append(piece)
                langs.append(lang.as_py() if lang.is_valid else UNKNOWN)
                size += len(piece)
                if size >= BLOCK_BYTES:
                    yield texts, langs
                    texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def _tallies(ranges: int, support: int):
    """Per block: the 32-bit names of its phrases by range of hashes, each at most ``support`` times."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for texts, langs in _blocks(batches):
            found, times = np.unique(np.concatenate([hashes for _, _, hashes in Words(texts, langs).phrases()]), return_counts=True)
            where, names = _range_and_name(found, ranges)
            order = np.argsort(where, kind="stable")
            where, names = (np.repeat(x[order], np.minimum(times[order], support)) for x in (where, names))
            edges = np.searchsorted(where, np.arange(ranges + 1))
            some = np.flatnonzero(np.diff(edges))
            yield pa.record_batch({"shard": pa.array(np.full(len(some), shard, np.int32)), "range": pa.array(some.astype(np.int32)),
                                   "names": pa.array([names[edges[r]:edges[r + 1]].tobytes() for r in some], pa.binary())})
    return tally


def _range_and_name(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(32)) % np.uint64(ranges), hashes.astype(np.uint32)


def _bits(names: np.ndarray, range_bits: int) -> Iterator[np.ndarray]:
    """Positions of the phrases' bits within the filter of their range, one array for each probe."""
    for probe in range(PROBES):
        yield _scrambled(names + (np.uint64(probe + 1) << np.uint64(32))) >> np.uint64(20) & np.uint64(range_bits - 1)


def _mine(support: int, range_bits: int):
    """The filter of the phrases that one shard holds ``support`` times, for one range."""
    def mine(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.sort(np.concatenate([np.frombuffer(names.as_py(), np.uint32) for batch in batches for names in batch.column("names")]))
        frequent = names[support - 1:][names[support - 1:] == names[:len(names) - support + 1]]
        held = np.zeros(range_bits, bool)
        for at in _bits(frequent.astype(np.uint64), range_bits):
            held[at] = True
        yield pa.record_batch({"range": pa.array([key[1].as_py()], pa.int32()), "bits": pa.array([np.packbits(held).tobytes()], pa.binary())})
    return mine


def _count(candidates, ranges: int, range_bits: int):
    """Per block: the phrases that pass the filter, as text, and how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = candidates.value
        for texts, langs in _blocks(batches):
            words = Words(texts, langs)
            yield _counts(langs, [""] * len(langs), 0, np.bincount(words.text, minlength=len(langs)))
            for length, first, hashes in words.phrases():
                hashes, at, times = np.unique(hashes, return_index=True, return_counts=True)
                where, names = _range_and_name(hashes, ranges)
                passed = np.arange(len(hashes))
                for bit in _bits(names.astype(np.uint64), range_bits):
                    place = where[passed] * np.uint64(range_bits) + bit[passed]
                    passed = passed[packed[place >> np.uint64(3)] & (np.uint8(128) >> (place & np.uint64(7)).astype(np.uint8)) > 0]
                starts = first[at[passed]]
                yield _counts([langs[i] for i in words.text[starts]], [words.written(i, length) for i in starts.tolist()],
                              length, times[passed])
    return count


def _counts(langs: list[str], phrases: list[str], length: int, times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.string()),
                            "words": pa.array(np.full(len(langs), length, np.int32)), "n": pa.array(times.astype(np.int64))})


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """(lang, phrase, words, n): phrases of one to LONGEST words that occur ``support`` times or more in a language.

    The empty phrase, of no words, stands for all words of the language.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "phrases")
    texts = docs.select("text", "lang")
    characters = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    ranges = 1 + characters // 2 // SHARDS // RANGE_PHRASES
    range_bits = RANGE_BITS
    while range_bits * ranges > FILTER_BITS and range_bits > 8:
        range_bits //= 2
    local = -(-support // SHARDS)
    mined = (texts.mapInArrow(_tallies(ranges, local), "shard int, range int, names binary")
             .groupBy("shard", "range").applyInArrow(_mine(local, range_bits), "range int, bits binary"))
    packed, width = np.zeros(ranges * range_bits // 8, np.uint8), range_bits // 8
    for at, bits in mined.toLocalIterator():
        packed[at * width:(at + 1) * width] |= np.frombuffer(bits, np.uint8)
    (texts.mapInArrow(_count(spark.sparkContext.broadcast(packed), ranges, range_bits), "lang string, phrase string, words int, n long")
     .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("words") == 0)).write.parquet(path))
    return spark.read.parquet(path)


def _part(first: int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words in each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into, ``n`` all words of
    the language. The score is a million times a * a / (l * r), rounded down, at the cut
    where that is least. A phrase goes if one longer phrase covers COVERED_PERCENT of it.

    A-Z count as a-z. Phrases end at punctuation and line breaks. Null and empty texts
    have no words; documents without a language are one of their own. Repeated rows count
    each; ties come in order of ``a``, then of the phrase.
    """
    counted = frequent_phrases(docs, support)
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counted.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("*", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "n": name}), ["lang", side])
    exact = {name: F.col(name).cast("decimal(13,0)") for name in ("a", "l", "r")}
    cuts = (cuts.withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"))
            .withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below")))
    scored = (cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = [F.struct(_part(first, length).alias("phrase"), (F.lit(length) < F.col("words")).alias("shorter"))
             for length in range(2, LONGEST) for first in range(1, LONGEST - length + 2)]
    longer = (phrases.where("words > 2").select("lang", "a", F.explode(F.array(*inner)).alias("inner")).where("inner.shorter")
              .groupBy("lang", F.col("inner.phrase").alias("phrase")).agg(F.max("a").alias("covered")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("covered").isNull() | (100 * F.col("covered") < COVERED_PERCENT * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(counted.where("words = 0").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
