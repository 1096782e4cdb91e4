"""Byte-level BPE: text to token ids and back, with the ranks of a public vocabulary.

A text is cut into pre-tokens by a split pattern and each pre-token is merged on its own.
The next merge comes from a rank queue: one bucket of linked-list positions per merge rank,
and a hierarchical bitmap over the ranks that finds the lowest non-empty bucket with two
find-first-set steps. Entries whose pair has changed since they were queued are skipped when
they come up. A bucket is merged in one go, so a merge costs less the more alike pairs there
are: in a pre-token of a million letters, or in the many pre-tokens of a batch of texts.

Token ids travel as little-endian unsigned 32-bit integers in one binary value,
the layout training jobs read from disk.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The split pattern the byte-level rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_END = regex.compile(r"(?<=\S)(?=\s)")

CACHED_PIECES, CACHED_CHARACTERS = 400_000, 8_000_000      # pre-tokens a worker keeps before it starts anew
PART = 1 << 18              # characters of a text, or bytes of its ids, in work at a time
BATCH_BYTES = 4 << 20       # text in one batch of results, unless a single text is longer


class RankQueue:
    """Positions in buckets by merge rank; the bucket of the lowest rank comes first.

    Two levels of words cover the ranks, 256 to a word: the lowest bit set in the top word
    leads to the word whose lowest bit is the next rank.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((n_ranks >> 8) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Queue each position by its rank; a negative rank is none."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            else:
                self.buckets[rank] = [positions[start:end]]
                self.words[rank >> 8] |= 1 << (rank & 255)
                self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order; the queue must not be empty."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))


class Merger:
    """Merges pre-tokens by the ranks of one vocabulary, many of them at once.

    All pre-tokens lie in one linked list, with a gap after each. The next rank's bucket is
    merged as a whole, from left to right where its pairs overlap. Pre-tokens don't touch, so
    each sees its own merges in the order of their ranks.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=0) + 1
        self._of_byte = np.array([ranks.get(bytes([b]), self.size) for b in range(256)])
        # Every way to put a token together from two others.
        pairs = sorted((ranks[token[:i]] * (self.size + 1) + ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self._pairs, self._ranks = np.array([*pairs, (np.iinfo(np.int64).max, -1)], np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * (self.size + 1) + right
        at = self._pairs.searchsorted(pair)
        return np.where(self._pairs[at] == pair, self._ranks[at], -1)

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``pieces`` in a row, and how many each has; no piece may be empty."""
        ends = np.cumsum([len(piece) for piece in pieces])
        n = int(ends[-1])
        ids = np.append(self._of_byte[np.frombuffer(b"".join(pieces), np.uint8)], self.size)    # position n stands for a gap
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends[:-1]] = after[n] = before[0] = n
        pair = self._rank(ids, ids[after])       # rank of the token here joined with the next
        alive, queue = np.ones(n + 1, bool), RankQueue(self.size)
        queue.push(pair, np.arange(n + 1))
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]           # the others have changed since
            if len(at) > 1 and (overlaps := after[at[:-1]] == at[1:]).any():
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, place))
                at = at[(place - run) % 2 == 0]
            if not len(at):
                continue
            joined = after[at]
            end = after[joined]
            ids[at], after[at], before[end], pair[joined], alive[joined] = rank, end, at, -1, False
            changed = np.concatenate([at, before[at]])
            pair[changed] = ranks = self._rank(ids[changed], ids[after[changed]])
            queue.push(ranks, changed)
        return ids[:n][alive[:n]], np.add.reduceat(alive[:n], np.append(0, ends[:-1]), dtype=np.int64)


class _Pieces(dict):
    """Numbers of pre-tokens, and the ids of those merged so far. New ones wait until ``merge``."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks, self._merger = ranks, Merger(ranks)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self._waiting: list[bytes] = []
        self.characters, self.ids, self.start = 0, np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self._waiting.append(piece.encode())
        self.characters += len(piece)
        return number

    def merge(self) -> None:
        if self._waiting:
            whole = [self._ranks.get(piece) for piece in self._waiting]
            ids, lengths = self._merger(self._waiting)
            # A pre-token that is a token is never taken apart.
            single = np.array([rank is not None for rank in whole])
            kept = ~np.repeat(single, lengths)
            first = np.cumsum(lengths) - lengths
            kept[first[single]] = True
            ids[first[single]] = [rank for rank in whole if rank is not None]
            self.ids = np.concatenate([self.ids, ids[kept].astype("<u4")])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.where(single, 1, lengths))])
            self._waiting = []

    def packed(self, numbers: array) -> bytes:
        return _runs(self.ids, self.start, np.frombuffer(numbers, np.int32))


def _runs(values: np.ndarray, start: np.ndarray, chosen: np.ndarray) -> bytes:
    """The ``chosen`` runs of ``values`` one after another; run k lies from start[k] to start[k + 1]."""
    first, length = start[chosen], start[chosen + 1] - start[chosen]
    end = np.cumsum(length)
    return values[np.repeat(first - end + length, length) + np.arange(end[-1] if len(end) else 0)].tobytes()


class ByteCoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pieces = _Pieces(ranks)
        self._split = regex.compile(pattern).findall
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes, self._start = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. Their new pre-tokens are merged together, so pass many texts at once."""
        if len(self._pieces) > CACHED_PIECES or self._pieces.characters > CACHED_CHARACTERS:
            self._pieces.forget()
        numbers = []
        for text in texts:
            numbers.append(array("i"))
            for part in _parts(text):
                numbers[-1].extend(map(self._pieces.__getitem__, self._split(part)))
        self._pieces.merge()
        return [self._pieces.packed(found) for found in numbers]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(_runs(self._bytes, self._start, np.frombuffer(ids[at:at + PART], "<u4")) for at in range(0, len(ids), PART))


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PART`` characters, cut only where a pre-token ends anyway.

    White space after anything else always starts a new pre-token.
    """
    start = 0
    while len(text) - start > PART and (cut := _WORD_END.search(text, start + PART)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _coder(content: bytes, pattern: str) -> ByteCoder:
    return ByteCoder(parse_ranks(content), pattern)


class BytePairs:
    """Encodes tables of documents with one rank file.

    ``rank_file`` is read once, by the driver, and broadcast: a vocabulary is about a
    megabyte and does not grow with the data.
    """

    def __init__(self, spark: SparkSession, rank_file: str | os.PathLike, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())
        self._pattern = pattern

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
        """``docs`` with the packed token ids of the ``text`` column and, if named, the UTF-8 bytes decoded from them.

        A null or empty text has no ids and decodes to no bytes. Columns that have the
        results' names are replaced; all others, and repeated rows, stay as they are.
        """
        if decoded is None:
            return self._with(docs, text, [ids], lambda coder, texts: [coder.encode([x or "" for x in texts])])

        def both(coder: ByteCoder, texts: list[str | None]) -> list[list[bytes]]:
            packed = coder.encode([x or "" for x in texts])
            return [packed, [coder.decode(x) for x in packed]]
        return self._with(docs, text, [ids, decoded], both)

    def decode(self, docs: DataFrame, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
        """``docs`` with the UTF-8 bytes that a column of packed token ids stands for; null gives no bytes."""
        return self._with(docs, ids, [decoded], lambda coder, packed: [[coder.decode(x or b"") for x in packed]])

    def _with(self, docs: DataFrame, source: str, results: list[str], work: Callable[[ByteCoder, list], list[list[bytes]]]) -> DataFrame:
        kept, ranks, pattern = [c for c in docs.columns if c not in results], self._ranks, self._pattern

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = _coder(ranks.value, pattern)
            for part in chain.from_iterable(_small_batches(batch, source) for batch in batches):
                columns = work(coder, part[source].to_pylist())
                yield pa.record_batch([part[c] for c in kept] + [pa.array(c, pa.binary()) for c in columns], [*kept, *results])

        return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, T.BinaryType()) for c in results]))


def _small_batches(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold about ``BATCH_BYTES`` of ``column``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("i8")
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
