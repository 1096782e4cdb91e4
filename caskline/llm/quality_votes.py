"""Scoring document quality by the labels of the nearest labelled documents.

A document is described by its byte trigrams, hashed to a fixed number of buckets.
A singular value decomposition over a bounded sample of labelled documents turns
them into short latent-semantic vectors. The vectors and labels of the sample are
broadcast; every document is compared with all of them by exact cosines, a block of
documents at a time, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048          # of hashed trigrams
DIMENSIONS = 64         # of the latent vectors
SAMPLE_ROWS = 4000      # labelled documents that are fitted and broadcast, at most
NEIGHBOURS = 15
BLOCK_ROWS = 512        # documents compared at a time

_MIX = np.uint32(2654435761)


def trigram_profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; all zero for fewer than three bytes.

    The squares add up to one, whatever the length of the text.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    wide = data.astype(np.uint32)
    grams = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    counts = np.bincount((grams * _MIX) >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(counts / (len(data) - 2), dtype=np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)


@dataclass(frozen=True)
class QualityVotes:
    """A fitted classifier of about a megabyte."""

    centre: np.ndarray      # mean profile
    axes: np.ndarray        # BUCKETS x dimensions
    vectors: np.ndarray     # labelled documents, unit length
    labels: np.ndarray      # 0 or 1

    @staticmethod
    def fit(profiles: np.ndarray, labels: np.ndarray) -> QualityVotes:
        centre = profiles.mean(axis=0)
        shifted = profiles - centre
        _, axes = np.linalg.eigh(shifted.T @ shifted)
        axes = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS])
        return QualityVotes(centre, axes, _unit(shifted @ axes), labels.astype(np.float32))

    def score(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted share of the label 1 among the nearest neighbours; 0 for an empty profile."""
        cosines = _unit((profiles - self.centre) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
        scores = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(profiles.any(axis=1), np.clip(scores, 0, 1), 0).astype(float)


def _profiles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([trigram_profile(text).tobytes() for text in batch.to_pylist()], pa.binary())


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityVotes:
    """Fit on the texts of ``docs`` (doc_id, text) with ``labels`` (doc_id, quality), the quality being 0 or 1.

    At most ``sample_rows`` labels are used, those with the smallest hashes of their
    doc_id, so the driver holds as much for any corpus, and only their texts are moved.
    Labels of other values don't count. Without any labelled document every text scores 0.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select(F.arrow_udf(_profiles, "binary")("text").alias("profile"), "quality").toArrow()
    if not rows.num_rows:
        return QualityVotes.fit(np.zeros((1, BUCKETS), np.float32), np.zeros(1))
    profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return QualityVotes.fit(profiles, rows["quality"].to_numpy())


def quality_score(spark, model: QualityVotes, text: Column | str) -> Column:
    """Score of each text from 0 to 1; higher means that label 1 is likelier. Null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = [shared.value.score(np.stack([trigram_profile(text) for text in
                                                   batch[at:at + BLOCK_ROWS].to_pylist()]))
                      for at in range(0, len(batch), BLOCK_ROWS)]
            yield pa.array(np.concatenate(scores or [np.empty(0)]), pa.float64())

    return F.arrow_udf(score, "double")(text)
