"""Vectors with whole-number components, on which sums and products are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 15       # magnitude of a component; beyond it, sums of products could exceed 64 bits


def sound(vector: Column | str) -> Column:
    """Whether a vector can be used: not null or empty, no component null, non-finite or beyond LARGEST."""
    within = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))
    return F.coalesce(within & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) of each component, which is taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
