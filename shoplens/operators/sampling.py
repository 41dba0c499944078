"""Repeatable samples and splits that keep groups whole.

Rows are chosen by a hash of a key column's text, not by a random draw, so
the choice depends only on the key: every line of an invoice goes the same
way, and reruns on any partitioning give the same rows. The hash is a
per-row expression, so sampling needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col

_BUCKETS = 1 << 32


def key_fraction(key: Column | str) -> Column:
    """A number in [0, 1) from the MD5 of the key text, uniform over keys."""
    first_32_bits = F.conv(F.substring(F.md5(as_col(key).cast("string")), 1, 8), 16, 10)
    return first_32_bits.cast("double") / F.lit(float(_BUCKETS))


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Rows whose key falls in the first ``fraction`` of the hash range."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    return df.where(key_fraction(key) < F.lit(fraction))


def split_by_key(df: DataFrame, key: str, weights: Sequence[float], name: str = "part") -> DataFrame:
    """Label each row with a part number so parts get about ``weights`` of the keys.

    Weights are normalised to sum to 1; part ``i`` takes the keys whose hash
    falls in the ``i``-th slice of [0, 1).
    """
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative and not all zero")
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = key_fraction(key)
    part = None
    for i, b in enumerate(bounds):
        part = F.when(u < F.lit(b), F.lit(i)) if part is None else part.when(u < F.lit(b), F.lit(i))
    last = F.lit(len(weights) - 1)
    return df.withColumn(name, last if part is None else part.otherwise(last))
