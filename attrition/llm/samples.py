"""Bounded training samples and stable random choices by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def bounded_sample(rows: DataFrame, limit: int, key: str) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``, the same on every run."""
    total = rows.select(key).count()
    return rows if total <= limit else rows.filter(unit_hash(key, seed=11) < limit / total)
