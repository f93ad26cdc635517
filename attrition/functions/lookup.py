"""Value lookups as column expressions: a simple CASE mapping and a pick by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(c: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Simple CASE: ``mapping[c]``, else ``default`` (NULL input included)."""
    expr = None
    for k, v in mapping.items():
        cond = c == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def pick_by_index(c: Column, names: Sequence[str]) -> Column:
    """The name at the 1-based position ``c`` reads as; NULL when out of range, not a number, or NULL."""
    return F.get(F.array(*[F.lit(n) for n in names]), c.try_cast("int") - F.lit(1))
