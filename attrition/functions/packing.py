"""Rows packed for a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

_PACKED = "_packed"


def repartition_packed(df: DataFrame, *by: str) -> DataFrame:
    """``df`` repartitioned by the columns ``by``, while its other texts and whole numbers travel as one text.

    A column of its own takes eight bytes or more in a shuffled row, however short its value: rows of
    short values take about two thirds of the room when packed.  Every value, NULL included, comes back as it was.
    """
    plain = {f.name: f.dataType for f in df.schema if isinstance(f.dataType, (StringType, IntegerType, LongType)) and f.name not in by}
    values = F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in plain]))
    sent = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in plain], values.alias(_PACKED)).repartition(*by)
    sent = sent.withColumn(_PACKED, F.from_json(_PACKED, "array<string>"))
    at = {c: i for i, c in enumerate(plain)}
    return sent.select(*[F.col(_PACKED)[at[c]].cast(plain[c]).alias(c) if c in at else F.col(f"`{c}`") for c in df.columns])
