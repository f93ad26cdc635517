"""Generic filters, sorts and lookups on small built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from attrition.functions.lookup import map_values, pick_by_index


def companies(df):
    return [r.company for r in df.collect()]


def test_lookups(spark):
    df = spark.createDataFrame([("01",), ("12",), ("13",), ("x",), (None,)], "m string")
    got = df.select(map_values(F.col("m"), {"01": "January", "12": "December"}, "---").alias("a"),
                    pick_by_index(F.col("m"), ["January"] + ["?"] * 10 + ["December"]).alias("b")).collect()
    assert [tuple(r) for r in got] == [("January", "January"), ("December", "December"), ("---", None), ("---", None), ("---", None)]
