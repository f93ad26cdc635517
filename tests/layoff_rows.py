"""Made-up layoff rows and helpers that compare tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from attrition.sources.tables import LAYOFFS_SCHEMA

TABLES = ("layoffs", "layoff_feed", "label_rules")

# The golden fixture: fourteen made-up raw rows exercising every cleaning rule.
GOLDEN_ROWS = [
    ("Acme", "Austin", "Retail", 100, "0.1", "1/5/2022", "Seed", "United States", 50),
    ("Acme", "Austin", "Retail", 100, "0.1", "1/5/2022", "Seed", "United States", 50),
    ("ACME", "Austin", "Retail", 100, "0.1", "1/5/2022", "Seed", "United States", 50),
    (" Acme", "Austin", "Retail", 100, "0.1", "1/5/2022", "Seed", "United States", 50),
    ("Acme", "Austin", "", 50, None, "03/07/2022", "Seed", "United States.", 50),
    ("Coinly", "Berlin", "CryptoCurrency", 100, "0.5", "3/20/2022", "Series B", "Germany", None),
    ("Coinly", "Berlin", "CryptoCurrency", 100, "0.5", "3/20/2022", "Series B", "Germany", None),
    ("Café", "Recife", "Food", 4, "1", "3/1/2022", "Seed", "Brazil", 2),
    ("Cafe", "Recife", None, 4, "0.2", "1/9/2023", "Seed", "Brazil", 2),
    ("Oyster", "Leeds", "HR", None, None, "2/1/2023", "Series A", "U.K.", 9),
    ("Oyster", "Leeds", None, 30, "1.0", "2/2/2023", "Series A", "U.K.", 9),
    ("Bally Labs", "Reno", None, None, "0.15", "4/1/2023", "Post-IPO", "United States..", 900),
    ("Ballyhoo", "Reno", "Media", 30, None, "2/3/2023", "Seed", "United States", None),
    ("Solo", "Oslo", None, 7, None, None, None, "Norway", None),
]


def layoffs_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, LAYOFFS_SCHEMA)


def layoffs_dir(spark: SparkSession, rows, folder: str) -> str:
    """Write ``rows`` as a layoffs table in ``folder`` and return the folder."""
    layoffs_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/layoffs.parquet")
    return folder


def duck(folder: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/**/*.parquet')"
                        if os.path.isdir(f"{folder}/{t}.parquet")
                        else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        return ("f", round(float(v), 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def bag(rows) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def tuples(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
