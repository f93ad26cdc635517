"""Declared schemas, schema-checked reads and table sinks.

Every input is read with its declared schema, never an inferred one.  Before
rows are read, the schema stored in the Parquet footers is compared with the
declaration, so a renamed column or a changed type fails the job up front
rather than surfacing later as NULLs or a cast error.

Sinks write to fresh folders under the session workspace and refuse to write
into the folder they read from.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from attrition.session import fresh_location
from attrition.sources.files import qualified

# The nine columns of a layoff event, in their declared order.
EVENT_COLUMNS = (
    "company",
    "location",
    "industry",
    "total_laid_off",
    "percentage_laid_off",
    "date",
    "stage",
    "country",
    "funds_raised_millions",
)

_EVENT_TYPES = {
    "total_laid_off": IntegerType(),
    "funds_raised_millions": IntegerType(),
}

LAYOFFS_SCHEMA = StructType(
    [StructField(c, _EVENT_TYPES.get(c, StringType()), True) for c in EVENT_COLUMNS]
)

NUMBERED_SCHEMA = StructType(LAYOFFS_SCHEMA.fields + [StructField("row_num", IntegerType(), True)])

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType(), True),
        StructField("event_ref", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("source", StringType(), True),
    ]
    + LAYOFFS_SCHEMA.fields
)

LABEL_RULES_SCHEMA = StructType(
    [
        StructField("rule_id", LongType(), True),
        StructField("match_column", StringType(), True),
        StructField("match_prefix", StringType(), True),
        StructField("target_column", StringType(), True),
        StructField("action", StringType(), True),
        StructField("value", StringType(), True),
    ]
)


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def check_schema(stored: StructType, declared: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless names, order and types agree (nullability aside)."""
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {stored.simpleString()} differs from declared "
            f"{declared.simpleString()}"
        )


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema matches.

    Only footers are read for the check; the row read then uses the declared
    schema, so no inference pass runs over the data.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layoffs snapshot: nine nullable columns, no key, repeats allowed."""
    return read_declared(spark, table_path(data_dir, "layoffs"), LAYOFFS_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving layoff reports, one row per delivery (deliveries can repeat)."""
    return read_declared(spark, table_path(data_dir, "layoff_feed"), FEED_SCHEMA)


def read_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardization rules: prefix tests and the change each makes."""
    return read_declared(spark, table_path(data_dir, "label_rules"), LABEL_RULES_SCHEMA)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``df`` matched to ``schema`` by position and cast to its types."""
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"cannot match {len(df.columns)} columns to {len(schema.fields)} by position"
        )
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def write_table(df: DataFrame, location: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``location`` and return the stored table.

    Overwriting a folder that ``df`` reads from is refused.
    """
    if mode == "overwrite":
        target = qualified(df.sparkSession, location)
        files = (qualified(df.sparkSession, unquote(f)) for f in df.inputFiles())
        if any(f == target or f.startswith(target + "/") for f in files):
            raise ValueError(f"refusing to write {location}: it is an input of the same job")
    df.write.mode(mode).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_table(spark: SparkSession, schema: StructType, name: str) -> str:
    """Create an empty table with the declared, nullable columns; return its location."""
    nullable = StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
    location = fresh_location(spark, name)
    spark.createDataFrame([], nullable).write.parquet(location)
    return location


def empty_like(df: DataFrame, name: str = "empty_like") -> DataFrame:
    """Create an empty table shaped exactly like ``df`` and read it back (zero rows)."""
    spark = df.sparkSession
    location = create_table(spark, df.schema, name)
    return spark.read.schema(df.schema).parquet(location)


def append_to(df: DataFrame, location: str, schema: StructType) -> DataFrame:
    """Append ``df``'s rows, matched by position, to the table at ``location``."""
    conform(df, schema).write.mode("append").parquet(location)
    return df.sparkSession.read.schema(schema).parquet(location)


def stage_copy(raw: DataFrame, name: str = "layoffs_staging") -> DataFrame:
    """Copy every raw row, unchanged, into a new staging table and return it.

    The staging table is created first with the input's schema, then all rows
    are appended by position.  The input files are never touched.
    """
    spark = raw.sparkSession
    location = create_table(spark, raw.schema, name)
    return append_to(raw, location, raw.schema)
