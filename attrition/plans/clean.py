"""The cleaning plan: raw layoff rows to the clean table every report reads.

Stages run in a fixed order, and the order matters: duplicates are removed
before text is standardized (so standardizing can create new equal rows), the
company is trimmed before industries are filled from peers (so ' Acme' and
'Acme' are peers), and rows donate their industry before measureless rows are
deleted.

Every stage is a pure DataFrame transformation; the chain is lazy and
Catalyst collapses the row-level stages into the projections around the two
shuffling stages (deduplication and the peer fill).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.dates import ISO_SHAPE
from attrition.functions.text import blank_to_null, starts_with_ci, strip_trailing, trim_spaces
from attrition.operators import cleaning as C
from attrition.operators.numbering import deduplicate
from attrition.session import materialize

# Standardization constants of the cleaning script:
# industries starting with 'crypt' become 'Crypto';
# countries starting with 'United Stat' lose trailing '.';
# companies starting with 'bally' get the industry 'Travel'.
CRYPTO_PREFIX, CRYPTO_LABEL = "crypt", "Crypto"
US_PREFIX, US_STRIP = "United Stat", "."
BALLY_PREFIX, BALLY_INDUSTRY = "bally", "Travel"

MEASURES = ["total_laid_off", "percentage_laid_off"]

# Stage names in order; stage k is the table after step k of the cleaning.
STAGES = (
    "raw",
    "deduped",
    "trimmed",
    "industry_canon",
    "country_canon",
    "dated",
    "blanks_nulled",
    "filled",
    "pruned",
    "patched",
)

_STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "deduped": deduplicate,
    "trimmed": lambda df: C.trim_column(df, "company"),
    "industry_canon": lambda df: C.canonicalize_prefix(df, "industry", CRYPTO_PREFIX, CRYPTO_LABEL),
    "country_canon": lambda df: C.strip_trailing_where(df, "country", US_STRIP, US_PREFIX),
    "dated": lambda df: C.parse_dates(df, "date"),
    "blanks_nulled": lambda df: C.blank_to_null(df, "industry"),
    "filled": lambda df: C.fill_from_peers(df, "company", "industry"),
    "pruned": lambda df: C.drop_all_null(df, MEASURES),
    "patched": lambda df: C.patch_where(df, "company", BALLY_PREFIX, "industry", BALLY_INDUSTRY),
}


def clean_until(raw: DataFrame, last_step: int) -> DataFrame:
    """The raw table after cleaning steps 1..``last_step`` (0 returns ``raw``)."""
    if not 0 <= last_step < len(STAGES):
        raise ValueError(f"step must be 0..{len(STAGES) - 1}, got {last_step}")
    df = raw
    for stage in STAGES[1 : last_step + 1]:
        df = _STEPS[stage](df)
    return df


def standardize_typed(rows: DataFrame) -> DataFrame:
    """Steps 2-4 and 6, which look at one row at a time, over rows whose date is already a day."""
    df = rows
    for name in ("trimmed", "industry_canon", "country_canon", "blanks_nulled"):
        df = _STEPS[name](df)
    return df


def complete_typed(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Steps 7-9 over standardized rows: fill industries from peers, drop measureless rows, patch.

    With ``within``, rows that lie together by those columns still do so afterwards.
    """
    df = C.fill_from_peers(rows, "company", "industry", within)
    for name in ("pruned", "patched"):
        df = _STEPS[name](df)
    return df


def clean_deduplicated(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Steps 2-9 over rows that hold no duplicates; ``within`` as in :func:`complete_typed`."""
    df = rows
    for name in STAGES[STAGES.index("trimmed") : STAGES.index("filled")]:
        df = _STEPS[name](df)
    return complete_typed(df, within)


def clean_table(raw: DataFrame) -> DataFrame:
    """All nine cleaning steps; fails on date text that is not month/day/year."""
    return clean_until(raw, len(STAGES) - 1)


def clean_table_stored(raw: DataFrame) -> DataFrame:
    """The same table, with the first six steps stored: the peer fill reads its input three times."""
    return complete_typed(materialize(clean_until(raw, STAGES.index("blanks_nulled")), "layoffs_standard"))


def stage(raw: DataFrame, name: str) -> DataFrame:
    """The table after the named stage."""
    return clean_until(raw, STAGES.index(name))


def _changed(before, after):
    return (~before.eqNullSafe(after)).cast("long")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows left after each stage and rows each stage changed or removed.

    One pass: the deduplicated rows carry their group sizes (so the raw count
    comes for free), each row-level step records whether it changed the row,
    and a single aggregation counts everything.  The rows are stored before the
    peer fill, which reads its input three times.
    """
    d = deduplicate(raw, with_group_size="_group_rows")
    x = d.withColumn("_c2", _changed(F.col("company"), trim_spaces("company")))
    x = x.withColumn("company", trim_spaces("company"))
    ind3 = F.when(starts_with_ci("industry", CRYPTO_PREFIX), F.lit(CRYPTO_LABEL)).otherwise(F.col("industry"))
    x = x.withColumn("_c3", _changed(F.col("industry"), ind3)).withColumn("industry", ind3)
    cty4 = F.when(starts_with_ci("country", US_PREFIX), strip_trailing("country", US_STRIP)).otherwise(
        F.col("country")
    )
    x = x.withColumn("_c4", _changed(F.col("country"), cty4)).withColumn("country", cty4)
    x = x.withColumn(
        "_c5", (F.col("date").isNotNull() & ~F.col("date").rlike(ISO_SHAPE)).cast("long")
    )
    x = C.parse_dates(x, "date")
    x = x.withColumn("_c6", _changed(F.col("industry"), blank_to_null("industry"))).withColumn(
        "industry", blank_to_null("industry")
    )
    x = x.withColumn("_was_missing", F.col("industry").isNull())
    x = C.fill_from_peers(materialize(x, "layoffs_audited"), "company", "industry")
    x = x.withColumn("_c7", (F.col("_was_missing") & F.col("industry").isNotNull()).cast("long"))
    x = x.withColumn("_dropped", (F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull()))
    patched = F.when(starts_with_ci("company", BALLY_PREFIX), F.lit(BALLY_INDUSTRY)).otherwise(F.col("industry"))
    x = x.withColumn("_c9", F.when(~F.col("_dropped"), _changed(F.col("industry"), patched)).otherwise(0))

    totals = x.agg(
        F.coalesce(F.sum("_group_rows"), F.lit(0)).cast("long").alias("raw"),
        F.count(F.lit(1)).alias("deduped"),
        *[F.coalesce(F.sum(f"_c{k}"), F.lit(0)).cast("long").alias(f"c{k}") for k in (2, 3, 4, 5, 6, 7, 9)],
        F.coalesce(F.sum(F.col("_dropped").cast("long")), F.lit(0)).alias("c8"),
    )
    kept = F.col("deduped") - F.col("c8")
    rows = [
        (0, "raw", F.col("raw"), F.lit(0).cast("long")),
        (1, "deduped", F.col("deduped"), F.col("raw") - F.col("deduped")),
        (2, "trimmed", F.col("deduped"), F.col("c2")),
        (3, "industry_canon", F.col("deduped"), F.col("c3")),
        (4, "country_canon", F.col("deduped"), F.col("c4")),
        (5, "dated", F.col("deduped"), F.col("c5")),
        (6, "blanks_nulled", F.col("deduped"), F.col("c6")),
        (7, "filled", F.col("deduped"), F.col("c7")),
        (8, "pruned", kept, F.col("c8")),
        (9, "patched", kept, F.col("c9")),
    ]
    structs = [
        F.struct(
            F.lit(n).cast("int").alias("stage_no"),
            F.lit(s).alias("stage"),
            r.cast("long").alias("rows"),
            c.cast("long").alias("changed"),
        )
        for n, s, r, c in rows
    ]
    return totals.select(F.inline(F.array(*structs)))


# Reference SQL (DuckDB dialect) for the cleaning stages, used by the test
# suite to check the Spark plan on the same tables.  Case- and accent-blind
# comparison is written lower(strip_accents(x)), binary order is the default
# string order, and NULLs sort first as in Spark.
def _ci_sql(c: str) -> str:
    return f"lower(strip_accents({c}))"


# The nine event columns, binary order over them (NULLs first), and their fold keys, as DuckDB SQL.
EVENT_COLUMNS_SQL = (
    'company, location, industry, total_laid_off, percentage_laid_off, "date", stage, country, '
    "funds_raised_millions"
)
_TEXT = {"company", "location", "industry", "percentage_laid_off", "date", "stage", "country"}
_COLS = [c.strip() for c in EVENT_COLUMNS_SQL.split(",")]


def _key_sql(c: str) -> str:
    bare = c.strip('"')
    return _ci_sql(c) if bare in _TEXT else c


BINARY_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in _COLS)
FOLDED_KEYS_SQL = ", ".join(_key_sql(c) for c in _COLS)

# The full-row duplicate ordinal of raw rows.
ROW_NUMBER_FULL_KEY_SQL = (
    f"SELECT {EVENT_COLUMNS_SQL}, CAST(row_number() OVER (PARTITION BY {FOLDED_KEYS_SQL} ORDER BY {BINARY_ORDER_SQL}) AS INTEGER)"
    " AS row_num FROM layoffs"
)

_MDY = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"

# Each stage as a CTE over the previous one; CLEAN_STAGE_CTES[k] names the table after step k.
_CTE_BODIES = [
    ("s0", "SELECT * FROM layoffs"),
    ("s1", f"SELECT {EVENT_COLUMNS_SQL} FROM ({ROW_NUMBER_FULL_KEY_SQL}) WHERE row_num = 1"),
    (
        "s2",
        "SELECT trim(company, ' ') AS company, location, industry, total_laid_off, percentage_laid_off, "
        '"date", stage, country, funds_raised_millions FROM s1',
    ),
    (
        "s3",
        "SELECT company, location, CASE WHEN lower(strip_accents(industry)) LIKE 'crypt%' THEN 'Crypto' "
        'ELSE industry END AS industry, total_laid_off, percentage_laid_off, "date", stage, country, '
        "funds_raised_millions FROM s2",
    ),
    (
        "s4",
        'SELECT company, location, industry, total_laid_off, percentage_laid_off, "date", stage, '
        "CASE WHEN lower(strip_accents(country)) LIKE 'united stat%' THEN rtrim(country, '.') ELSE country END "
        "AS country, funds_raised_millions FROM s3",
    ),
    (
        "s5",
        "SELECT company, location, industry, total_laid_off, percentage_laid_off, "
        f'CASE WHEN "date" IS NULL THEN NULL WHEN regexp_full_match("date", {_MDY}) '
        "THEN CAST(strptime(\"date\", '%m/%d/%Y') AS DATE) "
        "ELSE CAST(error('date text is not month/day/year') AS DATE) END AS \"date\", "
        "stage, country, funds_raised_millions FROM s4",
    ),
    (
        "s6",
        "SELECT company, location, nullif(industry, '') AS industry, total_laid_off, percentage_laid_off, "
        '"date", stage, country, funds_raised_millions FROM s5',
    ),
    (
        "s7",
        "SELECT s6.company, s6.location, coalesce(s6.industry, d.donor) AS industry, s6.total_laid_off, "
        's6.percentage_laid_off, s6."date", s6.stage, s6.country, s6.funds_raised_millions FROM s6 '
        "LEFT JOIN (SELECT lower(strip_accents(company)) AS k, min(industry) AS donor FROM s6 "
        "WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1) d "
        "ON lower(strip_accents(s6.company)) = d.k",
    ),
    ("s8", "SELECT * FROM s7 WHERE NOT (total_laid_off IS NULL AND percentage_laid_off IS NULL)"),
    (
        "s9",
        "SELECT company, location, CASE WHEN lower(strip_accents(company)) LIKE 'bally%' THEN 'Travel' "
        'ELSE industry END AS industry, total_laid_off, percentage_laid_off, "date", stage, country, '
        "funds_raised_millions FROM s8",
    ),
]


def stage_sql(step: int) -> str:
    """A DuckDB query returning the layoffs table after cleaning steps 1..``step``."""
    ctes = ", ".join(f"{n} AS ({body})" for n, body in _CTE_BODIES[: step + 1])
    return f"WITH {ctes} SELECT * FROM s{step}"


def with_clean_sql(body: str, step: int = 9, name: str = "clean") -> str:
    """Wrap a query over ``name`` so that ``name`` is the table after ``step`` cleaning steps."""
    return f"WITH {name} AS ({stage_sql(step)}) {body}"


# The clean table.
CLEAN_LAYOFFS_SQL = stage_sql(9)
