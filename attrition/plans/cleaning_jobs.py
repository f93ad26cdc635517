"""Jobs for the cleaning steps: stage, number, deduplicate, standardize, fill, prune.

Each job reads the raw layoffs table from a folder with its declared schema
and returns the table after the steps it names.  Jobs that create tables
(staging copies, the numbered table, the clean table) write them to fresh
folders under the session workspace and return what was stored.

Beside each job is its reference SQL (DuckDB dialect over a view named
``layoffs``), run by the test suite to check the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.dates import parse_mdy
from attrition.functions.text import ci, trim_spaces
from attrition.operators import cleaning as C
from attrition.operators.aggregates import count_distinct_ci
from attrition.operators.filters import filter_all_null, filter_missing, filter_prefix
from attrition.operators.numbering import deduplicate, number_rows, surplus_copies
from attrition.operators.rules import apply_rules
from attrition.plans.clean import (
    EVENT_COLUMNS_SQL,
    BINARY_ORDER_SQL,
    FOLDED_KEYS_SQL,
    BALLY_PREFIX,
    ROW_NUMBER_FULL_KEY_SQL,
    clean_table,
    clean_until,
    cleaning_audit as audit_stages,
    stage_sql,
    with_clean_sql,
)
from attrition.session import fresh_location
from attrition.sources.tables import (
    NUMBERED_SCHEMA,
    append_to,
    create_table,
    empty_like,
    read_label_rules,
    read_layoffs,
    stage_copy,
    write_table,
)

RAW_SQL = "SELECT * FROM layoffs"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_layoffs(spark, data_dir)


# --- reading and staging ----------------------------------------------------


def scan_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the declared nine-column schema; fails if the stored schema differs."""
    return _raw(spark, data_dir)


SCAN_LAYOFFS_SQL = RAW_SQL


def empty_like_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new empty table shaped exactly like the raw table, read back (zero rows)."""
    return empty_like(_raw(spark, data_dir), "layoffs_empty")


EMPTY_LIKE_LAYOFFS_SQL = "SELECT * FROM layoffs WHERE false"


def stage_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A staging copy of every raw row, unchanged, in a new table; the input stays intact."""
    return stage_copy(_raw(spark, data_dir))


STAGE_LAYOFFS_SQL = RAW_SQL


def numbered_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new typed table holding every raw row with its full-row duplicate ordinal."""
    raw = _raw(spark, data_dir)
    location = create_table(spark, NUMBERED_SCHEMA, "layoffs_numbered")
    numbered = number_rows(raw, list(raw.columns), "row_num")
    return append_to(numbered, location, NUMBERED_SCHEMA)


NUMBERED_STAGING_SQL = ROW_NUMBER_FULL_KEY_SQL


# --- numbering and duplicates -----------------------------------------------


def row_number_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row numbered 1..N in binary order of its columns, independent of partitioning."""
    return number_rows(_raw(spark, data_dir), [], "row_num")


ROW_NUMBER_GLOBAL_SQL = f"SELECT *, CAST(row_number() OVER (ORDER BY {BINARY_ORDER_SQL}) AS INTEGER) AS row_num FROM layoffs"


def row_number_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows numbered within each company (ignoring case and accents)."""
    return number_rows(_raw(spark, data_dir), ["company"], "row_num")


ROW_NUMBER_BY_COMPANY_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY lower(strip_accents(company)) "
    f"ORDER BY {BINARY_ORDER_SQL}) AS INTEGER) AS row_num FROM layoffs"
)

PARTIAL_KEY = ["company", "industry", "total_laid_off", "percentage_laid_off", "date"]


def row_number_partial_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows numbered within groups sharing company, industry, both measures and date."""
    return number_rows(_raw(spark, data_dir), PARTIAL_KEY, "row_num")


ROW_NUMBER_PARTIAL_KEY_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY lower(strip_accents(company)), "
    "lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)), "
    f'lower(strip_accents("date")) ORDER BY {BINARY_ORDER_SQL}) AS INTEGER) AS row_num FROM layoffs'
)


def row_number_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows numbered within groups equal on all nine columns: the duplicate ordinal."""
    raw = _raw(spark, data_dir)
    return number_rows(raw, list(raw.columns), "row_num")


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus copies deduplication deletes, with their ordinal 2..n."""
    return surplus_copies(_raw(spark, data_dir))


FIND_DUPLICATES_SQL = f"SELECT * FROM ({ROW_NUMBER_FULL_KEY_SQL}) WHERE row_num > 1"


def dedupe_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per full-row duplicate group: the group's smallest row in binary order."""
    return deduplicate(_raw(spark, data_dir))


DEDUPE_LAYOFFS_SQL = stage_sql(1)


def rededupe_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table without the duplicates that standardizing created."""
    return deduplicate(clean_table(_raw(spark, data_dir)))


FOLDED_CLEAN_KEYS_SQL = FOLDED_KEYS_SQL.replace('lower(strip_accents("date"))', '"date"')
REDEDUPE_CLEAN_SQL = with_clean_sql(
    f"SELECT {EVENT_COLUMNS_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY {FOLDED_CLEAN_KEYS_SQL} ORDER BY {BINARY_ORDER_SQL}) "
    "AS rn FROM clean) WHERE rn = 1"
)


# --- standardizing text -----------------------------------------------------


def trim_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated company name beside its form without outer spaces."""
    deduped = clean_until(_raw(spark, data_dir), 1)
    return deduped.select("company", trim_spaces("company").alias("trimmed_company"))


TRIM_PREVIEW_SQL = with_clean_sql("SELECT company, trim(company, ' ') AS trimmed_company FROM clean", step=1)


def trim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with outer spaces removed from company names."""
    return clean_until(_raw(spark, data_dir), 2)


TRIM_COMPANY_SQL = stage_sql(2)


def count_distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct industry labels before standardization (variants and '' counted, NULL not)."""
    return count_distinct_ci(clean_until(_raw(spark, data_dir), 1), "industry", "unique_industry_count")


COUNT_DISTINCT_INDUSTRIES_SQL = with_clean_sql(
    "SELECT count(DISTINCT lower(strip_accents(industry))) AS unique_industry_count FROM clean", step=1
)


def canonicalize_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crypto industry spelling mapped to 'Crypto'."""
    return clean_until(_raw(spark, data_dir), 3)


CANONICALIZE_CRYPTO_SQL = stage_sql(3)


def strip_country_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing periods removed from United States country names only."""
    return clean_until(_raw(spark, data_dir), 4)


STRIP_COUNTRY_PERIODS_SQL = stage_sql(4)


# --- dates ------------------------------------------------------------------

_MDY_SQL = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def parse_date_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date text beside the date it names (NULL when it names none); never fails."""
    rows = clean_until(_raw(spark, data_dir), 4)
    return rows.select("date", parse_mdy("date").alias("default_sql_date_format_YYYY_MM_DD"))


PARSE_DATE_PREVIEW_SQL = with_clean_sql(
    f'SELECT "date", CASE WHEN regexp_full_match("date", {_MDY_SQL}) THEN '
    "CAST(try_strptime(\"date\", '%m/%d/%Y') AS DATE) END AS default_sql_date_format_YYYY_MM_DD FROM clean",
    step=4,
)


def normalize_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text rewritten as ISO 'yyyy-MM-dd' text; text that is not a date fails the job."""
    return C.normalize_date_text(clean_until(_raw(spark, data_dir), 4), "date")


NORMALIZE_DATE_TEXT_SQL = with_clean_sql(
    'SELECT company, location, industry, total_laid_off, percentage_laid_off, strftime("date", \'%Y-%m-%d\') '
    'AS "date", stage, country, funds_raised_millions FROM clean',
    step=5,
)


def retype_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO date text turned into a date column at the same position."""
    return C.retype_date(normalize_date_text(spark, data_dir), "date")


RETYPE_DATE_SQL = stage_sql(5)


# --- missing values ---------------------------------------------------------


def rows_missing_both_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with neither a headcount nor a percentage (the rows pruning deletes)."""
    return filter_all_null(clean_until(_raw(spark, data_dir), 5), ["total_laid_off", "percentage_laid_off"])


ROWS_MISSING_BOTH_MEASURES_SQL = with_clean_sql(
    "SELECT * FROM clean WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL", step=5
)


def rows_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose industry is NULL or exactly '' (a lone space is not blank)."""
    return filter_missing(clean_until(_raw(spark, data_dir), 5), "industry")


ROWS_MISSING_INDUSTRY_SQL = with_clean_sql("SELECT * FROM clean WHERE industry IS NULL OR industry = ''", step=5)


def blank_industry_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty industry text turned into NULL."""
    return clean_until(_raw(spark, data_dir), 6)


BLANK_INDUSTRY_TO_NULL_SQL = stage_sql(6)


def fill_industry_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with blank industry made NULL, then filled from rows of an equal company."""
    raw = _raw(spark, data_dir)
    return C.fill_from_peers(C.blank_to_null(raw, "industry"), "company", "industry")


FILL_INDUSTRY_FROM_PEERS_SQL = (
    "WITH b AS (SELECT company, location, nullif(industry, '') AS industry, total_laid_off, percentage_laid_off, "
    '"date", stage, country, funds_raised_millions FROM layoffs), d AS (SELECT lower(strip_accents(company)) '
    "AS k, min(industry) AS donor FROM b WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1) "
    "SELECT b.company, b.location, coalesce(b.industry, d.donor) AS industry, b.total_laid_off, "
    'b.percentage_laid_off, b."date", b.stage, b.country, b.funds_raised_millions FROM b LEFT JOIN d '
    "ON lower(strip_accents(b.company)) = d.k"
)


def industry_fill_audit(blanks_nulled: DataFrame) -> DataFrame:
    """Per company group with a missing industry: missing, filled and unfilled rows, and the donor.

    First a hash aggregate to distinct (company, industry) pairs with counts,
    then the spelling merge over those pairs only.
    """
    pairs = blanks_nulled.groupBy("company", "industry").agg(F.count(F.lit(1)).alias("_n"))
    groups = pairs.groupBy(ci("company").alias("_k")).agg(
        F.min("company").alias("company"),
        F.sum(F.when(F.col("industry").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("missing"),
        F.min("industry").alias("_donor"),
    )
    donor = F.when(F.col("company").isNotNull(), F.col("_donor"))
    filled = F.when(donor.isNotNull(), F.col("missing")).otherwise(F.lit(0)).cast("long")
    return groups.filter(F.col("missing") > 0).select(
        "company",
        "missing",
        filled.alias("filled"),
        (F.col("missing") - filled).alias("unfilled"),
        donor.alias("donor"),
    )


def industry_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the industry fill per company: rows missing, filled, still empty, and the donor."""
    return industry_fill_audit(clean_until(_raw(spark, data_dir), 6))


INDUSTRY_FILL_REPORT_SQL = with_clean_sql(
    "SELECT company, missing, filled, missing - filled AS unfilled, donor FROM (SELECT min(company) AS company, "
    "CAST(count(*) FILTER (WHERE industry IS NULL) AS BIGINT) AS missing, CASE WHEN min(company) IS NOT NULL "
    "THEN min(industry) END AS donor, CAST(CASE WHEN min(company) IS NOT NULL AND min(industry) IS NOT NULL "
    "THEN count(*) FILTER (WHERE industry IS NULL) ELSE 0 END AS BIGINT) AS filled FROM clean "
    "GROUP BY lower(strip_accents(company))) WHERE missing > 0",
    step=6,
)


def drop_rows_without_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows minus those with neither headcount nor percentage."""
    return clean_until(_raw(spark, data_dir), 8)


DROP_ROWS_WITHOUT_MEASURES_SQL = stage_sql(8)


# --- spot checks and the final patch ----------------------------------------


def filter_company_prefix(spark: SparkSession, data_dir: str, prefix: str = "oy") -> DataFrame:
    """Raw rows whose company starts with ``prefix``, ignoring case and accents but not spaces."""
    return filter_prefix(_raw(spark, data_dir), "company", prefix)


FILTER_COMPANY_PREFIX_SQL = "SELECT * FROM layoffs WHERE lower(strip_accents(company)) LIKE 'oy%'"


def bally_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of companies starting with 'bally', before their industry is patched."""
    return filter_prefix(clean_until(_raw(spark, data_dir), 8), "company", BALLY_PREFIX)


BALLY_ROWS_CLEAN_SQL = with_clean_sql(
    "SELECT * FROM clean WHERE lower(strip_accents(company)) LIKE 'bally%'", step=8
)


def patch_bally_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned rows with industry 'Travel' for companies starting with 'bally'."""
    return clean_until(_raw(spark, data_dir), 9)


PATCH_BALLY_INDUSTRY_SQL = stage_sql(9)


# --- the whole cleaning -----------------------------------------------------


def clean_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw table, clean it, and write the clean table to a new location.

    The staged copy keeps the input unchanged.  The clean table goes to a
    fresh folder, never over its input; a date text that does not parse
    fails the write job, and a failed job commits no files.
    """
    staged = stage_copy(_raw(spark, data_dir))
    return write_table(clean_table(staged), fresh_location(spark, "layoffs_clean"))


CLEAN_LAYOFFS_SQL = stage_sql(9)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage, and rows each stage changed or removed."""
    return audit_stages(_raw(spark, data_dir))


def spellings(raw: DataFrame) -> DataFrame:
    """Distinct raw company spellings with their group label, row count and group size."""
    per_spelling = raw.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("rows")
    )
    group = Window.partitionBy(ci(trim_spaces("company")))
    return per_spelling.select(
        F.min(trim_spaces("company")).over(group).alias("company_label"),
        F.col("company").alias("spelling"),
        "rows",
        F.count(F.lit(1)).over(group).alias("spellings"),
    )


def company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw company spelling with its group label and how often it occurs."""
    return spellings(_raw(spark, data_dir))


COMPANY_SPELLINGS_SQL = (
    "SELECT min(trim(spelling, ' ')) OVER g AS company_label, spelling, rows, count(*) OVER g AS spellings "
    "FROM (SELECT company AS spelling, count(*) AS rows FROM layoffs WHERE company IS NOT NULL GROUP BY company) "
    "WINDOW g AS (PARTITION BY lower(strip_accents(trim(spelling, ' '))))"
)


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows standardized by the rules table, rules applied in ascending rule_id."""
    return apply_rules(_raw(spark, data_dir), read_label_rules(spark, data_dir))

