"""Date parsing and calendar labels.

Event dates arrive as month/day/year text.  A text is a valid date when it is
one- or two-digit month, one- or two-digit day and a four-digit year separated
by '/', with nothing else around it, naming a real calendar day.  Parsing is
strict: '3/6/21', ' 3/6/2023', '2/30/2023' and '2023-03-06' are not dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.functions.lookup import map_values, pick_by_index
from attrition.functions.text import col

# Layout of event date text, as month/day/four-digit year.
MDY_FORMAT = "M/d/yyyy"
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Day, month and year between slashes, and a time of day at the end of a text.
SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"
TIME_OF_DAY = r" +([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Placeholder month name for a missing date in the CASE-style lookup.
MISSING_MONTH = "---"


def parse_mdy(c: Column | str) -> Column:
    """The date named by valid month/day/year text; NULL otherwise. Never fails."""
    text = col(c)
    return F.when(text.rlike(MDY_SHAPE), F.try_to_date(text, MDY_FORMAT))


def names_no_day(c: Column | str) -> Column:
    """True for non-NULL text that is not a valid month/day/year date."""
    text = col(c)
    return text.isNotNull() & parse_mdy(text).isNull()


def recover_day(c: Column | str) -> Column:
    """The one day that untidy date text still names; NULL if there is none.

    Outer spaces and a trailing time of day are ignored.  The rest is an ISO date, or numbers
    between slashes: month first, unless the first number is above 12, then day first.  Two-digit
    years from 70 on lie in the 1900s.
    """
    text = F.regexp_replace(F.btrim(col(c), F.lit(" ")), TIME_OF_DAY, "")
    first, second, year = (F.lpad(F.regexp_extract(text, SLASHED, i), 2, "0") if i < 3 else F.regexp_extract(text, SLASHED, i) for i in (1, 2, 3))
    century = F.when(F.length(year) == 4, "").when(year >= "70", "19").otherwise("20")
    day_first = first > "12"
    slashed = F.concat(century, year, F.lit("-"), F.when(day_first, second).otherwise(first), F.lit("-"), F.when(day_first, first).otherwise(second))
    iso = F.when(text.rlike(SLASHED), slashed).when(text.rlike(ISO_SHAPE), text)
    return F.try_to_date(iso, "yyyy-MM-dd")


def require_mdy(c: Column | str) -> Column:
    """Like :func:`parse_mdy`, but any non-NULL text that is not a date fails the job."""
    text = col(c)
    parsed = parse_mdy(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit("date text is not month/day/year: '"), text, F.lit("'"))).cast("date")
    )


def iso_text(c: Column | str) -> Column:
    """A date as ISO 'yyyy-MM-dd' text."""
    return F.date_format(col(c), "yyyy-MM-dd")


def month_number(c: Column | str) -> Column:
    """Two-digit month text '01'..'12' of a date."""
    return F.date_format(col(c), "MM")


def year_month(c: Column | str) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(col(c), "yyyy-MM")


def year_text(c: Column | str) -> Column:
    """Four-digit year text of a date."""
    return F.date_format(col(c), "yyyy")


def month_name_by_case(number_text: Column) -> Column:
    """Month name for '01'..'12', the placeholder for anything else (NULL included)."""
    return map_values(number_text, {f"{i:02d}": name for i, name in enumerate(MONTH_NAMES, start=1)}, MISSING_MONTH)


def month_name_by_position(number_text: Column) -> Column:
    """Month name at the 1-based position given by the text; NULL when out of range or NULL."""
    return pick_by_index(number_text, MONTH_NAMES)


def month_label(c: Column | str) -> Column:
    """'March of 2022' for a date; NULL for NULL."""
    d = col(c)
    return F.concat(month_name_by_position(month_number(d)), F.lit(" of "), year_text(d))
