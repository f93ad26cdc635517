"""Column expressions: case- and accent-blind text tests, strict date parsing, calendar labels."""

from attrition.functions.dates import (
    MONTH_NAMES,
    iso_text,
    month_label,
    month_name_by_case,
    month_name_by_position,
    month_number,
    parse_mdy,
    require_mdy,
    year_month,
    year_text,
)
from attrition.functions.text import (
    blank_to_null,
    ci,
    compare_key,
    equals_ci,
    is_missing,
    starts_with_ci,
    strip_trailing,
    trim_spaces,
)

__all__ = [
    "MONTH_NAMES",
    "blank_to_null",
    "ci",
    "compare_key",
    "equals_ci",
    "is_missing",
    "iso_text",
    "month_label",
    "month_name_by_case",
    "month_name_by_position",
    "month_number",
    "parse_mdy",
    "require_mdy",
    "starts_with_ci",
    "strip_trailing",
    "trim_spaces",
    "year_month",
    "year_text",
]
