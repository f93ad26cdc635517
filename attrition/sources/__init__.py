"""Schema-checked readers for the layoff tables and Parquet table sinks."""

from attrition.sources.tables import (
    EVENT_COLUMNS,
    FEED_SCHEMA,
    LABEL_RULES_SCHEMA,
    LAYOFFS_SCHEMA,
    NUMBERED_SCHEMA,
    SchemaMismatch,
    append_to,
    check_schema,
    conform,
    create_table,
    empty_like,
    read_declared,
    read_feed,
    read_label_rules,
    read_layoffs,
    stage_copy,
    table_path,
    write_table,
)

__all__ = [
    "EVENT_COLUMNS",
    "FEED_SCHEMA",
    "LABEL_RULES_SCHEMA",
    "LAYOFFS_SCHEMA",
    "NUMBERED_SCHEMA",
    "SchemaMismatch",
    "append_to",
    "check_schema",
    "conform",
    "create_table",
    "empty_like",
    "read_declared",
    "read_feed",
    "read_label_rules",
    "read_layoffs",
    "stage_copy",
    "table_path",
    "write_table",
]
