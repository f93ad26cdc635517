"""The rules-table standardizer equals applying the rules row by row in plain Python."""

from __future__ import annotations

import duckdb

from attrition.functions.text import fold_text
from attrition.plans.cleaning_jobs import apply_label_rules
from attrition.sources.tables import EVENT_COLUMNS
from layoff_rows import bag


def apply_in_python(row: dict, rules: list[tuple]) -> dict:
    row = dict(row)
    for _, match_column, prefix, target, action, value in sorted(rules):
        v = row[match_column]
        if v is None or not fold_text(v).startswith(fold_text(prefix)):
            continue
        if action == "set":
            row[target] = value
        elif action == "strip_trailing" and row[target] is not None:
            row[target] = row[target].rstrip(value)
    return row


def test_rules_match_row_by_row_application(spark, data_root):
    folder = f"{data_root}/odd"
    rules = duckdb.sql(f"SELECT * FROM '{folder}/label_rules.parquet'").fetchall()
    raw = duckdb.sql(f"SELECT * FROM '{folder}/layoffs.parquet'").fetchall()
    want = [tuple(apply_in_python(dict(zip(EVENT_COLUMNS, r)), rules)[c] for c in EVENT_COLUMNS) for r in raw]
    got = apply_label_rules(spark, folder).collect()
    assert bag(got) == bag(want)


def test_rules_apply_in_order(spark):
    from attrition.operators.rules import apply_rules
    from layoff_rows import layoffs_frame

    rows = [("Bally Co", None, "crypto", None, None, None, None, "United States..", None)]
    rules = spark.createDataFrame(
        [(2, "industry", "crypt", "industry", "set", "Crypto"), (1, "company", "bally", "industry", "set", "crypto x"),
         (3, "country", "united", "country", "strip_trailing", ".")],
        "rule_id long, match_column string, match_prefix string, target_column string, action string, value string",
    )
    out = apply_rules(layoffs_frame(spark, rows), rules).first()
    assert (out.industry, out.country) == ("Crypto", "United States")
