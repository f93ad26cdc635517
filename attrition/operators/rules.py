"""Standardization driven by a rules table.

A rule tests whether one column starts with a prefix (ignoring case and
accents, never matching NULL) and, where it does, changes a target column:
``set`` replaces it by a label and ``strip_trailing`` removes every trailing
repeat of one character.  Rules apply in ascending ``rule_id``, each seeing
the results of the earlier ones.

The rules table is configuration, not data: it is read once on the driver to
build one projection per rule, and the projections then run over the event
rows inside a single whole-stage-generated pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.text import starts_with_ci, strip_trailing

ACTIONS = ("set", "strip_trailing")


def _rule_expr(df: DataFrame, match_column: str, prefix: str, target: str, action: str, value: str):
    for name in (match_column, target):
        if name not in df.columns:
            raise ValueError(f"rule refers to unknown column {name!r}")
    if action == "set":
        changed = F.lit(value)
    elif action == "strip_trailing":
        changed = strip_trailing(target, value)
    else:
        raise ValueError(f"unknown rule action {action!r}; expected one of {ACTIONS}")
    return F.when(starts_with_ci(match_column, prefix), changed).otherwise(F.col(target))


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply every rule of ``rules`` to ``df`` in ascending ``rule_id``."""
    out = df
    for r in rules.orderBy("rule_id").collect():
        out = out.withColumn(
            r["target_column"],
            _rule_expr(out, r["match_column"], r["match_prefix"], r["target_column"], r["action"], r["value"]),
        )
    return out
