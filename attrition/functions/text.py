"""Text comparison and clean-up expressions.

Layoff trackers spell the same company, industry or country with different
case and accents ('Café', 'CAFE').  Text is therefore compared through a fold
key: accented Latin letters are replaced by their base letter, then the text
is lower-cased.  Only case and accents are ignored; spaces (leading,
trailing, tabs, no-break spaces) and every other character stay significant,
so ' Acme', 'Acme\u00a0' and 'Acme' are three different values.

The key is a plain string built from two built-in expressions, so grouping
and joining on it use hash aggregates and hash partitioning.  Values
themselves stay as they are: a group of equal values is labelled with its
smallest spelling in binary order, so results repeat from run to run.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _accent_table() -> tuple[str, str]:
    """Accented letters of the Latin blocks and their base letters, derived from Unicode.

    A letter is mapped when its canonical decomposition is one base letter
    followed by combining marks ('é' -> 'e', 'Ñ' -> 'N').  Letters without a
    decomposition ('ø', 'ß') are left as they are.
    """
    blocks = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    src, dst = [], []
    for lo, hi in blocks:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(b for b in unicodedata.normalize("NFD", ch) if not unicodedata.combining(b))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()
_PY_TABLE = str.maketrans(ACCENTED, UNACCENTED)


def fold_text(value: str) -> str:
    """The fold key of a Python string, as :func:`ci` computes it for a column."""
    return value.translate(_PY_TABLE).lower()


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """Fold key of a string column: equal keys mean equal ignoring case and accents.

    Text of ASCII characters only (as many bytes as characters) has no
    accents, so the character-by-character translation runs only on the
    rest; most names skip it.
    """
    text = col(c)
    unaccented = F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.translate(text, ACCENTED, UNACCENTED)
    )
    return F.lower(unaccented)


def is_string(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def compare_key(df: DataFrame, name: str) -> Column:
    """Comparison form of a column: the fold key if text, the value otherwise."""
    return ci(name) if is_string(df, name) else F.col(name)


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """True where ``c`` starts with ``prefix`` ignoring case and accents.

    NULL for a NULL value, so a filter drops it and a ``when`` falls through.
    Leading spaces are significant: ' Oyvik' does not start with 'oy'.
    """
    return ci(c).startswith(F.lit(fold_text(prefix)))


def equals_ci(c: Column | str, value: str) -> Column:
    """True where ``c`` equals ``value`` ignoring case and accents."""
    return ci(c) == F.lit(fold_text(value))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(col(c), F.lit(" "))


def strip_trailing(c: Column | str, char: str) -> Column:
    """Remove every trailing repeat of one character ('United States..' -> 'United States')."""
    if len(char) != 1:
        raise ValueError(f"strip_trailing takes one character, got {char!r}")
    return F.rtrim(col(c), F.lit(char))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; a lone space is not blank and stays."""
    return F.nullif(col(c), F.lit(""))


def is_missing(c: Column | str) -> Column:
    """NULL or exactly '' (a value of spaces only is not missing)."""
    return col(c).isNull() | (col(c) == F.lit(""))
