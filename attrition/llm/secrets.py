"""Secret scan: keyword prefilter, anchored patterns at the hits, checksums where a format has one."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")

KINDS = ("assign", "access", "hex", "checked", "private")
"""Kinds of findings; their order settles ties between findings that start together."""

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# keyword, in lower case -> the kind whose pattern is tried where the keyword stands
KEYWORDS = (
    {x: "assign" for x in ("password", "passwd", "secret", "token", "apikey", "api_key")}
    | {"akia": "access", "-----begin ": "private"}
    | {x: "checked" for x in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
)


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value = zlib.crc32(body.encode())
    digits = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits == check


def _accepted(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[2]) >= 6
    if kind == "access":
        return len(found[0]) >= 20
    return kind != "checked" or checksum_holds(found[1], found[2])


PATTERNS = {"assign": ASSIGNED, "access": ACCESS_KEY, "checked": CHECKED_TOKEN, "private": PRIVATE_KEY}


def scan(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all findings in code points, in order.

    Within a kind, findings are leftmost and do not overlap; one that fails its check still
    takes up its place, as it would in a plain search with the pattern.
    """
    out = [(x.start(), 2, x.end()) for x in HEX.finditer(text)]
    done = dict.fromkeys(PATTERNS, 0)
    folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only, so places stay
    for last, (length, kind) in keywords.iter(folded):
        at = last - length + 1
        if at >= done[kind] and (found := PATTERNS[kind].match(text, at)):
            done[kind] = found.end()
            if _accepted(kind, found):
                out.append((at, KINDS.index(kind), found.end()))
    return sorted(out)


def keyword_automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        out.add_word(word, (len(word), kind))
    out.make_automaton()
    return out


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``secrets``, an array of (start, kind, end) in order.

    ``kind`` is one of ``KINDS``; places are code points, the end exclusive.  A NULL or
    empty text has no findings; ids may be NULL or repeat.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end"), x, strict=True)) for x in scan(t.as_py() or "", keywords)] for t in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"), "found": pa.array(found, pa.list_(kind))})

    names = F.array(*map(F.lit, KINDS))
    found = F.transform("found", lambda x: F.struct(x["start"].alias("start"), F.get(names, x["kind"]).alias("kind"), x["end"].alias("end")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, found array<struct<start:int,kind:int,end:int>>")
    return scanned.select(F.col("id").alias(id_col), found.alias("secrets"))
