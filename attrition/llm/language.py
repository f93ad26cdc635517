"""Language identification by words first, and by ever shorter character n-grams for unknown words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.samples import bounded_sample
from attrition.llm.storage import stored

TRAINING_DOCS = 6_000
"""Labelled documents that the model is fitted on at most."""

LONGEST_GRAM = 4
UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language, as differences from the mean over the languages."""

    languages: list[str]
    words: dict[str, int]
    grams: list[dict[str, int]]
    """Character n-grams by length, longest first; a word is wrapped in spaces."""
    table: np.ndarray
    """The frequencies; words and n-grams point to rows."""

    def belief(self, words: list[str]) -> np.ndarray:
        """Summed evidence for each language.  An unknown word counts as the mean of its longest known n-grams."""
        known, parts, sizes = [], [], []
        for word in words:
            row = self.words.get(word)
            if row is not None:
                known.append(row)
                continue
            wrapped = f" {word} "
            for size, rows in zip(range(LONGEST_GRAM, 0, -1), self.grams, strict=True):
                found = [r for i in range(len(wrapped) - size + 1) if (r := rows.get(wrapped[i : i + size])) is not None]
                if found:
                    parts += found
                    sizes.append(len(found))
                    break
        total = self.table[known].sum(axis=0)
        if parts:
            n = np.array(sizes)
            total += np.repeat(1 / n, n) @ self.table[parts]
        return total


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    logs = np.log((counts + 0.5) / (counts.sum(axis=0) + len(counts)))
    return logs - logs.mean(axis=1, keepdims=True)


def _piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) -> (size, piece, lang, n): counts of words, with size 0, and of the n-grams in them."""
    for batch in batches:
        words: Counter[tuple[str, str]] = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words.update((lang, word) for word in _WORD.findall((text or "").lower()))
        counts: Counter[tuple[int, str, str]] = Counter()
        for (lang, word), n in words.items():
            counts[0, word, lang] = n
            wrapped = f" {word} "
            for size in range(1, LONGEST_GRAM + 1):
                for i in range(len(wrapped) - size + 1):
                    counts[size, wrapped[i : i + size], lang] += n
        if counts:
            size, piece, lang = zip(*counts, strict=True)
            yield pa.record_batch({"size": pa.array(size, pa.int32()), "piece": pa.array(piece), "lang": pa.array(lang), "n": pa.array(counts.values(), pa.int64())})


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of rows whose language is known: every word that occurs twice, and the n-grams of all words."""
    rows = bounded_sample(labelled.filter(F.col(lang_col).isNotNull()), TRAINING_DOCS, id_col)
    texts = rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = stored(texts.mapInArrow(_piece_counts, "size int, piece string, lang string, n long").groupBy("size", "piece", "lang").agg(F.sum("n").alias("n")))
    languages = sorted(x.lang for x in counted.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, [{}] * LONGEST_GRAM, np.zeros((0, 0)))
    by_language = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    known = counted.groupBy("size", "piece").agg(F.sum("n").alias("total"), *by_language).filter("size > 0 or total > 1").toArrow().sort_by([("size", "ascending"), ("piece", "ascending")])
    sizes = np.asarray(known.column("size"))
    counts = np.column_stack([known.column(f"n{i}") for i in range(len(languages))]).astype(float)
    table = np.zeros(counts.shape)
    rows_of: list[dict[str, int]] = []
    for size in range(LONGEST_GRAM + 1):
        start, end = np.searchsorted(sizes, [size, size + 1])
        table[start:end] = _log_frequencies(counts[start:end])
        rows_of.append(dict(zip(known.column("piece").slice(start, end - start).to_pylist(), range(start, end), strict=True)))
    return LanguageModel(languages, rows_of[0], rows_of[:0:-1], table)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred`` and ``score``, the language's share of the belief.

    A text that is NULL or has no letter, and any text under a model that saw no labelled
    row, is ``und`` with score 0.  Languages that tie are settled by name.  Ids may be NULL
    or repeat; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, shares = [], []
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                if not words or not model.languages:
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                belief = model.belief(words)
                best = int(np.argmax(belief))
                langs.append(model.languages[best])
                shares.append(float(1 / np.exp(belief - belief[best]).sum()))
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(shares, pa.float64())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
