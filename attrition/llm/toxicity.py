"""Toxicity by multiple-instance learning: labels mark documents, the model scores sentences.

A document is toxic if at least one of its sentences is, so its score is the noisy-or of
its sentences' scores.  Fitting that score to document labels teaches the sentence model,
which then also says where in a document the offence stands.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.samples import bounded_sample

TRAINING_DOCS = 12_000
"""Labelled documents that the model is fitted on at most."""

LEAST_TOXIC_DOCS = 4
TELLING = 4.0
"""The model weighs every word and word beginning that stands in so many toxic documents, and whose
share there exceeds that elsewhere by so many standard errors."""

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_BEGINNINGS = (4, 5, 6, 7)
_CACHED_WORDS = 500_000


def features(word: str) -> list[str]:
    """A word and its beginnings, which stand for inflected and compound forms."""
    return [word, *(f"{word[:n]}*" for n in _BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(x, 0.0) for x in features(word))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each feature stands."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({x for word in set(_WORD.findall((text or "").lower())) for x in features(word)})
        names = list(counts[0] | counts[1])
        yield pa.record_batch(
            {
                "feature": pa.array(names, pa.string()),
                "toxic": pa.array([counts[1][x] for x in names], pa.int64()),
                "other": pa.array([counts[0][x] for x in names], pa.int64()),
            }
        )


def _fit(sentence: np.ndarray, feature: np.ndarray, doc: np.ndarray, toxic: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights that maximise the likelihood of document labels under noisy-or (Adam, L2)."""
    theta = np.zeros(size + 1)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = theta[-1] + np.bincount(sentence, theta[feature], len(doc))
        total = np.bincount(doc, np.logaddexp(0, logits), len(toxic))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)[doc] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(feature, pull[sentence], size), pull.sum()) / len(toxic)
        gradient[:-1] += 1e-4 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def fit_toxicity_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; with only one kind of label, nothing is toxic."""
    rows = bounded_sample(labelled.filter(F.col(label_col).isNotNull()), TRAINING_DOCS, id_col).select(
        F.col(text_col).cast("string").alias("text"), (F.col(label_col) > 0).cast("int").alias("toxic")
    )
    totals = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return ToxicityModel({}, -20.0)
    share, rest = F.col("toxic") / totals[0], F.col("other") / totals[1]
    overall = (F.col("toxic") + F.col("other")) / (totals[0] + totals[1])
    telling = (share - rest) / F.sqrt(overall * (1.000001 - overall) * (1 / totals[0] + 1 / totals[1]))
    chosen = (
        rows.mapInArrow(_document_counts, "feature string, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(F.col("toxic") >= LEAST_TOXIC_DOCS)
        .withColumn("telling", telling)
        .filter(F.col("telling") > TELLING)
        .orderBy(F.desc("telling"), "feature")
        .collect()
    )
    numbers = {x.feature: i for i, x in enumerate(chosen)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                found = [[n for w in _WORD.findall(s) for x in features(w) if (n := numbers.get(x)) is not None] for s in _SENTENCE.findall((text or "").lower())]
                out.append(found)
            yield pa.record_batch({"sentences": pa.array(out, pa.list_(pa.list_(pa.int32()))), "toxic": batch.column("toxic")})

    bags = rows.mapInArrow(encode, "sentences array<array<int>>, toxic int").toArrow()
    sentences = bags.column("sentences").combine_chunks()
    inner = sentences.flatten()
    doc = np.repeat(np.arange(len(sentences)), np.diff(np.asarray(sentences.offsets)))
    sentence = np.repeat(np.arange(len(inner)), np.diff(np.asarray(inner.offsets)))
    weights, bias = _fit(sentence, np.asarray(inner.flatten()).astype(np.int64), doc, np.asarray(bags.column("toxic")) == 1, len(numbers))
    return ToxicityModel({x: float(weights[i]) for x, i in numbers.items()}, bias)


class Scorer:
    """Scores texts with a model; remembers the weights of words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, logit) of each sentence."""
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        out = []
        for found in _SENTENCE.finditer(text):
            logit = self.model.bias
            for word in _WORD.findall(found[0].lower()):
                weight = self.known.get(word)
                if weight is None:
                    weight = self.known[word] = self.model.word_weight(word)
                logit += weight
            out.append((*found.span(), logit))
        return out

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or: the chance that at least one sentence is toxic."""
        return float(-np.expm1(-np.logaddexp(0, [x[2] for x in sentences]).sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``score`` in 0 to 1, and ``offending``, the sentences
    that are toxic by themselves as (start, end, score) in code points.

    A NULL or empty text has no sentence and scores 0.  Ids may be NULL or repeat; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in batches:
            found = [scorer.sentences(text.as_py() or "") for text in batch.column("text")]
            spans = [[{"start": a, "end": b, "score": float(1 / (1 + np.exp(-x)))} for a, b, x in doc if x >= 0] for doc in found]
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(map(scorer.score, found), pa.float64()), "offending": pa.array(spans, pa.list_(span))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, offending array<struct<start:int,end:int,score:double>>").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns; texts do not move."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(scorer.sentences(text.as_py() or "")) < threshold for text in batch.column(text_col)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
