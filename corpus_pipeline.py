"""From raw documents to the shards of a training corpus.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, works on all that
the step before it kept, and returns the documents it keeps with their columns; the last
adds each document's place.  ``run`` stores the result of every step before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import contamination, mixing, sharding, shingles, toxicity
from attrition.llm.queries import SOURCE_WEIGHTS, read, with_labels, word_count
from attrition.llm.storage import stored

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxic sentence."""
    model = toxicity.fit_toxicity_model(with_labels(docs, read(spark, folder, "labels")))
    return toxicity.without_toxic(docs, model)


ROW = "_row"
"""Names a row by its id and text while a stage decides about it, since ids can be missing or shared."""


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64(F.col("doc_id"), F.col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document.

    Two documents are near copies if they share 80 percent of their five-word shingles.
    Documents without a word are copies of nothing and stay.
    """
    rows = _named(docs)
    found = stored(shingles.join_similar(rows, words=5, percent=80, id_col=ROW).filter("n_shingles > 0"))
    dropped = found.filter(f"{ROW} != component_id").select(ROW).distinct()
    repeated = found.filter(f"{ROW} = component_id").groupBy(ROW).count().filter("count > 1").select(ROW)
    kept = rows.join(dropped, ROW, "left_anti")
    once = kept.join(repeated, ROW, "left_semi").dropDuplicates([ROW])
    return kept.join(repeated, ROW, "left_anti").unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = _named(docs)
    found = contamination.find_contamination(rows, read(spark, folder, "benchmark"), id_col=ROW)
    dropped = found.filter(F.size("hits") > 0).select(ROW).distinct()
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their weights; a document can appear twice or not at all."""
    sized = docs.withColumn("mix_words", word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, SOURCE_WEIGHTS, size_col="mix_words")
    return mixed.withColumn("place", F.explode("places")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to shards that all mirror the mix."""
    return sharding.shard_by_source(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
