"""Jobs over the ``documents``, ``benchmark``, ``labels`` and ``embeddings`` tables of a folder.

Each job takes ``(spark, folder)``, applies one operator to its whole table and returns a
digest per row: what was found or removed, and a checksum where the result is a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import contamination, language, licenses, mixing, neighbours, repeats, search, secrets, sharding, shingles, suffixes, toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 20 words that occur earlier are gone."""
    kept = repeats.remove_repeats(read(spark, folder, "documents"), repeats.WORDS, window=20, gram=5, resolve=suffixes.earlier_by_fm_index)
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document once strings of 100 bytes that occur earlier are gone."""
    kept = repeats.remove_repeats(read(spark, folder, "documents"), repeats.BYTES, window=100, gram=24, resolve=suffixes.earlier_by_previous_factor)
    return kept.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that never saw the held-out third."""
    docs = read(spark, folder, "documents")
    model = language.fit_language_model(docs.filter(_fold(3) != 1))
    found = language.identify_language(docs, model)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document: counts, places, and a checksum of the plain findings."""
    found = secrets.find_secrets(read(spark, folder, "documents"))

    def listed(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    count = {kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long") for kind in ("assign", "access", "hex")}
    plain = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", *(n.alias(f"n_{kind}") for kind, n in count.items()), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the documents that someone has labelled; one toxic label suffices."""
    return docs.select("doc_id", "text").join(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending sentences of each document, by a model that never saw the labels of the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(with_labels(docs, read(spark, folder, "labels")).filter(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for NULL."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row counts in which every source has its share."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_by_source(rows, shards=40, text_col="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


SOURCE_WEIGHTS = (5, 2, 1)
"""Weights that the sources of a mix take in turn."""


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document, and the output shards they go to."""
    rows = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text"))
    mix = mixing.mix_sources(rows, SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), F.col("places.part").alias("shards"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a passage of ten words from the benchmark."""
    found = contamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, and the one kept of each group."""
    return neighbours.link_embeddings(read(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return shingles.join_similar(read(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return search.search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), top=20)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document, and where the plain names of the main license families stand."""
    found = licenses.find_licenses(read(spark, folder, "documents"))
    families = F.filter("findings", lambda x: x["rule"].startswith("family "))
    starts = F.transform(families, lambda x: x["start"].cast("long"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["license"]))), ",")

    kept = F.filter("findings", lambda x: x["kept"] | x["rule"].startswith("family "))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(families).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(families).alias("base_labels"),
        listed(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda x: x["strength"])), F.lit(0.0)).alias("score"),
    )
