"""Jobs over a folder with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes ``(spark, lake_dir)``, applies one operator to its whole table, and returns a table of
numbers and short strings that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (alignment, innerproduct, language, licenses, mixing, nearcopies, neighbours, packing,
                           personal, quality, similar, urls)
from meteolake.llm.urllabels import labelled_addresses
from meteolake.sources.tables import read_table


def _part(parts: int) -> Column:
    """Part of the table that a document falls into, for holding out test documents."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality score of every document; one in five labelled documents is held out for tests."""
    docs = read_table(spark, lake_dir, "documents")
    held_out = F.coalesce(_part(5) == 0, F.lit(False))
    model = quality.train(docs, read_table(spark, lake_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_identical_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.similar_documents(read_table(spark, lake_dir, "documents"), words=3, min_percent=90)


def top_inner_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five largest whole-number inner products for every 50th embedding."""
    return innerproduct.largest_products(read_table(spark, lake_dir, "embeddings"), "id % 50 = 0", k=5, scale=256)


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.fair_queue(read_table(spark, lake_dir, "documents"))


def url_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return urls.judge(read_table(spark, lake_dir, "pages"), labelled=labelled_addresses(spark))


def license_mentions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Licences that documents name, with the places of the names."""
    found = licenses.license_statements(read_table(spark, lake_dir, "documents"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"), listed(F.col("places.label")).alias("base_labels"),
        listed(F.concat("places.label", "statements.label")).alias("labels"), "score")


def packed_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, lake_dir, "documents"), with_tokens=False)


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Language of every document; one in four documents is held out for tests."""
    docs = read_table(spark, lake_dir, "documents")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
                    "found.cross_entropy", "found.accepted"))


def embedding_neighbours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 nearest neighbours found for every 20th embedding."""
    return neighbours.nearest_neighbours(read_table(spark, lake_dir, "embeddings"), "id % 20 = 0", k=20)


def personal_data_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", personal.personal_data(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal.BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(personal.listed(base), 256).alias("base_sha256"),
                       personal.listed(F.col("spans")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return nearcopies.near_duplicate_vectors(read_table(spark, lake_dir, "embeddings"), min_cosine=0.95)


def aligned_tokens(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, and how usual those matches are."""
    aligned = alignment.align_tokenizers(read_table(spark, lake_dir, "documents"))
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.link_frequencies(aligned.withColumn("groups_sha256", written).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
