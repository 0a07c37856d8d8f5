"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, lake_dir)``; its result is written
as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import language, mixing, packing, personal, similar
from meteolake.llm.staging import staged
from meteolake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drop documents that no language model accepts, and those without a letter."""
    model = language.train(docs)
    return docs.where(language.identify(F.col("text"), model)["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similar.one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Fill sequences with similar documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, lake_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, lake_dir), name)
    return docs
