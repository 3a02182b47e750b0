"""From raw documents to packed training sequences, one table per stage.

Run ``run(spark, base_dir)`` with the folder that holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.credentials import without_secrets
from eventide.llm.language import known_language
from eventide.llm.near_duplicates import one_per_group
from eventide.llm.packing import pack_documents
from eventide.llm.passages import without_repeats
from eventide.session import new_run_dir


def languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds."""
    return recounted(without_repeats(docs))


def secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask passwords, keys and the other parts of credentials."""
    return recounted(without_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise and pack the documents into training sequences."""
    return pack_documents(docs)


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("passages", passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
