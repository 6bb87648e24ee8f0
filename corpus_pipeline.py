"""The corpus pipeline: from the documents of a folder to packed training sequences.

Every stage takes (spark, docs, folder) and works on all documents that the stage before it kept.
Stages but the last return documents with their own columns: quality rules, near duplicates and
benchmark leaks drop rows, the secret scan rewrites texts. ``folder`` holds labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiervault.llm import decontamination, near_duplicates, packing, quality_rules, secrets
from tiervault.llm.components import stored
from tiervault.llm.jobs import PACKED_END_ID, table
from tiervault.llm.tokens import read_tokenizer


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good(docs, quality_rules.fit_ngram_model(docs, table(spark, folder, "labels")))


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; n_chars follows."""
    clean = docs.withColumn("text", secrets.redacted(docs["text"]))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 ids."""
    return packing.pack_documents(docs, read_tokenizer(), PACKED_END_ID)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scan", secret_scan),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
