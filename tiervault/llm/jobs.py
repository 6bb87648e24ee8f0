"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame.

The tables are documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality, toxic),
benchmark (item_id, text), pages (page_id, url, html) and conversations (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiervault.llm import (
    chat,
    decontamination,
    line_quality,
    main_text,
    near_duplicates,
    packing,
    pieces,
    quality_rules,
    secrets,
    sharding,
    token_files,
)
from tiervault.llm.components import stored
from tiervault.llm.tokens import read_tokenizer
from tiervault.sources.storage import scratch_dir

#: The id that closes a document in packed sequences, and in token files.
PACKED_END_ID = 1
FILE_END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether rules and learned verdict keep it."""
    docs = table(spark, folder, "documents")
    model = quality_rules.fit_ngram_model(docs, table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, model)


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its lines. A fifth of the labels (``held_out``) is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = line_quality.fit_line_model(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.line_quality(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= line_quality.GOOD_FROM).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids: where each piece of a document went."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), read_tokenizer(), PACKED_END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum of each."""
    out = scratch_dir(spark, "token-files")
    files = token_files.write_token_files(table(spark, folder, "documents"), out, read_tokenizer(), FILE_END_ID)
    docs = token_files.read_token_files(stored(files, "token-file-list"), out)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of a sentencepiece model and decoded again: number of ids and checksums of both."""
    model = pieces.read_model()
    made = pieces.encode_documents(table(spark, folder, "documents"), model)
    listed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
    return made.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), listed.alias("ids_sha256"),
        F.sha2(pieces.decoded(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a checksum over the basic kinds."""

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    found = secrets.find_secrets(table(spark, folder, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"), main_text.fit_page_model())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 85 % equal three-word shingles; one of each group is kept."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), 3, 85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written in shards of at most 64 MB of text and read back: doc_id, shard, n_bytes."""
    out = scratch_dir(spark, "shards")
    sharding.write_shards(table(spark, folder, "documents"), out)
    return spark.read.parquet(out).select("doc_id", "shard", F.col("shard_bytes_of_row").alias("n_bytes"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for chat training and read back, one row each.

    n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and loss_sha256 (of the
    text under the loss mask), formatted_chars.
    """
    made = chat.format_branches(chat.threads(conversations))
    read = made.select(
        "conv_id", "formatted", chat.parsed_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
