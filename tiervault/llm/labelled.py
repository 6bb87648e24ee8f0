"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sample holds at most this many bytes of text.
SAMPLE_BYTES = 32 << 20
#: A single text may take this part of a sample's bytes (1 MB of 32); longer ones are left out.
TEXT_SHARE = 32


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_texts: int, max_bytes: int = SAMPLE_BYTES
) -> tuple[list[bytes], list[int]]:
    """Whole texts and their 0/1 labels, at most ``max_texts`` and ``max_bytes``, always the same.

    Labelled texts are taken in the order of a hash of their ids until either bound is reached, so
    what the driver receives stays bounded however many and however long the texts are. Texts of more
    than ``max_bytes / TEXT_SHARE`` are passed over. Labels other than 0 and 1 are ignored, a doc_id
    that stands on several rows counts once, with its shortest text, a NULL text is empty.
    Raises ValueError if texts of both labels exist but the sample holds only one.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.octet_length("text").cast("long").alias("size"), F.xxhash64("text").alias("hash"), "text")
    found = texts.drop("text").join(known, "doc_id").groupBy("doc_id", "label").agg(F.min(F.struct("size", "hash")).alias("s"))
    found = found.select("doc_id", "label", "s.*", F.xxhash64(F.lit("sample"), "doc_id").alias("pick"))
    short = found.filter(F.col("size") <= max_bytes // TEXT_SHARE).orderBy("pick", "doc_id").limit(max_texts)
    so_far = F.sum("size").over(Window.orderBy("pick", "doc_id"))
    chosen = short.withColumn("so_far", so_far).filter(F.col("so_far") <= max_bytes).drop("so_far")
    same = texts.join(F.broadcast(chosen), ["doc_id", "size", "hash"])
    rows = same.groupBy("pick", "doc_id", "label").agg(F.first("text").alias("text")).collect()
    rows.sort(key=lambda r: (r["pick"], r["doc_id"]))
    marked = [r["label"] for r in rows]
    if len(set(marked)) < 2 and found.select("label").distinct().count() == 2:
        raise ValueError(f"texts of both labels exist, but the sample of {len(rows)} texts does not hold both")
    return [r["text"].encode() for r in rows], marked
