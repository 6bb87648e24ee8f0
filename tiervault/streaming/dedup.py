"""First delivery of each event, kept by a streaming aggregation.

The raw table is read as a stream. A stateful ``groupBy(event_id)`` keeps, per event id, the
copy with the earliest ``ingested_at`` (then the smallest ``source_file``), so the choice is
exact however the stream is cut into micro-batches and however far apart copies arrive: no
watermark evicts an id. Each micro-batch emits the ids whose first copy changed (update
mode) as a committed part; reading resolves the parts by the same ordering.

State grows with distinct event ids, so large deployments should use the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiervault.sources import storage
from tiervault.sources.tables import RAW_COLUMNS, RAW_EVENTS

_ORDER = ["ingested_at", "source_file", "user_id", "subscription_tier", "transaction_date", "channel", "rescued_data"]


def _first_copy(df: DataFrame) -> DataFrame:
    return df.groupBy("event_id").agg(F.min(F.struct(*_ORDER)).alias("first"))


def _flatten(df: DataFrame) -> DataFrame:
    return df.select("event_id", *[F.col(f"first.{c}").alias(c) for c in _ORDER]).select(*RAW_COLUMNS)


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Batch form: one row per non-NULL event id, its earliest delivery."""
    return _flatten(_first_copy(raw.where(F.col("event_id").isNotNull())))


def raw_stream(spark: SparkSession, raw_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table at ``raw_dir``, a file or a folder of files, as a stream."""
    reader = spark.readStream.schema(RAW_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if not storage.is_folder(spark, raw_dir):  # a stream watches folders: take the one file of its folder
        raw_dir, name = raw_dir.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(raw_dir)


def stream_first_deliveries(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the raw table at ``raw_dir``, a file or a folder of files, and return the first delivery of each event id."""
    stream = raw_stream(spark, raw_dir, files_per_batch).where(F.col("event_id").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        storage.write_part(_flatten(batch), out_dir, f"batch={batch_id:09d}")

    query = (
        _first_copy(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return first_deliveries(storage.read_parts(spark, out_dir, RAW_EVENTS))
