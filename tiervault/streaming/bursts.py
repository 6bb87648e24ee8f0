"""Bursts of account activity, kept current while raw events stream in.

A burst is a longest run of days on which a user has valid events, each at most :data:`GAP_DAYS` after the one
before. Every batch stores its facts (which event fell on which day, and its tier), then works out anew all
bursts of the users that it brought. Late events may therefore lengthen a burst or join two however late they
are; the user's bursts of the newest batch replace those given out before. No watermark drops anything.

Facts and bursts are committed parts named after the batch, so a restart repeats at most the batch that was
cut off, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiervault.operators.events import valid_events
from tiervault.sources import storage
from tiervault.streaming.dedup import raw_stream

GAP_DAYS = 7

FACTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("subscription_tier", T.StringType()),
    ]
)

BURSTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("tiers", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def event_facts(raw: DataFrame) -> DataFrame:
    """What bursts need to know of valid events, repeated deliveries once."""
    return valid_events(raw).select(*FACTS.fieldNames()).distinct()


def activity_bursts(facts: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Bursts of all users in ``facts``: first and last day, distinct event ids and distinct tier texts.

    The window sees one row for each user and day, so even the busiest user is as long as the calendar at most;
    ids and tiers are counted per burst after a partial count on every task.
    """
    by_day = Window.partitionBy("user_id").orderBy("event_date")
    days = facts.select("user_id", "event_date").distinct()
    begins = F.coalesce(F.datediff("event_date", F.lag("event_date").over(by_day)) > gap_days, F.lit(True))
    days = days.withColumn("begins", F.when(begins, F.col("event_date")))
    days = days.select("user_id", "event_date", F.last("begins", ignorenulls=True).over(by_day).alias("first_day"))
    return facts.join(days, ["user_id", "event_date"]).groupBy("user_id", "first_day").agg(
        F.max("event_date").alias("last_day"), F.count_distinct("event_id").alias("events"), F.count_distinct("subscription_tier").alias("tiers")
    )


def facts_of(users: DataFrame, out_dir: str) -> DataFrame:
    """The users' stored facts. One that several batches brought comes as often: bursts count distinct ids and tiers."""
    return storage.read_parts(users.sparkSession, f"{out_dir}/facts", FACTS).join(users, "user_id", "left_semi")


def current_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every user's bursts as of the last batch that brought events of theirs."""
    rows = storage.read_parts(spark, f"{out_dir}/bursts", BURSTS)
    newest = rows.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["user_id", "batch"]).drop("batch")


def stream_bursts(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, *, gap_days: int = GAP_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Take in the raw events that wait at ``raw_dir`` and return the current bursts.

    A later call with the same folders goes on behind the last completed batch.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"batch={batch_id:09d}"
        storage.write_part(event_facts(batch), f"{out_dir}/facts", part)
        users = storage.read_parts(session, f"{out_dir}/facts", FACTS, [part]).select("user_id").distinct()
        bursts = activity_bursts(facts_of(users, out_dir), gap_days).withColumn("batch", F.lit(batch_id).cast("long"))
        storage.write_part(bursts, f"{out_dir}/bursts", part)

    query = (
        raw_stream(spark, raw_dir, files_per_batch)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_bursts(spark, out_dir)
