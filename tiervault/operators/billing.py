"""What the recorded history says about single events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.operators.events import valid_events

#: Days and spells meet by blocks of this many days.
BLOCK_DAYS = 32


def tier_at_event(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Each valid event with the tier that the history gives its user on that day, and since when.

    Of several spells valid on a day the latest start wins, then the greatest tier text, NULL lowest. Without
    one both columns are NULL.

    Only distinct days of a user look for spells. A spell is cut into blocks of days, as far as its user has
    events, and meets the days of its block, so a busy user's days and spells are spread over many
    tasks. What is found joins the events by user and day.
    """
    events = valid_events(raw).select("event_id", "user_id", "event_date", F.col("subscription_tier").alias("event_tier"))
    day = F.unix_date("event_date")
    days = events.select("user_id", "event_date").distinct()
    reach = days.groupBy("user_id").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))

    spells = dim.select("user_id", "subscription_tier", "transaction_date", "end_date").distinct().join(reach, "user_id")
    start = F.greatest(F.unix_date("transaction_date"), "first_day")
    last = F.least(F.coalesce(F.unix_date("end_date") - 1, "last_day"), "last_day")
    spells = spells.withColumn("start", start).withColumn("last", last).where("start <= last")
    blocks = F.sequence(F.floor(F.col("start") / BLOCK_DAYS), F.floor(F.col("last") / BLOCK_DAYS))
    spells = spells.select("user_id", "start", "last", "transaction_date", "subscription_tier", F.explode(blocks).alias("block"))

    met = days.withColumn("day", day).withColumn("block", F.floor(day / BLOCK_DAYS)).join(spells, ["user_id", "block"])
    held = met.where("day BETWEEN start AND last").groupBy("user_id", "event_date").agg(
        F.max(F.struct("transaction_date", "subscription_tier")).alias("held")
    )
    return events.join(held, ["user_id", "event_date"], "left").select(
        "event_id", "user_id", "event_date", "event_tier",
        F.col("held.subscription_tier").alias("held_tier"), F.col("held.transaction_date").alias("held_since"),
    )
