"""Rebuild the tier dimension by replaying one refresh per day.

Refreshes run at 00:00 UTC of each day from the day after the earliest ``ingested_at`` to
the day after the latest; refresh ``k`` sees the raw rows ingested before its time and reads
the previous refresh's result.

A refresh decides about a user by that user's events and rows alone. So the users are dealt out,
and each user's refreshes run in order, in one fold over the user's days with new events. On any
other day a refresh sees the same latest event again, which changes nothing.

Each row keeps the days of the refreshes that opened and closed it, so :func:`dimension_on` can
show the dimension as any day's refresh left it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiervault.functions.dates import utc_day
from tiervault.operators.events import valid_events
from tiervault.sources import storage
from tiervault.sources.tables import DIMENSION

REPLAYED = T.StructType([*DIMENSION.fields, T.StructField("opened_on", T.DateType()), T.StructField("closed_on", T.DateType())])
_PART = "replayed"
# A user before the first refresh.
_UNKNOWN = """named_struct(
    'latest', CAST(NULL AS struct<event_date: date, event_id: bigint, subscription_tier: string>),
    'spells', CAST(array() AS array<struct<subscription_tier: string, transaction_date: date, opened_on: date>>))"""


def _refreshed(before: Column, day: Column) -> Column:
    """A user's latest event and spells after a refresh, from those before it and the day's new events.

    The rules are those of :mod:`tiervault.operators.scd2`; only the last spell is active.
    """
    latest = F.greatest(before["latest"], day["latest"])
    spells, tier = before["spells"], latest["subscription_tier"]
    moved = tier != F.try_element_at(spells, F.lit(-1))["subscription_tier"]
    spell = F.struct(
        tier.alias("subscription_tier"), latest["event_date"].alias("transaction_date"), day["refreshed_on"].alias("opened_on")
    )
    after = F.when((F.size(spells) == 0) | moved, F.concat(spells, F.array(spell))).otherwise(spells)
    return F.struct(latest.alias("latest"), after.alias("spells"))


def replayed_rows(raw: DataFrame) -> DataFrame:
    """The dimension's rows after all refreshes, with the days of the refreshes that opened and closed them."""
    days = (
        valid_events(raw.where(F.col("ingested_at").isNotNull()))
        .groupBy("user_id", F.date_add(utc_day("ingested_at"), 1).alias("refreshed_on"))
        .agg(F.max(F.struct("event_date", "event_id", "subscription_tier")).alias("latest"))
    )
    users = days.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("refreshed_on", "latest"))).alias("days"))
    spells = users.select("user_id", F.aggregate("days", F.expr(_UNKNOWN), _refreshed)["spells"].alias("spells"))
    later = F.slice("spells", 2, F.size("spells"))
    rows = spells.select("user_id", F.explode(F.arrays_zip("spells", later.alias("next"))).alias("row"))
    spell, following = F.col("row.spells"), F.col("row.next")
    return rows.select(
        "user_id",
        spell["subscription_tier"].alias("subscription_tier"),
        spell["transaction_date"].alias("transaction_date"),
        following.isNull().alias("is_active"),
        following["transaction_date"].alias("end_date"),
        spell["opened_on"].alias("opened_on"),
        following["opened_on"].alias("closed_on"),
    )


def replay_daily_refreshes(spark: SparkSession, raw: DataFrame, work_dir: str) -> DataFrame:
    """The dimension after daily refreshes over ``raw``; its rows with their refresh days are kept under ``work_dir``."""
    storage.write_part(replayed_rows(raw), work_dir, _PART)
    return storage.read_parts(spark, work_dir, REPLAYED, [_PART]).select(*DIMENSION.fieldNames())


def dimension_on(spark: SparkSession, work_dir: str, day: dt.date) -> DataFrame:
    """The dimension as the refresh of ``day`` left it, from a replay kept under ``work_dir``."""
    rows = storage.read_parts(spark, work_dir, REPLAYED, [_PART]).where(F.col("opened_on") <= F.lit(day))
    closed = F.coalesce(F.col("closed_on") <= F.lit(day), F.lit(False))
    return rows.withColumns({"is_active": ~closed, "end_date": F.when(closed, F.col("end_date"))}).select(*DIMENSION.fieldNames())
