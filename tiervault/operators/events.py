"""Operators over the raw event table.

A *valid event* has a non-NULL ``user_id`` and a ``transaction_date`` that names a real day
(see :func:`tiervault.functions.event_day`). A user's *latest event* has the greatest day,
then the greatest ``event_id``, then the greatest tier text, NULL lowest in each. User ids
and tiers compare as exact text.

Per-user results are aggregates with a map-side partial step, so a user who owns a large
share of the events is reduced inside each input partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiervault.functions._cols import as_col
from tiervault.functions.dates import event_day, hours_since_day_start
from tiervault.sources.tables import RAW_COLUMNS

TIER_NAMES = ("Basic", "Premium", "Ultra", "Trial")


def with_event_day(raw: DataFrame, name: str = "event_date") -> DataFrame:
    return raw.withColumn(name, event_day("transaction_date"))


def valid_events(raw: DataFrame) -> DataFrame:
    """Valid raw events, with their day as ``event_date``."""
    return with_event_day(raw).where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())


def _candidates(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return valid.select("user_id", "event_date", "event_id", "subscription_tier", *carry)


def latest_from_candidates(candidates: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Latest event per user among rows ``(user_id, event_date, event_id, subscription_tier)``.

    ``max`` over a struct orders by its fields left to right with NULL lowest, which is the
    latest-event order; the aggregate runs partially on each input partition first. ``carry``
    names further columns taken from the same event (they only order exact ties).
    """
    best = candidates.groupBy("user_id").agg(
        F.max(F.struct("event_date", "event_id", "subscription_tier", *carry)).alias("best")
    )
    return best.select(
        "user_id",
        F.col("best.event_id").alias("event_id"),
        F.col("best.subscription_tier").alias("subscription_tier"),
        F.col("best.event_date").alias("transaction_date"),
        *[F.col(f"best.{c}").alias(c) for c in carry],
    )


def latest_per_user(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per user with a valid event: its latest ``event_id``, tier, date and ``carry``."""
    return latest_from_candidates(_candidates(valid_events(raw), carry), carry)


def fold_latest(previous: DataFrame | None, new_raw: DataFrame) -> DataFrame:
    """Latest events after adding ``new_raw`` to events whose latest rows are ``previous``.

    Equal to :func:`latest_per_user` over all events, because the latest event is a maximum:
    the maximum of the earlier maxima and the new rows is the maximum of everything.
    """
    fresh = _candidates(valid_events(new_raw))
    if previous is None:
        return latest_from_candidates(fresh)
    carried = previous.select(
        "user_id", F.col("transaction_date").alias("event_date"), "event_id", "subscription_tier"
    )
    return latest_from_candidates(carried.unionByName(fresh))


def invalid_events(raw: DataFrame) -> DataFrame:
    """Raw rows that can never enter the dimension, with the reason.

    ``malformed`` when all five event fields are NULL, else ``null_user`` when the user is
    missing, else ``bad_date``.
    """
    day = event_day("transaction_date")
    malformed = (
        F.col("event_id").isNull()
        & F.col("user_id").isNull()
        & F.col("subscription_tier").isNull()
        & F.col("transaction_date").isNull()
        & F.col("channel").isNull()
    )
    reason = (
        F.when(malformed, F.lit("malformed"))
        .when(F.col("user_id").isNull(), F.lit("null_user"))
        .otherwise(F.lit("bad_date"))
    )
    return raw.where(F.col("user_id").isNull() | day.isNull()).select(*RAW_COLUMNS, reason.alias("reason"))


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Event ids delivered more than once, their copy and file counts, and whether copies agree.

    Copies agree when the smallest and greatest ``(user_id, tier, date, channel)`` are equal
    with NULL equal to NULL, which needs no distinct aggregation.
    """
    payload = F.struct("user_id", "subscription_tier", "transaction_date", "channel")
    agg = (
        raw.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min(payload).alias("lo"),
            F.max(payload).alias("hi"),
        )
        .where(F.col("copies") >= 2)
    )
    same = (
        F.col("lo.user_id").eqNullSafe(F.col("hi.user_id"))
        & F.col("lo.subscription_tier").eqNullSafe(F.col("hi.subscription_tier"))
        & F.col("lo.transaction_date").eqNullSafe(F.col("hi.transaction_date"))
        & F.col("lo.channel").eqNullSafe(F.col("hi.channel"))
    )
    return agg.select("event_id", "copies", "files", same.alias("identical"))


def late_events(raw: DataFrame) -> DataFrame:
    """Valid rows that arrived after a newer event of the same user.

    A row is late when its user has a valid row with a later day ingested strictly earlier;
    ``days_late`` is the greatest such earlier-ingested day minus the row's day. Rows are
    first reduced to one per ``(user, ingested_at)``, so the running maximum walks commit
    times, not events, and a busy account is spread over its commits in the final join.
    """
    valid = valid_events(raw)
    per_commit = valid.groupBy("user_id", "ingested_at").agg(F.max("event_date").alias("commit_max"))
    w = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_micros("ingested_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior = per_commit.select(
        "user_id", "ingested_at", F.max("commit_max").over(w).alias("prior_max")
    ).where(F.col("prior_max").isNotNull())
    joined = valid.join(prior, ["user_id", "ingested_at"], "inner")
    return joined.where(F.col("prior_max") > F.col("event_date")).select(
        "event_id",
        "user_id",
        F.col("event_date").alias("transaction_date"),
        "ingested_at",
        F.datediff("prior_max", "event_date").alias("days_late"),
    )


def latest_date_conflicts(raw: DataFrame) -> DataFrame:
    """Users whose valid events on their latest day name several tiers, and the winner.

    First one row per ``(user, day)`` with its distinct tier count and its greatest
    ``(event_id, tier)``; then each user's latest day. Both steps aggregate partially.
    """
    per_day = (
        valid_events(raw)
        .groupBy("user_id", "event_date")
        .agg(
            F.count_distinct("subscription_tier").alias("tiers"),
            F.max(F.struct("event_id", "subscription_tier")).alias("top"),
        )
    )
    last = per_day.groupBy("user_id").agg(
        F.max(F.struct("event_date", "tiers", F.col("top.subscription_tier").alias("winner"))).alias("l")
    )
    return last.select(
        "user_id",
        F.col("l.event_date").alias("latest_date"),
        F.col("l.tiers").alias("tiers"),
        F.col("l.winner").alias("winner"),
    ).where(F.col("tiers") >= 2)


def trimmed(text: Column | str) -> Column:
    """A text without leading and trailing Unicode white space."""
    return F.regexp_replace(as_col(text), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def canonical_tier(tier: Column | str) -> Column:
    """The paid or trial tier a spelling stands for, ignoring case and outer white space."""
    lowered = F.lower(trimmed(tier))
    expr = None
    for name in TIER_NAMES:
        cond = lowered == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def tier_value_profile(raw: DataFrame, priced: tuple[str, ...] = ("Basic", "Premium", "Ultra")) -> DataFrame:
    """Every tier spelling in the raw events with its rows, users and canonical tier."""
    agg = raw.groupBy("subscription_tier").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )
    return agg.select(
        "subscription_tier",
        "rows",
        "users",
        canonical_tier("subscription_tier").alias("canonical"),
        F.coalesce(F.col("subscription_tier").isin(*priced), F.lit(False)).alias("priced"),
    )


def daily_events_by_tier(raw: DataFrame) -> DataFrame:
    """Valid events per day and exact tier: rows, distinct event ids and distinct users."""
    return (
        valid_events(raw)
        .groupBy("event_date", "subscription_tier")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def channel_mix_by_tier(raw: DataFrame) -> DataFrame:
    """Distinct valid events per (tier, channel) and their share of the tier's distinct events.

    Both counts come from one distinct pass over ``(tier, channel, event_id)``, so the raw
    table is scanned once.
    """
    pairs = valid_events(raw).select("subscription_tier", "channel", "event_id").distinct()
    per_channel = pairs.groupBy("subscription_tier", "channel").agg(F.count("event_id").alias("events"))
    per_tier = pairs.groupBy("subscription_tier").agg(F.count_distinct("event_id").alias("tier_events"))
    joined = per_channel.join(
        per_tier, per_channel["subscription_tier"].eqNullSafe(per_tier["subscription_tier"]), "left"
    )
    return joined.select(
        per_channel["subscription_tier"],
        per_channel["channel"],
        per_channel["events"],
        F.try_divide(per_channel["events"], per_tier["tier_events"]).alias("share"),
    )


def approx_distinct_users_by_tier(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per exact tier text over valid events.

    A mergeable HLL sketch per tier: exact while a tier has few users (the sketch keeps a
    list of hashed coupons until it fills) and about 0.8% relative error beyond.
    """
    return (
        valid_events(raw)
        .groupBy("subscription_tier")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("users_estimate"))
    )


def approx_ingest_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of hours from 00:00 UTC of the event day to ingestion, per channel."""
    lag = valid_events(raw).select("channel", hours_since_day_start("ingested_at", "event_date").alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lag.groupBy("channel").agg(q.alias("q")).select(
        "channel",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p95_hours"),
        F.col("q")[2].alias("p99_hours"),
    )
