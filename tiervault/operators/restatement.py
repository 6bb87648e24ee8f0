"""Revenue and tier history recomputed from complete or cleaned input.

The recorded history keeps one event per user and refresh, takes tier texts and account ids as
sent, and never looks back. These operators show what it would say without those limits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiervault.functions.pricing import TIER_PRICES, priced_total, tier_price
from tiervault.operators.events import canonical_tier, trimmed, valid_events
from tiervault.operators.history import month_end_range, monthly_active_counts


def history_from_events(raw: DataFrame) -> DataFrame:
    """The full tier history of every user: one spell per change of tier between event days.

    Valid events with a tier count. A day's tier is that of its event with the greatest id, then
    the greatest tier text. Events are reduced to one row per user and day before the window, so
    even the busiest account is as long as the calendar at most.
    """
    named = valid_events(raw).where(F.col("subscription_tier").isNotNull())
    per_day = named.groupBy("user_id", "event_date").agg(F.max(F.struct("event_id", "subscription_tier")).alias("last"))
    days = Window.partitionBy("user_id").orderBy("event_date")
    tier = F.col("last.subscription_tier")
    starts = per_day.select("user_id", "event_date", tier.alias("subscription_tier"), F.lag(tier).over(days).alias("before"))
    starts = starts.where(F.col("before").isNull() | (F.col("before") != F.col("subscription_tier")))
    end = F.lead("event_date").over(days)
    return starts.select(
        "user_id", "subscription_tier", F.col("event_date").alias("transaction_date"), end.isNull().alias("is_active"), end.alias("end_date")
    )


def mrr_restatement(restated: DataFrame, recorded: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Month-end users and revenue per exact tier of two histories, and by how much they differ."""
    recorded = recorded.where(F.col("user_id").isNotNull())
    ends = [end for end in (month_end_range(restated)[1], month_end_range(recorded)[1]) if end]
    until, none = max(ends, default=None), F.lit(0).cast("long")
    sides = [
        monthly_active_counts(history, until).select("month_end", "subscription_tier", *users)
        for history, users in (
            (restated, (F.col("users").alias("restated_users"), none.alias("recorded_users"))),
            (recorded, (none.alias("restated_users"), F.col("users").alias("recorded_users"))),
        )
    ]
    counts = sides[0].unionByName(sides[1]).groupBy("month_end", "subscription_tier").agg(
        F.sum("restated_users").alias("restated_users"), F.sum("recorded_users").alias("recorded_users")
    )
    priced = _priced(counts, ("restated", "recorded"), prices)
    return priced.withColumn("difference", F.round(F.col("restated_mrr") - F.col("recorded_mrr"), 2))


def corrected_mrr(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Users and revenue per paid tier as reported, and with misspelt tiers and padded ids mended.

    A mended account counts once, by its latest active spell; ties go to the higher price. Every
    paid tier has a row.
    """
    active = dim.where(F.col("is_active") & F.col("user_id").isNotNull())
    reported = active.groupBy("subscription_tier").agg(F.count(F.lit(1)).alias("reported_users"))
    mended = canonical_tier("subscription_tier")
    accounts = active.groupBy(trimmed("user_id").alias("account")).agg(
        F.max(F.struct("transaction_date", tier_price(mended, prices).alias("price"), mended.alias("tier"))).alias("last")
    )
    corrected = accounts.groupBy(F.col("last.tier").alias("subscription_tier")).agg(F.count(F.lit(1)).alias("corrected_users"))
    tiers = dim.sparkSession.createDataFrame([(name,) for name in prices], "subscription_tier string")
    counts = tiers.join(reported, "subscription_tier", "left").join(corrected, "subscription_tier", "left")
    priced = _priced(counts.fillna(0), ("reported", "corrected"), prices)
    return priced.withColumn("difference", F.round(F.col("corrected_mrr") - F.col("reported_mrr"), 2))


def _priced(counts: DataFrame, sides: tuple[str, str], prices: Mapping[str, float]) -> DataFrame:
    """Users and revenue of both sides, in the order given, after the other columns."""
    keys = [c for c in counts.columns if not c.endswith("_users")]
    revenue = [priced_total(f"{side}_users", "subscription_tier", prices).alias(f"{side}_mrr") for side in sides]
    return counts.select(*keys, *[f"{side}_users" for side in sides], *revenue)
