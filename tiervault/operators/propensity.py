"""Upgrade propensity of active subscribers, learned from past tier moves.

A discrete-time hazard model over 30-day windows of spell age. Every observed 30-day window
of every spell in the history is an example; its label says whether the spell ended in that
window with a move to a higher-priced tier. Examples are grouped into segments by tier,
sales channel (of the user's latest valid event), number of earlier spells (0, 1, 2, 3+) and
age window (0-29 days, 30-59, ..., 180+). A segment's rate is shrunk toward the rate of its
(tier, age window), and that toward the overall rate (empirical Bayes with ``prior_weight``
pseudo examples), so thin segments borrow strength. An active spell is scored with the rate
of the segment for its current age: the chance it moves up within the next 30 days.

A spell yields one example per 30 days of its length, so the training set grows linearly
with the history; training is aggregates and scoring is joins on small segment tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.functions.pricing import TIER_PRICES, tier_price
from tiervault.operators.events import valid_events
from tiervault.operators.history import user_tier_timeline
from tiervault.sources.storage import cut_lineage

WINDOW_DAYS = 30
LAST_AGE_WINDOW = 6


def history_as_of(dim: DataFrame, cutoff) -> DataFrame:
    """The type-2 history as it stood at the end of ``cutoff``: later spells removed, spells
    still running then reopened. For fitting on the past and checking on what followed."""
    day = F.lit(str(cutoff)).cast("date")
    running = F.col("end_date").isNull() | (F.col("end_date") > day)
    return dim.where(F.col("transaction_date") <= day).select(
        "user_id",
        "subscription_tier",
        "transaction_date",
        F.when(running, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(running, F.lit(None).cast("date")).otherwise(F.col("end_date")).alias("end_date"),
    )


def _spells(dim: DataFrame, raw: DataFrame) -> DataFrame:
    timeline = user_tier_timeline(dim)
    channel = (
        valid_events(raw)
        .groupBy("user_id")
        .agg(F.max(F.struct("event_date", "event_id", "channel")).alias("c"))
        .select("user_id", F.col("c.channel").alias("channel"))
    )
    return timeline.join(channel, "user_id", "left").select(
        "user_id",
        "subscription_tier",
        "valid_from",
        "valid_to",
        "is_active",
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        F.least(F.col("spell_no") - 1, F.lit(3)).alias("prior_spells"),
    )


def _age_window(days) -> F.Column:
    return F.least(F.floor(days / WINDOW_DAYS).cast("int"), F.lit(LAST_AGE_WINDOW))


def _examples(dim: DataFrame, spells: DataFrame, observed_until, prices: Mapping[str, float]) -> DataFrame:
    keyed = dim.where(F.col("user_id").isNotNull())
    next_price = keyed.groupBy(
        F.col("user_id").alias("n_user"), F.col("transaction_date").alias("n_day")
    ).agg(F.max(tier_price("subscription_tier", prices)).alias("next_price"))
    j = spells.join(
        next_price, (spells["user_id"] == next_price["n_user"]) & (spells["valid_to"] == next_price["n_day"]), "left"
    )
    until = F.lit(observed_until).cast("date")
    ended = F.col("valid_to").isNotNull()
    length = F.datediff(F.coalesce(F.col("valid_to"), until), F.col("valid_from"))
    # Windows at risk: up to the one holding the end, or the complete windows of a running spell.
    windows = F.when(ended, F.floor(length / WINDOW_DAYS) + 1).otherwise(F.floor(length / WINDOW_DAYS)).cast("int")
    upgraded = ended & F.coalesce(F.col("next_price") > tier_price("subscription_tier", prices), F.lit(False))
    per_spell = j.select(
        "subscription_tier",
        "channel",
        "prior_spells",
        windows.alias("windows"),
        F.floor(length / WINDOW_DAYS).cast("int").alias("end_window"),
        upgraded.alias("upgraded"),
    ).where(F.col("windows") > 0)
    w = per_spell.select("*", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("w"))
    return w.select(
        "subscription_tier",
        "channel",
        "prior_spells",
        F.least(F.col("w"), F.lit(LAST_AGE_WINDOW)).alias("age_window"),
        (F.col("upgraded") & (F.col("w") == F.col("end_window"))).cast("int").alias("label"),
    )


def upgrade_propensity_scores(
    dim: DataFrame,
    raw: DataFrame,
    prior_weight: float = 20.0,
    prices: Mapping[str, float] = TIER_PRICES,
    observed_until=None,
) -> DataFrame:
    """Score each active spell: ``user_id, subscription_tier, valid_from, channel,
    prior_spells, age_days, upgrade_probability, segment_examples``.

    ``observed_until`` is the day the history is complete to (default: its latest start or
    end date).
    """
    if observed_until is None:
        observed_until = dim.agg(
            F.greatest(F.max("transaction_date"), F.max("end_date")).alias("m")
        ).first()["m"]
    spells = cut_lineage(_spells(dim, raw))
    examples = cut_lineage(_examples(dim, spells, observed_until, prices))

    overall = examples.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    base = examples.groupBy("subscription_tier", "age_window").agg(
        F.sum("label").alias("ups"), F.count(F.lit(1)).alias("n")
    ).select(
        F.col("subscription_tier").alias("b_tier"),
        F.col("age_window").alias("b_age"),
        ((F.col("ups") + prior_weight * overall) / (F.col("n") + prior_weight)).alias("base_rate"),
    )
    segs = examples.groupBy("subscription_tier", "channel", "prior_spells", "age_window").agg(
        F.sum("label").alias("ups"), F.count(F.lit(1)).alias("n")
    ).select(
        F.col("subscription_tier").alias("s_tier"),
        F.col("channel").alias("s_channel"),
        F.col("prior_spells").alias("s_prior"),
        F.col("age_window").alias("s_age"),
        "ups",
        "n",
    )

    age = F.datediff(F.lit(observed_until).cast("date"), F.col("valid_from"))
    active = spells.where(F.col("is_active")).withColumn("age_days", age).withColumn("age_window", _age_window(F.col("age_days")))
    scored = active.join(
        base, active["subscription_tier"].eqNullSafe(base["b_tier"]) & (active["age_window"] == base["b_age"]), "left"
    ).join(
        segs,
        active["subscription_tier"].eqNullSafe(segs["s_tier"])
        & (active["channel"] == segs["s_channel"])
        & (active["prior_spells"] == segs["s_prior"])
        & (active["age_window"] == segs["s_age"]),
        "left",
    )
    prior = F.coalesce(F.col("base_rate"), F.lit(float(overall)))
    n = F.coalesce(F.col("n"), F.lit(0))
    ups = F.coalesce(F.col("ups"), F.lit(0))
    rate = (ups + prior_weight * prior) / (n + prior_weight)
    dearest = tier_price("subscription_tier", prices) >= max([0.0, *prices.values()])
    prob = F.when(dearest, F.lit(0.0)).otherwise(rate)  # no higher price to move to
    return scored.select(
        "user_id",
        "subscription_tier",
        "valid_from",
        "channel",
        "prior_spells",
        "age_days",
        F.round(prob, 6).alias("upgrade_probability"),
        n.cast("long").alias("segment_examples"),
    )


def upgrades_after(dim: DataFrame, cutoff, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Spells running at the end of ``cutoff`` that moved to a higher-priced tier within the
    next 30 days: ``user_id, valid_from, upgraded``. The outcome side of a back-test."""
    day = F.lit(str(cutoff)).cast("date")
    keyed = dim.where(F.col("user_id").isNotNull())
    next_price = keyed.groupBy(F.col("user_id").alias("n_user"), F.col("transaction_date").alias("n_day")).agg(
        F.max(tier_price("subscription_tier", prices)).alias("next_price")
    )
    running = keyed.where((F.col("transaction_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day)))
    j = running.join(
        next_price, (running["user_id"] == next_price["n_user"]) & (running["end_date"] == next_price["n_day"]), "left"
    )
    moved = (
        F.col("end_date").isNotNull()
        & (F.col("end_date") <= F.date_add(day, WINDOW_DAYS))
        & F.coalesce(F.col("next_price") > tier_price("subscription_tier", prices), F.lit(False))
    )
    return j.groupBy("user_id", F.col("transaction_date").alias("valid_from")).agg(
        F.max(moved.cast("int")).alias("upgraded")
    )
