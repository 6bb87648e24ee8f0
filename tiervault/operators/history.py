"""Analytics over the type-2 tier history.

A history row with a non-NULL ``user_id`` is *valid on day D* when ``transaction_date <= D``
and ``end_date`` is NULL or later than D; the ``is_active`` flag is not consulted. A *move*
is a pair of rows of one user, R with an ``end_date`` and a different row S starting on it.

Per-user work never gathers a whole user in one task: pairs are counted from per
``(user, day, tier)`` counts joined on ``(user, day)``, spell numbering offsets come from
per ``(user, day)`` counts, and month-end series come from per-month deltas.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tiervault.functions.pricing import MONEY, TIER_PRICES, cents, priced_total, tier_price_exact
from tiervault.operators.revenue import valid_on


def _keyed(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("user_id").isNotNull())


def tier_as_of(dim: DataFrame, as_of) -> DataFrame:
    """Each user's tier on a past day; among several valid rows the latest start, then greatest tier."""
    best = dim.where(valid_on(as_of)).groupBy("user_id").agg(
        F.max(F.struct("transaction_date", "subscription_tier")).alias("b")
    )
    return best.select(
        "user_id",
        F.col("b.subscription_tier").alias("subscription_tier"),
        F.col("b.transaction_date").alias("valid_from"),
    )


def month_end_range(dim: DataFrame) -> tuple:
    """Month ends of the earliest and the latest spell start (one small aggregate)."""
    row = dim.agg(
        F.last_day(F.min("transaction_date")).alias("lo"), F.last_day(F.max("transaction_date")).alias("hi")
    ).first()
    return row["lo"], row["hi"]


def monthly_active_counts(dim: DataFrame, until: dt.date | None = None, by: tuple[str, ...] = ("subscription_tier",)) -> DataFrame:
    """Rows valid at each month end per exact tier: ``(month_end, subscription_tier, users)``.

    The last month end is ``until``, by default that of the latest spell start. ``by`` names the columns
    to count by instead of the tier.

    A spell is valid on the month ends from the end of its start month up to the last month
    end before its ``end_date``. Each spell adds +1 at its first month end and -1 after its
    last; a running sum per tier over months then gives the counts, and each count holds
    until the tier's next change. The work is linear in spells and the window sorts only
    per-tier month deltas.
    """
    lo, hi = month_end_range(dim)
    if lo is None:
        return dim.select(F.lit(None).cast("date").alias("month_end"), *by, F.lit(0).cast("long").alias("users")).limit(0)
    hi_lit = F.lit(until or hi).cast("date")
    rows = _keyed(dim).select(
        *by,
        F.last_day("transaction_date").alias("first_me"),
        F.when(F.col("end_date").isNotNull(), F.date_sub(F.trunc("end_date", "month"), 1)).alias("last_me"),
    ).where(F.col("last_me").isNull() | (F.col("last_me") >= F.col("first_me")))
    plus = rows.select(*by, F.col("first_me").alias("month_end"), F.lit(1).alias("delta"))
    minus = rows.where(F.col("last_me").isNotNull()).select(
        *by, F.last_day(F.add_months("last_me", 1)).alias("month_end"), F.lit(-1).alias("delta")
    )
    deltas = (
        plus.unionByName(minus)
        .where(F.col("month_end") <= hi_lit)
        .groupBy(*by, "month_end")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy(*by).orderBy("month_end")
    level = deltas.select(
        *by,
        "month_end",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("users"),
        F.lead("month_end").over(w).alias("next_change"),
    )
    until = F.coalesce(F.last_day(F.add_months("next_change", -1)), hi_lit)
    months = F.transform(
        F.sequence(F.trunc("month_end", "month"), F.trunc(until, "month"), F.expr("interval 1 month")),
        lambda m: F.last_day(m),
    )
    return (
        level.where(F.col("users") > 0)
        .select(*by, "users", F.explode(months).alias("month_end"))
        .select("month_end", *by, F.col("users").cast("long").alias("users"))
    )


def monthly_mrr_history(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Revenue by tier at every month end across the history."""
    counts = monthly_active_counts(dim)
    return counts.select(
        "month_end",
        "subscription_tier",
        F.col("users").alias("total_active_users"),
        priced_total("users", "subscription_tier", prices).alias("total_mrr"),
    )


def _pair_counts(dim: DataFrame) -> DataFrame:
    """Move pairs per ``(change_month, from_tier, to_tier)`` with self-pairs removed.

    Ending rows and starting rows are counted per ``(user, day, tier)`` before the join, so
    the join emits one row per matching count pair, never one per row pair.
    """
    keyed = _keyed(dim)
    ends = (
        keyed.where(F.col("end_date").isNotNull())
        .groupBy("user_id", F.col("end_date").alias("day"), F.col("subscription_tier").alias("from_tier"))
        .agg(F.count(F.lit(1)).alias("a"))
    )
    starts = keyed.groupBy(
        "user_id", F.col("transaction_date").alias("day"), F.col("subscription_tier").alias("to_tier")
    ).agg(F.count(F.lit(1)).alias("b"))
    pairs = (
        ends.join(starts, ["user_id", "day"], "inner")
        .groupBy(F.trunc("day", "month").alias("change_month"), "from_tier", "to_tier")
        .agg(F.sum(F.col("a") * F.col("b")).alias("pairs"))
    )
    selfs = (
        keyed.where(F.col("end_date") == F.col("transaction_date"))
        .groupBy(F.trunc("end_date", "month").alias("change_month"), F.col("subscription_tier").alias("tier"))
        .agg(F.count(F.lit(1)).alias("selfs"))
    )
    joined = pairs.join(
        selfs,
        (pairs["change_month"] == selfs["change_month"])
        & pairs["from_tier"].eqNullSafe(selfs["tier"])
        & pairs["to_tier"].eqNullSafe(selfs["tier"]),
        "left",
    )
    return joined.select(
        pairs["change_month"],
        pairs["from_tier"],
        pairs["to_tier"],
        (pairs["pairs"] - F.coalesce(selfs["selfs"], F.lit(0))).alias("moves"),
    )


def tier_transition_matrix(dim: DataFrame) -> DataFrame:
    """Tier moves per month: ``(change_month, from_tier, to_tier, moves)``."""
    return _pair_counts(dim).where(F.col("moves") > 0)


def first_spells(dim: DataFrame) -> DataFrame:
    """Each user's earliest-starting row (ties by greatest tier): ``(user_id, start, tier)``."""
    per_day = _keyed(dim).groupBy("user_id", "transaction_date").agg(F.max("subscription_tier").alias("tier"))
    first = per_day.groupBy("user_id").agg(F.min(F.struct("transaction_date", "tier")).alias("f"))
    return first.select("user_id", F.col("f.transaction_date").alias("start"), F.col("f.tier").alias("tier"))


def mrr_movements(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Per month: new revenue from first spells, expansion and contraction from moves."""
    fs = first_spells(dim)
    new = fs.groupBy(F.trunc("start", "month").alias("month")).agg(
        F.sum(tier_price_exact("tier", prices)).alias("new_amt")
    )
    moves = _pair_counts(dim).where(F.col("moves") > 0)
    diff = tier_price_exact("to_tier", prices) - tier_price_exact("from_tier", prices)
    zero = F.lit(0).cast(MONEY)
    mv = moves.groupBy(F.col("change_month").alias("month")).agg(
        F.sum(F.col("moves") * F.greatest(diff, zero)).alias("exp_amt"),
        F.sum(F.col("moves") * F.greatest(-diff, zero)).alias("con_amt"),
    )
    j = new.join(mv, "month", "full_outer")
    return j.select(
        "month",
        cents(F.coalesce("new_amt", zero)).alias("new_mrr"),
        cents(F.coalesce("exp_amt", zero)).alias("expansion_mrr"),
        cents(F.coalesce("con_amt", zero)).alias("contraction_mrr"),
    )


def closed_spells(dim: DataFrame) -> DataFrame:
    """Closed spells with their length in days."""
    return _keyed(dim).where(
        ~F.col("is_active") & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("transaction_date"))
    ).withColumn("days", F.datediff("end_date", "transaction_date"))


def spell_duration_by_tier(dim: DataFrame) -> DataFrame:
    """Closed spells per exact tier: count, mean and longest length in days."""
    return closed_spells(dim).groupBy("subscription_tier").agg(
        F.count(F.lit(1)).alias("spells"),
        F.avg("days").alias("avg_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def approx_spell_length_quantiles(dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 closed-spell lengths per tier (rank error at most n/accuracy)."""
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return closed_spells(dim).groupBy("subscription_tier").agg(q.alias("q")).select(
        "subscription_tier",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def user_tier_timeline(dim: DataFrame) -> DataFrame:
    """Each user's spells numbered in time order, with their length.

    Order: start, then end (NULL last), then tier (NULL first), then the flag (rows equal in
    the first three are interchangeable; the flag only fixes their order). The number is the count of
    the user's rows on earlier start days plus the rank within the start day, so the only
    per-user window runs over day counts, not rows.
    """
    rows = _keyed(dim)
    per_day = rows.groupBy("user_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    w_days = Window.partitionBy("user_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "user_id", "transaction_date", F.coalesce(F.sum("n").over(w_days), F.lit(0)).alias("offset")
    )
    w_in_day = Window.partitionBy("user_id", "transaction_date").orderBy(
        F.col("end_date").asc_nulls_last(), F.col("subscription_tier").asc_nulls_first(), F.col("is_active")
    )
    ranked = rows.withColumn("rank_in_day", F.row_number().over(w_in_day))
    j = ranked.join(offsets, ["user_id", "transaction_date"], "inner")
    return j.select(
        "user_id",
        (F.col("offset") + F.col("rank_in_day")).cast("int").alias("spell_no"),
        "subscription_tier",
        F.col("transaction_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        F.datediff("end_date", "transaction_date").alias("days"),
        "is_active",
    )


def orphan_keys(dim: DataFrame) -> DataFrame:
    """Users none of whose rows is active, with their last spell."""
    agg = _keyed(dim).groupBy("user_id").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False)).cast("int")).alias("any_active"),
        F.count(F.lit(1)).alias("closed_rows"),
        F.max("end_date").alias("last_end_date"),
        F.max(F.struct("transaction_date", "end_date", "subscription_tier")).alias("last"),
    )
    return agg.where(F.col("any_active") == 0).select(
        "user_id", "closed_rows", "last_end_date", F.col("last.subscription_tier").alias("last_tier")
    )


def interval_violations(dim: DataFrame) -> DataFrame:
    """One row per (row, failed check) of the type-2 laws.

    Checks: ``several_active``, ``active_with_end``, ``closed_without_end``,
    ``end_before_start`` and ``gap_or_overlap`` (an end with no other row of the user
    starting on it).
    """
    rows = _keyed(dim).select("user_id", "subscription_tier", "transaction_date", "end_date", "is_active")
    active, start, end = F.col("is_active"), F.col("transaction_date"), F.col("end_date")
    users = rows.where(active).groupBy("user_id").agg(F.count(F.lit(1)).alias("active_rows"))
    starts = rows.groupBy("user_id", start.alias("day")).agg(F.count(F.lit(1)).alias("starting"))
    counted = rows.withColumn("day", end).join(starts, ["user_id", "day"], "left").join(users, "user_id", "left")
    others = F.coalesce("starting", F.lit(0)) - F.coalesce((start == end).cast("int"), F.lit(0))
    checks = {
        "several_active": active & (F.col("active_rows") >= 2),
        "active_with_end": active & end.isNotNull(),
        "closed_without_end": ~active & end.isNull(),
        "end_before_start": end < start,
        "gap_or_overlap": end.isNotNull() & (others <= 0),
    }
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks.items()]))
    return counted.select("user_id", "subscription_tier", "transaction_date", "end_date", F.explode(failed).alias("check"))


def churned_rows(dim: DataFrame) -> DataFrame:
    """Rows of users whose spell ended on a day on which no other row of theirs starts."""
    keyed = _keyed(dim)
    starts = keyed.groupBy(F.col("user_id").alias("s_user"), F.col("transaction_date").alias("s_day")).agg(
        F.count(F.lit(1)).alias("starting")
    )
    ended = keyed.where(F.col("end_date").isNotNull())
    joined = ended.join(starts, (F.col("user_id") == F.col("s_user")) & (F.col("end_date") == F.col("s_day")), "left")
    own = (F.col("transaction_date") == F.col("end_date")).cast("int")
    return joined.where(F.coalesce("starting", F.lit(0)) == own).select(*dim.columns)


def tier_churn_by_month(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Users lost without a next spell, and their revenue, per month and exact tier."""
    month = F.trunc("end_date", "month").alias("month")
    per_user = churned_rows(dim).groupBy(month, "subscription_tier", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    per_tier = per_user.groupBy("month", "subscription_tier").agg(
        F.count(F.lit(1)).alias("churned_users"), F.sum("rows").alias("rows")
    )
    return per_tier.select(
        "month", "subscription_tier", "churned_users", priced_total("rows", "subscription_tier", prices).alias("churned_mrr")
    )


def cohort_retention(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Share of each first-spell month's users who hold a paid tier at the end of every later month."""
    keyed = _keyed(dim)
    last_month = F.trunc(F.lit(keyed.agg(F.max("transaction_date")).first()[0]).cast("date"), "month")
    users = keyed.groupBy("user_id").agg(F.trunc(F.min("transaction_date"), "month").alias("cohort_month"))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    later = F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))
    grid = sizes.select("cohort_month", "cohort_users", F.explode(later).alias("months_later"))

    # A spell covers the ends of the months from its first up to the one before its end_date's.
    paid = keyed.where(F.col("subscription_tier").isin(*prices))
    begin = F.trunc("transaction_date", "month")
    final = F.least(last_month, F.add_months(F.trunc("end_date", "month"), -1))
    covered = paid.where(final >= begin).select("user_id", F.explode(F.sequence(begin, final, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    held = covered.distinct().join(users, "user_id")
    kept = held.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("retained_users")
    )
    retained = F.coalesce("retained_users", F.lit(0).cast("long"))
    return grid.join(kept, ["cohort_month", "months_later"], "left").select(
        "cohort_month", "months_later", "cohort_users", retained.alias("retained_users"),
        (retained / F.col("cohort_users")).alias("share"),
    )


def trial_conversion(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Per month of first trial: its users, how many took a paid tier on a later day, and after how long."""
    keyed = _keyed(dim)
    trials = keyed.where(F.col("subscription_tier") == "Trial").groupBy("user_id").agg(F.min("transaction_date").alias("trial"))
    paid = keyed.where(F.col("subscription_tier").isin(*prices)).select("user_id", F.col("transaction_date").alias("day")).distinct()
    later = F.when(F.col("day") > F.col("trial"), F.col("day"))
    users = trials.join(paid, "user_id", "left").groupBy("user_id", "trial").agg(F.min(later).alias("converted"))
    return users.groupBy(F.trunc("trial", "month").alias("trial_month")).agg(
        F.count(F.lit(1)).alias("trial_users"),
        F.count("converted").alias("converted_users"),
        (F.count("converted") / F.count(F.lit(1))).alias("share"),
        F.avg(F.datediff("converted", "trial")).alias("avg_days"),
    )


def mrr_bridge(dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Each month's change in month-end revenue against new, expansion, contraction and churned revenue.

    ``difference`` is what they leave unexplained: 0 where the history is clean.
    """
    keyed, price = _keyed(dim), tier_price_exact("subscription_tier", prices)
    zero = F.lit(0).cast("decimal(22,2)")
    valid = keyed.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("transaction_date")))
    changes = valid.select(F.trunc("transaction_date", "month").alias("month"), price.alias("change")).unionAll(
        valid.where(F.col("end_date").isNotNull()).select(F.trunc("end_date", "month").alias("month"), -price)
    )
    span = keyed.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")).where("first IS NOT NULL")
    months = span.select(
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    churn = churned_rows(dim).groupBy(F.trunc("end_date", "month").alias("month")).agg(F.sum(price).alias("churn"))
    monthly = months.join(changes.groupBy("month").agg(F.sum("change").alias("change")), "month", "left")
    monthly = monthly.join(mrr_movements(dim, prices), "month", "left").join(churn, "month", "left")
    parts = [F.coalesce(F.col(c).cast("decimal(22,2)"), zero) for c in ("change", "new_mrr", "expansion_mrr", "contraction_mrr", "churn")]
    change, new, expansion, contraction, lost = parts
    closing = F.sum(change).over(Window.orderBy("month"))  # one row per month
    return monthly.select(
        "month", cents(closing - change).alias("opening_mrr"), cents(closing).alias("closing_mrr"), cents(new).alias("new_mrr"),
        cents(expansion).alias("expansion_mrr"), cents(contraction).alias("contraction_mrr"), cents(lost).alias("churn_mrr"),
        cents(change - (new + expansion - contraction - lost)).alias("difference"),
    )
