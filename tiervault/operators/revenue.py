"""Monthly recurring revenue (MRR) per tier.

Current subscribers are dimension rows with ``is_active`` true, grouped by exact tier text
(NULL is a group). A tier's users are those rows with a non-NULL ``user_id``, repeats
counted; its revenue is users × price, rounded half up to cents. Tiers without rows are
absent, not zero. The grouping has a handful of keys, so it is a partial-then-final
aggregate with a tiny shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.functions.pricing import TIER_PRICES, priced_total, tier_price


def _date_literal(report_date):
    if report_date is None:
        return F.current_date()
    return F.lit(str(report_date)).cast("date")


def active_users_by_tier(dim: DataFrame) -> DataFrame:
    """Current subscribers per exact tier text (not a distinct count)."""
    return dim.where(F.col("is_active")).groupBy("subscription_tier").agg(
        F.count("user_id").alias("total_active_users")
    )


def price_report(counts: DataFrame, report_date=None, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Price per-tier user counts ``(subscription_tier, total_active_users)``."""
    return counts.select(
        "subscription_tier",
        "total_active_users",
        tier_price("subscription_tier", prices).alias("tier_price"),
        priced_total("total_active_users", "subscription_tier", prices).alias("total_mrr"),
        _date_literal(report_date).alias("report_date"),
    )


def mrr_report(dim: DataFrame, report_date=None, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """The revenue report: one row per tier of active rows.

    ``report_date`` defaults to the run's date (``current_date()`` in the session time zone;
    sessions of this library run in UTC).
    """
    return price_report(active_users_by_tier(dim), report_date, prices)


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows in tier order (code-point order, NULL first)."""
    return report.orderBy(F.col("subscription_tier").asc_nulls_first()).limit(n)


def valid_on(day) -> "F.Column":
    """Dimension rows valid on ``day``: started on or before it and not ended by it."""
    d = F.lit(str(day)).cast("date") if not isinstance(day, F.Column) else day
    return (
        F.col("user_id").isNotNull()
        & (F.col("transaction_date") <= d)
        & (F.col("end_date").isNull() | (F.col("end_date") > d))
    )


def mrr_as_of(dim: DataFrame, as_of, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """The revenue report recomputed for a past day from the history (flag ignored)."""
    counts = dim.where(valid_on(as_of)).groupBy("subscription_tier").agg(
        F.count(F.lit(1)).alias("total_active_users")
    )
    return price_report(counts, as_of, prices)
