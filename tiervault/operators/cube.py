"""Revenue of current subscribers with every subtotal, for reports that drill down."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.functions.pricing import TIER_PRICES, cents, tier_price_exact
from tiervault.operators.drops import subscriber_attributes

CUBE_ATTRIBUTES = ("subscription_tier", "channel", "signup_month")


def revenue_cube(raw: DataFrame, dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Active users and their revenue for every combination of tier, channel and sign-up month.

    ``summed_over`` names the attributes that a row adds up; their columns are NULL there. So a NULL
    in a column it doesn't name is a group of its own: users without a tier or channel. Subscribers are
    counted per combination first; subtotals are added up from those few rows.
    """
    active = subscriber_attributes(raw, dim).where("is_active").withColumnRenamed("first_month", "signup_month")
    cells = active.groupBy(*CUBE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("users"))
    cells = cells.withColumn("mrr", F.col("users") * tier_price_exact("subscription_tier", prices))
    left_out = F.concat_ws(",", *[F.when(F.grouping(name) == 1, F.lit(name)) for name in CUBE_ATTRIBUTES])
    totals = cells.cube(*CUBE_ATTRIBUTES).agg(
        left_out.alias("summed_over"), F.sum("users").alias("total_active_users"), cents(F.sum("mrr")).alias("total_mrr")
    )
    return totals.select("summed_over", *CUBE_ATTRIBUTES, "total_active_users", "total_mrr")
