"""How long subscribers stay, and what they still pay until they leave."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiervault.functions.pricing import TIER_PRICES, tier_price
from tiervault.operators.history import month_end_range

#: What a payment is worth that comes one month later.
MONTHLY_DISCOUNT = 0.99


def survival_curve(dim: DataFrame) -> DataFrame:
    """Per tier, the share of spells that last longer than each length at which one ended.

    The product-limit estimate: open spells are at risk until the last day the history knows and never count as
    ended, so they neither shorten the curve nor stretch it. Spells that end before they start are left out,
    repeated rows count each time.
    """
    spells = dim.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    spells = spells.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("transaction_date")))
    known_until = spells.agg(F.greatest(F.max("transaction_date"), F.max("end_date"))).first()[0]
    days = F.datediff(F.coalesce("end_date", F.lit(known_until).cast("date")), "transaction_date")
    lengths = spells.groupBy("subscription_tier", days.alias("days")).agg(
        F.count("*").alias("spells"), F.count("end_date").alias("ended")
    )
    # From here on a tier has at most one row for each length in days.
    by_length = Window.partitionBy("subscription_tier").orderBy("days")
    at_risk = F.sum("spells").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    ending = lengths.withColumn("at_risk", at_risk).where("ended > 0")
    so_far = by_length.rowsBetween(Window.unboundedPreceding, 0)
    return ending.select(
        "subscription_tier", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival")
    )


def monthly_moves(dim: DataFrame) -> DataFrame:
    """How often users went from one tier to another, or left, between neighbouring month ends.

    from_tier, to_tier, stayed (false: to no tier) and moves. A user's tier at a month end is that of
    the valid spell with the latest start, then the greatest tier text. The last month end has tiers but no moves:
    its tiers have a row with ``stayed`` NULL.
    """
    keyed = dim.where(F.col("user_id").isNotNull())
    latest = F.lit(month_end_range(keyed)[1]).cast("date")

    def number(day):
        """Months as whole numbers, so that neighbours differ by one."""
        return F.year(day) * 12 + F.month(day)

    spells = keyed.select("user_id", "subscription_tier", "transaction_date", "end_date").distinct()
    # A spell is no longer valid at the end of the month in which it ends.
    until = F.least(F.coalesce(number("end_date") - 1, number(latest)), number(latest))
    spells = spells.withColumn("first", number("transaction_date")).withColumn("until", until).where("first <= until")
    held = spells.select("user_id", "transaction_date", "subscription_tier", F.explode(F.sequence("first", "until")).alias("month"))
    held = held.groupBy("user_id", "month").agg(F.max(F.struct("transaction_date", "subscription_tier"))["subscription_tier"].alias("tier"))
    # One row for each user and month is left.
    by_user = Window.partitionBy("user_id").orderBy("month")
    following = F.lead("month").over(by_user) == F.col("month") + 1
    stayed = F.when(F.col("month") < number(latest), F.coalesce(following, F.lit(False)))
    moves = held.select(F.col("tier").alias("from_tier"), F.when(stayed, F.lead("tier").over(by_user)).alias("to_tier"), stayed.alias("stayed"))
    return moves.groupBy("from_tier", "to_tier", "stayed").agg(F.count("*").alias("moves"))


def expected_lifetime_revenue(
    dim: DataFrame, prices: Mapping[str, float] = TIER_PRICES, monthly_discount: float = MONTHLY_DISCOUNT
) -> DataFrame:
    """What a subscriber of each tier still pays on average, this month's price included.

    Subscribers move between tiers from month to month as they did in the history until they leave, which makes
    the tiers the states of an absorbing Markov chain: the values solve one linear equation per tier text.
    Only the counts of moves between tiers reach the driver. A tier without moves has its price.
    """
    spark = dim.sparkSession
    out = "subscription_tier string, user_months bigint, exit_share double, lifetime_revenue double"
    moves = monthly_moves(dim).withColumn("price", tier_price("from_tier", prices)).collect()
    tiers = list(dict.fromkeys(r["from_tier"] for r in moves))
    place = {tier: i for i, tier in enumerate(tiers)}
    price, left = np.zeros(len(tiers)), np.zeros(len(tiers), np.int64)
    counts = np.zeros((len(tiers), len(tiers)))
    for r in moves:
        i = place[r["from_tier"]]
        price[i] = r["price"]
        if r["stayed"]:
            counts[i, place[r["to_tier"]]] += r["moves"]
        elif r["stayed"] is not None:
            left[i] += r["moves"]
    total = counts.sum(axis=1) + left
    chances = counts / np.maximum(total, 1)[:, None]
    value = np.linalg.solve(np.eye(len(tiers)) - monthly_discount * chances, price)
    rows = [
        (tier, int(total[i]), float(left[i] / total[i]) if total[i] else None, float(value[i])) for tier, i in place.items()
    ]
    return spark.createDataFrame(rows, out)
