"""Forecast monthly revenue per tier.

Per tier, an ordinary least-squares line through the month-end revenue history (revenue
against the month number) is extended ``horizon`` months ahead, with an 80% band from the
residual spread. The fit needs only five sums per tier, so it is one aggregate over the
history; nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two-sided 80% normal quantile, for the forecast band.
Z80 = 1.2815515655446004


def _month_number(c):
    return F.year(c) * 12 + F.month(c) - 1


def forecast_mrr(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast ``total_mrr`` for the next ``horizon`` month ends of each tier.

    ``history`` has ``month_end, subscription_tier, total_mrr``. Returns ``month_end,
    subscription_tier, forecast_mrr, lower_mrr, upper_mrr, months_observed``; forecasts are
    floored at zero and rounded to cents. A tier with one month of history stays flat.
    """
    h = history.select("subscription_tier", _month_number("month_end").cast("double").alias("t"), F.col("total_mrr").alias("y"))
    sums = h.groupBy("subscription_tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    # Residual sum of squares from the sums: Σ(y - a - b t)².
    rss = (
        F.col("syy")
        + F.col("n") * F.col("intercept") ** 2
        + F.col("slope") ** 2 * F.col("stt")
        - 2 * F.col("intercept") * F.col("sy")
        - 2 * F.col("slope") * F.col("sty")
        + 2 * F.col("intercept") * F.col("slope") * F.col("st")
    )
    sigma = F.when(F.col("n") > 2, F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 2))).otherwise(F.lit(0.0))
    fit = fit.withColumn("sigma", sigma)
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    t_next = F.col("last_t") + F.col("k")
    point = F.col("intercept") + F.col("slope") * t_next
    month = F.last_day(F.make_date((t_next / 12).cast("int"), (t_next % 12).cast("int") + 1, F.lit(1)))
    return ahead.select(
        month.alias("month_end"),
        "subscription_tier",
        F.round(F.greatest(point, F.lit(0.0)), 2).alias("forecast_mrr"),
        F.round(F.greatest(point - Z80 * F.col("sigma"), F.lit(0.0)), 2).alias("lower_mrr"),
        F.round(F.greatest(point + Z80 * F.col("sigma"), F.lit(0.0)), 2).alias("upper_mrr"),
        F.col("n").alias("months_observed"),
    )
