"""Held-out checks of the propensity score and the revenue forecast on a sample lake."""

import bisect

from pyspark.sql import functions as F

from tests.conftest import lake
from tiervault.operators.forecast import forecast_mrr
from tiervault.operators.history import monthly_mrr_history
from tiervault.operators.propensity import history_as_of, upgrade_propensity_scores, upgrades_after
from tiervault.sources.tables import read_table

CUTOFF = "2025-10-31"


def auc(pos, neg):
    negs = sorted(neg)
    wins = sum(bisect.bisect_left(negs, p) + 0.5 * (bisect.bisect_right(negs, p) - bisect.bisect_left(negs, p)) for p in pos)
    return wins / (len(pos) * len(negs))


def test_propensity_ranks_and_calibrates_on_later_moves(spark):
    dim = read_table(spark, lake("sf0.01"), "user_profiles")
    raw = read_table(spark, lake("sf0.01"), "tier_events")
    known_raw = raw.where(F.col("ingested_at") <= F.lit(CUTOFF + " 23:59:59").cast("timestamp"))
    scores = upgrade_propensity_scores(history_as_of(dim, CUTOFF), known_raw, observed_until=CUTOFF)
    rows = scores.join(upgrades_after(dim, CUTOFF), ["user_id", "valid_from"]).select("upgrade_probability", "upgraded").collect()
    pos = [r[0] for r in rows if r[1]]
    neg = [r[0] for r in rows if not r[1]]
    assert len(pos) > 50 and len(neg) > 500
    assert auc(pos, neg) > 0.7
    mean_pred = sum(r[0] for r in rows) / len(rows)
    assert abs(mean_pred - len(pos) / len(rows)) < 0.03


def test_forecast_beats_a_flat_forecast_on_held_out_months(spark):
    hist = monthly_mrr_history(read_table(spark, lake("sf0.01"), "user_profiles")).cache()
    months = sorted(r[0] for r in hist.select("month_end").distinct().collect())
    cut = months[-4]
    train = hist.where(F.col("month_end") <= F.lit(cut))
    fc = {(r["month_end"], r["subscription_tier"]): r["forecast_mrr"] for r in forecast_mrr(train, horizon=3).collect()}
    actual = {(r["month_end"], r["subscription_tier"]): r["total_mrr"] for r in hist.where(F.col("month_end") > F.lit(cut)).collect()}
    last = {r["subscription_tier"]: r["total_mrr"] for r in train.where(F.col("month_end") == F.lit(cut)).collect()}
    ours = flat = 0.0
    for tier in ("Basic", "Premium", "Ultra"):
        for m in months[-3:]:
            ours += abs(fc[(m, tier)] - actual[(m, tier)])
            flat += abs(last[tier] - actual[(m, tier)])
    assert ours < flat
