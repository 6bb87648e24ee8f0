"""History analytics on small hand-made histories, checked against brute-force Python."""

import datetime as dt
import random

from tiervault.operators import history
from tiervault.operators.forecast import forecast_mrr
from tiervault.operators.propensity import upgrade_propensity_scores
from tiervault.sources.tables import DIMENSION

D = dt.date


def dim(spark, rows):
    return spark.createDataFrame(rows, DIMENSION)


def hot_history(n_spells=300, n_users=40, seed=7):
    """One account with many spells and many ordinary users, with repeats and dirt."""
    rnd = random.Random(seed)
    tiers = ["Basic", "Premium", "Ultra", "Trial", None, "basic"]
    rows = []
    day = D(2025, 1, 1)
    for i in range(n_spells):
        start = day + dt.timedelta(days=i)
        rows.append(("hot", rnd.choice(tiers), start, False, start + dt.timedelta(days=1)))
    rows.append(("hot", "Ultra", day + dt.timedelta(days=n_spells), True, None))
    for u in range(n_users):
        start = day + dt.timedelta(days=rnd.randrange(0, 300))
        end = start + dt.timedelta(days=rnd.randrange(0, 90))
        rows.append((f"u{u}", rnd.choice(tiers), start, False, end))
        rows.append((f"u{u}", rnd.choice(tiers), end, True, None))
        if u % 7 == 0:
            rows.append(rows[-1])
    rows.append((None, "Basic", day, True, None))
    return rows


def brute_moves(rows):
    out = {}
    keyed = [r for r in rows if r[0] is not None]
    for i, r in enumerate(keyed):
        if r[4] is None:
            continue
        for j, s in enumerate(keyed):
            if i != j and s[0] == r[0] and s[2] == r[4]:
                key = (r[4].replace(day=1), r[1], s[1])
                out[key] = out.get(key, 0) + 1
    return out


def test_transition_matrix_matches_pairs(spark):
    rows = hot_history()
    got = {(r["change_month"], r["from_tier"], r["to_tier"]): r["moves"] for r in history.tier_transition_matrix(dim(spark, rows)).collect()}
    assert got == brute_moves(rows)


def test_timeline_numbers_each_user_from_one(spark):
    rows = hot_history()
    got = history.user_tier_timeline(dim(spark, rows)).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"], []).append(r)
    for user, spells in by_user.items():
        spells.sort(key=lambda r: r["spell_no"])
        assert [r["spell_no"] for r in spells] == list(range(1, len(spells) + 1))
        keys = [(r["valid_from"], r["valid_to"] or D(9999, 1, 1)) for r in spells]
        assert keys == sorted(keys)
    assert len(got) == len([r for r in rows if r[0] is not None])


def test_monthly_history_matches_month_end_scan(spark):
    rows = hot_history()
    got = {(r["month_end"], r["subscription_tier"]): r["total_active_users"] for r in history.monthly_mrr_history(dim(spark, rows)).collect()}
    lo = min(r[2] for r in rows)
    hi = max(r[2] for r in rows)
    want = {}
    m = D(lo.year, lo.month, 1)
    while m <= hi:
        nxt = D(m.year + (m.month == 12), m.month % 12 + 1, 1)
        month_end = nxt - dt.timedelta(days=1)
        for r in rows:
            if r[0] is not None and r[2] <= month_end and (r[4] is None or r[4] > month_end):
                want[(month_end, r[1])] = want.get((month_end, r[1]), 0) + 1
        m = nxt
    assert got == want


def test_orphans_and_violations(spark):
    rows = [
        ("a", "Basic", D(2025, 1, 1), False, D(2025, 2, 1)),
        ("a", "Premium", D(2025, 2, 1), False, D(2025, 3, 1)),
        ("b", "Basic", D(2025, 1, 1), True, D(2025, 2, 1)),
        ("b", "Ultra", D(2025, 1, 5), True, None),
        ("c", "Basic", D(2025, 3, 1), False, D(2025, 2, 1)),
        ("c", "Basic", D(2025, 2, 1), True, None),
    ]
    orphans = history.orphan_keys(dim(spark, rows)).collect()
    assert [(r["user_id"], r["closed_rows"], r["last_end_date"], r["last_tier"]) for r in orphans] == [("a", 2, D(2025, 3, 1), "Premium")]
    checks = sorted((r["user_id"], r["transaction_date"], r["check"]) for r in history.interval_violations(dim(spark, rows)).collect())
    assert checks == sorted(
        [
            ("a", D(2025, 2, 1), "gap_or_overlap"),
            ("b", D(2025, 1, 1), "several_active"),
            ("b", D(2025, 1, 5), "several_active"),
            ("b", D(2025, 1, 1), "active_with_end"),
            ("b", D(2025, 1, 1), "gap_or_overlap"),
            ("c", D(2025, 3, 1), "end_before_start"),
        ]
    )


def test_forecast_extends_a_linear_series(spark):
    rows = [(D(2025, m, 28), "Basic", 10, 100.0 + 10 * m) for m in range(1, 11)]
    hist = spark.createDataFrame(rows, "month_end date, subscription_tier string, total_active_users long, total_mrr double")
    got = sorted((r["month_end"], r["forecast_mrr"], r["lower_mrr"], r["upper_mrr"]) for r in forecast_mrr(hist, horizon=2).collect())
    assert got == [(D(2025, 11, 30), 210.0, 210.0, 210.0), (D(2025, 12, 31), 220.0, 220.0, 220.0)]


def test_propensity_ranks_upgraders_first(spark):
    """A segment that upgraded early in the past scores above one that never did."""
    rnd = random.Random(3)
    rows, events = [], []
    observed = D(2025, 9, 1)
    for u in range(240):
        fresh = u >= 200
        user = f"fresh{u}" if fresh else f"u{u}"
        channel = "web" if u % 2 else "ios"
        start = observed - dt.timedelta(days=rnd.randrange(1, 20)) if fresh else D(2025, 1, 1) + dt.timedelta(days=rnd.randrange(0, 150))
        if channel == "web" and not fresh:
            # web subscribers on Basic moved up within two weeks
            rows.append((user, "Basic", start, False, start + dt.timedelta(days=10)))
            rows.append((user, "Premium", start + dt.timedelta(days=10), True, None))
        else:
            rows.append((user, "Basic", start, True, None))
        events.append((u, user, "Basic", start.isoformat(), channel, None, "f", dt.datetime(2025, 9, 1)))
    history_df = dim(spark, rows)
    raw = spark.createDataFrame(events, "event_id long, user_id string, subscription_tier string, transaction_date string, channel string, rescued_data string, source_file string, ingested_at timestamp")
    scored = upgrade_propensity_scores(history_df, raw, observed_until=observed).where("user_id LIKE 'fresh%'").collect()
    web = [r["upgrade_probability"] for r in scored if r["channel"] == "web" and r["subscription_tier"] == "Basic"]
    ios = [r["upgrade_probability"] for r in scored if r["channel"] == "ios" and r["subscription_tier"] == "Basic"]
    assert web and ios and min(web) > max(ios)
    assert all(0.0 <= r["upgrade_probability"] <= 1.0 for r in scored)
