"""Survival, lifetime revenue, billed tiers and volume shifts on small made-up histories."""

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import lake
from tiervault.operators import billing, lifetime, volume
from tiervault.sources.tables import DIMENSION, RAW_EVENTS, read_table


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def history(spark, rows):
    return spark.createDataFrame([(u, t, day(a), b is None, None if b is None else day(b)) for u, t, a, b in rows], DIMENSION)


def test_survival_by_hand_with_ties_and_open_spells(spark):
    # Lengths 2, 2, 5 ended; 5 and 9 open; one spell of another tier; rows that don't count.
    rows = [("a", "B", 0, 2), ("b", "B", 3, 5), ("c", "B", 0, 5), ("d", "B", 4, None), ("e", "B", 0, None), ("f", None, 0, 9), (None, "B", 0, 1), ("g", "B", 5, 4)]
    got = {(r["subscription_tier"], r["days"]): (r["at_risk"], r["ended"], r["survival"]) for r in lifetime.survival_curve(history(spark, rows)).collect()}
    assert got == {("B", 2): (5, 2, 0.6), ("B", 5): (3, 1, pytest.approx(0.4)), (None, 9): (1, 1, 0.0)}
    assert lifetime.survival_curve(history(spark, rows).limit(0)).count() == 0


def test_lifetime_revenue_solves_the_moves(spark):
    """Against a value iteration over tiers looked up for each user and month end."""
    rows = [(r["user_id"], r["subscription_tier"], r["transaction_date"], r["end_date"]) for r in read_table(spark, lake("odd"), "user_profiles").collect()]
    rows = [r for r in rows if r[0] is not None]
    first, last = min(r[2] for r in rows), max(r[2] for r in rows)
    ends = []
    for k in range(first.year * 12 + first.month, last.year * 12 + last.month + 1):
        ends.append(dt.date(k // 12, k % 12 + 1, 1) - dt.timedelta(days=1))
    users = {}
    for u, *spell in rows:
        users.setdefault(u, []).append(spell)
    moves, held = {}, set()
    for spells in users.values():
        path = []
        for end in ends:
            valid = [(a, t is not None, t or "") for t, a, b in spells if a <= end and (b is None or b > end)]
            path.append((max(valid)[2] if max(valid)[1] else None,) if valid else None)
        held |= {p for p in path if p}
        for a, b in zip(path, path[1:]):
            if a:
                moves.setdefault(a, []).append(b)
    price = {("Basic",): 9.99, ("Premium",): 19.99, ("Ultra",): 29.99}
    value = dict.fromkeys(held, 0.0)
    for _ in range(4000):
        value = {t: price.get(t, 0.0) + 0.99 * sum(value.get(b, 0.0) for b in moves.get(t, [])) / max(1, len(moves.get(t, []))) for t in held}
    got = {(r["subscription_tier"],): tuple(r)[1:] for r in lifetime.expected_lifetime_revenue(read_table(spark, lake("odd"), "user_profiles")).collect()}
    assert got.keys() == held
    for tier, (months, exits, revenue) in got.items():
        out = moves.get(tier, [])
        assert months == len(out) and exits == (pytest.approx(out.count(None) / len(out)) if out else None)
        assert revenue == pytest.approx(value[tier], abs=1e-6)
    assert lifetime.expected_lifetime_revenue(history(spark, [("a", "B", 0, None)]).limit(0)).count() == 0


def test_tier_at_event_by_hand(spark):
    dim = history(spark, [("a", "Basic", 0, 40), ("a", "Basic", 0, 40), ("a", "Ultra", 40, None), ("a", None, 40, None), ("b", "Trial", 500, 510), (None, "x", 0, None)])
    sent = [("a", 0), ("a", 0), ("a", 39), ("a", 40), ("a", 3000), ("b", 499), ("b", 509), ("b", 510), ("c", 1)]
    rows = [(i, u, "sent", str(day(d)), None, None, "f", dt.datetime(2026, 1, 1)) for i, (u, d) in enumerate(sent)]
    rows += [(99, "a", "sent", "soon", None, None, "f", dt.datetime(2026, 1, 1)), (98, None, "sent", "2025-01-01", None, None, "f", dt.datetime(2026, 1, 1))]
    got = {r["event_id"]: (r["held_tier"], r["held_since"]) for r in billing.tier_at_event(spark.createDataFrame(rows, RAW_EVENTS), dim).collect()}
    basic, ultra, none = ("Basic", day(0)), ("Ultra", day(40)), (None, None)
    assert got == dict(enumerate([basic, basic, basic, ultra, ultra, none, ("Trial", day(500)), none, none]))


def test_no_task_holds_all_days_of_a_busy_user(spark):
    """The join with spells is keyed by user and block of days."""
    plan = billing.tier_at_event(read_table(spark, lake("sf0.001"), "tier_events"), read_table(spark, lake("sf0.001"), "user_profiles"))
    joins = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join Inner" in line]
    assert any("block#" in line and "user_id#" in line for line in joins)


def least_cost_cuts(counts):
    """Every set of cuts, with exact costs except for the logarithm."""
    n = len(counts)
    if n == 1:
        return []
    noise = Fraction(sum((a - b) ** 2 for a, b in zip(counts, counts[1:])), 2 * (n - 1))
    if not noise:
        return []

    def spread(part):
        return sum(Fraction(v) ** 2 for v in part) - Fraction(sum(part)) ** 2 / len(part)

    found = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            found.append((sum(spread(counts[a:b]) for a, b in zip(edges, edges[1:])), k, cuts))
    return list(min(found, key=lambda f: (round(float(f[0]) + 3 * float(noise) * math.log(n) * f[1], 9), f[1], f[2]))[2])


def test_shifts_cost_least_and_ties_go_to_earlier_days():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 11)
        level, counts = 5, []
        for _ in range(n):
            level = rng.choice([level, level, level, 40, 5])
            counts.append(level + rng.randint(0, 2))
        assert volume.level_shifts(np.array(counts, float)) == least_cost_cuts(counts), counts
    assert volume.level_shifts(np.array([0, 0, 9, 9, 0, 0, 9, 9, 9, 9, 9, 9.0] * 1)) == least_cost_cuts([0, 0, 9, 9, 0, 0, 9, 9, 9, 9, 9, 9])


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    rng = np.random.default_rng(5)
    rows, n = [], 0
    for tier, levels in {"moves": [(0, 60, 20), (60, 130, 50), (130, 200, 8)], "flat": [(0, 200, 20)], "constant": [(0, 50, 3)], None: [(7, 8, 1)]}.items():
        for a, b, level in levels:
            for d in range(a, b):
                for _ in range(level if tier in ("constant", None) else int(rng.poisson(level))):
                    rows.append((n, "u", tier, str(day(d)), None, None, "f", dt.datetime(2026, 1, 1)))
                    n += 1
    rows += rows[:500]  # repeated deliveries
    got = volume.event_volume_shifts(spark.createDataFrame(rows, RAW_EVENTS)).orderBy("shift_day").collect()
    assert [(r["subscription_tier"], r["shift_day"]) for r in got] == [("moves", day(60)), ("moves", day(130))]
    assert got[0]["mean_before"] == pytest.approx(20, abs=2) and got[0]["mean_after"] == got[1]["mean_before"]
