"""The smallest explanation of lost revenue, against full enumeration and on a planted loss."""

import datetime as dt
import random
from itertools import combinations, permutations

import pytest

from tests.conftest import lake
from tiervault.operators.drops import fewest_segments, revenue_drop_segments
from tiervault.plans import jobs
from tiervault.sources.tables import DIMENSION, RAW_EVENTS


def enumerated(lost, share):
    """Every set of segments that one order of cutting yields, smallest first."""
    wanted = share * sum(v for v in lost.values() if v > 0)
    best = None
    for order in permutations(range(3)):
        segments = {tuple(c[k] for k in order[:d]) for c in lost for d in (1, 2, 3)}
        value = {s: sum(v for c, v in lost.items() if tuple(c[k] for k in order[: len(s)]) == s) for s in segments}
        for count in range(1, len(lost) + 1):
            for chosen in combinations(sorted(segments), count):
                if any(a != b and b[: len(a)] == a for a in chosen for b in chosen):
                    continue
                total = sum(value[s] for s in chosen)
                if total >= wanted and (best is None or (count, -total) < best):
                    best = count, -total
            if best and best[0] <= count:
                break
    return best


def test_fewest_segments_equal_full_enumeration():
    rng = random.Random(8)
    for _ in range(40):
        cells = {(rng.choice("ab"), rng.choice("xy"), rng.choice("12")) for _ in range(6)}
        lost = {c: rng.randint(-5, 9) for c in cells}
        found = fewest_segments(lost, 0.8)
        if not any(v > 0 for v in lost.values()):
            assert found == []
            continue
        covered = [[c for c in lost if all(c[k] == v for k, v in s.items())] for s in found]
        assert len({c for cs in covered for c in cs}) == sum(map(len, covered))
        assert (len(found), -sum(lost[c] for cs in covered for c in cs)) == enumerated(lost, 0.8)


def test_a_planted_loss_is_named(spark):
    """Partner-channel subscribers of Ultra leave in March; elsewhere a few do, and partners bring new ones to Basic."""
    rows, events = [], []
    for i in range(300):
        tier, channel = ("Basic", "Ultra")[i % 2], ("web", "ios", "partner")[i % 3]
        left = (tier, channel) == ("Ultra", "partner") or i % 50 == 0
        rows.append((str(i), tier, dt.date(2025, 1 + i % 2, 5), not left, dt.date(2025, 3, 9) if left else None))
        events.append((i, str(i), tier, "2025-01-05", channel, None, "f", dt.datetime(2026, 1, 1)))
    for i in range(300, 400):
        rows.append((str(i), "Basic", dt.date(2025, 3, 2), True, None))
        events.append((i, str(i), "Basic", "2025-03-02", "partner", None, "f", dt.datetime(2026, 1, 1)))
    found = revenue_drop_segments(spark.createDataFrame(events, RAW_EVENTS), spark.createDataFrame(rows, DIMENSION)).collect()
    assert [(r["named"], r["subscription_tier"], r["channel"], r["month_end"]) for r in found] == [
        ("subscription_tier, channel", "Ultra", "partner", dt.date(2025, 3, 31))
    ]
    assert found[0]["mrr_before"] == pytest.approx(50 * 29.99) and found[0]["mrr_after"] == 0 and found[0]["share"] > 0.9


def test_segments_of_the_sample_lake_hold_most_of_the_loss(spark):
    found = jobs.revenue_drop_segments(spark, lake("sf0.01")).collect()
    assert found and sum(r["share"] for r in found) >= 0.8
