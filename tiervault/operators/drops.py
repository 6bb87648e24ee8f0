"""Which subscribers a loss of revenue comes from, in as few words as possible."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.functions.pricing import TIER_PRICES, tier_price_exact
from tiervault.operators.events import valid_events
from tiervault.operators.history import monthly_active_counts

ATTRIBUTES = ("subscription_tier", "channel", "first_month")
#: The segments have to hold this share of what was lost.
EXPLAINED = 0.8

_OUT = (
    "month_end date, named string, subscription_tier string, channel string, first_month date,"
    " mrr_before double, mrr_after double, lost double, share double"
)


def subscriber_attributes(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """The history with each user's channel (of the first valid event that has one) and first month."""
    events = valid_events(raw).where(F.col("channel").isNotNull())
    channels = events.groupBy("user_id").agg(F.min(F.struct("event_date", "event_id", "channel"))["channel"].alias("channel"))
    first = dim.groupBy("user_id").agg(F.trunc(F.min("transaction_date"), "month").alias("first_month"))
    return dim.where(F.col("user_id").isNotNull()).join(first, "user_id").join(channels, "user_id", "left")


@dataclass
class _Segment:
    """All cells that agree in some attributes, and the segments that one more attribute cuts it into."""

    values: tuple
    lost: int = 0
    cells: int = 0
    parts: dict = field(default_factory=dict)

    def best(self, most: int) -> list[tuple[int, int, tuple]]:
        """For 0, 1, 2 ... up to ``most`` segments within this one that don't overlap: the most they lost, their cells, and which."""
        found: list[tuple[int, int, tuple]] = [(0, 0, ())]
        for part in self.parts.values():
            more = part.best(most)
            a, b = np.array([f[0] for f in found]), np.array([m[0] for m in more])
            joined = []
            for k in range(min(len(a) + len(b) - 1, most + 1)):
                i = np.arange(max(0, k - len(b) + 1), min(k, len(a) - 1) + 1)
                at = int(i[np.argmax(a[i] + b[k - i])])
                joined.append((int(a[at] + b[k - at]), found[at][1] + more[k - at][1], found[at][2] + more[k - at][2]))
            found = joined
        if self.values and self.lost > 0 and (len(found) == 1 or (self.lost, -self.cells) >= (found[1][0], -found[1][1])):
            found[1:2] = [(self.lost, self.cells, (self.values,))]
        return found


def fewest_segments(lost: Mapping[tuple, int], share: float = EXPLAINED) -> list[dict[int, object]]:
    """The fewest segments that together lost at least ``share`` of what all falling cells lost.

    ``lost`` gives for each cell, a tuple of attribute values, what it lost; a gain is negative. A segment
    fixes one or more attributes, as {attribute number: value}; it loses what its cells lose less what they gain. Segments
    don't overlap: they come from cutting the cells by one attribute after another, in the order that
    needs the fewest. Of equally many segments those that lost most win, then those with the fewest cells, then with the fewest attributes.
    """
    falls = sorted((v for v in lost.values() if v > 0), reverse=True)
    wanted = share * sum(falls)
    if not falls:
        return []
    most = int(np.searchsorted(np.cumsum(falls), wanted)) + 1  # so many single cells would do
    best: tuple[tuple[int, int, int, int], list] | None = None
    for order in permutations(range(len(next(iter(lost))))):
        root = _Segment(())
        for cell, value in lost.items():
            segment = root
            for depth in range(len(order)):
                values = tuple(cell[k] for k in order[: depth + 1])
                segment = segment.parts.setdefault(values, _Segment(values))
                segment.lost += value
                segment.cells += 1
        for count, (value, cells, chosen) in enumerate(root.best(most)):
            rank = count, -value, cells, sum(map(len, chosen))
            if value >= wanted and (best is None or rank < best[0]):
                best = rank, [dict(zip(order, values)) for values in chosen]
    return best[1] if best else []


def revenue_drop_segments(
    raw: DataFrame, dim: DataFrame, month_end=None, share: float = EXPLAINED, prices: Mapping[str, float] = TIER_PRICES
) -> DataFrame:
    """The fewest segments that explain the revenue lost up to a month end, with revenue before and after.

    Subscribers fall into cells by tier, channel and first month; what the falling cells lost since the month end before is to
    be explained, also if new subscribers make up for it. Without ``month_end`` it is the one with the greatest loss.
    ``named`` tells which attributes a segment fixes; the others are NULL. The search sees one row for each cell and
    month, however many subscribers there are.
    """
    counts = monthly_active_counts(subscriber_attributes(raw, dim), by=ATTRIBUTES)
    cents = (F.col("users") * tier_price_exact("subscription_tier", prices) * 100).cast("long")
    months: dict = {}
    for r in counts.select("month_end", *ATTRIBUTES, cents.alias("cents")).where("cents > 0").collect():
        months.setdefault(r["month_end"], {})[tuple(r[a] for a in ATTRIBUTES)] = r["cents"]

    def change(before: dict, after: dict) -> dict:
        return {cell: before.get(cell, 0) - after.get(cell, 0) for cell in {**before, **after}}

    changes = {b: change(months[a], months[b]) for a, b in pairwise(sorted(months)) if month_end in (None, b)}
    rows: Sequence[tuple] = []
    if changes:
        total = {m: sum(v for v in c.values() if v > 0) for m, c in changes.items()}
        end = max(sorted(total), key=total.get)
        before = max(m for m in months if m < end)
        for fixed in fewest_segments(changes[end], share):

            def held(month: dict, fixed: dict = fixed) -> int:
                return sum(v for cell, v in month.items() if all(cell[k] == value for k, value in fixed.items()))

            was, now = held(months[before]), held(months[end])
            named = ", ".join(a for k, a in enumerate(ATTRIBUTES) if k in fixed)
            values = [fixed.get(k) for k in range(len(ATTRIBUTES))]
            rows = [*rows, (end, named, *values, was / 100, now / 100, (was - now) / 100, (was - now) / total[end])]
    return dim.sparkSession.createDataFrame(rows, _OUT)
