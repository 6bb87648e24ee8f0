"""Days on which a tier's daily event volume moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.operators.events import valid_events

#: What a shift costs, in units of noise variance times the logarithm of the series' length.
SHIFT_PENALTY = 3.0
#: Costs that differ by less than this share are equal.
_EQUAL = 1e-9


def level_shifts(counts: np.ndarray, penalty: float = SHIFT_PENALTY) -> list[int]:
    """The places that cut a series into segments of one level each, at the least total cost.

    A segment costs its squared differences from its mean; every cut costs ``penalty`` * noise * ln(n), where the noise is
    half the mean squared difference of neighbours. Equal costs go to fewer, then to earlier cuts.

    Exact dynamic programming over the last cut. A cut that is worse by more than a cut's price today stays worse
    on every later day, so it is forgotten; what remains is short unless the series never changes.
    """
    n = len(counts)
    if n < 2:
        return []
    x = counts - np.round(counts.mean())
    price = penalty * (np.diff(x) ** 2).mean() / 2 * math.log(n)
    if price == 0:
        return []
    total, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x**2)])
    best = np.zeros(n + 1)  # cost of the first t days, with one cut too many
    best[0] = -price
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    last = np.zeros(1, np.int64)  # where the last segment may begin
    for t in range(1, n + 1):
        sums = total[t] - total[last]
        cost = best[last] + squares[t] - squares[last] - sums**2 / (t - last)
        least = cost.min()
        slack = _EQUAL * (abs(least) + price + squares[t])
        equal = last[cost <= least + slack]
        sequences = [cuts[s] + ((int(s),) if s else ()) for s in equal]
        cuts[t] = min(sequences, key=lambda c: (len(c), c))
        best[t] = least + price
        last = np.append(last[cost <= best[t] + slack], t)
    return list(cuts[n])


def event_volume_shifts(raw: DataFrame, penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Per exact tier text, the days that start a new level of daily events, with the mean before and from then on.

    A day's volume is its distinct event ids; days between a tier's first and last valid event without any
    count 0. Events are counted per day before a tier's series, one number a day, goes to one task.
    """
    daily = valid_events(raw).groupBy("subscription_tier", F.unix_date("event_date").alias("day"))
    daily = daily.agg(F.count_distinct("event_id").alias("events"))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        day = series["day"].to_numpy(np.int64)
        counts = np.zeros(day.max() - day.min() + 1)
        counts[day - day.min()] = series["events"]
        cuts = level_shifts(counts, penalty)
        edges = [0, *cuts, len(counts)]
        means = np.array([counts[a:b].mean() for a, b in zip(edges, edges[1:])])
        found = pd.DataFrame({"day": day.min() + np.array(cuts, np.int64), "mean_before": means[:-1], "mean_after": means[1:]})
        found.insert(0, "subscription_tier", series["subscription_tier"].iloc[0])
        return found

    found = daily.groupBy("subscription_tier").applyInPandas(
        shifts, "subscription_tier string, day int, mean_before double, mean_after double"
    )
    return found.select("subscription_tier", F.date_from_unix_date("day").alias("shift_day"), "mean_before", "mean_after")
