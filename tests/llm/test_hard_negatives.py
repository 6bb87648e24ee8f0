import math
import random

import numpy as np
from pyspark.sql import functions as F

from tiervault.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, windows string"


def brute_force(rows, is_anchor, positives=5, negatives=5):
    known = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        known[i] = min(known.get(i, (label, whole)), (label, whole))
    out = set()
    for a in filter(is_anchor, known):
        label, vector = known[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in known.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            p = -minus
            near = [(i, -m) for m, i, other in scored if other != label and 80 * p <= -100 * m <= 100 * p]
            out |= {(a, positive, rank, i, p, n) for rank, (i, n) in enumerate(near[:negatives], 1)}
    return out


def vectors(seed, n, width=24):
    """Clusters of like vectors, a third of the rows one and the same vector, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=width) * 0.4).tolist(), "x") for i in range(n)]
    rows += [(n + i, i % 3, centres[0].tolist(), None) for i in range(n // 2)]
    odd = [(5000, None, [1.0] * width, ""), (5010, 1, None, ""), (5020, 1, [math.nan] * width, ""), (5030, 1, [None] * width, "")]
    odd += [(5040, 1, [math.inf] * width, ""), (5050, 1, [], ""), (5060, 2, [1.0, 2.0], ""), (5070, 1, [0.0] * width, ""), (None, 1, [1.0], "")]
    odd += [(5080, 3, [-1.0] * (width + 3), ""), (20, 2, [3.0] * width, "")]
    return rows + odd


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr(hard_negatives, "_SCORES_AT_ONCE", 700)
    for seed in (1, 2):
        rows = vectors(seed, 400)
        random.Random(seed).shuffle(rows)
        found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
        got = [tuple(r) for r in found.collect()]
        want = brute_force(rows, lambda i: i % 10 == 0)
        assert len(got) == len(want) > 500
        assert set(got) == want


def test_no_rows_give_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_pairs_reach_the_threshold_exactly():
    rng = np.random.default_rng(3)
    q, x = rng.integers(-90, 90, (30, 40)).astype(float), rng.integers(-90, 90, (500, 40)) * np.geomspace(1, 0.01, 40).round(2)
    least = np.quantile(q @ x.T, 0.97, axis=1)
    a, b, score = hard_negatives.pairs_at_least(q, x, least)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(k.tolist() for k in np.nonzero(q @ x.T >= least[:, None]))))
    assert np.allclose(score, (q @ x.T)[a, b])
