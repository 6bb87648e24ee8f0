"""Hard negatives for contrastive training, by threshold joins over an inverted index.

A hard negative is a row of another label that scores almost as high with the anchor as one of the
anchor's positives. Scores are whole numbers: inner products of components scaled and rounded down.

Anchors and rows meet in blocks: every task holds one block of anchors and streams one block of rows.
Within a batch of rows the dimensions that carry most weight are indexed first, and a row's last
dimensions are left out of the index where the norm of what they hold can't lift any score over the
threshold. Scores are then summed up dimension by dimension, and what the remaining norms can't lift over an
anchor's threshold is dropped on the way. Thresholds start high and are lowered until every window of
the anchor has its rows; from then on the worst of these rows sets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiervault.llm.components import stored

#: Components are multiplied by this and rounded down before scoring.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores between these shares of the positive's score.
LEAST_PERCENT = 80
MOST_PERCENT = 100
#: Anchors that one task holds, rows that it streams past them at most, and the tasks that share a small table.
ANCHORS_AT_ONCE = 1 << 15
ROWS_AT_ONCE = 1 << 20
LEAST_ROW_BLOCKS = 16
#: Scores of one step within a task.
_SCORES_AT_ONCE = 1 << 20
_DIMENSIONS_AT_ONCE = 16
#: How far down from the greatest possible score each threshold lies, as long as windows have room.
_LOWERED = (0.125, 0.5, 1.0)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that can take part.

    Rows with a NULL vec_id, label or vector, or with a component that is NULL, NaN or infinite, take no
    part. Of several rows with one vec_id the least (by label, then vector) does.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One scaled vector per line; shorter vectors end in zeros, and so does the index beyond ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), max([width, *sizes.tolist()])))
    line = np.repeat(np.arange(len(sizes)), sizes)
    out[line, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _rest_norms(m: np.ndarray) -> np.ndarray:
    """Norm of each line from every dimension on, and 0 past the last; rounded up a little."""
    squares = np.cumsum(m[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(m), 1))], axis=1)) * (1 + 1e-9)


def pairs_at_least(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs whose inner product reaches the anchor's threshold: anchor number, row number, score."""
    order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
    q, x = anchors[:, order], rows[:, order]
    q_rest, x_rest = _rest_norms(q), _rest_norms(x)
    # A row's dimensions from ``depth`` on stay out of the index: they can't reach the easiest threshold alone.
    easiest = (least / np.maximum(q_rest[:, 0], 1e-300)).min()
    step = _DIMENSIONS_AT_ONCE
    depth = np.minimum(-(-(x_rest >= easiest).sum(axis=1) // step) * step, q.shape[1])
    by_depth = np.argsort(-depth, kind="stable")
    x, x_rest, depth = x[by_depth], x_rest[by_depth], depth[by_depth]
    scores = bound = np.zeros((len(q), len(x)))
    for begin in range(0, q.shape[1], step):
        end = min(begin + step, q.shape[1])
        posted = int(np.searchsorted(-depth, -begin))  # the rows with dimensions from ``begin`` on in the index
        scores[:, :posted] += q[:, begin:end] @ x[:posted, begin:end].T
        summed = np.minimum(depth, end)
        bound = scores + q_rest[:, summed] * x_rest[np.arange(len(x)), summed]
        alive = (bound >= least[:, None]).any(axis=0)
        if alive.mean() < 0.7:
            x, x_rest, depth, by_depth = x[alive], x_rest[alive], depth[alive], by_depth[alive]
            scores, bound = scores[:, alive], bound[:, alive]
        if not len(x):
            break
    a, b = np.nonzero(bound >= least[:, None])
    exact = np.einsum("ij,ij->i", q[a], x[b])
    found = exact >= least[a]
    return a[found], by_depth[b[found]], exact[found]


class _Windows:
    """The best rows found so far for each anchor's windows. A window takes scores from ``low`` to ``high``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.same, self.keep, self.fresh = same, keep, True
        self.norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9)
        #: Per window, ``keep`` scores and row ids, best first; empty places score -inf.
        self.scores = np.full((*low.shape, keep), -np.inf)
        self.rows = np.zeros((*low.shape, keep), np.int64)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, _SCORES_AT_ONCE // max(1, len(ids)))
        reach = np.sqrt((vectors**2).sum(axis=1).max(initial=0)) * (1 + 1e-9)
        for begin in range(0, len(self.ids), step):
            some = np.arange(begin, min(begin + step, len(self.ids)))
            for part in _LOWERED if self.fresh else (1.0,):
                worst = np.maximum(self.low[some], self.scores[some, :, -1])
                worst = np.where(self.low[some] <= self.high[some], worst, np.inf).min(axis=1)
                top = self.norms[some] * reach
                floor = np.maximum(worst, -top)
                some, floor, top = some[floor <= top], floor[floor <= top], top[floor <= top]
                if not len(some):
                    break
                a, b, score = pairs_at_least(self.vectors[some], vectors, top - part * (top - floor) if part < 1 else floor)
                a = some[a]
                wanted = ((self.labels[a] == labels[b]) == self.same) & (self.ids[a] != ids[b])
                self._take(a[wanted], ids[b[wanted]], score[wanted])
                has_room = ~np.isfinite(self.scores[some, :, -1]) & (self.low[some] <= self.high[some])
                some = some[has_room.any(axis=1)]
        self.fresh = False

    def _take(self, a: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        pair, window = np.nonzero((score[:, None] >= self.low[a]) & (score[:, None] <= self.high[a]))
        if not len(pair):
            return
        place = a[pair] * self.low.shape[1] + window
        touched = np.unique(place)
        scores, rows = self.scores.reshape(-1, self.keep), self.rows.reshape(-1, self.keep)
        old = np.isfinite(scores[touched])
        place = np.concatenate([place, np.repeat(touched, self.keep)[old.ravel()]])
        value = np.concatenate([score[pair], scores[touched][old]])
        row = np.concatenate([ids[pair], rows[touched][old]])
        order = np.lexsort((row, -value, place))
        place, value, row = place[order], value[order], row[order]
        # A lowered threshold finds the same rows again.
        first = np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | (value[1:] != value[:-1])])
        place, value, row = place[first], value[first], row[first]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        best = rank < self.keep
        scores[touched] = -np.inf
        scores[place[best], rank[best]] = value[best]
        rows[place[best], rank[best]] = row[best]

    def found(self) -> pa.RecordBatch:
        a, window, rank = np.nonzero(np.isfinite(self.scores))
        columns = [self.ids[a], self.high[a, window], self.rows[a, window, rank], self.scores[a, window, rank].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "high", "row_id", "score"])


def _best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of the same label, or of others, in each window of each anchor.

    ``anchors`` has vec_id, label, embedding and windows (array of low and high). Returns anchor_id,
    high (of the window), row_id, score and rank. Equal scores rank by row_id.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    anchor_blocks = -(-n_anchors // ANCHORS_AT_ONCE) or 1
    row_blocks = max(LEAST_ROW_BLOCKS, -(-n_rows // ROWS_AT_ONCE))

    def task(anchor_block: Column, row_block: Column) -> Column:
        return (anchor_block * row_blocks + row_block).alias("task")

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def all_blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    held = anchors.select("*", all_blocks(row_blocks).alias("b")).select(task(block(anchor_blocks), F.col("b")), "vec_id", "label", "embedding", "windows")
    streamed = rows.select("*", all_blocks(anchor_blocks).alias("b")).select(task(F.col("b"), block(row_blocks)), "vec_id", "label", "embedding")
    both = held.unionByName(streamed, allowMissingColumns=True).withColumn("is_row", F.col("windows").isNull())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, windows = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            kind = batch.column("task").to_numpy() * 2 + batch.column("is_row").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(kind[1:] != kind[:-1]) + 1).tolist(), len(kind)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if kind[a] // 2 != task:
                    if windows:
                        yield windows.found()
                    task, held, windows = kind[a] // 2, [], None
                if kind[a] % 2 == 0:
                    held.append(part)
                    continue
                if windows is None and held:
                    windows = _held_windows(pa.Table.from_batches(held).combine_chunks(), same_label, keep)
                if windows:
                    vectors = _matrix(part.column("embedding"), windows.vectors.shape[1])
                    if vectors.shape[1] > windows.vectors.shape[1]:
                        windows.vectors = np.pad(windows.vectors, ((0, 0), (0, vectors.shape[1] - windows.vectors.shape[1])))
                    windows.search(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors)
        if windows:
            yield windows.found()

    dealt = both.repartition(anchor_blocks * row_blocks, "task").sortWithinPartitions("task", "is_row")
    found = dealt.mapInArrow(search, "anchor_id long, high double, row_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= keep)


def _held_windows(anchors: pa.Table, same_label: bool, keep: int) -> _Windows:
    def column(name: str) -> pa.Array:
        return anchors.column(name).chunk(0)

    windows = column("windows")
    sizes = windows.value_lengths().to_numpy(zero_copy_only=False)
    line = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Missing windows take nothing.
    low, high = np.full((len(sizes), sizes.max()), np.inf), np.full((len(sizes), sizes.max()), -np.inf)
    low[line, at] = windows.flatten().field("low").to_numpy()
    high[line, at] = windows.flatten().field("high").to_numpy()
    return _Windows(column("vec_id").to_numpy(), column("label").to_numpy(), _matrix(column("embedding"), 0), low, high, same_label, keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` picks: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding; other columns are ignored, and :func:`usable` tells which
    rows take part. An anchor's positives are the ``positives`` best other rows of its label. Each of them
    gets the ``negatives`` best rows of other labels that score from ``least_percent`` to ``most_percent`` of
    it. Equal scores go by vec_id. Anchors without positives and positives without negatives have
    no rows. Vectors of different length are compared as if the shorter ended in zeros. Scores are exact below 2**53.
    """
    rows = stored(usable(vectors), "vectors")
    anchors = rows.filter(is_anchor)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _best_in_windows(anchors.withColumn("windows", everything), rows, True, positives)
    near = stored(near.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    high = F.floor(F.col("positive_score") * most_percent / 100).cast("double")
    window = F.struct(F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low"), high.alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window).alias("windows"))
    found = _best_in_windows(anchors.join(windows, "vec_id"), rows, False, negatives)
    found = found.select("anchor_id", "high", "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    joined = near.withColumn("high", high).join(found, ["anchor_id", "high"])
    return joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
