"""Quality rules: counts that fail a text outright, then a learned verdict on the rest.

The learned rule is a logistic regression over hashed word and character n-grams. It is fitted on
a bounded sample of labelled texts, its scores are calibrated to probabilities on rows that the
fit did not see, and whole texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.labelled import labelled_sample
from tiervault.llm.textblock import TextBlock, keyed, segment_of, segment_sums, text_blocks, windows_hashed

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A text is kept if it is at least this likely to be labelled good.
KEEP_FROM = 0.5
#: Fitting reads at most this many labelled texts.
TRAINING_TEXTS = 4000

_BITS = 18
_CHAR_GRAMS = (2, 4)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class NgramModel:
    """One weight per hashed n-gram; a text's score is its mean weight per kind of n-gram."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, block: TextBlock) -> np.ndarray:
        raw = np.zeros(block.n)
        for slots, bounds in _ngrams(block):
            raw += segment_sums(self.weights[slots], bounds) / np.maximum(1, np.diff(bounds))
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -30, 30)))


def _ngrams(block: TextBlock):
    """Slots of each kind of n-gram and where each text's slots begin. No n-gram spans two texts."""
    starts, ends, first = block.words()
    h = block.hashes(starts, ends)
    shift = np.uint64(64 - _BITS)
    yield (h >> shift).astype(np.int32), first
    pairs = (windows_hashed(h, 2) >> shift).astype(np.int32)
    inside = np.ones(len(pairs), bool)
    inside[first[1:-1][(first[1:-1] > 0) & (first[1:-1] <= len(pairs))] - 1] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    yield pairs[inside], kept[np.minimum(first, len(pairs))]
    data = block.data.astype(np.uint32)
    for size in _CHAR_GRAMS:
        n = max(0, len(data) - size + 1)
        grams = np.zeros(n, np.uint32)
        for k in range(size):
            grams = (grams << np.uint32(8)) | data[k : k + n]
        grams = ((grams + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        # The line feed behind a text marks its end; what goes on past it is left out.
        inside = np.ones(n + size, bool)
        for k in range(size - 1):
            inside[np.maximum(block.ends - k, 0)] = False
        inside = inside[:n]
        kept = np.concatenate([[0], np.cumsum(inside)])
        yield grams[inside].astype(np.int32), kept[np.minimum(np.append(block.starts, len(data)), n)]


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The rule counts of every text in the block, in the order of ``COUNTS``."""
    starts, ends, first = block.words()
    n_words = np.diff(first)
    is_letter = (block.data & 0xC0) != 0x80
    letters = np.concatenate([[0], np.cumsum(is_letter)])
    line_starts, line_ends, first_line = block.lines()
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = segment_of(first_line)[with_word]
    lines = np.unique(keyed(line_text, block.hashes(line_starts[with_word], line_ends[with_word]), block.n))
    bits = np.uint64(64 - max(1, int(block.n).bit_length()))
    distinct = np.bincount((lines >> bits).astype(np.int64), minlength=block.n)[: block.n]
    return {
        "n_words": n_words,
        "word_chars": segment_sums(letters[ends] - letters[starts], first),
        "n_symbols": block.counts(_IS_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(line_text, minlength=block.n) - distinct,
        "n_repeat_words": segment_sums(_repeated(block.hashes(starts, ends), first, block.n), first),
    }


def _repeated(words: np.ndarray, first: np.ndarray, n_texts: int) -> np.ndarray:
    """Whether each word lies in a three-word window that its text holds twice or more."""
    marks = np.zeros(len(words), bool)
    if len(words) < 3:
        return marks
    text = segment_of(first)
    at = np.flatnonzero(text[:-2] == text[2:])
    windows = keyed(text[at], windows_hashed(words, 3)[at], n_texts)
    order = np.argsort(windows)
    ordered = windows[order]
    same = ordered[1:] == ordered[:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
    for k in range(3):
        marks[twice + k] = True
    return marks


def fit_ngram_model(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> NgramModel | None:
    """Fit on at most ``max_texts`` texts that ``labels.quality`` marks; None if it marks only one kind.

    Four fifths of the sample set the weights, the rest the calibration.
    """
    texts, marked = labelled_sample(docs, labels, "quality", max_texts)
    if len(set(marked)) < 2:
        return None
    y = np.array(marked, dtype=np.float64)
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    fit = np.flatnonzero(~held)
    parts = []
    for k in range(0, len(fit), 200):
        chosen = fit[k : k + 200]
        block = TextBlock([texts[i] for i in chosen])
        rows, slots, values = [], [], []
        for s, bounds in _ngrams(block):
            row = segment_of(bounds)
            pair, count = np.unique(row.astype(np.int64) << _BITS | s[bounds[0] : bounds[-1]], return_counts=True)
            r = pair >> _BITS
            rows.append(r.astype(np.int32))
            slots.append((pair & ((1 << _BITS) - 1)).astype(np.int32))
            values.append((count / np.maximum(1, np.diff(bounds))[r]).astype(np.float32))
        parts.append((y[chosen], np.concatenate(rows), np.concatenate(slots), np.concatenate(values)))
    weights, bias = _logistic_weights(parts)
    model = NgramModel(weights.astype(np.float32), 1.0, bias)
    seen = np.flatnonzero(held) if held.any() else fit
    raw = np.concatenate([
        _logit(model.probability(TextBlock([texts[i] for i in seen[k : k + 200]]))) for k in range(0, len(seen), 200)
    ]) - bias
    slope, offset = calibrated(raw, y[seen])
    return NgramModel(model.weights, slope, offset)


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _logistic_weights(parts, epochs: int = 12, rate: float = 2.0, shrink: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights by adaptive gradient steps over small groups of texts."""
    weights, squares = np.zeros(1 << _BITS), np.full(1 << _BITS, 1e-8)
    bias = 0.0
    for _ in range(epochs):
        for y, rows, slots, values in parts:
            z = np.bincount(rows, weights[slots] * values, minlength=len(y)) + bias
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
            gradient = np.bincount(slots, error[rows] * values, minlength=1 << _BITS) / len(y) + shrink * weights
            squares += gradient**2
            weights -= rate * gradient / np.sqrt(squares)
            bias -= 0.2 * error.mean()
    return weights, bias


def calibrated(raw: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling by Newton steps)."""
    positive, negative = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale = raw.std() or 1.0
    x = np.stack([raw / scale, np.ones(len(raw))], axis=1)
    w = np.array([0.0, np.log((positive + 1) / (negative + 1))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curvature, x.T @ (p - target) + 1e-3 * w * [1, 0])
    return float(w[0] / scale), float(w[1])


def quality_verdict(text: Column, model: NgramModel | None, keep_from: float = KEEP_FROM) -> Column:
    """A struct per text: the counts, ``base_failed``, ``probability`` and ``kept``.

    A NULL text counts as empty and fails. Without a model only the counts decide, and
    ``probability`` is NULL.
    """

    @F.arrow_udf(f"struct<{COUNTS.replace(' bigint', ':bigint')},base_failed:boolean,probability:double,kept:boolean>")
    def verdict(texts: pa.Array) -> pa.Array:
        columns: dict[str, list[np.ndarray]] = {}
        for block in text_blocks(texts):
            counts = text_counts(block)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
            )
            likely = model.probability(block) if model else np.ones(block.n)
            for name, values in {
                **counts, "base_failed": failed, "probability": likely, "kept": ~failed & (likely >= keep_from)
            }.items():
                columns.setdefault(name, []).append(values)
        arrays = {name: pa.array(np.concatenate(values)) for name, values in columns.items()}
        if not model and arrays:
            arrays["probability"] = pa.nulls(len(texts), pa.float64())
        return pa.StructArray.from_arrays(list(arrays.values()), list(arrays))

    return verdict(text)


def judge_quality(docs: DataFrame, model: NgramModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Per document: doc_id, the counts, ``base_failed``, ``kept`` and ``probability``."""
    names = [c.split()[0] for c in COUNTS.split(", ")] + ["base_failed", "kept", "probability"]
    judged = docs.select("doc_id", quality_verdict(docs["text"], model, keep_from).alias("verdict"))
    return judged.select("doc_id", *(F.col("verdict")[n].alias(n) for n in names))


def keep_good(docs: DataFrame, model: NgramModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(quality_verdict(docs["text"], model, keep_from)["kept"])
