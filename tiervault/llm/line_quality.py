"""Document quality from its lines: a conditional random field marks each line good or bad.

A line is described by its own shape (letters, digits, symbols, repeated words, repeated lines) and
that of its two neighbours. The field is fitted on texts labelled as a whole, each line taking its
text's label, so that evidence is weighed along the text. A document's quality is the mean of its
lines' forward-backward marginals, weighted by their length, mapped to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.crf import LinearChain, fit_chain
from tiervault.llm.labelled import labelled_sample
from tiervault.llm.quality_rules import calibrated
from tiervault.llm.textblock import TextBlock, keyed, segment_of, segment_sums, text_blocks

#: Fitting reads at most this many labelled texts.
TRAINING_TEXTS = 4000
GOOD_FROM = 0.3

_BYTES = np.arange(256)
_KINDS = [
    np.isin(_BYTES, list(b"#*$%&<>~^=_\\{}[]@+")),
    _BYTES == ord("|"),
    _BYTES == ord("!"),
    np.isin(_BYTES, list(b".,;:?")),
    (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    (_BYTES & 0xC0) != 0x80,
]


@dataclass(frozen=True)
class LineModel:
    chain: LinearChain
    slope: float
    offset: float

    def score(self, block: TextBlock) -> np.ndarray:
        """Each text's probability of being good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * mean_marginal(self.chain, block) + self.offset, -_CLIP, _CLIP)))


_CLIP = 30.0
#: Texts whose lines are described at a time while fitting.
_AT_ONCE = 100


def line_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in characters, and each text's first line."""
    starts, ends, first = block.lines()
    marks = np.zeros((len(_KINDS), len(block.data) + 1), np.int32)
    for row, kind in zip(marks, _KINDS):
        np.cumsum(kind[block.data], out=row[1:])
    symbols, bars, shouts, stops, digits, capitals, letters = (marks[:, ends] - marks[:, starts]).astype(np.float64)
    word_starts, word_ends, _ = block.words()
    line_words = np.append(np.searchsorted(word_starts, starts), len(word_starts))
    n_words = np.diff(line_words)
    words = block.hashes(word_starts, word_ends)
    echo = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    size, count = np.maximum(letters, 1), np.maximum(n_words, 1)
    text = segment_of(first)
    own_hash = keyed(text, block.hashes(starts, ends), block.n)
    _, earliest, same = np.unique(own_hash, return_index=True, return_inverse=True)
    again = (earliest[same] != np.arange(len(starts))) & (n_words > 0)
    own = np.stack([
        np.minimum(1, 8 * symbols / size), np.minimum(1, 4 * bars / count), np.minimum(1, 2 * shouts / count),
        np.minimum(1, 10 * stops / size), np.minimum(1, 4 * digits / size), np.minimum(1, 2 * capitals / size),
        np.minimum(1, 3 * segment_sums(echo, line_words) / count), again.astype(float),
        np.log1p(letters) / 6, np.minimum(1, size / count / 20), (n_words == 0).astype(float), np.ones(len(starts)),
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * (text[1:] == text[:-1])[:, None]
    after[:-1] = own[1:] * (text[1:] == text[:-1])[:, None]
    return np.concatenate([own, before, after], axis=1), letters, first


def mean_marginal(chain: LinearChain, block: TextBlock) -> np.ndarray:
    features, length, first = line_features(block)
    good = chain.marginals(features, first)
    weight = length + 1e-3
    return segment_sums(good * weight, first) / segment_sums(weight, first)


def fit_line_model(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> LineModel | None:
    """Fit on at most ``max_texts`` texts that ``labels.quality`` marks; None if it marks only one kind.

    Four fifths of the sample set the chain, all of it the mapping to probabilities.
    """
    texts, marked = labelled_sample(docs, labels, "quality", max_texts)
    if len(set(marked)) < 2:
        return None
    y = np.array(marked)
    fit = np.arange(len(y)) % 5 != 0 if len(y) >= 50 else np.ones(len(y), bool)
    chosen = [t for t, f in zip(texts, fit) if f]
    parts = [line_features(TextBlock(chosen[k : k + _AT_ONCE])) for k in range(0, len(chosen), _AT_ONCE)]
    lines = np.concatenate([np.diff(first) for _, _, first in parts])
    features = np.concatenate([own.astype(np.float32) for own, _, _ in parts])
    del parts
    chain = fit_chain(features, np.concatenate([[0], np.cumsum(lines)]), np.repeat(y[fit], lines))
    raw = np.concatenate([mean_marginal(chain, TextBlock(texts[k : k + _AT_ONCE])) for k in range(0, len(texts), _AT_ONCE)])
    return LineModel(chain, *calibrated(raw, y.astype(float)))


def line_quality(text: Column, model: LineModel | None) -> Column:
    """Probability from 0 to 1 that a text is good. NULL and empty texts have one empty line.

    Without a model every text scores 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(b) if model else np.full(b.n, 0.5) for b in text_blocks(texts, 1 << 20)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
