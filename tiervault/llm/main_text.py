"""The main text of HTML pages: a conditional random field labels each leaf block, Viterbi decodes it.

Features are the words of a block's ancestors (tags, class, id and role names), the shape of its text, and its place:
how much of the page's prose the elements around it hold, whether it is one of several parts built alike, and what its
neighbours link. The field is trained on labelled pages, half of which have names and tags that say nothing;
see ``page_layouts``.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.crf import LinearChain, fit_chain
from tiervault.llm.html_blocks import Block, leaf_blocks
from tiervault.llm.page_layouts import labelled_pages

TRAINING_PAGES = 1200
_TEXT_FEATURES = 22
#: The main part is the innermost element with this share of the page's prose.
_MAIN_SHARE = 0.55


def _page_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """For each block of a page the features of its text and its place."""
    prose: Counter[int] = Counter()
    held: Counter[int] = Counter()
    size: Counter[int] = Counter()
    linked: Counter[int] = Counter()
    alike: dict[int, set[int]] = {}
    weights = []
    for b in blocks:
        n = len(b.text)
        weights.append((n - b.linked) * (1.0 if n >= 80 or b.text[-1] in ".!?" else 0.2))
        for element, kind in zip(b.inside, b.kinds):
            prose[element] += weights[-1]
            held[element] += 1
            size[element] += n
            linked[element] += b.linked
            alike.setdefault(kind, set()).add(element)
    total = sum(weights) or 1.0
    # Ancestors come before their descendants, so the last one with the share is the innermost.
    main = next((e for e in sorted(prose, reverse=True) if prose[e] >= _MAIN_SHARE * total), 0)
    links = [b.linked / len(b.text) for b in blocks]
    long = [k for k, w in enumerate(weights) if w >= 80 and (not main or main in blocks[k].inside)]
    first, last = (long[0], long[-1]) if long else (0, len(blocks))
    out = []
    for k, b in enumerate(blocks):
        text, n = b.text, len(b.text)
        stops = text.count(".") + text.count(",")
        outside = float(main not in b.inside)
        parent = b.inside[-2] if len(b.inside) > 1 else 0
        around = [prose[e] / total for e in b.inside[-2:]] or [1.0]
        below = b.inside[b.inside.index(main) + 1 :] if main in b.inside else ()
        repeated = max((len(alike[kind]) for e, kind in zip(b.inside[-len(below) :], b.kinds[-len(below) :]) if held[e] > 1), default=1) if below else 1
        out.append(
            (
                1.0, min(1.0, n / 400), float(n < 25), links[k], min(1.0, 12 * stops / n),
                float("\N{COPYRIGHT SIGN}" in text), float(text[-1] in ".!?"),
                1 - outside, min(1.0, len(below) / 4), around[-1], around[0],
                min(1.0, (repeated - 1) / 3), links[k - 1] if k else 0.0, links[k + 1] if k + 1 < len(blocks) else 0.0,
                float(k < first), float(k > last), k / len(blocks),
                float(k < first and first - k > 3), float("hidden" in b.ancestors),
                linked[parent] / size[parent] if size[parent] else 0.0, outside * links[k], outside * float(n < 80),
            )
        )
    return out


@dataclass
class PageModel:
    """``words`` weighs each ancestor word; ``chain`` takes their sum first, then the text features."""

    words: dict[str, float]
    chain: LinearChain
    _sums: dict[tuple[str, ...], float] = field(default_factory=dict)

    def _above(self, ancestors: tuple[str, ...]) -> float:
        known = self._sums.get(ancestors)
        if known is None:
            if len(self._sums) > 100_000:
                self._sums.clear()
            known = self._sums[ancestors] = sum(self.words.get(w, 0.0) for w in ancestors)
        return known

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Each page's main blocks joined by line feeds; an empty text if it has none."""
        blocks = [leaf_blocks(page) for page in pages]
        bounds = np.concatenate([[0], np.cumsum([len(b) for b in blocks], dtype=np.int64)]).astype(np.int64)
        rows = [(self._above(b.ancestors), *f) for page in blocks for b, f in zip(page, _page_features(page))]
        features = np.array(rows).reshape(-1, 1 + _TEXT_FEATURES)
        labels = self.chain.best_labels(features, bounds).tolist()
        return ["\n".join(b.text for b, main in zip(page, labels[at:]) if main) for page, at in zip(blocks, bounds.tolist())]


def fit_page_model(pages: list[tuple[str, set[str]]] | None = None) -> PageModel:
    """Train on (html, texts of the main blocks) pairs; by default on ``TRAINING_PAGES`` laid-out pages."""
    pages = pages if pages is not None else labelled_pages(TRAINING_PAGES)
    blocks = [leaf_blocks(html) for html, _ in pages]
    labels = np.array([int(b.text in main) for page, (_, main) in zip(blocks, pages) for b in page])
    seen = Counter(w for page in blocks for w in {w for b in page for w in b.ancestors})
    column = {w: k for k, w in enumerate(sorted(w for w, n in seen.items() if n >= 5))}
    features = np.zeros((len(labels), len(column) + _TEXT_FEATURES), np.float32)
    for row, (b, f) in zip(features, (found for page in blocks for found in zip(page, _page_features(page)))):
        row[[column[w] for w in b.ancestors if w in column]] = 1
        row[len(column) :] = f
    bounds = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])
    chain = fit_chain(features, bounds, labels, rounds=200, rate=0.15, shrink=1e-5)
    words = {w: float(chain.weights[k]) for w, k in column.items()}
    return PageModel(words, LinearChain(np.concatenate([[1.0], chain.weights[len(column) :]]), chain.moves))


def main_text(html: Column, model: PageModel) -> Column:
    """The page's main text; empty for a NULL page and for one without main text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out: list[str] = []
        for k in range(0, len(pages), 200):
            out += model.main_texts(pages.slice(k, 200).to_pylist())
        return pa.array(out, pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Per page: page_id, url, text, n_chars."""
    found = pages.select("page_id", "url", main_text(pages["html"], model).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
