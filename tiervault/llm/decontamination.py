"""Benchmark passages in texts, by greedy string tiling.

Shared runs of five words are the seeds that bring a text and a benchmark item together; their hashes are
compared for all windows of the text (running Karp-Rabin). The pair is then tiled: mark the longest match
between words not yet marked, again and again. A match that an earlier one cuts short waits for its turn at its new
length. The share of the item's words that end up marked also counts a passage whose sentences were put in
another order. An item shorter than a seed has to occur as a whole.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.textblock import TextBlock, segment_of, text_blocks, windows_hashed

#: The shortest run of words that counts as a match.
LEAST_MATCH = 5
#: A text holds an item if matches cover at least this share of the item's words.
LEAST_COVERAGE = 0.7
#: Benchmark text sent to the tasks at a time. More takes further passes over the documents.
BLOCK_BYTES = 16 << 20

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32
_PLAIN[65:91] += 32
_PLAIN[10] = 10
_FILTER_BITS = 22


def plain_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each text's first. Case (ASCII and Latin-1) and ASCII punctuation don't count."""
    data = _PLAIN[block.data]
    accented = np.flatnonzero(block.data[:-1] == 0xC3) + 1
    upper = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[upper] += 32
    block.data = data
    starts, ends, first = block.words()
    return block.hashes(starts, ends), first


@dataclass(frozen=True)
class Benchmark:
    """Items as word hashes, and where each run of ``LEAST_MATCH`` words occurs in them."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    #: Items too short for a seed, by their number of words: hashes in order, and their numbers.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Benchmark:
        h, first = plain_words(TextBlock([(t or "").encode() for t in texts]))
        item = segment_of(first)
        seeds = windows_hashed(h, LEAST_MATCH)
        whole = item[: len(seeds)] == item[LEAST_MATCH - 1 :][: len(seeds)]
        place = np.flatnonzero(whole)
        order = place[np.argsort(seeds[place])]
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[seeds[order] >> np.uint64(64 - _FILTER_BITS)] = True
        words = [h[a:b] for a, b in zip(first, first[1:])]
        short = {}
        for n in range(1, LEAST_MATCH):
            numbers = np.flatnonzero(np.diff(first) == n)
            if len(numbers):
                whole_item = windows_hashed(h, n)[first[numbers]]
                by_hash = np.argsort(whole_item, kind="stable")
                short[n] = whole_item[by_hash], numbers[by_hash]
        return cls(ids, words, seeds[order], item[order], order - first[item[order]], known, short)

    def found_in(self, block: TextBlock, least_coverage: float) -> list[list[tuple[int, float]]]:
        """Per text the items it holds, as (number, coverage)."""
        out: list[list[tuple[int, float]]] = [[] for _ in range(block.n)]
        h, first = plain_words(block)
        text = segment_of(first)
        seeds = windows_hashed(h, LEAST_MATCH)
        at = np.flatnonzero(self.filter[seeds >> np.uint64(64 - _FILTER_BITS)])
        at = at[text[at] == text[at + LEAST_MATCH - 1]]
        # A seed that a text repeats brings it to an item's places once.
        at = at[np.unique(np.stack([text[at].astype(np.uint64), seeds[at]]), axis=1, return_index=True)[1]]
        low, high = np.searchsorted(self.seeds, seeds[at]), np.searchsorted(self.seeds, seeds[at], side="right")
        count = high - low
        near = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.unique(np.stack([np.repeat(text[at], count), self.item[near], self.place[near]]), axis=1)
        pairs, start = np.unique(shared[:2], axis=1, return_index=True)
        for k, (t, item) in enumerate(pairs.T.tolist()):
            places = shared[2, start[k] : start[k + 1] if k + 1 < len(start) else None]
            words = self.words[item]
            reach = LEAST_MATCH + np.minimum(np.diff(places), LEAST_MATCH).sum()
            if reach >= least_coverage * len(words):
                share = tiled(h[first[t] : first[t + 1]], words) / len(words)
                if share >= least_coverage:
                    out[t].append((item, share))
        for n, (hashes, numbers) in self.short.items():
            windows = windows_hashed(h, n)
            windows, owner = windows[text[: len(windows)] == text[n - 1 :]], text[: len(windows)][text[: len(windows)] == text[n - 1 :]]
            low, high = np.searchsorted(hashes, windows), np.searchsorted(hashes, windows, side="right")
            held = {(int(owner[k]), int(i)) for k in np.flatnonzero(high > low) for i in numbers[low[k] : high[k]]}
            for t, item in sorted(held):
                out[t].append((item, 1.0))
        return out


def tiled(text: np.ndarray, item: np.ndarray, least: int = LEAST_MATCH) -> int:
    """How many of the item's words greedy string tiling matches with words of the text.

    The longest match between open words is marked first; equal ones go by their place in the text, then in the item.
    """
    open_text, open_item = np.ones(len(text), bool), np.ones(len(item), bool)
    waiting = _matches(text, item, least)
    heapq.heapify(waiting)
    while waiting and _open_runs(open_item, least):
        size, a, b = heapq.heappop(waiting)
        both = open_text[a : a - size] & open_item[b : b - size]
        if both.all():
            open_text[a : a - size] = open_item[b : b - size] = False
            continue
        for begin, end in _open_runs(both, least):
            heapq.heappush(waiting, (begin - end, a + begin, b + begin))
    return int((~open_item).sum())


def _open_runs(is_open: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of every run of at least ``least`` open words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], is_open.view(np.int8), [0]])))
    starts, ends = edges[0::2], edges[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def _matches(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Every match that can't be extended: (minus its size, place in text, place in item).

    Goes through the item word by word with one number for each place in the text: the size of the match that ends there.
    """
    found: list[tuple[int, int, int]] = []
    size = np.zeros(len(text) + 1, np.int32)
    for j in range(len(item) + 1):
        longer = np.zeros(len(text) + 1, np.int32)
        if j < len(item):
            longer[1:] = np.where(text == item[j], size[:-1] + 1, 0)
        ended = np.flatnonzero(size >= least)
        ended = ended[(ended == len(text)) | (longer[np.minimum(ended + 1, len(text))] == 0)]
        n = size[ended]
        found += zip((-n).tolist(), (ended - n).tolist(), (j - n).tolist())
        size = longer
    return found


def _benchmark_blocks(benchmark: DataFrame) -> list[Benchmark]:
    """The items in blocks of bounded size; items without text are left out."""
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    blocks = []
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id", "text").collect()
        if rows:
            blocks.append(Benchmark.of([r["item_id"] for r in rows], [r["text"] for r in rows]))
    return blocks


def _leaks(text: Column, known: Benchmark, id_type: str, least_coverage: float) -> Column:
    @F.arrow_udf(f"array<struct<item_id:{id_type},coverage:double>>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            out += [[{"item_id": known.ids[i], "coverage": c} for i, c in found] for found in known.found_in(block, least_coverage)]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.array(known.ids).type), ("coverage", pa.float64())])))

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, coverage.

    An item of fewer than five words is found where all its words follow each other. Nothing is found in a
    NULL or empty text, and no item without words. Repeated rows on either side give repeated rows.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = docs.select("doc_id").limit(0).selectExpr("doc_id", f"CAST(NULL AS {kind}) AS item_id", "CAST(NULL AS DOUBLE) AS coverage")
    for known in _benchmark_blocks(benchmark):
        leaks = docs.select("doc_id", F.explode(_leaks(docs["text"], known, kind, least_coverage)).alias("leak"))
        found = found.unionAll(leaks.select("doc_id", "leak.item_id", "leak.coverage"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for known in _benchmark_blocks(benchmark):
        docs = docs.filter(F.size(_leaks(docs["text"], known, kind, least_coverage)) == 0)
    return docs
