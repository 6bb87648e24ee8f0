"""Packing token ids into fixed-length sequences without changing their order.

Each partition's documents follow one another as a stream of ids. Dynamic programming chooses where
to cut it into windows of at most ``length`` ids: after a document for free, after a sentence or
inside one for a penalty, against the padding each window needs. The best earlier cut within reach
stands at the head of a monotone queue, so the cost is linear in the number of places to cut.

A window is padded to ``length`` unless its size is a power of two, which needs no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tiervault.llm.textblock import text_blocks
from tiervault.llm.tokens import encoder

LENGTH = 2048
#: Costs in ids of padding: a further window, a cut between sentences, a cut inside a sentence.
WINDOW_COST = 32
SENTENCE_COST = 4
INSIDE_COST = 48
#: Inside a sentence, cuts are considered at this distance.
INSIDE_STEP = 64
#: Windows are chosen for about this many ids at a time.
STREAM_IDS = 1 << 20


def cut_costs(ids: np.ndarray, bounds: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place to cut the stream, in order from 0, with the cost of cutting there."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    stops = np.flatnonzero(ends_sentence[ids]) + 1
    cost[stops] = SENTENCE_COST
    cost[bounds] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places)
    extra = np.maximum(0, (gaps - 1) // INSIDE_STEP)
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    cost[np.repeat(places[:-1], extra) + nth * INSIDE_STEP] = INSIDE_COST
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cheapest windows from the first place to the last, as the places where they meet."""
    index = np.full(int(places[-1]) + 1, -1, np.int64)
    index[places] = np.arange(len(places))
    exact_to, exact_from = [], []
    size = 1
    while size <= length:
        reach = np.flatnonzero(places >= size)
        start = index[places[reach] - size]
        exact_to.append(reach[start >= 0])
        exact_from.append(start[start >= 0])
        size *= 2
    order = np.argsort(np.concatenate(exact_to), kind="stable")
    unpadded_to = [*np.concatenate(exact_to)[order].tolist(), -1]
    unpadded_from = np.concatenate(exact_from)[order].tolist()

    at, cost = places.tolist(), costs.tolist()
    total, came_from = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # (total + place, index), rising in both
    k = 0
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, source = queue[0]
        best = value + length - here
        while unpadded_to[k] == j:
            if total[unpadded_from[k]] < best:
                source = unpadded_from[k]
                best = total[source]
            k += 1
        best += cost[j] + WINDOW_COST
        total[j], came_from[j] = best, source
        value = best + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(came_from[chosen[-1]])
    return places[chosen[::-1]]


class _Stream:
    """Documents waiting to be packed: their ids in a row, and for each its place and identity."""

    def __init__(self):
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)
        self.keys: list = []
        self.skipped = np.zeros(0, np.int64)  # ids of the document that left with earlier windows
        self.sizes = np.zeros(0, np.int64)

    def add(self, keys: list, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
        self.keys += keys
        self.skipped = np.concatenate([self.skipped, np.zeros(len(keys), np.int64)])
        self.sizes = np.concatenate([self.sizes, np.diff(bounds)])

    def take(self, cuts: np.ndarray) -> dict[str, np.ndarray | list]:
        """Remove the windows between ``cuts`` from the front and return their pieces."""
        end = cuts[-1]
        edges = np.union1d(cuts, self.bounds[self.bounds < end])
        start, size = edges[:-1], np.diff(edges)
        doc = np.searchsorted(self.bounds, start, side="right") - 1
        window = np.searchsorted(cuts, start, side="right") - 1
        out = {
            "doc": [self.keys[d] for d in doc.tolist()], "start": start - self.bounds[doc] + self.skipped[doc],
            "length": size, "doc_tokens": self.sizes[doc], "window": window, "offset": start - cuts[window],
            "edges": edges, "ids": self.ids[:end],
        }
        gone = np.searchsorted(self.bounds[1:], end, side="right")
        self.skipped = self.skipped[gone:]
        if len(self.skipped):
            self.skipped[0] += end - self.bounds[gone]
        self.keys, self.sizes = self.keys[gone:], self.sizes[gone:]
        self.bounds = np.concatenate([[0], self.bounds[gone + 1 :] - end])
        self.ids = self.ids[end:]
        return out


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: the ids that it gives to one sequence.

    Columns: doc_id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (place in the sequence). A document is its
    text's ids and then ``end_id``; a NULL or empty text is that id alone. Rows are packed in the
    order in which their partition holds them, and partitions are packed apart, so nothing is
    shuffled. Repeated and NULL doc_ids are packed like any other; other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "length")), T.StructField("ids", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stream = encoder(tokenizer_json), _Stream()
        ends_sentence = encode.ends_sentence
        sequence = TaskContext.get().partitionId() << 33
        key_type = pa.null()

        def windows(last: bool) -> pa.RecordBatch:
            nonlocal sequence
            places, costs = cut_costs(stream.ids, stream.bounds, ends_sentence)
            cuts = best_cuts(places, costs, length)
            out = stream.take(cuts if last else cuts[:-2])  # the stream's end shapes its last windows
            out["window"] = out["window"] + sequence
            sequence = int(out["window"][-1]) + 1
            raw = pa.py_buffer(np.ascontiguousarray(out["ids"], dtype="<u4"))
            places_in_raw = pa.py_buffer((out["edges"] * 4).astype(np.int32))
            columns = [
                pa.array(out["doc"], key_type), pa.array(out["start"]), pa.array(out["length"]),
                pa.Array.from_buffers(pa.binary(), len(out["length"]), [None, places_in_raw, raw]),
                pa.array(out["doc_tokens"]), pa.array(out["window"]), pa.array(out["offset"]),
            ]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            keys, key_type, k = batch.column(0).to_pylist(), batch.column(0).type, 0
            for block in text_blocks(batch.column(1)):
                ids, bounds = encode.encode(block)
                ids = np.insert(ids, bounds[1:], end_id)
                stream.add(keys[k : k + block.n], ids, bounds + np.arange(block.n + 1))
                k += block.n
                if len(stream.ids) >= max(STREAM_IDS, 8 * length):
                    yield windows(last=False)
        if len(stream.ids):
            yield windows(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
