"""Token ids as binary files: one long array of ids and a compressed index of its documents.

A part is two files. ``<part>.ids`` holds the ids of all its documents in a row, 2 bytes each if
every id fits, else 4 (little-endian), ready to be memory-mapped. ``<part>.index`` holds two rising
sequences in Elias-Fano code: where each document ends in the array, and the doc_ids.

A rising sequence of n numbers up to u takes about 2 + log2(u / n) bits a number: the low bits of
each stand as they are, the high bits as a bitmap in which number i sets bit ``high + i``. A count of
the set bits before every 512th bit finds the i-th set bit, and so any number, without decoding the rest.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiervault.llm.textblock import text_blocks
from tiervault.llm.tokens import encoder

_GROUP_BITS = 512
_MAGIC = b"TOKIDX1\0"
#: Files are read back about this many ids at a time.
READ_IDS = 1 << 20


class EliasFano:
    """A rising sequence of numbers from 0, in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        padded = np.append(high, np.zeros(-len(high) % (_GROUP_BITS // 8), np.uint8))
        in_group = np.bitwise_count(padded).reshape(-1, _GROUP_BITS // 8).sum(axis=1, dtype=np.int64)
        self._groups = padded.reshape(-1, _GROUP_BITS // 8)
        self._before = np.concatenate([[0], np.cumsum(in_group)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1]).bit_length() - n.bit_length()) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def select(self, which: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        which = np.asarray(which, np.int64)
        group = np.searchsorted(self._before, which, side="right") - 1
        found = np.zeros(len(which), np.int64)
        for k in range(0, len(which), 4096):  # bounds the unpacked bits
            at = slice(k, k + 4096)
            bits = np.unpackbits(self._groups[group[at]], axis=1, bitorder="little").cumsum(axis=1, dtype=np.int64)
            found[at] = (bits <= (which[at] - self._before[group[at]])[:, None]).sum(axis=1)
        high = group * _GROUP_BITS + found - which
        low = np.zeros(len(which), np.int64)
        for k in range(self.low_bits):
            place = which * self.low_bits + k
            low |= ((self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(np.int64) << k
        return (high << self.low_bits) | low

    def to_bytes(self) -> bytes:
        return struct.pack("<QQQQ", self.n, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes, at: int) -> tuple[EliasFano, int]:
        n, low_bits, n_low, n_high = struct.unpack_from("<QQQQ", raw, at)
        at += 32
        low = np.frombuffer(raw, np.uint8, n_low, at)
        high = np.frombuffer(raw, np.uint8, n_high, at + n_low)
        return cls(n, low_bits, low, high), at + n_low + n_high


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The folder's store as the tasks open it: any that Arrow knows, such as file, s3, gs or hdfs."""
    return pafs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write every document's ids and ``end_id`` into files under ``folder``, in ascending doc_id order.

    Returns the list of the files, one row each: part (their order), name, n_docs, n_tokens. It has to
    be stored before use, since computing it writes the files. A task that is run again writes files
    of another name, and the list names those of the run that counted. doc_id is a whole number;
    rows without one come first, rows that share one are ordered by text; a NULL text is empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        width = np.dtype("<u2") if max(len(encode.ends_word), end_id + 1) <= 1 << 16 else np.dtype("<u4")
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        store, root = _file_system(folder)
        keys, sizes = [], []
        out = None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}.ids")
            keys.append(batch.column(0))
            for block in text_blocks(batch.column(1)):
                ids, bounds = encode.encode(block)
                out.write(np.insert(ids, bounds[1:], end_id).astype(width).tobytes())
                sizes.append(np.diff(bounds) + 1)
        if out is None:
            return
        out.close()
        keys, ends = pa.chunked_array(keys), np.cumsum(np.concatenate(sizes))
        known = keys.drop_null().to_numpy().astype(np.int64)
        least = int(known[0]) if len(known) else 0
        with store.open_output_stream(f"{root}/{name}.index") as index:
            index.write(_MAGIC + struct.pack("<QQq", width.itemsize, keys.null_count, least))
            index.write(EliasFano.encode(ends).to_bytes())
            index.write(EliasFano.encode((known - least).view(np.uint64)).to_bytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [len(ends)], "n_tokens": [int(ends[-1])]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "part long, name string, n_docs long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. ``files`` is the stored list that
    ``write_token_files`` returned.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.row_number().over(Window.orderBy("part")) - 1).cast("int")
    placed = files.select("name", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"), rank.alias("rank"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from _read_part(store, f"{root}/{name}", start)

    by_file = placed.repartitionById(max(1, files.count()), "rank")
    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _read_part(store: pafs.FileSystem, path: str, start: int) -> Iterator[pa.RecordBatch]:
    with store.open_input_stream(f"{path}.index") as f:
        raw = f.read()
    if raw[:8] != _MAGIC:
        raise ValueError(f"{path}.index is not an index of token ids")
    width, no_key, least = struct.unpack_from("<QQq", raw, 8)
    ends, at = EliasFano.from_bytes(raw, 32)
    keys, _ = EliasFano.from_bytes(raw, at)
    with store.open_input_file(f"{path}.ids") as f:
        first, begin = 0, 0
        while first < ends.n:
            bounds = np.concatenate([[begin], ends.select(np.arange(first, min(ends.n, first + 4096)))])
            n = max(1, int(np.searchsorted(bounds, begin + READ_IDS, side="right")) - 1)
            bounds = bounds[: n + 1]
            f.seek(begin * width)
            ids = np.frombuffer(f.read(int(bounds[-1] - begin) * width), f"<u{width}").astype("<u4")
            has_key = np.arange(first, first + n) >= no_key
            doc_ids = np.zeros(n, np.int64)
            doc_ids[has_key] = keys.select(np.arange(first, first + n)[has_key] - no_key) + least
            offsets = pa.py_buffer(((bounds - begin) * 4).astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, mask=~has_key), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                pa.Array.from_buffers(pa.large_binary(), n, [None, offsets, pa.py_buffer(ids)]).cast(pa.binary()),
            ], ["doc_id", "start", "n_tokens", "ids"])
            first, begin = first + n, int(bounds[-1])
