"""Texts as ids of a sentencepiece model, with the bytes of the text that each piece stands for.

A text is first normalised: at each place the longest prefix that the model's compiled character map
knows is replaced, and every byte of the result remembers where in the text it comes from. Pieces are then
found in the normalised text, and their bounds are looked up in that record.

Texts repeat their words. Where no piece of the vocabulary goes on past the end of a word, texts are cut there
and the model is asked once for each different word. The ids are those that the library gives for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tiervault.llm.textblock import TextBlock, segment_sums, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
#: The sign that stands for a space in pieces.
SPACE_SIGN = "▁"
#: A worker forgets the words it knows once they have more pieces than this.
MAX_PIECES = 800_000


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class CharacterMap:
    """The replacements of a compiled character map: a double-array trie over UTF-8 bytes and their texts.

    The first four bytes (little-endian) give the size of the trie. Its units have 32 bits: the low 8 are the
    byte that leads here, bit 8 says that a replacement ends here, bits 10 and up (shifted by 8 more if bit 9 is set) lead on.
    A final unit's low 31 bits say where its replacement begins in the texts that follow the trie, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        if not self.units:
            return None
        found, place = None, self._next(self.units[0])
        for i in range(at, len(text)):
            place ^= text[i]
            if place >= len(self.units) or self.units[place] & 0x800000FF != text[i]:
                break
            unit = self.units[place]
            place ^= self._next(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]

    @staticmethod
    def _next(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class Normaliser:
    """A model's normalisation: character map, a space before the text, runs of spaces."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.leading_space, self.single_spaces = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        #: Whether texts keep all their bytes and only get a space in front.
        self.keeps_bytes = self.map is None and not self.single_spaces
        self.known: dict[str, bytes] = {}

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text`` it comes from."""
        parts, sources, at, after_space = [], [], 0, self.single_spaces
        while at < len(text):
            found = self.map.longest(text, at) if self.map else None
            size, part = found or (self._character(text, at), None)
            part = text[at : at + size] if part is None else part
            if after_space:
                part = part.lstrip(b" ")
            if part:
                if not parts and self.leading_space:
                    part = b" " + part
                parts.append(part)
                sources += [at] * len(part)
                after_space = self.single_spaces and part.endswith(b" ")
            at += size
        out = b"".join(parts)
        end = len(out.rstrip(b" ")) if self.single_spaces else len(out)
        return out[:end], np.array([*sources[:end], sources[end] if end < len(out) else len(text)], np.int64)

    @staticmethod
    def _character(text: bytes, at: int) -> int:
        end = at + 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        return end - at


class PieceEncoder:
    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.normaliser = Normaliser(proto.normalizer_spec)
        # Words are normalised before the library sees them.
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        shown = [p.piece for p in proto.pieces]
        byte = [p.type == p.BYTE for p in proto.pieces]
        #: Bytes of the text that each id stands for; 0 where that depends on the text.
        self.size = np.array([1 if b else len(p.replace(SPACE_SIGN, " ").encode()) for p, b in zip(shown, byte)], np.int64)
        self.size[proto.trainer_spec.unk_id] = 0
        self.by_word = not any(SPACE_SIGN in p.lstrip(SPACE_SIGN) for p in shown)
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each piece begins and ends in its text, and each text's first piece (``n + 1`` places)."""
        if self.normaliser.keeps_bytes:
            front = b" " if self.normaliser.leading_space else b""
            block, sources = TextBlock([front + t if t else b"" for t in texts]), None
        else:
            made = [self.normaliser(t) for t in texts]
            block, sources = TextBlock([m[0] for m in made]), [m[1] for m in made]
        starts, ends, text = self._words(block)
        hashes, sample, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        word = self._known(hashes.tolist(), block.data.tobytes(), starts[sample], ends[sample])[which]
        begin = self.first[word]
        n = self.first[word + 1] - begin
        before = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
        at = np.repeat(begin - before[:-1], n) + np.arange(before[-1])
        ids = self.ids[at]
        last = self.ends[at] + np.repeat(starts - block.starts[text], n)  # in the word, then in the text
        bounds = before[np.append(np.searchsorted(text, np.arange(block.n)), len(text))]
        first = np.roll(last, 1)
        first[bounds[:-1][np.diff(bounds) > 0]] = 0
        if sources is None:
            shift = int(self.normaliser.leading_space)
            return ids, np.maximum(first - shift, 0), np.maximum(last - shift, 0), bounds
        offset = np.concatenate([[0], np.cumsum([len(s) for s in sources])]).astype(np.int64)
        source, owner = np.concatenate([np.zeros(0, np.int64), *sources]), np.repeat(np.arange(block.n), np.diff(bounds))
        return ids, source[first + offset[owner]], source[last + offset[owner]], bounds

    def _words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every stretch that no piece leaves: spaces and the word after them."""
        cut = np.zeros(len(block.data), bool)
        if self.by_word:
            space = block.data == 32
            cut[1:] = space[1:] & ~space[:-1]
            # The space sign itself reads as a space.
            at = np.flatnonzero(cut[3:]) + 3
            cut[at[(block.data[at - 3] == 0xE2) & (block.data[at - 2] == 0x96) & (block.data[at - 1] == 0x81)]] = False
        some = block.ends > block.starts
        cut[block.ends] = False
        cut[block.starts[some]] = True
        starts = np.flatnonzero(cut)
        text = np.searchsorted(block.starts, starts, side="right") - 1
        return starts, np.minimum(np.append(starts[1:], len(block.data)), block.ends[text]), text

    def _known(self, hashes: list[int], data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word among those known; new words are encoded first."""
        if len(self.ids) > MAX_PIECES:
            self._forget()
        found = np.fromiter((self.words.get(h, -1) for h in hashes), np.int64, len(hashes))
        new = np.flatnonzero(found < 0)
        if len(new):
            words = [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            made = self.plain.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
            count = np.fromiter(map(len, made), np.int64, len(made))
            ids = np.fromiter(chain.from_iterable(made), np.int32, count.sum())
            size, bounds = self.size[ids], np.concatenate([[0], np.cumsum(count)])
            for k in np.flatnonzero((segment_sums(size, bounds) != ends[new] - starts[new]) | (segment_sums(size == 0, bounds) > 0)).tolist():
                size[bounds[k] : bounds[k + 1]] = self._sizes(words[k], made[k])
            total = np.cumsum(size)
            found[new] = np.arange(len(new)) + len(self.words)
            self.words.update(zip([hashes[k] for k in new.tolist()], found[new].tolist()))
            self.first = np.append(self.first, bounds[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids)
            self.ends = np.append(self.ends, (total - np.repeat(np.append(0, total)[bounds[:-1]], count)).astype(np.int32))
        return found

    def _forget(self) -> None:
        self.words: dict[int, int] = {}
        self.ids, self.ends, self.first = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _sizes(self, word: bytes, ids: list[int]) -> list[int]:
        """Bytes of each piece where the word itself has the space sign, or characters the vocabulary lacks."""
        at, out = 0, []
        for i, piece in zip(ids, self.plain.encode(word.decode("utf-8", "replace"), out_type=str)):
            begin = at
            if self.plain.is_byte(i):
                at += 1
            else:
                for c in piece:
                    at += 1 if c == SPACE_SIGN and word[at] == 32 else len(c.encode())
            out.append(at - begin)
        return out


_loaded: dict[tuple[type, int], PieceEncoder | SentencePieceProcessor] = {}


def _worker_copy(kind: type, model: bytes):
    """This worker's encoder or processor for a model, kept from task to task."""
    key = kind, hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceEncoder(model) if kind is PieceEncoder else SentencePieceProcessor(model_proto=model)
    return _loaded[key]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, and ids, starts and ends of the pieces of its text, without begin and end ids.

    Starts and ends count bytes of the text. Pieces follow each other without a gap as far as normalisation keeps the
    text; of several pieces for one replaced character the last one covers it. NULL and empty texts have
    no pieces. Repeated rows stay, other columns are ignored. Results leave in portions of half a megabyte of text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_copy(PieceEncoder, model)
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column("text")):
                data = block.data.tobytes()
                parts = [data[a:b] for a, b in zip(block.starts.tolist(), block.ends.tolist())]
                *columns, bounds = encoder.encode(parts)
                places = pa.array(bounds.astype(np.int32))
                lists = [pa.ListArray.from_arrays(places, pa.array(v.astype(np.int32))) for v in columns]
                doc_ids = batch.column("doc_id").slice(row, block.n)
                yield pa.RecordBatch.from_arrays([doc_ids, *lists], ["doc_id", "ids", "starts", "ends"])
                row += block.n

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = "ids array<int>, starts array<int>, ends array<int>"
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, {pieces}")


def decoded(ids: Column, model: bytes) -> Column:
    """The text that the model gives for an array of ids; NULL counts as no ids."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        processor = _worker_copy(SentencePieceProcessor, model)
        return pa.array([processor.decode(r.values.to_numpy().tolist() if r.is_valid else []) for r in rows], pa.string())

    return decode(ids)
