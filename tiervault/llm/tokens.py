"""Token ids of whole texts, by a public tokenizer's JSON file.

Texts repeat their words, so each worker keeps the ids of the pieces it has met and asks the
tokenizer only for new ones. Texts are cut at white space and between an ASCII letter and a
punctuation mark: places where the tokenizer's own first step always cuts, which is checked.
"""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

from tiervault.llm.textblock import TextBlock

TOKENIZER_FILE = "word_bpe_49k.json"
#: A worker keeps the ids of at most this many pieces.
MAX_PIECES = 1_200_000
_PIECES_AT_ONCE = 1000
_RECENT_PIECES = 50_000

#: The pattern of tokenizers that drop white space and take runs of letters, digits and other marks.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[10, 32]] = _SPACE
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _MARK
_CUT = np.zeros(16, bool)
for _a in range(4):
    for _b in range(4):
        _CUT[4 * _a + _b] = _a != _b and (_SPACE in (_a, _b) or {_a, _b} == {_LETTER, _MARK})


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default word_bpe_49k.json in the folder TOKENIZER_DIR names.

    Jobs read it once where they are planned and send its text to the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class Encoder:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"].encode() for t in spec.get("added_tokens") or []]
        steps = spec.get("pre_tokenizer") or {}
        first = (steps.get("pretokenizers") or [steps])[0]
        suffix = spec["model"].get("end_of_word_suffix")
        self.by_piece = bool(suffix) and first.get("invert") is True and (first.get("pattern") or {}).get("Regex") == WORD_PATTERN
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        #: Whether a token ends in a full stop, exclamation or question mark.
        self.ends_sentence = np.zeros(len(self.ends_word), bool)
        shown = {i: token.removesuffix(suffix or "") for token, i in vocabulary.items()}
        self.ends_sentence[[i for i, token in shown.items() if token[-1:] in (".", "!", "?")]] = True
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # hashes in order, and their slots
        self.recent: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint16 if len(self.ends_word) <= 1 << 16 else np.uint32)
        self.start = np.zeros(1 << 16, np.int32)
        self.count = self.used = 0

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of the block, and where each text's ids begin (``n + 1`` positions)."""
        data = block.data.tobytes()
        if not self.by_piece or any(token in data for token in self.special):
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(block.starts.tolist(), block.ends.tolist())]
            return _joined([np.array(e.ids, np.uint32) for e in self._encode(texts)])
        kind = _CLASS[block.data]
        cuts = np.flatnonzero(_CUT[4 * kind[:-1] + kind[1:]]) + 1
        starts = np.concatenate([[0], cuts]) if len(kind) else cuts
        ends = np.append(cuts, len(kind))[: len(starts)]
        piece = kind[starts] != _SPACE
        starts, ends = starts[piece], ends[piece]
        hashes, sample, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        slots = self._slots(hashes, data, starts[sample], ends[sample])[which]
        begin = self.start[slots].astype(np.int64)
        length = self.start[slots + 1] - begin
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - before[:-1], length) + np.arange(before[-1])].astype(np.uint32)
        return ids, before[np.append(np.searchsorted(starts, block.starts), len(starts))]

    def _slots(self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; unknown pieces are encoded first."""
        if self.count + len(hashes) > MAX_PIECES:
            self._forget()
        found = np.full(len(hashes), -1, np.int64)
        if len(self.pieces):
            at = np.minimum(np.searchsorted(self.pieces, hashes), len(self.pieces) - 1)
            found = np.where(self.pieces[at] == hashes, self.slot[at], -1)
        rest_at = np.flatnonzero(found < 0)
        found[rest_at] = [self.recent.get(h, -1) for h in hashes[rest_at].tolist()]
        new = np.flatnonzero(found < 0)
        if len(new):
            self._learn(hashes[new].tolist(), data, starts[new], ends[new])
            found[new] = [self.recent[h] for h in hashes[new].tolist()]
        if len(self.recent) > _RECENT_PIECES:
            order = np.argsort(merged := np.append(self.pieces, np.fromiter(self.recent, np.uint64)), kind="stable")
            self.slot = np.append(self.slot, np.fromiter(self.recent.values(), np.int32))[order]
            self.pieces, self.recent = merged[order], {}
        return found

    def _learn(self, hashes: list[int], data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        words = [k for k, p in enumerate(pieces) if p.isalpha()]
        rest = [k for k, p in enumerate(pieces) if not p.isalpha()]
        for k in range(0, len(words), _PIECES_AT_ONCE):
            part = words[k : k + _PIECES_AT_ONCE]
            ids = np.array(self._encode([" ".join(pieces[i] for i in part)])[0].ids, np.uint32)
            bounds = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
            if len(bounds) != len(part) + 1:  # a letter whose lower case is several characters
                rest += part
                continue
            self._keep([hashes[i] for i in part], ids, np.diff(bounds))
        for k in range(0, len(rest), _PIECES_AT_ONCE):
            part = rest[k : k + _PIECES_AT_ONCE]
            ids, bounds = _joined([np.array(e.ids, np.uint32) for e in self._encode([pieces[i] for i in part])])
            self._keep([hashes[i] for i in part], ids, np.diff(bounds))

    def _encode(self, texts: list[str]):
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _keep(self, hashes: list[int], ids: np.ndarray, counts: np.ndarray) -> None:
        n, end = self.count, self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), self.ids.dtype)])
        if n + len(hashes) >= len(self.start):
            self.start = np.concatenate([self.start, np.zeros(max(len(hashes), len(self.start)) + 1, np.int32)])
        self.ids[self.used : end] = ids
        self.start[n + 1 : n + 1 + len(hashes)] = self.used + np.cumsum(counts)
        self.recent.update(zip(hashes, range(n, n + len(hashes))))
        self.count, self.used = n + len(hashes), end


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint32), *parts]), bounds


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]
