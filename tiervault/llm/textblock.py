"""Many texts as one byte array, so that words, lines and hashes come from a few NumPy passes.

``text_blocks`` cuts an Arrow column into blocks of about half a megabyte. A block joins the UTF-8
bytes of its texts with line feeds; a NULL text is an empty one. A text is never cut: one longer
than a block makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Words are runs of bytes other than these: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows_hashed(h: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring values (``len(h) - size + 1`` of them)."""
    n = max(0, len(h) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + h[k : k + n]
    return mixed(out)


class TextBlock:
    """Texts joined by line feeds. ``starts`` and ``ends`` bound each text in ``data``."""

    def __init__(self, texts: list[bytes | None]):
        parts = [t or b"" for t in texts]
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        self.n = len(parts)
        self.data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
        self.starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1] if self.n else np.zeros(0, np.int64)
        self.ends = self.starts + sizes
        self._prefix: np.ndarray | None = None

    def counts(self, marks: np.ndarray) -> np.ndarray:
        """Sum over each text of one number (or truth value) per byte."""
        return segment_sums(marks, np.append(self.starts, len(self.data)))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and each text's first word as ``n + 1`` positions."""
        space = IS_SPACE[self.data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edge = np.concatenate([[0], edge])
        starts, ends = edge[0::2], edge[1::2]
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (split at line feeds), and each text's first line."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range: equal bytes, equal hash, wherever they stand."""
        n = len(self.data)
        if self._prefix is None:
            values = _BYTE_VALUES[self.data] * _powers_of(_MULTIPLIER, n)
            self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        inverse = _powers_of(_INVERSE, n + 1)
        return mixed((self._prefix[ends] - self._prefix[starts]) * inverse[starts])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``; an empty segment sums to 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return total[bounds[1:]] - total[bounds[:-1]]


def segment_of(bounds: np.ndarray) -> np.ndarray:
    """For each position between the bounds, the number of its segment."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def keyed(segment: np.ndarray, h: np.ndarray, n_segments: int) -> np.ndarray:
    """Hashes that differ between segments: the segment's number above, the hash's top bits below."""
    bits = max(1, int(n_segments).bit_length())
    return (segment.astype(np.uint64) << np.uint64(64 - bits)) | (h >> np.uint64(bits))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts in order, in blocks of whole texts of about ``block_bytes``."""
    part: list[bytes | None] = []
    size = 0
    for text in texts.cast(pa.binary()):
        value = text.as_py()
        if part and size + len(value or b"") > block_bytes:
            yield TextBlock(part)
            part, size = [], 0
        part.append(value)
        size += len(value or b"") + 1
    if part:
        yield TextBlock(part)
    pa.default_memory_pool().release_unused()  # else a long-lived worker keeps its largest batches' memory
