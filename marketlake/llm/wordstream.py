"""Words of many texts at once, as arrays: where they lie, and hashes of single words and of runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
# Words longer than this are hashed one by one; polynomial hashes of long byte strings can be made to collide.
LONG_WORD = 256
_BYTE_FACTOR, _WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTES = np.frombuffer(b"".join(xxhash.xxh64_digest(bytes([b]), 7) for b in range(256)), "<u8")


def byte_table(members: bytes) -> np.ndarray:
    """Whether each byte value is one of ``members``."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


WHITE_SPACE = byte_table(b" \t\n\v\f\r")


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd factor and of its inverse, modulo 2 to the 64th."""
    known = _TABLES.get(factor)
    if known is None or len(known[0]) < size:
        known = tuple(np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))))
                      for base in (factor, pow(factor, -1, 1 << 64)))
        if size <= SLICE_BYTES + 1:  # one very long text doesn't leave its table behind
            _TABLES[factor] = known
    return known


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Words:
    """All words (runs of anything but the ``gaps``, ASCII white space by default) of some texts in a row.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[i]`` is the
    number of the first word of text ``i`` and ``first[-1]`` that of all words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE):
        self.data, n = data, len(data)
        solid = np.empty(n + 1, bool)
        np.logical_not(gaps[data], out=solid[:n])
        solid[n] = False
        begins = solid[:n].copy()
        begins[1:] &= ~solid[:n - 1]
        borders = offsets[:-1][offsets[:-1] < n]  # a text's first byte opens a word, whatever stands before it
        begins[borders] = solid[borders]
        stops = solid[:n] & ~solid[1:]
        inner = borders[borders > 0] - 1
        stops[inner] = solid[inner]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def texts(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        up, down = powers(_BYTE_FACTOR, len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTES[self.data] * up[:len(self.data)], out=sums[1:])
        out = mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD):
            out[i] = xxhash.xxh64_intdigest(self.data[self.starts[i]:self.ends[i]].tobytes())
        return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words, given the hashes of the words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(_WORD_FACTOR, len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * down[:n])


def text_slices(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, int, Words]]:
    """Cut a column of texts into rows ``a`` to ``b`` of a megabyte each, or one longer text, with their words; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE_BYTES, "right")) - 1)
        yield a, b, Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], gaps)
        a = b
