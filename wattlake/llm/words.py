"""Words, word hashes and shingles of whole Arrow batches of text, in numpy.

A word is a maximal run of bytes outside ASCII white space (space, tab to carriage
return). A-Z are lower-cased. Words are hashed straight from the Arrow text buffer,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_KEYS = np.random.default_rng(20250301).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                factors = np.full(n, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


def slices(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of runs of rows; A-Z come lower-cased
    unless ``lower`` is false.

    NULL texts read as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        data = raw[ends[row] : ends[stop]]
        yield row, LOWER[data] if lower else data, ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross a row's end."""
    inside = ~SPACE[data]
    fresh = np.empty(len(data) + 1, dtype=bool)
    fresh[0] = fresh[-1] = True
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    last = np.empty(len(data), dtype=bool)
    last[-1:] = True
    last[:-1] = ~inside[1:] | fresh[1:-1]
    return starts, np.flatnonzero(inside & last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes, from one running sum over the slice."""
    up, down = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class RunHashes:
    """Hashes of runs of words of any length, from one running sum."""

    def __init__(self, words: np.ndarray) -> None:
        up, self._down = _powers.upto(len(words) + 1)
        self._total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * up[: len(words)], dtype=np.uint64)])

    def of(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each of ``starts``."""
        return mix((self._total[starts + size] - self._total[starts]) * self._down[starts])


def row_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; ``len(words) - n + 1`` of them."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each row's sorted set of ``n``-word shingles.

    A row with fewer words has its whole word sequence as the one shingle; a row
    without words has none.
    """
    for _, data, offsets in slices(texts):
        words, first = row_words(data, offsets)
        hashes = shingle_hashes(words, n)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= n:
                yield np.unique(hashes[a : b - n + 1])
            else:
                yield shingle_hashes(words[a:b], int(b - a)) if b > a else hashes[:0]
