"""Periodic runs of words: stretches that repeat themselves, as looping generators write.

A run is a stretch of consecutive words with smallest period q (words q apart are equal)
that no neighbouring word extends, and that is at least ``LEAST_WORDS`` words and
``REPEATS`` periods long.

1. Frequency splitting: every word of a run occurs at least ``REPEATS`` times in any
   segment that holds the run. Words that occur less often split their segment, and the
   parts are counted again until no part splits. Ordinary prose falls to pieces here.
2. Lag scan: in what is left, every window of m words looks for its next occurrence. Inside
   a run of period q in (m/2, m] that lag is q at every place, so a stretch of equal lags is
   a run. Then m doubles, and places whose windows don't recur split the segments again.

All texts of a slice are scanned together, in time n log² n for n words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import computed
from wattlake.llm.words import mix, slices, span_hashes, word_spans

LEAST_WORDS = 24
REPEATS = 3
_NEXT = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """First word, length in words and smallest period of every run."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def without_repetition(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text, and cut each down to its first period.

    Returns ``docs`` with a struct ``repetition``, which replaces a column of that name:
    ``runs``, an array of (start, length, period) in words, numbered from 0 and sorted by
    start and period; and ``text``, the words that no run repeats, joined by single spaces.

    Words are separated by ASCII white space and compared as they are, upper and lower case
    apart. A NULL, empty or blank text has no runs and an empty text. Runs may overlap; a
    word stays only if no run repeats it. Repeated rows each get their own result.
    """
    schema = "runs array<struct<start: long, length: long, period: long>>, text string"
    return computed(docs, "repetition", [F.col("text").cast("string")], _repetition, schema)


def _repetition(texts: pa.Array) -> dict:
    found, counts, kept = [], [np.zeros(1, np.int64)], []
    for _, data, offsets in slices(texts, lower=False):
        starts, ends = word_spans(data, offsets)
        first = np.searchsorted(starts, offsets)
        runs = periodic_runs(span_hashes(data, starts, ends), first)
        row = np.searchsorted(first, runs.start, "right") - 1
        found.append(Runs(runs.start - first[row], runs.length, runs.period))
        counts.append(np.bincount(row, minlength=len(offsets) - 1))
        kept.append(_joined(data, offsets, starts, ends, first, ~_repeated(runs, len(starts))))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[]] * 3
    structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(Runs._fields))
    ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return {
        "runs": pa.ListArray.from_arrays(pa.array(ends), structs),
        "text": pa.concat_arrays(kept) if kept else pa.array([], pa.string()),
    }


def periodic_runs(words: np.ndarray, first: np.ndarray) -> Runs:
    """Every run in rows of word hashes, sorted by start and period.

    ``first`` has the place of each row's first word, and the number of words at its end.
    """
    found = [Runs(*np.zeros((3, 0), np.int64))]
    starts, ends = _frequent_segments(words, first[:-1], first[1:])
    hashes, size = words.copy(), 1
    while len(starts):
        owner, place = _places(starts, ends - size + 1)
        key = mix(hashes[place] + owner.astype(np.uint64) * _NEXT)
        order = np.argsort(key, kind="stable")
        again = key[order[1:]] == key[order[:-1]]
        lag = np.zeros(len(place), np.int64)
        lag[order[:-1][again]] = (place[order[1:]] - place[order[:-1]])[again]
        recurs = lag > 0
        recurs[order[1:][again]] = True

        a, b = _stretches((2 * lag > size) & (lag <= size), owner, lag)
        found.append(Runs(place[a], b - a + size - 1 + lag[a], lag[a]))

        # A longer period leaves more than 2 * size neighbouring windows that recur.
        a, b = _stretches(recurs, owner)
        long = b - a > 2 * size
        starts, ends = place[a[long]], place[b[long] - 1] + size
        _, place = _places(starts, ends - 2 * size + 1)
        hashes[place] = mix(hashes[place] * _NEXT + hashes[place + size])
        size *= 2
    start, length, period = (np.concatenate(c) for c in zip(*found, strict=True))
    wanted = np.flatnonzero(length >= np.maximum(LEAST_WORDS, REPEATS * period))
    wanted = wanted[np.lexsort((period[wanted], start[wanted]))]
    return Runs(start[wanted], length[wanted], period[wanted])


def _frequent_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the segments in which every word occurs at least ``REPEATS`` times."""
    done = []
    while True:
        long = ends - starts >= LEAST_WORDS
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        owner, place = _places(starts, ends)
        _, word, counts = np.unique(
            mix(words[place] + owner.astype(np.uint64) * _NEXT), return_inverse=True, return_counts=True
        )
        often = counts[word] >= REPEATS
        split = np.zeros(len(starts), bool)
        split[owner[~often]] = True
        done.append((starts[~split], ends[~split]))
        a, b = _stretches(often & split[owner], owner)
        starts, ends = place[a], place[b - 1] + 1
    if not done:
        return starts, ends
    return np.concatenate([s for s, _ in done]), np.concatenate([e for _, e in done])


def _places(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of its stretch and the place of everything from ``starts`` to ``ends``."""
    sizes = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(starts)), sizes)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]


def _stretches(wanted: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the longest stretches that are wanted and have equal ``values``."""
    edge = np.ones(len(wanted) + 1, bool)
    edge[1:-1] = wanted[1:] != wanted[:-1]
    for v in values:
        edge[1:-1] |= v[1:] != v[:-1]
    bounds = np.flatnonzero(edge)
    inside = wanted[bounds[:-1]]
    return bounds[:-1][inside], bounds[1:][inside]


def _repeated(runs: Runs, words: int) -> np.ndarray:
    """Which words some run holds after its first period."""
    depth = np.zeros(words + 1, np.int64)
    np.add.at(depth, runs.start + runs.period, 1)
    np.add.at(depth, runs.start + runs.length, -1)
    return np.cumsum(depth[:-1]) > 0


def _joined(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, stays: np.ndarray
) -> pa.Array:
    """Each row's words that stay, with one space between them.

    The byte behind a word, white space unless the row ends there, becomes that space.
    """
    places = np.flatnonzero(stays)
    row = np.searchsorted(first, places, "right") - 1
    last = np.ones(len(places), bool)
    last[:-1] = row[1:] != row[:-1]
    depth = np.zeros(len(data) + 2, np.int8)
    depth[starts[places]] += 1
    depth[ends[places] + ~last] -= 1
    wanted = np.cumsum(depth[: len(data)], dtype=np.int8) > 0
    text = data.copy()
    text[ends[places[~last]]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(wanted)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(text[wanted]))
