"""Benchmark passages in documents, by greedy string tiling.

A document and a benchmark item are compared where they share a run of ``MATCH`` words. The
longest run of words that both have is marked first, then the longest of what is left, and so
on; no word is marked twice. Rolling hashes (running Karp-Rabin) tell whether a run of a given
length exists, so the longest is found by bisection, however often words repeat. Shorter runs
then count too where they stand to a marked one as in the item, give or take one word. The share
of the item's words that end up marked tells whether the document holds the item, in whatever
order its parts stand there. An item of fewer than ``MATCH`` words is one run.
"""

from __future__ import annotations

import heapq
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import kept, mapped
from wattlake.llm.words import RunHashes, row_words, shingle_hashes, slices

MATCH = 5
COVERAGE = 0.8
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 10_000_000


class Seeds(NamedTuple):
    """Every run of ``match`` words of some items, once per item, sorted by hash."""

    match: int
    hashes: np.ndarray
    items: np.ndarray


class Items(NamedTuple):
    """The words of all items in one array, where each begins, and their seeds."""

    words: np.ndarray
    first: np.ndarray
    seeds: list[Seeds]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``matched_words`` and
    ``coverage``, one row per document and item found; clean documents have none.

    Words are compared without regard to A-Z case. NULL texts hold nothing, and items
    without words are never found. One of fewer than ``MATCH`` words is found where all its
    words stand in a row. Repeated rows on either side are compared
    each. A benchmark larger than ``BLOCK_CHARS`` is compared block after block, with one scan
    of the documents each; only one block is in memory at a time.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    if blocks == 1:
        return _passages(docs, items, coverage)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [kept(_passages(docs, items.where(block == k), coverage), "passages") for k in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _passages(docs: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    table = items.orderBy("text", "item_id").toArrow()
    texts, ids = tuple(table.column("text").to_pylist()), table.column("item_id").combine_chunks()

    def find(batch: pa.RecordBatch) -> dict:
        known = _known(texts)
        owners, items, matched = [], [], []
        for row, data, offsets in slices(batch.column("text")):
            words, first = row_words(data, offsets)
            for owner, candidates in _candidates(words, first, known.seeds):
                text = words[first[owner] : first[owner + 1]]
                for item in _possible(text, candidates, known, coverage):
                    part = known.words[known.first[item] : known.first[item + 1]]
                    marked = tiled_words(text, part)
                    if marked >= coverage * len(part):
                        owners.append(row + owner)
                        items.append(item)
                        matched.append(marked)
        found = np.array(items, np.int64)
        return {
            "doc_id": batch.column("doc_id").take(pa.array(owners, pa.int64())),
            "item_id": ids.take(pa.array(found)),
            "matched_words": pa.array(matched, pa.int64()),
            "coverage": np.array(matched, float) / np.diff(known.first)[found],
        }

    kind = items.schema["item_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return mapped(rows, find, f"doc_id long, item_id {kind}, matched_words long, coverage double")


@lru_cache(maxsize=2)
def _known(texts: tuple[str, ...]) -> Items:
    parts = [np.zeros(0, np.uint64)]
    for _, data, offsets in slices(pa.array(texts, pa.large_string())):
        words, first = row_words(data, offsets)
        parts += [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    parts = parts[1:] or parts
    by_match: dict[int, list] = {}
    for item, words in enumerate(parts):
        if len(words):
            match = min(MATCH, len(words))
            hashes = np.unique(shingle_hashes(words, match))
            by_match.setdefault(match, []).append((hashes, np.full(len(hashes), item)))
    seeds = []
    for match, found in by_match.items():
        hashes, items = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        seeds.append(Seeds(match, hashes[order], items[order]))
    return Items(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), seeds)


def _candidates(words: np.ndarray, first: np.ndarray, seeds: list[Seeds]) -> list[tuple[int, np.ndarray]]:
    """Rows with the items that they share a seed with."""
    rows, items = [], []
    for match, hashes, owners in seeds:
        runs = shingle_hashes(words, match)
        low, high = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
        hits = np.flatnonzero(high > low)
        row = np.searchsorted(first, hits, "right") - 1
        inside = hits + match <= first[row + 1]
        # A run that a row repeats is looked up once.
        lookups = np.unique(np.stack([row[inside], low[hits[inside]], high[hits[inside]]]), axis=1)
        for r, a, b in lookups.T.tolist():
            rows.append(np.full(b - a, r))
            items.append(owners[a:b])
    if not rows:
        return []
    pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(items)]), axis=1)
    cuts = np.flatnonzero(np.diff(pairs[0])) + 1
    return [(int(part[0, 0]), part[1]) for part in np.split(pairs, cuts, axis=1)]


def _possible(text: np.ndarray, candidates: np.ndarray, known: Items, coverage: float) -> list[int]:
    """The items of which the text has enough words at all, in whatever order."""
    sizes = np.diff(known.first)[candidates]
    starts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(known.first[candidates] - starts, sizes)
    there = np.add.reduceat(np.isin(known.words[places], text), starts)
    return candidates[there >= coverage * sizes].tolist()


def tiled_words(text: np.ndarray, item: np.ndarray, match: int = MATCH) -> int:
    """Words of ``item`` marked by greedy tiling, both given as word hashes."""
    match = min(match, len(item))
    # Only words that both have can be marked.
    free_text, free_item = np.isin(text, item), np.isin(item, text)
    in_text, in_item = RunHashes(text), RunHashes(item)
    shifts, longest = set(), len(item)

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of free runs of ``size`` words that both have, and the item's hashes there."""
        a, b = _free_runs(free_text, size), _free_runs(free_item, size)
        left, right = in_text.of(a, size), in_item.of(b, size)
        return a[np.isin(left, right)], b, right

    while longest >= match:
        low, high = match - 1, longest
        while low < high:  # the longest run that both have
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < match:
            break
        places, starts, hashes = common(longest)
        for at in places.tolist():
            if not len(starts):
                break
            if not free_text[at : at + longest].all():
                continue
            same = starts[hashes == in_text.of(np.array([at]), longest)]
            if len(same):
                start = int(same[0])
                free_text[at : at + longest] = free_item[start : start + longest] = False
                shifts.add(at - start)
                apart = np.abs(starts - start) >= longest
                starts, hashes = starts[apart], hashes[apart]
        longest -= 1
    if shifts and free_item.any():
        _mark_beside(text, item, {s + k for s in shifts for k in (-1, 0, 1)}, free_text, free_item)
    marked = np.isin(item, text) & ~free_item
    return int(marked.sum())


def _free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` free words in a row begin."""
    upto = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(upto[size:] - upto[:-size] == size) if size <= len(free) else np.zeros(0, np.int64)


def _mark_beside(text: np.ndarray, item: np.ndarray, shifts: set[int], free_text: np.ndarray, free_item: np.ndarray) -> None:
    """Mark runs of any length that lie ``shifts`` words further on in the text, longest first."""

    def add(start: int, end: int, shift: int) -> None:
        """Queue the free runs between two places of the text."""
        both = free_text[start:end] & free_item[start - shift : end - shift] & (text[start:end] == item[start - shift : end - shift])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], both, [False]])))
        for a, b in edges.reshape(-1, 2).tolist():
            heapq.heappush(runs, (a - b, start + a, shift))

    runs: list[tuple[int, int, int]] = []
    for shift in shifts:
        start, end = max(0, shift), min(len(text), len(item) + shift)
        if start < end:
            add(start, end, shift)
    while runs:
        size, at, shift = heapq.heappop(runs)
        there, here = slice(at, at - size), slice(at - shift, at - size - shift)
        if free_text[there].all() and free_item[here].all():
            free_text[there] = free_item[here] = False
        else:  # what is left of it goes back in line
            add(at, at - size, shift)
