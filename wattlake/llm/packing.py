"""Best-fit packing of documents into training sequences.

Documents become pieces of at most ``capacity`` tokens. Only the number of pieces of
each length is needed to decide which lengths share a sequence, so the whole instance
is a histogram of at most ``capacity`` counts, whatever the corpus. The plan says which
ranks of a length go where; every piece then finds its own place by its rank.

The plan first applies the dominance reduction of Martello and Toth: a longest piece
whose best company is certain is fixed with it for good. The rest is packed by best fit,
longest first.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.storage import computed, kept, map_batches
from wattlake.llm.tokens import word_encoder

CAPACITY = 4096
#: Pieces that are ranked together in one window group, on average.
RANKED_TOGETHER = 20_000


class Run(NamedTuple):
    """``pieces`` pieces of one ``length``, from rank ``rank`` on, ``each`` to a sequence,
    put at ``offset`` of sequence ``sequence`` and those after it."""

    length: int
    rank: int
    pieces: int
    each: int
    sequence: int
    offset: int


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Token ids of whole documents, ``end_id`` last, cut every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids``. NULL text is empty: its one piece holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            row = 0
            for ids, offsets, _, _ in encoder.encode(batch.column("text")):
                rows = np.arange(len(offsets) - 1)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                pieces = -(-np.diff(offsets) // capacity)
                owner = np.repeat(rows, pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                bounds = np.append(offsets[owner] + start, offsets[-1])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(owner + row)),
                        "piece": piece.astype(np.int32),
                        "start": start,
                        "length": np.diff(bounds),
                        "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)),
                    }
                )
                row += len(rows)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, cut, "doc_id long, piece int, start long, length long, ids array<int>")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``; its other
    columns are carried along, except for earlier places. Sequences are filled from 0 without gaps and hold at most
    ``capacity`` tokens. Rows that repeat doc_id and piece, or lack a doc_id, are packed
    like any other. An empty table gives an empty result.
    """
    carried = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("carried")
    # The number tells apart rows that repeat doc_id and piece, or lack a doc_id.
    number = F.monotonically_increasing_id().alias("number")
    pieces = kept(pieces.select(carried, "doc_id", "piece", F.col("length").cast("long").alias("length"), number), "pieces")
    sizes = pieces.groupBy("length").count().collect()
    runs = packing_plan({r["length"]: r["count"] for r in sizes}, capacity)
    plan = np.array(runs, np.int64).reshape(-1, len(Run._fields))
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    buckets = max(1, sum(r["count"] for r in sizes) // RANKED_TOGETHER)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("number"), F.lit(buckets)))
    counts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("bucket")) - F.col("pieces")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "number")) - 1
    ranked = dealt.withColumn("rank", within).join(
        counts.select("length", "bucket", before.alias("before")), ["length", "bucket"]
    )
    inputs = [F.col("length"), (F.col("rank") + F.col("before")).cast("long")]
    placed = computed(ranked, "place", inputs, partial(_places, plan), "sequence_id long, offset long")
    return placed.select("carried.*", "place.sequence_id", "place.offset")


def _places(plan: np.ndarray, length: pa.Array, rank: pa.Array) -> dict:
    length, rank = length.to_numpy(), rank.to_numpy()
    keys = plan[:, 0] << 40 | plan[:, 1]
    run = plan[np.searchsorted(keys, length << 40 | rank, "right") - 1]
    nth = rank - run[:, 1]
    return {
        "sequence_id": run[:, 4] + nth // run[:, 3],
        "offset": run[:, 5] + nth % run[:, 3] * length,
    }


def packing_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of every length go, in runs of equal sequences."""
    left = dict(counts)
    runs, used = [], 0
    ranks = dict.fromkeys(counts, 0)

    def put(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, ranks[length], pieces, each, sequence, offset))
        ranks[length] += pieces
        left[length] -= pieces

    for length, partner, sequences in dominating_sets(counts, capacity):
        put(length, sequences, 1, used, 0)
        if partner:
            put(partner, sequences, 1, used, length)
        used += sequences

    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    spaces: list[int] = []  # the keys of room, ascending
    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, sequences = room[space].pop()
                if not room[space]:
                    del room[space], spaces[at]
            else:
                space, first = capacity, used
                sequences = -(-left[length] // (capacity // length))
                used += sequences
            each = min(space // length, left[length])
            filled = min(sequences, left[length] // each)
            put(length, filled * each, each, first, capacity - space)
            for free, start, n in (
                (space - each * length, first, filled),
                (space, first + filled, sequences - filled),
            ):
                if free and n:
                    if free not in room:
                        room[free] = []
                        bisect.insort(spaces, free)
                    room[free].append((start, n))
    return runs


def dominating_sets(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int]]:
    """(length, partner or 0, sequences) that an optimal packing can be assumed to contain.

    Take a longest piece and the space it leaves. If nothing fits there, it stays alone.
    If one piece fills the space exactly, no other company is better: whatever else would
    go there could go in that piece's place instead. If no two pieces fit together, the
    largest that fits is best for the same reason.
    """
    left = dict(counts)
    lengths = sorted(left)

    for length in reversed(lengths):
        if 2 * length < capacity:
            break
        while left[length]:
            space = capacity - length
            left[length] -= 1
            two = _smallest_two(left, lengths)
            partner = next((x for x in reversed(lengths[: bisect.bisect_right(lengths, space)]) if left[x]), 0)
            left[length] += 1
            if partner and partner != space and len(two) == 2 and sum(two) <= space:
                break  # company of two or more may be better
            if not partner:
                sequences = left[length]
            elif partner == length:
                sequences = left[length] // 2
            else:
                sequences = min(left[length], left[partner])
            left[length] -= sequences
            if partner:
                left[partner] -= sequences
            yield length, partner, sequences


def _smallest_two(left: dict[int, int], lengths: list[int]) -> list[int]:
    out: list[int] = []
    for x in lengths:
        out += [x] * min(left[x], 2 - len(out))
        if len(out) == 2:
            break
    return out
