"""Text quality by logistic regression on hashed word n-grams.

Features are the single words and neighbouring pairs of a text, hashed into
``BUCKETS`` slots; runs of marks are words of their own, apart from the letters they
touch. All pairs in which a word comes again at once, or after one other, share a slot. A text's score is the sparse dot product of its feature shares with the weights.
Weights are learned by follow-the-regularised-leader updates, one document at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import computed, map_batches
from wattlake.llm.words import SPACE, mix, slices, span_hashes

BUCKETS = 1 << 18
#: Labelled documents to learn from; of more, a share chosen by a hash of the id.
LEARNED = 8000
PASSES = 4
RATE, SMOOTHING, L1, L2 = 0.5, 0.05, 1e-4, 1e-4

_AGAIN = np.uint64(1)
_KIND = np.full(256, 1, np.uint8)
_KIND[0x21:0x7F] = 2
_KIND[ord("a") : ord("z") + 1] = _KIND[ord("0") : ord("9") + 1] = 1
_KIND[SPACE] = 0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of rows: feature slots, and each row's offsets into them."""
    for _, data, offsets in slices(texts):
        kind = _KIND[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1] & (kind > 0))
        words = span_hashes(data, starts, np.flatnonzero(cut[1:] & (kind > 0)) + 1)
        first = np.searchsorted(starts, offsets)
        after, later = (np.append(words[k:], np.zeros(k, np.uint64))[: len(words)] for k in (1, 2))
        pairs = np.where((words == after) | (words == later), _AGAIN, mix(words * np.uint64(3) + after))
        opens = np.zeros(len(words) + 1, bool)
        opens[first] = True
        slots = np.empty(2 * len(words), np.uint64)
        slots[::2] = words
        slots[1::2] = np.where(opens[1:], words, pairs)
        yield (slots % np.uint64(BUCKETS)).astype(np.int32), 2 * first


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """(weights, bias) from the documents of ``docs`` that have a 0/1 ``quality`` label.

    Learns from about ``LEARNED`` of them at most, in one task and an order fixed by a
    hash of doc_id. Rows with a NULL doc_id, text or label are not used; without any
    label all weights are 0.
    """
    labels = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    joined = docs.where("text IS NOT NULL").select("doc_id", "text").join(labels, "doc_id")
    share = min(1.0, LEARNED / max(1, joined.select("doc_id").count()))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    sample = joined.where(order < int(share * (1 << 20)) + 1).select(
        order.alias("turn"), "doc_id", "text", F.col("quality").cast("double")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            marks = iter(batch.column("quality").to_pylist())
            for slots, offsets in features(batch.column("text")):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    slot, count = np.unique(slots[a:b], return_counts=True)
                    examples.append((slot, (count / max(1, b - a)).astype(np.float32), next(marks)))
        weights = _follow_the_leader(examples)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "weight": weights[used]})

    ordered = sample.repartition(1).sortWithinPartitions("turn", "doc_id", "text")
    rows = map_batches(ordered, learn, "slot int, weight double").collect()
    weights = np.zeros(BUCKETS + 1)
    for r in rows:
        weights[r.slot] = r.weight
    return weights[:-1], float(weights[-1])


def _follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """Weights after ``PASSES`` over the examples; the last one is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0, pull / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2))

    for _ in range(PASSES):
        for slots, shares, label in examples:
            at, x = np.append(slots, BUCKETS), np.append(shares, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    return weights(slice(None))


def score_quality(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``docs`` with a struct ``quality`` whose ``score`` is the probability of label 1 for
    the whole text. NULL and blank texts get the score of the bias alone. A column of that
    name is replaced."""
    weights = weights.astype(np.float32)

    def score(texts: pa.Array) -> dict:
        scores = []
        for slots, offsets in features(texts):
            total = np.concatenate([[0], np.cumsum(weights[slots], dtype=np.float64)])[offsets]
            scores.append(np.diff(total) / np.maximum(1, np.diff(offsets)) + bias)
        return {"score": 1 / (1 + np.exp(-np.clip(np.concatenate([[], *scores]), -30, 30)))}

    return computed(docs, "quality", [F.col("text").cast("string")], score, "score double")
