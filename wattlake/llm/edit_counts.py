"""Token counts that follow edits without encoding whole texts again.

A document's text is cut at white space into leaves of ``LEAF_WORDS`` words. A segment
tree over the leaves keeps sums of characters and tokens. An edit is located by its
character position, only the leaves it touches are encoded again, and the sums above
them are updated. Where an edit joins words of two leaves, the neighbour is encoded too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import map_batches
from wattlake.llm.tokens import word_encoder
from wattlake.llm.words import slices, word_spans

LEAF_WORDS = 32


class SumTree:
    """Segment tree of (characters, tokens) per leaf; node 1 holds the document's sums."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.leaves = len(nodes) // 2

    @classmethod
    def of(cls, chars: np.ndarray, tokens: np.ndarray) -> SumTree:
        leaves = 1 << max(0, len(chars) - 1).bit_length()
        nodes = np.zeros((2 * leaves, 2), np.int64)
        nodes[leaves : leaves + len(chars)] = np.stack([chars, tokens], axis=1)
        level = leaves
        while level > 1:
            nodes[level // 2 : level] = nodes[level : 2 * level : 2] + nodes[level + 1 : 2 * level : 2]
            level //= 2
        return cls(nodes)

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds character ``char``, and the leaf's first character."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.nodes[node, 0] and self.nodes[node + 1, 0]:
                start += int(self.nodes[node, 0])
                node += 1
        return node - self.leaves, start

    def chars(self, leaf: int) -> int:
        return int(self.nodes[self.leaves + leaf, 0])

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.leaves + leaf
        change = np.array([chars, tokens]) - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2


def count_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``text`` and the text's ``tree``: the nodes' sums, characters and tokens
    by turns. NULL texts have an empty tree with one leaf."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            texts, trees = batch.column("text"), []
            encoded = encoder.encode(texts)
            for (_, data, offsets), (_, _, pieces, counts) in zip(slices(texts), encoded, strict=True):
                starts, _ = word_spans(data, offsets)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                tokens = np.concatenate([[0], np.cumsum(counts)])
                first = np.searchsorted(starts, offsets)
                for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    inner = starts[a + LEAF_WORDS : b : LEAF_WORDS]
                    cuts = np.concatenate([[offsets[row]], inner, [offsets[row + 1]]])
                    sums = np.diff(chars[cuts]), np.diff(tokens[np.searchsorted(pieces, cuts)])
                    trees.append(SumTree.of(*sums).nodes.ravel())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "text": texts, "tree": pa.array(trees, pa.list_(pa.int64()))}
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, build, "doc_id long, text string, tree array<long>")


def edited_counts(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of the documents of ``trees`` after ``edits``.

    ``edits`` has ``doc_id``, ``start`` and ``length`` (characters of the stored text,
    from 0) and ``replacement``. All edits of a document apply to its stored text; they
    are taken by start, and one that begins before the last one's end is left out, as are
    repeated rows. Positions beyond the text mean its end, and a NULL replacement deletes.

    Returns one row per row of ``trees``: ``doc_id``, ``tokens_before``, ``tokens_after``,
    ``chars_after`` and ``chars_encoded`` (characters that were encoded again). Documents
    without edits keep their counts; edits of unknown or NULL documents change nothing.
    """
    change = F.struct(
        F.greatest("start", F.lit(0)).cast("long").alias("start"),
        F.greatest("length", F.lit(0)).cast("long").alias("length"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )
    wanted = edits.where("doc_id IS NOT NULL AND start IS NOT NULL AND length IS NOT NULL")
    per_document = wanted.groupBy("doc_id").agg(F.array_sort(F.collect_set(change)).alias("edits"))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            trees, roots, regions = [], [], []
            for row, edits in enumerate(batch.column("edits").to_pylist()):
                tree = SumTree(batch.column("tree")[row].values.to_numpy().reshape(-1, 2).copy())
                trees.append(tree)
                roots.append(int(tree.nodes[1, 1]))
                if edits:
                    text = batch.column("text")[row].as_py() or ""
                    regions += [(row, *region) for region in edited_regions(tree, text, edits)]
            texts = pa.array([text for *_, text in regions], pa.large_string())
            tokens = [n for _, offsets, _, _ in encoder.encode(texts) for n in np.diff(offsets).tolist()]
            encoded = np.zeros(batch.num_rows, np.int64)
            for (row, first, last, text), count in zip(regions, tokens, strict=True):
                encoded[row] += len(text)
                trees[row].put(first, len(text), count)
                for leaf in range(first + 1, last + 1):
                    trees[row].put(leaf, 0, 0)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "tokens_before": pa.array(roots, pa.int64()),
                    "tokens_after": pa.array([int(t.nodes[1, 1]) for t in trees], pa.int64()),
                    "chars_after": pa.array([int(t.nodes[1, 0]) for t in trees], pa.int64()),
                    "chars_encoded": encoded,
                }
            )

    schema = "doc_id long, tokens_before long, tokens_after long, chars_after long, chars_encoded long"
    return map_batches(trees.join(per_document, "doc_id", "left"), update, schema)


def edited_regions(tree: SumTree, text: str, edits: list[dict]) -> list[tuple[int, int, str]]:
    """(first leaf, last leaf, new text) of the stretches of leaves that edits touch."""
    regions: list[list] = []  # first leaf, last leaf, first character, end, new text so far, done up to
    end = 0
    for edit in edits:
        start = min(edit["start"], len(text))
        if start < end:
            continue
        end = min(start + edit["length"], len(text))
        first, at = tree.find(start)
        last, last_at = tree.find(max(start, end - 1))
        stop = last_at + tree.chars(last)
        if regions and first <= regions[-1][1]:
            region = regions[-1]
            region[1], region[3] = max(last, region[1]), max(stop, region[3])
        else:
            region = [first, last, at, stop, "", at]
            regions.append(region)
        region[4] += text[region[5] : start] + edit["replacement"]
        region[5] = end
    return _apart(tree, text, regions)


def _apart(tree: SumTree, text: str, regions: list[list]) -> list[tuple[int, int, str]]:
    """Finish the regions; one whose text runs into the next leaf's first word takes that leaf in."""
    out: list[tuple[int, int, str]] = []
    while regions:
        first, last, _, stop, new, done = regions.pop(0)
        new += text[done:stop]
        while stop < len(text) and new and new[-1] not in " \t\n\v\f\r":
            if regions and regions[0][0] <= last + 1:
                _, last, _, stop, more, done = regions.pop(0)
                new += more + text[done:stop]
            else:
                last += 1
                new += text[stop : stop + tree.chars(last)]
                stop += tree.chars(last)
        out.append((first, last, new))
    return out
