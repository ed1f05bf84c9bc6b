"""Hard negatives for contrastive training, searched in a multiway hyperplane tree.

The score of two vectors is their inner product. One more component gives every vector the
same length, so that a higher score is a smaller distance and a window of scores is a ring
of distances around the anchor.

1. Tree: each node has up to ``FANOUT`` split points; a row belongs to the nearest, as if cut
   off by hyperplanes. Split points come from ``SAMPLE`` rows, but every row is dealt to a leaf.
   Each split point keeps the least and greatest distance to the rows of every sibling.
2. Search: a sibling is left out if, for any split point, its range doesn't meet the distances
   that the ring allows. Leaves that stay are compared exactly.

The first search finds each anchor's positives, the second the negatives whose scores lie in
the window of each positive. Rows of the sample that fit narrow the rings beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.storage import kept, map_batches, whole_groups
from wattlake.llm.vectors import matrix, usable_vectors

#: Rows that the split points are chosen from; they also give first bounds of the scores.
SAMPLE = 4096
FANOUT = 8
#: Rows that a leaf should hold, as long as the sample can fill the leaves.
LEAF_ROWS = 4096
#: Rows of a leaf, and searches, that are compared in one piece.
BLOCK = 16384
_SCORES = 4_000_000


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of others.

    ``vectors`` needs ``vec_id`` (integer), ``label`` and ``embedding``; ``anchors`` tells which
    rows are anchors. Components are rounded down to whole multiples of 1/``scale``, which makes
    scores whole numbers, the same on every machine.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. The positives are the ``positives`` other rows of the anchor's label
    with the highest scores. The negatives of a positive are the ``negatives`` rows of other
    labels with the highest scores from ``least_percent`` of the positive's up to the positive's.
    Ties go to the smaller vec_id. Fewer are returned where there are fewer.

    Rows without a vec_id, a label or a usable vector (NULL, with NULL or non-finite components,
    or of another length than most) take no part. Of rows that repeat a vec_id, the least by
    label and vector counts. An empty table gives an empty result.
    """
    usable, count, size = usable_vectors(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL"))
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("float"))
    row = F.struct("label", whole.alias("embedding"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    rows = kept(rows.select("vec_id", F.xxhash64("row.label").alias("label"), "row.embedding", "row.anchor"), "vectors")
    leaves, tree = _planted(rows, count, size)

    asked = leaves.where("anchor").select("vec_id", "label", "embedding")
    everything = {"partner": F.lit(None).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    best = _search(leaves, tree, asked.withColumns(everything), positives, same_label=True)
    windows = best.select(
        "vec_id",
        F.col("found").alias("partner"),
        (F.col("score") * least_percent / 100).alias("low"),
        F.col("score").alias("high"),
    )
    found = _search(leaves, tree, asked.join(windows, "vec_id"), negatives, same_label=False)
    return found.select(
        F.col("vec_id").alias("anchor_id"),
        F.col("partner").alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        F.col("high").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


class HyperplaneTree:
    """Split points, the ranges of distances to their siblings' rows, and sizes of the leaves.

    ``children`` has for each node the numbers of its child nodes, or ~leaf.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, sample: np.ndarray, longest: float, leaves: int) -> None:
        self.ids, self.labels, self.sample, self.longest = ids, labels, sample, longest
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.ranges: dict[tuple[int, int, int], tuple[float, float]] = {}
        self.sizes: dict[int, int] = {}
        self.leaves = 0
        self.root = self._grow(self.lifted(sample), leaves)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with one more component, which makes all of them equally long."""
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))])

    def _grow(self, sample: np.ndarray, leaves: int) -> int:
        """A node for about ``leaves`` leaves; its split points lie far from each other."""
        points = sample[:1]
        while len(points) < min(FANOUT, leaves):
            nearest = _distances(sample, points).min(axis=1)
            if nearest.max() <= 1e-6 * (1 + self.longest):
                break
            points = np.vstack([points, sample[nearest.argmax()]])
        if len(points) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        owner = _distances(sample, points).argmin(axis=1)
        for k in range(len(points)):
            part = sample[owner == k]
            self.children[node].append(self._grow(part, round(leaves * len(part) / len(sample))))
        return node

    def walk(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Deal rows down the tree: (node, rows there, their distances, the child each goes to),
        and for a leaf (~leaf, rows, nothing, nothing)."""
        lifted, todo = self.lifted(vectors), [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                yield node, rows, rows[:0], rows[:0]
            elif len(rows):
                distances = _distances(lifted[rows], self.points[node])
                owner = distances.argmin(axis=1)
                yield node, rows, distances, owner
                todo += [(child, rows[owner == k]) for k, child in enumerate(self.children[node])]

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[list[int]]:
        """For each anchor the leaves that may hold rows with scores from ``low`` to ``high``."""
        squares = (anchors**2).sum(axis=1) + self.longest
        slack = 1e-6 * (1 + np.sqrt(squares))
        near = np.sqrt(np.maximum(squares - 2 * high, 0)) - slack
        far = np.sqrt(np.maximum(squares - 2 * low, 0)) + slack
        lifted = np.column_stack([anchors, np.zeros(len(anchors))])
        out: list[list[int]] = [[] for _ in anchors]
        todo = [(self.root, np.flatnonzero(low <= high))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                for row in rows.tolist():
                    out[row].append(~node)
                continue
            distances = _distances(lifted[rows], self.points[node])
            for k, child in enumerate(self.children[node]):
                meets = np.ones(len(rows), bool)
                for point, d in enumerate(distances.T):
                    least, most = self.ranges.get((node, point, k), (np.inf, -np.inf))
                    meets &= (most >= np.maximum(near[rows] - d, d - far[rows])) & (least <= d + far[rows])
                todo.append((child, rows[meets]))
        return out


def _planted(rows: DataFrame, count: int, size: int) -> tuple[DataFrame, HyperplaneTree]:
    """All rows with their ``leaf``, and the tree with its ranges and leaf sizes."""
    # About SAMPLE rows, those with the least hashes.
    most = min(2**63 - 1, -(2**63) + SAMPLE * 2**64 // max(count, 1))
    sample = rows.where(F.xxhash64("vec_id", F.lit(12)) <= most).orderBy("vec_id").toArrow()
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = rows.agg(F.max(squares)).first()[0] or 0.0
    tree = HyperplaneTree(
        sample.column("vec_id").to_numpy(),
        sample.column("label").to_numpy(),
        matrix(sample.column("embedding"), max(size, 1)),
        longest,
        min(-(-count // LEAF_ROWS), SAMPLE // FANOUT),
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = np.zeros(batch.num_rows, np.int32)
            for node, places, _, _ in tree.walk(matrix(batch.column("embedding"), size)):
                if node < 0:
                    leaf[places] = ~node
            yield batch.append_column("leaf", pa.array(leaf))

    kind = dict(rows.dtypes)["embedding"]
    leaves = kept(map_batches(rows, deal, f"vec_id long, label long, embedding {kind}, anchor boolean, leaf int"), "leaves")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for node, places, distances, owner in tree.walk(matrix(batch.column("embedding"), size)):
                for k in np.unique(owner):
                    part = distances[owner == k]
                    out += [(node, p, int(k), part[:, p].min(), part[:, p].max()) for p in range(part.shape[1])]
            if out:
                names = ["node", "point", "child", "least", "most"]
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out, strict=True), strict=True)))

    measured = map_batches(leaves, measure, "node long, point long, child long, least double, most double")
    for r in measured.groupBy("node", "point", "child").agg(F.min("least"), F.max("most")).collect():
        tree.ranges[r[0], r[1], r[2]] = (r[3], r[4])
    tree.sizes = {r["leaf"]: r["count"] for r in leaves.groupBy("leaf").count().collect()}
    return leaves, tree


def _search(leaves: DataFrame, tree: HyperplaneTree, asked: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows of each search: by score, then by vec_id.

    ``asked`` has ``vec_id``, ``label``, ``embedding``, ``partner`` and the window from ``low``
    to ``high``. The result adds ``found``, ``score`` and ``rank``, and leaves out the vectors.
    """
    size = tree.sample.shape[1]
    schema = ", ".join(f"{name} {kind}" for name, kind in asked.dtypes)

    def fits(ids: np.ndarray, labels: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray) -> np.ndarray:
        return ((labels[:, None] == row_labels) == same_label) & (ids[:, None] != row_ids)

    def scored(ask: dict, row_ids: np.ndarray, row_labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scores, with -inf for rows that don't fit the search."""
        scores = ask["embedding"] @ rows.T
        wanted = fits(ask["vec_id"], ask["label"], row_ids, row_labels)
        wanted &= (scores >= ask["low"][:, None]) & (scores <= ask["high"][:, None])
        return np.where(wanted, scores, -np.inf)

    def bar(scores: np.ndarray) -> np.ndarray:
        """The score of the last of the ``best`` rows; -inf where there are fewer."""
        if scores.shape[1] < best:
            return np.full(len(scores), -np.inf)
        return np.partition(scores, -best, axis=1)[:, -best]

    def columns(table: pa.Table | pa.RecordBatch) -> dict:
        names = [n for n in ("vec_id", "label", "low", "high") if n in table.schema.names]
        return {n: table.column(n).to_numpy() for n in names} | {"embedding": matrix(table.column("embedding"), size)}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ask = columns(part)
                low = np.maximum(ask["low"], bar(scored(ask, tree.ids, tree.labels, tree.sample)))
                reached = tree.reached(ask["embedding"], low, ask["high"])
                yield part.append_column("leaves", pa.array(reached, pa.list_(pa.int32())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            marks = np.stack([table.column(k).to_numpy() for k in keys])
            edges = np.flatnonzero(np.any(marks[:, 1:] != marks[:, :-1], axis=0)) + 1
            for a, b in zip([0, *edges], [*edges, table.num_rows], strict=True):
                group = table.slice(a, b - a)
                asks = group.column("asks").to_numpy()
                searches, rows = group.filter(pa.array(asks)), columns(group.filter(pa.array(~asks)))
                if not len(rows["vec_id"]):
                    continue
                step = max(1, _SCORES // len(rows["vec_id"]))
                for at in range(0, searches.num_rows, step):
                    part = searches.slice(at, step)
                    scores = scored(columns(part), rows["vec_id"], rows["label"], rows["embedding"])
                    i, j = np.nonzero((scores >= bar(scores)[:, None]) & (scores > -np.inf))
                    order = np.lexsort((rows["vec_id"][j], -scores[i, j], i))
                    i, j = i[order], j[order]
                    first = np.arange(len(i)) - np.searchsorted(i, i) < best
                    i, j = i[first], j[first]
                    told = part.select(["vec_id", "partner", "high"]).take(pa.array(i))
                    told = told.append_column("found", pa.array(rows["vec_id"][j])).append_column("score", pa.array(scores[i, j]))
                    yield from told.combine_chunks().to_batches()

    asked = kept(map_batches(asked, route, f"{schema}, leaves array<int>"), "searches")
    turns = -(-asked.count() // BLOCK) or 1
    parts = {leaf: -(-rows // BLOCK) for leaf, rows in tree.sizes.items()} or {0: 1}
    blocks = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("leaf"))
    keys = ["leaf", "part", "turn"]
    searches = (
        asked.withColumn("leaf", F.explode("leaves"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("turn", F.pmod(F.xxhash64("vec_id", "partner"), F.lit(turns)).cast("int"))
        .select(*keys, "vec_id", "label", "embedding", "partner", "low", "high", F.lit(True).alias("asks"))
    )
    rows = (
        leaves.withColumn("part", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        .select(*keys, "vec_id", "label", "embedding", F.lit(False).alias("asks"))
    )
    groups = searches.unionByName(rows, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys)
    found = map_batches(groups, compare, "vec_id long, partner long, high double, found long, score double")
    order = Window.partitionBy("vec_id", "partner").orderBy(F.desc("score"), "found")
    return kept(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best), "found")
