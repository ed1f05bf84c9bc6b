"""Near-duplicate embeddings by sorted projection passes.

1. A pass hashes every vector with its own random hyperplanes, one bit each, and sorts all
   vectors by the concatenated bits. Similar vectors share most bits, so they often share
   the leading ones and stand side by side. Each is compared with its ``WINDOW`` next
   neighbours by 128 bits. The number of passes follows from the number of vectors, so that
   a pair right at the threshold is missed with the same small odds at every size.
2. What the passes link together is a cluster. Within a cluster the exact cosines decide:
   they give every link, also those between vectors that no window brought together.

A large cluster is mostly copies of one vector. Its members within half the threshold angle
of its centre (the core) are all linked with each other, by the triangle inequality, so they
are only counted. The others are compared with every member, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import kept, map_batches, whole_groups
from wattlake.llm.vectors import connected_rows, matrix, unit_rows, usable_vectors
from wattlake.operators.components import connected_components

WINDOW = 64
#: Odds that the passes miss a pair whose cosine is the threshold.
MISSED = 0.001
#: Members of a cluster that are compared in one piece, on average.
BLOCK = 2048
_BITS = 128


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``similarity``.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable over links, itself included) and ``kept``
    (vec_id = component_id).

    Vectors that are NULL, zero, of another length than most, or hold a NULL or non-finite
    component link with nothing. Rows that repeat a vec_id count as one vector, the least of
    them. Rows with a NULL vec_id take no part: their component is NULL and they are kept.
    An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable, count, size = usable_vectors(rows.where(F.col("vec_id").isNotNull()))
    usable = usable.where(F.exists("embedding", lambda x: x != 0))
    clusters = kept(connected_components(_neighbours(usable, count, size, similarity)), "vector-clusters")
    members = kept(
        clusters.withColumnRenamed("node", "vec_id")
        .join(usable, "vec_id")
        .groupBy("vec_id")
        .agg(F.any_value("component").alias("cluster"), F.min("embedding").alias("embedding")),
        "cluster-members",
    )
    placed = kept(_placed(members, size, similarity), "placed-vectors")
    links = kept(_links(placed, size, similarity), "vector-links")
    components = kept(connected_components(links.select(F.col("node").alias("u"), F.col("other").alias("v"))), "vectors")

    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (
        placed.select("vec_id", "node", "surely_linked")
        .join(counts, "vec_id", "left")
        .join(components, "node", "left")
        .select(
            "vec_id",
            (F.col("surely_linked") + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id")
        .join(found, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def passes_needed(count: int, similarity: float) -> int:
    """Sorted passes after which a pair at the threshold is missed with odds of ``MISSED``.

    Two vectors come within a window once they share enough leading bits to leave half a
    window of vectors between them.
    """
    leading = max(1.0, np.log2(max(count, 1) / (WINDOW / 2)))
    together = (1 - np.arccos(similarity) / np.pi) ** leading
    return int(np.ceil(np.log(MISSED) / np.log(1 - together)))


@lru_cache(maxsize=2)
def _planes(size: int, passes: int) -> np.ndarray:
    return np.random.default_rng(20250310).standard_normal((size, passes * _BITS))


def _neighbours(vectors: DataFrame, count: int, size: int, similarity: float) -> DataFrame:
    """Links (u, v) that hold together what stands side by side and has nearly equal bits."""
    passes = passes_needed(count, similarity)
    differing = np.arccos(similarity) / np.pi
    most = _BITS * differing + 4 * np.sqrt(_BITS * differing * (1 - differing))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                bits = np.packbits(matrix(part.column("embedding"), size) @ _planes(size, passes) > 0, axis=1)
                words = bits.view(">i8").astype(np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({
                    "pass": np.tile(np.arange(passes, dtype=np.int32), part.num_rows),
                    "first": words[:, 0],
                    "second": words[:, 1],
                    "vec_id": np.repeat(part.column("vec_id").to_numpy(), passes),
                })

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("pass", "first", "second", "vec_id")
        tail = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            rows = [np.concatenate([t, batch.column(c).to_numpy()]) for t, c in zip(tail, columns, strict=True)]
            turn, first, second, ids = rows
            i, j = [], []
            for k in range(1, min(WINDOW, len(ids) - 1) + 1):
                apart = np.bitwise_count(first[k:] ^ first[:-k]) + np.bitwise_count(second[k:] ^ second[:-k])
                near = np.flatnonzero((apart <= most) & (turn[k:] == turn[:-k]))
                i.append(near)
                j.append(near + k)
            if i:
                least = connected_rows(len(ids), np.concatenate(i), np.concatenate(j))
                moved = np.flatnonzero(least != np.arange(len(ids)))
                yield pa.RecordBatch.from_pydict({"u": ids[moved], "v": ids[least[moved]]})
            tail = [c[-WINDOW:] for c in rows]

    hashes = map_batches(vectors, hashed, "pass int, first long, second long, vec_id long")
    # The id comes last, so that equal vectors are spread over tasks as well.
    order = ["pass", "first", "second", "vec_id"]
    return map_batches(hashes.repartitionByRange(*order).sortWithinPartitions(*order), linked, "u long, v long")


def _placed(members: DataFrame, size: int, similarity: float) -> DataFrame:
    """Members with their cluster's blocks, and what the core of a large cluster settles.

    ``node`` stands for the vector in the search for components (all of a core are one
    node), and ``surely_linked`` counts the others of its core.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK)
    large = kept(sizes.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")).drop("members"), "large-clusters")
    block = F.pmod(F.xxhash64("vec_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = members.join(large, "cluster", "left").withColumn("block", block)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster"]):
            clusters, first = np.unique(table.column("cluster").to_numpy(), return_index=True)
            sums = np.add.reduceat(unit_rows(matrix(table.column("embedding"), size)), first)
            yield pa.RecordBatch.from_pydict({"cluster": clusters, "centre": list(sums)})

    # Any centre gives right results; the mean of one block, a random part, is a good one.
    some = dealt.where("blocks > 1 AND block = 0").select("cluster", "embedding")
    centres = kept(
        map_batches(some.repartition("cluster").sortWithinPartitions("cluster"), centre, "cluster long, centre array<double>"),
        "centres",
    )
    half = np.cos(np.arccos(similarity) / 2 - 1e-7)

    def near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centres = matrix(batch.column("centre"), size)
                length = np.sqrt((centres**2).sum(axis=1))
                dots = (unit_rows(matrix(batch.column("embedding"), size)) * centres).sum(axis=1)
                yield batch.drop_columns(["centre"]).append_column("core", pa.array(dots >= half * length))

    columns = ["cluster", "vec_id", "embedding", "blocks", "block"]
    kind = dict(members.dtypes)["embedding"]
    schema = f"cluster long, vec_id long, embedding {kind}, blocks int, block int, core boolean"
    judged = kept(
        map_batches(dealt.join(centres, "cluster").select(*columns, "centre"), near_centre, schema), "judged-vectors"
    )
    cores = kept(
        judged.groupBy("cluster").agg(
            F.min(F.when(F.col("core"), F.col("vec_id"))).alias("least"),
            F.count_if("core").alias("inside"),
            F.ceil(F.count_if(~F.col("core")) / BLOCK).cast("int").alias("outer_blocks"),
        ),
        "cores",
    )
    core = F.col("core")
    in_large = judged.join(cores, "cluster").select(
        *columns,
        "core",
        "outer_blocks",
        F.when(core, F.col("least")).otherwise(F.col("vec_id")).alias("node"),
        F.when(core, F.col("inside") - 1).otherwise(0).alias("surely_linked"),
    )
    in_small = dealt.where("blocks IS NULL").select(
        "cluster", "vec_id", "embedding", F.lit(1).alias("blocks"), "block", F.lit(False).alias("core"),
        F.lit(0).alias("outer_blocks"), F.col("vec_id").alias("node"), F.lit(0).cast("long").alias("surely_linked"),
    )
    return in_small.unionByName(in_large)


def _links(placed: DataFrame, size: int, similarity: float) -> DataFrame:
    """Rows (vec_id, links, node, other) that add up to the links outside of cores.

    ``other`` is a node that ``node`` hangs together with.
    """
    columns = ["cluster", "vec_id", "node", "core", "embedding"]
    small = placed.where("outer_blocks = 0 AND blocks = 1").select(
        *columns, F.lit(0).alias("p"), F.lit(0).alias("q"), F.lit(True).alias("asks"), F.lit(True).alias("answers")
    )
    large = placed.where("outer_blocks > 0")
    outer = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("outer_blocks")).cast("int")
    asking = large.where("NOT core").select(
        *columns, outer.alias("p"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("q"),
        F.lit(True).alias("asks"), F.lit(False).alias("answers"),
    )
    answering = large.select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("p"), F.col("block").alias("q"),
        F.lit(False).alias("asks"), F.lit(True).alias("answers"),
    )
    keys = ["cluster", "p", "q"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            marks = np.stack([table.column(k).to_numpy() for k in keys])
            edges = np.flatnonzero(np.any(marks[:, 1:] != marks[:, :-1], axis=0)) + 1
            units = unit_rows(matrix(table.column("embedding"), size))
            ids, nodes, core, asks, answers = (
                table.column(c).to_numpy() for c in ("vec_id", "node", "core", "asks", "answers")
            )
            found = []
            for a, b in zip([0, *edges], [*edges, len(ids)], strict=True):
                one, two = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(answers[a:b])
                i, j = np.nonzero(units[one] @ units[two].T >= similarity)
                i, j = one[i], two[j]
                other = ids[i] != ids[j]
                i, j = i[other], j[other]
                # Two vectors outside the core meet twice, each asking once.
                links = np.bincount(i - a, minlength=b - a) + np.bincount(j[core[j]] - a, minlength=b - a)
                least = a + connected_rows(b - a, i - a, j - a)
                told = np.flatnonzero((links > 0) | (least != np.arange(a, b)))
                found.append((ids[a + told], links[told], nodes[a + told], nodes[least[told]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)],
                names=["vec_id", "links", "node", "other"],
            )

    groups = small.unionByName(asking).unionByName(answering).repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(groups, link, "vec_id long, links long, node long, other long")
