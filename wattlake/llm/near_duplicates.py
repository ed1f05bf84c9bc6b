"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders the shingles of all documents. A document's sketch is its
``SKETCH`` smallest shingle hashes.

1. Documents with the same shingle set form a class; one document stands for it.
2. Inverted lists: every run of two neighbouring values among the smallest of a sketch is a
   list key, together with the document's size class. Sets as similar as asked share such a
   run unless the hash order puts a difference next to every shared value; as many values
   are used as make the odds of that less than ``MISSED``.
3. Within a list, the smallest values of the union of two sketches estimate their
   similarity; pairs clearly below the threshold (five standard errors) fall away. What
   hangs together by the others is a cluster.
4. Within a cluster, exact Jaccard similarities of the full sets decide the links.

A long list or large cluster is cut into blocks. Each block is compared with itself and with a
few members that stand for the whole group, which unites most of it. Only members that are
still apart from the largest part are then compared with all others. So no task holds a large
group, its texts are sent a bounded number of times, and no link that matters is missed.
Tasks return a spanning star per connected part, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import kept, map_batches, mapped, whole_groups
from wattlake.llm.words import mix, shingle_hashes, shingle_sets
from wattlake.operators.components import connected_components

SKETCH = 64
#: Odds that two sets right at the threshold share no list.
MISSED = 0.0001
#: Members of a list or cluster that one block holds at most, on average.
BLOCK_ROWS = 512
#: Shingles of a cluster that one block holds at most, on average.
BLOCK_SHINGLES = 1_000_000
#: Members of a large group that every block is compared with, on average.
REPRESENTATIVES = 16


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Components of documents linked by near-equal shingle sets.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set of
    distinct ``words``-word shingles), ``component_id`` (smallest doc_id reachable
    over links, itself included) and ``kept`` (doc_id = component_id). Two documents
    are linked when intersection / union >= ``similarity``.

    NULL and blank texts have an empty set and are linked with nothing; a text with
    fewer words has its whole word sequence as the only shingle. Rows with a NULL
    doc_id take no part: their component is NULL and they are kept. Rows that repeat
    a doc_id each get a row. An empty table gives an empty result.
    """
    sketches = kept(_sketches(docs, words, similarity), "sketches")
    shingled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = kept(
        shingled.groupBy("n_shingles", "set_a", "set_b").agg(
            F.min("doc_id").alias("node"),
            F.any_value("sketch").alias("sketch"),
            F.any_value("keys").alias("keys"),
        ),
        "shingle-classes",
    )
    clusters = kept(connected_components(_sketch_links(classes, similarity)), "clusters")
    links = _exact_links(clusters, classes, docs, words, similarity)
    components = connected_components(links)

    named = classes.select("n_shingles", "set_a", "set_b", "node").join(components, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["n_shingles", "set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )


def _sketches(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    band, values = -np.log(similarity), max(20, indexed_values(similarity))

    def sketch(batch: pa.RecordBatch) -> dict:
        sizes, a, b, sketches, keys = [], [], [], [], []
        with np.errstate(over="ignore"):
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                a.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                b.append(int(np.bitwise_xor.reduce(mix(s + np.uint64(1)), initial=0).view(np.int64)))
                sketches.append((s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
                keys.append(_list_keys(s, band, values))
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_a": pa.array(a, pa.int64()),
            "set_b": pa.array(b, pa.int64()),
            "sketch": pa.array(sketches, pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        }

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, keys array<long>"
    return mapped(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), sketch, schema)


def indexed_values(similarity: float) -> int:
    """How many of its smallest values a set needs in the lists.

    In hash order, each value of two sets' union is in both with odds of ``similarity``, and
    two such values in a row are a common key. ``none`` and ``one`` are the odds that no key
    has come up yet after a value of one set, and after one of both.
    """
    none, one, values = 1.0, 0.0, 0
    while none + one > MISSED:
        none, one, values = (none + one) * (1 - similarity), none * similarity, values + 1
    return values


def _list_keys(shingles: np.ndarray, band: float, values: int) -> np.ndarray:
    """Hashes of neighbouring retained values, once for the set's own size class and
    once for the next: sets of sizes within the similarity then share a class."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    runs = shingle_hashes(shingles[:values], 2) if len(shingles) > 1 else shingles
    size = int(np.log(len(shingles)) / band)
    return np.unique(np.concatenate([mix(runs + np.uint64(size + k)) for k in (0, 1)])).view(np.int64)


def _sketch_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links that hold together what the sketches can't tell apart."""
    entries = classes.select("node", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    lists = kept(shared.select("key", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("blocks")), "lists")
    rows = kept(entries.join(lists, "key"), "list-members")
    least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / SKETCH)

    def similar(group: dict) -> np.ndarray:
        return _similar_sketches([np.frombuffer(s, np.uint32) for s in group["sketch"]], least)

    return _group_links(rows, classes.select("node", "sketch"), similar)


def _similar_sketches(sketches: list[np.ndarray], least: float) -> np.ndarray:
    """Pairs whose estimated similarity is at least ``least``.

    The estimate is the share of common values among the ``SKETCH`` smallest of the union.
    """
    both = _overlaps(sketches)
    size = np.array([len(s) for s in sketches])
    union = np.add.outer(size, size) - both
    smallest = np.minimum(union, SKETCH)
    # The values that fall away may all be common ones, or none of them.
    similar = both - (union - smallest) >= least * smallest
    i, j = np.nonzero(np.triu(~similar & (both >= least * smallest), 1))
    padded = np.full((len(sketches), SKETCH), 2**32, np.int64)
    for row, sketch in zip(padded, sketches, strict=True):
        row[: len(sketch)] = sketch
    for at in range(0, len(i), 10_000):
        a, b = i[at : at + 10_000], j[at : at + 10_000]
        merged = np.sort(np.concatenate([padded[a], padded[b]], axis=1), axis=1)
        twice = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] < 2**32)
        place = np.arange(1, merged.shape[1]) - np.cumsum(twice, axis=1)
        common = (twice & (place < smallest[a, b][:, None])).sum(axis=1)
        similar[a, b] = similar[b, a] = common >= least * smallest[a, b]
    return similar


def _exact_links(
    clusters: DataFrame, classes: DataFrame, docs: DataFrame, words: int, similarity: float
) -> DataFrame:
    """Links between documents of a cluster whose full sets are similar enough."""
    members = clusters.select("node", F.col("component").alias("key")).join(classes.select("node", "n_shingles"), "node")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = kept(members.groupBy("key").agg(blocks.alias("blocks")), "cluster-sizes")
    rows = kept(members.select("key", "node").join(sizes, "key"), "cluster-members")
    # Most texts are in no cluster. All are sent once to find those that are, and never again.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    texts = kept(texts.join(clusters.select("node"), "node", "left_semi"), "cluster-texts")
    percent = round(similarity * 100)

    def similar(group: dict) -> np.ndarray:
        sets = list(shingle_sets(pa.array(group["text"], pa.large_string()), words))
        both = _overlaps(sets)
        size = np.array([len(s) for s in sets])
        return 100 * both >= percent * (np.add.outer(size, size) - both)

    return _group_links(rows, texts, similar)


def _group_links(rows: DataFrame, contents: DataFrame, similar: Callable[[dict], np.ndarray]) -> DataFrame:
    """Links (u, v) that hold together what is similar within each group.

    ``rows`` has each group's ``key``, its number of ``blocks`` and a member ``node``;
    ``contents`` has what is compared of each node. ``similar`` gets the content of some nodes
    and returns the matrix of similar pairs.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    own = rows.withColumn("p", F.lit(0)).withColumn("q", block)
    stands_for_all = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * F.lit(BLOCK_ROWS // REPRESENTATIVES or 1)) == 0
    sent = (
        rows.where((F.col("blocks") > 1) & stands_for_all)
        .withColumn("p", F.lit(0))
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where(F.col("q") != block)
    )
    links = kept(_compared(own.unionByName(sent), contents, similar), "first-links")
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links

    parts = connected_components(links)
    part = F.coalesce("component", "node").alias("part")
    parts = contents.select("node").distinct().join(parts, "node", "left").select("node", part)
    members = kept(large.join(parts, "node"), "members-in-parts")
    sizes = members.groupBy("key", "part").agg(F.count("*").alias("members")).groupBy("key")
    apart = F.sum("members") - F.max("members")
    main = sizes.agg(F.max_by("part", "members").alias("main"), F.ceil(apart / BLOCK_ROWS).cast("int").alias("turns"))
    members = members.join(kept(main.where("turns > 0"), "groups-in-parts"), "key")
    outside = (
        members.where("part <> main")
        .withColumn("p", F.pmod(F.xxhash64("node", F.lit(2)), F.col("turns")).cast("int"))
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    everyone = members.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).withColumn("q", block)
    return links.unionByName(_compared(outside.unionByName(everyone), contents, similar))


def _compared(rows: DataFrame, contents: DataFrame, similar: Callable[[dict], np.ndarray]) -> DataFrame:
    """A spanning star of links for each connected part of the rows with equal key, p and q."""
    keys = ["key", "p", "q"]
    columns = [c for c in contents.columns if c != "node"]
    rows = rows.select(*keys, "node").join(contents, "node").select(*keys, "node", *columns)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            nodes = table.column("node").to_numpy()
            marks = np.stack([table.column(k).to_numpy() for k in keys])
            edges = np.flatnonzero(np.any(marks[:, 1:] != marks[:, :-1], axis=0)) + 1
            u, v = [], []
            for a, b in zip([0, *edges], [*edges, len(nodes)], strict=True):
                if b - a > 1:
                    part = table.slice(a, b - a)
                    least = _least_linked(similar({c: part.column(c).to_pylist() for c in columns}), nodes[a:b])
                    moved = least != nodes[a:b]
                    u.append(nodes[a:b][moved])
                    v.append(least[moved])
            if u:
                yield pa.RecordBatch.from_pydict({"u": np.concatenate(u), "v": np.concatenate(v)})

    return map_batches(rows.repartition(*keys).sortWithinPartitions(*keys), link, "u long, v long")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, in one matrix.

    Values that only one set holds are left out first; the others are multiplied in
    slices of columns, so memory stays bounded.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    out = np.diag(sizes.astype(np.int64))
    if n == 2:
        out[0, 1] = out[1, 0] = len(np.intersect1d(sets[0], sets[1]))
        return out
    owner = np.repeat(np.arange(n), sizes)
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[value] > 1
    column = (np.cumsum(counts > 1) - 1)[value[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((n, n), np.float32)
    width = max(64, 4_000_000 // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    np.fill_diagonal(total, 0)
    return out + total.astype(np.int64)


def _least_linked(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For every node the smallest node that it hangs together with."""
    least = nodes.copy()
    most = np.iinfo(np.int64).max
    while True:
        near = np.minimum(np.where(linked, least[None, :], most).min(axis=1), least)
        if (near == least).all():
            return least
        least = near
