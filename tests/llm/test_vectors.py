"""Near-duplicate embeddings and hard negatives against brute force."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from wattlake.llm import hard_negatives as tree_search
from wattlake.llm import near_vectors
from wattlake.llm.hard_negatives import hard_negatives
from wattlake.llm.near_vectors import near_duplicate_vectors


def copies(seed, sizes, noise, size=16):
    """Made-up unit vectors: for each of ``sizes`` that many noisy copies of one vector."""
    draw = np.random.default_rng(seed)
    rows = []
    for n in sizes:
        base = draw.standard_normal(size)
        for _ in range(n):
            rows.append(base / np.linalg.norm(base) + draw.standard_normal(size) * draw.choice(noise) / np.sqrt(size))
    draw.shuffle(rows)
    return np.array(rows, np.float32)


def linked_by_brute_force(vectors, similarity):
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= similarity
    np.fill_diagonal(near, False)
    least = np.arange(len(units))
    while True:
        new = np.minimum(least, np.where(near, least[None, :], len(units)).min(axis=1))
        if (new == least).all():
            return near.sum(axis=1), least
        least = new


@pytest.mark.parametrize("block", [2048, 40])
def test_links_and_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    vectors = copies(1, [1] * 300 + [2] * 40 + [7] * 10 + [400, 150], [0.05, 0.2, 0.35])
    links, least = linked_by_brute_force(vectors, 0.95)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], least[i]) for i in range(len(rows))}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_vectors(spark):
    x, y = [1.0, 0.0, 0.0], [0.0, 2.0, 0.0]
    rows = [(9, x), (4, [3.0, 0.1, 0.0]), (5, y), (5, y), (6, None), (7, [0.0] * 3), (8, [1.0, None, 0.0]), (10, [1.0]), (None, x)]
    rows += [(11, [1.0, float("nan"), 0.0]), (12, [float("inf"), 0.0, 0.0]), (13, y)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<double>, component_id string")
    found = near_duplicate_vectors(docs).collect()
    want = {9: (1, 4), 4: (1, 4), 5: (1, 5), 13: (1, 5), None: (0, None)}
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (0, i) for i, _ in rows} | want
    assert near_duplicate_vectors(docs.limit(0)).count() == 0


def negatives_by_brute_force(rows):
    rows = {i: (label, np.floor(256 * np.array(v, np.float64))) for i, label, v in rows}
    found = set()
    for a, (label, v) in rows.items():
        if a % 10:
            continue
        scores = {i: int(v @ w) for i, (_, w) in rows.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:5]:
            fit = [i for i in ranked if rows[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(fit[:5])}
    return found


@pytest.mark.parametrize("leaf_rows", [4096, 30])
def test_negatives_match_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(tree_search, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(tree_search, "BLOCK", 40 if leaf_rows == 30 else 16384)
    vectors = copies(3, [1] * 200 + [60] * 4 + [9] * 20, [0.3, 0.6], size=6)
    vectors[5:25] = vectors[4]  # ties
    rows = [(i, i * 7 % 4, v.tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == negatives_by_brute_force(rows)


def test_the_tree_leaves_out_distant_leaves():
    draw = np.random.default_rng(8)
    rows = np.repeat(draw.standard_normal((12, 5)), 50, axis=0) + 0.01 * draw.standard_normal((600, 5))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tree = tree_search.HyperplaneTree(np.arange(600), np.zeros(600), rows, 1.0, 12)
    for node, _, distances, owner in tree.walk(rows):
        for k in np.unique(owner):
            part = distances[owner == k]
            tree.ranges |= {(node, p, int(k)): (d.min(), d.max()) for p, d in enumerate(part.T)}
    reached = tree.reached(rows, np.full(600, 0.99), np.full(600, 1.0))
    assert tree.leaves > 8 and np.mean([len(r) for r in reached]) < 2


def test_negatives_of_odd_rows(spark):
    x, y = [1.0, 0.0], [0.9, 0.1]
    rows = [(0, "a", x), (1, "a", x), (1, "a", x), (2, "b", y), (3, None, x), (4, "b", None), (5, "b", [1.0, float("nan")])]
    rows += [(None, "b", x), (6, "b", [1.0]), (7, "b", [0.5, 0.5])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label string, embedding array<double>, rank int")
    found = hard_negatives(docs, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(docs.limit(0), F.lit(True)).count() == 0
