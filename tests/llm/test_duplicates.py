"""Exact and near duplicates against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm import near_duplicates as method
from wattlake.operators.components import connected_components
from wattlake.llm.exact_duplicates import exact_duplicates
from wattlake.llm.near_duplicates import near_duplicates


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_copies_match_brute_force_even_when_digests_collide(spark, digest):
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab \t\n", k=draw.randint(0, 4))) for _ in range(300)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append(i)
    want = {}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i]), i))
        want |= {i: (keep, len(members), i == keep) for i in members}
    found = exact_duplicates(documents(spark, texts), **({"digest": digest} if digest else {})).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want
    assert len(found) == len(texts)


def test_copies_of_odd_rows(odd_docs, no_docs):
    found = [tuple(r)[:4] for r in exact_duplicates(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True),
            (4, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False),
            (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True),
            (9, 9, 2, True), (9, 9, 2, True), (11, 11, 1, True),
        ],
        key=str,
    )
    assert exact_duplicates(no_docs).count() == 0


def components(sets, linked):
    least = dict.fromkeys(sets)
    for i in sets:
        least[i] = i
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if least[j] < least[i] and linked(sets[i], sets[j]):
                    least[i], changed = least[j], True
    return least


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 512), (5, 80, 4), (2, 40, 512)])
def test_near_copies_match_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(method, "BLOCK_ROWS", block)
    monkeypatch.setattr(method, "REPRESENTATIVES", 2)
    draw = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([2, 8, 40, 150]))
        for _ in range(12):
            copy = [draw.choice(vocabulary) if draw.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else "\n".join(copy))

    def shingles(text):
        found = text.lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}

    sets = {i: shingles(t) for i, t in enumerate(texts)}
    want = components(sets, lambda a, b: 100 * len(a & b) >= percent * len(a | b))
    found = near_duplicates(documents(spark, texts), words, percent / 100).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_texts_are_read_twice_however_large_their_groups_are(spark, monkeypatch):
    monkeypatch.setattr(method, "BLOCK_ROWS", 4)
    monkeypatch.setattr(method, "REPRESENTATIVES", 2)
    read = spark.sparkContext.accumulator(0)

    def count(text):
        read.add(1)
        return text

    texts = [" ".join(f"w{i}" if i != changed else "other" for i in range(60)) for changed in range(20)]
    docs = documents(spark, texts).withColumn("text", F.udf(count, "string")("text"))
    assert {r.component_id for r in near_duplicates(docs, 3, 0.85).collect()} == {0}
    assert read.value <= 2 * len(texts)


def test_sketches_estimate_from_the_smallest_values_of_the_union():
    draw = np.random.default_rng(4)
    sets = []
    for _ in range(12):
        base = draw.integers(0, 2**32, 150)
        sets += [np.unique(np.where(draw.random(150) < odds, draw.integers(0, 2**32, 150), base)) for odds in (0, 0.1, 0.25, 0.5)]
    sets += [np.arange(3), np.arange(4), np.zeros(0, int)]
    sketches = [s[: method.SKETCH].astype(np.uint32) for s in sets]
    found = method._similar_sketches(sketches, 0.55)
    for i, a in enumerate(sketches):
        for j, b in enumerate(sketches):
            union = np.union1d(a, b)[: method.SKETCH]
            if i != j and len(union):
                assert found[i, j] == ((np.isin(union, a) & np.isin(union, b)).sum() >= 0.55 * len(union))


def test_more_values_are_indexed_for_lower_thresholds():
    draw = np.random.default_rng(9)
    for similarity in (0.3, 0.5, 0.8):
        common = draw.random((20_000, method.indexed_values(similarity))) < similarity
        assert (~(common[:, 1:] & common[:, :-1]).any(axis=1)).mean() < 10 * method.MISSED


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs, words=3, similarity=0.85).collect()
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert len(found) == 12
    assert by_id[1] == (0, 1, True) and by_id[2] == (0, 2, True) and by_id[3] == (0, 3, True)
    assert by_id[4] == (13, 4, True) and by_id[5] == (13, 4, False) and by_id[6] == (14, 4, False)
    assert by_id[7] == (1, 7, True) and by_id[11] == (1, 11, True)
    assert by_id[None][1:] == (None, True)
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 101
