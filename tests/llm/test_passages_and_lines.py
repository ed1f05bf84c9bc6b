"""Benchmark passages, boilerplate lines and fixity audits."""

import random
import time
import tracemalloc
from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from wattlake.llm import decontamination
from wattlake.llm.boilerplate_lines import without_boilerplate
from wattlake.llm.decontamination import benchmark_passages, tiled_words
from wattlake.llm.fixity import archive_records, damaged_records, record_digests


def greedy_tiling(text, item, match):
    """Words of ``item`` marked by looking at all pairs of places again for every match."""
    in_text, in_item = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (
                    i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                    and i + n not in in_text and j + n not in in_item
                ):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < match:
            return len(in_item)
        in_text.update(range(i, i + n))
        in_item.update(range(j, j + n))


def hashed(words):
    return np.array(words, np.uint64)


def test_tiling_marks_what_brute_force_marks(monkeypatch):
    monkeypatch.setattr(decontamination, "_mark_beside", lambda *args: None)
    draw = random.Random(2)
    for k in range(120):
        item = draw.sample(range(60), k=30) if k % 2 else draw.choices(range(4), k=30)
        parts = [item[i : i + 10] for i in (0, 10, 20)]
        draw.shuffle(parts)
        text = [w if draw.random() < 0.9 else 99 for p in parts for w in p]
        assert tiled_words(hashed(text), hashed(item), 3) == greedy_tiling(text, item, 3)


def test_repeated_words_take_little_time_and_memory():
    item, text = hashed([7] * 1000), hashed([7] * 100_000)
    tracemalloc.start()
    began = time.monotonic()
    assert tiled_words(text, item) == 1000
    assert tiled_words(text, hashed([7] * 500 + [8] + [7] * 499)) == 999
    assert tiled_words(hashed([7, 8] * 50_000), hashed([8, 7] * 500)) == 1000
    assert time.monotonic() - began < 10 and tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()


def test_a_benchmark_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    items = [(date(2025, 1, 1 + i), " ".join(f"w{i}x{k}" for k in range(8))) for i in range(20)]
    docs = spark.createDataFrame([(i, f"so {text} then") for i, (_, text) in enumerate(items)], "doc_id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame(items, "item_id date, text string")).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found} == {(i, day, 8) for i, (day, _) in enumerate(items)}


def test_reordered_passages_are_found_and_clean_documents_left(spark, odd_docs, no_docs):
    words = [f"w{i}" for i in range(40)]
    passage, mixed = " ".join(words), " ".join(words[20:] + ["and"] + words[:20])
    docs = spark.createDataFrame(
        [(1, f"before {passage.upper()} after"), (2, mixed), (3, " ".join(words[:25])), (4, None), (5, "clean text")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame(
        [("a", passage), ("b", None), ("c", "clean text"), (None, passage)], "item_id string, text string"
    )
    found = benchmark_passages(docs, items).collect()
    want = [(i, a, 1.0) for i in (1, 2) for a in ("", "a")] + [(5, "c", 1.0)]
    assert sorted((r.doc_id, r.item_id or "", r.coverage) for r in found) == want
    assert benchmark_passages(odd_docs, items).count() == 0
    assert benchmark_passages(no_docs, items).count() == 0
    assert benchmark_passages(docs, items.limit(0)).count() == 0


def test_one_edited_word_never_hides_an_item(spark):
    item = [f"w{i}" for i in range(12)]
    texts = []
    for i in range(12):
        texts += [item[:i] + new + item[i + k :] for new, k in ((["x"], 1), ([], 1), (["x"], 0))]
    rows = [(i, " ".join(["before", *text, "after"])) for i, text in enumerate(texts)]
    rows += [(100, " ".join(item[:9])), (101, "only w3 w4 here"), (102, "w4 w3"), (103, "W3"), (104, "w3\nw4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("long", " ".join(item)), ("short", "w3 w4"), ("blank", " ")], "item_id string, text string")
    found = benchmark_passages(docs, items).collect()
    words = {r.doc_id: r.matched_words for r in found if r.item_id == "long"}
    assert words == {i: 12 if i % 3 == 2 else 11 for i in range(36)}
    short = {i for i, text in rows if " w3 w4 " in f" {' '.join(text.split())} "}
    assert {r.doc_id for r in found if r.item_id == "short"} == short and {101, 104} <= short
    assert {r.item_id for r in found} == {"long", "short"}


def test_lines_on_many_sites_go(spark, odd_docs, no_docs):
    draw = random.Random(4)
    rows = [
        (i, "\n".join([f"own {i}", "", *(f" line {k}" for k in range(14) if draw.random() < k / 14)]), f"s{i % 16}")
        for i in range(60)
    ]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites[line].add(site)
    common = {line for line, found in sites.items() if line and len(found) >= 5}
    want = {i: "\n".join(x for x in text.split("\n") if x not in common) for i, text, _ in rows}
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), 5).collect()
    assert {r.doc_id: r.text for r in found} == want
    assert all(r.lines - r.removed_lines == len(r.text.split("\n")) for r in found)

    odd = without_boilerplate(odd_docs, 3).collect()
    texts = {r.doc_id: (r.text, r.removed_lines) for r in odd}
    assert len(odd) == 12 and texts[1] == (None, 0) and texts[2] == ("", 0) and texts[3] == (" \t\n", 0)
    assert without_boilerplate(no_docs).count() == 0


def test_audit_names_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame(
        [(i, f"http://example.com/{i}" if i % 7 else None, "é" * (i * 37 % 900) if i % 5 else None) for i in range(400)]
        + [(None, None, None), (3, "http://example.com/3", "again")],
        "page_id long, url string, html string",
    )
    records = archive_records(pages, file_records=100)
    digests = record_digests(records)
    total = digests.groupBy("file").agg(F.max(F.col("offset") + F.col("length")) - F.sum("length")).collect()
    assert all(r[1] == 0 for r in total)
    assert damaged_records(digests, digests).count() == 0
    flipped = digests.withColumn("digest", F.when(F.col("page_id") == 17, "0").otherwise(F.col("digest")))
    found = damaged_records(digests.where("page_id <> 44"), flipped.where("page_id <> 91")).collect()
    places = {(r.file, r.offset): r.page_id for r in digests.collect()}
    assert {places[r.file, r.offset]: r.damage for r in found} == {17: "changed", 44: "added", 91: "missing"}
    assert damaged_records(digests.limit(0), digests.limit(0)).count() == 0


def test_a_lost_record_does_not_spoil_the_rest_of_its_file(spark):
    rows = [(k % 2, k, f"record {k} ".encode() * (1 + k * 7919 % 9000)) for k in range(120)]
    records = spark.createDataFrame(rows, "file long, page_id long, record binary")
    broken = F.when(F.col("page_id") == 41, F.lit(b"?")).otherwise(F.col("record"))
    replica = records.where("page_id NOT IN (7, 40, 119)").withColumn("record", broken)
    ours, theirs = record_digests(records), record_digests(replica)
    places = {(r.file, r.offset): r.page_id for r in ours.collect()}
    found = damaged_records(ours, theirs).collect()
    assert {places[r.file, r.offset]: r.damage for r in found} == {7: "missing", 40: "missing", 119: "missing", 41: "changed"}
    assert {r.damage for r in damaged_records(theirs, ours).collect()} == {"added", "changed"}
    swapped = ours.withColumn("offset", F.when(F.col("page_id") < 4, -F.col("offset") - 1).otherwise(F.col("offset")))
    assert {r.damage for r in damaged_records(ours, swapped.withColumn("offset", F.abs("offset"))).collect()} <= {"moved"}
