"""Periodic runs of words against a scan of every lag."""

import hashlib
import random
import re

from wattlake.llm.queries import repetition_digests
from wattlake.llm.repetition import without_repetition


def runs_by_brute_force(words):
    """Every lag at every place; the smallest period of a stretch comes first."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            n = 0
            while i + n + q < len(words) and words[i + n] == words[i + n + q]:
                n += 1
            if n and n + q >= max(24, 3 * q):
                found.setdefault((i, n + q), q)
            i += n + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looping_texts(seed, count):
    """Made-up texts: few different words, loops of all periods, loops inside loops."""
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(draw.randint(0, 5)):
            part = draw.choices(["a", "b", "A", "été", "cd", "e,"], k=draw.choice([1, 2, 3, 7, 8, 9, 30]))
            if draw.random() < 0.3:
                part = part * draw.randint(2, 9) + draw.choices("xyz", k=3)
            n = draw.choice([0, 1, 3, 5, 24])
            words += (part * (n + 1))[: len(part) * n + draw.randrange(len(part) + 1)]
        texts.append("".join(w + draw.choice([" ", "\n", " \t "]) for w in words) + draw.choice(["", "end"]))
    return texts


def test_runs_and_texts_match_brute_force(spark):
    texts = looping_texts(5, 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = 0
    for row in without_repetition(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        want = runs_by_brute_force(words)
        assert [tuple(r) for r in row.repetition.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.repetition.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        total += len(want)
    assert total > 400


def test_odd_rows(odd_docs, no_docs):
    found = without_repetition(odd_docs).collect()
    assert len(found) == 12 and set(found[0].asDict()) == {*odd_docs.columns, "repetition"}
    by_id = {r.doc_id: r.repetition for r in found}
    assert [tuple(r) for r in by_id[7].runs] == [(0, 30_000, 1)] and by_id[7].text == "word"
    assert all(by_id[i].runs == [] and by_id[i].text == "" for i in (1, 2, 3))
    assert by_id[5].text == by_id[4].text
    assert without_repetition(no_docs).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    text = "start " + "a b c " * 8 + "then " + "d " * 24 + "e " * 24
    rows = {r.doc_id: r for r in repetition_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[:6] == (1, 3, 26, 24, 1, 24_000)
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None)
    assert rows[1].runs_sha256 == hashlib.sha256(b"1,24,3\n26,24,1\n50,24,1\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"start a b c then d e").hexdigest()
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
