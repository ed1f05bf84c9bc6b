"""Language identification and quality scores."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from wattlake.llm import language
from wattlake.llm.language import identify_language, language_samples
from wattlake.llm.quality import learn_quality, score_quality
from wattlake.llm.queries import held_out
from wattlake.llm.words import slices
from wattlake.sources.tables import read_table


def phrase_starts(text, sample):
    """Where the phrases of a plain parse from left to right begin."""
    whole, at, starts = "".join(map(str, sample)), 0, []
    while at < len(text):
        starts.append(at)
        n = 1
        while at + n < len(text) and "".join(map(str, text[at : at + n + 1])) in whole:
            n += 1
        at += n
    return starts


@pytest.mark.parametrize("window", [1, 7, 256])
def test_phrases_are_the_longest_that_the_sample_holds(monkeypatch, window):
    monkeypatch.setattr(language, "WINDOW", window)
    draw = random.Random(window)
    for _ in range(40):
        sample = draw.choices(range(draw.choice([1, 3])), k=30)
        texts = [draw.choices(range(4), [9, 9, 9, 1], k=draw.choice([0, 1, 40, 90])) for _ in range(5)]
        texts += [draw.choices(range(3), k=3) * 40, [0] * 100]
        codes, offsets = np.array(sum(texts, []), np.uint8), np.cumsum([0, *map(len, texts)])
        starts = language.phrase_starts(codes, offsets, language._transitions(sample, 4))
        want = [offsets[i] + at for i, text in enumerate(texts) for at in phrase_starts(text, sample)]
        assert np.flatnonzero(starts).tolist() == want


def test_the_language_with_the_fewest_weighted_phrases_wins():
    draw = random.Random(6)
    samples = tuple((name, "".join(draw.choices(letters, k=300))) for name, letters in (("x", "abcé"), ("y", "bcde")))
    texts = ["".join(draw.choices("abcdeé", k=draw.choice([1, 30, 900]))) for _ in range(60)]
    codes, automata = language._parsers(samples)
    _, data, offsets = next(slices(pa.array(texts)))
    for text, bits in zip(texts, language._bits(data, offsets, codes, automata), strict=True):
        want = []
        for _, sample in samples:
            want.append(len(phrase_starts(text.encode("utf-8").decode("latin-1"), sample.encode("utf-8").decode("latin-1"))))
        for phrases, found, (_, sample) in zip(want, bits, samples, strict=True):
            assert abs(found - phrases * math.log2(len(sample.encode()) + 1)) < 1e-6


def test_whole_texts_are_learned(spark):
    rows = [(i, "en", f"start {i} " + "x" * 1500 + " end") for i in range(50)] + [(99, "fr", "long " * 5000), (98, None, "no")]
    samples = dict(language_samples(spark.createDataFrame(rows, "doc_id long, lang string, text string"), rows=4))
    assert len(samples["en"].split("\n")) == 4 and all(t.endswith(" end") for t in samples["en"].split("\n"))
    assert samples["fr"] == "long " * 5000 and len(samples) == 2


def test_held_out_languages_are_found(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    found = identify_language(docs, language_samples(docs.where(~held_out()))).select(
        "doc_id", "lang", "language.*"
    )
    rows = found.where(held_out()).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(odd_docs, no_docs):
    samples = language_samples(odd_docs)
    assert [lang for lang, _ in samples] == ["en", "fr"]
    found = identify_language(odd_docs, samples).select("doc_id", "kept", "language.*").collect()
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert len(found) == 12 and by_id[9][0] == "fr" and by_id[7][0] == "en"
    assert all(by_id[i] == ("und", 0.0) for i in (1, 2, 3, 8))
    assert language_samples(no_docs) == () and identify_language(no_docs, samples).count() == 0
    assert {r.language.lang_pred for r in identify_language(odd_docs, ()).collect()} == {"und"}


def test_held_out_quality_is_told_apart(spark, sf_dir):
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    weights, bias = learn_quality(docs.where(~held_out()), labels)
    rows = score_quality(docs, weights, bias).select("doc_id", "quality.score").where(held_out())
    rows = rows.join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    right = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert right >= 0.9 * len(good) * len(bad)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    kind = "doc_id long, quality int, text string"
    labels = spark.createDataFrame([(4, 1, "x"), (7, 0, "x"), (5, None, "x"), (None, 1, "x"), (1, 0, "x")], kind)
    weights, bias = learn_quality(odd_docs, labels)
    scores = {r.doc_id: r.quality.score for r in score_quality(odd_docs, weights, bias).collect()}
    assert scores[4] > scores[7] and scores[1] == scores[2] == scores[3]
    weights, bias = learn_quality(no_docs, labels)
    assert not weights.any() and bias == 0 and score_quality(no_docs, weights, bias).count() == 0
