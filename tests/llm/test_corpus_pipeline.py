"""Which rows the stages of the corpus pipeline let through."""

import pytest

import corpus_pipeline as stages

WORDS = [f"w{i}" for i in range(40)]
TEXT = " ".join(WORDS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("a", TEXT)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left(spark, stage, rows, tables=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, stage(spark, docs, tables).collect()), key=str)


def test_one_row_of_each_copy_stays_whatever_its_id(spark):
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no  id"), (5, "shared"), (3, "shared"), (5, "other")]
    rows += [(None, "known"), (8, "known"), (7, "known")]
    want = [(1, "twice"), (3, "shared"), (5, "other"), (7, "known"), (None, "no  id")]
    assert left(spark, stages.one_of_each_copy, rows) == want


def test_one_row_of_near_copies_stays_whatever_its_id(spark):
    near, other = f"{TEXT} end", " ".join(reversed(WORDS))
    rows = [(None, TEXT), (9, near), (9, other), (4, TEXT), (4, TEXT), (None, "alone"), (None, "apart")]
    want = [(4, TEXT), (9, other), (None, "alone"), (None, "apart")]
    assert left(spark, stages.one_of_near_copies, rows) == want


def test_only_rows_with_benchmark_items_go(spark, tables):
    rows = [(1, TEXT), (1, "clean"), (None, TEXT), (None, "clean too")]
    assert left(spark, stages.without_benchmark_items, rows, tables) == [(1, "clean"), (None, "clean too")]


def test_words_that_fit_several_languages_stay(spark):
    rows = [(0, "the a", "en"), (1, "der a", "de"), (2, "les a", "fr"), (3, "A.", None), (4, "12 !", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in stages.in_known_language(spark, docs, "").collect()) == [0, 1, 2, 3]


def test_all_stages_with_clashing_columns_long_and_missing_texts(spark, tables):
    long = " ".join(f"mot{i * 7919 % 5003}" for i in range(20_000))
    rows = [(1, TEXT + " and more of it", "en"), (2, "some words here", "en"), (2, "some  words here", "en"), (3, long, "fr"), (4, None, None), (None, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clashing = docs.selectExpr("*", "1 AS _row", "2 AS docs", "'x' AS sequence_id", "true AS kept", "'y' AS row", "0 AS language")
    for table in (clashing, clashing.limit(0)):
        kept = table
        for name, stage in stages.STAGES[:-1]:
            kept = stage(spark, kept, tables)
            path = f"{tables}/{name}-{table.isEmpty()}"
            kept.write.parquet(path)
            kept = spark.read.parquet(path)
            assert kept.columns[: len(clashing.columns)] == clashing.columns
        packed = stages.STAGES[-1][1](spark, kept, tables).collect()
        assert {r.doc_id for r in packed} == (set() if table.isEmpty() else {2, 3})
        assert sum(r.doc_id == 2 for r in packed) == (not table.isEmpty())


def test_run_writes_every_stage(spark, tables):
    spark.createDataFrame([(1, "a b", "en"), (2, "a b", "en")], "doc_id long, text string, lang string").write.parquet(f"{tables}/documents.parquet")
    assert [r.doc_id for r in stages.run(spark, tables).collect()] == [1]
