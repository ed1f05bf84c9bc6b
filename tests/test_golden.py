"""Golden cases on small hand-built rows, including the odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from wattlake.functions.rounding import round_half_even
from wattlake.operators import kpi as K
from wattlake.operators import quality as Q
from wattlake.sources.lake import current_snapshot

COLS = (
    "annee_consommation bigint, meta_categorie_activite string, categorie_activite string, "
    "sous_categorie_activite string, nombre_declaration bigint, surface_declaree double, consommation_declaree double"
)
# Made-up declarations: ordinary rows, a zero consumption, a NULL category, a NULL
# count, a zero surface, a negative consumption, a NULL surface and a duplicate pair.
ROWS = [
    (2020, "Tertiaire", "Bureaux", "Open space", 2, 100.0, 20000.0),
    (2021, "Tertiaire", "Bureaux", "Open space", 3, 300.0, 30000.0),
    (2020, "Tertiaire", "Commerce", "Alimentaire", 1, 50.0, 15000.0),
    (2021, "Tertiaire", "Commerce", "Alimentaire", 4, 150.0, 0.0),
    (2021, "Public", "Santé", "Hôpital", 5, 400.0, 50000.0),
    (2021, "Public", None, "Autre", 7, 10.0, 1000.0),
    (2021, "Public", "Sport", "Piscine", None, 3.0, 100.0),
    (2021, "Tertiaire", "Commerce", "Textile", 1, 0.0, 500.0),
    (2021, "Tertiaire", "Commerce", "Bricolage", 1, 20.0, -5.0),
    (2021, "Public", "Santé", "Clinique", 1, None, 700.0),
    (2022, "Public", "École", "Primaire", 1, 200.0, 8000.0),
    (2022, "Public", "École", "Primaire", 1, 200.0, 8000.0),
    (2022, "Tertiaire", "Logistique", "Entrepôt", 2, 1000.0, 10000.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(ROWS, COLS)
    return df.withColumn("date_execution", F.lit("2025-01-02").cast("date"))


def test_quality_counts(golden):
    flagged = Q.with_rule_flags(golden).collect()
    assert sum(not r["not_null_ok"] for r in flagged) == 3
    assert sum(not r["non_negative_ok"] for r in flagged) == 3
    assert sum(not r["unique_ok"] for r in flagged) == 2
    assert sum(r["is_valid"] for r in flagged) == 7
    ratio = Q.valid_counts(golden).first()
    assert (ratio["valid_rows"], ratio["total_rows"]) == (7, 13)
    assert ratio["valid_ratio"] < 0.95


def test_category_kpis_and_ranking(golden):
    rows = {r["categorie_activite"]: r for r in K.category_kpis(golden).collect()}
    assert set(rows) == {"Bureaux", "Santé", "Commerce", "École", "Sport", "Logistique"}
    assert (rows["Bureaux"]["nb_declarations"], rows["Bureaux"]["avg_consumption"]) == (5, 25000.0)
    assert rows["Sport"]["nb_declarations"] == 0
    assert rows["Sport"]["avg_consumption_m2"] == 33.33
    assert rows["Commerce"]["total_consumption"] == 15000.0
    top5 = [r["categorie_activite"] for r in K.top_n_categories(K.category_kpis(golden), 5).orderBy("rank").collect()]
    assert top5 == ["Bureaux", "Santé", "Commerce", "École", "Sport"]


def test_summary_mixes_two_populations(golden):
    s = K.daily_summary(golden).first()
    assert s["total_declarations"] == 19
    assert s["total_consumption_kwh"] == 141100.0
    assert s["avg_consumption_kwh"] == 14210.0
    assert s["top_energy_category"] == "Bureaux"
    assert (s["nb_categories"], s["rows_processed"]) == (6, 10)


def test_nan_is_missing(spark):
    df = spark.createDataFrame(
        [(2020, "m", "c", "s", 1, float("nan"), 10.0)], COLS
    ).withColumn("date_execution", F.lit("2025-01-01").cast("date"))
    r = Q.with_rule_flags(df).first()
    assert not r["not_null_ok"] and not r["non_negative_ok"]
    assert K.usable_rows(df).count() == 0


def test_rounding_is_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.55, 1.01]
    four, two = K.round_intensity(F.lit(0.13496), F.lit(1.0))
    three = spark.range(1).select(two, K.round_intensity(F.lit(0.12504), F.lit(1.0))[1]).first()
    assert tuple(three) == (0.14, 0.12)


def test_duplicates_compare_nan_and_null_as_equal(spark):
    rows = [(2020, None, "c", "s", 1, float("nan"), 1.0), (2020, None, "c", "s", 1, float("nan"), 1.0), (2020, "m", "c", "s", 1, 2.0, 1.0)]
    df = spark.createDataFrame(rows, COLS).withColumn("date_execution", F.lit("2025-01-01").cast("date"))
    flags = sorted(r["unique_ok"] for r in Q.with_unique_flag(df, Q.CRITICAL_COLUMNS).collect())
    assert flags == [False, False, True]


def test_current_snapshot_ignores_superseded_landings(spark):
    # Made-up landings: a stopped write of file a, its full rerun, and file b.
    rows = [
        ("2025-01-01", "a.csv", "2025-01-01 06:00:00", 1),
        ("2025-01-01", "a.csv", "2025-01-01 09:00:00", 2),
        ("2025-01-01", "a.csv", "2025-01-01 09:00:00", 3),
        ("2025-01-01", "b.csv", "2025-01-01 06:00:00", 4),
        ("2025-01-02", "a.csv", "2025-01-02 06:00:00", 5),
    ]
    df = spark.createDataFrame(rows, "date_execution string, source_file string, landed_at string, v int").select(
        F.col("date_execution").cast("date").alias("date_execution"),
        "source_file",
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        "v",
    )
    assert sorted(r["v"] for r in current_snapshot(df).collect()) == [2, 3, 4, 5]


def test_empty_rule_set_is_rejected(golden):
    with pytest.raises(Q.RuleSetError):
        Q.valid_counts(golden, Q.RuleSet(name="empty", critical=()))


def test_missing_critical_column_is_an_error(golden):
    with pytest.raises(Q.MissingColumnError):
        Q.valid_counts(golden.drop("categorie_activite"))


def test_absent_numeric_column_is_skipped(golden):
    rules = Q.RuleSet(name="x", critical=("annee_consommation",), numeric=("not_there",))
    assert Q.valid_counts(golden, rules).first()["total_rows"] == 13


def test_result_does_not_depend_on_partitioning(golden):
    a = sorted(map(tuple, K.category_kpis(golden).collect()))
    b = sorted(map(tuple, K.category_kpis(golden.repartition(7)).collect()))
    c = sorted(map(tuple, K.category_kpis(golden.coalesce(1)).collect()))
    assert a == b == c
    assert all(not (isinstance(v, float) and math.isnan(v)) for row in a for v in row)
