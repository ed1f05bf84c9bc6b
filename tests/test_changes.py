"""Changes between snapshots against brute force, SQL statements and the laws they keep."""

import math
from datetime import date

import pytest

from tests.compare import assert_matches_sql
from wattlake.operators import trends
from wattlake.plans import change_queries as q

MEASURES = ("consommation_declaree", "surface_declaree", "nombre_declaration")


def comparable(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_bridge_leads_from_one_total_to_the_next(spark, data_case):
    folder, duck = data_case
    rows = q.consumption_bridge(spark, folder).collect()
    assert len({(r.date_execution, r.categorie_activite) for r in rows}) == len(rows) > 0
    for r in rows:
        end = r.previous_kwh + r.added_kwh - r.withdrawn_kwh + r.revised_kwh
        assert math.isclose(end, r.current_kwh, rel_tol=1e-9, abs_tol=1e-3)
    from wattlake.plans.comparison_queries import COMPARABLE_SQL

    totals = duck.execute(f"{COMPARABLE_SQL} SELECT date_execution, categorie_activite, sum(consommation_declaree) FROM u GROUP BY ALL")
    want = {r[:2]: r[2] for r in totals.fetchall()}
    first = min(day for day, _ in want)
    found = {(r.date_execution, r.categorie_activite): r.current_kwh for r in rows if r.current_kwh}
    assert found == pytest.approx({k: v for k, v in want.items() if k[0] != first and v}, rel=1e-9)


@pytest.mark.parametrize(
    ("query", "sql"),
    [(q.intensity_trend_test, q.INTENSITY_TREND_TEST_SQL), (q.sudden_snapshot_changes, q.SUDDEN_SNAPSHOT_CHANGES_SQL)],
)
def test_matches_sql(spark, data_case, query, sql):
    folder, duck = data_case
    assert_matches_sql(query(spark, folder), duck, sql, key=(0, 1, 2))


def test_trends_with_gaps_ties_and_outliers(spark):
    # Made-up readings: one per month, with the intensity in kWh on one square metre.
    series = {"up": {1: 1, 2: 2, 5: 5, 6: 600, 7: 7, 9: 9}, "flat": {1: 3, 2: 3, 3: 3}, "one": {4: 1}, "down": {m: 20 - m for m in range(1, 9)}}
    rows = [(date(2025, 1, 1), k, 1.0, float(v), f"2024-{m:02d}-15") for k, months in series.items() for m, v in months.items()]
    schema = "date_execution date, categorie_activite string, surface_declaree double, consommation_declaree double, date_releve string"
    found = {r[1]: tuple(r)[2:] for r in trends.intensity_trends(spark.createDataFrame(rows, schema)).collect()}
    assert found["flat"] == (3, 0.0, 0, None, "none") and found["one"] == (1, None, 0, None, "none")
    assert found["up"][:3] == (6, 1.0, 11) and found["down"] == (8, -1.0, -28, pytest.approx(-27 / math.sqrt(8 * 7 * 21 / 18)), "falling")


def test_the_broken_extract_is_named(spark, sf_dir):
    found = {(str(r.date_execution), r.metric, r.column_name) for r in q.sudden_snapshot_changes(spark, sf_dir).collect()}
    assert ("2025-03-05", "not_null", "consommation_declaree") in found
    assert len({day for day, _, _ in found}) <= 2
