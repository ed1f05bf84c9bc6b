"""Comparison queries against SQL statements and the laws their results must keep."""
from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from wattlake.operators.comparisons import exact_medians, restated_kpis
from wattlake.plans import comparison_queries as q
from wattlake.plans import warehouse_queries as wq
from wattlake.sources.tables import read_table

CASES = [
    (q.department_efficiency_index, q.DEPARTMENT_EFFICIENCY_INDEX_SQL),
    (q.intensity_change_drivers, q.INTENSITY_CHANGE_DRIVERS_SQL),
    (q.savings_potential, q.SAVINGS_POTENTIAL_SQL),
    (wq.warehouse_drift, wq.WAREHOUSE_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_case, fn, sql):
    folder, duck = data_case
    key = (0, 1)
    assert_matches_sql(fn(spark, folder), duck, sql, key=key)


def test_medians_of_large_groups_are_exact(spark):
    # Two groups of 20,001 and 30,000 distinct values, one with half its rows equal, one of a single row.
    rows = spark.sql(
        """SELECT 'odd' AS k, double(id * 7919 % 20001) AS v FROM range(20001)
           UNION ALL SELECT 'even', double(id * 7919 % 30000) FROM range(30000)
           UNION ALL SELECT 'ties', if(id < 5000, 3.0, double(id)) FROM range(10000)
           UNION ALL SELECT NULL, 8.5"""
    )
    found = {r.k: (r.rows, r.median) for r in exact_medians(rows, ["k"], "v").collect()}
    assert found == {"odd": (20001, 10000.0), "even": (30000, 14999.5), "ties": (10000, 2501.5), None: (1, 8.5)}


def test_restated_kpis_are_those_that_later_landings_changed(spark, data_case):
    from wattlake.operators.kpi import category_kpis
    from wattlake.sources.lake import current_snapshot

    folder, _ = data_case
    records = read_table(spark, folder, "consumption_records")
    early = records.where("landed_at <= timestamp'2025-03-08 00:00:00 UTC'")

    def kpis(rows):
        found = category_kpis(current_snapshot(rows)).collect()
        return {(r[0], r[1]): (r.nb_declarations, r.total_consumption, r.avg_consumption_m2) for r in found}

    old, new = kpis(early), kpis(records)
    dates = {r[0] for r in early.select("date_execution").distinct().collect()}
    none = (None, None, None)
    expected = []
    for key in old.keys() | {k for k in new if k[0] in dates}:
        a, b = old.get(key, none), new.get(key, none)
        if a != b:
            expected.append((key[0].isoformat(), key[1], *[v for pair in zip(a, b) for v in pair]))
    assert expected
    result = q.restated_kpis(spark, folder)
    assert_same_rows(spark_rows(result), expected, key=(0, 1))


def test_restated_run_dates_are_picked_without_shuffling_their_rows(spark):
    rows = spark.range(2000).selectExpr(
        "DATE'2025-03-01' AS date_execution", "'a.csv' AS source_file",
        "if(id < 1000, timestamp'2025-03-01 06:00:00 UTC', timestamp'2025-03-09 06:00:00 UTC') AS landed_at",
        "concat('c', id % 2) AS categorie_activite", "1L AS nombre_declaration", "10D AS surface_declaree",
        "if(id < 1000 OR id % 2 = 0, 5D, 7D) AS consommation_declaree",
    )
    found = restated_kpis(rows, "2025-03-08 00:00:00")
    assert [(r["categorie_activite"], r["old_consumption"], r["new_consumption"]) for r in found.collect()] == [("c1", 2500.0, 3500.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "min(landed_at" not in plan  # the list of dates is at hand, not part of the plan
