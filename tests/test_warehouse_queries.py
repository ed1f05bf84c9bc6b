"""Warehouse loads against their DuckDB statements, and their idempotence."""

import pytest

from tests.compare import assert_matches_sql, spark_rows, assert_same_rows
from wattlake.operators import warehouse as W
from wattlake.plans import warehouse_queries as q

CASES = [
    (q.warehouse_projection, q.WAREHOUSE_PROJECTION_SQL),
    (q.warehouse_constraints, q.WAREHOUSE_CONSTRAINTS_SQL),
    (q.warehouse_load_kpis, q.WAREHOUSE_LOAD_KPIS_SQL),
    (q.warehouse_load_summary, q.WAREHOUSE_LOAD_SUMMARY_SQL),
    (q.quality_ratio_history, q.QUALITY_RATIO_HISTORY_SQL),
    (q.backfill_all_snapshots, q.BACKFILL_ALL_SNAPSHOTS_SQL),
    (q.refresh_changed_dates, q.REFRESH_CHANGED_DATES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_case, fn, sql):
    folder, duck = data_case
    assert_matches_sql(fn(spark, folder), duck, sql)


def test_kpi_load_twice_gives_same_table(spark, sf_dir, scratch):
    root = f"{scratch}/twice_kpi"
    once = spark_rows(q.warehouse_load_kpis(spark, sf_dir, target_dir=root))
    from wattlake.operators import kpi as K
    from wattlake.plans.common import records
    from wattlake.sources.lake import snapshot_of

    q.load_kpis(spark, root, K.category_kpis(snapshot_of(records(spark, sf_dir), "2025-03-04")))
    twice = spark_rows(W.read_table_at(spark, root, W.KPI_SCHEMA))
    assert_same_rows(twice, once)
