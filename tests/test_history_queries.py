"""History-table queries against their DuckDB statements."""

import pytest

from tests.compare import assert_matches_sql
from wattlake.plans import history_queries as q

CASES = [
    (q.latest_run, q.LATEST_RUN_SQL),
    (q.latest_top5_view, q.LATEST_TOP5_VIEW_SQL),
    (q.monthly_evolution_history, q.MONTHLY_EVOLUTION_HISTORY_SQL),
    (q.category_rank_history, q.CATEGORY_RANK_HISTORY_SQL),
    (q.summary_reconciliation, q.SUMMARY_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_case, fn, sql):
    folder, duck = data_case
    assert_matches_sql(fn(spark, folder), duck, sql)


def test_top5_view_is_registered(spark, sf_dir):
    q.latest_top5_view(spark, sf_dir)
    assert spark.catalog.tableExists(q.TOP5_VIEW)
    ranks = [r["rank"] for r in spark.table(q.TOP5_VIEW).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
