"""Category KPI queries against their DuckDB statements."""

import pytest

from tests.compare import assert_matches_sql
from wattlake.plans import kpi_queries as q

CASES = [
    (q.kpi_by_category, q.KPI_BY_CATEGORY_SQL),
    (q.energy_intensity, q.ENERGY_INTENSITY_SQL),
    (q.category_kpis, q.CATEGORY_KPIS_SQL),
    (q.category_totals, q.CATEGORY_TOTALS_SQL),
    (q.row_totals, q.ROW_TOTALS_SQL),
    (q.top_category, q.TOP_CATEGORY_SQL),
    (q.top5_categories, q.TOP5_CATEGORIES_SQL),
    (q.daily_summary, q.DAILY_SUMMARY_SQL),
    (q.kpi_by_category_and_year, q.KPI_BY_CATEGORY_AND_YEAR_SQL),
    (q.kpi_hierarchy_rollup, q.KPI_HIERARCHY_ROLLUP_SQL),
    (q.monthly_evolution, q.MONTHLY_EVOLUTION_SQL),
    (q.kpi_by_climate_zone, q.KPI_BY_CLIMATE_ZONE_SQL),
    (q.kpi_by_department, q.KPI_BY_DEPARTMENT_SQL),
    (q.category_year_over_year, q.CATEGORY_YEAR_OVER_YEAR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_case, fn, sql):
    folder, duck = data_case
    assert_matches_sql(fn(spark, folder), duck, sql)


def test_spelling_variants_match_python(spark, duck, sf_dir):
    import unicodedata
    from collections import defaultdict

    from tests.compare import assert_same_rows, spark_rows
    from wattlake.plans.common import CURRENT_SQL

    rows = duck.execute(
        f"WITH {CURRENT_SQL} SELECT categorie_activite, count(*), count(DISTINCT date_execution) "
        "FROM cur WHERE categorie_activite IS NOT NULL GROUP BY 1"
    ).fetchall()
    by_canon = defaultdict(list)
    for spelling, n, dates in rows:
        by_canon[unicodedata.normalize("NFC", spelling).strip().lower()].append((spelling, n, dates))
    expected = [(c, s, n, d) for c, group in by_canon.items() if len(group) >= 2 for s, n, d in group]
    assert_same_rows(spark_rows(q.category_spelling_variants(spark, sf_dir)), expected)
