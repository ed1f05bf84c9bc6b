"""Category KPI queries over the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import kpi as K
from wattlake.operators import breakdowns as B
from wattlake.plans.common import CURRENT_SQL, PARTIALS_SQL, ROUNDED_SQL, USABLE_SQL, current, records
from wattlake.sources.lake import snapshot_of
from wattlake.sources.workspace import ensure_checkpoint_dir

_WITH = f"WITH {CURRENT_SQL}, {USABLE_SQL}, {PARTIALS_SQL}, {ROUNDED_SQL}"


def kpi_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded KPIs per snapshot date and category."""
    return K.kpi_by_category(current(spark, tables_dir))


KPI_BY_CATEGORY_SQL = f"""{_WITH}
SELECT date_execution, categorie_activite, usable_rows::BIGINT AS usable_rows, nb_declarations,
       total_surface_m2, total_consumption, total_consumption / usable_rows AS avg_consumption
FROM parts WHERE categorie_activite IS NOT NULL
"""


def energy_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per m² per date and category, at 4 and at 2 decimals."""
    kpi = K.with_intensity(K.kpi_by_category(current(spark, tables_dir)))
    return kpi.select(K.DATE, K.CATEGORY, "intensity_4dp", "intensity_2dp")


ENERGY_INTENSITY_SQL = f"""{_WITH}
SELECT date_execution, categorie_activite,
       round_even(CASE WHEN total_surface_m2 > 0 THEN total_consumption / total_surface_m2 ELSE 0 END
                  * 10000, 0) / 10000 AS intensity_4dp,
       round_even(round_even(CASE WHEN total_surface_m2 > 0 THEN total_consumption / total_surface_m2
                                  ELSE 0 END * 10000, 0) / 10000 * 100, 0) / 100 AS intensity_2dp
FROM parts WHERE categorie_activite IS NOT NULL
"""


def category_kpis(spark: SparkSession, tables_dir: str, ds: str = "2025-03-04") -> DataFrame:
    """The reported KPIs of one snapshot; fails when it has no usable category."""
    snapshot = snapshot_of(records(spark, tables_dir), ds)
    # The result is small (one row per category); it is materialised once so the
    # emptiness check does not compute it twice.
    ensure_checkpoint_dir(spark)
    out = K.category_kpis(snapshot).drop(K.DATE).checkpoint(eager=True)
    if out.isEmpty():
        raise K.NoUsableCategoryError(f"no usable category on {ds}")
    return out


CATEGORY_KPIS_SQL = f"""{_WITH}
SELECT categorie_activite, nb_declarations, total_surface_m2, total_consumption, avg_consumption,
       avg_consumption_m2
FROM rounded WHERE date_execution = DATE '2025-03-04'
"""


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the rounded category rows of every snapshot."""
    return K.category_totals(K.category_kpis(current(spark, tables_dir)))


CATEGORY_TOTALS_SQL = f"""{_WITH}
SELECT date_execution, sum(nb_declarations)::BIGINT AS total_declarations,
       round_even(sum(total_consumption) * 100, 0) / 100 AS total_consumption_kwh,
       count(*)::BIGINT AS nb_categories
FROM rounded GROUP BY 1
"""


def row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption and usable row count of every snapshot, NULL category included."""
    return K.row_totals(K.category_partials(current(spark, tables_dir)))


ROW_TOTALS_SQL = f"""{_WITH}
SELECT date_execution,
       round_even(sum(consommation_declaree::DECIMAL(38,6))::DOUBLE / count(*) * 100, 0) / 100
         AS avg_consumption_kwh,
       count(*)::BIGINT AS rows_processed
FROM usable GROUP BY 1
"""


def top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most energy-intensive category of every snapshot."""
    return K.top_by_intensity(K.category_kpis(current(spark, tables_dir)))


TOP_CATEGORY_SQL = f"""{_WITH}
SELECT date_execution, arg_min(categorie_activite, (-avg_consumption_m2, categorie_activite))
         AS top_energy_category,
       max(avg_consumption_m2) AS intensity
FROM rounded GROUP BY 1
"""


def top5_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most energy-intensive categories of every snapshot."""
    return K.top_n_categories(K.category_kpis(current(spark, tables_dir)), 5)


TOP5_CATEGORIES_SQL = f"""{_WITH}
SELECT * FROM (
  SELECT date_execution,
         row_number() OVER (PARTITION BY date_execution
                            ORDER BY avg_consumption_m2 DESC, categorie_activite)::INTEGER AS rank,
         categorie_activite, avg_consumption_m2, nb_declarations
  FROM rounded)
WHERE rank <= 5
"""


def daily_summary(spark: SparkSession, tables_dir: str, ds: str = "2025-03-04") -> DataFrame:
    """The one-row summary of a snapshot; fails when it has no usable category."""
    snapshot = snapshot_of(records(spark, tables_dir), ds)
    ensure_checkpoint_dir(spark)
    out = K.daily_summary(snapshot).checkpoint(eager=True)
    if out.isEmpty():
        raise K.NoUsableCategoryError(f"no usable category on {ds}")
    return out


DAILY_SUMMARY_SQL = f"""{_WITH},
tot AS (
  SELECT date_execution, sum(nb_declarations)::BIGINT AS total_declarations,
         round_even(sum(total_consumption) * 100, 0) / 100 AS total_consumption_kwh,
         arg_min(categorie_activite, (-avg_consumption_m2, categorie_activite)) AS top_energy_category,
         count(*)::BIGINT AS nb_categories
  FROM rounded GROUP BY 1
),
rowt AS (
  SELECT date_execution,
         round_even(sum(consommation_declaree::DECIMAL(38,6))::DOUBLE / count(*) * 100, 0) / 100
           AS avg_consumption_kwh,
         count(*)::BIGINT AS rows_processed
  FROM usable GROUP BY 1
)
SELECT t.date_execution, total_declarations, total_consumption_kwh, avg_consumption_kwh,
       top_energy_category, nb_categories, rows_processed
FROM tot t JOIN rowt r USING (date_execution)
WHERE t.date_execution = DATE '2025-03-04'
"""


def kpi_by_category_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category KPIs broken down by consumption year (a NULL year is its own group)."""
    return B.kpi_by_category_and_year(current(spark, tables_dir))


KPI_BY_CATEGORY_AND_YEAR_SQL = f"""WITH {CURRENT_SQL}, {USABLE_SQL},
p AS (
  SELECT date_execution, categorie_activite, annee_consommation, count(*) AS usable_rows,
         coalesce(sum(nombre_declaration), 0)::BIGINT AS nb_declarations,
         sum(surface_declaree::DECIMAL(38,6))::DOUBLE AS s, sum(consommation_declaree::DECIMAL(38,6))::DOUBLE AS c
  FROM usable WHERE categorie_activite IS NOT NULL GROUP BY 1, 2, 3
)
SELECT date_execution, categorie_activite, annee_consommation, usable_rows::BIGINT AS usable_rows,
       nb_declarations,
       round_even(s * 100, 0) / 100 AS total_surface_m2,
       round_even(c * 100, 0) / 100 AS total_consumption,
       round_even(c / usable_rows * 100, 0) / 100 AS avg_consumption,
       round_even(round_even(CASE WHEN s > 0 THEN c / s ELSE 0 END * 10000, 0) / 10000 * 100, 0) / 100
         AS avg_consumption_m2
FROM p
"""


def kpi_hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows, area, consumption and intensity at every level of the hierarchy."""
    return B.hierarchy_rollup(current(spark, tables_dir))


KPI_HIERARCHY_ROLLUP_SQL = f"""WITH {CURRENT_SQL}, {USABLE_SQL}
SELECT date_execution,
       (3 - grouping(meta_categorie_activite) - grouping(categorie_activite)
          - grouping(sous_categorie_activite))::INTEGER AS level,
       meta_categorie_activite, categorie_activite, sous_categorie_activite,
       count(*)::BIGINT AS usable_rows, sum(surface_declaree::DECIMAL(38,6))::DOUBLE AS total_surface_m2,
       sum(consommation_declaree::DECIMAL(38,6))::DOUBLE AS total_consumption,
       sum(consommation_declaree::DECIMAL(38,6))::DOUBLE / sum(surface_declaree::DECIMAL(38,6))::DOUBLE AS intensity
FROM usable
GROUP BY date_execution, ROLLUP (meta_categorie_activite, categorie_activite, sous_categorie_activite)
"""


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings that differ only by spaces, case or Unicode form."""
    return B.spelling_variants(current(spark, tables_dir))


def monthly_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, category and reading month: consumption and change from the month before."""
    return B.monthly_evolution(current(spark, tables_dir))


MONTHLY_EVOLUTION_SQL = f"""WITH {CURRENT_SQL}, {USABLE_SQL},
m AS (
  SELECT date_execution, categorie_activite,
         date_trunc('month', coalesce(
           CASE WHEN regexp_full_match(date_releve, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                THEN try_strptime(date_releve, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(date_releve, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
                THEN try_strptime(date_releve, '%d/%m/%Y') END))::DATE AS month,
         consommation_declaree
  FROM usable WHERE categorie_activite IS NOT NULL
),
g AS (
  SELECT date_execution, categorie_activite, month, count(*)::BIGINT AS usable_rows,
         sum(consommation_declaree::DECIMAL(38,6))::DOUBLE AS total_consumption
  FROM m WHERE month IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.date_execution, a.categorie_activite, a.month, a.usable_rows, a.total_consumption,
       b.total_consumption AS previous_total, a.total_consumption - b.total_consumption AS change
FROM g a LEFT JOIN g b
  ON a.date_execution = b.date_execution AND a.categorie_activite = b.categorie_activite
 AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""


def kpi_by_climate_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and climate zone: usable rows, area, consumption and intensity.

    Heating and cooling needs differ by climate zone, so intensities are best
    compared within a zone.
    """
    return B.kpi_by_dimension(current(spark, tables_dir), "zone_climatique")


def _by_dimension_sql(column: str) -> str:
    return f"""WITH {CURRENT_SQL}, {USABLE_SQL}
SELECT date_execution, {column}, count(*)::BIGINT AS usable_rows,
       sum(surface_declaree::DECIMAL(38,6))::DOUBLE AS total_surface_m2,
       sum(consommation_declaree::DECIMAL(38,6))::DOUBLE AS total_consumption,
       sum(consommation_declaree::DECIMAL(38,6))::DOUBLE / sum(surface_declaree::DECIMAL(38,6))::DOUBLE AS intensity,
       round_even(round_even(sum(consommation_declaree::DECIMAL(38,6))::DOUBLE
                             / sum(surface_declaree::DECIMAL(38,6))::DOUBLE * 10000, 0) / 10000 * 100, 0) / 100
         AS intensity_2dp
FROM usable GROUP BY 1, 2"""


KPI_BY_CLIMATE_ZONE_SQL = _by_dimension_sql("zone_climatique")


def kpi_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and department code: usable rows, area, consumption and intensity."""
    return B.kpi_by_dimension(current(spark, tables_dir), "code_departement")


KPI_BY_DEPARTMENT_SQL = _by_dimension_sql("code_departement")


def category_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, category and consumption year: intensity and change from the year before."""
    return B.year_over_year(current(spark, tables_dir))


CATEGORY_YEAR_OVER_YEAR_SQL = f"""WITH {CURRENT_SQL}, {USABLE_SQL},
p AS (
  SELECT date_execution, categorie_activite, annee_consommation, count(*)::BIGINT AS usable_rows,
         round_even(round_even(CASE WHEN sum(surface_declaree::DECIMAL(38,6))::DOUBLE > 0
              THEN sum(consommation_declaree::DECIMAL(38,6))::DOUBLE / sum(surface_declaree::DECIMAL(38,6))::DOUBLE
              ELSE 0 END * 10000, 0) / 10000 * 100, 0) / 100 AS avg_consumption_m2
  FROM usable WHERE categorie_activite IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.date_execution, a.categorie_activite, a.annee_consommation, a.usable_rows, a.avg_consumption_m2,
       b.avg_consumption_m2 AS previous_m2, a.avg_consumption_m2 - b.avg_consumption_m2 AS change_m2
FROM p a LEFT JOIN p b
  ON a.date_execution = b.date_execution AND a.categorie_activite = b.categorie_activite
 AND b.annee_consommation = a.annee_consommation - 1
"""
