"""Comparisons of departments, years, buildings and reports over the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import comparisons as C
from wattlake.operators import versions
from wattlake.plans.common import CURRENT_SQL, current, current_with_dates, records

COMPARABLE_SQL = f"""WITH {CURRENT_SQL},
u AS (
  SELECT *, consommation_declaree / surface_declaree AS i FROM cur
  WHERE surface_declaree > 0 AND isfinite(surface_declaree) AND consommation_declaree >= 0
    AND isfinite(consommation_declaree) AND categorie_activite IS NOT NULL
)"""


def department_efficiency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and department: consumption against what its activities explain."""
    return C.department_efficiency(current(spark, tables_dir))


DEPARTMENT_EFFICIENCY_INDEX_SQL = f"""{COMPARABLE_SQL},
k AS (SELECT date_execution, categorie_activite, sum(consommation_declaree) / sum(surface_declaree) AS ki
      FROM u GROUP BY ALL)
SELECT date_execution, code_departement, count(*) AS usable_rows, sum(consommation_declaree) AS actual_kwh,
       sum(surface_declaree * ki) AS expected_kwh,
       CASE WHEN sum(surface_declaree * ki) <> 0 THEN sum(consommation_declaree) / sum(surface_declaree * ki) END
         AS efficiency_index
FROM u JOIN k USING (date_execution, categorie_activite) GROUP BY ALL"""


def intensity_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and year: the change in intensity, split into efficiency and mix."""
    return C.intensity_drivers(current(spark, tables_dir))


INTENSITY_CHANGE_DRIVERS_SQL = f"""{COMPARABLE_SQL},
y AS (SELECT date_execution, annee_consommation AS y, sum(surface_declaree) AS a,
             sum(consommation_declaree) / sum(surface_declaree) AS i
      FROM u WHERE annee_consommation IS NOT NULL GROUP BY ALL),
k AS (SELECT u.date_execution, annee_consommation AS y, categorie_activite AS k,
             sum(surface_declaree) / any_value(y.a) AS w,
             sum(consommation_declaree) / sum(surface_declaree) AS i
      FROM u JOIN y ON u.date_execution = y.date_execution AND u.annee_consommation = y.y
      GROUP BY u.date_execution, annee_consommation, categorie_activite),
p AS (SELECT n.date_execution, n.y, n.i AS intensity, o.i AS previous_intensity
      FROM y n JOIN y o ON n.date_execution = o.date_execution AND n.y = o.y + 1),
c AS (SELECT date_execution, y, k FROM k UNION SELECT date_execution, y + 1, k FROM k)
SELECT p.date_execution, p.y AS annee_consommation, intensity, previous_intensity,
       coalesce(sum((o.w + n.w) / 2 * (n.i - o.i)), 0) AS efficiency_effect,
       sum(CASE WHEN o.k IS NULL THEN n.w * n.i WHEN n.k IS NULL THEN -o.w * o.i
                ELSE (o.i + n.i) / 2 * (n.w - o.w) END) AS mix_effect
FROM p JOIN c ON p.date_execution = c.date_execution AND p.y = c.y
LEFT JOIN k n ON n.date_execution = c.date_execution AND n.y = c.y AND n.k = c.k
LEFT JOIN k o ON o.date_execution = c.date_execution AND o.y = c.y - 1 AND o.k = c.k
GROUP BY ALL"""


def savings_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and category: the energy saved if no building exceeded the median intensity."""
    return C.savings_potential(current(spark, tables_dir))


SAVINGS_POTENTIAL_SQL = f"""{COMPARABLE_SQL},
m AS (SELECT date_execution, categorie_activite, median(i) AS median_intensity FROM u GROUP BY ALL)
SELECT date_execution, categorie_activite, count(*) AS usable_rows, median_intensity,
       sum(consommation_declaree) AS total_consumption,
       coalesce(sum(consommation_declaree - median_intensity * surface_declaree) FILTER (WHERE i > median_intensity), 0)
         AS savings_kwh
FROM u JOIN m USING (date_execution, categorie_activite) GROUP BY ALL"""


def restated_kpis(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-08 00:00:00") -> DataFrame:
    """Category KPIs reported by ``as_of`` (UTC) that have changed since."""
    return C.restated_kpis(records(spark, tables_dir), as_of)


def declaration_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version history of every declaration, from which each snapshot can be rebuilt."""
    return versions.declaration_versions(*current_with_dates(spark, tables_dir))
