"""What changed between snapshots, and what changes over the years within one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import changes, trends
from wattlake.plans.common import CURRENT_SQL, current, current_with_dates
from wattlake.plans.comparison_queries import COMPARABLE_SQL
from wattlake.plans.quality_queries import alert_counts_sql


def declaration_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations added, withdrawn or revised between consecutive snapshots."""
    return changes.change_log(*current_with_dates(spark, tables_dir))


def consumption_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each category's total consumption moved since the previous snapshot."""
    return changes.consumption_bridge(*current_with_dates(spark, tables_dir))


def intensity_trend_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and category: whether monthly energy intensity really rises or falls."""
    return trends.intensity_trends(current(spark, tables_dir))


INTENSITY_TREND_TEST_SQL = f"""{COMPARABLE_SQL},
d AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(date_releve, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(date_releve, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(date_releve, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(date_releve, '%d/%m/%Y') END)
        AS day FROM u),
m AS (SELECT date_execution, categorie_activite, year(day) * 12 + month(day) AS month,
             round_even(sum(consommation_declaree::DECIMAL(38,6))::DOUBLE
                        / sum(surface_declaree::DECIMAL(38,6))::DOUBLE * 10000, 0) / 10000 AS i
      FROM d WHERE day IS NOT NULL GROUP BY ALL),
p AS (SELECT a.date_execution, a.categorie_activite, median((b.i - a.i) / (b.month - a.month)) AS slope,
             sum(sign(b.i - a.i))::BIGINT AS s
      FROM m a JOIN m b ON a.date_execution = b.date_execution AND a.categorie_activite = b.categorie_activite
                       AND a.month < b.month GROUP BY ALL),
t AS (SELECT date_execution, categorie_activite, i, count(*) AS t FROM m GROUP BY ALL),
g AS (SELECT date_execution, categorie_activite, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5))::BIGINT AS ties
      FROM t GROUP BY ALL),
z AS (SELECT g.*, slope, coalesce(s, 0) AS s, (n * (n - 1) * (2 * n + 5) - ties) / 18 AS v
      FROM g LEFT JOIN p USING (date_execution, categorie_activite))
SELECT date_execution, categorie_activite, n AS months, slope, s,
       CASE WHEN v > 0 THEN (s - sign(s)) / sqrt(v) END AS z,
       CASE WHEN v > 0 AND (s - sign(s)) / sqrt(v) > 1.96 THEN 'rising'
            WHEN v > 0 AND (s - sign(s)) / sqrt(v) < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM z"""


def sudden_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose size, amounts or failing shares suddenly differ from the earlier ones."""
    return trends.sudden_changes(trends.snapshot_metrics(*current_with_dates(spark, tables_dir)))


SUDDEN_SNAPSHOT_CHANGES_SQL = f"""WITH {CURRENT_SQL},
t AS (SELECT date_execution, count(*) AS total FROM cur GROUP BY 1),
a AS ({alert_counts_sql()}),
v AS (
  SELECT a.date_execution, rule AS metric, column_name, n / total AS value FROM a JOIN t USING (date_execution)
  UNION ALL SELECT date_execution, 'rows', '*', total FROM t
  UNION ALL SELECT date_execution, 'median', 'surface_declaree',
                   median(surface_declaree) FILTER (WHERE NOT isnan(surface_declaree)) FROM cur GROUP BY 1
  UNION ALL SELECT date_execution, 'median', 'consommation_declaree',
                   median(consommation_declaree) FILTER (WHERE NOT isnan(consommation_declaree)) FROM cur GROUP BY 1),
b AS (SELECT *, median(value) OVER (PARTITION BY metric, column_name ORDER BY date_execution
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline FROM v)
SELECT * FROM b
WHERE CASE WHEN metric IN ('rows', 'median') THEN abs(value - baseline) > 0.25 * abs(baseline)
           ELSE value - baseline > 0.01 END"""
