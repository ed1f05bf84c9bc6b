"""Queries about the stored snapshots and their landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import snapshots as snap
from wattlake.operators.kpi import usable_rows as _usable
from wattlake.plans.common import CURRENT_SQL, USABLE_SQL, current, current_with_dates, records
from wattlake.sources.lake import require_rows, snapshot_of


def snapshot_scan(spark: SparkSession, tables_dir: str, ds: str = "2025-03-04") -> DataFrame:
    """The current snapshot of run date ``ds``; a missing snapshot is an error."""
    df = snapshot_of(records(spark, tables_dir), ds)
    require_rows(df, ds)
    return df


SNAPSHOT_SCAN_SQL = f"""
WITH {CURRENT_SQL}
SELECT * FROM cur WHERE date_execution = DATE '2025-03-04'
"""


def rows_extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and source files of every current snapshot, before any filter."""
    return snap.rows_extracted(current(spark, tables_dir))


ROWS_EXTRACTED_SQL = f"""
WITH {CURRENT_SQL}
SELECT date_execution, count(*)::BIGINT AS rows_extracted,
       count(DISTINCT source_file)::BIGINT AS source_files
FROM cur GROUP BY 1
"""


def superseded_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings replaced by a later landing of the same file and date."""
    return snap.superseded_landings(records(spark, tables_dir))


SUPERSEDED_LANDINGS_SQL = """
WITH l AS (
  SELECT date_execution, source_file, landed_at, count(*)::BIGINT AS rows
  FROM consumption_records GROUP BY 1, 2, 3
), m AS (
  SELECT date_execution, source_file, max(landed_at) AS replaced_by FROM l GROUP BY 1, 2
)
SELECT l.date_execution, l.source_file, l.landed_at, l.rows, m.replaced_by
FROM l JOIN m USING (date_execution, source_file)
WHERE l.landed_at < m.replaced_by
"""


def changed_dates_since(
    spark: SparkSession, tables_dir: str, since: str = "2025-03-08 00:00:00"
) -> DataFrame:
    """Run dates with a landing after ``since`` (a UTC time), late landings included."""
    return snap.changed_dates_since(records(spark, tables_dir), since)


CHANGED_DATES_SINCE_SQL = """
SELECT date_execution, max(landed_at) AS last_landed_at,
       count(DISTINCT CASE WHEN landed_at > TIMESTAMPTZ '2025-03-08 00:00:00+00'
                           THEN source_file || '|' || CAST(landed_at AS VARCHAR) END)::BIGINT AS landings
FROM consumption_records
GROUP BY 1
HAVING max(landed_at) > TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added, removed and kept between consecutive snapshots (multisets)."""
    return snap.snapshot_diff(*current_with_dates(spark, tables_dir))


SNAPSHOT_DIFF_SQL = f"""
WITH {CURRENT_SQL},
dates AS (
  SELECT date_execution, lag(date_execution) OVER (ORDER BY date_execution) AS previous_date
  FROM (SELECT DISTINCT date_execution FROM cur)
),
counts AS (
  SELECT date_execution, annee_consommation, meta_categorie_activite, categorie_activite,
         sous_categorie_activite, nombre_declaration, surface_declaree, consommation_declaree,
         date_releve, code_departement, zone_climatique, count(*) AS n
  FROM cur GROUP BY ALL
),
pairs AS (
  SELECT d.date_execution, d.previous_date, a.n AS n_new, b.n AS n_old
  FROM dates d
  JOIN counts a ON a.date_execution = d.date_execution
  LEFT JOIN counts b ON b.date_execution = d.previous_date
   AND a.annee_consommation IS NOT DISTINCT FROM b.annee_consommation
   AND a.meta_categorie_activite IS NOT DISTINCT FROM b.meta_categorie_activite
   AND a.categorie_activite IS NOT DISTINCT FROM b.categorie_activite
   AND a.sous_categorie_activite IS NOT DISTINCT FROM b.sous_categorie_activite
   AND a.nombre_declaration IS NOT DISTINCT FROM b.nombre_declaration
   AND a.surface_declaree IS NOT DISTINCT FROM b.surface_declaree
   AND a.consommation_declaree IS NOT DISTINCT FROM b.consommation_declaree
   AND a.date_releve IS NOT DISTINCT FROM b.date_releve
   AND a.code_departement IS NOT DISTINCT FROM b.code_departement
   AND a.zone_climatique IS NOT DISTINCT FROM b.zone_climatique
  WHERE d.previous_date IS NOT NULL
),
kept AS (
  SELECT date_execution, previous_date, sum(least(n_new, coalesce(n_old, 0))) AS kept_rows,
         sum(n_new) AS new_rows
  FROM pairs GROUP BY 1, 2
),
prev AS (SELECT date_execution, count(*) AS old_rows FROM cur GROUP BY 1)
SELECT k.date_execution, k.previous_date,
       (k.new_rows - k.kept_rows)::BIGINT AS added_rows,
       (p.old_rows - k.kept_rows)::BIGINT AS removed_rows,
       k.kept_rows::BIGINT AS kept_rows
FROM kept k JOIN prev p ON p.date_execution = k.previous_date
"""


def usable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every current snapshot with positive area and non-negative consumption."""
    return _usable(current(spark, tables_dir))


USABLE_ROWS_SQL = f"""
WITH {CURRENT_SQL}, {USABLE_SQL}
SELECT * FROM usable
"""


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and file: landing count, first and last landing, delay, superseded rows."""
    return snap.landing_delays(records(spark, tables_dir))


LANDING_DELAYS_SQL = """
WITH l AS (
  SELECT date_execution, source_file, landed_at, count(*) AS rows FROM consumption_records GROUP BY 1, 2, 3
), m AS (
  SELECT *, max(landed_at) OVER (PARTITION BY date_execution, source_file) AS latest FROM l
)
SELECT date_execution, source_file, count(*)::BIGINT AS landings, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       sum(CASE WHEN landed_at < latest THEN rows ELSE 0 END)::BIGINT AS superseded_rows,
       (epoch_us(max(landed_at)) - epoch_us(date_execution::TIMESTAMPTZ)) / 3600000000.0 AS hours_after_run_date
FROM m GROUP BY 1, 2
"""
