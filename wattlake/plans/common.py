"""Shared inputs of the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.sources.lake import DATE, current_snapshot, latest_landings, sized_snapshot
from wattlake.sources.tables import read_table

# DuckDB form of "the current snapshot of every date", shared by the SQL tests.
CURRENT_SQL = """
cur AS (
  SELECT r.* FROM consumption_records r
  JOIN (SELECT date_execution, source_file, max(landed_at) AS landed_at
        FROM consumption_records GROUP BY 1, 2) l
    ON r.date_execution = l.date_execution AND r.source_file = l.source_file
   AND r.landed_at = l.landed_at
)"""

USABLE_SQL = """
usable AS (
  SELECT * FROM cur
  WHERE surface_declaree > 0 AND consommation_declaree >= 0
    AND NOT isnan(surface_declaree) AND NOT isnan(consommation_declaree)
)"""

# DuckDB: per date and category, unrounded sums of usable rows.
PARTIALS_SQL = """
parts AS (
  SELECT date_execution, categorie_activite,
         count(*) AS usable_rows,
         coalesce(sum(nombre_declaration), 0)::BIGINT AS nb_declarations,
         sum(surface_declaree::DECIMAL(38,6))::DOUBLE AS total_surface_m2,
         sum(consommation_declaree::DECIMAL(38,6))::DOUBLE AS total_consumption
  FROM usable GROUP BY 1, 2
)"""

ROUNDED_SQL = """
rounded AS (
  SELECT date_execution, categorie_activite, nb_declarations,
         round_even(total_surface_m2 * 100, 0) / 100 AS total_surface_m2,
         round_even(total_consumption * 100, 0) / 100 AS total_consumption,
         round_even(total_consumption / usable_rows * 100, 0) / 100 AS avg_consumption,
         round_even(round_even(CASE WHEN total_surface_m2 > 0 THEN total_consumption / total_surface_m2
                                    ELSE 0 END * 10000, 0) / 10000 * 100, 0) / 100 AS avg_consumption_m2
  FROM parts WHERE categorie_activite IS NOT NULL
)"""


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumption_records")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current snapshots of every run date of ``consumption_records``."""
    return current_snapshot(records(spark, tables_dir))


def current_with_size(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """The current snapshots, and how many rows they have at most."""
    return sized_snapshot(records(spark, tables_dir))


def current_with_dates(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current snapshots and their run dates; the dates come from the list of landings."""
    stored = records(spark, tables_dir)
    latest = latest_landings(stored)
    return current_snapshot(stored, latest), latest.select(DATE).distinct()
