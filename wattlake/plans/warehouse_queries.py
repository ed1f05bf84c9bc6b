"""Loads into the KPI and summary history tables.

Each function starts from a copy of the stored history table in a fresh folder
(``target_dir`` when given), performs the load there and returns the whole table
afterwards, as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import kpi as K
from wattlake.operators import quality as Q
from wattlake.operators import warehouse as W
from wattlake.plans.common import CURRENT_SQL, PARTIALS_SQL, ROUNDED_SQL, USABLE_SQL, current, current_with_size, records
from wattlake.plans.quality_queries import _NON_NEG, _NOT_NULL, _UNIQUE
from wattlake.sources.lake import path_exists, sized_snapshot, snapshot_of
from wattlake.sources.tables import read_table, table_path
from wattlake.sources.workspace import ensure_checkpoint_dir, work_dir

_WITH = f"WITH {CURRENT_SQL}, {USABLE_SQL}, {PARTIALS_SQL}, {ROUNDED_SQL}"
_PROJECTED = """
projected AS (
  SELECT date_execution, categorie_activite AS activity_category, nb_declarations::INTEGER AS nb_declarations,
         total_surface_m2::DECIMAL(15,2) AS total_surface_m2, total_consumption::DECIMAL(15,2) AS total_consumption,
         avg_consumption::DECIMAL(15,2) AS avg_consumption, avg_consumption_m2::DECIMAL(15,4) AS avg_consumption_m2
  FROM rounded
)"""


def copy_history(spark: SparkSession, tables_dir: str | None, name: str, target_dir: str | None = None) -> str:
    """Copy a stored history table into a fresh date-partitioned folder; where none is
    stored, the new table is empty."""
    ensure_checkpoint_dir(spark)
    schema = W.KPI_SCHEMA if name == "kpi_history" else W.SUMMARY_SCHEMA
    root = target_dir or work_dir(spark, name)
    stored = tables_dir is not None and path_exists(spark, table_path(tables_dir, name))
    src = read_table(spark, tables_dir, name) if stored else spark.createDataFrame([], schema)
    W.write_table(src.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), root)
    return root


def warehouse_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot's category KPIs under warehouse names and storage types."""
    rounded = K.category_kpis(current(spark, tables_dir))
    return W.to_storage(W.kpi_candidates(rounded), W.KPI_SCHEMA)


WAREHOUSE_PROJECTION_SQL = f"{_WITH}, {_PROJECTED} SELECT * FROM projected"


def warehouse_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the projected rows upserted onto the KPI history."""
    new = W.kpi_candidates(K.category_kpis(current(spark, tables_dir)))
    old = read_table(spark, tables_dir, "kpi_history")
    kept = old.join(new.select(*W.KPI_KEYS), list(W.KPI_KEYS), "left_anti")
    candidates = kept.select(*[F.col(c).cast(new.schema[c].dataType) for c in new.columns]).unionByName(new)
    return W.kpi_violations(candidates)


WAREHOUSE_CONSTRAINTS_SQL = f"""{_WITH},
new AS (SELECT date_execution, categorie_activite AS activity_category, nb_declarations, total_surface_m2,
               total_consumption, avg_consumption, avg_consumption_m2 FROM rounded),
cand AS (
  SELECT date_execution, activity_category, nb_declarations::BIGINT AS nb_declarations,
         total_surface_m2::DOUBLE AS total_surface_m2, total_consumption::DOUBLE AS total_consumption,
         avg_consumption::DOUBLE AS avg_consumption, avg_consumption_m2::DOUBLE AS avg_consumption_m2
  FROM kpi_history h
  WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.date_execution = h.date_execution
                    AND n.activity_category = h.activity_category)
  UNION ALL SELECT * FROM new
)
SELECT DISTINCT * FROM (
  SELECT date_execution, activity_category, 'null_key' AS rule FROM cand
   WHERE date_execution IS NULL OR activity_category IS NULL
  UNION ALL SELECT date_execution, activity_category, 'category_length' FROM cand WHERE length(activity_category) > 255
  UNION ALL SELECT date_execution, activity_category, 'count_range' FROM cand
   WHERE nb_declarations < -2147483648 OR nb_declarations > 2147483647
  UNION ALL SELECT date_execution, activity_category, 'decimal_range' FROM cand
   WHERE abs(total_surface_m2) >= 1e13 OR abs(total_consumption) >= 1e13 OR abs(avg_consumption) >= 1e13
      OR abs(avg_consumption_m2) >= 1e11
  UNION ALL SELECT date_execution, activity_category, 'duplicate_key' FROM cand
   GROUP BY 1, 2 HAVING count(*) > 1
)"""


def load_kpis(spark: SparkSession, root: str, rounded: DataFrame) -> None:
    """Check and upsert rounded category KPIs into the KPI table at ``root``."""
    ensure_checkpoint_dir(spark)
    # One materialisation feeds the constraint check and the upsert.
    candidates = W.kpi_candidates(rounded).checkpoint(eager=True)
    W.check_constraints(candidates)
    W.upsert_kpis(spark, root, W.to_storage(candidates, W.KPI_SCHEMA))


def load_summary(spark: SparkSession, root: str, summary: DataFrame, before_write=None) -> None:
    """Partially upsert daily summaries into the summary table at ``root``.

    ``before_write`` is called once the rows are staged and checked, just before
    the table is rewritten.
    """
    ensure_checkpoint_dir(spark)
    candidates = W.summary_candidates(summary)
    stored = W.to_storage(candidates, W.SUMMARY_SCHEMA).select(W.DATE, *W.SUMMARY_LOAD_COLUMNS)
    staged = stored.checkpoint(eager=True)
    if before_write is not None:
        before_write()
    W.upsert_summaries(spark, root, staged)


def warehouse_load_kpis(
    spark: SparkSession, tables_dir: str, ds: str = "2025-03-04", target_dir: str | None = None
) -> DataFrame:
    """Upsert one date's category KPIs into a copy of the KPI history; return the table."""
    root = copy_history(spark, tables_dir, "kpi_history", target_dir)
    rounded = K.category_kpis(snapshot_of(records(spark, tables_dir), ds))
    load_kpis(spark, root, rounded)
    return W.read_table_at(spark, root, W.KPI_SCHEMA)


def _load_kpis_sql(dates_filter: str) -> str:
    return f"""{_WITH}, {_PROJECTED},
new AS (SELECT * FROM projected WHERE {dates_filter})
SELECT * FROM kpi_history h
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.date_execution = h.date_execution
                  AND n.activity_category = h.activity_category)
UNION ALL SELECT * FROM new"""


WAREHOUSE_LOAD_KPIS_SQL = _load_kpis_sql("date_execution = DATE '2025-03-04'")


def warehouse_load_summary(
    spark: SparkSession, tables_dir: str, ds: str = "2025-03-04", target_dir: str | None = None
) -> DataFrame:
    """Insert or partially update one date's summary in a copy of the summary history."""
    root = copy_history(spark, tables_dir, "summary_history", target_dir)
    summary = K.daily_summary(snapshot_of(records(spark, tables_dir), ds))
    load_summary(spark, root, summary)
    return W.read_table_at(spark, root, W.SUMMARY_SCHEMA)


WAREHOUSE_LOAD_SUMMARY_SQL = f"""{_WITH},
tot AS (
  SELECT date_execution, sum(nb_declarations)::INTEGER AS total_declarations,
         (round_even(sum(total_consumption) * 100, 0) / 100)::DECIMAL(15,2) AS total_consumption_kwh,
         arg_min(categorie_activite, (-avg_consumption_m2, categorie_activite)) AS top_category
  FROM rounded GROUP BY 1
),
rowt AS (
  SELECT date_execution,
         (round_even(sum(consommation_declaree::DECIMAL(38,6))::DOUBLE / count(*) * 100, 0) / 100)::DECIMAL(15,2)
           AS avg_consumption_kwh,
         count(*)::INTEGER AS rows_processed
  FROM usable GROUP BY 1
),
new AS (
  SELECT t.date_execution, total_declarations, total_consumption_kwh, avg_consumption_kwh, top_category,
         rows_processed
  FROM tot t JOIN rowt USING (date_execution) WHERE t.date_execution = DATE '2025-03-04'
)
SELECT * FROM summary_history WHERE date_execution NOT IN (SELECT date_execution FROM new)
UNION ALL
SELECT n.date_execution, n.total_declarations, n.total_consumption_kwh, n.avg_consumption_kwh, n.top_category,
       n.rows_processed, s.quality_ratio, s.pipeline_duration_s
FROM new n LEFT JOIN summary_history s USING (date_execution)"""


def quality_ratio_history(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Fill ``quality_ratio`` of the stored summaries from each snapshot's valid share."""
    root = copy_history(spark, tables_dir, "summary_history", target_dir)
    snapshots, rows = current_with_size(spark, tables_dir)
    ratios = Q.valid_counts(snapshots, Q.DEFAULT_RULES, rows=rows)
    stored = W.read_table_at(spark, root, W.SUMMARY_SCHEMA).select(W.DATE)
    updates = ratios.join(stored, W.DATE, "left_semi").select(
        W.DATE, W.ratio_to_storage(F.col("valid_ratio")).alias("quality_ratio")
    )
    W.upsert_summaries(spark, root, updates.checkpoint(eager=True), update=("quality_ratio",))
    return W.read_table_at(spark, root, W.SUMMARY_SCHEMA)


QUALITY_RATIO_HISTORY_SQL = f"""WITH {CURRENT_SQL},
f AS (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur),
r AS (SELECT date_execution, round(count_if(ok) / count(*), 4)::DECIMAL(5,4) AS ratio FROM f GROUP BY 1)
SELECT s.date_execution, total_declarations, total_consumption_kwh, avg_consumption_kwh, top_category,
       rows_processed, coalesce(r.ratio, s.quality_ratio) AS quality_ratio, pipeline_duration_s
FROM summary_history s LEFT JOIN r USING (date_execution)"""


def backfill_all_snapshots(
    spark: SparkSession, tables_dir: str, rule_set_name: str = "default", target_dir: str | None = None
) -> DataFrame:
    """Recompute and load the KPIs of every stored snapshot that passes its gate.

    All dates are gated in one aggregate and all passing dates' KPIs are computed
    in one more, each date on its own snapshot; the upsert then rewrites only the
    passing dates. Failing dates and dates without a snapshot keep their rows.
    """
    return _backfill(spark, tables_dir, *current_with_size(spark, tables_dir), rule_set_name, target_dir)


def _passing_kpis(spark, tables_dir, snapshots, rows, rule_set_name) -> tuple[DataFrame, DataFrame]:
    """The run dates whose snapshot passes its gate, and their rounded category KPIs."""
    from wattlake.plans.quality_queries import rule_set

    rules = rule_set(spark, tables_dir, rule_set_name)
    counts = Q.valid_counts(snapshots, rules, rows=rows)
    _, passed = Q.gate_columns(F.col("valid_ratio"), rules.threshold)
    passing = counts.where(passed).select(W.DATE)
    return passing, K.category_kpis(snapshots.join(passing, W.DATE, "left_semi"))


def _backfill(spark, tables_dir, snapshots, rows, rule_set_name, target_dir):
    root = copy_history(spark, tables_dir, "kpi_history", target_dir)
    load_kpis(spark, root, _passing_kpis(spark, tables_dir, snapshots, rows, rule_set_name)[1])
    return W.read_table_at(spark, root, W.KPI_SCHEMA)


def warehouse_drift(spark: SparkSession, tables_dir: str, rule_set_name: str = "default") -> DataFrame:
    """Stored category KPIs that differ from what a full backfill would load.

    Only dates whose snapshot passes its gate are audited. A row is ``missing`` when it is
    not stored, an ``orphan`` when the snapshot yields no such category, and ``stale`` when
    any of its five values differs.
    """
    passing, rounded = _passing_kpis(spark, tables_dir, *current_with_size(spark, tables_dir), rule_set_name)
    expected = W.to_storage(W.kpi_candidates(rounded), W.KPI_SCHEMA)
    stored = read_table(spark, tables_dir, "kpi_history").join(passing, W.DATE, "left_semi")
    stored = stored.select(*[F.col(f.name).cast(f.dataType) for f in W.KPI_SCHEMA.fields])
    keys, values = list(W.KPI_KEYS), [f.name for f in W.KPI_SCHEMA.fields if f.name not in W.KPI_KEYS]

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(*keys, F.struct(*values).alias(name))

    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "orphan")
        .when(~F.col("stored").eqNullSafe(F.col("expected")), "stale")
    )
    both = side("stored", stored).join(side("expected", expected), keys, "full").withColumn("status", status)
    return both.where("status IS NOT NULL").select(
        *keys,
        "status",
        F.col("stored.total_consumption").alias("stored_consumption"),
        F.col("expected.total_consumption").alias("expected_consumption"),
        F.col("stored.avg_consumption_m2").alias("stored_intensity"),
        F.col("expected.avg_consumption_m2").alias("expected_intensity"),
    )


BACKFILL_ALL_SNAPSHOTS_SQL = _load_kpis_sql(
    f"""date_execution IN (
  SELECT date_execution FROM (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur)
  GROUP BY 1 HAVING count_if(ok) / count(*) >= 0.95)"""
)


WAREHOUSE_DRIFT_SQL = f"""{_WITH}, {_PROJECTED},
ok AS (SELECT date_execution FROM (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur)
       GROUP BY 1 HAVING count_if(ok) / count(*) >= 0.95),
e AS (SELECT * FROM projected WHERE date_execution IN (FROM ok)),
s AS (SELECT * FROM kpi_history WHERE date_execution IN (FROM ok))
SELECT date_execution, activity_category,
       CASE WHEN s.nb IS NULL THEN 'missing' WHEN e.nb IS NULL THEN 'orphan' ELSE 'stale' END AS status,
       s.total_consumption AS stored_consumption, e.total_consumption AS expected_consumption,
       s.avg_consumption_m2 AS stored_intensity, e.avg_consumption_m2 AS expected_intensity
FROM (SELECT *, 1 AS nb FROM s) s FULL JOIN (SELECT *, 1 AS nb FROM e) e USING (date_execution, activity_category)
WHERE (s.nb, s.nb_declarations, s.total_surface_m2, s.total_consumption, s.avg_consumption, s.avg_consumption_m2)
  IS DISTINCT FROM
  (e.nb, e.nb_declarations, e.total_surface_m2, e.total_consumption, e.avg_consumption, e.avg_consumption_m2)"""


def refresh_changed_dates(
    spark: SparkSession,
    tables_dir: str,
    since: str = "2025-03-08 00:00:00",
    rule_set_name: str = "default",
    target_dir: str | None = None,
) -> DataFrame:
    """Backfill only the run dates with a landing after ``since`` (a UTC time).

    The changed dates come from the landing list (one row per landing); the
    snapshots of other dates are neither read nor rewritten. Each changed date
    is gated and, when it passes, upserted as the full backfill would.
    """
    from wattlake.operators.snapshots import changed_dates_since

    records_df = records(spark, tables_dir)
    changed = [str(r[0]) for r in changed_dates_since(records_df, since).select(W.DATE).collect()]
    dates = [F.lit(d).cast("date") for d in changed]
    touched = F.col(W.DATE).isin(dates) if dates else F.lit(False)
    return _backfill(spark, tables_dir, *sized_snapshot(records_df.where(touched)), rule_set_name, target_dir)


REFRESH_CHANGED_DATES_SQL = _load_kpis_sql(
    f"""date_execution IN (
  SELECT date_execution FROM (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur)
  GROUP BY 1 HAVING count_if(ok) / count(*) >= 0.95)
  AND date_execution IN (SELECT date_execution FROM consumption_records
                         WHERE landed_at > TIMESTAMPTZ '2025-03-08 00:00:00+00')"""
)
