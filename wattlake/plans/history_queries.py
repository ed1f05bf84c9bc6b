"""Queries over the KPI and summary history tables as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.operators.warehouse import CATEGORY, DATE, latest_run as _latest_run
from wattlake.sources.tables import read_table

TOP5_VIEW = "v_top5_energy_consumers"


def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "kpi_history")


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI history rows of the latest run date of the whole table."""
    return _latest_run(_history(spark, tables_dir))


LATEST_RUN_SQL = """
SELECT * FROM kpi_history WHERE date_execution = (SELECT max(date_execution) FROM kpi_history)
"""

# The top-five view: the latest run date of the whole table, highest intensity
# first (NULL before any number), ties by category.
TOP5_VIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_consumption_m2 DESC NULLS FIRST, activity_category) AS INT) AS rank,
       activity_category, avg_consumption_m2, nb_declarations, total_consumption
FROM {table}
WHERE date_execution = (SELECT max(date_execution) FROM {table})
ORDER BY avg_consumption_m2 DESC NULLS FIRST, activity_category
LIMIT 5
"""


def create_top5_view(spark: SparkSession, history: DataFrame, name: str = TOP5_VIEW) -> DataFrame:
    """Register the top-five view over ``history`` and return it.

    The maximum date is an uncorrelated scalar subquery, so the filter is
    evaluated once; the sort and limit become a top-k without a full sort.
    """
    source = f"{name}_source"
    history.createOrReplaceTempView(source)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {TOP5_VIEW_SQL.format(table=source)}")
    return spark.table(name)


def latest_top5_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most energy-intensive categories of the latest run date, as a view."""
    return create_top5_view(spark, _history(spark, tables_dir))


LATEST_TOP5_VIEW_SQL = TOP5_VIEW_SQL.format(table="kpi_history")


def monthly_evolution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's stored intensity per month, from the month's last run date.

    Snapshots are full copies, so a month is represented by its last run date,
    never by a sum of daily copies. The previous calendar month is found by a
    self-join on the shifted month, so a gap gives NULL.
    """
    h = _history(spark, tables_dir)
    month = F.trunc(F.col(DATE), "month")
    last = h.groupBy(CATEGORY, month.alias("month")).agg(
        F.max(DATE).alias("as_of"),
        F.max_by("avg_consumption_m2", DATE).alias("avg_consumption_m2"),
        F.max_by("total_consumption", DATE).alias("total_consumption"),
    )
    prev = last.select(
        F.col(CATEGORY).alias("_c"),
        F.add_months("month", 1).alias("_m"),
        F.col("avg_consumption_m2").alias("previous_m2"),
    )
    j = last.join(prev, (last[CATEGORY] == prev["_c"]) & (last["month"] == prev["_m"]), "left")
    return j.select(
        CATEGORY,
        "month",
        "as_of",
        "avg_consumption_m2",
        "total_consumption",
        "previous_m2",
        (F.col("avg_consumption_m2") - F.col("previous_m2")).alias("change_m2"),
    )


MONTHLY_EVOLUTION_HISTORY_SQL = """
WITH r AS (
  SELECT *, date_trunc('month', date_execution)::DATE AS month,
         row_number() OVER (PARTITION BY activity_category, date_trunc('month', date_execution)
                            ORDER BY date_execution DESC) AS rn
  FROM kpi_history
), m AS (
  SELECT activity_category, month, date_execution AS as_of, avg_consumption_m2, total_consumption
  FROM r WHERE rn = 1
)
SELECT a.activity_category, a.month, a.as_of, a.avg_consumption_m2, a.total_consumption,
       b.avg_consumption_m2 AS previous_m2, a.avg_consumption_m2 - b.avg_consumption_m2 AS change_m2
FROM m a LEFT JOIN m b
  ON a.activity_category = b.activity_category AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""


def category_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with its intensity rank on its date and on its previous run.

    Windows run per date (one row per category) and per category (one row per
    run date), both bounded by the table's grain, not by the data volume behind it.
    """
    h = _history(spark, tables_dir)
    by_date = Window.partitionBy(DATE).orderBy(F.col("avg_consumption_m2").desc_nulls_first(), F.col(CATEGORY))
    ranked = h.select(DATE, CATEGORY, "avg_consumption_m2", F.row_number().over(by_date).cast("int").alias("rank"))
    by_cat = Window.partitionBy(CATEGORY).orderBy(DATE)
    return ranked.select(
        DATE,
        CATEGORY,
        "rank",
        "avg_consumption_m2",
        F.lag(DATE).over(by_cat).alias("previous_date"),
        F.lag("rank").over(by_cat).alias("previous_rank"),
        F.lag("avg_consumption_m2").over(by_cat).alias("previous_m2"),
        (F.col("avg_consumption_m2") - F.lag("avg_consumption_m2").over(by_cat)).alias("change_m2"),
    )


CATEGORY_RANK_HISTORY_SQL = """
WITH r AS (
  SELECT date_execution, activity_category, avg_consumption_m2,
         row_number() OVER (PARTITION BY date_execution
                            ORDER BY avg_consumption_m2 DESC NULLS FIRST, activity_category)::INTEGER AS rank
  FROM kpi_history
)
SELECT date_execution, activity_category, rank, avg_consumption_m2,
       lag(date_execution) OVER w AS previous_date, lag(rank) OVER w AS previous_rank,
       lag(avg_consumption_m2) OVER w AS previous_m2,
       avg_consumption_m2 - lag(avg_consumption_m2) OVER w AS change_m2
FROM r WINDOW w AS (PARTITION BY activity_category ORDER BY date_execution)
"""


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose stored summary disagrees with the stored category rows."""
    h = _history(spark, tables_dir)
    s = read_table(spark, tables_dir, "summary_history")
    order = F.when(F.col("avg_consumption_m2").isNotNull(), F.struct(-F.col("avg_consumption_m2"), F.col(CATEGORY)))
    k = h.groupBy(DATE).agg(
        F.sum("nb_declarations").cast("bigint").alias("kpi_declarations"),
        F.sum("total_consumption").alias("kpi_consumption"),
        F.min_by(CATEGORY, order).alias("kpi_top"),
    )
    j = k.join(s.select(DATE, "total_declarations", "total_consumption_kwh", "top_category"), DATE, "full_outer")
    differs = (
        ~F.col("kpi_declarations").eqNullSafe(F.col("total_declarations").cast("bigint"))
        | ~F.col("kpi_consumption").eqNullSafe(F.col("total_consumption_kwh"))
        | ~F.col("kpi_top").eqNullSafe(F.col("top_category"))
    )
    return j.where(differs).select(
        DATE,
        "kpi_declarations",
        "total_declarations",
        F.col("kpi_consumption").cast("decimal(25,2)").alias("kpi_consumption"),
        "total_consumption_kwh",
        "kpi_top",
        "top_category",
    )


SUMMARY_RECONCILIATION_SQL = """
WITH k AS (
  SELECT date_execution, sum(nb_declarations)::BIGINT AS kpi_declarations,
         sum(total_consumption)::DECIMAL(25,2) AS kpi_consumption,
         arg_min(activity_category, (-avg_consumption_m2, activity_category))
           FILTER (WHERE avg_consumption_m2 IS NOT NULL) AS kpi_top
  FROM kpi_history GROUP BY 1
)
SELECT coalesce(k.date_execution, s.date_execution) AS date_execution, kpi_declarations, total_declarations,
       kpi_consumption, total_consumption_kwh, kpi_top, top_category
FROM k FULL OUTER JOIN summary_history s ON k.date_execution = s.date_execution
WHERE kpi_declarations IS DISTINCT FROM total_declarations
   OR kpi_consumption IS DISTINCT FROM total_consumption_kwh
   OR kpi_top IS DISTINCT FROM top_category
"""
