"""Trends of energy intensity within a snapshot, and sudden changes between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.rounding import round_half_even
from wattlake.functions.validity import is_missing, parse_date
from wattlake.operators.breakdowns import READING_DATE_FORMATS
from wattlake.operators.comparisons import comparable_rows, exact_medians
from wattlake.operators.kpi import CATEGORY, CONSUMPTION, DATE, SURFACE, exact_sum
from wattlake.operators.quality import DEFAULT_RULES, RuleSet, rule_failures
from wattlake.sources.workspace import stored

#: |z| beyond which a trend is taken for real: 5% chance if there is none.
TREND_Z = 1.96
#: Changes against the baseline that count as sudden.
SHARE_RISE = 0.01
RELATIVE_CHANGE = 0.25


def intensity_trends(snapshots: DataFrame) -> DataFrame:
    """Theil-Sen slope and Mann-Kendall test of each category's monthly energy intensity.

    A month's intensity is its total consumption over its total area, at four decimals; months
    without readings are gaps. ``slope`` is the median change per calendar month over all pairs
    of months, so single outliers don't move it. ``s`` counts rising pairs less falling ones, and
    ``z`` is its distance from 0 in standard deviations, with ties allowed for; beyond 1.96
    the ``trend`` is 'rising' or 'falling', else 'none'.
    """
    day = parse_date(F.col("date_releve"), READING_DATE_FORMATS)
    number = F.year("day") * 12 + F.month("day")
    monthly = (
        comparable_rows(snapshots)
        .withColumn("day", day)
        .where("day IS NOT NULL")
        .groupBy(DATE, CATEGORY, number.alias("month"))
        .agg(round_half_even(exact_sum(F.col(CONSUMPTION)) / exact_sum(F.col(SURFACE)), 4).alias("intensity"))
    )
    # One row per category and month from here on: pairs of months stay few.
    monthly = stored(monthly, "monthly-intensity")
    n, t = F.col("months"), F.col("equal")
    ties = monthly.groupBy(DATE, CATEGORY, "intensity").agg(F.count("*").alias("equal"))
    groups = ties.groupBy(DATE, CATEGORY).agg(
        F.sum("equal").alias("months"), F.sum(t * (t - 1) * (2 * t + 5)).alias("tied")
    )
    later = monthly.select(DATE, CATEGORY, F.col("month").alias("later"), F.col("intensity").alias("after"))
    rise = F.col("after") - F.col("intensity")
    pairs = (
        monthly.join(later, [DATE, CATEGORY])
        .where("later > month")
        .groupBy(DATE, CATEGORY)
        .agg(F.median(rise / (F.col("later") - F.col("month"))).alias("slope"), F.sum(F.signum(rise)).cast("long").alias("s"))
    )
    variance = (n * (n - 1) * (2 * n + 5) - F.col("tied")) / 18
    z = F.when(variance > 0, (F.col("s") - F.signum("s")) / F.sqrt(variance))
    trend = F.when(F.col("z") > TREND_Z, "rising").when(F.col("z") < -TREND_Z, "falling").otherwise("none")
    return (
        groups.join(pairs, [DATE, CATEGORY], "left")
        .withColumn("s", F.coalesce("s", F.lit(0).cast("long")))
        .withColumn("z", z)
        .select(DATE, CATEGORY, "months", "slope", "s", "z", trend.alias("trend"))
    )


def snapshot_metrics(snapshots: DataFrame, dates: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Figures that describe each snapshot: its row count, the medians of its two amounts, and
    the share of rows that fail each quality rule (0 where none does)."""
    failures = stored(rule_failures(snapshots, rules), "rule-failures")
    checks = [("not_null", c) for c in rules.critical] + [("non_negative", c) for c in rules.numeric] + [("unique", "*")]
    every = dates.select(DATE, F.inline(F.array(*[F.struct(F.lit(a).alias("metric"), F.lit(b).alias("column_name")) for a, b in checks])))
    shares = every.join(failures.withColumnRenamed("rule", "metric"), [DATE, "metric", "column_name"], "left")
    metrics = shares.select(DATE, "metric", "column_name", F.coalesce("share", F.lit(0.0)).alias("value"))
    counts = snapshots.groupBy(DATE).agg(F.count("*").cast("double").alias("value"))
    metrics = metrics.unionByName(counts.select(DATE, F.lit("rows").alias("metric"), F.lit("*").alias("column_name"), "value"))
    for column in (SURFACE, CONSUMPTION):
        present = snapshots.where(~is_missing(F.col(column), snapshots.schema[column].dataType))
        median = exact_medians(present.select(DATE, column), [DATE], column)
        metrics = metrics.unionByName(
            median.select(DATE, F.lit("median").alias("metric"), F.lit(column).alias("column_name"), F.col("median").alias("value"))
        )
    return metrics


def sudden_changes(metrics: DataFrame) -> DataFrame:
    """Metrics that differ suddenly from their ``baseline``, the median over all earlier run dates.

    A failing share is sudden when it is more than 0.01 above it, a row count or median when it is
    more than a quarter above or below. Only earlier dates count, so an alert never changes later.
    """
    earlier = Window.partitionBy("metric", "column_name").orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    # One value per run date: a small list even after years of daily runs.
    values = F.array_sort(F.collect_list("value").over(earlier))
    n = F.size("earlier")
    low, high = (F.get("earlier", F.floor((n - k) / 2).cast("int")) for k in (1, 0))
    change = F.col("value") - F.col("baseline")
    sudden = F.when(F.col("metric").isin("rows", "median"), F.abs(change) > RELATIVE_CHANGE * F.abs("baseline"))
    return (
        metrics.withColumn("earlier", values)
        .where(n > 0)
        .withColumn("baseline", (low + high) / 2)
        .where(sudden.otherwise(change > SHARE_RISE))
        .select(DATE, "metric", "column_name", "value", "baseline")
    )
