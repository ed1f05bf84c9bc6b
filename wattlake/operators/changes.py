"""What changed between consecutive snapshots: single declarations, and their effect on totals.

Every snapshot is a full copy, so most rows equal one of the snapshot before. Those cancel
out in one aggregate; all that follows works on the few rows that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.kpi import CATEGORY, CONSUMPTION, DATE, DECLARATIONS, SURFACE, exact_sum
from wattlake.operators.snapshots import DATA_COLUMNS, unmatched_rows, with_previous_date
from wattlake.sources.workspace import stored

#: Measures by which a revised declaration may differ, in the order they are tried.
REVISABLE = (CONSUMPTION, SURFACE, DECLARATIONS)


def change_log(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per declaration added, withdrawn or revised since the previous run date.

    A withdrawn and an added row are one revision when they agree in every data column but one
    measure. Among several such rows the smallest old value goes with the smallest new one,
    and so on; missing values come last. Each row is in at most one revision.

    Returns the two dates, ``change``, the data columns (the new ones of a revision), and for
    revisions ``measure``, ``old_value`` and ``new_value``.
    """
    left = stored(unmatched_rows(snapshots, dates), "unmatched-rows")
    found = []
    for measure in REVISABLE:
        others = [DATE, "previous_date", *(c for c in DATA_COLUMNS if c != measure)]
        by_value = Window.partitionBy(*others, "is_new").orderBy(F.col(measure).asc_nulls_last())
        # A struct tells a missing value from a missing row.
        sides = {name: F.max(F.when(side, F.struct(measure))) for name, side in (("new", F.col("is_new")), ("old", ~F.col("is_new")))}
        pairs = left.withColumn("place", F.row_number().over(by_value)).groupBy(*others, "place")
        pairs = stored(pairs.agg(*[side.alias(name) for name, side in sides.items()]), "revisions")
        both = F.col("new").isNotNull() & F.col("old").isNotNull()
        found.append(
            pairs.where(both).select(
                *others[:2], F.lit("revised").alias("change"), *_data_columns(measure, F.col("new")[measure]),
                F.lit(measure).alias("measure"),
                F.col("old")[measure].cast("double").alias("old_value"),
                F.col("new")[measure].cast("double").alias("new_value"),
            )
        )
        one = F.coalesce("new", "old")[measure]
        left = pairs.where(~both).select(*others[:2], *_data_columns(measure, one), F.col("new").isNotNull().alias("is_new"))
    change = F.when(F.col("is_new"), "added").otherwise("withdrawn")
    log = left.select(DATE, "previous_date", change.alias("change"), *DATA_COLUMNS)
    for revisions in found:
        log = log.unionByName(revisions, allowMissingColumns=True)
    return log


def _data_columns(measure: str, value: Column) -> list[Column]:
    return [value.alias(c) if c == measure else F.col(c) for c in DATA_COLUMNS]


def _contribution(surface: Column, consumption: Column) -> Column:
    """The consumption of a usable row with finite measures; 0 for any other row."""
    usable = (surface > 0) & (consumption >= 0) & (surface < float("inf")) & (consumption < float("inf"))
    return F.when(usable, consumption).otherwise(0.0)


def consumption_bridge(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Each category's total consumption before and after, and the changes that lead from one to the other."""
    log = stored(change_log(snapshots, dates), "change-log")
    after = _contribution(F.col(SURFACE), F.col(CONSUMPTION))

    def old(name: str) -> Column:
        return F.when(F.col("measure") == name, F.col("old_value")).otherwise(F.col(name))

    before = _contribution(old(SURFACE), old(CONSUMPTION))
    parts = {"added": after, "withdrawn": after, "revised": after - before}
    effects = log.where(F.col(CATEGORY).isNotNull()).groupBy(DATE, CATEGORY).agg(
        *[exact_sum(F.when(F.col("change") == name, value)).alias(f"{name}_kwh") for name, value in parts.items()]
    )
    finite = (F.col(SURFACE) > 0) & (F.col(CONSUMPTION) >= 0) & (F.col(SURFACE) < float("inf")) & (F.col(CONSUMPTION) < float("inf"))
    totals = stored(
        snapshots.where(finite & F.col(CATEGORY).isNotNull()).groupBy(DATE, CATEGORY).agg(exact_sum(F.col(CONSUMPTION)).alias("kwh")),
        "category-totals",
    )
    steps = with_previous_date(dates).where("previous_date IS NOT NULL")
    current = totals.join(steps, DATE).select(DATE, CATEGORY, F.col("kwh").alias("current_kwh"))
    previous = totals.withColumnRenamed(DATE, "previous_date").join(steps, "previous_date")
    previous = previous.select(DATE, CATEGORY, F.col("kwh").alias("previous_kwh"))
    joined = current.join(previous, [DATE, CATEGORY], "full").join(effects, [DATE, CATEGORY], "left")
    names = ("previous_kwh", "added_kwh", "withdrawn_kwh", "revised_kwh", "current_kwh")
    return joined.select(DATE, CATEGORY, *[F.coalesce(name, F.lit(0.0)).alias(name) for name in names])
