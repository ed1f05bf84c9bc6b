"""Like-for-like comparisons of energy use: departments, years, buildings and reports.

All of them use rows with a finite positive area, a finite consumption of at least 0
and a category. Rows are summed per group first; shares, effects and indices come from
those sums, which stay small whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.kpi import CATEGORY, CONSUMPTION, DATE, SURFACE, category_kpis, exact_sum, usable_rows
from wattlake.operators.snapshots import since_timestamp
from wattlake.sources.lake import LANDED, current_snapshot
from wattlake.sources.workspace import stored

DEPARTMENT = "code_departement"
YEAR = "annee_consommation"

#: The sketch that brackets a median is off by at most one rank in this many.
SKETCH_ACCURACY = 10_000
#: Ranks around the middle that are looked at exactly: ten times that error.
MEDIAN_BRACKET = (0.499, 0.501)


def comparable_rows(snapshots: DataFrame) -> DataFrame:
    """Usable rows with finite amounts and a category."""
    finite = (F.col(SURFACE) < float("inf")) & (F.col(CONSUMPTION) < float("inf"))
    return usable_rows(snapshots).where(finite & F.col(CATEGORY).isNotNull())


def _sums(rows: DataFrame, *groups: str) -> DataFrame:
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("usable_rows"),
        exact_sum(F.col(SURFACE)).alias("area"),
        exact_sum(F.col(CONSUMPTION)).alias("consumption"),
    )


def department_efficiency(snapshots: DataFrame) -> DataFrame:
    """Each department's consumption against what its areas would use at the intensity
    that each activity has over all departments of the snapshot."""
    sums = _sums(comparable_rows(snapshots), DATE, DEPARTMENT, CATEGORY)
    activity = Window.partitionBy(DATE, CATEGORY)
    intensity = F.sum("consumption").over(activity) / F.sum("area").over(activity)
    per_department = (
        sums.withColumn("expected", F.col("area") * intensity)
        .groupBy(DATE, DEPARTMENT)
        .agg(
            F.sum("usable_rows").alias("usable_rows"),
            F.sum("consumption").alias("actual_kwh"),
            F.sum("expected").alias("expected_kwh"),
        )
    )
    index = F.when(F.col("expected_kwh") != 0, F.try_divide("actual_kwh", "expected_kwh"))
    return per_department.withColumn("efficiency_index", index)


def intensity_drivers(snapshots: DataFrame) -> DataFrame:
    """Split each year's change in overall intensity into efficiency and activity mix.

    A category in both years adds its change in intensity at its mean share of the area
    (efficiency) and its change in share at its mean intensity (mix). New and vanished
    categories count as mix. Years whose preceding year has no usable row are left out.
    """
    sums = _sums(comparable_rows(snapshots).where(F.col(YEAR).isNotNull()), DATE, YEAR, CATEGORY)
    # Each sum counts as "now" in its own year and as "before" in the next one.
    roles = F.array(
        F.struct(F.col(YEAR), F.col("area").alias("a1"), F.col("consumption").alias("c1"), _none("a0"), _none("c0")),
        F.struct(
            (F.col(YEAR) + 1).alias(YEAR), _none("a1"), _none("c1"), F.col("area").alias("a0"), F.col("consumption").alias("c0")
        ),
    )
    pairs = (
        sums.select(DATE, CATEGORY, F.explode(roles).alias("r"))
        .groupBy(DATE, F.col(f"r.{YEAR}").alias(YEAR), CATEGORY)
        .agg(*[F.max(f"r.{c}").alias(c) for c in ("a0", "c0", "a1", "c1")])
    )
    year = Window.partitionBy(DATE, YEAR)
    shares = pairs.select(
        "*",
        (F.col("c0") / F.col("a0")).alias("i0"),
        (F.col("c1") / F.col("a1")).alias("i1"),
        (F.col("a0") / F.sum("a0").over(year)).alias("w0"),
        (F.col("a1") / F.sum("a1").over(year)).alias("w1"),
    )
    efficiency = (F.col("w0") + F.col("w1")) / 2 * (F.col("i1") - F.col("i0"))
    mix = F.coalesce(
        (F.col("i0") + F.col("i1")) / 2 * (F.col("w1") - F.col("w0")),
        F.col("w1") * F.col("i1"),
        -F.col("w0") * F.col("i0"),
    )
    return (
        shares.groupBy(DATE, YEAR)
        .agg(
            (F.sum("c1") / F.sum("a1")).alias("intensity"),
            (F.sum("c0") / F.sum("a0")).alias("previous_intensity"),
            F.coalesce(F.sum(efficiency), F.lit(0.0)).alias("efficiency_effect"),
            F.sum(mix).alias("mix_effect"),
        )
        .where("intensity IS NOT NULL AND previous_intensity IS NOT NULL")
    )


def _none(name: str) -> Column:
    return F.lit(None).cast("double").alias(name)


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per ``keys``, as ``median``; also ``rows``, the count.

    A quantile sketch brackets the middle of every group. Values below the bracket are
    only counted; those inside it, about one in 500, are ranked. A group of any size
    therefore needs neither all its values in one task nor a sketch's rounding.
    """
    low, high = MEDIAN_BRACKET
    brackets = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(value, [low, high], SKETCH_ACCURACY).alias("bracket")
    )
    named = brackets.select(*[F.col(k).alias(f"_{k}") for k in keys], "rows", "bracket")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    # Everything below the bracket becomes one entry with no value, which ranks first.
    inside = F.when(F.col(value) >= F.col("bracket")[0], F.col(value))
    counted = (
        rows.join(named, same)
        .where(F.col(value) <= F.col("bracket")[1])
        .groupBy(*keys, "rows", inside.alias("value"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    upto = F.sum("copies").over(Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()))
    middle = [F.floor((F.col("rows") + k) / 2) for k in (1, 2)]
    at = [F.max(F.when((F.col("upto") - F.col("copies") < m) & (m <= F.col("upto")), F.col("value"))) for m in middle]
    ranked = counted.withColumn("upto", upto).groupBy(*keys, "rows").agg(at[0].alias("a"), at[1].alias("b"))
    return ranked.select(*keys, "rows", (F.col("a") + (F.col("b") - F.col("a")) / 2).alias("median"))


def savings_potential(snapshots: DataFrame) -> DataFrame:
    """Energy saved per category if buildings above its median intensity came down to it."""
    rows = comparable_rows(snapshots).select(
        DATE, CATEGORY, SURFACE, CONSUMPTION, (F.col(CONSUMPTION) / F.col(SURFACE)).alias("row_intensity")
    )
    medians = exact_medians(rows.select(DATE, CATEGORY, "row_intensity"), [DATE, CATEGORY], "row_intensity")
    above = F.col("row_intensity") > F.col("median")
    saved = F.greatest(F.col(CONSUMPTION) - F.col("median") * F.col(SURFACE), F.lit(0.0))
    return (
        rows.join(medians, [DATE, CATEGORY])
        .groupBy(DATE, CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("usable_rows"),
            F.first("median").alias("median_intensity"),
            exact_sum(F.col(CONSUMPTION)).alias("total_consumption"),
            exact_sum(F.when(above, saved).otherwise(F.lit(0.0))).alias("savings_kwh"),
        )
    )


def restated_kpis(records: DataFrame, as_of: str) -> DataFrame:
    """Reported category KPIs that later landings changed.

    Compares what a report at ``as_of`` (UTC) showed with the current snapshots. Only run
    dates that had landed by then and landed again later are read.
    """
    then = since_timestamp(as_of)
    landed = records.groupBy(DATE).agg(F.min(LANDED).alias("first"), F.max(LANDED).alias("last"))
    # Stored, the list is known to be small: rows are then picked where they are read, and
    # no task has to take in a whole run date.
    dates = stored(landed.where((F.col("first") <= then) & (F.col("last") > then)).select(DATE), "restated-dates")
    again = records.join(dates, DATE, "left_semi")
    measures = {"declarations": "nb_declarations", "consumption": "total_consumption", "intensity": "avg_consumption_m2"}

    def side(name: str, rows: DataFrame) -> DataFrame:
        kpis = category_kpis(current_snapshot(rows))
        return kpis.select(DATE, CATEGORY, *[F.col(c).alias(f"{name}_{m}") for m, c in measures.items()])

    both = side("old", again.where(F.col(LANDED) <= then)).join(side("new", again), [DATE, CATEGORY], "full")
    same = [F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in measures]
    columns = [f"{name}_{m}" for m in measures for name in ("old", "new")]
    return both.where(~(same[0] & same[1] & same[2])).select(DATE, CATEGORY, *columns)
