"""Per-category energy KPIs of snapshots.

All KPIs come from one aggregate of the usable rows per run date and category
(:func:`category_partials`). It keeps the NULL-category group, whose rows count in
the row totals but in no category, and it holds unrounded sums, so every other
figure is derived from a result of one row per date and category rather than from
another scan of the rows. Every function takes ``keys`` (the run keys, by default
``date_execution``), so one job computes any number of snapshots side by side and
nothing mixes dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wattlake.functions.rounding import round_half_even, round_intensity
from wattlake.sources.lake import SNAPSHOT_KEYS

DATE = "date_execution"
CATEGORY = "categorie_activite"
SURFACE = "surface_declaree"
CONSUMPTION = "consommation_declaree"
DECLARATIONS = "nombre_declaration"
KEYS = (DATE,)


# Measures are summed exactly as decimals, so that a sum, and every rounding of
# it, does not depend on how rows are split into partitions or on their order.
EXACT_SUM_TYPE = "decimal(38,6)"
# Larger measures could overflow the decimal sum; they are summed as doubles.
EXACT_SUM_BOUND = 1e18


def exact_sum(col: Column, times: Column | None = None) -> Column:
    """Sum of a double column: exact over the values that six decimals can hold, plus
    the double sum of the others (very large, infinite, tiny or finer ones).

    With ``times``, a whole number, each value counts that many times.
    """
    return _joined_sum(*_partial_sums(col, times))


def _partial_sums(col: Column, times: Column | None = None) -> tuple[Column, Column]:
    """The two parts of :func:`exact_sum`; each can be added up over partial results."""
    exact = F.when(F.abs(col) < EXACT_SUM_BOUND, col.try_cast(EXACT_SUM_TYPE))
    held = F.coalesce(exact.cast("double") == col, F.lit(False))
    if times is not None:
        exact, col = exact * times, col * times
    return F.sum(F.when(held, exact)), F.sum(F.when(~held, col))


def _joined_sum(exact: Column, rest: Column) -> Column:
    whole = exact.cast("double")
    return F.coalesce(whole + rest, whole, rest)


class NoUsableCategoryError(RuntimeError):
    """A snapshot has no usable row with a category, so it has no KPIs."""


def usable_condition(surface: str = SURFACE, consumption: str = CONSUMPTION) -> Column:
    """Positive area and non-negative consumption, both present (NaN is missing).

    Written as plain comparisons plus ``isnan`` so that the range tests are pushed
    down to the Parquet scan.
    """
    s, c = F.col(surface), F.col(consumption)
    return (s > 0) & (c >= 0) & ~F.isnan(s) & ~F.isnan(c)


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows the KPIs can use; quality rules play no part."""
    return df.where(usable_condition())


def _declarations_value(df: DataFrame) -> Column:
    col = F.col(DECLARATIONS)
    if isinstance(df.schema[DECLARATIONS].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def category_partials(df: DataFrame, keys=KEYS, extra=()) -> DataFrame:
    """Usable-row sums per ``keys`` + category (+ ``extra``), NULL category kept.

    Columns: ``usable_rows``, ``nb_declarations`` (0 when all counts are missing),
    ``total_surface_m2`` and ``total_consumption``.
    """
    decl = _declarations_value(df)
    return (
        usable_rows(df)
        .groupBy(*keys, CATEGORY, *extra)
        .agg(
            F.count(F.lit(1)).alias("usable_rows"),
            F.coalesce(F.sum(decl), F.lit(0)).alias("nb_declarations"),
            exact_sum(F.col(SURFACE)).alias("total_surface_m2"),
            exact_sum(F.col(CONSUMPTION)).alias("total_consumption"),
        )
    )


def kpi_by_category(df: DataFrame, keys=KEYS, extra=()) -> DataFrame:
    """Unrounded per-category KPIs; NULL-category rows join no group."""
    return _named_kpis(category_partials(df, keys, extra), keys, extra)


def _named_kpis(partials: DataFrame, keys, extra=()) -> DataFrame:
    return partials.where(F.col(CATEGORY).isNotNull()).select(
        *keys,
        CATEGORY,
        *extra,
        F.col("usable_rows").cast("bigint").alias("usable_rows"),
        F.col("nb_declarations").cast("bigint").alias("nb_declarations"),
        F.col("total_surface_m2").cast("double").alias("total_surface_m2"),
        F.col("total_consumption").cast("double").alias("total_consumption"),
        (F.col("total_consumption").cast("double") / F.col("usable_rows")).alias("avg_consumption"),
    )


def landing_partials(records: DataFrame) -> DataFrame:
    """Sums per landing and category that can be added up when a landing comes in several parts.

    Landings without a usable row are kept, since they replace earlier ones all the same.
    """
    usable = usable_condition()
    sums = {"nb_declarations": F.sum(F.when(usable, _declarations_value(records)))}
    for name in (SURFACE, CONSUMPTION):
        sums[f"{name}_exact"], sums[f"{name}_rest"] = _partial_sums(F.when(usable, F.col(name)))
    return records.groupBy(*SNAPSHOT_KEYS, CATEGORY).agg(
        F.count_if(usable).alias("usable_rows"), *[total.alias(name) for name, total in sums.items()]
    )


def kpis_of_landings(partials: DataFrame, keys=KEYS) -> DataFrame:
    """What :func:`kpi_by_category` gives for the rows behind :func:`landing_partials`."""
    totals = partials.where("usable_rows > 0").groupBy(*keys, CATEGORY).agg(
        F.sum("usable_rows").alias("usable_rows"),
        F.coalesce(F.sum("nb_declarations"), F.lit(0)).alias("nb_declarations"),
        *[
            _joined_sum(F.sum(f"{name}_exact"), F.sum(f"{name}_rest")).alias(total)
            for name, total in ((SURFACE, "total_surface_m2"), (CONSUMPTION, "total_consumption"))
        ],
    )
    return _named_kpis(totals, keys)


def with_intensity(kpi: DataFrame) -> DataFrame:
    """Add ``intensity_4dp`` and ``intensity_2dp`` from the unrounded sums."""
    four, two = round_intensity(F.col("total_consumption"), F.col("total_surface_m2"))
    return kpi.withColumns({"intensity_4dp": four, "intensity_2dp": two})


def rounded_kpis(kpi: DataFrame, keys=KEYS, extra=(), keep_rows: bool = False) -> DataFrame:
    """The reported category KPIs: amounts to 2 decimals, intensity to 4 then 2."""
    _, two = round_intensity(F.col("total_consumption"), F.col("total_surface_m2"))
    cols = [*keys, CATEGORY, *extra]
    if keep_rows:
        cols.append("usable_rows")
    return kpi.select(
        *cols,
        "nb_declarations",
        round_half_even(F.col("total_surface_m2"), 2).alias("total_surface_m2"),
        round_half_even(F.col("total_consumption"), 2).alias("total_consumption"),
        round_half_even(F.col("avg_consumption"), 2).alias("avg_consumption"),
        two.alias("avg_consumption_m2"),
    )


def category_kpis(df: DataFrame, keys=KEYS) -> DataFrame:
    """Rounded per-category KPIs of every snapshot in ``df``."""
    return rounded_kpis(kpi_by_category(df, keys), keys)


def row_totals(partials: DataFrame, keys=KEYS) -> DataFrame:
    """Mean consumption and count over all usable rows, NULL category included."""
    return partials.groupBy(*keys).agg(
        round_half_even(exact_sum(F.col("total_consumption")) / F.sum("usable_rows"), 2).alias(
            "avg_consumption_kwh"
        ),
        F.sum("usable_rows").cast("bigint").alias("rows_processed"),
    )


def top_by_intensity(rounded: DataFrame, keys=KEYS, intensity: str = "avg_consumption_m2") -> DataFrame:
    """The category with the highest rounded intensity; ties to the smallest name."""
    order = F.struct(-F.col(intensity), F.col(CATEGORY))
    return rounded.groupBy(*keys).agg(
        F.min_by(F.col(CATEGORY), order).alias("top_energy_category"),
        F.max(F.col(intensity)).alias("intensity"),
    )


def category_totals(rounded: DataFrame, keys=KEYS) -> DataFrame:
    """Totals of the rounded category rows, re-rounded to remove float noise."""
    return rounded.groupBy(*keys).agg(
        F.sum("nb_declarations").cast("bigint").alias("total_declarations"),
        round_half_even(F.sum("total_consumption"), 2).alias("total_consumption_kwh"),
        F.count(F.lit(1)).cast("bigint").alias("nb_categories"),
    )


def kpis_from_partials(partials: DataFrame, keys=KEYS) -> DataFrame:
    """Rounded category KPIs from :func:`category_partials` (NULL category dropped)."""
    named = partials.where(F.col(CATEGORY).isNotNull())
    kpi = named.select(
        *keys,
        CATEGORY,
        F.col("nb_declarations").cast("bigint").alias("nb_declarations"),
        F.col("total_surface_m2").cast("double").alias("total_surface_m2"),
        F.col("total_consumption").cast("double").alias("total_consumption"),
        (F.col("total_consumption").cast("double") / F.col("usable_rows")).alias("avg_consumption"),
    )
    return rounded_kpis(kpi, keys)


def summary_from_partials(partials: DataFrame, keys=KEYS) -> DataFrame:
    """Daily summaries from :func:`category_partials`; see :func:`daily_summary`.

    One aggregate makes every field: the category figures from the rounded KPIs of the
    named categories, the row figures from all partials. Snapshots with no named
    category have no summary.
    """
    named = F.col(CATEGORY).isNotNull()
    _, intensity = round_intensity(F.col("total_consumption"), F.col("total_surface_m2"))
    order = F.struct((-intensity).alias("i"), F.col(CATEGORY))
    consumption = round_half_even(F.col("total_consumption"), 2)
    summary = partials.groupBy(*keys).agg(
        F.sum(F.when(named, F.col("nb_declarations"))).cast("bigint").alias("total_declarations"),
        round_half_even(F.sum(F.when(named, consumption)), 2).alias("total_consumption_kwh"),
        round_half_even(exact_sum(F.col("total_consumption")) / F.sum("usable_rows"), 2).alias("avg_consumption_kwh"),
        F.min_by(F.col(CATEGORY), F.when(named, order)).alias("top_energy_category"),
        F.count(CATEGORY).cast("bigint").alias("nb_categories"),
        F.sum("usable_rows").cast("bigint").alias("rows_processed"),
    )
    return summary.where(F.col("nb_categories") > 0)


def daily_summary(df: DataFrame, keys=KEYS) -> DataFrame:
    """One summary row per snapshot from one scan of its usable rows.

    Category figures (totals, top category, count) exclude NULL-category rows;
    the mean consumption and the row count include them.
    """
    return summary_from_partials(category_partials(df, keys), keys)


def top_n_categories(rounded: DataFrame, n: int = 5, keys=KEYS) -> DataFrame:
    """Per key, the ``n`` highest rounded intensities with their rank.

    The window runs over the per-category rows (one per date and category), which
    stay small whatever the row count.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("avg_consumption_m2").desc(), F.col(CATEGORY))
    ranked = rounded.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        *keys, "rank", CATEGORY, "avg_consumption_m2", "nb_declarations"
    )
