"""The KPI and summary history tables: storage types, constraints and upserts.

Both tables are Parquet datasets partitioned by run date. An upsert rewrites only
the run dates it touches (dynamic partition overwrite): it reads those partitions,
replaces the rows whose key is new, keeps every other row, and writes the
partitions back. Upserts never delete: a category missing from a rerun keeps its
old row. Loading the same rows twice leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

DATE = "date_execution"
CATEGORY = "activity_category"
KPI_KEYS = (DATE, CATEGORY)
MAX_TEXT = 255
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

KPI_SCHEMA = StructType(
    [
        StructField(DATE, DateType(), False),
        StructField(CATEGORY, StringType(), False),
        StructField("nb_declarations", IntegerType()),
        StructField("total_surface_m2", DecimalType(15, 2)),
        StructField("total_consumption", DecimalType(15, 2)),
        StructField("avg_consumption", DecimalType(15, 2)),
        StructField("avg_consumption_m2", DecimalType(15, 4)),
    ]
)

SUMMARY_SCHEMA = StructType(
    [
        StructField(DATE, DateType(), False),
        StructField("total_declarations", IntegerType()),
        StructField("total_consumption_kwh", DecimalType(15, 2)),
        StructField("avg_consumption_kwh", DecimalType(15, 2)),
        StructField("top_category", StringType()),
        StructField("rows_processed", IntegerType()),
        StructField("quality_ratio", DecimalType(5, 4)),
        StructField("pipeline_duration_s", IntegerType()),
    ]
)
# Columns the daily load owns in the summary table; the others keep their values.
SUMMARY_LOAD_COLUMNS = (
    "total_declarations",
    "total_consumption_kwh",
    "avg_consumption_kwh",
    "top_category",
    "rows_processed",
)

KPI_AMOUNTS = ("total_surface_m2", "total_consumption", "avg_consumption")


class ConstraintViolation(ValueError):
    """Rows bound for a warehouse table break its key, length or range constraints."""


def _limit(dtype: DecimalType) -> float:
    return float(10 ** (dtype.precision - dtype.scale))


def kpi_candidates(rounded: DataFrame) -> DataFrame:
    """Rounded category KPIs under the warehouse names, before any cast."""
    return rounded.select(
        F.col(DATE).cast("date").alias(DATE),
        F.col("categorie_activite").alias(CATEGORY),
        F.col("nb_declarations"),
        *[F.col(c).cast("double").alias(c) for c in KPI_AMOUNTS],
        F.col("avg_consumption_m2").cast("double").alias("avg_consumption_m2"),
    )


def kpi_violations(candidates: DataFrame) -> DataFrame:
    """One row per (date, category, rule) that a candidate row breaks.

    Rules: ``null_key``, ``category_length``, ``count_range``, ``decimal_range``
    and ``duplicate_key``. Amounts are checked against the integer digits of
    their decimal type (1e13 for the amounts, 1e11 for the intensity).
    """
    checks = [
        ("null_key", F.col(DATE).isNull() | F.col(CATEGORY).isNull()),
        ("category_length", F.coalesce(F.length(CATEGORY) > MAX_TEXT, F.lit(False))),
        (
            "count_range",
            F.coalesce((F.col("nb_declarations") < INT_MIN) | (F.col("nb_declarations") > INT_MAX), F.lit(False)),
        ),
    ]
    out_of_range = F.lit(False)
    for c in [*KPI_AMOUNTS, "avg_consumption_m2"]:
        dtype = KPI_SCHEMA[c].dataType
        v = F.col(c).cast("double")
        out_of_range = out_of_range | F.coalesce(
            (F.abs(v) >= F.lit(_limit(dtype))) | F.isnan(v), F.lit(False)
        )
    checks.append(("decimal_range", out_of_range))
    rows = candidates.select(
        DATE,
        CATEGORY,
        F.explode(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks])).alias("rule"),
    ).where(F.col("rule").isNotNull())
    dup = (
        candidates.groupBy(DATE, CATEGORY)
        .count()
        .where(F.col("count") > 1)
        .select(DATE, CATEGORY, F.lit("duplicate_key").alias("rule"))
    )
    return rows.unionByName(dup).distinct()


def to_storage(candidates: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the table's storage types.

    Integers are truncated toward zero. A value that does not fit its type
    raises rather than becoming NULL or wrapping, whatever the session's ANSI
    setting.
    """
    cols = []
    for f in schema.fields:
        if f.name not in candidates.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, IntegerType):
            bad = (c < INT_MIN) | (c > INT_MAX)
            expr = F.when(bad, F.raise_error(F.lit(f"{f.name} out of int range"))).otherwise(
                F.when(c.isNotNull(), c.cast("double").cast("bigint").cast("int"))
            )
        elif isinstance(f.dataType, DecimalType):
            v = c.cast("double")
            bad = (F.abs(v) >= F.lit(_limit(f.dataType))) | F.isnan(v)
            expr = F.when(bad, F.raise_error(F.lit(f"{f.name} does not fit {f.dataType.simpleString()}"))).otherwise(
                v.cast(f.dataType)
            )
        elif isinstance(f.dataType, StringType):
            expr = F.when(
                F.length(c) > MAX_TEXT, F.raise_error(F.lit(f"{f.name} longer than {MAX_TEXT} characters"))
            ).otherwise(c.cast("string"))
        else:
            expr = c.cast(f.dataType)
        cols.append(expr.alias(f.name))
    return candidates.select(*cols)


def write_table(df: DataFrame, root: str) -> None:
    """Write a whole history table, partitioned by run date."""
    df.write.mode("overwrite").option("compression", "snappy").partitionBy(DATE).parquet(root)


def read_table_at(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a history table back with its storage schema, columns in order."""
    df = spark.read.schema(schema).parquet(root)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _rewrite_dates(rows: DataFrame, root: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(DATE)
        .parquet(root)
    )


def upsert_kpis(spark: SparkSession, root: str, new_rows: DataFrame) -> None:
    """Insert or replace rows on (date, category); rewrite only the touched dates.

    ``new_rows`` must already have the storage types and should be materialised
    (checkpointed) by the caller, as it is read three times. Old rows of the
    touched dates whose key is not new are kept.
    """
    staged = new_rows.select(*[f.name for f in KPI_SCHEMA.fields])
    touched = staged.select(DATE).distinct()
    old = read_table_at(spark, root, KPI_SCHEMA).join(touched, DATE, "left_semi")
    kept = old.join(staged.select(*KPI_KEYS), list(KPI_KEYS), "left_anti")
    # The dynamic overwrite commits only after every task has read the old
    # partitions, so a lost task re-reads them intact.
    _rewrite_dates(kept.unionByName(staged), root)


def upsert_summaries(spark: SparkSession, root: str, new_rows: DataFrame, update=SUMMARY_LOAD_COLUMNS) -> None:
    """Insert, or update the ``update`` columns of, summary rows keyed on date.

    A NULL in a new row overwrites (presence of the row decides, not the value);
    columns outside ``update`` keep their stored values and are NULL on insert.
    ``new_rows`` should be materialised by the caller.
    """
    staged = new_rows.select(DATE, *update)
    old = read_table_at(spark, root, SUMMARY_SCHEMA).join(staged.select(DATE), DATE, "left_semi")
    kept_cols = [f.name for f in SUMMARY_SCHEMA.fields if f.name != DATE and f.name not in update]
    merged = staged.join(old.select(DATE, *kept_cols), DATE, "left")
    out = merged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields])
    _rewrite_dates(out, root)


def rebuild_dates(spark: SparkSession, root: str, base_root: str, new_rows: DataFrame, dates: list[str]) -> None:
    """Set ``dates`` of the KPI table to ``base`` upserted with ``new_rows``.

    ``base_root`` is the table as it stood before a series of provisional loads
    (such as a stream that may see a landing superseded later). Rebuilding a date
    from the base, instead of upserting onto its latest state, drops rows that
    only a superseded landing produced, while rows of the base are never
    deleted. A date without new rows returns to its base rows.
    """
    from wattlake.sources.lake import path_exists
    from wattlake.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    staged = new_rows.select(*[f.name for f in KPI_SCHEMA.fields])
    wanted = [F.lit(d).cast("date") for d in dates]
    base = read_table_at(spark, base_root, KPI_SCHEMA).where(F.col(DATE).isin(wanted))
    kept = base.join(staged.select(*KPI_KEYS), list(KPI_KEYS), "left_anti")
    merged = kept.unionByName(staged).hint("rebalance", DATE).checkpoint(eager=True)
    _rewrite_dates(merged, root)
    present = {str(r[0]) for r in merged.select(DATE).distinct().collect()}
    for folder in [f"{root.rstrip('/')}/{DATE}={d}" for d in sorted(set(dates) - present)]:
        if path_exists(spark, folder):
            merged.where(F.lit(False)).drop(DATE).write.mode("overwrite").parquet(folder)


def check_constraints(candidates: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any candidate row breaks a rule."""
    bad = kpi_violations(candidates).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r[DATE]}/{r[CATEGORY]}: {r['rule']}" for r in bad)
        raise ConstraintViolation(f"KPI rows break table constraints ({shown})")


def summary_candidates(summary: DataFrame) -> DataFrame:
    """A daily summary under the warehouse names (``nb_categories`` left out)."""
    return summary.select(
        F.col(DATE).cast("date").alias(DATE),
        F.col("total_declarations"),
        F.col("total_consumption_kwh"),
        F.col("avg_consumption_kwh"),
        F.col("top_energy_category").alias("top_category"),
        F.col("rows_processed"),
    )


def latest_run(history: DataFrame) -> DataFrame:
    """Rows at the table-wide latest run date (a one-row broadcast join)."""
    latest = history.agg(F.max(DATE).alias(DATE))
    return history.join(F.broadcast(latest), DATE, "left_semi")


def ratio_to_storage(ratio: Column) -> Column:
    """A valid share rounded half away from zero to 4 decimals, as decimal(5,4)."""
    return F.round(ratio.cast("decimal(20,10)"), 4).cast("decimal(5,4)")
