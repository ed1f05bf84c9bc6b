"""Queries over landed CSV files and their ingestion into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import landing as L
from wattlake.operators import quality as Q
from wattlake.plans.common import current
from wattlake.sources.landed_csv import CSV_COLUMNS, header_fields, landed_records, select_columns
from wattlake.sources.lake import DATE, LANDED, SOURCE, read_lake, write_snapshots
from wattlake.sources.tables import read_table
from wattlake.sources.workspace import work_dir

# Columns of an ingested snapshot row returned to callers.
INGEST_COLUMNS = (
    "date_execution",
    "source_file",
    "landed_at",
    "annee_consommation",
    "meta_categorie_activite",
    "categorie_activite",
    "sous_categorie_activite",
    "nombre_declaration",
    "surface_declaree",
    "consommation_declaree",
    "date_releve",
    "code_departement",
)


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_files")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every landed CSV file under normalised column names."""
    return select_columns(landed_records(_landed(spark, tables_dir)), ("file_name",))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file's header fields, normalised, with name collisions flagged."""
    return L.normalized_headers(_landed(spark, tables_dir))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed column's type inferred from all of its values."""
    return L.infer_column_types(_landed(spark, tables_dir))


def unparsable_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and measure column: values the read turns into NULL, with an example."""
    return L.unparsable_measures(_landed(spark, tables_dir))


def dq_required_columns(spark: SparkSession, tables_dir: str, rule_set_name: str = "default") -> DataFrame:
    """Critical columns of a rule set missing from each landed file's header."""
    from wattlake.plans.quality_queries import rule_set

    rules = rule_set(spark, tables_dir, rule_set_name)
    return L.missing_required(_landed(spark, tables_dir), rules.critical)


def parsed_snapshot_rows(landed: DataFrame, extra_names=()) -> DataFrame:
    """Lake rows of landed files: run date, source file, landing time and every column.

    Known columns get their CSV types; other header names (``extra_names``) are
    kept as text, so that the snapshot holds every column of the file.
    """
    recs = landed_records(landed)
    known = {n for n, _ in CSV_COLUMNS}
    extra = [(n, "string") for n in extra_names if n not in known]
    cols = [c for c in CSV_COLUMNS if c[0] != "commentaire" or "commentaire" in extra_names] + extra
    ident = recs.select(
        F.col("run_date").cast("date").alias(DATE),
        F.col("file_name").alias(SOURCE),
        F.col("landed_at").alias(LANDED),
        "names",
        "fields",
    )
    return select_columns(ident, (DATE, SOURCE, LANDED), cols)


def header_names(landed: DataFrame) -> list[str]:
    """Distinct normalised header names over the files (schema metadata)."""
    return sorted(r[0] for r in header_fields(landed).select("name").distinct().collect())


class HeaderCollisionError(ValueError):
    """Two header fields of a landed file normalise to the same column name."""


def colliding_files(landed: DataFrame) -> list[str]:
    """Landed files whose normalised header repeats a name (at most one row each)."""
    hit = L.normalized_headers(landed).where("collides").select("file_name").distinct()
    return sorted(r[0] for r in hit.collect())


def ingest(spark: SparkSession, landed: DataFrame, lake_root: str) -> dict:
    """Parse landed files and write each run date's snapshot, replacing that date.

    A file whose header repeats a name is rejected before anything is written.
    Returns the written dates and row count, observed during the write.
    """
    bad = colliding_files(landed)
    if bad:
        raise HeaderCollisionError("header names collide in " + ", ".join(bad))
    extra = [n for n in header_names(landed) if n not in {c for c, _ in CSV_COLUMNS} or n == "commentaire"]
    rows = parsed_snapshot_rows(landed, extra)
    dates = [str(r[0]) for r in landed.select(F.col("run_date").cast("string")).distinct().collect()]
    return write_snapshots(rows, lake_root, dates)


def ingest_landed_files(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Ingest every landed file into dated lake snapshots and return the rows written.

    The per-date extract counts are written beside the lake as ``_rows_extracted``.
    """
    lake = lake_dir or work_dir(spark, "lake")
    ingest(spark, _landed(spark, tables_dir), lake)
    written = read_lake(spark, lake)
    written.groupBy(DATE).agg(F.count(F.lit(1)).alias("rows_extracted")).write.mode("overwrite").parquet(
        f"{lake}_rows_extracted"
    )
    return written.select(*INGEST_COLUMNS)


def snapshot_replace(
    spark: SparkSession, tables_dir: str, ds: str = "2025-03-10", lake_dir: str | None = None
) -> DataFrame:
    """Seed a lake with the current snapshots, replace run date ``ds`` from its landed files.

    Returns rows and distinct source files per date of the lake afterwards.
    """
    lake = lake_dir or work_dir(spark, "lake")
    seed = current(spark, tables_dir).withColumn("nombre_declaration", F.col("nombre_declaration").cast("double"))
    write_snapshots(seed, lake)
    landed = _landed(spark, tables_dir).where(F.col("run_date") == F.lit(ds).cast("date"))
    bad = colliding_files(landed)
    if bad:
        raise HeaderCollisionError("header names collide in " + ", ".join(bad))
    extra = [n for n in header_names(landed) if n not in {c for c, _ in CSV_COLUMNS} or n == "commentaire"]
    write_snapshots(parsed_snapshot_rows(landed, extra), lake, [ds])
    return (
        read_lake(spark, lake)
        .groupBy(DATE)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.countDistinct(SOURCE).cast("bigint").alias("source_files"))
    )


def landed_quality_ratio(spark: SparkSession, tables_dir: str, rule_set_name: str = "default") -> DataFrame:
    """Gate every run date's landed files (as one snapshot) before they reach the lake."""
    from wattlake.plans.quality_queries import rule_set

    rules = rule_set(spark, tables_dir, rule_set_name)
    landed = _landed(spark, tables_dir)
    rows = parsed_snapshot_rows(landed).withColumnRenamed(DATE, "run_date")
    counts = Q.valid_counts(rows, rules, keys=("run_date",))
    missing = (
        L.missing_required(landed, rules.critical)
        .groupBy("run_date")
        .agg(F.array_sort(F.collect_set("column_name")).alias("missing_columns"))
    )
    dates = landed.select(F.col("run_date").cast("date").alias("run_date")).distinct()
    j = dates.join(counts, "run_date", "left").join(missing, "run_date", "left")
    has_missing = F.coalesce(F.size("missing_columns") > 0, F.lit(False))
    _, passed = Q.gate_columns(F.col("valid_ratio"), rules.threshold)
    return j.select(
        "run_date",
        F.when(~has_missing, F.coalesce("valid_rows", F.lit(0))).cast("bigint").alias("valid_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.when(~has_missing, F.col("valid_ratio")).alias("valid_ratio"),
        F.when(~has_missing, passed).alias("passed"),
        F.coalesce("missing_columns", F.array().cast("array<string>")).alias("missing_columns"),
    )
