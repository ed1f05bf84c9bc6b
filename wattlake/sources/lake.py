"""The Parquet lake of dated snapshots.

Every run date holds a full copy of the published file, not a delta. A date can be
landed several times (a stopped write followed by a full one, or a late rerun), so
the *current snapshot* of a date is the rows of the latest ``landed_at`` of each of
its source files.  Superseded landings are never mixed in.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattlake.sources.workspace import stored

DATE = "date_execution"
SOURCE = "source_file"
LANDED = "landed_at"
SNAPSHOT_KEYS = (DATE, SOURCE, LANDED)

# Columns of a stored snapshot row, in order.
RECORD_COLUMNS = (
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
    "zone_climatique",
)


# Column types of a lake that holds no snapshot yet.
_LAKE_SCHEMA = (
    "source_file string, landed_at timestamp, annee_consommation bigint, meta_categorie_activite string, "
    "categorie_activite string, sous_categorie_activite string, nombre_declaration double, surface_declaree double, "
    "consommation_declaree double, date_releve string, code_departement string, date_execution date"
)


class MissingSnapshotError(RuntimeError):
    """Raised when a run date has no stored snapshot."""


def landings(records: DataFrame) -> DataFrame:
    """One row per landing (date, source file, landed_at) with its row count.

    The aggregate is partial-combined per task, so even a landing that holds a
    third of all rows reduces to one row before the shuffle.
    """
    return records.groupBy(DATE, SOURCE, LANDED).agg(F.count(F.lit(1)).alias("rows"))


def latest_landings(records: DataFrame) -> DataFrame:
    """The latest landed_at of every (date, source file), from a scan of those three columns.

    ``rows`` counts the rows of all its landings. The list is stored right away, so that the
    plans that join it know how small it is.
    """
    latest = records.groupBy(DATE, SOURCE).agg(F.max(LANDED).alias(LANDED), F.count(F.lit(1)).alias("rows"))
    return stored(latest, "latest-landings")


def current_snapshot(records: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Keep the rows of the latest landing of each (date, source file).

    ``latest`` is what :func:`latest_landings` returns for these records, if it is already
    at hand. It has one row per file and date and is broadcast while it is small, so the
    records are filtered where they are read and never shuffled. A list beyond the
    session's broadcast limit is joined by sorting, with hot files split. No window is
    used: a window would send a whole file to one task.
    """
    return records.join(latest_landings(records) if latest is None else latest, list(SNAPSHOT_KEYS), "left_semi")


def sized_snapshot(records: DataFrame) -> tuple[DataFrame, int]:
    """The current snapshots, and how many rows they have at most.

    The number counts superseded landings too; it comes from the list of landings, without
    another scan.
    """
    latest = latest_landings(records)
    return current_snapshot(records, latest), latest.agg(F.sum("rows")).first()[0] or 0


def snapshot_of(records: DataFrame, ds: str) -> DataFrame:
    """The current snapshot of one run date; the filter reaches the Parquet scan."""
    day = records.where(F.col(DATE) == F.lit(ds).cast("date"))
    return current_snapshot(day)


def require_rows(df: DataFrame, what: str) -> None:
    """Raise :class:`MissingSnapshotError` when ``df`` has no row."""
    if df.isEmpty():
        raise MissingSnapshotError(f"missing snapshot: {what}")


def write_snapshots(
    rows: DataFrame,
    lake_root: str,
    dates: Iterable[str] = (),
) -> dict:
    """Write rows as Snappy Parquet partitioned by run date, replacing those dates.

    Dynamic partition overwrite replaces exactly the dates present in ``rows``
    and leaves every other date untouched. Dates listed in ``dates`` that get no
    row are replaced by an empty partition, so a rerun with an empty file empties
    its date instead of keeping the old rows. The written dates, the row count
    and the row count of each listed date are observed during the write itself,
    without a second pass, and returned.
    """
    wanted = sorted(set(dates))
    obs = Observation("snapshot_write")
    observed = rows.observe(
        obs,
        F.collect_set(F.col(DATE).cast("string")).alias("dates"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(DATE) == F.lit(d).cast("date")).alias(f"rows_{i}") for i, d in enumerate(wanted)],
    )
    # Rows of a date are brought together first: a date then has few files, and adaptive
    # execution splits one that is too large for a single task.
    (
        observed.hint("rebalance", DATE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(DATE)
        .parquet(lake_root)
    )
    metrics = obs.get
    present = set(metrics.get("dates") or [])
    for d in sorted(set(wanted) - present):
        (
            rows.where(F.lit(False))
            .drop(DATE)
            .write.mode("overwrite")
            .option("compression", "snappy")
            .parquet(f"{lake_root.rstrip('/')}/{DATE}={d}")
        )
    return {
        "dates": sorted(present),
        "rows": int(metrics.get("rows") or 0),
        "rows_by_date": {d: int(metrics.get(f"rows_{i}") or 0) for i, d in enumerate(wanted)},
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_lake(spark: SparkSession, lake_root: str, dates=None) -> DataFrame:
    """Read a lake written by :func:`write_snapshots`, with the columns of all dates.

    A date is written at once, so one file of each date tells its columns.

    With ``dates``, only those run-date folders are listed and read, so a run's
    cost does not grow with the age of the lake. Where none of them exists the result
    is empty.
    """
    root = lake_root.rstrip("/")
    parts = [root]
    if dates is not None:
        parts = [f"{root}/{DATE}={d}" for d in sorted(set(dates)) if path_exists(spark, f"{root}/{DATE}={d}")]
        if not parts:
            return spark.createDataFrame([], _LAKE_SCHEMA)
    files = spark.read.option("basePath", root).parquet(*parts).inputFiles()
    one_per_date = {file.rpartition("/")[0]: unquote(file) for file in files}
    schema = spark.read.options(basePath=root, mergeSchema=True).parquet(*one_per_date.values()).schema
    df = spark.read.schema(schema).option("basePath", root).parquet(*parts)
    return df.withColumn(DATE, F.col(DATE).cast("date"))
