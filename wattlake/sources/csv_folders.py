"""CSV files read from dated folders, for example ``ROOT/run_date=2025-03-15/nord.csv``.

A file of any size is read by many tasks. Each task has a chunk of lines, but cannot tell
from them alone whether its first line starts a record or goes on inside quotes. So every
line says how it ends in both cases: open (inside quotes) or closed. These small functions
are combined line by line within a chunk, then chunk by chunk within a file, which tells
how each chunk begins. Lines are then joined to records within their chunks, and only the
records that cross a chunk's edge are put together across tasks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.sources.workspace import stored

_QUOTED = r'"(?:[^"]++|"")*+'
# Whole fields up to one whose quotes are still open at the end of the line.
_LEFT_OPEN = rf'(?:(?:{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+{_QUOTED}\z'
_OPEN_FROM_CLOSED = rf"^{_LEFT_OPEN}"
_OPEN_FROM_OPEN = rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,{_LEFT_OPEN})'


def read_csv_folders(spark: SparkSession, root: str) -> DataFrame:
    """One row per CSV record of the files below ``root``.

    Columns: ``file_name``, ``run_date``, ``landed_at``, ``record_no`` (unique in its file),
    ``is_header`` and ``record``. ``file_name`` includes the file's folder, so regions may use
    the same names every day; ``run_date`` is NULL outside of a dated folder, and ``landed_at``
    is the time of the file's last change. A file without records has one row, whose other
    columns are NULL. Quoted fields may hold line breaks; blank lines are skipped.
    """
    files, lines = _lines(spark, root)
    records = _records(lines, stored(_open_chunks(lines), "csv-chunks"))
    headers = records.groupBy("file_name").agg(F.min(F.struct("chunk", "record_no")).alias("first"))
    marked = records.join(stored(headers, "csv-headers"), "file_name").select(
        "file_name", "landed_at", "record_no", (F.struct("chunk", "record_no") == F.col("first")).alias("is_header"), "record"
    )
    # Scans skip empty files, but the listing has them, and a date with one must not pass
    # as complete.
    names = spark.createDataFrame([(unquote(file),) for file in files], "path string")
    every = names.select(_file_name(F.col("path")).alias("file_name")).join(marked, "file_name", "left")
    run_date = F.regexp_extract("file_name", "^run_date=([0-9-]+)/", 1).try_cast("date")
    return every.select("file_name", run_date.alias("run_date"), "landed_at", "record_no", "is_header", "record")


def _lines(spark: SparkSession, root: str) -> tuple[list[str], DataFrame]:
    """The files below ``root``, and their lines: stored, so that the chunks stay as they are."""
    scan = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(root)
    chunk, text = F.col("_metadata.file_block_start"), F.regexp_replace("value", "\r$", "")
    # The path is percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = scan.select(
        _file_name(path).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        chunk.alias("chunk"),
        F.monotonically_increasing_id().alias("line"),
        F.when(chunk == 0, F.regexp_replace(text, "^\ufeff", "")).otherwise(text).alias("text"),
    )
    ends = {"from_closed": F.col("text").rlike(_OPEN_FROM_CLOSED), "from_open": F.col("text").rlike(_OPEN_FROM_OPEN)}
    return scan.inputFiles(), stored(lines.withColumns(ends), "csv-lines")


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, "([^/]+/[^/]+)$", 1)


def _combined(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add ``so_far`` to rows that turn a state into another: all rows up to here, combined.

    ``from_closed`` and ``from_open`` say whether a row ends open. Where both agree the row
    sets the state; where both differ from the state before, it flips it.
    """
    up_to_here = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = F.sum((F.col("from_closed") & ~F.col("from_open")).cast("int")).over(up_to_here)
    sets = F.when(F.col("from_closed") == F.col("from_open"), F.struct(F.col("from_closed").alias("open"), "flips"))
    return (
        rows.withColumn("flips", flips)
        .withColumn("set", F.last(sets, ignorenulls=True).over(up_to_here))
        .withColumn("so_far", F.struct("set.open", (F.col("flips") - F.coalesce("set.flips", F.lit(0))).alias("flips")))
        .drop("flips", "set")
    )


def _open_after(so_far: str, before: Column) -> Column:
    """The state after combined rows that began in the state ``before``."""
    return F.coalesce(F.col(f"{so_far}.open"), before) != (F.col(f"{so_far}.flips") % 2 == 1)


def _open_chunks(lines: DataFrame) -> DataFrame:
    """Whether each chunk of each file begins inside quotes."""
    narrow = lines.select("file_name", "chunk", "line", "from_closed", "from_open")
    ends = _combined(narrow, ["file_name", "chunk"], "line").groupBy("file_name", "chunk").agg(
        F.max_by("so_far", "line").alias("all")
    )
    chunks = ends.select(
        "file_name", "chunk",
        _open_after("all", F.lit(False)).alias("from_closed"), _open_after("all", F.lit(True)).alias("from_open"),
    )
    # One row per chunk: a file of a terabyte has some thousands.
    in_order = Window.partitionBy("file_name").orderBy("chunk")
    after = _combined(chunks, ["file_name"], "chunk").withColumn("after", _open_after("so_far", F.lit(False)))
    return after.select("file_name", "chunk", F.lag("after", 1, False).over(in_order).alias("begins_open"))


def _records(lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Lines joined to records, named by the chunk and the number of their first line."""
    in_order = Window.partitionBy("file_name", "chunk").orderBy("line")
    known = _combined(lines.join(chunks, ["file_name", "chunk"]), ["file_name", "chunk"], "line")
    known = known.withColumn("ends_open", _open_after("so_far", F.col("begins_open")))
    known = known.withColumn("inside", F.coalesce(F.lag("ends_open").over(in_order), "begins_open"))
    started = F.last(F.when(~F.col("inside"), F.col("line")), ignorenulls=True).over(in_order)
    texts = F.array_sort(F.collect_list(F.struct("line", "text")))
    joined = F.array_join(F.transform(texts, lambda part: part["text"]), "\n")
    parts = stored(
        known.withColumn("record_no", started)
        .where("inside OR text <> ''")
        .groupBy("file_name", "chunk", "record_no")
        .agg(
            F.any_value("landed_at").alias("landed_at"),
            F.min("line").alias("line"),
            F.max_by("ends_open", "line").alias("ends_open"),
            joined.alias("text"),
        ),
        "csv-records",
    )
    # At most two parts per chunk cross its edges: they belong to the last record begun before.
    crossing = F.col("record_no").isNull() | F.col("ends_open")
    before = Window.partitionBy("file_name").orderBy("chunk", "line")
    begun = F.when(F.col("record_no").isNotNull(), F.struct("chunk", "record_no"))
    whole = (
        parts.where(crossing)
        .withColumn("record", F.last(begun, ignorenulls=True).over(before))
        .groupBy("file_name", "record")
        .agg(
            F.any_value("landed_at").alias("landed_at"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("chunk", "line", "text"))), lambda part: part["text"]), "\n"
            ).alias("text"),
        )
        .select("file_name", "landed_at", "record.chunk", "record.record_no", F.col("text").alias("record"))
    )
    inner = parts.where(~crossing).select("file_name", "landed_at", "chunk", "record_no", F.col("text").alias("record"))
    return inner.unionByName(whole)
