"""Snapshot writes replace exactly their own run dates."""

import os

from pyspark.sql import functions as F

from wattlake.sources.lake import read_lake, write_snapshots


def _rows(spark, data):
    df = spark.createDataFrame(data, "date_execution string, source_file string, v int")
    return df.withColumn("date_execution", F.col("date_execution").cast("date"))


def _lake(spark, root):
    return sorted((str(r["date_execution"]), r["source_file"], r["v"]) for r in read_lake(spark, root).collect())


def test_rerun_replaces_only_its_date(spark, scratch):
    root = os.path.join(scratch, "lake_rerun")
    # Made-up snapshot rows of two run dates.
    first = write_snapshots(_rows(spark, [("2025-01-01", "a", 1), ("2025-01-01", "a", 2), ("2025-01-02", "b", 3)]), root)
    assert first["rows"] == 3
    out = write_snapshots(_rows(spark, [("2025-01-02", "c", 4)]), root, ["2025-01-02"])
    assert out["rows_by_date"] == {"2025-01-02": 1}
    assert _lake(spark, root) == [("2025-01-01", "a", 1), ("2025-01-01", "a", 2), ("2025-01-02", "c", 4)]
    write_snapshots(_rows(spark, [("2025-01-02", "c", 4)]), root, ["2025-01-02"])
    assert _lake(spark, root) == [("2025-01-01", "a", 1), ("2025-01-01", "a", 2), ("2025-01-02", "c", 4)]


def test_empty_rerun_empties_its_date(spark, scratch):
    root = os.path.join(scratch, "lake_empty")
    write_snapshots(_rows(spark, [("2025-01-01", "a", 1), ("2025-01-02", "b", 2)]), root)
    empty = _rows(spark, [("2025-01-02", "b", 2)]).where(F.lit(False))
    out = write_snapshots(empty, root, ["2025-01-02"])
    assert out["rows_by_date"] == {"2025-01-02": 0}
    assert _lake(spark, root) == [("2025-01-01", "a", 1)]


def test_dates_have_few_files_and_keep_all_columns(spark, scratch):
    root = os.path.join(scratch, "lake_files")
    rows = spark.range(0, 10_000, 1, 64).selectExpr("date_add(DATE'2025-01-01', int(id % 3)) AS date_execution", "id")
    write_snapshots(rows, root)
    files = spark.read.parquet(root).inputFiles()
    assert len(files) <= 6
    write_snapshots(rows.where("date_execution = '2025-01-02'").withColumn("extra", F.lit("x")), root)
    lake = read_lake(spark, root)
    assert set(lake.columns) == {"date_execution", "id", "extra"}
    assert lake.count() == 10_000 and lake.where("extra = 'x'").count() == 3333
    assert read_lake(spark, root, ["2025-01-02", "2031-01-01"]).count() == 3333
    assert read_lake(spark, root, ["2031-01-01"]).isEmpty()
