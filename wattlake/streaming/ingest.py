"""Continuous ingestion of landed CSV files into the lake.

Landed files (rows of ``file_name``, ``run_date``, ``landed_at``, ``content``)
arrive as Parquet files in a source folder. A file-source stream picks them up,
oldest first, and every micro-batch parses its files and rewrites the snapshots
of their run dates. The streaming checkpoint records which source files each
batch consumed, and every batch write is idempotent (a dynamic overwrite of the
batch's run dates, and a batch-keyed entry in the processed-files log), so a
batch replayed after a crash leaves the same lake: each file is ingested exactly
once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from wattlake.plans.landing_queries import HeaderCollisionError, colliding_files, header_names, parsed_snapshot_rows
from wattlake.sources.landed_csv import CSV_COLUMNS
from wattlake.sources.lake import DATE, SOURCE, path_exists, read_lake, write_snapshots

LANDED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("run_date", DateType()),
        StructField("landed_at", TimestampType()),
        StructField("content", StringType()),
    ]
)


def ingest_batch(batch: DataFrame, batch_id: int, lake_root: str, log_root: str) -> None:
    """Parse one micro-batch of landed files into the snapshots of their dates.

    A file replaces what an earlier landing of the same date and name left; the other
    files of its date stay. A file whose header repeats a name stops the stream before
    anything is written.
    """
    files = batch.persist()
    try:
        if files.isEmpty():
            return
        colliding = colliding_files(files)
        if colliding:
            raise HeaderCollisionError("header names collide in " + ", ".join(colliding))
        known = {c for c, _ in CSV_COLUMNS}
        extra = [n for n in header_names(files) if n not in known or n == "commentaire"]
        dates = [str(r[0]) for r in files.select("run_date").distinct().collect()]
        rows = parsed_snapshot_rows(files, extra)
        spark = batch.sparkSession
        if path_exists(spark, lake_root):
            landed = files.select(F.col("run_date").alias(DATE), F.col("file_name").alias(SOURCE))
            others = read_lake(spark, lake_root, dates).join(landed, [DATE, SOURCE], "left_anti")
            rows = rows.unionByName(others, allowMissingColumns=True)
        write_snapshots(rows, lake_root, dates)
        (
            files.select("file_name", "run_date", "landed_at", F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_root)
        )
    finally:
        files.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    lake_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the ingestion stream; returns the ``StreamingQuery``.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps polling the source folder.
    """
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )
    log_root = f"{lake_root.rstrip('/')}_processed_files"
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, lake_root, log_root)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
