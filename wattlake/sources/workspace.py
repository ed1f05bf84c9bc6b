"""Where jobs write their tables.

Jobs that write (snapshots, warehouse tables, quarantines, streaming state) need a
folder that every executor can reach. The shared folder named by
``spark.checkpoint.dir`` is used when the session sets it. A cluster must set it; a
local session may use its warehouse folder instead, which is then registered as the
checkpoint folder, so that ``DataFrame.checkpoint()`` works too. Each call returns a
new sub-folder, so runs never share or delete each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_wattlake"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the session's folder, else set one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{_shared_root(spark)}/checkpoints")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared root."""
    ensure_checkpoint_dir(spark)
    return f"{_shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh work folder and read from there.

    Later plans don't repeat the work before it, and know its size: a join with a small
    stored table is planned as a broadcast, without shuffling the other side first.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
