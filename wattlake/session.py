"""A Spark session configured for the jobs of this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "wattlake",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    * UTC session time zone and ANSI mode, so casts that overflow fail loudly;
    * adaptive execution with partition coalescing, runtime broadcast of small
      join sides and skew-join splitting;
    * ``checkpoint_dir``: a folder every executor can reach, where jobs put their
      working tables and checkpoints (keep the cluster's own setting when given).

    Writes that replace run dates set dynamic partition overwrite themselves, so
    no global overwrite mode is needed.

    ``shuffle_partitions`` should follow the largest shuffle, not the cluster
    size: the duplicate-tuple aggregate, the row-flag join and the snapshot diff
    shuffle close to the snapshot's size. Adaptive execution merges partitions
    that turn out small but never splits an aggregate's partitions, so aim at
    about 200 MB per partition of the largest shuffle (for example 500,000
    partitions for 100 TB of snapshots) and let it coalesce the rest.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
