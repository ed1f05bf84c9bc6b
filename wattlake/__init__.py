"""wattlake: building energy-declaration analytics on Apache Spark.

The package turns landed CSV declarations into dated Parquet snapshots, gates each
snapshot on row-level quality rules, computes per-category energy KPIs, upserts them
into history tables and reports on every run. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
