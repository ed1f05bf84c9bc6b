"""The daily job: failures leave the warehouse untouched, restarts and reruns are safe."""

import json

import pytest

from tests.compare import spark_rows
from wattlake.operators import warehouse as W
from wattlake.plans.landing_queries import header_names
from wattlake.sources.lake import read_lake


def _tables(spark, where):
    return (
        spark_rows(W.read_table_at(spark, where.kpi_table, W.KPI_SCHEMA)),
        spark_rows(W.read_table_at(spark, where.summary_table, W.SUMMARY_SCHEMA)),
    )


def test_ingest_keeps_extra_columns(spark, small_dir, scratch):
    from wattlake.plans import landing_queries as lq

    lake = f"{scratch}/ingest_extra"
    rows = lq.ingest_landed_files(spark, small_dir, lake_dir=lake)
    assert "commentaire" not in rows.columns
    assert "commentaire" in read_lake(spark, lake).columns
    landed = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    assert "commentaire" in header_names(landed)
