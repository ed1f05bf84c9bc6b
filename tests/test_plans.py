"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import pytest
from wattlake.operators.kpi import daily_summary
from wattlake.plans import kpi_queries as kq
from wattlake.plans import quality_queries as qq
from wattlake.plans import snapshot_queries as sq
from wattlake.plans.common import current


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_usable_filter_is_pushed_to_parquet(spark, sf_dir):
    plan = _plan(kq.kpi_by_category(spark, sf_dir))
    assert "GreaterThan(surface_declaree,0.0)" in plan
    assert "GreaterThanOrEqual(consommation_declaree,0.0)" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(kq.kpi_by_category(spark, sf_dir))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("zone_climatique" not in s and "date_releve" not in s for s in scans)


def test_run_date_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(sq.snapshot_scan(spark, sf_dir, ds="2025-03-04"))
    assert "EqualTo(date_execution,2025-03-04)" in plan


def test_no_python_udf_in_kpi_or_quality_paths(spark, sf_dir):
    for df in (
        kq.kpi_by_category(spark, sf_dir),
        kq.daily_summary(spark, sf_dir),
        qq.dq_row_validity(spark, sf_dir),
        qq.gate_by_rule_set(spark, sf_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gate_of_all_rule_sets_expands_rows_once(spark, sf_dir):
    plan = _plan(qq.gate_by_rule_set(spark, sf_dir))
    assert "Expand" in plan


def test_summary_reads_the_records_once_beside_the_landing_list(spark, sf_dir):
    plan = _plan(daily_summary(current(spark, sf_dir)))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 2


def test_records_are_not_shuffled_to_find_the_current_snapshot(spark, sf_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        df = kq.kpi_by_category(spark, sf_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    final = plan.split("== Initial Plan ==")[0]
    above, below = final.split("BroadcastHashJoin", 1)
    assert "SortMergeJoin" not in final and "Exchange hashpartitioning" in above
    assert "Exchange hashpartitioning" not in below
