"""Quality queries against their DuckDB statements, plus the laws between them."""

import re

import pytest

from tests.compare import assert_matches_sql
from wattlake.operators import quality as Q
from wattlake.plans import quality_queries as q

CASES = [
    (q.dq_not_null, q.DQ_NOT_NULL_SQL),
    (q.dq_non_negative, q.DQ_NON_NEGATIVE_SQL),
    (q.dq_valid_date, q.DQ_VALID_DATE_SQL),
    (q.dq_duplicates, q.DQ_DUPLICATES_SQL),
    (q.dq_row_validity, q.DQ_ROW_VALIDITY_SQL),
    (q.dq_type_check, q.DQ_TYPE_CHECK_SQL),
    (q.dq_valid_ratio, q.DQ_VALID_RATIO_SQL),
    (q.dq_gate, q.DQ_GATE_SQL),
    (q.dq_alerts, q.DQ_ALERTS_SQL),
    (q.quarantine_invalid_rows, q.QUARANTINE_INVALID_ROWS_SQL),
    (q.duplicate_groups, q.DUPLICATE_GROUPS_SQL),
    (q.gate_by_rule_set, q.GATE_BY_RULE_SET_SQL),
    (q.quality_gate, q.QUALITY_GATE_SQL),
    (q.quality_trend, q.QUALITY_TREND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_case, fn, sql):
    folder, duck = data_case
    assert_matches_sql(fn(spark, folder), duck, sql)


def test_row_flags_agree_with_grouped_ratio(spark, sf_dir):
    flags = q.dq_row_validity(spark, sf_dir).groupBy("date_execution").agg({"is_valid": "count"})
    valid = {
        r["date_execution"]: r["c"]
        for r in q.dq_row_validity(spark, sf_dir).where("is_valid").groupBy("date_execution").count().withColumnRenamed("count", "c").collect()
    }
    ratio = {r["date_execution"]: r["valid_rows"] for r in q.dq_valid_ratio(spark, sf_dir).collect()}
    assert flags.count() == len(ratio)
    assert {d: valid.get(d, 0) for d in ratio} == ratio


def test_duplicate_groups_sum_to_failing_rows(spark, sf_dir):
    copies = {
        r[0]: r[1]
        for r in q.duplicate_groups(spark, sf_dir).groupBy("date_execution").sum("copies").collect()
    }
    failing = {
        r[0]: r[1]
        for r in q.dq_duplicates(spark, sf_dir).where("NOT unique_ok").groupBy("date_execution").count().collect()
    }
    assert copies == failing


def test_quarantine_and_valid_tables_split_every_snapshot(spark, sf_dir, scratch):
    from pyspark.sql import functions as F

    out = f"{scratch}/quarantine_laws"
    quarantined = q.quarantine_invalid_rows(spark, sf_dir, out_dir=out)
    ratio = {r["date_execution"]: (r["total_rows"], r["valid_rows"]) for r in q.dq_valid_ratio(spark, sf_dir).collect()}
    bad = {r[0]: r[1] for r in quarantined.groupBy("date_execution").count().collect()}
    kept = {str(r[0]): r[1] for r in spark.read.parquet(f"{out}/split=valid").groupBy("date_execution").count().collect()}
    assert {str(d): bad.get(d, 0) for d in ratio} == {str(d): t - v for d, (t, v) in ratio.items()}
    assert kept == {str(d): v for d, (t, v) in ratio.items() if v}
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_tuples_are_compared_by_value_and_counted_without_their_texts(spark):
    rules = Q.RuleSet("made up", critical=("a", "b", "x"), numeric=())
    rows = spark.createDataFrame(
        [
            ("p", None, 1.0), (None, "p", 1.0),  # a missing value in another place is another tuple
            ("q", "r", 0.0), ("q", "r", -0.0),
            ("s", "t", float("nan")), ("s", "t", float("nan")),
            ("u", "v", 1.0), ("uv", "", 1.0), ("", "uv", 1.0),
        ],
        "a string, b string, x double",
    ).selectExpr("DATE'2025-01-01' AS date_execution", "*")
    plain = Q.RuleSet("one column", critical=("a",), numeric=())
    one, many = Q.valid_counts(rows, rules), Q.valid_counts_many(rows, {r.name: r for r in (rules, plain)})
    assert one.first()[1:3] == (3, 9)
    assert {r["rule_set"]: (r["valid_rows"], r["total_rows"]) for r in many.collect()} == {"made up": (3, 9), "one column": (4, 9)}
    copies = rows.where("a IN ('p', 'q') OR a IS NULL")
    assert Q.rule_failures(copies, rules).where("rule = 'unique'").first()["failing_rows"] == 2
    for counts in (one, many):
        shuffled = re.findall(r"hashpartitioning\((.*?), \d+\)", counts._jdf.queryExecution().executedPlan().toString())
        assert shuffled and not any(re.search(r"\b[abx]#", keys) for keys in shuffled)
