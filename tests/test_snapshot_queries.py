"""Snapshot and landing queries against their DuckDB statements."""

import pytest

from tests.compare import assert_matches_sql
from wattlake.plans import snapshot_queries as q
from wattlake.sources.lake import MissingSnapshotError

CASES = [
    (q.snapshot_scan, q.SNAPSHOT_SCAN_SQL),
    (q.rows_extracted, q.ROWS_EXTRACTED_SQL),
    (q.superseded_landings, q.SUPERSEDED_LANDINGS_SQL),
    (q.changed_dates_since, q.CHANGED_DATES_SINCE_SQL),
    (q.snapshot_diff, q.SNAPSHOT_DIFF_SQL),
    (q.usable_rows, q.USABLE_ROWS_SQL),
    (q.landing_delays, q.LANDING_DELAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_case, fn, sql):
    folder, duck = data_case
    assert_matches_sql(fn(spark, folder), duck, sql)


def test_snapshot_scan_missing_date_is_an_error(spark, sf_dir):
    with pytest.raises(MissingSnapshotError):
        q.snapshot_scan(spark, sf_dir, ds="2025-03-06")


def test_snapshot_scan_keeps_only_latest_landing(spark, sf_dir):
    df = q.snapshot_scan(spark, sf_dir, ds="2025-03-04")
    assert df.select("source_file", "landed_at").distinct().count() == 1


def test_snapshot_diff_laws(spark, sf_dir):
    diff = {r["date_execution"]: r for r in q.snapshot_diff(spark, sf_dir).collect()}
    counts = {r["date_execution"]: r["rows_extracted"] for r in q.rows_extracted(spark, sf_dir).collect()}
    for d, r in diff.items():
        assert r["kept_rows"] + r["added_rows"] == counts[d]
        assert r["kept_rows"] + r["removed_rows"] == counts[r["previous_date"]]


def test_changed_dates_since_before_everything_lists_every_date(spark, sf_dir):
    every = q.changed_dates_since(spark, sf_dir, since="2000-01-01 00:00:00").count()
    assert every == q.rows_extracted(spark, sf_dir).count()


def test_landing_delays_agree_with_superseded_landings(spark, sf_dir):
    delays = {(r["date_execution"], r["source_file"]): r for r in q.landing_delays(spark, sf_dir).collect()}
    replaced = {}
    for r in q.superseded_landings(spark, sf_dir).collect():
        key = (r["date_execution"], r["source_file"])
        replaced[key] = replaced.get(key, 0) + r["rows"]
        assert delays[key]["last_landed_at"] == r["replaced_by"]
    assert {k: v["superseded_rows"] for k, v in delays.items() if v["superseded_rows"]} == replaced
    assert all(v["landings"] >= 1 and v["hours_after_run_date"] >= 0 for v in delays.values())
