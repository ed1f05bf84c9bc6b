"""Statements of the relational sink (no database is needed to build them)."""

import pytest

from wattlake.operators.warehouse import KPI_KEYS, KPI_SCHEMA, SUMMARY_LOAD_COLUMNS, SUMMARY_SCHEMA
from wattlake.sources.jdbc_sink import merge_statement


def test_kpi_upsert_replaces_every_value_column():
    cols = [f.name for f in KPI_SCHEMA.fields]
    sql = merge_statement("energy_kpi_by_category", "stage", KPI_KEYS, cols, cols[2:])
    assert sql.startswith("INSERT INTO energy_kpi_by_category (date_execution, activity_category,")
    assert "ON CONFLICT (date_execution, activity_category) DO UPDATE SET nb_declarations = EXCLUDED.nb_declarations" in sql
    assert "EXCLUDED.date_execution" not in sql


def test_summary_merge_updates_only_owned_columns():
    cols = ["date_execution", *SUMMARY_LOAD_COLUMNS]
    sql = merge_statement("energy_kpi_daily_summary", "stage", ["date_execution"], cols, SUMMARY_LOAD_COLUMNS, "merge")
    assert "ON t.date_execution = s.date_execution" in sql
    assert "quality_ratio" not in sql and "pipeline_duration_s" not in sql
    assert sql.endswith("VALUES (s.date_execution, s.total_declarations, s.total_consumption_kwh, "
                        "s.avg_consumption_kwh, s.top_category, s.rows_processed)")
    assert [f.name for f in SUMMARY_SCHEMA.fields][1:6] == list(SUMMARY_LOAD_COLUMNS)


def test_identifiers_are_checked():
    with pytest.raises(ValueError):
        merge_statement("t; DROP TABLE x", "s", ["k"], ["k", "v"], ["v"])
