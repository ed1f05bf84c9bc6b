"""The command line runs a named query and prints JSON lines."""

import json

from wattlake.__main__ import main


def test_query_command_prints_rows(spark, small_dir, capsys):
    assert main(["query", "top_category", "--tables", small_dir]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert rows and {"date_execution", "top_energy_category", "intensity"} <= set(rows[0])


def test_query_command_passes_parameters(spark, small_dir, capsys):
    assert main(["query", "quality_gate", "--tables", small_dir, "--param", "ds=2025-03-04"]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [r["date_execution"] for r in rows] == ["2025-03-04"]


def test_unknown_query_is_refused(spark, small_dir):
    assert main(["query", "no_such_query", "--tables", small_dir]) == 2
