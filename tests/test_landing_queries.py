"""Landed-CSV queries against a brute-force parse with Python's csv module."""

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, spark_rows
from wattlake.functions.text import NULL_TOKENS
from wattlake.plans import landing_queries as q
from wattlake.sources.landed_csv import CSV_COLUMNS, field_text, header_fields, landed_records

INT_RE = re.compile(r"^[+-]?\d+\Z")
DEC_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z")


def _records(content):
    text = content.lstrip("\ufeff").replace("\r\n", "\n")
    return [r for r in csv.reader(io.StringIO(text)) if r]


def _norm(name):
    return name.strip().lower().replace(" ", "_")


def _value(text, dtype):
    if text is None or text in NULL_TOKENS:
        return None
    if dtype == "bigint":
        return int(text) if INT_RE.match(text) and abs(int(text)) < 2**63 else None
    if dtype == "double":
        return float(text) if DEC_RE.match(text) else None
    return text


def _landed(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist()


def brute_csv_scan(tables_dir):
    out = []
    for f in _landed(tables_dir):
        recs = _records(f["content"])
        names = [_norm(h) for h in recs[0]]
        for rec in recs[1:]:
            row = [f["file_name"]]
            for name, dtype in CSV_COLUMNS:
                pos = names.index(name) if name in names else None
                text = rec[pos] if pos is not None and pos < len(rec) else None
                row.append(_value(text, dtype))
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(q.csv_scan(spark, d)), brute_csv_scan(d))


def test_normalize_headers_matches_python(spark, sf_dir):
    expected = []
    for f in _landed(sf_dir):
        header = _records(f["content"])[0]
        names = [_norm(h) for h in header]
        for i, (raw, name) in enumerate(zip(header, names), start=1):
            expected.append((f["file_name"], i, raw, name, names.count(name) > 1))
    assert_same_rows(spark_rows(q.normalize_headers(spark, sf_dir)), expected)


def _infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(INT_RE.match(v) and abs(int(v)) < 2**63 for v in vals):
        return "bigint"
    if all(DEC_RE.match(v) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    return "string"


def test_infer_column_types_and_bad_measures_match_python(spark, sf_dir):
    types, bad = [], []
    for f in _landed(sf_dir):
        recs = _records(f["content"])
        names = [_norm(h) for h in recs[0]]
        for i, name in enumerate(names):
            vals = [r[i] if i < len(r) and r[i] not in NULL_TOKENS else None for r in recs[1:]]
            types.append((f["file_name"], name, sum(v is not None for v in vals), _infer(vals)))
            if name in ("annee_consommation", "nombre_declaration", "surface_declaree", "consommation_declaree"):
                rx = INT_RE if name == "annee_consommation" else DEC_RE
                b = sorted(v for v in vals if v is not None and not rx.match(v))
                bad.append((f["file_name"], name, len(b), b[0] if b else None))
    assert_same_rows(spark_rows(q.infer_column_types(spark, sf_dir)), types)
    assert_same_rows(spark_rows(q.unparsable_measures(spark, sf_dir)), bad)


def test_csv_dialect_quirks(spark):
    # Made-up file: byte-order mark, padded header, doubled quotes, a quoted line
    # break, a blank line, a null token, an empty quoted field and a short row.
    content = '\ufeff Annee Consommation ,Cat,Val,Day\r\n2020,"a ""b"", c",1.5,2024-01-01\n\n2021,"x\ny",NA,2024-01-02\n2022,"",3,2024-01-03\n2023,short\n'
    landed = spark.createDataFrame(
        [("f.csv", "2025-01-01", content)], "file_name string, run_date string, content string"
    ).selectExpr("file_name", "CAST(run_date AS DATE) AS run_date", "current_timestamp() AS landed_at", "content")
    recs = landed_records(landed)
    from wattlake.sources.landed_csv import typed_value

    out = recs.select(
        typed_value(field_text("annee_consommation"), "bigint").alias("a"),
        field_text("cat").alias("cat"),
        typed_value(field_text("val"), "double").alias("val"),
        field_text("day").alias("day"),
    )
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [
        (2020, 'a "b", c', 1.5, "2024-01-01"),
        (2021, "x\ny", None, "2024-01-02"),
        (2022, None, 3.0, "2024-01-03"),
        (2023, "short", None, None),
    ]


def test_required_columns_and_landed_gate(spark, sf_dir):
    missing = spark_rows(q.dq_required_columns(spark, sf_dir))
    expected = []
    for f in _landed(sf_dir):
        names = {_norm(h) for h in _records(f["content"])[0]}
        for c in ("annee_consommation", "categorie_activite", "consommation_declaree", "meta_categorie_activite",
                  "nombre_declaration", "sous_categorie_activite", "surface_declaree"):
            if c not in names:
                expected.append((f["file_name"], f["run_date"].isoformat(), c))
    assert_same_rows(missing, expected)
    gate = {r["run_date"].isoformat(): r for r in q.landed_quality_ratio(spark, sf_dir).collect()}
    for fname, run_date, col in expected:
        assert gate[run_date]["passed"] is None
        assert col in gate[run_date]["missing_columns"]


def test_colliding_header_is_rejected(spark, scratch):
    from wattlake.plans.landing_queries import HeaderCollisionError, colliding_files, ingest

    # Made-up file whose header has "Code Departement" twice once normalised.
    content = "annee_consommation,Code Departement,code_departement\n2020,75,75\n"
    landed = spark.createDataFrame(
        [("dup.csv", "2025-01-01", content)], "file_name string, run_date string, content string"
    ).selectExpr("file_name", "CAST(run_date AS DATE) AS run_date", "current_timestamp() AS landed_at", "content")
    assert colliding_files(landed) == ["dup.csv"]
    with pytest.raises(HeaderCollisionError):
        ingest(spark, landed, f"{scratch}/collide_lake")


def test_headers_are_read_from_the_start_of_a_file(spark, capsys):
    # Texts made up for the test.
    texts = {
        "plain": "a,b\n1,2\n",
        "marked": "\ufeff\r\n\n a ,b\r\n1,2\r\n",
        "quoted": '"a\r\nb","c, ""d"""\r\n1,2',
        "blank": "\r\n\n",
        "empty": "",
    }
    files = spark.createDataFrame([(n, None, t) for n, t in texts.items()], "file_name string, run_date date, content string")
    headers = header_fields(files)
    names = {(r.file_name, r.position): r.raw_name for r in headers.collect()}
    assert names == {
        ("plain", 1): "a", ("plain", 2): "b",
        ("marked", 1): " a ", ("marked", 2): "b",
        ("quoted", 1): "a\nb", ("quoted", 2): 'c, "d"',
    }
    # The rest of the text is not rewritten for it.
    headers.explain()
    assert "replace(content" not in capsys.readouterr().out
