"""Values and files that ordinary data seldom holds: huge or tiny measures, stray quotes,
empty files, equal intensities, snapshots without a usable category."""

import csv
import io
import math

import pytest
from pyspark.sql import functions as F
from wattlake.operators.kpi import kpi_by_category
from wattlake.operators.landing import missing_required
from wattlake.operators.stats import anomaly_scores, sigma_clipped_means
from wattlake.sources.landed_csv import header_fields, landed_records, unquote_field
from wattlake.sources.tables import read_table

RECORD = """date_execution string, meta_categorie_activite string, categorie_activite string,
sous_categorie_activite string, zone_climatique string, nombre_declaration long, surface_declaree double,
consommation_declaree double"""


def declarations(spark, measures):
    rows = [("2025-03-01", "m", name, "s", "H1", 1, float(area), float(use)) for name, area, use in measures]
    return spark.createDataFrame(rows, RECORD)


def landed(spark, files):
    rows = [(name, text) for name, text in files.items()]
    return spark.createDataFrame(rows, "file_name string, content string").select(
        "file_name", F.lit("2025-03-01").cast("date").alias("run_date"), F.current_timestamp().alias("landed_at"), "content"
    )


def test_quotes_and_empty_files_parse_as_the_csv_module_parses(spark):
    files = {
        "quotes": 'a,b\ntube 5" x,1\ntube 6" x,2\n"tube ""7"", x",3\n"two\nlines"after,4\n\n,\nlast "" one,"5"\n',
        "empty": "",
        "blank": "\n\n",
        "header": "a,b",
        "open": 'a,b\n1,"never closed\n2,3',
    }
    found = landed_records(landed(spark, files)).select(
        "file_name", "record_no", F.transform("fields", unquote_field).alias("fields")
    )
    by_file = {}
    for r in sorted(found.collect(), key=lambda r: (r.file_name, r.record_no)):
        by_file.setdefault(r.file_name, []).append(r.fields)
    for name, text in files.items():
        want = [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
        assert by_file.get(name, []) == want, name
    heads = {(r.file_name, r.name) for r in header_fields(landed(spark, files)).collect()}
    assert heads == {(f, c) for f in ("quotes", "header", "open") for c in "ab"}
    missing = {(r.file_name, r.column_name) for r in missing_required(landed(spark, files), ["a", "c"]).collect()}
    assert missing == {(f, "c") for f in files} | {("empty", "a"), ("blank", "a")}


def test_equal_intensities_keep_their_category(spark):
    df = declarations(spark, [("same", 10, 1)] * 3 + [("one", 3, 1)])
    found = {r.categorie_activite: (r.kept_rows, r.dropped_rows, r.passes) for r in sigma_clipped_means(df).collect()}
    assert found == {"same": (3, 0, 1), "one": (1, 0, 1)}


def test_clipping_tests_values_against_every_pass(spark):
    # 100 falls in the first pass; only then is 10 far from the others.
    df = declarations(spark, [("c", 1, 1)] * 10 + [("c", 1, 2)] * 10 + [("c", 1, 10), ("c", 1, 100)])
    r = sigma_clipped_means(df).first()
    assert (r.kept_rows, r.dropped_rows, r.clipped_mean, r.passes) == (20, 2, 1.5, 3)


def test_anomaly_scores_of_known_intensities(spark):
    # Log intensities 0, 1, 2, 3 and 20: the median is 2 and the median distance from it 1.
    df = declarations(spark, [("c", 1, math.exp(k)) for k in (0, 1, 2, 3, 20)] + [("c", 1, 0)])
    found = {round(r.intensity, 3): (r.score, r.suspect) for r in anomaly_scores(df).collect()}
    for k in (0, 1, 2, 3, 20):
        score, suspect = found[round(math.exp(k), 3)]
        assert score == pytest.approx(abs(k - 2) / 1.4826) and suspect == (k == 20)
    assert found[0] == (None, False)
