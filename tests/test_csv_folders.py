"""CSV files cut into records by many tasks, against Python's csv module."""

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from wattlake.functions.text import unquote_field
from wattlake.sources import csv_folders
from wattlake.sources.landed_csv import landed_records

# Made-up records: line breaks, commas and doubled quotes in quotes, stray quotes, blank lines.
FIELDS = ["1", "", "é", '"a,b"', '"two\nlines"', '"""x"""', '"\n\n"', '"a""\n""b,"', '5" bis', '"q" tail', '""']


@pytest.mark.parametrize("chunk", [6, 31, 10_000])
def test_records_match_python_csv_whatever_the_chunks(spark, scratch, monkeypatch, chunk):
    draw = random.Random(chunk)
    root, want = os.path.join(scratch, f"chunks-{chunk}"), {}
    scan_lines = csv_folders._lines

    def in_chunks(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", chunk)
        try:
            return scan_lines(*args)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    monkeypatch.setattr(csv_folders, "_lines", in_chunks)
    for i in range(6):
        lines = ["a,b,c", *(",".join(draw.choices(FIELDS, k=draw.randint(1, 4))) for _ in range(25)), ""]
        text = "\n".join(lines) + draw.choice(["", "\n", "tail", '"left open\n,"""'])
        name = f"run_date=2025-01-0{i + 1}/no +{i}.csv"
        os.makedirs(os.path.dirname(os.path.join(root, name)))
        with open(os.path.join(root, name), "w", newline="", encoding="utf-8") as file:
            file.write(("\ufeff" if i % 2 else "") + (text.replace("\n", "\r\n") if i == 4 else text))
        want[name] = [r for r in csv.reader(io.StringIO(text)) if r][1:]
    records = landed_records(csv_folders.read_csv_folders(spark, root))
    rows = records.select("file_name", F.transform("fields", unquote_field).alias("fields"), "names").collect()
    found = {name: [r.fields for r in rows if r.file_name == name] for name in want}
    assert {name: sorted(fields) for name, fields in found.items()} == {name: sorted(fields) for name, fields in want.items()}
    assert all(r.names == ["a", "b", "c"] for r in rows)
