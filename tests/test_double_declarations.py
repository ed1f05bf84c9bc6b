"""Likely double declarations against a comparison of all pairs."""

import math
import random
import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime

import pytest
from wattlake.plans import quality_queries as q
from wattlake.plans.common import current

COLUMNS = ("date_execution", "annee_consommation", "code_departement", "date_releve", "sous_categorie_activite",
           "surface_declaree", "consommation_declaree")
SCHEMA = "date_execution date, annee_consommation long, code_departement string, date_releve string, " \
         "sous_categorie_activite string, surface_declaree double, consommation_declaree double"


def reading_day(text):
    for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


def within_edits(a, b, most):
    """Whether two texts differ by at most ``most`` edits, by trying each edit at the first difference."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a) + len(b) <= most
    return most > 0 and (within_edits(a[1:], b, most - 1) or within_edits(a, b[1:], most - 1) or within_edits(a[1:], b[1:], most - 1))


def by_all_pairs(rows):
    blocks = defaultdict(list)
    for day, year, department, reading, name, area, kwh in rows:
        read = reading_day(reading)
        known = None not in (year, department, read, name, area, kwh)
        if known and 0 < area < math.inf and 0 <= kwh < math.inf:
            blocks[day, year, department, read].append((unicodedata.normalize("NFC", name).strip().lower(), area, kwh))
    out = []
    for block, members in blocks.items():
        groups = []
        for row in members:
            linked = [g for g in groups if any(linked_rows(row, other) for other in g)]
            groups = [g for g in groups if all(g is not other for other in linked)] + [[row, *(r for g in linked for r in g)]]
        for group in groups:
            if len(group) > 1:
                total = math.fsum(r[2] for r in group)
                out.append((*block, len(group), total, total - max(r[2] for r in group)))
    return sorted(out)


def linked_rows(a, b):
    return all(abs(a[i] - b[i]) <= 0.01 * max(a[i], b[i]) for i in (1, 2)) and within_edits(a[0], b[0], 2)


def assert_same(found, expected):
    found = sorted(tuple(r) for r in found)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    for got, want in zip(found, expected):
        assert got[5:] == pytest.approx(want[5:], rel=1e-9, abs=1e-6)


def test_tables_match_all_pairs(spark, data_case):
    folder, _ = data_case
    expected = by_all_pairs(map(tuple, current(spark, folder).select(*COLUMNS).collect()))
    assert expected
    assert_same(q.likely_double_declarations(spark, folder).collect(), expected)
