"""Properties on random small snapshots, checked against brute-force Python."""

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattlake.operators import kpi as K
from wattlake.operators import quality as Q

COLS = (
    "date_execution date, annee_consommation bigint, meta_categorie_activite string, "
    "categorie_activite string, sous_categorie_activite string, nombre_declaration bigint, "
    "surface_declaree double, consommation_declaree double"
)

# Small value pools make repeated tuples, NULLs, NaNs, zeros and negatives common.
dates = st.sampled_from(["2025-01-01", "2025-01-02"])
years = st.sampled_from([2020, 2021, None])
texts = st.sampled_from(["A", "a", " A", "", None])
counts = st.sampled_from([0, 1, 2, -1, None])
measures = st.sampled_from([0.0, 1.5, 10.0, 250.25, -3.0, float("nan"), None])
rows = st.lists(st.tuples(dates, years, texts, texts, texts, counts, measures, measures), min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def brute_valid(data):
    crit = Counter((r[0], *map(_key, r[1:])) for r in data)
    out = defaultdict(lambda: [0, 0])
    for r in data:
        ok = not any(_missing(v) for v in r[1:]) and all(v >= 0 for v in r[5:])
        ok = ok and crit[(r[0], *map(_key, r[1:]))] == 1
        out[r[0]][0] += ok
        out[r[0]][1] += 1
    return {d: tuple(v) for d, v in out.items()}


def _frame(spark, data):
    df = spark.createDataFrame([(d, *rest) for d, *rest in data], COLS.replace("date_execution date", "date_execution string"))
    return df.withColumn("date_execution", F.col("date_execution").cast("date"))


@SETTINGS
@given(rows)
def test_valid_counts_match_brute_force_and_row_flags(spark, data):
    df = _frame(spark, data)
    got = {str(r["date_execution"]): (r["valid_rows"], r["total_rows"]) for r in Q.valid_counts(df).collect()}
    assert got == brute_valid(data)
    flags = Counter(str(r["date_execution"]) for r in Q.with_rule_flags(df).where("is_valid").collect())
    assert {d: flags.get(d, 0) for d in got} == {d: v[0] for d, v in got.items()}
    many = {
        (r["rule_set"], str(r["date_execution"])): (r["valid_rows"], r["total_rows"])
        for r in Q.valid_counts_many(df, {"default": Q.DEFAULT_RULES, "loose": Q.RuleSet("loose", critical=("annee_consommation",), numeric=())}).collect()
    }
    assert {d: many[("default", d)] for d in got} == got


@SETTINGS
@given(rows)
def test_kpis_match_brute_force_and_ignore_partitioning(spark, data):
    df = _frame(spark, data)
    groups = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in data:
        s, c = r[6], r[7]
        if _missing(s) or _missing(c) or not (s > 0 and c >= 0) or r[3] is None:
            continue
        g = groups[(r[0], r[3])]
        g[0] += 1
        g[1] += 0 if r[5] is None else r[5]
        g[2] += s
        g[3] += c
    got = {(str(r["date_execution"]), r["categorie_activite"]): r for r in K.kpi_by_category(df).collect()}
    assert set(got) == set(groups)
    for k, (n, decl, s, c) in groups.items():
        r = got[k]
        assert (r["usable_rows"], r["nb_declarations"]) == (n, decl)
        assert math.isclose(r["total_surface_m2"], s) and math.isclose(r["total_consumption"], c)
    once = sorted(map(tuple, K.category_kpis(df).collect()))
    assert once == sorted(map(tuple, K.category_kpis(df.repartition(5)).collect()))
