"""Statistical queries against brute-force computations on the same rows."""

import math

import numpy as np

from tests.compare import assert_matches_sql
from wattlake.plans import quality_queries as qq
from wattlake.plans import stats_queries as q
from wattlake.plans.common import CURRENT_SQL, USABLE_SQL


def _intensities(duck):
    rows = duck.execute(
        f"""WITH {CURRENT_SQL}, {USABLE_SQL}
        SELECT date_execution, categorie_activite, consommation_declaree / surface_declaree
        FROM usable WHERE categorie_activite IS NOT NULL"""
    ).fetchall()
    groups = {}
    for d, c, x in rows:
        groups.setdefault((d, c), []).append(x)
    return groups


def test_distinct_estimates_within_five_percent(spark, duck, sf_dir):
    tuples = {
        r[0]: r[1]
        for r in duck.execute(
            f"""WITH {CURRENT_SQL} SELECT date_execution, count(*) FROM (SELECT DISTINCT date_execution,
            annee_consommation, meta_categorie_activite, categorie_activite, sous_categorie_activite,
            nombre_declaration, surface_declaree, consommation_declaree FROM cur) GROUP BY 1"""
        ).fetchall()
    }
    totals = {r[0]: r[1] for r in duck.execute(f"WITH {CURRENT_SQL} SELECT date_execution, count(*) FROM cur GROUP BY 1").fetchall()}
    cats = {
        r[0]: r[1]
        for r in duck.execute(f"WITH {CURRENT_SQL} SELECT date_execution, count(DISTINCT categorie_activite) FROM cur GROUP BY 1").fetchall()
    }
    out = q.approx_distinct_counts(spark, sf_dir).collect()
    assert len(out) == len(totals)
    for r in out:
        d = r["date_execution"]
        assert r["total_rows"] == totals[d]
        assert abs(r["est_categories"] - cats[d]) <= 0.05 * cats[d]
        assert abs(r["est_tuples"] - tuples[d]) <= 0.05 * tuples[d]


def test_quantiles_within_rank_error(spark, duck, sf_dir):
    groups = _intensities(duck)
    out = q.approx_intensity_quantiles(spark, sf_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        xs = sorted(groups[(r["date_execution"], r["categorie_activite"])])
        n = len(xs)
        assert r["usable_rows"] == n
        for qv, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = xs[max(1, math.floor((qv - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((qv + 0.01) * n)) - 1]
            assert lo <= est <= hi


def _clip(xs):
    kept = np.array(xs, dtype=float)
    passes = 0
    while True:
        passes += 1
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= 3 * s
        if keep.all():
            return len(kept), m, passes
        kept = kept[keep]


def test_sigma_clipping_matches_numpy(spark, duck, sf_dir):
    groups = _intensities(duck)
    out = q.sigma_clipped_intensity(spark, sf_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        xs = groups[(r["date_execution"], r["categorie_activite"])]
        kept, mean, passes = _clip(xs)
        assert (r["kept_rows"], r["passes"]) == (kept, passes)
        assert r["dropped_rows"] == len(xs) - kept
        assert math.isclose(r["clipped_mean"], mean, rel_tol=1e-9)


def test_area_fit_matches_sql(spark, duck, sf_dir):
    assert_matches_sql(q.consumption_area_fit(spark, sf_dir), duck, q.CONSUMPTION_AREA_FIT_SQL, rtol=1e-6)


def test_full_sample_estimate_is_the_exact_share(spark, sf_dir):
    est = {r["date_execution"]: r for r in q.sampled_quality_estimate(spark, sf_dir, fraction=1.0).collect()}
    exact = {r["date_execution"]: r for r in qq.dq_valid_ratio(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for d, r in exact.items():
        assert est[d]["sampled_rows"] == r["total_rows"]
        assert math.isclose(est[d]["est_valid_ratio"], r["valid_ratio"], rel_tol=1e-12)


def test_sample_estimate_brackets_the_share(spark, sf_dir):
    est = q.sampled_quality_estimate(spark, sf_dir, fraction=0.3).collect()
    exact = {r["date_execution"]: r["valid_ratio"] for r in qq.dq_valid_ratio(spark, sf_dir).collect()}
    inside = sum(r["ci_low"] - 0.02 <= exact[r["date_execution"]] <= r["ci_high"] + 0.02 for r in est)
    assert inside == len(est)


def test_anomaly_scores_flag_only_high_scores(spark, sf_dir):
    df = q.consumption_anomaly_scores(spark, sf_dir)
    bad = df.where("suspect AND NOT (score > 3.5)").count()
    assert bad == 0
    usable = spark.read.parquet(f"{sf_dir}/consumption_records.parquet")
    assert df.where("score IS NOT NULL AND score < 0").count() == 0
    assert df.count() <= usable.count()
