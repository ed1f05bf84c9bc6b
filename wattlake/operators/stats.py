"""Statistics over usable rows: sketches, clipping, fits and anomaly scores.

Every statistic here is an aggregate that Spark combines partially per task
(HyperLogLog++, quantile sketches, moments), so a category holding a large share
of the rows is reduced before it is shuffled. Row-level steps join back a
one-row-per-group result, which adaptive execution broadcasts once it has been
measured.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wattlake.operators.kpi import CATEGORY, CONSUMPTION, KEYS, SURFACE, usable_rows
from wattlake.sources.workspace import ensure_checkpoint_dir
from wattlake.operators.quality import CRITICAL_COLUMNS, DEFAULT_RULES, RuleSet, row_rules_flag

# Relative standard deviation asked of the distinct-count sketch (1%: a 5%
# error is five standard deviations away).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _normalized(df: DataFrame, col: str) -> Column:
    """-0.0 as 0.0 for floating columns, so that equal values hash alike."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def approx_distinct_counts(df: DataFrame, keys=KEYS, critical=CRITICAL_COLUMNS) -> DataFrame:
    """Exact row count and sketched distinct counts of categories and critical tuples."""
    tuple_col = F.struct(*[_normalized(df, c).alias(c) for c in critical])
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.approx_count_distinct(F.col(CATEGORY), DISTINCT_RSD).cast("bigint").alias("est_categories"),
        F.approx_count_distinct(tuple_col, DISTINCT_RSD).cast("bigint").alias("est_tuples"),
    )


def row_intensity() -> Column:
    return F.col(CONSUMPTION) / F.col(SURFACE)


def intensity_quantiles(df: DataFrame, keys=KEYS, quantiles=(0.5, 0.9)) -> DataFrame:
    """Sketched quantiles of row intensity per key and category (usable rows)."""
    u = usable_rows(df).where(F.col(CATEGORY).isNotNull())
    q = F.percentile_approx(row_intensity(), list(quantiles), QUANTILE_ACCURACY)
    return u.groupBy(*keys, CATEGORY).agg(
        F.count(F.lit(1)).cast("bigint").alias("usable_rows"),
        q.alias("_q"),
    ).select(
        *keys,
        CATEGORY,
        "usable_rows",
        *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)],
    )


def sigma_clipped_means(df: DataFrame, keys=KEYS, sigmas: float = 3.0) -> DataFrame:
    """Mean row intensity per key and category after iterative sigma clipping.

    Each pass computes the mean and population standard deviation of the kept
    values and drops every kept value farther than ``sigmas`` deviations; a group
    stops at the first pass that drops nothing. What a group has dropped follows
    from the (mean, deviation) pairs of its passes, so only these are kept between
    passes: one row per group, never the values. A pass is one scan and one
    aggregate over the groups still clipping. Every pass that continues removes at
    least one value, so the loop ends after at most as many passes as the largest
    group has values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    grp = [*keys, CATEGORY]
    x = F.col("x")
    vals = usable_rows(df).where(F.col(CATEGORY).isNotNull()).select(*grp, row_intensity().alias("x"))
    measured = [
        F.count(F.lit(1)).alias("n"),
        F.struct(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).alias("spread"),
    ]

    def outlier(spread: Column) -> Column:
        # Equal values have no outlier, though their mean may be off by a rounding error.
        return (spread["s"] > 0) & (F.abs(x - spread["m"]) > F.lit(sigmas) * spread["s"])

    clipping = vals.groupBy(*grp).agg(*measured)
    clipping = clipping.select(*grp, F.col("n").alias("total"), F.col("n").alias("before"), F.array("spread").alias("spreads"))
    clipping = clipping.checkpoint(eager=True)
    done, passes = None, 0
    while done is None or not clipping.isEmpty():
        passes += 1
        kept = vals.join(clipping, grp).where(~F.exists("spreads", outlier)).groupBy(*grp).agg(*measured)
        compared = clipping.join(kept, grp).checkpoint(eager=True)
        finished = compared.where("n = before").select(
            *grp,
            F.col("n").alias("kept_rows"),
            (F.col("total") - F.col("n")).alias("dropped_rows"),
            F.element_at("spreads", -1)["m"].alias("clipped_mean"),
            F.lit(passes).alias("passes"),
        )
        done = finished if done is None else done.unionByName(finished)
        clipping = compared.where("n < before").select(
            *grp, "total", F.col("n").alias("before"), F.array_append("spreads", F.col("spread")).alias("spreads")
        )
    return done


def consumption_area_fit(df: DataFrame, keys=KEYS) -> DataFrame:
    """Least-squares line consumption = intercept + slope * area per key and category.

    Built from stable moment aggregates (covariance, variance, correlation);
    ``r2`` equals the squared correlation for a fit with an intercept.
    """
    u = usable_rows(df).where(F.col(CATEGORY).isNotNull())
    x, y = F.col(SURFACE), F.col(CONSUMPTION)
    g = u.groupBy(*keys, CATEGORY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        (F.min(x) < F.max(x)).alias("_two_areas"),
        (F.min(y) < F.max(y)).alias("_spread"),
    )
    slope = F.when(F.col("_two_areas"), F.col("_cxy") / F.col("_vx"))
    r2 = F.when(F.col("_two_areas") & F.col("_spread"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select(
        *keys,
        CATEGORY,
        "n",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


# Scale factor turning a median absolute deviation into a standard deviation
# for normally distributed values.
MAD_TO_SIGMA = 1.4826


def anomaly_scores(df: DataFrame, keys=KEYS, threshold: float = 3.5) -> DataFrame:
    """Robust score of each usable row's intensity within its key and category.

    The score is the distance of log intensity from the group median in units of
    the scaled median absolute deviation, both from quantile sketches; rows with
    a zero consumption have no log intensity and no score. ``suspect`` marks
    scores above ``threshold``.
    """
    u = usable_rows(df).where(F.col(CATEGORY).isNotNull())
    grp = [*keys, CATEGORY]
    logi = F.when(F.col(CONSUMPTION) > 0, F.log(row_intensity()))
    base = u.withColumn("intensity", row_intensity()).withColumn("_l", logi)
    med = base.groupBy(*grp).agg(F.percentile_approx("_l", 0.5, QUANTILE_ACCURACY).alias("_med"))
    dev = base.join(med, grp).withColumn("_dev", F.abs(F.col("_l") - F.col("_med")))
    mad = dev.groupBy(*grp).agg(F.percentile_approx("_dev", 0.5, QUANTILE_ACCURACY).alias("_mad"))
    scored = dev.join(mad, grp).withColumn(
        "score",
        F.when(F.col("_mad") > 0, F.col("_dev") / (F.lit(MAD_TO_SIGMA) * F.col("_mad"))),
    )
    return scored.select(
        *[c for c in df.columns],
        "intensity",
        F.exp("_med").alias("median_intensity"),
        "score",
        F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)).alias("suspect"),
    )


def sampled_valid_share(
    df: DataFrame, fraction: float = 0.1, seed: int = 17, rules: RuleSet = DEFAULT_RULES, keys=KEYS
) -> DataFrame:
    """Estimate each snapshot's valid share from a sample of critical tuples.

    Rows are sampled by a seeded hash of their critical tuple, so all copies of a
    tuple are in or out together and the duplicate rule stays exact inside the
    sample; only sampled rows are shuffled. The estimate is a ratio over sampled
    tuples, with a standard error from their spread (finite-population corrected)
    and a 95% interval.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    bucket = F.abs(F.xxhash64(F.lit(seed), *[_normalized(df, c) for c in rules.critical])) % F.lit(1_000_000)
    sample = df.where(bucket < F.lit(int(round(fraction * 1_000_000))))
    ok = row_rules_flag(df, rules)
    groups = sample.groupBy(*keys, *rules.critical).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok")
    ).withColumn("v", F.when(F.col("n") == 1, F.col("ok")).otherwise(F.lit(0)))
    per = groups.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("n").alias("rows"),
        F.sum("v").alias("valid"),
        F.sum(F.col("v") * F.col("v")).alias("vv"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("v") * F.col("n")).alias("vn"),
    )
    r = F.col("valid") / F.col("rows")
    # sum of (v - r n)^2 over sampled tuples
    ss = F.col("vv") - F.lit(2) * r * F.col("vn") + r * r * F.col("nn")
    nbar = F.col("rows") / F.col("m")
    se = F.when(
        F.col("m") > 1, F.sqrt(F.greatest(ss, F.lit(0.0)) / (F.col("m") - 1) / F.col("m") * F.lit(1 - fraction)) / nbar
    )
    z = 1.959964
    return per.select(
        *keys,
        F.lit(float(fraction)).alias("fraction"),
        F.col("rows").cast("bigint").alias("sampled_rows"),
        r.alias("est_valid_ratio"),
        se.alias("std_error"),
        F.greatest(r - F.lit(z) * se, F.lit(0.0)).alias("ci_low"),
        F.least(r + F.lit(z) * se, F.lit(1.0)).alias("ci_high"),
    )


__all__ = [
    "approx_distinct_counts",
    "intensity_quantiles",
    "sigma_clipped_means",
    "consumption_area_fit",
    "anomaly_scores",
    "sampled_valid_share",
]
