"""Statistical queries over the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import stats as S
from wattlake.plans.common import CURRENT_SQL, USABLE_SQL, current


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: exact rows, sketched distinct categories and critical tuples."""
    return S.approx_distinct_counts(current(spark, tables_dir))


def approx_intensity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and category: sketched median and 90th percentile of row intensity."""
    return S.intensity_quantiles(current(spark, tables_dir))


def sigma_clipped_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and category: mean row intensity after 3-sigma clipping to a fixed point."""
    return S.sigma_clipped_means(current(spark, tables_dir))


def consumption_area_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and category: least-squares line of consumption against area."""
    return S.consumption_area_fit(current(spark, tables_dir))


CONSUMPTION_AREA_FIT_SQL = f"""WITH {CURRENT_SQL}, {USABLE_SQL}
SELECT date_execution, categorie_activite, count(*)::BIGINT AS n,
       CASE WHEN min(surface_declaree) < max(surface_declaree)
            THEN regr_slope(consommation_declaree, surface_declaree) END AS slope,
       CASE WHEN min(surface_declaree) < max(surface_declaree)
            THEN regr_intercept(consommation_declaree, surface_declaree) END AS intercept,
       CASE WHEN min(surface_declaree) < max(surface_declaree)
             AND min(consommation_declaree) < max(consommation_declaree)
            THEN regr_r2(consommation_declaree, surface_declaree) END AS r2
FROM usable WHERE categorie_activite IS NOT NULL GROUP BY 1, 2"""


def consumption_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable row with a robust unusualness score of its intensity."""
    return S.anomaly_scores(current(spark, tables_dir))


def sampled_quality_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Per snapshot: valid share estimated from a tuple sample, with its error."""
    return S.sampled_valid_share(current(spark, tables_dir), fraction, seed)
