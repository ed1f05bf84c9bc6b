"""The run report: one row per run date, as columns and as a JSON document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE = "date_execution"
DEFAULT_LABEL = "energy_kpi_daily"
REPORT_FIELDS = (
    "pipeline",
    "execution_date",
    "status",
    "rows_extracted",
    "rows_processed",
    "nb_categories",
    "total_consumption_kwh",
    "avg_consumption_kwh",
    "top_energy_category",
)


def build_reports(
    dates: DataFrame,
    summaries: DataFrame,
    extracted: DataFrame,
    label: str = DEFAULT_LABEL,
    status: Column | None = None,
) -> DataFrame:
    """Reports of every date in ``dates``.

    ``summaries`` holds daily summaries and ``extracted`` the per-date row
    counts; both are left-joined, so a missing summary reports zeros and
    ``'N/A'`` and a missing snapshot reports 0 rows extracted. ``status``
    defaults to ``'SUCCESS'``.
    """
    j = dates.join(summaries, DATE, "left").join(extracted, DATE, "left")
    if status is None:
        status = F.lit("SUCCESS")
    cols = {
        "pipeline": F.lit(label),
        "execution_date": F.date_format(F.col(DATE), "yyyy-MM-dd"),
        "status": status,
        "rows_extracted": F.coalesce("rows_extracted", F.lit(0)).cast("bigint"),
        "rows_processed": F.coalesce("rows_processed", F.lit(0)).cast("bigint"),
        "nb_categories": F.coalesce("nb_categories", F.lit(0)).cast("bigint"),
        "total_consumption_kwh": F.coalesce("total_consumption_kwh", F.lit(0.0)).cast("double"),
        "avg_consumption_kwh": F.coalesce("avg_consumption_kwh", F.lit(0.0)).cast("double"),
        "top_energy_category": F.coalesce("top_energy_category", F.lit("N/A")),
    }
    out = j.select(*[v.alias(k) for k, v in cols.items()])
    return out.withColumn("report_json", F.to_json(F.struct(*[F.col(k) for k in REPORT_FIELDS])))
