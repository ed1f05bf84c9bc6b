"""Quality-rule queries over the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.operators import double_declarations
from wattlake.operators import quality as Q
from wattlake.plans.common import CURRENT_SQL, current, current_with_size, records
from wattlake.sources.lake import DATE, path_exists, snapshot_of
from wattlake.sources.tables import read_table
from wattlake.sources.workspace import work_dir


def rule_sets(spark: SparkSession, tables_dir: str) -> dict[str, Q.RuleSet]:
    """The configured rule sets of ``rule_sets``."""
    return Q.load_rule_sets(read_table(spark, tables_dir, "rule_sets"))


def rule_set(spark: SparkSession, tables_dir: str, name: str) -> Q.RuleSet:
    sets = rule_sets(spark, tables_dir)
    if name not in sets:
        raise Q.RuleSetError(f"unknown rule set {name!r}")
    return sets[name]


def _flag_query(spark, tables_dir, name, flag):
    df = current(spark, tables_dir)
    return df.withColumn(name, flag(df))


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with ``not_null_ok``: all critical columns present."""
    return _flag_query(spark, tables_dir, "not_null_ok", lambda df: Q.not_null_flag(df, Q.CRITICAL_COLUMNS))


_NOT_NULL = """(annee_consommation IS NOT NULL AND meta_categorie_activite IS NOT NULL
  AND categorie_activite IS NOT NULL AND sous_categorie_activite IS NOT NULL
  AND nombre_declaration IS NOT NULL
  AND coalesce(NOT isnan(surface_declaree), false) AND coalesce(NOT isnan(consommation_declaree), false))"""
_NON_NEG = """(coalesce(nombre_declaration >= 0, false)
  AND coalesce(surface_declaree >= 0 AND NOT isnan(surface_declaree), false)
  AND coalesce(consommation_declaree >= 0 AND NOT isnan(consommation_declaree), false))"""
_CRIT = """annee_consommation, meta_categorie_activite, categorie_activite, sous_categorie_activite,
  nombre_declaration, surface_declaree, consommation_declaree"""
_UNIQUE = f"(count(*) OVER (PARTITION BY date_execution, {_CRIT}) = 1)"


def _date_ok(col: str) -> str:
    return f"""coalesce(
  (regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)
  OR (regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') AND try_strptime({col}, '%d/%m/%Y') IS NOT NULL),
  false)"""


DQ_NOT_NULL_SQL = f"WITH {CURRENT_SQL} SELECT *, {_NOT_NULL} AS not_null_ok FROM cur"


def dq_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with ``non_negative_ok``: numeric columns present and >= 0."""
    return _flag_query(
        spark, tables_dir, "non_negative_ok", lambda df: Q.non_negative_flag(df, Q.NUMERIC_COLUMNS)
    )


DQ_NON_NEGATIVE_SQL = f"WITH {CURRENT_SQL} SELECT *, {_NON_NEG} AS non_negative_ok FROM cur"


def dq_valid_date(spark: SparkSession, tables_dir: str, rule_set_name: str = "dated") -> DataFrame:
    """Every snapshot row with ``date_ok``: the reading date is a real day in an accepted format."""
    rules = rule_set(spark, tables_dir, rule_set_name)
    dates = [(c, f) for c, f in rules.dates if c == "date_releve"] or [("date_releve", ("yyyy-MM-dd",))]
    return _flag_query(spark, tables_dir, "date_ok", lambda df: Q.date_flag(df, dates))


DQ_VALID_DATE_SQL = f"WITH {CURRENT_SQL} SELECT *, {_date_ok('date_releve')} AS date_ok FROM cur"


def dq_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with ``unique_ok``; every copy of a repeated critical tuple fails."""
    return Q.with_unique_flag(current(spark, tables_dir), Q.CRITICAL_COLUMNS)


DQ_DUPLICATES_SQL = f"WITH {CURRENT_SQL} SELECT *, {_UNIQUE} AS unique_ok FROM cur"


def dq_row_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with the three default-rule flags and ``is_valid``."""
    return Q.with_rule_flags(current(spark, tables_dir), Q.DEFAULT_RULES)


DQ_ROW_VALIDITY_SQL = f"""WITH {CURRENT_SQL},
f AS (SELECT *, {_NOT_NULL} AS not_null_ok, {_NON_NEG} AS non_negative_ok, {_UNIQUE} AS unique_ok FROM cur)
SELECT *, not_null_ok AND non_negative_ok AND unique_ok AS is_valid FROM f"""


def dq_type_check(spark: SparkSession, tables_dir: str, rule_set_name: str = "typed") -> DataFrame:
    """Every snapshot row with ``type_ok``: typed columns hold values of their types."""
    rules = rule_set(spark, tables_dir, rule_set_name)
    return _flag_query(spark, tables_dir, "type_ok", lambda df: Q.type_flag(df, rules.types))


DQ_TYPE_CHECK_SQL = f"""WITH {CURRENT_SQL}
SELECT *, (date_releve IS NULL OR coalesce(regexp_full_match(date_releve, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
           AND try_strptime(date_releve, '%Y-%m-%d') IS NOT NULL, false)) AS type_ok
FROM cur"""


def dq_valid_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, total rows and their ratio of every snapshot under the default rules."""
    snapshots, rows = current_with_size(spark, tables_dir)
    return Q.valid_counts(snapshots, Q.DEFAULT_RULES, rows=rows)


DQ_VALID_RATIO_SQL = f"""WITH {CURRENT_SQL},
f AS (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur)
SELECT date_execution, count_if(ok)::BIGINT AS valid_rows, count(*)::BIGINT AS total_rows,
       count_if(ok) / count(*) AS valid_ratio
FROM f GROUP BY 1"""


def dq_gate(spark: SparkSession, tables_dir: str, threshold: float = Q.DEFAULT_THRESHOLD) -> DataFrame:
    """Gate verdict and message of every snapshot at ``threshold``."""
    ratio = dq_valid_ratio(spark, tables_dir)
    thr, passed = Q.gate_columns(F.col("valid_ratio"), threshold)
    return ratio.select(DATE, "valid_ratio", thr, passed, Q.gate_message(F.col("valid_ratio"), threshold).alias("message"))


DQ_GATE_SQL = f"""WITH {CURRENT_SQL},
f AS (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur),
r AS (SELECT date_execution, count_if(ok) / count(*) AS valid_ratio FROM f GROUP BY 1)
SELECT date_execution, valid_ratio, 0.95::DOUBLE AS threshold, valid_ratio >= 0.95 AS passed,
       CASE WHEN valid_ratio >= 0.95 THEN NULL
            ELSE 'valid share ' || printf('%.2f', valid_ratio * 100) || '% < 95.0%' END AS message
FROM r"""


def dq_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every default rule and column that some rows of a snapshot fail."""
    return Q.rule_failures(current(spark, tables_dir), Q.DEFAULT_RULES)


def alert_counts_sql() -> str:
    """SQL of the failing rows per snapshot, rule and column, zeros included."""
    parts = []
    for c in Q.CRITICAL_COLUMNS:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if c in ("surface_declaree", "consommation_declaree") else "")
        parts.append(f"SELECT date_execution, 'not_null' AS rule, '{c}' AS column_name, count_if({miss}) AS n FROM cur GROUP BY 1")
    for c in Q.NUMERIC_COLUMNS:
        ok = f"coalesce({c} >= 0" + (f" AND NOT isnan({c})" if c != "nombre_declaration" else "") + ", false)"
        parts.append(f"SELECT date_execution, 'non_negative', '{c}', count_if(NOT {ok}) FROM cur GROUP BY 1")
    parts.append(f"SELECT date_execution, 'unique', '*', count_if(NOT u) FROM (SELECT date_execution, {_UNIQUE} AS u FROM cur) GROUP BY 1")
    return "\nUNION ALL ".join(parts)


DQ_ALERTS_SQL = f"""WITH {CURRENT_SQL},
t AS (SELECT date_execution, count(*) AS total FROM cur GROUP BY 1),
a AS ({alert_counts_sql()})
SELECT a.date_execution, rule, column_name, n::BIGINT AS failing_rows, n / total AS share
FROM a JOIN t USING (date_execution) WHERE n > 0"""


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid and invalid rows apart and return the quarantined ones with reasons.

    One write partitioned by ``split`` and run date produces both tables,
    ``<out_dir>/split=valid`` and ``<out_dir>/split=quarantine`` (a fresh folder by
    default), so the rules are evaluated once. The returned rows are read back
    from the quarantine table.
    """
    snapshot = current(spark, tables_dir)
    base = list(snapshot.columns)
    flagged = Q.with_rule_flags(snapshot, Q.DEFAULT_RULES)
    labelled = flagged.select(
        *base,
        Q.failure_reasons(flagged, Q.DEFAULT_RULES).alias("reasons"),
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("split"),
    )
    out = out_dir or work_dir(spark, "quarantine")
    labelled.write.mode("overwrite").partitionBy("split", DATE).parquet(out)
    path = f"{out}/split=quarantine"
    if not path_exists(spark, path):
        return labelled.where(F.lit(False)).drop("split")
    q = spark.read.parquet(path)
    return q.select(*[F.col(c).cast(snapshot.schema[c].dataType) if c == DATE else F.col(c) for c in base], "reasons")


def _reasons_sql() -> str:
    labels = []
    for c in Q.CRITICAL_COLUMNS:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if c in ("surface_declaree", "consommation_declaree") else "")
        labels.append(f"CASE WHEN {miss} THEN 'not_null:{c}' END")
    for c in Q.NUMERIC_COLUMNS:
        ok = f"coalesce({c} >= 0" + (f" AND NOT isnan({c})" if c != "nombre_declaration" else "") + ", false)"
        labels.append(f"CASE WHEN NOT {ok} THEN 'non_negative:{c}' END")
    labels.append("CASE WHEN NOT u THEN 'unique' END")
    arr = ", ".join(labels)
    return f"""WITH {CURRENT_SQL},
f AS (SELECT *, {_UNIQUE} AS u FROM cur),
r AS (SELECT * EXCLUDE (u), list_sort(list_filter([{arr}], lambda x: x IS NOT NULL)) AS reasons FROM f)
SELECT * FROM r WHERE len(reasons) > 0"""


QUARANTINE_INVALID_ROWS_SQL = _reasons_sql()


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group of two or more rows sharing all critical values, with its size."""
    df = current(spark, tables_dir)
    return (
        df.groupBy(DATE, *Q.CRITICAL_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.countDistinct("code_departement").cast("bigint").alias("departments"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_GROUPS_SQL = f"""WITH {CURRENT_SQL}
SELECT date_execution, {_CRIT}, count(*)::BIGINT AS copies,
       count(DISTINCT code_departement)::BIGINT AS departments
FROM cur GROUP BY ALL HAVING count(*) >= 2"""


def gate_by_rule_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid share and verdict of every rule set with a critical column on every snapshot.

    All rule sets are evaluated in one scan (see ``valid_counts_many``); a set
    without a critical column is rejected and gives no row.
    """
    usable_sets = {n: r for n, r in rule_sets(spark, tables_dir).items() if r.critical}
    if not usable_sets:
        return spark.createDataFrame(
            [], "rule_set string, date_execution date, valid_rows bigint, total_rows bigint, valid_ratio double, passed boolean"
        )
    counts = Q.valid_counts_many(current(spark, tables_dir), usable_sets)
    return counts.select("rule_set", DATE, "valid_rows", "total_rows", "valid_ratio", "passed")


def _gate_sql(name: str, critical, numeric, date_col: bool) -> str:
    crit = ", ".join(critical)
    nn = " AND ".join(
        f"{c} IS NOT NULL" + (f" AND coalesce(NOT isnan({c}), false)" if c in ("surface_declaree", "consommation_declaree") else "")
        for c in critical
    )
    neg = " AND ".join(
        f"coalesce({c} >= 0" + (f" AND NOT isnan({c})" if c != "nombre_declaration" else "") + ", false)" for c in numeric
    ) or "true"
    dt = _date_ok("date_releve") if date_col else "true"
    return f"""SELECT '{name}' AS rule_set, date_execution, count_if(ok)::BIGINT AS valid_rows, count(*)::BIGINT AS total_rows,
  count_if(ok) / count(*) AS valid_ratio, count_if(ok) / count(*) >= 0.95 AS passed
FROM (SELECT date_execution, ({nn}) AND ({neg}) AND {dt}
        AND count(*) OVER (PARTITION BY date_execution, {crit}) = 1 AS ok FROM cur)
GROUP BY date_execution"""


GATE_BY_RULE_SET_SQL = f"""WITH {CURRENT_SQL}
{_gate_sql('default', Q.CRITICAL_COLUMNS, Q.NUMERIC_COLUMNS, False)}
UNION ALL
{_gate_sql('dated', Q.CRITICAL_COLUMNS, Q.NUMERIC_COLUMNS, True)}
UNION ALL
{_gate_sql('documented', ('annee_consommation', 'consommation_declaree'), ('consommation_declaree', 'surface_declaree'), False)}"""


def quality_gate(
    spark: SparkSession, tables_dir: str, ds: str = "2025-03-05", rule_set_name: str = "default"
) -> DataFrame:
    """Gate one stored snapshot with a configured rule set and return its verdict.

    An absent critical column raises; an empty snapshot gives a NULL ratio and
    fails.
    """
    rules = rule_set(spark, tables_dir, rule_set_name)
    snapshot = snapshot_of(records(spark, tables_dir), ds)
    counts = Q.valid_counts(snapshot, rules)
    day = spark.range(1).select(F.lit(ds).cast("date").alias(DATE))
    joined = day.join(counts, DATE, "left")
    thr, passed = Q.gate_columns(F.col("valid_ratio"), rules.threshold)
    return joined.select(
        DATE,
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "valid_ratio",
        thr,
        passed,
    )


QUALITY_GATE_SQL = f"""WITH {CURRENT_SQL},
f AS (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur
      WHERE date_execution = DATE '2025-03-05')
SELECT date_execution, count_if(ok)::BIGINT AS valid_rows, count(*)::BIGINT AS total_rows,
       count_if(ok) / count(*) AS valid_ratio, 0.95::DOUBLE AS threshold,
       count_if(ok) / count(*) >= 0.95 AS passed
FROM f GROUP BY 1"""


def quality_trend(spark: SparkSession, tables_dir: str, threshold: float = Q.DEFAULT_THRESHOLD) -> DataFrame:
    """Valid share of every snapshot with its change since the previous snapshot."""
    ratio = dq_valid_ratio(spark, tables_dir)
    # One row per run date: the window runs over a calendar-sized list.
    w = Window.orderBy(DATE)
    return ratio.select(
        DATE,
        "valid_ratio",
        F.lag(DATE).over(w).alias("previous_date"),
        (F.col("valid_ratio") - F.lag("valid_ratio").over(w)).alias("change"),
        F.coalesce(F.col("valid_ratio") < F.lit(float(threshold)), F.lit(True)).alias("below_threshold"),
    )


QUALITY_TREND_SQL = f"""WITH {CURRENT_SQL},
f AS (SELECT date_execution, {_NOT_NULL} AND {_NON_NEG} AND {_UNIQUE} AS ok FROM cur),
r AS (SELECT date_execution, count_if(ok) / count(*) AS valid_ratio FROM f GROUP BY 1)
SELECT date_execution, valid_ratio, lag(date_execution) OVER (ORDER BY date_execution) AS previous_date,
       valid_ratio - lag(valid_ratio) OVER (ORDER BY date_execution) AS change,
       valid_ratio < 0.95 AS below_threshold
FROM r"""


def likely_double_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings probably declared more than once in a snapshot, and the consumption counted too often."""
    return double_declarations.likely_double_declarations(current(spark, tables_dir))
