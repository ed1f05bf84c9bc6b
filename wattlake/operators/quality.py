"""Row-level data-quality rules and the quality gate.

A rule set names *critical* columns (present, and together the duplicate key),
*numeric* columns (present and >= 0), *date* columns (a real day in one of the
accepted formats) and *typed* columns (convert to an expected type). A row is
valid when it passes every rule and no other row of its snapshot has the same
values in all critical columns; every copy of a repeated tuple fails, the first
included. A snapshot passes the gate when its valid share reaches the threshold.

Two plan shapes are provided:

* :func:`valid_counts` needs no join. It groups by the run keys and the critical
  tuple with a count and a count of rows passing the other rules, then counts the
  groups of size one that pass. Most tuples are unique, so of many rows each task
  gets a limited share.
* :func:`with_rule_flags` labels every row. Duplicate counts come from the same
  aggregate and are joined back on the tuple with null-safe equality; adaptive
  execution splits a hot tuple's partition instead of sending it to one task, as
  a window over the tuple would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.validity import (
    any_valid_date,
    is_integer_text,
    is_present,
    non_negative,
    valid_date,
)

DATE = "date_execution"

# The critical and numeric columns of the daily job's default rule set.
CRITICAL_COLUMNS = (
    "annee_consommation",
    "meta_categorie_activite",
    "categorie_activite",
    "sous_categorie_activite",
    "nombre_declaration",
    "surface_declaree",
    "consommation_declaree",
)
NUMERIC_COLUMNS = ("nombre_declaration", "surface_declaree", "consommation_declaree")
DEFAULT_THRESHOLD = 0.95

#: Rows whose tuples one task counts. Nearly every row is a group of its own there.
ROWS_PER_TASK = 1_500_000


class MissingColumnError(ValueError):
    """A critical column of the rule set is absent from the input."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("missing critical column(s): " + ", ".join(self.missing))


class QualityGateError(RuntimeError):
    """The valid share of a snapshot is below the threshold."""


class RuleSetError(ValueError):
    """A rule set that cannot gate anything, such as one without critical columns."""


@dataclass(frozen=True)
class RuleSet:
    """Column lists and threshold of one quality configuration."""

    name: str = "default"
    critical: tuple[str, ...] = CRITICAL_COLUMNS
    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    dates: tuple[tuple[str, tuple[str, ...]], ...] = ()
    types: tuple[tuple[str, str], ...] = ()
    threshold: float = DEFAULT_THRESHOLD
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def check_usable(self) -> None:
        if not self.critical:
            raise RuleSetError(f"rule set {self.name!r} has no critical column")


DEFAULT_RULES = RuleSet()


def load_rule_sets(rule_sets: DataFrame) -> dict[str, RuleSet]:
    """Build :class:`RuleSet` objects from a configuration table.

    The table has one row per rule (``rule_set``, ``column_name``, ``role``,
    ``expected_type``, ``date_format``, ``threshold``). It is configuration, a
    few rows per set, so it is read on the driver.
    """
    rows = rule_sets.distinct().collect()
    grouped: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: (r["rule_set"], r["column_name"], r["role"], r["date_format"] or "")):
        g = grouped.setdefault(
            r["rule_set"], {"critical": [], "numeric": [], "dates": {}, "types": {}, "threshold": r["threshold"]}
        )
        g["threshold"] = r["threshold"]
        role = r["role"]
        col = r["column_name"]
        if role == "critical" and col not in g["critical"]:
            g["critical"].append(col)
        elif role == "numeric" and col not in g["numeric"]:
            g["numeric"].append(col)
        elif role == "date" and r["date_format"]:
            g["dates"].setdefault(col, [])
            if r["date_format"] not in g["dates"][col]:
                g["dates"][col].append(r["date_format"])
        elif role == "type" and r["expected_type"]:
            g["types"][col] = r["expected_type"]
    return {
        name: RuleSet(
            name=name,
            critical=tuple(g["critical"]),
            numeric=tuple(g["numeric"]),
            dates=tuple((c, tuple(f)) for c, f in sorted(g["dates"].items())),
            types=tuple(sorted(g["types"].items())),
            threshold=float(g["threshold"]),
        )
        for name, g in grouped.items()
    }


def missing_critical(columns, rules: RuleSet) -> list[str]:
    """Critical columns of ``rules`` absent from ``columns``."""
    have = set(columns)
    return [c for c in rules.critical if c not in have]


def require_columns(df: DataFrame, rules: RuleSet) -> None:
    """Raise :class:`MissingColumnError` when a critical column is absent."""
    missing = missing_critical(df.columns, rules)
    if missing:
        raise MissingColumnError(missing)


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def not_null_flag(df: DataFrame, columns) -> Column:
    """All ``columns`` present (not NULL, not NaN); the empty string is present."""
    flag = F.lit(True)
    for c in columns:
        flag = flag & is_present(F.col(c), _dtype(df, c))
    return flag


def non_negative_flag(df: DataFrame, columns) -> Column:
    """All present ``columns`` non-missing and >= 0; absent columns are skipped."""
    flag = F.lit(True)
    for c in columns:
        if c in df.columns:
            flag = flag & non_negative(F.col(c), _dtype(df, c))
    return flag


def date_flag(df: DataFrame, dates) -> Column:
    """Each present date column is a real day in one of its formats."""
    flag = F.lit(True)
    for c, formats in dates:
        if c in df.columns:
            flag = flag & any_valid_date(F.col(c).cast("string"), formats)
    return flag


def _type_ok(col: Column, dtype, expected: str) -> Column:
    simple = dtype.simpleString()
    if expected == "bigint":
        if simple in ("bigint", "int", "smallint", "tinyint"):
            return F.lit(True)
        if simple == "string":
            return col.isNull() | is_integer_text(col)
        return col.isNull() | (col.try_cast("bigint").isNotNull() & (col == F.floor(col)))
    if expected == "double":
        if simple in ("double", "float", "bigint", "int", "smallint", "tinyint") or simple.startswith("decimal"):
            return F.lit(True)
        return col.isNull() | col.try_cast("double").isNotNull()
    if expected == "date":
        if simple == "date":
            return F.lit(True)
        return col.isNull() | valid_date(col.cast("string"), "yyyy-MM-dd")
    if expected == "string":
        return F.lit(True)
    return col.isNull() | col.try_cast(expected).isNotNull()


def type_flag(df: DataFrame, types) -> Column:
    """Each present typed column is NULL or converts to its expected type."""
    flag = F.lit(True)
    for c, expected in types:
        if c in df.columns:
            flag = flag & F.coalesce(_type_ok(F.col(c), _dtype(df, c), expected), F.lit(False))
    return flag


def row_rules_flag(df: DataFrame, rules: RuleSet) -> Column:
    """Every rule except the duplicate rule."""
    return (
        not_null_flag(df, rules.critical)
        & non_negative_flag(df, rules.numeric)
        & date_flag(df, rules.dates)
        & type_flag(df, rules.types)
    )


def duplicate_counts(df: DataFrame, columns, keys=(DATE,)) -> DataFrame:
    """Row count of every (keys, columns) tuple; NULL equals NULL, NaN equals NaN."""
    return df.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("copies"))


def with_unique_flag(df: DataFrame, columns, keys=(DATE,), name: str = "unique_ok") -> DataFrame:
    """Add ``name``: false when another row shares all ``columns`` within ``keys``.

    Rows are joined only with the tuples that occur more than once.
    """
    cols = [*keys, *columns]
    repeated = duplicate_counts(df, columns, keys).where("copies > 1")
    renamed = repeated.select(*[F.col(c).alias(f"_dk{i}") for i, c in enumerate(cols)], "copies")
    cond = [df[c].eqNullSafe(renamed[f"_dk{i}"]) for i, c in enumerate(cols)]
    joined = df.join(renamed, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.col("copies").isNull().alias(name))


def with_rule_flags(df: DataFrame, rules: RuleSet = DEFAULT_RULES, keys=(DATE,)) -> DataFrame:
    """Add ``not_null_ok``, ``non_negative_ok``, ``unique_ok`` and ``is_valid``.

    ``date_ok`` and ``type_ok`` are added when the rule set has such rules.
    """
    rules.check_usable()
    require_columns(df, rules)
    flags = {
        "not_null_ok": not_null_flag(df, rules.critical),
        "non_negative_ok": non_negative_flag(df, rules.numeric),
    }
    if rules.dates:
        flags["date_ok"] = date_flag(df, rules.dates)
    if rules.types:
        flags["type_ok"] = type_flag(df, rules.types)
    flagged = with_unique_flag(df.withColumns(flags), rules.critical, keys)
    valid = F.lit(True)
    for name in [*flags, "unique_ok"]:
        valid = valid & F.col(name)
    return flagged.withColumn("is_valid", valid)


def _tuple_key(columns) -> list[Column]:
    """Two 64-bit hashes that stand for the values of ``columns``, NULL positions included.

    As in a grouping by the columns themselves, NaN equals NaN and -0.0 equals 0.0. Together
    the hashes have 128 bits: among a billion tuples, the odds that any two differing ones
    agree are about one in 10^21.
    """
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*marked).alias("_key"), F.xxhash64(F.lit("second"), *marked).alias("_key2")]


def checked_tuples(df: DataFrame, rules: RuleSet = DEFAULT_RULES, keys=(DATE,)) -> DataFrame:
    """Every row as ``keys``, the short key of its critical tuple and whether it passes the other rules."""
    rules.check_usable()
    require_columns(df, rules)
    return df.select(*keys, *_tuple_key(rules.critical), row_rules_flag(df, rules).alias("_valid"))


def valid_counts(df: DataFrame, rules: RuleSet = DEFAULT_RULES, keys=(DATE,), rows: int = 0) -> DataFrame:
    """``keys``, ``valid_rows``, ``total_rows`` and ``valid_ratio`` without a join.

    Tuples are counted by a short key of fixed size. Most tuples are unique, so a task holds
    nearly one group per row, and with their texts the groups would take several times the memory.
    ``rows`` is the size of ``df``, where it is known (see :func:`count_tuples`).
    """
    return count_tuples(checked_tuples(df, rules, keys), keys, rows)


def count_tuples(tuples: DataFrame, keys=(DATE,), rows: int = 0) -> DataFrame:
    """The counts of :func:`valid_counts` from what :func:`checked_tuples` returns.

    With ``rows``, their number, many rows are dealt out by tuple before any is counted, to as
    many tasks as they need: a task's memory then depends neither on the size of the input
    nor on the session's number of shuffle partitions.
    """
    if rows > ROWS_PER_TASK:
        tuples = tuples.repartition(-(-rows // ROWS_PER_TASK), *keys, "_key", "_key2")
    groups = tuples.groupBy(*keys, "_key", "_key2").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_valid").alias("_ok"),
    )
    per_key = groups.groupBy(*keys).agg(
        F.sum(F.when(F.col("_n") == 1, F.col("_ok")).otherwise(F.lit(0))).cast("bigint").alias("valid_rows"),
        F.sum("_n").cast("bigint").alias("total_rows"),
    )
    return per_key.withColumn(
        "valid_ratio",
        F.when(F.col("total_rows") > 0, F.col("valid_rows") / F.col("total_rows")).cast("double"),
    )


def gate_columns(ratio: Column, threshold: float) -> tuple[Column, Column]:
    """``threshold`` and ``passed`` (ratio >= threshold; no ratio fails)."""
    return (
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(ratio >= F.lit(float(threshold)), F.lit(False)).alias("passed"),
    )


def gate_message(ratio: Column, threshold: float) -> Column:
    """NULL when passing, else ``'valid share X.XX% < T%'``."""
    pct = F.format_number(ratio * 100, 2)
    pct = F.regexp_replace(pct, ",", "")
    thr = str(float(threshold) * 100)
    return F.when(
        ~F.coalesce(ratio >= F.lit(float(threshold)), F.lit(False)),
        F.concat(F.lit("valid share "), F.coalesce(pct, F.lit("NaN")), F.lit("% < "), F.lit(thr), F.lit("%")),
    )


def rule_failures(df: DataFrame, rules: RuleSet = DEFAULT_RULES, keys=(DATE,)) -> DataFrame:
    """Per key, rule and column: the rows failing it (only rules that some row fails).

    Rules are ``not_null`` per critical column, ``non_negative`` per numeric column
    and ``unique`` for the critical tuple (column ``*``). ``share`` divides by the
    key's total row count. One pass over the rows, then an unpivot of the counts.
    """
    rules.check_usable()
    require_columns(df, rules)
    labels = []
    exprs = []
    for c in rules.critical:
        labels.append(("not_null", c))
        exprs.append(~is_present(F.col(c), _dtype(df, c)))
    for c in rules.numeric:
        if c in df.columns:
            labels.append(("non_negative", c))
            exprs.append(~non_negative(F.col(c), _dtype(df, c)))
    groups = df.groupBy(*keys, *rules.critical).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(e).alias(f"_f{i}") for i, e in enumerate(exprs)],
    )
    per_key = groups.groupBy(*keys).agg(
        F.sum("_n").alias("_total"),
        *[F.sum(f"_f{i}").alias(f"_f{i}") for i in range(len(exprs))],
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("_dup"),
    )
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_f{i}").alias("failing_rows"))
        for i, (rule, col) in enumerate(labels)
    ]
    entries.append(
        F.struct(F.lit("unique").alias("rule"), F.lit("*").alias("column_name"), F.col("_dup").alias("failing_rows"))
    )
    exploded = per_key.select(*keys, "_total", F.explode(F.array(*entries)).alias("_e"))
    return exploded.where(F.col("_e.failing_rows") > 0).select(
        *keys,
        F.col("_e.rule").alias("rule"),
        F.col("_e.column_name").alias("column_name"),
        F.col("_e.failing_rows").cast("bigint").alias("failing_rows"),
        (F.col("_e.failing_rows") / F.col("_total")).cast("double").alias("share"),
    )


def failure_reasons(df: DataFrame, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Sorted labels of the rules a flagged row fails (needs ``unique_ok``)."""
    labels = []
    for c in rules.critical:
        labels.append(F.when(~is_present(F.col(c), _dtype(df, c)), F.lit(f"not_null:{c}")))
    for c in rules.numeric:
        if c in df.columns:
            labels.append(F.when(~non_negative(F.col(c), _dtype(df, c)), F.lit(f"non_negative:{c}")))
    labels.append(F.when(~F.col("unique_ok"), F.lit("unique")))
    return F.array_sort(F.array_compact(F.array(*labels)))


def valid_counts_many(df: DataFrame, rule_sets: dict[str, RuleSet], keys=(DATE,)) -> DataFrame:
    """Valid counts and verdicts of several rule sets in one scan and one shuffle.

    Rule sets that share a critical key are counted together. Each row is expanded once
    per distinct critical key, as the short key of its tuple (see :func:`valid_counts`),
    before the partial aggregate; a second aggregate turns group counts into valid-row
    counts. Columns: ``rule_set``, ``keys``, ``valid_rows``, ``total_rows``,
    ``valid_ratio``, ``threshold`` and ``passed``.
    """
    names = sorted(rule_sets)
    for n in names:
        rule_sets[n].check_usable()
        require_columns(df, rule_sets[n])
    key_sets = sorted({tuple(rule_sets[n].critical) for n in names})
    pairs = [(f"_key{i}", f"_key{i}b") for i in range(len(key_sets))]
    short = [k.alias(name) for ks, pair in zip(key_sets, pairs) for k, name in zip(_tuple_key(ks), pair)]
    flags = [row_rules_flag(df, rule_sets[n]).alias(f"_ok{i}") for i, n in enumerate(names)]
    rows = df.select(*keys, *flags, *short)
    # The first key that a grouping set holds tells which one it is.
    which = F.coalesce(*[F.when(F.grouping(pair[0]) == 0, F.lit(i)) for i, pair in enumerate(pairs)])
    grouped = rows.groupingSets([[*keys, *pair] for pair in pairs], *keys, *[name for pair in pairs for name in pair]).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(f"_ok{i}").alias(f"_ok{i}") for i in range(len(names))], which.alias("_gid")
    )
    per = grouped.groupBy(*keys, "_gid").agg(
        F.sum("_n").cast("bigint").alias("_total"),
        *[
            F.sum(F.when(F.col("_n") == 1, F.col(f"_ok{i}")).otherwise(F.lit(0))).cast("bigint").alias(f"_v{i}")
            for i in range(len(names))
        ],
    )
    parts = []
    for i, n in enumerate(names):
        rules = rule_sets[n]
        want = key_sets.index(tuple(rules.critical))
        ratio = F.when(F.col("_total") > 0, F.col(f"_v{i}") / F.col("_total")).cast("double")
        thr, passed = gate_columns(ratio, rules.threshold)
        parts.append(
            per.where(F.col("_gid") == want).select(
                F.lit(n).alias("rule_set"),
                *keys,
                F.col(f"_v{i}").alias("valid_rows"),
                F.col("_total").alias("total_rows"),
                ratio.alias("valid_ratio"),
                thr,
                passed,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
