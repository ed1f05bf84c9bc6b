"""Columns that a landed file holds under another name, recognised by their values.

An unknown column is compared with the stored values of each column that the file lacks: how
many of its fields convert to that column's type, and how far the two distributions lie apart
(the Kolmogorov-Smirnov distance). The best one-to-one assignment is the proposal.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.validity import is_missing
from wattlake.operators.landing import field_cells, missing_required, normalized_headers
from wattlake.sources.landed_csv import CSV_COLUMNS, typed_value
from wattlake.sources.workspace import stored

#: Confidence from which an unknown column is taken for a missing one.
LEAST_CONFIDENCE = 0.8


def _value(text: Column | None = None, number: Column | None = None) -> Column:
    """Numbers and texts in one sortable type; ``number`` is exact for whole numbers too."""
    nothing = F.lit(None)
    number = nothing if number is None else number
    return F.struct(
        number.cast("double").alias("number"), (nothing if text is None else text).cast("string").alias("text")
    )


def recovered_columns(landed: DataFrame, reference: DataFrame, critical: Iterable[str]) -> DataFrame:
    """The unknown header that holds each missing critical column of each landed file.

    ``reference`` is a snapshot with sound columns. Returns one row per file and missing
    column: ``file_name``, ``run_date``, ``column_name``, and the normalised ``header`` with its
    ``confidence``, both NULL where no header reaches ``LEAST_CONFIDENCE``. Files whose headers
    collide have no rows.

    Confidence is the share of non-NULL fields that convert to the column's type, times one
    minus the largest difference between the cumulative shares of both columns' values.
    """
    colliding = normalized_headers(landed).where("collides").select("file_name")
    missing = stored(missing_required(landed, critical).join(colliding, "file_name", "left_anti"), "missing-columns")
    kinds = {c: dict(CSV_COLUMNS).get(c, "string") for c in missing.select("column_name").distinct().toPandas()["column_name"]}
    if not kinds:
        return missing.select("*", F.lit(None).cast("string").alias("header"), F.lit(None).cast("double").alias("confidence"))

    incomplete = landed.join(missing.select("file_name"), "file_name", "left_semi")
    unknown = field_cells(incomplete).where(F.col("text").isNotNull() & ~F.col("name").isin(reference.columns))
    texts = unknown.groupBy("file_name", F.col("name").alias("header"), "text").agg(F.count("*").alias("copies"))
    read = F.lit(None).cast("struct<number: double, text: string>")
    for column, kind in kinds.items():
        typed = typed_value(F.col("text"), kind)
        value = _value(text=typed) if kind == "string" else _value(number=typed)
        read = F.when(F.col("column_name") == column, F.when(typed.isNotNull(), value)).otherwise(read)
    values = stored(
        texts.join(missing.select("file_name", "column_name"), "file_name")
        .groupBy("file_name", "header", "column_name", read.alias("value"))
        .agg(F.sum("copies").alias("copies")),
        "candidate-values",
    )
    known = stored(_shares_of_reference(reference, kinds, values), "reference-shares")

    # Between two values of the file its share stands still, so the distance is greatest at one
    # of them, or right before.
    one = Window.partitionBy("file_name", "header", "column_name")
    upto = F.sum("copies").over(one.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    shares = (
        values.where("value IS NOT NULL")
        .withColumns({"upto": upto, "converted": F.sum("copies").over(one)})
        .join(known, ["column_name", "value"])
    )
    after = F.abs(F.col("upto") / F.col("converted") - F.col("share_upto"))
    before = F.abs((F.col("upto") - F.col("copies")) / F.col("converted") - F.col("share_below"))
    keys = ["file_name", "header", "column_name"]
    distance = shares.groupBy(*keys).agg(F.max(F.greatest(after, before)).alias("distance"), F.max("converted").alias("converted"))
    fields = values.groupBy(*keys).agg(F.sum("copies").alias("fields"))
    confidence = (1 - F.col("distance")) * F.col("converted") / F.col("fields")
    pairs = distance.join(fields, keys).select(*keys, confidence.alias("confidence")).where(F.col("confidence") >= LEAST_CONFIDENCE)
    best = pairs.groupBy("file_name").applyInPandas(
        _best_assignment, "file_name string, column_name string, header string, confidence double"
    )
    return missing.join(best, ["file_name", "column_name"], "left").select(
        "file_name", "run_date", "column_name", "header", "confidence"
    )


def _shares_of_reference(reference: DataFrame, kinds: dict[str, str], values: DataFrame) -> DataFrame:
    """For every value of the files, the share of stored values up to it and below it.

    Values are counted within narrow ranges first, so no task ranks a whole column.
    """
    columns = []
    for column, kind in kinds.items():
        present = ~is_missing(F.col(column), reference.schema[column].dataType)
        value = _value(text=F.col(column)) if kind == "string" else _value(number=F.col(column))
        columns.append(F.struct(F.lit(column).alias("column_name"), F.when(present, value).alias("value")))
    known = reference.select(F.inline(F.array(*columns))).where("value IS NOT NULL")
    counted = known.groupBy("column_name", "value").agg(F.count("*").alias("copies"))
    asked = values.where("value IS NOT NULL").select("column_name", "value", F.lit(0).cast("long").alias("copies"))
    points = counted.unionByName(asked.distinct()).groupBy("column_name", "value").agg(F.sum("copies").alias("copies"))
    # Both parts grow with the value: the first characters of a text, a rounded logarithm of a number.
    part = F.struct(F.floor(F.asinh("value.number") * 64).alias("n"), F.substring("value.text", 1, 3).alias("t"))
    points = points.withColumn("part", part)
    in_order = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = points.groupBy("column_name", "part").agg(F.sum("copies").alias("inside"))
    parts = parts.select(
        "column_name",
        "part",
        (F.sum("inside").over(in_order) - F.col("inside")).alias("below"),
        F.sum("inside").over(Window.partitionBy("column_name")).alias("total"),
    )
    within = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("below") + F.sum("copies").over(within)
    ranked = points.join(stored(parts, "value-ranges"), ["column_name", "part"]).withColumn("upto", upto).where("total > 0")
    return ranked.select(
        "column_name",
        "value",
        (F.col("upto") / F.col("total")).alias("share_upto"),
        ((F.col("upto") - F.col("copies")) / F.col("total")).alias("share_below"),
    )


def _best_assignment(pairs: pd.DataFrame) -> pd.DataFrame:
    """One file's pairs with the greatest total confidence, each header and column used once."""
    best: dict[frozenset, tuple[float, list[int]]] = {frozenset(): (0.0, [])}
    pairs = pairs.sort_values(["column_name", "header"]).reset_index(drop=True)
    for _, options in pairs.groupby("column_name"):
        for used, (total, chosen) in list(best.items()):
            for i, header, confidence in zip(options.index, options["header"], options["confidence"], strict=True):
                if header not in used:
                    key, new = used | {header}, total + confidence
                    if new > best.get(key, (-1.0, []))[0]:
                        best[key] = (new, [*chosen, i])
    chosen = max(best.values(), key=lambda b: b[0])[1]
    return pairs.loc[chosen, ["file_name", "column_name", "header", "confidence"]]
