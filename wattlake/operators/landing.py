"""Operators over landed CSV files: headers, type inference, bad measures, required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.text import null_tokens_to_null, unquote_field
from wattlake.functions.validity import is_boolean_text, is_decimal_text, is_integer_text
from wattlake.sources.landed_csv import MEASURE_COLUMNS, header_fields, landed_records
from wattlake.sources.lake import DATE, LANDED, SOURCE


def normalized_headers(landed: DataFrame) -> DataFrame:
    """One row per file and header field, with ``collides`` for repeated names."""
    h = header_fields(landed)
    w = Window.partitionBy("file_name", "name")
    return h.select(
        "file_name",
        "position",
        "raw_name",
        "name",
        (F.count(F.lit(1)).over(w) > 1).alias("collides"),
    )


def field_cells(landed: DataFrame) -> DataFrame:
    """One row per data field: file, header name and null-token-handled text.

    Fields beyond the header's width have no name and are dropped; a short row
    simply has fewer cells, so its missing fields count as NULL.
    """
    recs = landed_records(landed)
    cells = recs.select("file_name", "run_date", "names", F.posexplode("fields").alias("pos", "raw"))
    named = cells.where(F.col("pos") < F.size("names")).select(
        "file_name",
        "run_date",
        F.element_at("names", F.col("pos") + 1).alias("name"),
        unquote_field(F.col("raw")).alias("text"),
    )
    return named.select("file_name", "run_date", "name", null_tokens_to_null(F.col("text")).alias("text"))


def infer_column_types(landed: DataFrame) -> DataFrame:
    """Each file column's type from all its values: bigint, double, boolean or string.

    One grouped pass with algebraic aggregates (count and ``bool_and``), so a
    file holding most rows still reduces per task before the shuffle.
    """
    cells = field_cells(landed)
    present = F.col("text").isNotNull()
    g = cells.groupBy("file_name", "name").agg(
        F.count_if(present).cast("bigint").alias("non_null"),
        F.bool_and(~present | is_integer_text(F.col("text"))).alias("_int"),
        F.bool_and(~present | is_decimal_text(F.col("text"))).alias("_dec"),
        F.bool_and(~present | is_boolean_text(F.col("text"))).alias("_bool"),
    )
    inferred = (
        F.when(F.col("non_null") == 0, F.lit("string"))
        .when(F.col("_int"), F.lit("bigint"))
        .when(F.col("_dec"), F.lit("double"))
        .when(F.col("_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    # Header names without any data row still get a row (all NULL: 'string').
    names = header_fields(landed).select("file_name", "name").distinct()
    return names.join(g, ["file_name", "name"], "left").select(
        "file_name",
        "name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
    )


def unparsable_measures(landed: DataFrame, measures=MEASURE_COLUMNS) -> DataFrame:
    """Per file and measure column present: texts that are neither null tokens nor numbers."""
    cells = field_cells(landed).where(F.col("name").isin(*measures))
    integer_col = F.col("name") == F.lit("annee_consommation")
    bad = F.col("text").isNotNull() & F.when(
        integer_col, ~is_integer_text(F.col("text"))
    ).otherwise(~is_decimal_text(F.col("text")))
    g = cells.groupBy("file_name", "name").agg(
        F.count_if(bad).cast("bigint").alias("bad_values"),
        F.min(F.when(bad, F.col("text"))).alias("example"),
    )
    names = header_fields(landed).where(F.col("name").isin(*measures)).select("file_name", "name").distinct()
    return names.join(g, ["file_name", "name"], "left").select(
        "file_name", "name", F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"), "example"
    )


def missing_required(landed: DataFrame, required) -> DataFrame:
    """One row per file and required column that no normalised header name equals."""
    wanted = landed.select(
        "file_name",
        "run_date",
        F.explode(F.array(*[F.lit(c) for c in required])).alias("column_name"),
    )
    names = header_fields(landed).select("file_name", F.col("name").alias("column_name")).distinct()
    return wanted.join(names, ["file_name", "column_name"], "left_anti").select("file_name", "run_date", "column_name")


def merged_deliveries(rows: DataFrame) -> DataFrame:
    """Rows of several files of a run date, each as often as the file that has it most often.

    The first file by name that holds a row gives it its source.
    """
    data = [c for c in rows.columns if c not in (DATE, SOURCE, LANDED)]
    per_file = rows.groupBy(DATE, *data, SOURCE, LANDED).agg(F.count("*").alias("copies"))
    merged = per_file.groupBy(DATE, *data).agg(
        F.min(F.struct(SOURCE, LANDED)).alias("file"), F.max("copies").alias("copies")
    )
    repeated = F.explode(F.array_repeat(F.col("file"), F.col("copies").cast("int"))).alias("file")
    return merged.select(DATE, *data, repeated).select(DATE, "file.*", *data)
