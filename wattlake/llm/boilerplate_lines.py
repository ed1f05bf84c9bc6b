"""Removal of lines that stand on many sites, on DataFrame functions only.

Each distinct line gets a small HyperLogLog sketch of the sites it stands on; sketches
merge by aggregation, so a line that is everywhere moves as one row per task. Only lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import kept

MIN_SITES = 10
#: Relative standard deviation asked of a sketch, and how many of them count as near.
SPREAD_ERROR = 0.2
NEAR = 3


def _line_key(line: Column) -> Column:
    """Two hashes of a line without the white space around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(" \t\v\f\r"))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b")))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` keys of ``lines`` (``line``, ``site``) that stand on ``min_sites`` sites or more."""
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SPREAD_ERROR).alias("sites"))
    near = NEAR * SPREAD_ERROR
    likely = kept(spread.where(F.col("sites") >= min_sites * (1 - near)), "line-spread")
    certain = F.col("sites") > min_sites * (1 + near)
    unsure = lines.join(likely.where(~certain), "line", "left_semi")
    counted = unsure.groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return likely.where(certain).unionByName(counted.where(F.col("sites") >= min_sites)).select("line")


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Whole texts without the lines that stand on ``min_sites`` sites or more.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the site); other columns are
    ignored. Returns one row per input row: ``doc_id``, ``text``, ``lines`` and
    ``removed_lines``. Lines are compared without the white space around them; blank lines
    stay. NULL texts stay NULL and have no lines. Rows without a source count for no site
    but are cleaned like the others. Rows that repeat each get a row.
    """
    rows = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.col("source").alias("site")
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    split = F.split("text", "\n")
    lines = rows.select("row", "site", F.explode(split).alias("line")).withColumn("line", _line_key(F.col("line")))
    lines = lines.where("line IS NOT NULL")
    common = kept(widespread_lines(lines.select("line", "site"), min_sites), "boilerplate")
    found = lines.select("row", "line").join(common, "line", "left_semi")
    per_row = found.groupBy("row").agg(F.collect_set("line").alias("common"))
    stays = F.filter(split, lambda line: ~F.coalesce(F.array_contains("common", _line_key(line)), F.lit(False)))
    text = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    total = F.when(F.col("text").isNull(), 0).otherwise(F.size(split))
    removed = F.when(F.col("common").isNull(), 0).otherwise(F.size(split) - F.size(stays))
    return rows.join(per_row, "row", "left").select(
        "doc_id", text.alias("text"), total.alias("lines"), removed.alias("removed_lines")
    )
