"""Exact duplicates by skew-safe combining, on DataFrame functions only.

Copies are first combined inside each input partition, then per digest and salt (the
input partition's number), then over the salts. Every stage groups by the digest and
by the whole normalised text, so a digest collision never joins different texts. A
text with very many copies reaches the last stage as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import kept

#: White space that two texts may differ in: space and tab to carriage return.
IGNORED = " \t\n\v\f\r"
SALTS = 64


def normalised(text: Column) -> Column:
    """The text without the characters in ``IGNORED``; NULL reads as empty."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for c in IGNORED:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """Which row stays of all rows whose texts are equal apart from white space.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (of equal texts, the row
    with the most characters, then the smallest doc_id), ``group_size``, ``kept``
    (doc_id = keep_id) and ``text_sha256``. ``digest`` turns the normalised text into
    that last column; it only spreads the work and may collide.

    NULL texts count as empty, and all empty texts are equal. A row without doc_id
    is kept only if no equal text has one (keep_id is then NULL). Rows that repeat
    doc_id and text are counted each and share one verdict. An empty table gives an
    empty result.
    """
    text = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("chars"),
        normalised(F.col("text")).alias("content"),
    ).withColumn("text_sha256", digest(F.col("content")))

    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    salted = text.groupBy("text_sha256", (F.spark_partition_id() % SALTS).alias("salt"), "content").agg(
        F.min(order).alias("best"), F.count("*").alias("group_size")
    )
    groups = salted.groupBy("text_sha256", "content").agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )
    # Only texts whose digests collide need their content to be told apart from here on.
    texts = groups.groupBy("text_sha256").agg(
        F.count("*").alias("texts"),
        F.any_value("best").alias("best"),
        F.any_value("group_size").alias("group_size"),
    )
    winners = kept(texts.withColumn("keep_id", F.col("best.doc_id")).drop("best"), "exact-groups")

    single = text.join(winners.where("texts = 1"), "text_sha256")
    collided = winners.where("texts > 1").select("text_sha256")
    if not collided.isEmpty():
        apart = groups.join(collided, "text_sha256", "left_semi").withColumn("keep_id", F.col("best.doc_id"))
        single = single.unionByName(text.join(apart, ["text_sha256", "content"]), allowMissingColumns=True)
    return single.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
