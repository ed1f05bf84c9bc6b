"""From raw documents to packed training sequences, one written table per stage.

Every stage reads what the one before it wrote and drops the documents it decides
against; the last one packs what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.decontamination import benchmark_passages
from wattlake.llm.exact_duplicates import exact_duplicates
from wattlake.llm.language import UNDETERMINED, identify_language, language_samples
from wattlake.llm.near_duplicates import near_duplicates
from wattlake.llm.packing import document_pieces, packed
from wattlake.llm.queries import word_vocabulary
from wattlake.llm.storage import kept
from wattlake.sources.tables import read_table


#: Marks, in a column's metadata, the one that this pipeline adds to name each row: a doc_id
#: can be missing or stand on several rows.
ROW_KEY = "corpus_pipeline.row"
ROW = "_row"


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a column that numbers its rows, under a name that is still free."""
    name = ROW
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata={ROW_KEY: True}))


def _keyed(docs: DataFrame) -> DataFrame:
    """``ROW``, and beside it the columns of ``docs`` in one struct of that name.

    Rows without a number of their own get one and are written, so that every later read
    sees the same.
    """
    columns = docs.columns
    numbers = [f.name for f in docs.schema if f.metadata.get(ROW_KEY)]
    if not numbers:
        docs = kept(_with_row(docs), "rows")
        numbers = docs.columns[-1:]
    return docs.select(F.col(numbers[0]).alias(ROW), F.struct(*columns).alias("docs"))


def _by_row(docs: DataFrame) -> DataFrame:
    """What the operators read, with ``ROW`` in place of the doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "docs.text")


def _one_of_each(docs: DataFrame, found: DataFrame, group: str, *first: Column) -> DataFrame:
    """``docs`` with one row of each group: the least by ``first``, then by doc_id.

    ``found`` has an operator's verdicts on ``_by_row(docs)``; ``group`` is its column with
    the row that it kept.
    """
    copies = kept(found.where("NOT kept").select(F.col("doc_id").alias(ROW), F.col(group).alias("group")), "copies")
    members = copies.unionByName(copies.select(F.col("group").alias(ROW), "group").distinct())
    order = F.struct(*first, F.col("docs.doc_id").isNull(), F.col("docs.doc_id"), F.col(ROW))
    ordered = docs.select(ROW, order.alias("order")).join(members, ROW)
    stays = ordered.groupBy("group").agg(F.min("order").getField(ROW).alias(ROW))
    return docs.join(members.join(stays, ROW, "left_anti"), ROW, "left_anti")


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts without letters go. Short texts
    stay even if several languages fit them equally well."""
    found = identify_language(docs.select("text", F.struct("*").alias("row")), language_samples(docs))
    return _with_row(found.where(F.col("language.lang_pred") != UNDETERMINED).select("row.*"))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space: the one
    with the most characters, then the smallest doc_id."""
    rows = _keyed(docs)
    chars = F.length(F.coalesce(F.col("docs.text").cast("string"), F.lit("")))
    return _one_of_each(rows, exact_duplicates(_by_row(rows)), "keep_id", -chars).select("docs.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% common five-word shingles: the one with
    the smallest doc_id."""
    rows = _keyed(docs)
    found = near_duplicates(_by_row(rows), words=5, similarity=0.8)
    return _one_of_each(rows, found, "component_id").select("docs.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _keyed(docs)
    found = benchmark_passages(_by_row(rows), read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select("docs.*")


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document's pieces, with their places in training sequences."""
    return packed(document_pieces(docs, word_vocabulary()))


STAGES = [
    ("language", in_known_language),
    ("exact duplicates", one_of_each_copy),
    ("near duplicates", one_of_near_copies),
    ("decontamination", without_benchmark_items),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
