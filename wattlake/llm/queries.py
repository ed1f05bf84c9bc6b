"""Ready-to-run corpus queries over a folder of tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.boilerplate_lines import without_boilerplate
from wattlake.llm.decontamination import benchmark_passages
from wattlake.llm.exact_duplicates import exact_duplicates
from wattlake.llm.language import identify_language, language_samples
from wattlake.llm.near_duplicates import near_duplicates
from wattlake.llm.near_vectors import near_duplicate_vectors
from wattlake.llm.packing import document_pieces, packed
from wattlake.llm.quality import learn_quality, score_quality
from wattlake.llm.repetition import without_repetition
from wattlake.llm.storage import mapped
from wattlake.llm.token_files import read_token_files, write_token_files
from wattlake.sources.tables import read_table
from wattlake.sources.workspace import work_dir


def word_vocabulary() -> str:
    """The tokenizer file of the token queries, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """A quarter of the documents, never learned from: crc32 of the id as text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    samples = language_samples(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its copies (white space aside) stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, similarity=0.85)


def _ids_crc32(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """crc32 of each stretch of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    ends = np.cumsum(lengths, dtype=np.int64) * 4
    starts = ends - lengths.astype(np.int64) * 4
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array([zlib.crc32(data[a:b]) for a, b in spans], np.int64)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    pieces = document_pieces(read_table(spark, tables_dir, "documents"), word_vocabulary())

    def digest(batch: pa.RecordBatch) -> dict:
        out = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length")}
        return out | {"ids_crc32": _ids_crc32(batch.column("ids").flatten().to_numpy(), out["length"].to_numpy())}

    return packed(mapped(pieces, digest, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back and check-sum every document."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, word_vocabulary())
    return read_token_files(
        spark, path, lambda ids, lengths: {"ids_crc32": _ids_crc32(ids, lengths)}, "ids_crc32 long"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights, bias = learn_quality(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs, weights, bias).select("doc_id", "quality.score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, in whatever order its parts stand there."""
    return benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sources."""
    return without_boilerplate(read_table(spark, tables_dir, "documents"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the one with the most periods, and digests of
    all of them and of the text without repetition."""
    found = without_repetition(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    # The runs are sorted by start and period, and of equal maxima the first is taken.
    longest = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
