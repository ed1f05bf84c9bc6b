"""Token-id files: documents in ascending order, their ids packed into 64-bit words.

The files are a Parquet dataset whose rows are blocks of consecutive documents:

* ``words``: the block's ids in little-endian 64-bit words. The low 4 bits of a word
  (the selector) say how many ids it holds and how wide they are; the ids follow from the
  low bits up (Simple-8b).
* ``escaped_at``, ``escaped``: places and values of ids of 2**30 or more, whose word holds 0.
* ``doc_ids``, ``lengths``: the block's documents and their numbers of ids, which give
  the offset of each document within the decoded block.
* ``shard``, ``block``, ``n_ids``: the block's place. Shards hold disjoint ranges of
  doc_id; the order of their smallest doc_id is the order of the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.storage import map_batches
from wattlake.llm.tokens import word_encoder

#: Ids per word and their width in bits, by selector.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2])
WIDTHS = 60 // PER_WORD
ESCAPED = 1 << 30

BLOCKS = """shard int, block int, n_ids long, words binary, escaped_at array<int>, escaped array<long>,
doc_ids array<long>, lengths array<int>"""


def pack_words(ids: np.ndarray) -> np.ndarray:
    """64-bit words of ids below ``ESCAPED``; zeros pad the last word."""
    if not len(ids):
        return np.zeros(0, np.uint64)
    bits = np.zeros(len(ids) + int(PER_WORD[0]), np.uint8)
    bits[: len(ids)] = np.ceil(np.log2(ids.astype(np.float64) + 1))
    choice = np.full(len(ids), len(PER_WORD) - 1, np.uint8)
    widest, reach = bits, 1  # widest id among the next ``reach``
    for selector in range(len(PER_WORD) - 1, -1, -1):
        n = int(PER_WORD[selector])
        while reach < n:
            step = min(reach, n - reach)
            widest = np.maximum(widest[:-step], widest[step:])
            reach += step
        choice[widest[: len(ids)] <= WIDTHS[selector]] = selector
    ahead, at, starts = PER_WORD[choice].tolist(), 0, []
    while at < len(ids):
        starts.append(at)
        at += ahead[at]
    starts = np.array(starts)
    selectors = choice[starts]
    words = selectors.astype(np.uint64)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(int(PER_WORD[0]), np.uint64)])
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        for k in range(PER_WORD[selector]):
            words[mine] |= padded[starts[mine] + k] << np.uint64(4 + k * WIDTHS[selector])
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of ``words``."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    counts = PER_WORD[selectors]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(PER_WORD[selector]):
            out[first[mine] + k] = words[mine] >> np.uint64(4 + k * WIDTHS[selector]) & mask
    return out[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into token files at ``path``.

    Each document ends with ``end_id``; NULL texts are empty. Documents lie in ascending
    doc_id order, those without one first; rows that repeat a doc_id lie side by side. An
    empty table writes files without blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for ids, offsets, _, _ in encoder.encode(batch.column("text")):
                ids = np.insert(ids, offsets[1:], end_id)
                large = np.flatnonzero(ids >= ESCAPED)
                words = pack_words(np.where(ids < ESCAPED, ids, 0) if len(large) else ids)
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "block": pa.array([block], pa.int32()),
                        "n_ids": pa.array([len(ids)], pa.int64()),
                        "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                        "escaped_at": pa.array([large], pa.list_(pa.int32())),
                        "escaped": pa.array([ids[large]], pa.list_(pa.int64())),
                        "doc_ids": pa.array([batch.column("doc_id").slice(row, rows)], pa.list_(pa.int64())),
                        "lengths": pa.array([np.diff(offsets) + 1], pa.list_(pa.int32())),
                    }
                )
                row, block = row + rows, block + 1

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, encode, BLOCKS).write.parquet(path)


def decode_block(words: bytes, n_ids: int, escaped_at: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """All ids of one block."""
    ids = unpack_words(np.frombuffer(words, "<u8"), n_ids).astype(np.uint32)
    ids[escaped_at] = escaped
    return ids


def read_token_files(spark: SparkSession, path: str, function, schema: str) -> DataFrame:
    """``function(ids, lengths)``'s columns for every document of the token files.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and the columns that ``function`` makes of a decoded block, described by
    ``schema``. Each block is decoded where it is read; only its results move.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, block, n_ids, words = (batch.column(c)[i].as_py() for c in ("shard", "block", "n_ids", "words"))
                lengths, escaped_at, escaped = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False)
                    for c in ("lengths", "escaped_at", "escaped")
                )
                ids, n = decode_block(words, n_ids, escaped_at, escaped), len(lengths)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": np.full(n, shard, np.int32),
                        "block": np.full(n, block, np.int32),
                        "doc_id": batch.column("doc_ids")[i].values,
                        "within": np.cumsum(lengths, dtype=np.int64) - lengths,
                        "n_tokens": lengths.astype(np.int64),
                    }
                    | function(ids, lengths)
                )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    documents = map_batches(
        blocks, decode, f"shard int, block int, doc_id long, within long, n_tokens long, {schema}"
    )
    order = Window.partitionBy("shard").orderBy("block")
    earlier = F.sum("n_ids").over(order) - F.col("n_ids")
    shards = blocks.groupBy("shard").agg(
        F.min(F.struct(F.col("doc_ids")[0].isNotNull(), F.col("doc_ids")[0])).alias("first"),
        F.sum("n_ids").alias("ids"),
    )
    # One row per shard: as many as the write had tasks.
    bases = shards.select("shard", (F.sum("ids").over(Window.orderBy("first")) - F.col("ids")).alias("base"))
    starts = blocks.select("shard", "block", earlier.alias("earlier")).join(bases, "shard")
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id",
        (F.col("base") + F.col("earlier") + F.col("within")).alias("start"),
        "n_tokens",
        *[c for c in documents.columns if c not in ("shard", "block", "doc_id", "within", "n_tokens")],
    )
