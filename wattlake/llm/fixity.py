"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Every record of an archive file is hashed with its offset. The records that start in a
range of ``RANGE`` bytes make a node, ``FANOUT`` neighbouring ranges the node above, and
so on up to the file's root. Two replicas are compared root by root; only below nodes that
differ are the next lower ones looked at, down to single records. There the replicas are lined
up by content, since a lost record moves all later ones of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.storage import kept

RANGE = 1 << 16
FANOUT = 16
#: Records per archive file, on average.
FILE_RECORDS = 1000


def archive_records(pages: DataFrame, file_records: int = FILE_RECORDS) -> DataFrame:
    """WARC resource records of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``file``, ``page_id`` and ``record`` (header, blank line, the page in UTF-8,
    two line ends). Pages are dealt into files by a hash of their id. NULL pages have an
    empty body, and a NULL url is left out of the header.
    """
    files = -(-pages.count() // file_records) or 1
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    )
    return pages.select(
        F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"),
        "page_id",
        F.concat(header.cast("binary"), F.lit(b"\r\n\r\n"), body, F.lit(b"\r\n\r\n")).alias("record"),
    )


def record_digests(records: DataFrame) -> DataFrame:
    """``file``, ``page_id``, ``offset``, ``length`` and ``digest`` of records laid end to end.

    Records lie in page_id order; repeated ids follow each other by their content.
    """
    hashed = records.select(
        "file", "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest")
    )
    order = Window.partitionBy("file").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))


def _node(parts: Column) -> Column:
    """Digest of the (place, digest) pairs below a node, in order."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(parts))).cast("binary"), 256).alias("digest")


def hash_tree(digests: DataFrame, height: int) -> list[DataFrame]:
    """Levels of the tree, (file, node, digest) each: ranges of ``RANGE`` bytes first, roots last."""
    place = F.floor(F.col("offset") / RANGE).alias("node")
    levels = [kept(digests.groupBy("file", place).agg(_node(F.struct("offset", "length", "digest"))), "tree")]
    for _ in range(height):
        above = F.floor(F.col("node") / FANOUT).alias("above")
        level = levels[-1].groupBy("file", above).agg(_node(F.struct("node", "digest")))
        levels.append(kept(level.withColumnRenamed("above", "node"), "tree"))
    return levels


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ.

    Both sides have ``file``, ``offset``, ``length`` and ``digest``. Returns ``file``,
    ``offset``, ``length``, ``damage`` (``changed``, ``missing`` from the replica,
    ``added`` to it, or ``moved`` among the records that both have) and both digests, one row
    per differing record; equal replicas give none. The offset is that of the original, or of
    the replica for an added record. Records that only changed their offset, because others
    before them did, are sound. Rows without file or offset cannot be placed and are ignored. Rows repeated on
    both sides count once.
    """
    sides = []
    for name, side in (("original", original), ("replica", replica)):
        placed = side.where("file IS NOT NULL AND offset IS NOT NULL")
        sides.append(kept(placed.select("file", "offset", "length", "digest").distinct(), f"digests-{name}"))
    end = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    height = 0
    while end // RANGE // FANOUT**height:
        height += 1
    trees = [hash_tree(side, height) for side in sides]

    suspects = None
    for ours, theirs in zip(*map(reversed, trees), strict=True):
        if suspects is not None:
            above = F.floor(F.col("node") / FANOUT)
            ours, theirs = (_below(level, above, suspects) for level in (ours, theirs))
        pairs = ours.alias("a").join(theirs.withColumnRenamed("digest", "other"), ["file", "node"], "full")
        suspects = kept(pairs.where("NOT digest <=> other").select("file", "node"), "suspects")
    ours, theirs = (_below(side, F.floor(F.col("offset") / RANGE), suspects) for side in sides)
    return _lined_up(ours, theirs)


def _lined_up(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ once equal ones are matched in order.

    A record left over on each side, between the same two matched ones, is one that changed.
    """
    same = ["file", "length", "digest"]
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("offset"))
    joined = kept(
        ours.withColumn("nth", nth).join(
            theirs.withColumn("nth", nth).withColumnRenamed("offset", "replica_offset"), [*same, "nth"], "full"
        ),
        "matched-records",
    )
    matched = F.col("offset").isNotNull() & F.col("replica_offset").isNotNull()

    def in_order(offset: str) -> DataFrame:
        """One side's records, each with the number of matched ones before it."""
        before = Window.partitionBy("file").orderBy(offset).rowsBetween(Window.unboundedPreceding, -1)
        gap = F.coalesce(F.count_if(matched).over(before), F.lit(0))
        return joined.where(F.col(offset).isNotNull()).withColumn("gap", gap)

    def left_over(offset: str, *names: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("file", "gap").orderBy(offset)).alias("place")
        values = [F.col(c).alias(name) for c, name in zip((offset, "length", "digest"), names, strict=True)]
        return in_order(offset).where(~matched).select("file", "gap", place, *values)

    old = left_over("offset", "offset", "length", "digest")
    new = left_over("replica_offset", "replica_offset", "replica_length", "replica_digest")
    damage = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    found = old.join(new, ["file", "gap", "place"], "full").select(
        "file",
        F.coalesce("offset", "replica_offset").alias("offset"),
        F.coalesce("length", "replica_length").alias("length"),
        damage.alias("damage"),
        "digest",
        "replica_digest",
    )
    there = in_order("replica_offset").where(matched).select(*same, "nth", F.col("gap").alias("replica_gap"))
    moved = in_order("offset").where(matched).join(there, [*same, "nth"]).where("gap <> replica_gap")
    return found.unionByName(
        moved.select("file", "offset", "length", F.lit("moved").alias("damage"), "digest", F.col("digest").alias("replica_digest"))
    )


def _below(level: DataFrame, above: Column, suspects: DataFrame) -> DataFrame:
    """The rows of ``level`` whose node above differs between the replicas."""
    marked = level.withColumn("above", above)
    nodes = suspects.withColumnRenamed("node", "above")
    return marked.join(nodes, ["file", "above"], "left_semi").drop("above")
