"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.sources.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); component is the smallest node reachable.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it sees. Passes end when every node hangs directly on its component;
    links that come that way take none. Nodes with NULL ends and self-links are
    ignored. The smallest neighbour of each node is written before it is joined with the
    links, so the adaptive skew join can split a node with very many links.
    """
    links = stored(_tidy(links), "links")
    while _tangled(links):
        links = stored(_tidy(_small_star(_large_star(links))), "components")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _tangled(links: DataFrame) -> int:
    """How many nodes hang on another and have more links than that one."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("hangs")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("hangs"))
    )
    nodes = ends.groupBy("node").agg(F.max("hangs").alias("hangs"), F.count("*").alias("links"))
    return nodes.where("hangs = 1 AND links > 1").count()


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller end."""
    return (
        links.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    links = _tidy(links)
    least = stored(links.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
