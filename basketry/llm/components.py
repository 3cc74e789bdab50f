"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest reachable node.

    Each round links the larger neighbours of every node to its smallest
    neighbour, then every node and its smaller neighbours to the smallest of
    them, until all links point at the root of their component. The number of
    rounds grows with the logarithm of the longest chain. Every round is
    written to the shared folder, so no lineage builds up; only a row count
    and a checksum reach the driver.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.filter("a > b").distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = _smallest_neighbour(both).withColumn("least", F.least("a", "least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest_neighbour(large)
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(small.filter("a > b").distinct())
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
