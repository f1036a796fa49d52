"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.scratch import settle


def _oriented(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's higher neighbours to its lowest neighbour."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    higher = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    return _oriented(higher.join(lowest, "node")
                     .select(F.col("other").alias("a"), F.least("node", "lowest").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    linked = edges.join(lowest, "high")
    return _oriented(linked.select(F.col("low").alias("a"), F.col("lowest").alias("b"))
                     .unionAll(lowest.select(F.col("high").alias("a"), F.col("lowest").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node.

    Each round rewires the graph towards stars around the smallest nodes; the
    number of rounds grows with the logarithm of the longest chain.  Groups are
    reduced to one minimum per node before anything is joined back, so a node
    with very many links is never gathered in one place.  Rounds are written to
    the shared folder.  Self links, repeated links and an empty table are fine;
    links with a null end are ignored.
    """
    edges = settle(_oriented(links.dropna(subset=["a", "b"])), "links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        edges = settle(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
