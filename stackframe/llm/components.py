"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackframe.session import cut_lineage


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Join each (node, other) with the smallest id among the node and its others."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return pairs.join(least, "node")


def _both(first: tuple[str, str], second: tuple[str, str], names: tuple[str, str]) -> Column:
    """Two pairs of columns as two rows. (A union would plan everything below it twice.)"""
    return F.inline(F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip(pair, names, strict=True))) for pair in (first, second))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of every node that has an edge: the smallest node id it can reach.

    ``edges`` has the integer columns ``a`` and ``b``. Each pass hangs every node's larger
    neighbours, then its smaller ones, on the smallest neighbour, until the edges are stars
    whose centre is the root. Passes grow with the logarithm of the longest path; each writes
    its edges to the shared checkpoint folder, and only a count and a checksum reach the driver.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    seen = None
    while True:
        both = edges.select(_both(("a", "b"), ("b", "a"), ("node", "other")))
        upper = _smallest_neighbour(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        lower = _smallest_neighbour(upper)
        edges = lower.select(_both(("other", "least"), ("node", "least"), ("a", "b"))).where("a <> b").distinct()
        edges = cut_lineage(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
