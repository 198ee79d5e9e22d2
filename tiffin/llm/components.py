"""Connected components of a graph given by its links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node it reaches.

    `links` has columns a and b. Each step hangs every node and its larger neighbours under
    the smallest neighbour, then does the same among smaller neighbours, until all hang
    directly under their root. The steps needed grow with the logarithm of a chain's length.
    """
    edges = _kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        small = large.join(lowest, F.col("a") == F.col("n")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _kept(small.union(lowest))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _kept(edges: DataFrame) -> DataFrame:
    return stored(edges.distinct(), "components")


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
