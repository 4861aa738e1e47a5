"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.llm.tables import written


def _smallest_links(edges: DataFrame) -> DataFrame:
    """One alternation of the large-star and small-star steps."""
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    best = both.groupBy("low").agg(F.min("high").alias("best"))
    large = (
        both.where("high > low")
        .join(best, "low")
        .select(F.least("low", "best").alias("low"), "high")
        .distinct()
    )
    best = large.groupBy("high").agg(F.min("low").alias("best"))
    moved = large.join(best, "high").where("low > best").select(F.col("best").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(best.select(F.col("best").alias("low"), "high")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link.

    ``edges`` has the columns ``a`` and ``b`` in any order; repeated edges,
    loops and edges with a NULL end are allowed. Every pass writes its edges
    to the shared folder, and the number of passes grows with the logarithm
    of the longest path.
    """
    current = written(
        edges.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(),
        "links",
    )
    before, after = None, _state(current)
    while before != after:
        current = written(_smallest_links(current), "links")
        before, after = after, _state(current)
    roots = current.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)
