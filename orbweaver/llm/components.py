"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbweaver.llm.frames import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(neighbours: DataFrame) -> DataFrame:
    """``neighbours`` (a, b) with ``least``, the smallest of ``a`` and all that stand beside it."""
    least = stored(neighbours.groupBy("a").agg(F.min("b").alias("least")), "component-least")
    return neighbours.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex in ``edges`` (a, b): columns vertex and component, its smallest vertex.

    Alternates large-star steps (link larger neighbours to the smallest one) and
    small-star steps (link smaller neighbours to it) until every component is a star.
    A vertex's neighbours are never gathered in one row, so large components are fine.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    mark = None
    while True:
        large = _to_least(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a != b").distinct(), "component-large")
        small = _to_least(large)
        small = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(small.where("a != b").distinct(), "component-edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
