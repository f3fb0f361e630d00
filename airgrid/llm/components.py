"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node with an edge, the smallest node it is connected with: ``node``, ``component``.

    ``edges`` has two long columns.  Nodes are hung below their smallest neighbour again and
    again, first from larger neighbours, then from smaller ones, until every component is a star
    around its smallest node.  The number of rounds grows with the logarithm of a component's
    size, and each edge stays one row throughout.
    """
    one, two = edges.columns
    edges = stored(
        edges.filter(F.col(one) != F.col(two)).select(F.greatest(one, two).alias("node"), F.least(one, two).alias("component")).distinct(),
        "edges",
    )
    while not _all_stars(edges):
        both = edges.union(edges.select("component", "node")).toDF("node", "peer")
        lowest = both.groupBy("node").agg(F.min("peer").alias("low"))
        large = (
            both.join(lowest, "node")
            .filter(F.col("peer") > F.col("node"))
            .select(F.col("peer").alias("node"), F.least("node", "low").alias("peer"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("peer").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("peer").alias("node"), "low"))).alias("edge"))
            .select("edge.node", F.col("edge.low").alias("component"))
            .filter("node <> component")
            .distinct()
        )
        edges = stored(small, "edges")
    return edges.union(edges.select("component", "component").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node below another has no second edge, neither up nor down."""
    ends = F.array(F.struct("node", F.lit(1).alias("below")), F.struct(F.col("component").alias("node"), F.lit(0).alias("below")))
    tallied = edges.select(F.inline(ends)).groupBy("node").agg(F.max("below").alias("below"), F.count("*").alias("n"))
    return tallied.filter("below = 1 AND n > 1").isEmpty()
