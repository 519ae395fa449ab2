"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node
    of ``edges`` (``a``, ``b``) that is not the smallest itself.

    Each step first hangs every node's larger neighbours on its smallest one,
    then its smaller neighbours, until all edges point at the smallest node of their
    component. The number of edges never grows, and steps grow with the logarithm of the graph.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).alias("e")
    edges = stored(edges.where("a != b").select(pair("a", "b")).select("e.*").distinct(), "edges")
    state = None
    while True:
        latest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if latest == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = latest
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.explode(F.array(F.col("a"), F.col("b"))).alias("a")
        small = large.join(lowest, "a").select(ends, F.col("low").alias("b")).where("a != b")
        edges = stored(small.distinct(), "edges")
