"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.plans.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) from edges ``a``, ``b`` of integers.

    Rounds of star contraction: every node hands its larger neighbours to its
    least one, then its smaller neighbours, until all edges point at the least
    node of their component. Each round is written to shared storage. Nodes
    without an edge to another node don't appear.
    """
    edges = edges.filter("a <> b").select("a", "b")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b > low").select("b", "low")
        edges = stored(smaller.union(least).toDF("a", "b").distinct(), "components")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            least = edges.select("b", "b").distinct()
            return edges.union(least).toDF("node", "component")
        state = found
