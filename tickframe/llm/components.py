"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored


def lowest(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with the lowest of u and its neighbours.

    A minimum per node is joined back, so a node with very many edges is combined before
    the shuffle and its join can be split.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(least, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected(edges: DataFrame) -> DataFrame:
    """The component (its lowest node) of every node that has an edge.

    ``edges`` has columns u and v. Alternates the two star operations of Kiveris et al.:
    hang larger neighbours on the lowest one, then smaller ones, until nothing moves. The
    number of passes grows with the logarithm of the largest component.
    """
    edges = stored(edges.filter("u != v").select("u", "v").distinct(), "component-edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = lowest(large.filter("u != v").distinct())
        edges = stored(
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .filter("u != v")
            .union(small.select("u", F.col("low").alias("v")))
            .distinct(),
            "component-edges",
        )
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = found
