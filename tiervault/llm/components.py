"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.sources.storage import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back from there."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: node, component.

    The smallest node of a component has no row of its own.
    ``links`` has the columns a and b, in either order; links of a node to itself and links with a
    NULL are ignored. Every step hangs each node's neighbours on the smallest of them, first the
    larger ones and then the smaller, until every component is a star. The number of steps grows
    with the logarithm of the longest path. Each step is stored, so a lost executor costs one step.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    edges = stored(edges, "links")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.filter(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        smaller = smaller.select(F.col("to").alias("node"), F.col("least").alias("to")).filter("node != to")
        edges = stored(smaller.unionAll(least.select("node", F.col("least").alias("to"))).distinct(), "links")
        before, now = now, _state(edges)
    return edges.select("node", F.col("to").alias("component"))
