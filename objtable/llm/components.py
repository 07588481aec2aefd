"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.sources.sinks import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a long, b long): its smallest member.

    Returns node, component. Alternating large-star and small-star steps hang each
    node under the smallest neighbour known so far, until every component is one
    star. Each round is written out, which keeps plans short and survives lost
    executors. A node's links pass through one task as a stream of id pairs.
    """
    edges = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    lowest, before = F.min("to").over(Window.partitionBy("node")), _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = (both.withColumn("low", F.least("node", lowest)).where("to > node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")))
        small = large.withColumn("low", lowest).select(F.explode(F.array(
            F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
        edges = materialize(spark, small.select("e.*").where("node <> to").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
