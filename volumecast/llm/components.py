"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.storage import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node, then its smaller ones, on the smallest."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct())
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(least, "a")
    return (small.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b"))).where("a > b").distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b) that is not the smallest of its
    component; `component` is that smallest node. Nulls and loops link nothing.

    Rounds of star forming: each is two aggregations and joins over all edges, nothing is
    gathered on the Spark driver, and the number of rounds grows with the logarithm of the
    longest path."""
    edges = cut_lineage(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a is not null and b is not null and a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, edges = now, cut_lineage(spark, _stars(edges))
