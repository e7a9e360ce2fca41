"""Helpers for jobs on links between rows: components of a graph, joins with a side of checked size, and freed shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of each query go when that query ends, not when Spark's driver next collects garbage.

    For work in many steps that writes or checkpoints what later steps read.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow table for a broadcast join if it has at most `most_rows` rows; else leave the join to Spark.

    Counts the table, so pass one that is written or checkpointed.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def connected_components(edges: DataFrame) -> DataFrame:
    """`id, component` (the smallest id of the component) for all ids of the edges `a, b` (long).

    Alternates large-star and small-star steps: every id's larger, then smaller neighbours move to its
    smallest neighbour, until each component is a star around its smallest id. Each step is a grouping and a
    join, with its result checkpointed; the number of steps grows with the logarithm of the graph's size.
    """
    state, seen = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        state = small.where("a != b").distinct().checkpoint()
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = now
