"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

All are mergeable summaries computed with partial aggregation, so no task ever
holds more than one sketch per group, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketches with 2**14 retained hashes: exact while a group has fewer
# distinct values than that, about 0.8% relative standard error beyond.
THETA_LG_ENTRIES = 14


def approx_distinct(column: str | Column, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Estimated number of distinct non-null values (a theta sketch aggregate)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)).cast("long")


def approx_distinct_per_group(df: DataFrame, group: str, column: str, name: str) -> DataFrame:
    """Estimated distinct ``column`` values per ``group`` value (NULL is a group).

    A group with no non-null value gets 0.
    """
    return df.groupBy(group).agg(F.coalesce(approx_distinct(column), F.lit(0)).cast("long").alias(name))


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values with at least a ``support`` share of rows, with approximate counts.

    One aggregate keeps a frequent-items sketch, whose size depends on ``error``
    only, and counts the rows. Its counts are off by less than ``error/2`` times
    the row count, and values whose count reaches ``support - error/2`` of the
    rows are returned: every value with the full support is included, and none
    with less than ``support - error``. Columns: ``column``, ``approx_count``.
    NULL values are not counted as values but do count as rows.
    """
    most = int(1 / (support - error)) + 1
    top = F.expr(f"approx_top_k(`{column}`, {most}, {max(most, int(10 / error))}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).select(F.explode("top").alias("top"), "total")
    return found.where(F.col("top.count") >= (support - error / 2) * F.col("total")).select(
        F.col("top.item").alias(column), F.col("top.count").alias("approx_count")
    )


def approx_quantiles(df: DataFrame, column: str, quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """One row of approximate quantiles (rank error about ``1/accuracy``)."""
    names = list(quantiles)
    q = F.percentile_approx(column, [quantiles[n] for n in names], accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])
