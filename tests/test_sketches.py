"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sessionlog.operators import sketches as K


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_estimate_on_large_group(spark):
    df = spark.range(0, 200_000).select(F.lit(1).alias("g"), (F.col("id") % 50_000).alias("v"))
    est = K.approx_distinct_per_group(df, "g", "v", "n").first().n
    assert abs(est - 50_000) <= 0.05 * 50_000


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(7)
    values = [f"D_{min(int(rnd.paretovariate(0.8)), 5000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(v,) for v in values], "document_id string").repartition(7)
    got = {r.document_id: r.approx_count for r in K.heavy_hitters(df, "document_id", 0.01, 0.005).collect()}
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    n = len(values)
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
    for d, est in got.items():
        assert counts[d] >= 0.005 * n
        assert abs(est - counts[d]) <= 0.005 * n
