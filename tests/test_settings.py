"""Runtime settings scale with the input."""

from __future__ import annotations

from sessionlog.plans.settings import input_bytes, recommended_settings


def test_partitions_follow_input_size():
    small = recommended_settings(10 * 1024**2)
    huge = recommended_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(huge["spark.sql.shuffle.partitions"]) > 2_000_000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_input_bytes(spark, sf0001):
    assert input_bytes(spark, sf0001) > 0
