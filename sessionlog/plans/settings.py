"""Spark settings for running the jobs on large inputs.

The jobs rely on adaptive query execution: it turns joins against small key
sets into broadcasts after measuring them, splits skewed join and rebalance
partitions, and merges small shuffle partitions. The number of shuffle
partitions and the scan split size are derived from the input volume so that
a task handles about ``target_bytes`` of data.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
# Parsed lines and fact rows take a few times the room of the compressed
# Parquet input once they are shuffled.
SHUFFLE_EXPANSION = 3


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(conf).getContentSummary(hpath).getLength())


def recommended_settings(total_input_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> dict[str, str]:
    """Settings for an input of ``total_input_bytes``; pass them to the session builder."""
    partitions = max(200, math.ceil(total_input_bytes * SHUFFLE_EXPANSION / target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def apply_settings(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> dict[str, str]:
    """Measure ``tables_dir`` and set the recommended runtime settings on the session."""
    settings = recommended_settings(input_bytes(spark, tables_dir), target_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
