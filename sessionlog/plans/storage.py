"""Where jobs write their tables and how they cut long plans.

All outputs and intermediate tables live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or an object
store), never on a machine-local path. Each write gets its own fresh
sub-folder, so reruns never overwrite or delete anything.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running the jobs"
        )
    return folder.rstrip("/")


def use_local_folder(spark: SparkSession) -> None:
    """In a local session that names no folder, write under a new temporary one. Never done on a cluster."""
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not named and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionlog-"))


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one written table."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back.

    The returned DataFrame has the same columns in the same order. With
    ``partition_by``, rows are first rebalanced on those columns (Spark's
    ``REBALANCE`` hint): each task then holds one partition value and writes
    one file for it, adaptive execution splits a value with a large share of
    the rows (such as the NULL date) into advisory-size pieces and merges
    small ones, and no sampling pass is needed. Without it every task would
    write one small file per value it holds. Reading back gives later steps a
    short plan and lets executors that are lost mid-job recompute from files
    instead of from the whole lineage.
    """
    spark = df.sparkSession
    path = path or new_table_path(spark, name)
    schema: StructType = df.schema
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
    else:
        writer_df = df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from a folder of tables."""
    use_local_folder(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class FileSystem:
    """Minimal Hadoop file-system access for markers and listings."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = root.rstrip("/")

    def _path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def exists(self, rel: str) -> bool:
        path = self._path(rel)
        return path.getFileSystem(self._conf).exists(path)

    def make_dir(self, rel: str) -> None:
        path = self._path(rel)
        path.getFileSystem(self._conf).mkdirs(path)

    def mark(self, rel: str) -> None:
        """Create an empty file, if there is none."""
        path = self._path(rel)
        path.getFileSystem(self._conf).createNewFile(path)

    def list_dirs(self, rel: str) -> list[str]:
        path = self._path(rel)
        fs = path.getFileSystem(self._conf)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
