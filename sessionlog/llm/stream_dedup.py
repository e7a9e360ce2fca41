"""Exact deduplication of texts with a stream that remembers every text it has seen.

Fingerprints of the documents land in a folder. A stream reads what is new there and keeps, for each
digest and without expiry, the row that stays: its document id and where its content lies (file and row).
The state is in RocksDB, on disk, with its changes in the stream's checkpoint. So a later call with the same
store goes on where the last one ended, and compares new documents with all earlier ones.

Whoever shares a digest is then compared with the staying row byte by byte, through that location.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlog.llm.links import broadcast_if_small
from sessionlog.plans.storage import FileSystem, new_table_path

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PLACE = ["file", "row"]


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null reads as empty."""
    # Matches no single space, which most runs are.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _located(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _follow(spark: SparkSession, store: str) -> DataFrame:
    """Bring the state up to date with all fingerprints that have landed; returns the staying row of each digest."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "200")
    # RocksDB would set aside disk for its log and manifest in every partition, however little that holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB", "4")
    landed = session.readStream.schema(spark.read.parquet(f"{store}/fingerprints").schema).parquet(f"{store}/fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *_PLACE)).alias("stays")
    state = landed.groupBy("text_sha256").agg(first, F.count("*").alias("group_size"))

    def save(changes: DataFrame, batch: int) -> None:
        changes.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{store}/changes")

    query = state.writeStream.outputMode("update").option("checkpointLocation", f"{store}/stream").trigger(availableNow=True).foreachBatch(save).start()
    query.awaitTermination()
    changes = spark.read.parquet(f"{store}/changes")
    last = changes.groupBy("text_sha256").agg(F.max(F.struct("batch", "group_size", "stays")).alias("last"))
    return last.select("text_sha256", "last.stays", "last.group_size")


def deduplicate(docs: DataFrame, store: str | None = None, load: str | None = None) -> DataFrame:
    """Find the rows with equal texts; of each group the row with the smallest doc_id stays.

    `docs` must read files (Parquet), as rows are found again by file and row number; columns other than
    `doc_id` and `text` are ignored. Returns for each row: doc_id, keep_id, group_size, kept, text_sha256, file
    and row. Of repeated rows one stays. A row without doc_id stays only if all of its group lack one. With a
    `store` of an earlier call, the result covers the rows of all calls. Give each load of documents a name, `load`: a load that stopped
    half-way can then be run again, and counts once. Raises if different texts share a digest.
    """
    spark = docs.sparkSession
    store = store or new_table_path(spark, "text-dedup")
    located = _located(docs)
    landed = hashlib.sha256((load or uuid.uuid4().hex).encode()).hexdigest()[:32]
    # A folder is marked as whole when all of it is written, and one with that mark is never written again.
    if not FileSystem(spark, f"{store}/fingerprints").exists(f"load=of-{landed}/_SUCCESS"):
        prints = located.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), *_PLACE)
        prints.write.mode("append").parquet(f"{store}/fingerprints/load=of-{landed}")
    state = _follow(spark, store)
    rows = spark.read.parquet(f"{store}/fingerprints").drop("load").join(state, "text_sha256")
    rows = rows.withColumn("kept", (F.col("file") == F.col("stays.file")) & (F.col("row") == F.col("stays.row")))
    _compare_bytes(spark, rows.where("group_size > 1"))
    return rows.select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", "kept", "text_sha256", *_PLACE)


def _compare_bytes(spark: SparkSession, hits: DataFrame) -> None:
    """Compare every row that shares a digest with the row that stays."""
    hits = hits.select("text_sha256", "kept", *_PLACE).checkpoint()
    files = [r.file for r in hits.select("file").distinct().collect()]
    if not files:
        return
    texts = _located(spark.read.parquet(*files)).drop("doc_id").join(broadcast_if_small(hits, 200_000), _PLACE)
    texts = texts.select("text_sha256", "kept", normalised(F.col("text")).alias("text"))
    stays = texts.where("kept").select("text_sha256", F.col("text").alias("first_text"))
    if not texts.where("not kept").join(stays, "text_sha256").where("text != first_text").isEmpty():
        raise RuntimeError("different texts share a SHA-256 digest")
