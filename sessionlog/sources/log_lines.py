"""The collector's line feed: one row per delivered line.

The collector delivers at least once, so a line (``file_no``, ``line_no``) may
arrive several times, normally with the same text. Every job reads the feed
through :func:`dedup_lines`, which keeps each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlog.plans.storage import read_table

LINES_TABLE = "search_log_lines"
LINE_KEY = ["file_no", "line_no"]


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed ``file_no, line_no, log, received_at`` from a folder of tables."""
    return read_table(spark, tables_dir, LINES_TABLE).select("file_no", "line_no", "log", "received_at")


def first_delivered_log() -> Column:
    """Aggregate: the text of a line's earliest delivery (ties: the smallest text).

    Copies of a line normally carry the same text; when they do not, the first
    delivery wins, which is also what a stream consuming the feed in arrival
    order keeps.
    """
    return F.min_by("log", F.struct("received_at", "log"))


def dedup_lines(
    feed: DataFrame, with_arrival: bool = True, by_session: bool = False, block: Column | None = None
) -> DataFrame:
    """One row per distinct (file_no, line_no).

    Columns: ``file_no, line_no, log`` (the first delivery's text) and, with
    ``with_arrival``, ``first_received_at`` (earliest copy) and ``copies``
    (rows delivered). Few lines repeat, so merging copies before the shuffle
    would gain nothing: rows are sorted once, by line and arrival, and carry
    their text once. The key is the line, so even a session that holds a large
    share of all rows is spread over all tasks.

    With ``by_session`` a session's lines stay in one task, for jobs that go on
    to work within sessions: these need no further shuffle. It is meant for
    sessions of bounded length. A ``block``, computed from ``line_no``, bounds it:
    only lines of a session with the same block then stay together.
    """
    blocks = [] if block is None else [block]
    if by_session:
        feed = feed.repartition("file_no", *blocks)
    line = Window.partitionBy("file_no", *blocks, "line_no")
    rows = feed.select(*LINE_KEY, "log", "received_at", F.row_number().over(line.orderBy("received_at", "log")).alias("_copy"))
    if with_arrival:
        rows = rows.select("*", F.min("received_at").over(line).alias("first_received_at"), F.count(F.lit(1)).over(line).alias("copies"))
    return rows.where("_copy = 1").drop("_copy", "received_at")
