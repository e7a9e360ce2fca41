"""Fact tables: one row per document token with its search context.

A result line lists documents; the search that produced them is on an earlier
line, and nothing but position links them. The builders differ only in where
context may come from:

* :func:`facts_by_session` - the latest header of the same session (file).
  The recommended scope: it never borrows context from another session.
* :func:`facts_global` - the latest header anywhere before, across sessions,
  with each row's date taken from the latest dated open.
* :func:`facts_by_date` - the production builder: context
  carried within groups of the *gated* date (:func:`gate_dates`), repeats merged.
* :func:`facts_basic` - the earliest extraction, with no carrying at all.

All context is filled on lines first and exploded to tokens afterwards, since
every token of a line shares one context: fewer rows travel through the fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlog.functions import columns as C
from sessionlog.operators.fill import DEFAULT_FAN_BITS, forward_fill, key_ranges

FACT_COLUMNS = ["document_id", "search_type", "is_doc_open", "search_query", "opening_date"]
LINE_FACT_COLUMNS = ["file_no", "line_no", "pos", *FACT_COLUMNS]

# A date key that no real date maps to, so the NULL date can be a group of its
# own in joins and window partitions without null-safe comparisons.
_NO_DATE = -(2**63)

# Most calendar days that are broadcast, about 270 years.
_MOST_DATES = 100_000


def explode_documents(df: DataFrame) -> DataFrame:
    """One row per ``document_ids`` element with its 0-based ``pos``.

    A line with no id keeps one row whose ``document_id`` is ''.
    """
    others = [c for c in df.columns if c != "document_ids"]
    return df.select(*others, F.posexplode("document_ids").alias("pos", "document_id")).withColumn(
        "pos", F.col("pos").cast("long")
    )


def clean_blanks(df: DataFrame) -> DataFrame:
    """Blank id, type and query become NULL; rows without an id are dropped."""
    return df.select(
        *[C.blank_to_null(c).alias(c) if c in ("document_id", "search_type", "search_query") else F.col(c)
          for c in df.columns]
    ).where(F.col("document_id").isNotNull())


def facts_by_session(
    parsed: DataFrame, ranges: list[tuple[int, int]] | None = None, fan_bits: int = DEFAULT_FAN_BITS
) -> DataFrame:
    """Session-scope facts: context and date carried within one file only.

    ``parsed`` has :data:`~sessionlog.operators.parse.PARSED_COLUMNS` with one
    row per line. Output columns: :data:`LINE_FACT_COLUMNS`; repeats kept.
    """
    lines = parsed.select("file_no", "line_no", "document_ids", "is_doc_open", "search_type", "search_query",
                          "opening_date")
    if ranges is None:
        ranges = key_ranges(lines, ["line_no"])
    filled = forward_fill(lines, ["search_type", "search_query", "opening_date"], ["line_no"], scope=["file_no"],
                          fan_bits=fan_bits, ranges=ranges)
    return clean_blanks(explode_documents(filled)).select(*LINE_FACT_COLUMNS)


def facts_global(
    parsed: DataFrame, ranges: list[tuple[int, int]] | None = None, fan_bits: int = DEFAULT_FAN_BITS
) -> DataFrame:
    """Global-scope facts: context carried over all lines in (file_no, line_no) order.

    ``opening_date`` becomes the date of the latest dated open at or before
    the line. Output columns: :data:`LINE_FACT_COLUMNS`; repeats kept.
    """
    lines = parsed.select(
        "file_no", "line_no", "document_ids", "is_doc_open", "search_type", "search_query",
        F.when(F.col("is_doc_open"), F.col("opening_date")).alias("opening_date"),
    )
    if ranges is None:
        ranges = key_ranges(lines, ["file_no", "line_no"])
    filled = forward_fill(lines, ["search_type", "search_query", "opening_date"], ["file_no", "line_no"],
                          fan_bits=fan_bits, ranges=ranges)
    return clean_blanks(explode_documents(filled)).select(*LINE_FACT_COLUMNS)


def gate_dates(parsed: DataFrame) -> DataFrame:
    """Add ``gated_date``: the line's own date if an open on that date lies at or before it.

    Order is global by (file_no, line_no). Nothing is filled from other lines.
    The first open of each date is found with one aggregate (one row per date,
    merged map-side), counted and broadcast. Should bad data ever give more
    dates than :data:`_MOST_DATES`, it is a shuffle join; undated lines then have
    a join key that spreads them over all tasks and matches no date, so the NULL
    group never lands in a single task.
    """
    first_open = (
        parsed.where(F.col("is_doc_open") & F.col("opening_date").isNotNull())
        .groupBy(F.unix_date("opening_date").cast("long").alias("_jk"))
        .agg(F.min(F.struct("file_no", "line_no")).alias("_first_open"))
        .withColumn("_jt", F.lit(0))
        .checkpoint()
    )
    if first_open.count() <= _MOST_DATES:
        first_open = F.broadcast(first_open)
    dated = F.col("opening_date").isNotNull()
    keyed = parsed.select(
        "*",
        F.when(dated, F.unix_date("opening_date").cast("long")).otherwise(F.xxhash64("file_no", "line_no")).alias("_jk"),
        F.when(dated, F.lit(0)).otherwise(F.lit(1)).alias("_jt"),
    )
    joined = keyed.join(first_open, on=["_jk", "_jt"], how="left")
    gated = F.when(F.struct("file_no", "line_no") >= F.col("_first_open"), F.col("opening_date"))
    return joined.select(*parsed.columns, gated.alias("gated_date"))


def facts_by_date(
    parsed: DataFrame, ranges: list[tuple[int, int]] | None = None, fan_bits: int = DEFAULT_FAN_BITS
) -> DataFrame:
    """Date-scope facts, the production builder.

    Context is carried within groups of the gated date (NULL is one group) in
    global (file_no, line_no) order; '' resets the carried query. Rows are
    exploded, blanks cleaned and equal rows merged. Output: :data:`FACT_COLUMNS`.
    """
    gated = gate_dates(parsed).select(
        "file_no", "line_no", "document_ids", "is_doc_open", "search_type", "search_query",
        F.col("gated_date").alias("opening_date"),
        F.coalesce(F.unix_date("gated_date").cast("long"), F.lit(_NO_DATE)).alias("_date_key"),
    )
    if ranges is None:
        ranges = key_ranges(parsed, ["file_no", "line_no"])
    filled = forward_fill(gated, ["search_type", "search_query"], ["file_no", "line_no"], scope=["_date_key"],
                          fan_bits=fan_bits, ranges=ranges)
    return clean_blanks(explode_documents(filled)).select(*FACT_COLUMNS).distinct()


def facts_basic(lines: DataFrame) -> DataFrame:
    """The earliest extraction: tokens with raw date text, type and open flag.

    ``lines`` are ``file_no, line_no, log`` (no line is dropped, not even
    ``$0``). Nothing is carried or cleaned; '' ids are kept and repeats stay.
    Output: ``file_no, line_no, pos, document_id, date, search_type, is_doc_open``.
    """
    event = C.event_type("log")
    df = lines.select(
        "file_no", "line_no",
        C.document_ids("log").alias("document_ids"),
        C.stamp_text("log").alias("date"),
        C.search_type(event).alias("search_type"),
        (event == "DOC_OPEN").alias("is_doc_open"),
    )
    return explode_documents(df).select("file_no", "line_no", "pos", "document_id", "date", "search_type",
                                        "is_doc_open")
