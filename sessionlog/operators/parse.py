"""Parse log lines into typed columns, in one narrow, code-generated stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlog.functions import columns as C

PARSED_COLUMNS = [
    "file_no",
    "line_no",
    "event_type",
    "event_time",
    "opening_date",
    "document_ids",
    "is_doc_open",
    "search_type",
    "search_query",
]


def parse_lines(
    lines: DataFrame, drop_zero_field: bool = True, keep: tuple[str, ...] = (), shape: bool = False
) -> DataFrame:
    """Parse ``file_no, line_no, log`` lines.

    Output columns are :data:`PARSED_COLUMNS` followed by ``keep`` (for example
    ``log``) and, with ``shape``, ``starts_dollar`` (the line starts with '$').
    Lines of the discarded field ``$0`` are dropped unless ``drop_zero_field``
    is false. ``search_query`` already merges header text
    and card field text: '' on a search or field line without text, NULL on
    all other lines.
    """
    df = lines.where(~C.is_zero_field("log")) if drop_zero_field else lines
    staged = df.select(
        "file_no",
        "line_no",
        "log",
        *[c for c in keep if c != "log"],
        C.event_type("log").alias("event_type"),
        C.stamp_text("log").alias("_stamp"),
    )
    event_time = C.stamp_time("_stamp")
    return staged.select(
        "file_no",
        "line_no",
        "event_type",
        event_time.alias("event_time"),
        F.to_date(event_time).alias("opening_date"),
        C.document_ids("log").alias("document_ids"),
        (F.col("event_type") == "DOC_OPEN").alias("is_doc_open"),
        C.search_type("event_type").alias("search_type"),
        C.search_query("log", "event_type").alias("search_query"),
        *keep,
        *([F.col("log").startswith("$").alias("starts_dollar")] if shape else []),
    )
