"""Searches and what followed them within a session.

A search is a QS or CARD_SEARCH_START line. Its *span* is the later lines of
the same session up to the next search. Each line finds the search that owns
it with the bounded forward fill of :mod:`sessionlog.operators.fill` (scope:
the session), so a robot session with millions of searches is spread over many
tasks instead of one window partition. Every per-search figure is then one
aggregate keyed by (session, search), with no join back to the searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlog.functions import columns as C
from sessionlog.operators.fill import forward_fill

SEARCH_EVENTS = ("QS", "CARD_SEARCH_START")


def is_search() -> F.Column:
    return F.col("event_type").isin(*SEARCH_EVENTS)


def is_result_line() -> F.Column:
    """A result line: no keyword, not a '$' field line, at least one non-empty id."""
    return (F.col("event_type") == "") & ~F.col("starts_dollar") & (F.size(C.nonempty_ids()) > 0)


def assign_spans(parsed: DataFrame, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """Add ``search_line_no``: the search line that owns the line (itself for a search).

    NULL for lines before the first search of their session. ``parsed`` needs
    ``starts_dollar`` (see :func:`~sessionlog.operators.parse.parse_lines`).
    """
    marked = parsed.withColumn("search_line_no", F.when(is_search(), F.col("line_no")))
    return forward_fill(marked, ["search_line_no"], ["line_no"], scope=["file_no"], ranges=ranges)


def search_outcomes(spans: DataFrame) -> DataFrame:
    """One row per search: its own type and date, documents shown and opens in its span.

    Also returns ``search_time`` and ``first_open_time`` (time of the span's
    first timed open, by line order) for timing reports, and ``search_text``,
    the last text of the search line and its span.
    """
    owned = spans.where(F.col("search_line_no").isNotNull())
    own = F.col("line_no") == F.col("search_line_no")
    in_span = ~own
    opened = in_span & (F.col("event_type") == "DOC_OPEN")
    timed_open = opened & F.col("event_time").isNotNull()
    return owned.groupBy("file_no", "search_line_no").agg(
        F.max(F.when(own, F.col("search_type"))).alias("search_type"),
        F.max(F.when(own, F.col("opening_date"))).alias("opening_date"),
        F.max(F.when(own, F.col("event_time"))).alias("search_time"),
        F.coalesce(
            F.sum(F.when(in_span & is_result_line(), F.size(C.nonempty_ids()))), F.lit(0)
        ).cast("long").alias("shown"),
        F.count(F.when(opened, 1)).alias("opens"),
        F.min_by(F.col("event_time"), F.when(timed_open, F.col("line_no"))).alias("first_open_time"),
        F.max_by("search_query", F.when(F.col("search_query").isNotNull(), F.col("line_no"))).alias("search_text"),
    ).withColumnRenamed("search_line_no", "line_no")


def search_records(spans: DataFrame) -> DataFrame:
    """One row per search with its texts, the documents shown and those opened, in line order.

    Lists keep repeats and are empty, not NULL, when there is nothing to list. A line gives each list one entry, so
    what is sorted for a search is its lines, not its documents.
    """
    owned = spans.where(F.col("search_line_no").isNotNull())
    own = F.col("line_no") == F.col("search_line_no")

    def in_order(condition: F.Column, values: F.Column, name: str) -> F.Column:
        entries = F.array_sort(F.collect_list(F.when(condition, F.struct("line_no", values.alias("values")))))
        return F.flatten(F.transform(entries, lambda entry: entry["values"])).alias(name)

    return owned.groupBy("file_no", "search_line_no").agg(
        F.max(F.when(own, F.col("search_type"))).alias("search_type"),
        F.max(F.when(own, F.col("event_time"))).alias("event_time"),
        in_order(~C.is_blank("search_query"), F.array("search_query"), "texts"),
        in_order(~own & is_result_line(), C.nonempty_ids(), "shown_documents"),
        in_order(~own & (F.col("event_type") == "DOC_OPEN"), C.nonempty_ids(), "opened_documents"),
    ).withColumnRenamed("search_line_no", "line_no")


def opens_without_search(spans: DataFrame) -> DataFrame:
    """Open lines with no search line earlier in their session."""
    return spans.where((F.col("event_type") == "DOC_OPEN") & F.col("search_line_no").isNull()).select(
        "file_no", "line_no", "document_ids", "opening_date"
    )


def open_result_positions(spans: DataFrame, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """For each open in a span, the 1-based position of its document in the
    span's latest earlier result list (NULL if absent or no list yet).

    The latest result list is carried forward within (session, search) by the
    bounded fill; a result list never crosses into another span. ``search_line_no``
    is the search that owns the open.
    """
    owned = spans.where(F.col("search_line_no").isNotNull() & (F.col("line_no") != F.col("search_line_no")))
    lists = owned.select(
        "file_no", "line_no", "search_line_no", "event_type", "document_ids",
        F.when(is_result_line(), C.nonempty_ids()).alias("_shown"),
    )
    filled = forward_fill(lists, ["_shown"], ["line_no"], scope=["file_no", "search_line_no"], ranges=ranges)
    opens = filled.where((F.col("event_type") == "DOC_OPEN") & (F.element_at("document_ids", 1) != ""))
    position = F.array_position(F.col("_shown"), F.element_at("document_ids", 1))
    return opens.select(
        "file_no", "line_no",
        F.element_at("document_ids", 1).alias("document_id"),
        F.when(position > 0, position).cast("long").alias("position"),
        "search_line_no",
    )


def query_refinements(parsed: DataFrame, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """Counts of one search's own query text followed directly by the next search's.

    The previous search of every search is found without a per-session window:
    each search appears twice in the order, once just before its own position
    (asking) and once at it (providing its text), and the bounded forward fill
    hands each asker the text of the latest earlier provider.
    """
    searches = parsed.where(is_search()).select("file_no", "line_no", "search_query")
    doubled = searches.select(
        "file_no",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_provider"),
        "line_no",
        "search_query",
    ).select(
        "file_no",
        (F.col("line_no") * 2 + F.col("_provider")).alias("_pos"),
        "_provider",
        F.col("search_query").alias("to_query"),
        F.when(F.col("_provider") == 1, F.col("search_query")).alias("from_query"),
    )
    if ranges is not None:
        ranges = [(lo * 2, hi * 2 + 1) for lo, hi in ranges]
    filled = forward_fill(doubled, ["from_query"], ["_pos"], scope=["file_no"], ranges=ranges)
    pairs = filled.where(
        (F.col("_provider") == 0)
        & F.col("from_query").isNotNull()
        & ~C.is_blank("from_query")
        & ~C.is_blank("to_query")
        & (F.col("from_query") != F.col("to_query"))
    )
    return pairs.groupBy("from_query", "to_query").agg(F.count(F.lit(1)).alias("transitions"))
