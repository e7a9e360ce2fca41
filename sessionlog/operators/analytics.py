"""Activity, search and document reports over parsed lines and facts.

Each report is one map-side-combined aggregate (plus, where needed, a second
small aggregate over the first one's output), so the busiest session, query or
document is pre-aggregated in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlog.functions import columns as C
from sessionlog.operators.reports import rank_by_count
from sessionlog.operators.searches import is_search


def session_summaries(parsed_all: DataFrame) -> DataFrame:
    """One activity summary per session.

    ``parsed_all`` holds every distinct line, ``$0`` lines included, with a
    boolean ``zero_field``; those lines count as lines and nothing else.
    """
    kept = ~F.col("zero_field")
    et = F.col("event_type")
    return parsed_all.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kept & (et == "QS"), 1)).alias("quick_searches"),
        F.count(F.when(kept & (et == "CARD_SEARCH_START"), 1)).alias("card_searches"),
        F.count(F.when(kept & (et == "DOC_OPEN"), 1)).alias("opens"),
        F.min(F.when(kept, F.col("event_time"))).alias("first_time"),
        F.max(F.when(kept, F.col("event_time"))).alias("last_time"),
        F.coalesce(F.bool_or(kept & (et == "SESSION_START")), F.lit(False)).alias("has_start"),
        F.coalesce(F.bool_or(kept & (et == "SESSION_END")), F.lit(False)).alias("has_end"),
    )


def zero_result_searches(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("opening_date", "search_type").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("shown") == 0, 1)).alias("zero_result"),
    )


def abandoned_search_rate(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.where(F.col("shown") > 0)
        .groupBy("opening_date", "search_type")
        .agg(F.count(F.lit(1)).alias("with_results"), F.count(F.when(F.col("opens") == 0, 1)).alias("abandoned"))
        .withColumn("abandon_rate", F.col("abandoned").cast("double") / F.col("with_results"))
    )


def time_to_first_open(outcomes: DataFrame) -> DataFrame:
    """Whole seconds from a timed search to the first timed open of its span."""
    timed = outcomes.where(F.col("search_time").isNotNull() & F.col("first_open_time").isNotNull())
    return timed.select(
        "file_no", "line_no", "search_type",
        F.timestamp_diff("SECOND", F.col("search_time"), F.col("first_open_time")).cast("long").alias("seconds"),
    )


def _searched(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_search())


def query_search_counts(parsed: DataFrame) -> DataFrame:
    searched = _searched(parsed).where(~C.is_blank("search_query"))
    return searched.groupBy("search_type", "search_query").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("file_no").alias("sessions")
    )


def daily_search_volume(parsed: DataFrame) -> DataFrame:
    return _searched(parsed).groupBy("opening_date", "search_type").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("file_no").alias("sessions")
    )


def hourly_open_counts(parsed: DataFrame) -> DataFrame:
    opens = parsed.where((F.col("event_type") == "DOC_OPEN") & F.col("event_time").isNotNull())
    return opens.groupBy("opening_date", F.hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("opens"))


def query_document_opens(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("is_doc_open"))
        .groupBy("search_type", "search_query", "document_id")
        .agg(F.count(F.lit(1)).alias("opens"))
    )


def document_open_rate(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("document_id")
        .agg(
            F.count(F.when(~F.col("is_doc_open"), 1)).alias("shown"),
            F.count(F.when(F.col("is_doc_open"), 1)).alias("opens"),
        )
        .withColumn(
            "open_rate", F.when(F.col("shown") > 0, F.col("opens").cast("double") / F.col("shown"))
        )
    )


def distinct_documents_per_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("opening_date").agg(
        F.count_distinct("document_id").alias("documents"),
        F.count_distinct(F.when(F.col("is_doc_open"), F.col("document_id"))).alias("opened_documents"),
    )


def document_first_seen(facts: DataFrame) -> DataFrame:
    """First day of each document and its row count that day (dated rows only)."""
    per_day = (
        facts.where(F.col("opening_date").isNotNull())
        .groupBy("document_id", "opening_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return per_day.groupBy("document_id").agg(
        F.min("opening_date").alias("first_date"),
        F.min_by("_rows", "opening_date").alias("rows_that_day"),
    )


def repeat_opens_in_session(parsed: DataFrame) -> DataFrame:
    """Documents found on at least two distinct open lines of one session."""
    opens = parsed.where(F.col("event_type") == "DOC_OPEN").select(
        "file_no", F.explode(F.array_distinct(C.nonempty_ids())).alias("document_id")
    )
    return (
        opens.groupBy("file_no", "document_id")
        .agg(F.count(F.lit(1)).alias("opens"))
        .where(F.col("opens") >= 2)
    )


def invalid_timestamp_lines(lines: DataFrame) -> DataFrame:
    """Lines (``$0`` skipped) whose first stamp text is not a real time."""
    stamped = lines.where(~C.is_zero_field("log")).select(
        "file_no", "line_no", C.event_type("log").alias("event_type"), C.stamp_text("log").alias("stamp_text")
    )
    return stamped.where((F.col("stamp_text") != "") & C.stamp_time("stamp_text").isNull())


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines of no known shape: no keyword, not a '$n' field, no non-empty id."""
    return lines.where(
        (C.event_type("log") == "")
        & ~F.col("log").rlike(r"^\$\d")
        & (F.size(C.nonempty_ids(C.document_ids("log"))) == 0)
    ).select("file_no", "line_no", "log")


def card_field_usage(lines: DataFrame) -> DataFrame:
    """Per card field number: lines, and lines with nothing but whitespace after it."""
    fields = lines.where(F.col("log").rlike(r"^\$\d")).select(
        F.regexp_extract("log", r"^\$(\d+)", 1).try_cast("decimal(38,0)").alias("_n"),
        F.col("log").rlike(r"^\$\d+\s*$").alias("_blank"),
    )
    return (
        fields.groupBy("_n")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_blank"), 1)).alias("blank_lines"))
        .select(F.col("_n").try_cast("long").alias("field_no"), "lines", "blank_lines")
    )


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``first_received_at`` more than a day after the time they record (read as UTC)."""
    timed = parsed.where(F.col("event_time").isNotNull())
    delay = F.unix_micros("first_received_at") - C.wall_seconds("event_time") * 1_000_000
    return timed.where(delay > 86_400 * 1_000_000).select(
        "file_no", "line_no", "event_time", "first_received_at",
        F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def result_cooccurrence_pairs(result_lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Pairs of documents shown together on at least ``min_lines`` result lines.

    ``result_lines`` has one row per result line: ``file_no, line_no`` and
    ``ids`` (its non-empty ids). Exact, with support pruning: a pair can only reach ``min_lines`` if
    both ids do, so each line is first cut to the ids that appear on at least
    ``min_lines`` lines, and pairs are built from that shorter list only. A
    line's pairs stream out id by id: no row ever holds more than one id's.
    """
    sets = result_lines.select("file_no", "line_no", F.array_distinct("ids").alias("ids"))
    frequent = (
        sets.select(F.explode("ids").alias("doc"))
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_lines)
        .select("doc")
    )
    kept = (
        sets.select("file_no", "line_no", F.explode("ids").alias("doc"))
        .join(frequent, on="doc", how="left_semi")
        .groupBy("file_no", "line_no")
        .agg(F.array_sort(F.collect_list("doc")).alias("ids"))
        .where(F.size("ids") >= 2)
    )
    firsts = kept.select("ids", F.posexplode("ids").alias("_at", "doc_a"))
    later = F.slice("ids", F.col("_at") + 2, F.size("ids"))
    pairs = firsts.select("doc_a", F.explode(later).alias("doc_b"))
    return pairs.groupBy("doc_a", "doc_b").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_lines)


def session_search_funnel(summaries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per day (of the session's first event time; NULL when it has none):
    sessions, sessions that searched, searched twice or more, saw at least one
    document in a search result and opened at least one document.

    Two one-row-per-session tables joined on the session, then one aggregate.
    """
    shown = outcomes.groupBy("file_no").agg(F.max(F.col("shown") > 0).alias("_saw_results"))
    per_session = summaries.join(shown, on="file_no", how="left").select(
        F.to_date("first_time").alias("day"),
        (F.col("quick_searches") + F.col("card_searches")).alias("_searches"),
        F.coalesce("_saw_results", F.lit(False)).alias("_saw_results"),
        (F.col("opens") > 0).alias("_opened"),
    )
    return per_session.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_searches") > 0, 1)).alias("searching_sessions"),
        F.count(F.when(F.col("_searches") > 1, 1)).alias("repeat_search_sessions"),
        F.count(F.when(F.col("_saw_results"), 1)).alias("result_sessions"),
        F.count(F.when(F.col("_opened"), 1)).alias("opening_sessions"),
    )


def query_zero_result_texts(outcomes: DataFrame) -> DataFrame:
    """Texts with searches that showed no document, ranked within their search type by how many.

    A search's text is the last one of its span, so a card search counts by its last field.
    """
    searched = outcomes.where(~C.is_blank("search_text"))
    texts = searched.groupBy("search_type", F.col("search_text").alias("search_query")).agg(
        F.count(F.lit(1)).alias("searches"), F.count(F.when(F.col("shown") == 0, 1)).alias("zero_result")
    ).where("zero_result > 0")
    return rank_by_count(texts, "zero_result", within=["search_type"])


def search_ranking_quality(outcomes: DataFrame, positions: DataFrame) -> DataFrame:
    """Per day and search type, the mean of 1 / best opened position over searches that showed documents.

    ``positions`` has ``file_no, search_line_no, position`` for each open; searches without a position score 0.
    """
    best = positions.groupBy("file_no", F.col("search_line_no").alias("line_no")).agg(F.min("position").alias("_best"))
    scored = outcomes.where(F.col("shown") > 0).join(best, on=["file_no", "line_no"], how="left")
    return scored.groupBy("opening_date", "search_type").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count("_best").alias("found"),
        F.avg(F.coalesce(1 / F.col("_best"), F.lit(0.0))).alias("mean_reciprocal_rank"),
    )


def counts_without_robots(facts: DataFrame, robots: DataFrame) -> DataFrame:
    """Daily document counts of session-scope facts, and the part of them that is not from the sessions of ``robots``."""
    flagged = facts.join(robots.select("file_no", F.lit(True).alias("_robot")), on="file_no", how="left")
    return flagged.groupBy("document_id", "opening_date").agg(
        F.count(F.lit(1)).alias("openings_count"),
        F.count(F.when(F.col("_robot").isNull(), 1)).alias("openings_without_robots"),
    )
