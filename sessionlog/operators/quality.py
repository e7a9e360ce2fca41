"""Anomaly filters and scope comparison.

The production path removes "anomalies" with count filters on search type,
query text and document id. Here each is a semi-join against the keys
that pass, computed with one map-side-combined aggregate. Keys whose domain is
fixed (the two search labels) are broadcast; keys that grow with the data
(query texts, document ids, sessions) use a shuffled semi-join that adaptive
execution broadcasts when small or splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.operators.facts import FACT_COLUMNS


def types_with_opens(facts: DataFrame) -> DataFrame:
    """Search types (non-null) that have at least one open row."""
    return facts.where(F.col("is_doc_open") & F.col("search_type").isNotNull()).select("search_type").distinct()


def keep_types_with_opens(facts: DataFrame) -> DataFrame:
    """Rows whose non-null search type has an open somewhere in ``facts``.

    The key set is at most the two search labels, so it is broadcast.
    """
    return facts.join(F.broadcast(types_with_opens(facts)), on="search_type", how="left_semi").select(*facts.columns)


def remove_anomalies(facts: DataFrame) -> DataFrame:
    """The production filter: a known type with opens, then a non-null query.

    Both conditions are judged on ``facts`` as a whole, and the query check
    (every non-null query occurs at least once) reduces to ``IS NOT NULL``.
    """
    return keep_types_with_opens(facts).where(F.col("search_query").isNotNull())


def _keep_frequent(facts: DataFrame, column: str, min_count: int) -> DataFrame:
    if min_count <= 1:
        return facts.where(F.col(column).isNotNull())
    frequent = (
        facts.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_count)
        .select(column)
    )
    return facts.join(frequent, on=column, how="left_semi").select(*facts.columns)


def keep_supported_queries(facts: DataFrame, min_count: int = 1) -> DataFrame:
    """Rows whose non-null query text occurs in at least ``min_count`` rows."""
    return _keep_frequent(facts, "search_query", min_count)


def keep_supported_documents(facts: DataFrame, min_count: int = 1) -> DataFrame:
    """Rows whose document id occurs in at least ``min_count`` rows."""
    return _keep_frequent(facts, "document_id", min_count)


def active_sessions(parsed: DataFrame) -> DataFrame:
    """Sessions (``file_no``) with at least one open and at least one search header.

    Only open and search lines can make a session active, so the others are
    filtered out at the scan before the aggregate.
    """
    return (
        parsed.where(F.col("event_type").isin("DOC_OPEN", "QS", "CARD_SEARCH_START"))
        .groupBy("file_no")
        .agg(
            F.bool_or(F.col("event_type") == "DOC_OPEN").alias("_opens"),
            F.bool_or(F.col("event_type").isin("QS", "CARD_SEARCH_START")).alias("_searches"),
        )
        .where(F.col("_opens") & F.col("_searches"))
        .select("file_no")
    )


def lines_of_active_sessions(parsed: DataFrame) -> DataFrame:
    """Lines of the sessions that :func:`active_sessions` lists, found without a join.

    Holds each session in one task, so it is meant for sessions of bounded length.
    """
    session = Window.partitionBy("file_no")
    marked = parsed.select(
        "*",
        F.bool_or(F.col("event_type") == "DOC_OPEN").over(session).alias("_opens"),
        F.bool_or(F.col("event_type").isin("QS", "CARD_SEARCH_START")).over(session).alias("_searches"),
    )
    return marked.where("file_no IS NOT NULL AND _opens AND _searches").select(*parsed.columns)


def known_context(facts: DataFrame) -> DataFrame:
    """Rows with a type and a query."""
    return facts.where(F.col("search_type").isNotNull() & F.col("search_query").isNotNull())


def remove_inactive_sessions(facts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Session-scope cleaning: drop sessions without an open or a search, then rows
    without a type or a query."""
    return (
        known_context(facts)
        .join(active_sessions(parsed), on="file_no", how="left_semi")
        .select(*facts.columns)
    )


def compare_scopes(by_date: DataFrame, global_facts: DataFrame) -> DataFrame:
    """Fact values whose row counts differ between the date and global builders.

    One tagged union and one aggregate (NULLs group together), no join.
    """
    tagged = by_date.select(*FACT_COLUMNS, F.lit(1).alias("_side")).unionByName(
        global_facts.select(*FACT_COLUMNS, F.lit(2).alias("_side"))
    )
    return (
        tagged.groupBy(*FACT_COLUMNS)
        .agg(
            F.count(F.when(F.col("_side") == 1, 1)).alias("by_date_rows"),
            F.count(F.when(F.col("_side") == 2, 1)).alias("global_rows"),
        )
        .where(F.col("by_date_rows") != F.col("global_rows"))
    )


def value_distributions(facts: DataFrame, name: str) -> DataFrame:
    """One row per fact column: rows, NULLs, different values and the most frequent value (ties: the smallest text).

    Values are counted before they are compared, so only one row for each different value crosses the second shuffle.
    A column of an empty table has a row of zeros.
    """
    texts = facts.select(*(F.col(c).cast("string").alias(c) for c in FACT_COLUMNS))
    values = texts.unpivot([], FACT_COLUMNS, "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = facts.sparkSession.createDataFrame([(c, None, 0) for c in FACT_COLUMNS], counts.schema)
    n, present = F.col("n"), F.col("value").isNotNull()
    return counts.unionByName(columns).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(present, 0).otherwise(n)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min_by("value", F.when(present, F.struct(-n, "value"))).alias("top_value"),
        F.coalesce(F.max(F.when(present, n)), F.lit(0)).alias("top_count"),
    ).select(F.lit(name).alias("fact_table"), "*")
