"""The two main reports (card-search hits, daily document counts) and their variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.functions.patterns import CARD, REPORT_DOCUMENT


def count_search_hits(facts: DataFrame, document_id: str = REPORT_DOCUMENT, search_type: str = CARD) -> DataFrame:
    """One row ``hit_count``: rows showing ``document_id`` in ``search_type`` without an open."""
    return facts.where(
        (F.col("document_id") == document_id) & (F.col("search_type") == search_type) & ~F.col("is_doc_open")
    ).agg(F.count(F.lit(1)).alias("hit_count"))


def daily_document_counts(facts: DataFrame, opens_only: bool = False, name: str = "openings_count") -> DataFrame:
    """Rows per document and day (NULL day is a group), opens and results alike
    unless ``opens_only``."""
    df = facts.where(F.col("is_doc_open")) if opens_only else facts
    return df.groupBy("document_id", "opening_date").agg(F.count(F.lit(1)).alias(name))


def top_documents(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` largest groups overall, ties broken by id, then date (NULL last).

    Planned as one bounded top-k per task and a final merge of ``k`` rows each.
    """
    return counts.orderBy(
        F.desc("openings_count"), F.asc("document_id"), F.asc_nulls_last("opening_date")
    ).limit(k)


def rank_by_count(counts: DataFrame, column: str = "openings_count", within: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly larger ``column``, among those alike in the non-null columns ``within``.

    Computed without a window over all rows: count how many rows share
    each value (at most about sqrt(2 * total) distinct values, since the
    counts add up to the total), turn that small histogram into ranks, and join
    the ranks back on the value.
    """
    histogram = counts.groupBy(*within, column).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*within).orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(*within, column, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("long").alias("rank"))
    return counts.join(ranks, on=[*within, column], how="inner").select(*counts.columns, "rank")
