"""Anomaly filters on hand-made fact rows."""

from __future__ import annotations

import datetime as dt

from sessionlog.functions.patterns import CARD, QUICK
from sessionlog.operators import quality as Q

SCHEMA = "document_id string, search_type string, is_doc_open boolean, search_query string, opening_date date"


def _facts(spark, rows):
    return spark.createDataFrame([(d, t, o, q, None) for d, t, o, q in rows], SCHEMA)


def test_type_without_opens_is_removed(spark):
    facts = _facts(spark, [("A_1", QUICK, True, "a"), ("A_2", CARD, False, "b"), ("A_3", None, True, "c")])
    assert [r.document_id for r in Q.remove_anomalies(facts).collect()] == ["A_1"]


def test_type_check_sees_rows_the_query_check_removes(spark):
    facts = _facts(spark, [("A_1", CARD, True, None), ("A_2", CARD, False, "b")])
    kept = Q.remove_anomalies(facts)
    assert [r.document_id for r in kept.collect()] == ["A_2"]
    assert Q.remove_anomalies(kept).count() == 0


def test_frequency_thresholds(spark):
    rows = [("D_1", QUICK, False, "q")] * 3 + [("D_2", QUICK, False, "r")] * 2 + [("D_3", QUICK, True, None)]
    facts = _facts(spark, rows)
    assert Q.keep_supported_queries(facts, 1).count() == 5
    assert {r.search_query for r in Q.keep_supported_queries(facts, 3).collect()} == {"q"}
    assert {r.document_id for r in Q.keep_supported_documents(facts, 2).collect()} == {"D_1", "D_2"}


def test_compare_scopes_groups_nulls(spark):
    a = _facts(spark, [("X_1", None, False, None)])
    b = _facts(spark, [("X_1", None, False, None), ("X_1", None, False, None), ("Y_1", QUICK, True, "q")])
    out = {(r.document_id, r.by_date_rows, r.global_rows) for r in Q.compare_scopes(a, b).collect()}
    assert out == {("X_1", 1, 2), ("Y_1", 0, 1)}


def test_value_distributions(spark):
    day = dt.date(2024, 3, 1)
    schema = "document_id string, search_type string, is_doc_open boolean, search_query string, opening_date date"
    facts = spark.createDataFrame([("B_1", None, True, "я", day), ("A_1", None, False, "я", None), ("A_1", None, True, "a", None), ("B_1", None, True, "", day)], schema)
    assert {tuple(r)[1:] for r in Q.value_distributions(facts, "facts").collect()} == {
        ("document_id", 4, 0, 2, "A_1", 2), ("search_type", 4, 4, 0, None, 0), ("is_doc_open", 4, 0, 2, "true", 3),
        ("search_query", 4, 0, 3, "я", 2), ("opening_date", 4, 2, 1, "2024-03-01", 2),
    }
    empty = Q.value_distributions(facts.limit(0), "facts").collect()
    assert len(empty) == 5 and {tuple(r)[2:] for r in empty} == {(0, 0, 0, None, 0)}
