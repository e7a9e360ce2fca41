"""Extraction edge cases of single lines."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionlog.functions.patterns import CARD, QUICK
from sessionlog.operators.parse import parse_lines

T = "01.03.2021_09:00:00"
D1 = dt.date(2021, 3, 1)

CASES = [
    ("$134", "", None, [""], None, ""),
    ("$134 see LAW_5 now", "", None, ["LAW_5", "now"], None, "see LAW_5 now"),
    (f"QS {T} {{}}", "QS", D1, [""], QUICK, ""),
    (f"QS {T} {{ }}", "QS", D1, [""], QUICK, " "),
    (f"QS {T} {{about LAW_1 text}}", "QS", D1, ["LAW_1", "text}"], QUICK, "about LAW_1 text"),
    (f"QSX {T} {{a}}", "QS", D1, [""], QUICK, "a"),
    (f" QS {T} {{a}}", "", D1, [""], None, None),
    (f"CARD_SEARCH_START {T} $0 LAW_1", "CARD_SEARCH_START", D1, ["LAW_1"], CARD, "LAW_1"),
    ("7 R12_3 LAW_1 R12_4", "", None, ["LAW_1", "R12_4"], None, None),
    (f"DOC_OPEN {T} 7 R12_3", "DOC_OPEN", D1, [""], None, None),
    ("7 LAW_1  LAW_2 ", "", None, ["LAW_1", "", "LAW_2", ""], None, None),
    ("7 LAW_1\tLAW_2", "", None, ["LAW_1\tLAW_2"], None, None),
    ("DOC_OPEN 31.02.2021_09:00:00 7 LAW_1", "DOC_OPEN", None, ["LAW_1"], None, None),
    ("DOC_OPEN 01.03.2021_24:00:00 7 LAW_1", "DOC_OPEN", None, ["LAW_1"], None, None),
    ("7 law_1", "", None, [""], None, None),
    ("", "", None, [""], None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(1, i, c[0]) for i, c in enumerate(CASES)] + [(1, 100, "$0 LAW_1"), (1, 101, "$01 x")]
    df = spark.createDataFrame(rows, "file_no long, line_no long, log string")
    return {r.line_no: r for r in parse_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_extraction(parsed, i):
    _, event, date, ids, stype, query = CASES[i]
    row = parsed[i]
    assert (row.event_type, row.opening_date, row.document_ids, row.search_type, row.search_query) == (
        event, date, ids, stype, query)
    assert row.is_doc_open == (event == "DOC_OPEN")


def test_zero_field_lines_dropped(parsed):
    assert 100 not in parsed and 101 not in parsed


def test_time_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1, 0, "QS 10.03.2024_02:30:00 {x}")], "file_no long, line_no long, log string")
        row = parse_lines(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.event_time == dt.datetime(2024, 3, 10, 2, 30)
