"""Reports on searches and sessions against results worked out by hand (all logs are made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sessionlog.functions.patterns import CARD, QUICK
from sessionlog.operators import activity as T
from sessionlog.operators import analytics as A
from sessionlog.operators import models as M
from sessionlog.operators import searches as S
from sessionlog.plans.pipeline import LogPipeline

DAY = dt.date(2024, 3, 1)
SESSIONS = {
    1: [
        "SESSION_START 01.03.2024_23:59:50",
        "DOC_OPEN 01.03.2024_23:59:55 9 LAW_7",
        "QS 01.03.2024_23:59:58 {налог}",
        "1 LAW_1 LAW_2  LAW_1",
        "DOC_OPEN 02.03.2024_00:00:10 1 LAW_2 LAW_2",
        "DOC_OPEN 02.03.2024_00:00:20 1 LAW_1",
        "QS 02.03.2024_00:00:20 { }",
        "QS 04.03.2024_12:00:00 {ничего}",
    ],
    2: [
        "QS 01.03.2024_23:59:59 {налог}",
        "CARD_SEARCH_START 01.03.2024_10:00:00",
        "$1 draft",
        "$2 lease",
        "ERROR no answer",
        "DOC_OPEN 2 LAW_2",
        "SESSION_END 01.03.2024_10:00:30",
    ],
    3: ["DOC_OPEN 02.03.2024_00:00:15 5 LAW_2", "CARD_SEARCH_END 02.03.2024_00:00:18", "$0 LAW_1", "LAW_1"],
}


@pytest.fixture(scope="module")
def pipeline(spark):
    rows = [(file_no, 10 * i, line) for file_no, lines in SESSIONS.items() for i, line in enumerate(lines)]
    return LogPipeline(spark.createDataFrame(rows, "file_no long, line_no long, log string").repartition(3))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_most_sessions_at_once(pipeline):
    at = lambda day, *time: dt.datetime(2024, 3, day, *time)
    # The third of March has no line, but the first session goes on.
    assert rows(T.peak_concurrent_sessions(pipeline.parsed)) == [
        (dt.date(2024, 3, 1), 2, at(1, 23, 59, 50)), (dt.date(2024, 3, 2), 2, at(2, 0, 0, 15)),
        (dt.date(2024, 3, 3), 1, at(3)), (dt.date(2024, 3, 4), 1, at(4)),
    ]
    assert T.peak_concurrent_sessions(pipeline.parsed.limit(0)).count() == 0


def test_dwell_until_next_event(pipeline):
    # LAW_2: 10 seconds in session 1 and 3 in session 3; the open without a time counts nowhere.
    want = [("LAW_1", 1, 0.0, 0.0), ("LAW_2", 2, 6.5, 6.5), ("LAW_7", 1, 3.0, 3.0)]
    assert rows(T.document_dwell(pipeline.parsed)) == want
    assert rows(T.document_dwell(pipeline.parsed, pipeline.line_ranges)) == want


def test_search_records(pipeline):
    got = {(r.file_no, r.line_no): (r.search_type, r.texts, r.shown_documents, r.opened_documents) for r in S.search_records(pipeline.spans).collect()}
    assert got == {
        (1, 20): (QUICK, ["налог"], ["LAW_1", "LAW_2", "LAW_1"], ["LAW_2", "LAW_2", "LAW_1"]),
        (1, 60): (QUICK, [], [], []),
        (1, 70): (QUICK, ["ничего"], [], []),
        (2, 0): (QUICK, ["налог"], [], []),
        (2, 10): (CARD, ["draft", "lease"], [], ["LAW_2"]),
    }


def test_outcomes_positions_and_first_opens(pipeline):
    outcomes = {(r.file_no, r.line_no): (r.shown, r.opens) for r in pipeline.outcomes.collect()}
    assert outcomes == {(1, 20): (3, 2), (1, 60): (0, 0), (1, 70): (0, 0), (2, 0): (0, 0), (2, 10): (0, 1)}
    positions = S.open_result_positions(pipeline.spans).drop("search_line_no")
    assert rows(positions) == [(1, 40, "LAW_2", 2), (1, 50, "LAW_1", 1), (2, 50, "LAW_2", None)]
    assert rows(A.time_to_first_open(pipeline.outcomes)) == [(1, 20, QUICK, 12)]
    assert rows(S.query_refinements(pipeline.parsed)) == []


def test_texts_without_results(pipeline):
    assert rows(A.query_zero_result_texts(pipeline.outcomes)) == sorted(
        [(QUICK, "налог", 2, 1, 1), (QUICK, "ничего", 1, 1, 1), (CARD, "lease", 1, 1, 1)], key=repr
    )


def test_ranking_quality(pipeline):
    got = A.search_ranking_quality(pipeline.outcomes, S.open_result_positions(pipeline.spans))
    assert rows(got) == [(DAY, QUICK, 1, 1, 1.0)]


def test_robots_are_flagged_and_taken_out(spark):
    # One robot searches 101 times as often as the median session, too evenly to stand out otherwise.
    usual = [(i, 10, n, 1, 60) for i, n in enumerate((1, 1, 1, 1, 100), 10)]
    flags = {r.file_no: r.is_robot for r in M.robot_scores(spark.createDataFrame([*usual, (1, 300, 101, 1, 10**7)], "file_no long, lines long, searches long, distinct_queries long, active_seconds long"), threshold=1e9, most_times=100).collect()}
    assert [file_no for file_no, is_robot in flags.items() if is_robot] == [1]
    facts = spark.createDataFrame([(1, "A_1", DAY), (2, "A_1", DAY), (1, "B_1", None)], "file_no long, document_id string, opening_date date")
    robots = spark.createDataFrame([(1,)], "file_no long")
    assert rows(A.counts_without_robots(facts, robots)) == [("A_1", DAY, 2, 1), ("B_1", None, 1, 0)]


def test_forms_of_a_word_share_an_intent_if_users_open_the_same(spark):
    texts = ["договор", "договора", "Dogovor", "договорённость", "налог"]
    searches = spark.createDataFrame([(t,) for t in [*texts, "договор", " ", None]], "search_query string")
    opens = spark.createDataFrame([("договор", "LAW_1", 3), ("договор", "LAW_2", 1), ("договора", "LAW_1", 1), ("договорённость", "LAW_9", 2)], "search_query string, document_id string, opens long")
    got = {r.search_query: (r.intent, r.intent_label) for r in M.query_intents(searches, opens).collect()}
    assert set(got) == set(texts)
    assert got["договор"] == got["договора"] == got["Dogovor"] == ("dogovor", "договор")
    assert len({intent for intent, _ in got.values()}) == 3


def test_click_model_with_sure_opens(spark):
    # A document that is always opened, at a position where everything is opened.
    imps = [("q", "A_1", 1, 1.0)] * 5 + [("q", "B_1", 2, 1.0), ("q", "B_1", 2, 0.0)]
    table = spark.createDataFrame(imps, "search_query string, document_id string, position long, opened double")
    got = {r.document_id: (r.impressions, r.opens, r.relevance) for r in M.position_based_relevance(table, tolerance=-1.0, iterations=60).collect()}
    assert got["A_1"][:2] == (5, 5) and got["A_1"][2] == pytest.approx(1.0, abs=1e-6) and 0.5 <= got["B_1"][2] <= 1
    assert M.position_based_relevance(table.limit(0)).count() == 0


def test_longest_silence(pipeline):
    at = lambda day, *time: dt.datetime(2024, 3, day, *time)
    # The third of March has no line, so the silence that covers it belongs to the second.
    first, second = (at(1, 10, 0, 30), at(1, 23, 59, 50)), (at(2, 0, 0, 20), at(4, 12))
    got = rows(T.longest_daily_silence(pipeline.parsed))
    assert got == [(a.date(), a, b, int((b - a).total_seconds())) for a, b in (first, second)]
    assert T.longest_daily_silence(pipeline.parsed.limit(0)).count() == 0


def test_trending_documents(spark):
    opens = [("OLD_1", 1, 7), ("OLD_1", 8, 1), ("UP_1", 2, 6), ("UP_1", 8, 1), ("UP_1", 9, 3), ("NEW_1", 9, 3), ("LOW_1", 9, 1), ("TIE_1", 9, 1), ("LAST_1", 9, 1), ("OLD_1", 9, 1)]
    table = [(doc, DAY.replace(day=day), n) for doc, day, n in opens] + [("OLD_1", None, 99)]
    got = rows(T.trending_documents(spark.createDataFrame(table, "document_id string, opening_date date, opens long"), most=3))
    eighth, ninth = DAY.replace(day=8), DAY.replace(day=9)
    # On the eighth OLD_1 stays at its average; on the ninth three documents share the third rank, OLD_1 is one behind.
    assert got == sorted([
        (eighth, "UP_1", 1, 6, 1), (ninth, "NEW_1", 3, 0, 1), (ninth, "UP_1", 3, 7, 2),
        (ninth, "LOW_1", 1, 0, 3), (ninth, "TIE_1", 1, 0, 3), (ninth, "LAST_1", 1, 0, 3),
    ], key=repr)
