"""Golden results of the three fact scopes on a 31-line, three-session log."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionlog.operators import reports as R
from sessionlog.plans.pipeline import LogPipeline
from tests.fixtures import golden_lines

D1, D2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)

EXPECTED = {
    "by_date": (11, 8, 1, {("ACC_45616", None, 3), ("LAW_2", None, 2), ("LAW_1", None, 1), ("LAW_3", D1, 1),
                          ("LAW_3", None, 1)}),
    "global": (17, 16, 4, {("ACC_45616", D1, 4), ("LAW_3", D1, 3), ("ACC_45616", D2, 2), ("LAW_2", D2, 2),
                          ("ACC_45616", None, 1), ("LAW_1", D1, 1), ("LAW_1", None, 1), ("LAW_2", D1, 1),
                          ("LAW_9", D2, 1)}),
    "session": (17, 13, 2, {("ACC_45616", D1, 5), ("LAW_3", D1, 3), ("LAW_1", D1, 2), ("LAW_2", D2, 2),
                           ("LAW_2", D1, 1)}),
}


@pytest.fixture(scope="module")
def pipeline(spark):
    return LogPipeline(golden_lines(spark))


@pytest.mark.parametrize("scope", sorted(EXPECTED))
def test_scope_totals_and_reports(pipeline, scope):
    facts, clean = {
        "by_date": (pipeline.facts_by_date, pipeline.clean_by_date),
        "global": (pipeline.facts_global, pipeline.clean_global),
        "session": (pipeline.facts_by_session, pipeline.clean_by_session),
    }[scope]
    n_facts, n_clean, hits, daily = EXPECTED[scope]
    assert facts.count() == n_facts
    assert clean.count() == n_clean
    assert R.count_search_hits(clean).first()["hit_count"] == hits
    assert {tuple(r) for r in R.daily_document_counts(clean).collect()} == daily


def test_session_opens_only(pipeline):
    opens = R.daily_document_counts(pipeline.clean_by_session, opens_only=True, name="opens")
    assert {tuple(r) for r in opens.collect()} == {("LAW_3", D1, 2), ("ACC_45616", D1, 1), ("LAW_1", D1, 1),
                                                   ("LAW_2", D2, 1)}


def test_session_rows_carry_context(pipeline):
    rows = {(r.file_no, r.line_no, r.pos): (r.search_type, r.search_query, r.opening_date)
            for r in pipeline.facts_by_session.collect()}
    assert rows[(1, 8, 0)] == ("поиск по карточке", "lease", D1)
    assert rows[(2, 1, 0)] == (None, None, D2)
    assert rows[(10, 4, 1)] == ("поиск по карточке", "audit", dt.date(2021, 3, 3))


def test_global_rows_cross_sessions(pipeline):
    rows = {(r.file_no, r.line_no, r.pos): (r.search_type, r.search_query, r.opening_date)
            for r in pipeline.facts_global.collect()}
    assert rows[(2, 1, 0)] == ("быстрый поиск", "vat", D2)
    assert rows[(1, 2, 0)] == ("быстрый поиск", "налог", None)


def test_top_documents_breaks_ties(pipeline):
    top = R.top_documents(R.daily_document_counts(pipeline.clean_global), k=3).collect()
    assert [tuple(r) for r in top] == [("ACC_45616", D1, 4), ("LAW_3", D1, 3), ("ACC_45616", D2, 2)]


def test_rank_shares_ties(pipeline):
    ranked = R.rank_by_count(R.daily_document_counts(pipeline.clean_global)).collect()
    ranks = {(r.document_id, r.opening_date): r["rank"] for r in ranked}
    assert ranks[("ACC_45616", D2)] == ranks[("LAW_2", D2)] == 3
    assert ranks[("LAW_9", D2)] == 5
