"""Learned views: held-out accuracy, a brute-force EM, intent keys and robot flags."""

from __future__ import annotations

import os

import pytest

from sessionlog.operators import models as M
from sessionlog.plans.pipeline import LogPipeline
from tests.fixtures import golden_lines


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _auc(pairs):
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_position_model_matches_brute_force(spark):
    # Made-up impressions: two documents, three positions.
    rows = []
    for q, d, pos, n, k in [("q", "A_1", 1, 50, 30), ("q", "A_1", 3, 40, 8), ("q", "B_1", 1, 30, 6),
                            ("q", "B_1", 2, 60, 9), ("r", "A_1", 2, 20, 10)]:
        rows += [(q, d, pos, 1.0)] * k + [(q, d, pos, 0.0)] * (n - k)
    imps = spark.createDataFrame(rows, "search_query string, document_id string, position long, opened double")
    got = {(r.search_query, r.document_id): r.relevance for r in M.position_based_relevance(imps, 15, tolerance=-1.0).collect()}

    theta = {p: 0.5 for p in (1, 2, 3)}
    gamma = {k: 0.5 for k in got}
    counts = {}
    for q, d, p, o in rows:
        n, k = counts.get((q, d, p), (0, 0))
        counts[(q, d, p)] = (n + 1, k + int(o))
    for _ in range(15):
        te, tn, ge, gn = {}, {}, {}, {}
        for (q, d, p), (n, k) in counts.items():
            t, g = theta[p], gamma[(q, d)]
            miss = 1 - t * g
            te[p] = te.get(p, 0) + k + (n - k) * t * (1 - g) / miss
            tn[p] = tn.get(p, 0) + n
            ge[(q, d)] = ge.get((q, d), 0) + k + (n - k) * (1 - t) * g / miss
            gn[(q, d)] = gn.get((q, d), 0) + n
        theta = {p: te[p] / tn[p] for p in te}
        gamma = {key: ge[key] / gn[key] for key in ge}
    for key, value in gamma.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_intent_key_ignores_script_case_and_order(spark):
    texts = ["Налог  Отчёт", "otchet nalog", "NALOG, otchet!", "налог"]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    keys = [r.k for r in df.select(M.intent_key("q").alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] == "nalog otchet"
    assert keys[3] == "nalog"


def test_impressions_of_card_searches_have_the_field_text(spark):
    quick, card = "быстрый поиск", "поиск по карточке"
    rows = M.impressions(LogPipeline(golden_lines(spark)).spans).collect()
    got = {(r.file_no, r.line_no, r.position): (r.document_id, r.search_type, r.search_query, r.opened) for r in rows}
    assert got == {
        (1, 2, 1): ("LAW_1", quick, "налог", 1.0), (1, 2, 2): ("ACC_45616", quick, "налог", 0.0),
        (1, 8, 1): ("ACC_45616", card, "lease", 1.0), (1, 8, 2): ("LAW_2", card, "lease", 0.0),
        (1, 8, 3): ("ACC_45616", card, "lease", 1.0),
        (1, 11, 1): ("LAW_3", quick, "vat", 1.0), (1, 11, 2): ("ACC_45616", quick, "vat", 0.0),
        (2, 7, 1): ("LAW_2", quick, "rent", 1.0),
        (10, 4, 1): ("ACC_45616", card, "audit", 0.0), (10, 4, 2): ("ACC_45616", card, "audit", 0.0),
    }
