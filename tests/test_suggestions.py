"""Completions, corrections and search terms against plain definitions (all texts are made up)."""

from __future__ import annotations

import math
import random
import re

import pytest

from sessionlog.operators import suggestions as G


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def one_edit(a: str, b: str) -> bool:
    """True if one insertion, deletion, replacement or swap of neighbours turns `a` into `b`."""
    def edits(s):
        for i in range(len(s)):
            yield s[:i] + s[i + 1 :], None
            yield s[:i], s[i + 1 :]
            if i + 1 < len(s):
                yield s[:i] + s[i + 1] + s[i] + s[i + 2 :], None

    def reaches(s, t):
        return any(
            t == left if right is None else len(t) == len(s) and t.startswith(left) and t.endswith(right) for left, right in edits(s)
        )

    return a != b and (reaches(a, b) or reaches(b, a))


def corrections(outcomes: list[tuple[str, int]]) -> list[tuple]:
    """The definition itself: every text compared with every other."""
    found: dict[str, int] = {}
    for text, shown in outcomes:
        text = re.sub("[\t-\r \xa0]+", " ", (text or "").lower()).strip(" ")
        if text:
            found[text] = found.get(text, 0) + (shown > 0)
    digits = {text: re.sub("[^0-9]", "", text) for text in found}
    want = []
    for text, n in found.items():
        near = [(-m, other) for other, m in found.items() if m > n and digits[text] == digits[other] and one_edit(text, other)]
        if near:
            want.append((text, n, min(near)[1], -min(near)[0]))
    return sorted(want, key=repr)


def test_corrections_by_hand(spark):
    searches = [("налог", 1)] * 3 + [("налгo", 0), ("Налг", 2), (" налог ", 0), ("налоги", 0), ("налгои", 1), ("закон 2024", 1), ("закон 2023", 0)]
    searches += [("закон 2042", 0), ("закн 2024", 0), ("a1", 0), ("1a", 5), ("b", 0), ("bb", 3), ("", 1), (" \xa0", 1), (None, 1), ("𝒳y", 0), ("y", 1)]
    got = rows(G.query_corrections(spark.createDataFrame(searches, "search_text string, shown long")))
    assert got == corrections(searches)
    assert {(r[0], r[2]) for r in got} == {
        ("налг", "налог"), ("налоги", "налог"), ("закн 2024", "закон 2024"), ("a1", "1a"), ("b", "bb"), ("𝒳y", "y"), ("налгo", "налг"),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_equal_comparing_all_pairs(spark, seed):
    draw = random.Random(seed)
    searches = [("".join(draw.choices("aбя1 2", k=draw.randint(1, 5))), draw.randint(0, 1)) for _ in range(900)]
    got = rows(G.query_corrections(spark.createDataFrame(searches, "search_text string, shown long").repartition(5)))
    assert got and got == corrections(searches)


def test_completions(spark):
    searches = [(1, "Налог"), (1, "налог"), (2, " налог\t\xa0на "), (3, "налог на"), (3, "нал"), (4, ""), (5, None), (6, "x" * 30)]
    got = rows(G.query_completions(spark.createDataFrame(searches, "file_no long, search_query string"), longest=6, most=2))
    top = [("налог на", 2), ("нал", 1)]
    want = [("налог"[:n], rank, *text) for n in (1, 2, 3) for rank, text in enumerate(top, 1)]
    want += [(p, rank, *text) for p in ("нало", "налог") for rank, text in enumerate([("налог на", 2), ("налог", 1)], 1)]
    want += [("налог ", 1, "налог на", 2)] + [("x" * n, 1, "x" * 30, 1) for n in range(1, 7)]
    assert got == sorted(want, key=repr)


def test_search_terms(spark):
    opens = [("Учёт, учёт и НДС-20", "A_1", 2), ("учет", "A_1", 1), ("ндс", "B_1", 3), ("...", "C_1", 1), ("ндс", "a_1", 1)]
    got = {r[:2]: r[2:] for r in rows(G.document_search_terms(spark.createDataFrame(opens, "search_query string, document_id string, opens long")))}
    rare, common = math.log(4), math.log(4 / 3)
    assert got == {
        ("A_1", "учёт"): (2, pytest.approx(2 * rare)), ("A_1", "и"): (2, pytest.approx(2 * rare)), ("A_1", "20"): (2, pytest.approx(2 * rare)),
        ("A_1", "учет"): (1, pytest.approx(rare)), ("A_1", "ндс"): (2, pytest.approx(2 * common)),
        ("B_1", "ндс"): (3, pytest.approx(3 * common)), ("a_1", "ндс"): (1, pytest.approx(common)),
    }


def test_empty_tables(spark):
    assert rows(G.query_corrections(spark.createDataFrame([], "search_text string, shown long"))) == []
    assert rows(G.query_completions(spark.createDataFrame([], "file_no long, search_query string"))) == []
    assert rows(G.document_search_terms(spark.createDataFrame([], "search_query string, document_id string, opens long"))) == []
