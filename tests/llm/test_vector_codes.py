"""Codes and codebooks against plain k-means in whole numbers, on vectors made up here."""

from __future__ import annotations

import math
import random

import numpy as np

from sessionlog.llm.vector_codes import compress, nearest


def test_nearest_entry_equals_all_distances():
    random_ = np.random.default_rng(0)
    parts = np.unique(random_.integers(-3, 4, (5000, 6)).astype(float), axis=0)
    entries = random_.integers(-3, 4, (40, 6)).astype(float)
    apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
    chosen, least = nearest(parts, entries)
    assert (chosen == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def plain(rows: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int) -> tuple[list, list]:
    """K-means as it is defined, with Python's whole numbers."""
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    codes, books = {i: [] for i, _ in rows}, []
    for p in range(parts):
        own = {i: v[p * width : (p + 1) * width] for i, v in rows}
        book = [own[i] for i, _ in rows[:entries]]
        find = lambda v: min(range(len(book)), key=lambda e: (sum((a - b) ** 2 for a, b in zip(v, book[e], strict=True)), e))
        for _ in range(rounds):
            members = [[] for _ in book]
            for v in own.values():
                members[find(v)].append(v)
            book = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
        for i, v in own.items():
            codes[i].append((find(v), sum((a - b) ** 2 for a, b in zip(v, book[find(v)], strict=True))))
        books.append(book)
    return [(i, [e for e, _ in c], sum(d for _, d in c)) for i, c in codes.items()], books


def test_compress_equals_plain_k_means(spark):
    draw = random.Random(1)
    rows = [(i, [draw.choice((0.5, -0.25, draw.gauss(0, 1))) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(50)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 7 + [None]), (-4, [math.nan] * 8), (-5, [math.inf] * 8), (900, [1.0] * 4)]
    table = spark.createDataFrame([(i, i % 3, v, "x") for i, v in rows + odd], "vec_id long, label int, embedding array<double>, vector string").repartition(4)
    want, books = plain(rows, 4, 16, 4)
    got, found = compress(table, entries=16)
    assert sorted((r.vec_id, r.code, r.error) for r in got.collect()) == want
    assert [book.tolist() for book in found.entries] == books


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, None, [0.1] * 5), (1, None, [0.1] * 5), (None, 2, [0.3] * 5)], "vec_id long, label int, embedding array<float>")
    codes, books = compress(table)
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0] and [len(b) for b in books.entries] == [3] * 4
    codes, books = compress(table.limit(0))
    assert books is None and codes.count() == 0
