"""Co-open components equal a brute-force union-find."""

from __future__ import annotations

import os

from sessionlog.operators.graph import document_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = {}
    for s, d in edges:
        by_session.setdefault(s, []).append(d)
        find(d)
    for docs in by_session.values():
        for d in docs[1:]:
            a, b = find(docs[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    return {d: min(members) for members in groups.values() for d in members}


def test_chain_needs_many_hops(spark):
    edges = [(i, f"D_{i:03d}") for i in range(40)] + [(i, f"D_{i + 1:03d}") for i in range(40)] + [(99, "Z_1")]
    df = spark.createDataFrame(edges, "session long, document_id string")
    got = {r.document_id: r.component for r in document_components(df).collect()}
    assert got == _union_find(edges)
