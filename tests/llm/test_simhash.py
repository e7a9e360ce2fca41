"""Fingerprints and their groups against brute force, on rows made up here."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from sessionlog.llm.simhash import allocate, choose_parts, close_fingerprint_groups, close_links, fingerprint, group_bits
from sessionlog.plans.storage import write_table


def slow_fingerprint(text: str | None) -> int:
    """Bit by bit, as the definition says."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[int], most: int) -> list[int]:
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= most and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    return group


def test_fingerprint_equals_definition():
    draw = random.Random(1)
    words = ["".join(draw.choices("aBcÉé\xa0", k=draw.randint(1, 5))) for _ in range(300)]
    texts = [None, "", " \t", "One", "one  two", "a\x0bb\x0cc\td", *(" ".join(draw.choices(words, k=n)) for n in (3, 4, 70, 400_000))]
    assert [fingerprint(None if t is None else t.encode()) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_thresholds_are_the_cheapest():
    costs = [{-1: 0.0, 0: 5.0, 1: 6.0}, {-1: 0.0, 0: 1.0, 1: 9.0}, {-1: 0.0, 0: 2.0, 1: 3.0}]
    for total in (0, 1, 2):
        best = min(sum(cost[t] for cost, t in zip(costs, chosen, strict=True)) for chosen in product((-1, 0, 1), repeat=3) if sum(chosen) == total)
        spent, chosen = allocate(costs, total)
        assert spent == best and sum(chosen) == total


def test_bits_that_go_together_share_a_part():
    values = np.random.default_rng(0).integers(0, 2, (4000, 64)).astype(float)
    values[:, [5, 40, 63]] = values[:, [1]]
    masks = group_bits(values.T @ values, 4000, 4)
    assert sum(masks) == 2**64 - 1 and any(all(mask >> b & 1 for b in (1, 5, 40, 63)) for mask in masks)


@pytest.fixture(scope="module")
def prints():
    """Single fingerprints, chains, and a crowd around one of them."""
    draw = random.Random(2)
    found = [draw.getrandbits(64) for _ in range(60)]
    for size, most in ((40, 3), (150, 7)):
        centre = draw.choice(found)
        found += [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, most))) for _ in range(size)]
    return sorted(set(found))


@pytest.mark.parametrize("crowded", [3, 4096])
@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_connect_the_same_as_all_pairs(spark, prints, most, crowded):
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    table = write_table(spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(3), "test-prints")
    parts = choose_parts(table, most)
    assert sum(t + 1 for _, t in parts) == most + 1
    group = {p: p for p in signed}
    for a, b in close_links(table, most, crowded).collect():
        old, new = group[a], group[b]
        group = {p: new if g == old else g for p, g in group.items()}
    want = components(prints, most)
    assert len(set(zip(want, group.values(), strict=True))) == len(set(want)) == len(set(group.values()))


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    texts = [(5, text), (3, text.upper()), (7, text + "\n"), (7, text), (9, "some other words"), (2, None), (1, ""), (None, " "), (None, "alone here now")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, fingerprint string, least long")
    got = [(str(r.doc_id), r.fingerprint == 0, str(r.component_id)) for r in close_fingerprint_groups(docs).collect()]
    words = [("5", "3"), ("3", "3"), ("7", "3"), ("7", "3"), ("9", "9"), ("None", "None")]
    assert sorted(got) == sorted([*((i, False, group) for i, group in words), ("2", True, "1"), ("1", True, "1"), ("None", True, "1")])
    assert close_fingerprint_groups(docs.limit(0)).count() == 0
