"""Repairs against a search over all edits, on conversations made up here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from sessionlog.llm.conversation_repair import cheapest_repair, repair, repair_report, repaired_turns

WELL_FORMED = re.compile("(s?(ua)+)?")


def search(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest edits by trying all, cheapest first."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(initials) and WELL_FORMED.fullmatch(roles):
            return cost, edits
        state = (at, roles[-1:], len(roles) > 0)
        if (state, "done") in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((state, "done"))
        heap_add = lambda more, edit, step, role: heapq.heappush(heap, (cost + more, edits + edit, at + step, roles + role))
        for role in "ua":
            heap_add(2, "I", 0, role)
        if at < len(initials):
            heap_add(3, "D", 1, "")
            if faults[at] not in "bd":
                extra = faults[at] == "t"
                heap_add(extra, "K", 1, initials[at])
                for role in "ua":
                    heap_add(2 + extra, "R", 1, role)


def test_repairs_equal_search():
    draw = random.Random(0)
    for _ in range(1500):
        size = draw.randint(0, 7)
        initials, faults = ("".join(draw.choices(letters, k=size)) for letters in ("suuaa ", "bdt----"))
        cost, edits = cheapest_repair(initials, faults)
        assert (cost, edits) == search(initials, faults), (initials, faults)
        steps = repaired_turns(initials, edits)
        assert WELL_FORMED.fullmatch("".join(role[:1] or initials[at] for edit, role, at in steps if edit != "D"))


def test_repair_of_odd_conversations(spark):
    # All turns are made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 4, "assistant", "No end"),
        (3, None, None, "x."), (3, 2, "user", None),
        (None, 1, "assistant", "Who?\n"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, row string")
    asked = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    rows = {r.conv_id: tuple(r)[1:] for r in repair_report(table, asked).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3, 0, 1, 1, 1, 4, "KDK", digest("user:Why?", "assistant:No end")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Who?\n")),
    }
    summary, repaired = repair(table.limit(0))
    assert summary.count() == repaired.count() == 0
