"""Repair of damaged conversations: the cheapest edits after which user and assistant take turns.

A conversation is well formed if it is empty, or if it has an optional system turn and then pairs of a user's and an
assistant's turn. Edits keep a turn, give it another role, delete it, or insert an empty turn. Which edits are cheapest is found by
weighted CYK parsing. The grammar in Chomsky normal form has a symbol (p, q) for each two states of the well-formed pattern:
what leads from p to q is what leads from p to some r, and then from r to q. A cell holds, for one span of turns and each
symbol, the least (cost, edits). Cells of single turns are closed under insertions on both sides, and spans are combined
bottom-up by their length. As every symbol splits at every place, one split of a span is enough, not all of them.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlog.plans.storage import write_table

#: From each state, where a turn with some role initial leads: start, after system, after user, after assistant.
STATES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
ROLES = {"u": "user", "a": "assistant"}
#: Faults of a turn; the first two have to be deleted, the last costs 1 if the turn stays.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Equal costs go to the edits that come first in ASCII order."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (s, q), (more, then) in right.items():
            if r == s and (best := (cost + more, edits + then)) < out.get((p, q), (1 << 62, "")):
                out[p, q] = best
    return out


def _inserted() -> Cell:
    """What no turns at all can become: all paths by insertions that visit no state twice."""
    out: Cell = {(p, p): (0, "") for p in range(len(STATES))}
    one: Cell = {(p, q): (COST[INSERT], INSERT) for p, moves in enumerate(STATES) for role, q in moves.items() if role in ROLES}
    for _ in STATES:
        for key, value in _joined(out, one).items():
            out[key] = min(value, out.get(key, value))
    return out


_NOTHING = _inserted()


@lru_cache(maxsize=100_000)
def _cell(initials: str, faults: str) -> Cell:
    """The cell of a span of turns, given each one's role initial and fault."""
    if not initials:
        return _NOTHING
    if len(initials) > 1:
        # The longest power of two below the length: so all spans but the last have lengths of powers of two.
        middle = 1 << (len(initials) - 1).bit_length() - 1
        return _joined(_cell(initials[:middle], faults[:middle]), _cell(initials[middle:], faults[middle:]))
    edits: Cell = {(p, p): (COST[DELETE], DELETE) for p in range(len(STATES))}
    if faults not in (BLANK, DUPLICATE):
        for p, moves in enumerate(STATES):
            for role, q in moves.items():
                if role == initials or role in ROLES:
                    edit = KEEP if role == initials else REROLE
                    edits[p, q] = min(edits.get((p, q), (1 << 62, "")), (COST[edit] + (faults == TRUNCATED), edit))
    return _joined(_joined(_NOTHING, edits), _NOTHING)


def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits, in order, that make a conversation well formed."""
    cell = _cell(initials, faults)
    return min(cell[0, end] for end in ENDS if (0, end) in cell)


def repaired_turns(initials: str, edits: str) -> list[tuple[str, str, int | None]]:
    """For each edit: its initial, the role it gives (empty: the turn's own, or none if deleted) and the turn's number (none if inserted)."""
    out, state, turn = [], 0, 0
    for edit in edits:
        own = None if edit == INSERT else turn
        turn += edit != INSERT
        if edit == DELETE:
            out.append((edit, "", own))
            continue
        # Only a kept turn can be the system's; after that a state has one way on.
        role = initials[own] if edit == KEEP else next(r for r in STATES[state] if r in ROLES)
        state = STATES[state][role]
        out.append((edit, "" if edit == KEEP else ROLES[role], own))
    return out


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count the faults of conversations and repair them.

    `turns` has conv_id, turn, role and text; other columns are ignored, and a null role or text reads as one space. A
    conversation's turns are ordered by turn (nulls first), then role and text. Each turn's first fault counts: no visible character, role
    and text as in an earlier turn of the conversation, or a last visible character other than . ! and ?.

    Returns two tables. Conversations: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours that
    are not system-user, user-assistant or assistant-user), cost, and audit, the edits' initials in order. Turns, a row for each edit:
    conv_id, place, edit, role and text; of deleted turns, too. Rows without conv_id are one conversation. One task
    holds a few bytes for each turn of a conversation, never its texts.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = write_table(rows, "ordered-turns")

    seen = rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("row").alias("row"))
    visible = r"[^\x20\x09-\x0D]"
    fault = (
        F.when(~F.col("text").rlike(visible), BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    marked = rows.join(seen.select("row", F.lit(True).alias("first")), "row", "left")
    marked = marked.select("conv_id", "turn", F.struct("row", initial.alias("initial"), fault.alias("fault")).alias("mark"))
    steps = F.array_sort(F.collect_list("mark")).alias("marks")
    spans = (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    found = marked.groupBy("conv_id").agg(steps, F.coalesce(spans, F.lit(0)).cast("long").alias("gaps"))

    @F.pandas_udf("cost long, audit string, illegal long, steps array<struct<edit string, role string, turn int>>")
    def parse(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        out = []
        for roles, marks in zip(initials, faults, strict=True):
            cost, audit = cheapest_repair(roles, marks)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
            steps = [{"edit": edit, "role": role, "turn": turn} for edit, role, turn in repaired_turns(roles, audit)]
            out.append((cost, audit, illegal, steps))
        return pd.DataFrame(out, columns=["cost", "audit", "illegal", "steps"])

    letters = lambda field: F.array_join(F.transform("marks", lambda m: m[field]), "")
    found = found.select("conv_id", "gaps", F.transform("marks", lambda m: m["row"]).alias("rows"), letters("initial").alias("initials"), letters("fault").alias("faults"))
    found = write_table(found.select("*", parse("initials", "faults").alias("parsed")), "parsed-conversations")

    count = lambda fault: (F.length("faults") - F.length(F.translate("faults", fault, ""))).cast("long")
    summary = found.select("conv_id", "gaps", count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"), "parsed.illegal", "parsed.cost", "parsed.audit")
    steps = found.select("conv_id", "rows", F.posexplode("parsed.steps").alias("place", "step"))
    steps = steps.select("conv_id", "place", "step.edit", F.col("step.role").alias("given"), F.get("rows", "step.turn").alias("row"))
    texts = rows.select("row", F.col("role").alias("own"), "text")
    repaired = steps.join(texts, "row", "left").select(
        "conv_id", "place", "edit", F.when(F.col("given") != "", F.col("given")).otherwise(F.col("own")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return summary, repaired


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The table of conversations of `repair`, with repaired_sha256: the SHA-256 of the repaired `role:text` lines.

    `conversations` has the conv_id of all that are asked for; one without turns has zeros, no edits and the digest of an empty text. A
    digest is made from a whole conversation, so one conversation's texts must fit in a task.
    """
    summary, repaired = repair(turns)
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    kept = repaired.where(F.col("edit") != DELETE).groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    digests = kept.select(F.col("conv_id").alias("kept_id"), F.sha2(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), 256).alias("digest"))
    asked = conversations.select(F.col("conv_id").alias("asked_id")).distinct()
    rows = asked.join(summary, F.col("asked_id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("asked_id").eqNullSafe(F.col("kept_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select(F.col("asked_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
