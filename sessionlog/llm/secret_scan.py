"""Secrets in texts: a trigram index picks the texts that a rule's pattern can match, and only these are searched.

Each pattern gives a Boolean trigram query: alternatives, each with all trigrams that a match must contain. The
index holds, for each trigram of any query, the texts that contain it. A text is a candidate for a rule if it is in
the posting lists of all trigrams of one alternative. A rule without mandatory trigrams, such as the one for long
hexadecimal strings, searches every text. If its pattern is a run of one character class, texts without a run of
the least length are passed over first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlog.llm.links import broadcast_if_small
from sessionlog.plans.storage import write_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its group `group` has `least` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abp]-[A-Za-z0-9-]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of a pattern, each with its mandatory trigrams in lower case; None if one has none.

    Follows literal characters, small character sets, groups, branches and optional parts. All else only ends a
    run of known characters, which can add candidates but lose none.
    """
    parser = re._parser

    def follow(tokens: object, starts: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        for op, value in tokens:
            name = str(op)
            if name == "LITERAL":
                starts = [(*s[:-1], s[-1] + chr(value)) for s in starts]
            elif name == "IN" and len(value) <= 5 and all(str(kind) == "LITERAL" for kind, _ in value):
                starts = [(*s[:-1], s[-1] + chr(c)) for s in starts for _, c in value]
            elif name == "SUBPATTERN":
                starts = follow(value[3], starts)
            elif name == "BRANCH":
                starts = [s for branch in value[1] for s in follow(branch, starts)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(starts) < 50:
                starts = starts + follow(value[2], starts)
            else:
                starts = [(*s, "") for s in starts]
        return starts

    found = {frozenset(run[i : i + 3].lower() for run in runs for i in range(len(run) - 2)) for runs in follow(parser.parse(pattern), [("",)])}
    least = [part for part in found if not any(other < part for other in found)]
    return None if frozenset() in found else sorted(least, key=sorted)


def _candidates(texts: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """`text_key, kinds`: the rules that may match a text, from intersected posting lists."""
    spark = texts.sparkSession
    trigrams = sorted({t for query in queries.values() for part in query for t in part})
    low = texts.select("text_key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = low.select("text_key", F.explode(held).alias("trigram")).distinct()
    wanted = [(kind, part, trigram, len(all_)) for kind, query in queries.items() for part, all_ in enumerate(query) for trigram in sorted(all_)]
    terms = F.broadcast(spark.createDataFrame(wanted, "kind string, part int, trigram string, size long"))
    met = postings.join(terms, "trigram").groupBy("text_key", "kind", "part", "size").agg(F.count("*").alias("n")).where("n = size")
    return met.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule as (start, order, end), in code points, from the texts between and in the matches."""
    between, matches = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sizes = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"), sizes.alias("value"))
    empty = F.array().cast("array<struct<start:long,rank:int,end:long>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end")))
        keep = F.char_length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), add, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All matches of the rules in each row's `text` (null: empty), as doc_id and `found`.

    `found` is an array of kind, start and end (code points, end exclusive), by start, then in the rules' order.
    Matches of one rule do not overlap. Columns other than `doc_id` and `text` are ignored; repeated rows stay.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        texts = texts.join(broadcast_if_small(write_table(_candidates(texts, indexed), "secret-candidates")), "text_key", "left")
    empty = F.array().cast("array<struct<start:long,rank:int,end:long>>")
    found = []
    for order, rule in enumerate(rules):
        if queries[rule.kind]:
            open_ = F.array_contains("kinds", rule.kind)
        elif re.fullmatch(r"\[[^][\\]+\]\+", rule.pattern):
            open_ = F.col("text").rlike(f"{rule.pattern[:-1]}{{{rule.least}}}")
        else:
            open_ = F.lit(True)
        found.append(F.when(open_, _spans(F.col("text"), rule, order)).otherwise(empty))
    names = F.array(*(F.lit(rule.kind) for rule in rules))
    spans = texts.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
    return spans.select("doc_id", F.transform("spans", lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))
