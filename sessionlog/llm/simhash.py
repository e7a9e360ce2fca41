"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits, with components.

A bit of a fingerprint is what most of the text's three-word shingles have there in their XXH64 (seed 42).

Close fingerprints are found by the generalised pigeonhole principle. The 64 bits are cut into m parts with
thresholds that sum to `most` - m + 1; two fingerprints that differ in `most` bits or fewer are then within the
threshold in some part (a part with threshold -1 is not looked at). Bits that go together, as counted over all
fingerprints, share a part, so that crowded values are crowded in few parts. How many candidates each part would make
at each threshold is estimated from pairs of all fingerprints; dynamic programming gives the cheapest thresholds for
each number of parts, and the cheapest number is taken. So a larger corpus gets longer parts and more probes by itself.

Fingerprints that meet in a crowded bucket do not try each other. For three bits: all that are
at most one bit from some value are close to each other, and one at most two bits from it is close to all of these. Stars of
such links connect the same fingerprints as all pairs would, and their number grows with the bucket, not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlog.llm.links import broadcast_if_small, connected_components, shuffles_freed
from sessionlog.plans.storage import write_table

BITS = 64
WORDS = 3
#: What one probe costs, in trials of a pair.
PROBE = 20
_SEED = 42
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20
_PLACES = np.arange(8) * 256
_SET = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)
#: Neighbours in its task with which each fingerprint is compared for the estimates.
_SHIFTS = 32


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in lists of bounded size, each with the last words of the list before it."""
    begin, held = 0, []
    while begin < len(text):
        cut = _SPACE.search(text, begin + _PIECE)
        end = cut.start() if cut else len(text)
        words = [*held, *text[begin:end].lower().split()]
        if len(words) >= WORDS or end == len(text):
            yield words
        held, begin = words[1 - WORDS :], end


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text, unsigned. A text of fewer words has one shingle; one without words has fingerprint 0."""
    counts, total = np.zeros((8, 256)), 0
    for words in _pieces(text or b""):
        if not words or (total and len(words) < WORDS):
            continue
        line, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
        hashes = [xxhash.xxh64_intdigest(line[a : b - 1], _SEED) for a, b in zip([0, *ends], ends[min(WORDS, len(words)) - 1 :], strict=False)]
        parts = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.bincount((parts + _PLACES).ravel(), minlength=2048).reshape(8, 256)
        total += len(hashes)
    return int(np.packbits(2 * (counts @ _SET) > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id` and `fingerprint` (signed) of each row's whole `text`; null reads as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(describe, "doc_id long, fingerprint long")


def _totals(prints: DataFrame, count: object) -> np.ndarray:
    """Sum over all tasks of the vectors that `count` gives for batches of fingerprints."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    rows = prints.select("fingerprint").mapInArrow(add, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    return rows.sort_values("place")["n"].to_numpy()


def _joint_counts(values: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    return np.append((bits.T @ bits).astype(np.float64).ravel(), len(values))


def group_bits(joint: np.ndarray, total: float, parts: int) -> list[int]:
    """Masks of `parts` groups of bits; each starts with the bit that goes most with others and takes those that go with it."""
    share = np.diag(joint) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    linked = np.abs(joint / total - np.outer(share, share)) / np.outer(spread, spread)
    left, masks = list(range(BITS)), []
    for part in range(parts):
        group = [max(left, key=lambda b: linked[b, left].sum())]
        left.remove(group[0])
        while len(group) < BITS // parts + (part < BITS % parts):
            group.append(max(left, key=lambda b: linked[b, group].sum()))
            left.remove(group[-1])
        masks.append(sum(1 << b for b in group))
    return masks


def allocate(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one for each part, that sum to `total`; costs[part][threshold]."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        options = [(spent + cost, [*chosen, t], used + t) for used, (spent, chosen) in best.items() for t, cost in part.items()]
        best = {}
        for spent, chosen, used in sorted(options):
            best.setdefault(used, (spent, chosen))
    return best[total]


def _flips(mask: int, most: int) -> list[int]:
    """All values with at most `most` bits, all of them in the mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [sum(chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def choose_parts(prints: DataFrame, most: int) -> list[tuple[int, int]]:
    """Masks and thresholds of the parts to look at, from counts over all of `prints` (different fingerprints)."""
    *joint, total = _totals(prints, _joint_counts)
    plans = [group_bits(np.reshape(joint, (BITS, BITS)), total, parts) for parts in range(2, most + 3)]
    masks = np.array([mask for plan in plans for mask in plan], dtype=np.uint64)

    def distances(values: np.ndarray) -> np.ndarray:
        """How many pairs are 0, 1, ... `most` bits apart under each mask, and how many there are."""
        out, pairs = np.zeros((len(masks), most + 1)), 0
        for shift in range(1, min(_SHIFTS + 1, len(values))):
            apart = values[shift:] ^ values[:-shift]
            pairs += len(apart)
            for row, mask in zip(out, masks, strict=True):
                row += np.bincount(np.minimum(np.bitwise_count(apart & mask), most + 1), minlength=most + 2)[: most + 1]
        return np.append(out.ravel(), pairs)

    *near, pairs = _totals(prints, distances)
    near = np.cumsum(np.reshape(near, (len(masks), most + 1)), axis=1)
    options, row = [], 0
    for plan in plans:
        costs = []
        for mask in plan:
            cost = {-1: 0.0}
            for t in range(most + 1):
                probes = len(_flips(mask, t))
                # One more pair than seen, as if bits were tossed coins: a rare event may not have been seen at all.
                chance = (near[row, t] + 1) / (pairs + 2.0 ** mask.bit_count() / probes)
                cost[t] = total * (PROBE * (probes + 1) + chance * total / 2)
            costs.append(cost)
            row += 1
        options.append((*allocate(costs, most - len(plan) + 1), plan))
    _, thresholds, plan = min(options)
    return [(mask, t) for mask, t in zip(plan, thresholds, strict=True) if t >= 0]


def _signed(value: int) -> Column:
    return F.lit(int(np.array(value, dtype=np.uint64).view(np.int64))).cast("long")


def _star_links(crowd: DataFrame, most: int) -> DataFrame:
    """Links `a, b` that connect whatever fingerprints of `crowd` are `most` bits apart or less, in stars."""
    everywhere, inner = (1 << BITS) - 1, most // 2
    around = lambda prints, radius: prints.select("fingerprint", F.explode(F.array(*map(_signed, _flips(everywhere, radius)))).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    near = write_table(around(crowd, inner), "bit-neighbours")
    stars = write_table(near.groupBy("centre").agg(F.min("fingerprint").alias("head")), "stars")
    link = lambda prints: prints.join(stars, "centre").where("fingerprint != head").select(F.col("fingerprint").alias("a"), F.col("head").alias("b")).distinct()
    links = write_table(link(near), "star-links")
    # Of two groups that are still apart, one is not the largest: only such groups look further.
    groups = connected_components(links)
    largest = groups.groupBy("component").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "component").limit(1)
    settled = groups.join(F.broadcast(largest), "component").select(F.col("id").alias("fingerprint"))
    return links.unionByName(link(around(crowd.join(settled, "fingerprint", "left_anti"), most - inner)))


def close_links(prints: DataFrame, most: int = 3, crowded: int = 4096) -> DataFrame:
    """Links `a, b` that connect all fingerprints of `prints` (each once) that differ in `most` bits or fewer.

    Buckets of over `crowded` fingerprints are linked by stars.
    """
    parts = choose_parts(prints, most)
    row = lambda part, mask, flip: F.struct(F.lit(part).alias("part"), _signed(mask).alias("mask"), _signed(flip).alias("flip"))
    value = F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value")
    spread = lambda rows: prints.select("fingerprint", F.explode(F.array(*rows)).alias("p")).select("fingerprint", "p.part", value)
    index = spread([row(i, mask, 0) for i, (mask, _) in enumerate(parts)])
    probes = spread([row(i, mask, flip) for i, (mask, t) in enumerate(parts) for flip in _flips(mask, t)])
    full = broadcast_if_small(write_table(index.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowded).drop("n"), "crowded-buckets"))
    a, b = (side.join(full, ["part", "value"], "left_anti").withColumnRenamed("fingerprint", end) for side, end in ((probes, "a"), (index, "b")))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most)
    links = a.join(b, ["part", "value"]).where(near).select("a", "b").distinct()
    crowd = write_table(probes.join(full, ["part", "value"], "left_semi").select("fingerprint").distinct(), "crowd")
    return links if crowd.isEmpty() else links.unionByName(_star_links(crowd, most))


def close_fingerprint_groups(docs: DataFrame, most: int = 3, crowded: int = 4096) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in `most` bits or fewer.

    Returns for each row of `docs` (`doc_id`, `text`; other columns are ignored): doc_id, fingerprint (signed) and
    component_id, the smallest doc_id of its group. Texts without words, null included, have fingerprint 0, which is linked like
    any other. A row without doc_id has its group's component_id, null if all of the group lack one.
    """
    with shuffles_freed(docs.sparkSession):
        rows = write_table(fingerprints(docs), "fingerprints")
        prints = write_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "different-fingerprints")
        if prints.isEmpty():
            return rows.select("doc_id", "fingerprint", F.col("doc_id").alias("component_id"))
        groups = connected_components(close_links(prints, most, crowded)).withColumnRenamed("id", "fingerprint")
        known = write_table(prints.join(groups, "fingerprint").select("fingerprint", "component", "least"), "linked-fingerprints")
        heads = known.groupBy("component").agg(F.min("least").alias("first"))
        heads = known.join(heads, "component").select("fingerprint", "first")
        heads = write_table(prints.join(heads, "fingerprint", "left").select("fingerprint", F.coalesce("first", "least").alias("component_id")), "fingerprint-groups")
        return rows.join(heads, "fingerprint").select("doc_id", "fingerprint", "component_id")
