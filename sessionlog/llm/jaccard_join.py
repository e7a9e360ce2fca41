"""Similarity join of texts on the Jaccard similarity of their word shingles, with components.

Exact for a threshold in per cent. Texts with equal shingle sets count once. For the rest:

1. Shingles have several global orders. In each, two sets that are similar enough must share one of
   their first few shingles (their prefixes), whatever the order. The first order puts the corpus' very
   frequent shingles last, so common lines and passages make no candidates.
2. Sets that share a prefix shingle of the first order are candidates. Within such a bucket every set is
   first tried with one leader only, drawn anew for each bucket; linked sets then form components. Only
   sets in different components of a bucket are tried with each other after that. So a group of a
   thousand near copies costs thousands of trials, not a million.
3. A candidate must pass the filters of lengths, of set differences (from 512 parity bits of each set,
   a lower bound) and of shared prefixes under the other orders before its texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlog.llm.links import broadcast_if_small, connected_components, shuffles_freed
from sessionlog.llm.shingles import mix, shingle_hashes
from sessionlog.plans.storage import write_table

PARITY = [f"parity{i}" for i in range(8)]
#: Parity bits of long texts' sets, which differ in more places than the first 512 bits can tell.
WIDE_BITS = 2048
#: Shingles that a task counts before it passes them on.
_COUNTED = 1 << 21
_FEATURES = "doc_id long, text_key long, n int, set_id long, " + ", ".join(f"{p} long" for p in PARITY) + ", wide array<long>, prefix array<long>, prefix2 array<int>, prefix3 array<int>"


def frequent_shingles(docs: DataFrame, width: int, least: int = 100, most: int = 1 << 20) -> np.ndarray:
    """The shingles of `least` documents or more, sorted, the most frequent last; if they are over `most`, the most frequent.

    Every shingle of the corpus is counted. So that a rare one costs little, tasks pass them on in sorted blocks,
    by their first 15 bits, not in rows of their own.
    """

    def block(sets: list[np.ndarray]) -> pa.RecordBatch:
        """The different shingles of the sets with their counts; empties the list. Sorts in place, to hold few copies."""
        every = np.concatenate(sets)
        sets.clear()
        every.sort()
        begin = np.flatnonzero(np.append(True, every[1:] != every[:-1])).astype(np.uint32)
        values, counts = every[begin], np.diff(begin, append=np.uint32(len(every)))
        del every, begin
        blocks, begin = np.unique((values >> np.uint64(49)).astype(np.int32), return_index=True)
        spans = list(zip(begin, [*begin[1:], len(values)], strict=True))
        columns = [pa.array([part[i:j].tobytes() for i, j in spans], pa.binary()) for part in (values, counts)]
        return pa.RecordBatch.from_arrays([pa.array(blocks), *columns], ["block", "shingles", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                new = shingle_hashes(batch.column(0).slice(begin, 500).to_pylist(), width)
                sets += new
                size += sum(map(len, new))
                if size >= _COUNTED:
                    yield block(sets)
                    size = 0
        if size:
            yield block(sets)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

        def often(chosen: np.ndarray) -> pa.RecordBatch:
            chosen = chosen & (counts >= least)
            return pa.RecordBatch.from_arrays([pa.array(values[chosen].view(np.int64)), pa.array(counts[chosen])], ["shingle", "n"])

        for batch in batches:
            more, n = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=t) for i, t in ((1, np.uint64), (2, np.uint32)))
            values, place = np.unique(np.concatenate([values, more]), return_inverse=True)
            counts = np.bincount(place, weights=np.concatenate([counts, n])).astype(np.int64)
            # Blocks come in order; only the last one can go on in the next batch.
            last = values >> np.uint64(49) == values[-1:] >> np.uint64(49)
            yield often(~last)
            values, counts = values[last], counts[last]
        yield often(np.ones(len(values), dtype=bool))

    blocks = docs.select("text").mapInArrow(count, "block int, shingles binary, counts binary")
    tallies = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(total, "shingle long, n long")
    top = tallies.orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    return top.column("shingle").to_numpy()[::-1].view(np.uint64)


def set_features(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document: set size, a digest of the set, its parity bits and its prefixes under three orders."""
    frequent = frequent_shingles(docs, width)
    by_value = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value.astype(np.uint64)))

    def rank(values: np.ndarray) -> np.ndarray:
        """First order: by hash, but frequent shingles last, by frequency."""
        known, place = shared.value
        order = mix(values, 1) >> np.uint64(1)
        if len(known):
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            order = np.where(known[at] == values, place[at] + np.uint64(1 << 63), order)
        return order

    def first(values: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
        return values[np.argpartition(order, size - 1)[:size]] if size < len(values) else values

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                sets = shingle_hashes(part.column(2).to_pylist(), width)
                sizes = np.array([len(s) for s in sets])
                parity = np.zeros((len(sets), 8), dtype=np.int64)
                wide = np.zeros((len(sets), WIDE_BITS // 64), dtype=np.int64)
                ids, prefixes = [], ([], [], [])
                for i, values in enumerate(sets):
                    if not len(values):
                        ids.append(None)
                        for p in prefixes:
                            p.append([])
                        continue
                    mixed = mix(values, 2)
                    ids.append(int(mix(mixed.sum(keepdims=True, dtype=np.uint64), len(values)).view(np.int64)[0]))
                    bits = np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=512) & 1
                    parity[i] = np.packbits(bits.astype(np.uint8)).view(np.int64)
                    bits = np.bincount((mixed % np.uint64(WIDE_BITS)).astype(np.int64), minlength=WIDE_BITS) & 1
                    wide[i] = np.packbits(bits.astype(np.uint8)).view(np.int64)
                    size = len(values) + percent * len(values) // -100 + 1
                    prefixes[0].append(first(values, rank(values), size).view(np.int64))
                    for p, seed in ((prefixes[1], 3), (prefixes[2], 4)):
                        p.append(first(values, mix(values, seed), size).astype(np.uint32).view(np.int32))
                columns = [part.column(0), part.column(1), pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()), *(pa.array(c) for c in np.ascontiguousarray(parity.T))]
                columns.append(pa.array(list(wide), pa.list_(pa.int64())))
                columns += [pa.array(p, pa.list_(t)) for p, t in zip(prefixes, (pa.int64(), pa.int32(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n", "set_id", *PARITY, "wide", "prefix", "prefix2", "prefix3"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(describe, _FEATURES)


def _possible(percent: int) -> Column:
    """Whether sets a and b can be similar enough, by their sizes and the least size of their difference."""
    n = F.col("a.n") + F.col("b.n")
    apart = reduce(add, [F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY])
    fits = (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
    return fits & ((100 + percent) * apart <= (100 - percent) * n)


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidates `a, b` (set ids) that share prefixes under the other orders and are similar by their texts."""
    pairs = write_table(pairs, "candidates")
    ids = write_table(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "candidate-sets")
    known = sets.join(broadcast_if_small(ids), "set_id", "left_semi")
    # First what is narrow: only few candidates are left for the prefixes.
    side = known.select("set_id", "n", "wide").dropDuplicates(["set_id"])
    for end in ("a", "b"):
        pairs = pairs.join(side.select(F.col("set_id").alias(end), F.col("n").alias(f"{end}_n"), F.col("wide").alias(f"{end}_wide")), end)
    differ = F.zip_with("a_wide", "b_wide", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)
    pairs = pairs.where((100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")
    side = known.select("set_id", "text_key", "prefix2", "prefix3").dropDuplicates(["set_id"])
    for end in ("a", "b"):
        pairs = pairs.join(side.select(F.col("set_id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in side.columns[1:])), end)
    pairs = pairs.where(F.arrays_overlap("a_prefix2", "b_prefix2") & F.arrays_overlap("a_prefix3", "b_prefix3"))
    pairs = write_table(pairs.select("a", "b", "a_text_key", "b_text_key"), "filtered-candidates")
    needed = pairs.select(F.col("a_text_key").alias("text_key")).union(pairs.select("b_text_key")).distinct().checkpoint()
    # Not written: both joins below read the one shuffle that finds repeated texts.
    texts = texts.join(broadcast_if_small(needed), "text_key", "left_semi").dropDuplicates(["text_key"])

    # Row by row: Spark hands these over in small batches, whereas an Arrow batch of long texts can fill a worker's memory.
    @F.udf("boolean", useArrow=False)
    def similar(left: str, right: str) -> bool:
        a, b = shingle_hashes([left, right], width)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= percent * (len(a) + len(b) - shared)

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_key").alias(f"{end}_text_key"), F.col("text").alias(f"{end}_text")), f"{end}_text_key")
    return pairs.where(similar("a_text", "b_text")).select("a", "b")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of `percent` or more on `width`-word shingles.

    Returns for each row of `docs` (`doc_id`, `text`; other columns are ignored): doc_id, text_key (a hash of
    the text), n_shingles and component_id, the smallest doc_id of the group. A text without words, null
    included, is alone in its group. Rows with equal texts, repeated rows too, share a group.
    """
    with shuffles_freed(docs.sparkSession):
        return _similar_groups(docs, width, percent)


def _similar_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    every = write_table(set_features(texts, width, percent), "shingle-features")
    sets = every.where("n > 0")
    slim = write_table(sets.select("set_id", "n", *PARITY).dropDuplicates(["set_id"]), "shingle-sets")

    # Most shingles stand in one text only. Those go first, by their counts, which take little room in the shuffle.
    places = sets.select("set_id", F.explode("prefix").alias("shingle"))
    shared = places.groupBy("shingle").agg(F.count("*").alias("places")).where("places > 1").select("shingle")
    places = write_table(places.join(shared, "shingle", "left_semi"), "shared-shingles")
    # Equal sets meet in a bucket too, so it needs two different ones. Its leader is the least after a scrambling by the shingle.
    scrambled = F.col("set_id").bitwiseXOR(F.col("shingle"))
    buckets = places.groupBy("shingle").agg(F.min(scrambled).alias("leader"), F.max(scrambled).alias("last")).where("leader != last")
    members = places.join(buckets, "shingle").select("shingle", "set_id", F.col("leader").bitwiseXOR(F.col("shingle")).alias("leader")).distinct()
    members = write_table(members, "prefix-buckets")

    pairs = members.where("set_id != leader").select(F.least("set_id", "leader").alias("x"), F.greatest("set_id", "leader").alias("y")).distinct()
    tried = pairs.join(slim.alias("a"), F.col("x") == F.col("a.set_id")).join(slim.alias("b"), F.col("y") == F.col("b.set_id"))
    links = _linked(tried.where(_possible(percent)).select(F.col("x").alias("a"), F.col("y").alias("b")), sets, texts, width, percent).checkpoint()
    groups = connected_components(links)

    # Buckets of two are settled. In the others, sets outside the bucket's largest group meet all sets of other groups.
    sizes = groups.groupBy("component").agg(F.count("*").alias("weight"))
    known = write_table(groups.join(sizes, "component").withColumnRenamed("id", "set_id"), "set-groups")
    rest = members.select("shingle", "set_id").join(broadcast_if_small(known), "set_id", "left")
    rest = rest.select("shingle", "set_id", F.coalesce("component", "set_id").alias("component"), F.coalesce("weight", F.lit(1)).alias("weight"))
    spread = [F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")]
    main = rest.groupBy("shingle").agg(F.max(F.struct("weight", "component")).alias("main"), *spread).where("size > 2 and low != high")
    unsettled = rest.join(main.select("shingle", F.col("main.component").alias("main")), "shingle").join(slim, "set_id").drop("weight")
    unsettled = write_table(unsettled, "unsettled-buckets")
    a, b = unsettled.where("component != main").alias("a"), unsettled.alias("b")
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.set_id") < F.col("b.set_id"))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & once & _possible(percent))
    met = met.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()
    more = _linked(met.join(links, ["a", "b"], "left_anti"), sets, texts, width, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    rows = every.select("doc_id", "text_key", "n", "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    rows = rows.select("doc_id", "text_key", "n", F.coalesce("component", "set_id").alias("group"))
    first = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.join(first, "group", "left").select("doc_id", "text_key", F.col("n").cast("long").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
