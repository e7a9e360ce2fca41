"""Finding benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a seed (a run of `seed` words) are compared by tiles: the longest
run of words they share is marked in both, then the longest of what is left, and so on down to the seed's
length. Marked words count once, and tiles may come in any order, so a passage whose sentences were moved
still covers the item. The document is contaminated if the tiles cover enough of some item.

A few words in common are no evidence: clean documents have them too. To decide on documents, items shorter than
`EVIDENCE` words are therefore measured as if they had so many: half of that is 8 words, which an item of 8 to 14 words needs in
the document. A short item that stands in the document whole counts in full, though, if its words are rare: if, going by how many
documents have each of them, hardly any document would have them all by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlog.llm.shingles import mix, word_hashes

_BASE = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Length in words from which half an item is evidence enough.
EVIDENCE = 15
_RESULT = "doc_id long, text_key long, item_id long, coverage double"


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of `size` words, from running sums."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    powers = np.multiply.accumulate(np.full(len(words), _BASE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    # Divide by the power at each run's start, so that equal runs are equal wherever they stand.
    back = np.multiply.accumulate(np.full(len(words) - size + 1, _BACK, dtype=np.uint64))
    return mix((sums[size:] - sums[:-size]) * back)


def tiled(item: np.ndarray, text: np.ndarray, least: int) -> int:
    """How many words of `item` greedy string tiling with `text` covers, by tiles of `least` words or more."""
    free_item, free_text = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)

    def free(words: np.ndarray, unmarked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs of `size` words without a mark."""
        marked = np.concatenate([[0], np.cumsum(~unmarked)])
        places = np.flatnonzero(marked[size:] == marked[:-size])
        return places, window_hashes(words, size)[places]

    top = min(len(item), len(text))
    while top >= least:
        # The longest shared run: if one is shared, so are all runs in it.
        low, high = least - 1, top
        while low < high:
            middle = (low + high + 1) // 2
            shared = np.isin(free(item, free_item, middle)[1], free(text, free_text, middle)[1]).any()
            low, high = (middle, high) if shared else (low, middle - 1)
        if low < least:
            break
        places: dict[int, list[int]] = {}
        for at, run in zip(*free(text, free_text, low), strict=True):
            places.setdefault(int(run), []).append(at)
        for at, run in zip(*free(item, free_item, low), strict=True):
            for there in places.get(int(run), ()) if free_item[at : at + low].all() else ():
                if free_text[there : there + low].all():
                    free_item[at : at + low] = free_text[there : there + low] = False
                    break
        top = low - 1
    return int((~free_item).sum())


class BenchmarkIndex:
    """The words of some benchmark items, and the items in which each seed stands."""

    def __init__(self, ids: list[int | None], texts: list[str | None], seed: int, least_length: int = 1) -> None:
        # In the order of ids, which decides between items that are covered alike.
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or ""))
        ids, texts = [ids[i] for i in order], [texts[i] for i in order]
        words, first = word_hashes(texts)
        self.ids, self.seed, self.least_length = ids, seed, least_length
        self.items = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        #: Items for which standing whole in a document is evidence enough, however short they are.
        self.telling = np.zeros(len(ids), dtype=bool)
        # An item shorter than a seed is its own seed; it is found by a seed of that length.
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({min(seed, len(w)) for w in self.items if len(w)}):
            own = [(h, i) for i, w in enumerate(self.items) if min(seed, len(w)) == size for h in window_hashes(w, size)]
            hashes, items = (np.array(x, dtype=t) for x, t in zip(zip(*own, strict=True), (np.uint64, np.int64), strict=True))
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], items[order]

    def cover(self, texts: list[str | None]) -> list[tuple[int | None, float]]:
        """For each text the best covered item and the covered share of its words."""
        words, first = word_hashes(texts)
        best: list[tuple[float, int]] = [(0.0, -len(self.ids))] * len(texts)
        for size, (seeds, items) in self.by_size.items():
            runs = window_hashes(words, size)
            if not len(runs):
                continue
            low = np.searchsorted(seeds, runs)
            at = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == runs)
            doc = np.searchsorted(first, at, side="right") - 1
            inside = at + size <= first[np.minimum(doc + 1, len(first) - 1)]
            at, doc = at[inside], doc[inside]
            if not len(at):
                continue
            count = np.searchsorted(seeds, runs[at], side="right") - low[at]
            pair_at, pair_doc = np.repeat(at, count), np.repeat(doc, count)
            pair_item = items[np.repeat(low[at] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            order = np.lexsort((pair_at, pair_item, pair_doc))
            pair_at, pair_doc, pair_item = pair_at[order], pair_doc[order], pair_item[order]
            edges = np.flatnonzero(np.diff(pair_doc, prepend=-1) | np.diff(pair_item, prepend=-1))
            for a, b in zip(edges, [*edges[1:], len(order)], strict=True):
                item = self.items[pair_item[a]]
                # Only words of seeds can be in tiles; what lies between them is a mark that matches nothing.
                used = np.unique(pair_at[a:b, None] + np.arange(size))
                gaps = np.flatnonzero(np.diff(used) > 1) + 1
                text = np.insert(words[used], gaps, mix(gaps.astype(np.uint64), 5))
                held = tiled(item, text, size)
                whole = held == len(item) and self.telling[pair_item[a]]
                share = 1.0 if whole else held / max(len(item), self.least_length)
                best[pair_doc[a]] = max(best[pair_doc[a]], (share, -int(pair_item[a])))
        return [(self.ids[-item], share) if share else (None, 0.0) for share, item in best]

    def mark_telling(self, texts: DataFrame, chance: float = 0.01) -> None:
        """Find the short items whose words are rare in all of `texts`: by chance, less than `chance` of a document has them all."""
        short = [i for i, words in enumerate(self.items) if 0 < len(words) < self.least_length]
        if not short:
            return
        known = np.unique(np.concatenate([self.items[i] for i in short]))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros(len(known) + 1, dtype=np.int64)
            for batch in batches:
                for begin in range(0, batch.num_rows, 500):
                    words, first = word_hashes(batch.column(0).slice(begin, 500).to_pylist())
                    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                    at = np.flatnonzero(known[place] == words)
                    doc = np.searchsorted(first, at, side="right") - 1
                    held += np.bincount(np.unique(doc * len(known) + place[at]) % len(known), minlength=len(held))
                held[-1] += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["word", "n"])

        rows = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        held = np.zeros(len(known) + 1)
        held[rows["word"]] = rows["n"]
        total = held[-1]
        share = np.maximum(held[:-1], 1) / max(total, 1)
        for i in short:
            self.telling[i] = total * share[np.searchsorted(known, np.unique(self.items[i]))].prod() < chance


def benchmark_coverage(docs: DataFrame, benchmark: DataFrame, seed: int = 5, block_items: int = 20_000, least_length: int = 1) -> DataFrame:
    """The best covered benchmark item of each document, as doc_id, text_key (a hash of the text), item_id and coverage.

    `benchmark` has `item_id` and `text`. It is taken in blocks of at most `block_items` items, each of which
    meets all documents; so what is broadcast is bounded for a benchmark of any size. One row for each row of
    `docs`; item_id is null and coverage 0 where nothing is shared, as for empty texts. Coverage is the share of the
    item's words, or of `least_length` words if it has fewer, unless it stands there whole and its words are rare; pass `EVIDENCE` to
    decide on documents by it. Of items covered alike, the one with the smallest id is returned.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // block_items)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        found_index = BenchmarkIndex([None if i != i else int(i) for i in part["item_id"]], part["text"].tolist(), seed, least_length)
        found_index.mark_telling(texts)
        index = spark.sparkContext.broadcast(found_index)

        def cover(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, 500):
                    rows = batch.slice(begin, 500)
                    ids, shares = zip(*index.value.cover(rows.column(2).to_pylist()), strict=True)
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(ids, pa.int64()), pa.array(shares, pa.float64())], ["doc_id", "text_key", "item_id", "coverage"])

        result = texts.mapInArrow(cover, _RESULT)
        found = result if found is None else found.unionByName(result)
    if found is None:
        return texts.select("doc_id", "text_key", F.lit(None).cast("long").alias("item_id"), F.lit(0.0).alias("coverage"))
    if blocks == 1:
        return found
    best = F.max(F.struct("coverage", (-F.col("item_id")).alias("order"), "item_id")).alias("best")
    return texts.drop("text").join(found.groupBy("doc_id", "text_key").agg(best).withColumnRenamed("doc_id", "found_id"), ["text_key"]).where(F.col("doc_id").eqNullSafe(F.col("found_id"))).select("doc_id", "text_key", "best.item_id", "best.coverage")
