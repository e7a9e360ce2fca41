"""Vector compression by product quantisation: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, floor(1024 * x), so results do not depend on the order of sums. The different parts of
a block of vectors are sorted, which makes them the leaves of a trie with one dimension at each level. Depth first, the
distances of a prefix to all entries are added up once for all parts that begin with it; a leaf takes the nearest entry, and
adds its dimensions to that entry's sums as often as the part occurs. Vectors are never shuffled: a task passes on its sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Leaves below which a subtree is walked level by level, all its branches at once.
_LEAVES = 256


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the different, sorted `parts` its nearest entry (ties: the first) and the squared distance to it."""
    count, width = parts.shape
    chosen, apart = np.zeros(count, dtype=np.int64), np.zeros(count)
    differs = parts[1:] != parts[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)  # leading dimensions in common with the leaf before

    def visit(low: int, high: int, depth: int, sums: np.ndarray) -> None:
        """Leaves low to high begin alike for `depth` dimensions, whose distances to the entries are `sums`."""
        if high - low > _LEAVES and depth < width:
            edges = [low, *(np.flatnonzero(shared[low : high - 1] == depth) + low + 1), high]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                visit(a, b, depth + 1, sums + (parts[a, depth] - entries[:, depth]) ** 2)
            return
        starts, level = np.array([low]), sums[None]
        for d in range(depth, width):
            children = np.append(low, np.flatnonzero(shared[low : high - 1] <= d) + low + 1)
            level = level[np.searchsorted(starts, children, side="right") - 1] + (parts[children, d, None] - entries[:, d]) ** 2
            starts = children
        chosen[low:high] = level.argmin(axis=1)
        apart[low:high] = level.min(axis=1)

    if count:
        visit(0, count, 0, np.zeros(len(entries)))
    return chosen, apart


@dataclass(frozen=True)
class Codebooks:
    """entries[part] has a row for each codebook entry; parts differ by one dimension at most."""

    entries: list[np.ndarray]

    @property
    def width(self) -> int:
        return sum(book.shape[1] for book in self.entries)

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: its different values, how often they occur, their entries and distances, and which one each vector has."""
        ends = np.cumsum([book.shape[1] for book in self.entries])
        for book, part in zip(self.entries, np.split(vectors, ends[:-1], axis=1), strict=True):
            values, which, times = np.unique(part, axis=0, return_inverse=True, return_counts=True)
            yield values, times, *nearest(values, book), which.ravel()

    def text(self) -> str:
        """All components by part, entry and place, joined by commas."""
        return ",".join(str(int(x)) for book in self.entries for x in book.ravel())


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(finite, F.lit(False))


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(-1, width)


def train_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for `vector` of usable rows; they start from the `entries` smallest `vec_id` and take `rounds` rounds of k-means.

    Vectors of another length than the first are ignored. None without any row.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    if not first.num_rows:
        return None
    vectors = [v.as_py() for v in first.column("vector")]
    width = len(vectors[0])
    start = np.floor(np.array([v for v in vectors if len(v) == width], dtype=np.float64) * SCALE)
    books = Codebooks(np.array_split(start, parts, axis=1))
    for _ in range(rounds):
        books = _improved(rows.where(F.size("vector") == width), books)
    return books


def _improved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of its parts, rounded down; an entry without any stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books.entries]
        for batch in batches:
            for total, (values, times, chosen, _, _) in zip(totals, books.assign(_whole(batch.column(0), books.width)), strict=True):
                weighted = np.column_stack([values * times[:, None], times])
                for total_column, column in zip(total.T, weighted.T, strict=True):
                    total_column += np.bincount(chosen, weights=column, minlength=len(total)).astype(np.int64)
        flat = np.concatenate([total.ravel() for total in totals])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    sums = rows.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books.entries), dtype=np.int64)
    flat[sums.column("place").to_numpy()] = sums.column("total").to_numpy()
    better = []
    for book in books.entries:
        own, flat = np.split(flat, [len(book) * (book.shape[1] + 1)])
        own = own.reshape(len(book), -1)
        count = own[:, -1:]
        better.append(np.where(count > 0, own[:, :-1] // np.maximum(count, 1), book))
    return Codebooks(better)


def encode_vectors(rows: DataFrame, books: Codebooks) -> DataFrame:
    """`vec_id`, `label`, `code` (an entry's number for each part) and `error`, the squared distance, of usable rows of the codebooks' width."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(chosen[which], apart[which]) for _, _, chosen, apart, which in books.assign(_whole(batch.column(2), books.width))]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.int32)
            error = np.sum([apart for _, apart in found], axis=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], ["vec_id", "label", "code", "error"])

    kinds = {name: kind for name, kind in rows.dtypes}
    return rows.where(F.size("vector") == books.width).select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long")


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks | None]:
    """Train codebooks on `vec_id`, `label` and `embedding`, and encode all vectors with them.

    Vectors that are null or empty or hold null or non-finite components are dropped, and so are those of another length
    than the one with the smallest vec_id. Repeated rows count as often as they occur. Sums are exact while components stay below
    2,000 in size. Returns what `encode_vectors` does, and the codebooks (None, and no rows, if no vector is usable).
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", F.col("embedding").alias("vector"))
    books = train_codebooks(rows, parts, entries, rounds)
    if books is None:
        return rows.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), None
    return encode_vectors(rows, books), books
