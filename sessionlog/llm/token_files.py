"""Token ids of a corpus in files of word-aligned codes, and the reader of these files.

Ids are coded by Simple-8b: the top four bits of each 64-bit word select how many ids share its other
60 bits, from sixty of one bit to one of sixty. Selector 15 is an escape: the id stands whole in the
next word. Ids come in blocks; the number of the first word of each block is kept, so blocks decode
independently, and all blocks of a file at once in numpy.

A row of the files holds the ids of consecutive documents in ascending order of document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.llm.tokens import load_encoder, look_up, share_tokenizer, worker_cache
from sessionlog.plans.storage import write_table

#: Ids in one word and bits for each, by selector; selector 15 escapes to a whole word.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 256


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ids (unsigned) as 64-bit words; also returns the number of the first word of each block of `BLOCK` ids."""
    ids = np.asarray(ids, dtype=np.uint64)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    width = np.zeros(blocks * BLOCK + PER_WORD[0], dtype=np.uint8)
    width[: len(ids)] = np.searchsorted(np.uint64(1) << BITS.astype(np.uint64), ids, side="right")
    # The selector at each place: the fullest word whose ids all fit and lie in the same block.
    left = np.tile(np.arange(BLOCK, 0, -1, dtype=np.uint16), blocks)[: len(ids)]
    last = (blocks - 1) * BLOCK
    left[last:] = np.arange(len(ids) - last, 0, -1)
    choice = np.where(width[: len(ids)] < len(BITS), len(BITS) - 1, ESCAPE).astype(np.uint8)
    tallest, reach = width[: len(ids)].copy(), 1
    for selector in range(len(BITS) - 2, -1, -1):
        while reach < PER_WORD[selector]:
            np.maximum(tallest, width[reach : reach + len(ids)], out=tallest)
            reach += 1
        fits = (tallest <= selector) & (left >= reach)
        if not fits.any():
            break
        np.putmask(choice, fits, selector)
    # All blocks advance together, one word at a time.
    step = np.append(PER_WORD, [0, 1]).astype(np.uint8)[choice]
    at = np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, len(ids))
    chosen = np.zeros(len(ids), dtype=bool)
    while len(at):
        chosen[at] = True
        at = at + step[at]
        more = at < end
        at, end = at[more], end[more]
    place = np.flatnonzero(chosen)
    selector = choice[place]
    size = np.where(selector == ESCAPE, 2, 1)
    where = np.cumsum(size) - size
    words = np.zeros(size.sum(), dtype=np.uint64)
    words[where] = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        rows = selector == s
        if s == ESCAPE:
            words[where[rows] + 1] = ids[place[rows]]
            continue
        start = place[rows]
        value = ids[start]
        for k in range(1, PER_WORD[s]):
            value |= ids[start + k] << np.uint64(k * BITS[s])
        words[where[rows]] |= value
    return words, where[np.searchsorted(place, np.arange(blocks) * BLOCK)]


def decode_ids(words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """Ids coded by `encode_ids`; any run of whole blocks decodes alone, given its words and offsets."""
    out = np.empty(total, dtype=np.uint64)
    at, done = np.asarray(offsets, dtype=np.int64), np.arange(len(offsets)) * BLOCK
    end = np.minimum(done + BLOCK, total)
    while len(at):
        selector = (words[at] >> np.uint64(60)).astype(np.int64)
        for s in np.unique(selector):
            rows = selector == s
            if s == ESCAPE:
                out[done[rows]] = words[at[rows] + 1]
                continue
            mask = np.uint64((1 << int(BITS[s])) - 1)
            for k in range(PER_WORD[s]):
                out[done[rows] + k] = (words[at[rows]] >> np.uint64(k * BITS[s])) & mask
        done = done + np.append(PER_WORD, [0, 1])[selector]
        at = at + np.where(selector == ESCAPE, 2, 1)
        more = done < end
        at, done, end = at[more], done[more], end[more]
    return out


def _gathered(values: list[bytes], which: np.ndarray, begin: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts in a row, each text with `end_id` after it, and how many each has.

    `values` are ids as bytes, `which` the values that stand in a row, and `begin` where each text's begin.
    """
    values = [*values, np.array([end_id], dtype="<u4").tobytes()]
    flat = np.frombuffer(b"".join(values), dtype="<u4")
    length = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // 4
    start = np.cumsum(length) - length
    which = np.insert(which, np.append(begin[1:], len(which)), len(values) - 1)
    sizes = np.add.reduceat(length[which], begin + np.arange(len(begin)))
    which = which[length[which] > 0]
    own = length[which]
    return flat[np.repeat(start[which] - np.cumsum(own) + own, own) + np.arange(own.sum())], sizes


_FILE = "doc_ids array<long>, sizes array<int>, n_ids long, offsets array<int>, words binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0, path: str | None = None, row_ids: int = 500_000) -> DataFrame:
    """Encode `text` (null: empty) of every document, end each with `end_id`, and write the coded ids.

    Documents are range-partitioned and sorted by `doc_id` (ties by text), so the files, in order of
    `part`, hold them in ascending order. A row of a file holds about `row_ids` ids, or more if a document
    is longer. Returns the files' rows, read back.
    """
    name = share_tokenizer(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, known = load_encoder(name), worker_cache(name, True)
        schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("offsets", pa.list_(pa.int32())), ("words", pa.binary())])

        def row(held: list[tuple[list, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            doc_ids, sizes, ids = zip(*held, strict=True)
            words, offsets = encode_ids(np.concatenate(ids))
            sizes = np.concatenate(sizes)
            values = {"doc_ids": sum(doc_ids, []), "sizes": sizes, "n_ids": int(sizes.sum()), "offsets": offsets, "words": words.astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([values], schema)

        held, size = [], 0
        for batch in batches:
            for rows, begin, which, values in look_up(batch.column(1), lambda piece: np.array(encode_text(piece), dtype="<u4").tobytes(), known):
                ids, sizes = _gathered(values, which, begin, end_id)
                held.append((batch.column(0)[rows].to_pylist(), sizes, ids))
                size += len(ids)
                if size >= row_ids:
                    yield row(held)
                    held, size = [], 0
        if held:
            yield row(held)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encode, _FILE).select(F.monotonically_increasing_id().alias("part"), "*")
    return write_table(rows, "token-files", path=path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode token files: one row for each document with doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    # Sums before a row, in two steps: over the writers' partitions, then inside each.
    parts = files.select("part", "n_ids").withColumn("writer", F.shiftright("part", 33))
    before = Window.orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    writers = parts.groupBy("writer").agg(F.sum("n_ids").alias("n")).select("writer", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("writer").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.join(writers, "writer").select("part", (F.col("base") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {k: batch.column(k)[r] for k in ("doc_ids", "sizes", "n_ids", "offsets", "words", "start")}
                words = np.frombuffer(row["words"].as_py(), dtype="<u8")
                ids = decode_ids(words, row["offsets"].values.to_numpy(), row["n_ids"].as_py()).astype("<u4")
                sizes = row["sizes"].values.to_numpy().astype(np.int64)
                begin = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(begin + row["start"].as_py()), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(starts, "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
