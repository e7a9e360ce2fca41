"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt at random over blocks of bounded size, and each block is packed alone: longest first, each
into the open sequence that it fills best. If none has room, a new one is opened, of the permitted length that
costs least for each token it can be expected to hold. At the end each sequence shrinks to the shortest
permitted length that holds its contents. Blocks lose at most a few part-filled sequences each.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = (512, 1024, 2048, 4096, 8192)


def pack(lengths: np.ndarray, sizes: tuple[int, ...] = SIZES, overhead: int = 32, attention: int = 32768) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack lengths of 1 to max(sizes); returns each one's bin and place in it, and the size of each bin.

    A sequence of n tokens costs as much as n * (1 + n / attention) + overhead tokens of a short text: attention
    grows with the square of the length.
    """
    sizes = tuple(sorted(sizes))
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    # left[i]: tokens of the pieces from the i-th longest on
    left = np.append(np.cumsum(falling[::-1])[::-1], 0)
    bins, places = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    filled: list[int] = []
    spaces: list[int] = []  # different amounts of free room, ascending
    by_space: dict[int, list[int]] = {}
    for rank, (piece, length) in enumerate(zip(order.tolist(), falling.tolist(), strict=True)):
        at = bisect_left(spaces, length)
        if at < len(spaces):
            space = spaces[at]
            bin_ = by_space[space].pop()
            if not by_space[space]:
                del by_space[space], spaces[at]
        else:
            def cost(size: int) -> float:
                fitting = max(rank + 1, int(np.searchsorted(-falling, length - size)))
                return (size * (1 + size / attention) + overhead) / (length + min(size - length, left[fitting]))

            space, bin_ = min((s for s in sizes if s >= length), key=cost), len(filled)
            filled.append(0)
        bins[piece], places[piece] = bin_, filled[bin_]
        filled[bin_] += length
        if space > length:
            if space - length not in by_space:
                insort(spaces, space - length)
                by_space[space - length] = []
            by_space[space - length].append(bin_)
    return bins, places, np.array(sizes)[np.searchsorted(sizes, filled)]


def pack_documents(docs: DataFrame, sizes: tuple[int, ...] = SIZES, block_rows: int = 20_000) -> DataFrame:
    """Assign documents, given as `doc_id` and `n_tokens`, to sequences.

    A document longer than the longest permitted sequence is cut into pieces of that length and a rest, so no
    token is lost. Returns for each piece: doc_id, piece (from 0), piece_start and piece_tokens (in the document),
    sequence_id, sequence_size and sequence_place (where the piece begins). Documents without tokens, or with
    null, have one piece of 0 tokens, in no sequence. Repeated rows are packed as often as they occur.
    """
    longest = max(sizes)
    n = F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(n / longest) - 1, F.lit(0)).cast("long")
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), n.alias("n"), F.posexplode(F.sequence(F.lit(0).cast("long"), last)).alias("piece", "_"))
    pieces = pieces.select("doc_id", "piece", (F.col("piece").cast("long") * longest).alias("piece_start"), F.least(F.col("n") - F.col("piece").cast("long") * longest, F.lit(longest)).alias("piece_tokens"))
    blocks = -(-docs.count() // block_rows) or 1
    spread = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(blocks)))

    def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        some = rows["piece_tokens"].to_numpy() > 0
        bins, places, chosen = pack(rows["piece_tokens"].to_numpy()[some], sizes)
        base = int(rows["block"].iloc[0]) << 32
        for name, values in (("sequence_id", base + bins), ("sequence_size", chosen[bins]), ("sequence_place", places)):
            rows[name] = pd.array([None] * len(rows), dtype="Int64")
            rows.loc[some, name] = values
        return rows.drop(columns="block")

    return spread.groupBy("block").applyInPandas(pack_block, "doc_id long, piece int, piece_start long, piece_tokens long, sequence_id long, sequence_size long, sequence_place long")
