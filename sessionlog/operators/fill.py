"""Forward fill over an ordered table, at any scale and any skew.

A line takes its search context (type, query, date) from the latest earlier
line that carries one. Written as ``last(c, ignorenulls) OVER (PARTITION BY
scope ORDER BY key ROWS UNBOUNDED PRECEDING)``, Spark would sort each scope
group inside a single task: the whole table for a scan across sessions, a
whole date for the date scope, a whole robot session for the session scope.
No adaptive re-plan can split a window partition.

:func:`forward_fill` computes the same result as a prefix scan over a radix
tree of the order key. The order key is a tuple of long columns. Each level of
the tree collapses up to ``fan_bits`` bits of one key column, so a window
partition never holds more than ``2 ** fan_bits`` rows, however skewed the data
is, and the number of levels follows the observed key ranges (one plain window
when the ranges are small):

1. **Leaf fill.** Rows are filled within their leaf block by a window. The
   result is written once: everything after it reads that table.
2. **Up-sweep.** Each block is summarised by its last non-null value per
   column. If the summaries themselves are few enough for one window, that gives
   each block what it inherits. Otherwise each level windows over the summaries
   of its child blocks to find, for every child, the last value among its
   earlier siblings.
3. **Down-sweep.** A block inherits ``coalesce(earlier sibling value, parent's
   inherited value)``; a row finally takes ``coalesce(own leaf fill, block's
   inherited value)``.

Every join in the down-sweep joins a table to its parent level on the exact
keys its window was partitioned by, so the larger side is never shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.plans.storage import write_table

# Each tree level may collapse up to 2**20 keys, so no window partition holds
# more than about a million rows.
DEFAULT_FAN_BITS = 20


def key_ranges(df: DataFrame, order: Sequence[str]) -> list[tuple[int, int]] | None:
    """Smallest and largest value of each order column (one small aggregate); None for an empty table."""
    row = df.agg(*[f(c) for c in order for f in (F.min, F.max)]).first()
    if row is None or row[0] is None:
        return None
    return [(int(low), int(high)) for low, high in zip(row[::2], row[1::2], strict=True)]


def fits_one_window(ranges: list[tuple[int, int]] | None, fan_bits: int = DEFAULT_FAN_BITS) -> bool:
    """Whether the last order column has so few values that rows alike in the others fill in a single window."""
    return bool(ranges) and (ranges[-1][1] - ranges[-1][0]).bit_length() <= fan_bits


def leaf_block(order: str, low: int, fan_bits: int = DEFAULT_FAN_BITS) -> Column:
    """The block of a row in the leaf fill over an order column whose smallest value is ``low``."""
    return F.shiftright(F.col(order) - F.lit(low), fan_bits)


def split_scopes(
    df: DataFrame, scope: str, order: str, low: int, fan_bits: int = DEFAULT_FAN_BITS
) -> tuple[DataFrame, DataFrame]:
    """Rows of the scope groups that fit one window, and rows of the groups that reach beyond it.

    Only rows past the first window are looked at to tell them apart. The few groups that have any are written, so
    that their size is known and they can be broadcast.
    """
    reaching = df.where(leaf_block(order, low, fan_bits) > 0).select(F.col(scope).alias("_reaching")).distinct()
    reaching = write_table(reaching, "long_groups")
    same = F.col(scope).eqNullSafe(F.col("_reaching"))
    return df.join(reaching, same, "left_anti"), df.join(reaching, same, "left_semi")


def _steps(bits: list[int], fan_bits: int) -> list[tuple[int, int, int]]:
    """Tree steps from leaf to root as (key column, shift before, shift after)."""
    steps = []
    for i in reversed(range(len(bits))):
        shift = 0
        while True:
            steps.append((i, shift, shift + fan_bits))
            shift += fan_bits
            if shift >= bits[i]:
                break
    return steps


def forward_fill(
    df: DataFrame,
    values: Sequence[str],
    order: Sequence[str],
    scope: Sequence[str] = (),
    fan_bits: int = DEFAULT_FAN_BITS,
    ranges: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Replace each ``values`` column by its latest non-null value at or before the row.

    Rows are ordered by the long columns ``order`` (unique within a scope
    group) inside groups of the non-null ``scope`` columns. Columns keep their
    names and order. ``ranges`` are the (min, max) of each order column; when
    omitted they are measured with one small aggregate, so pass a materialized
    ``df`` to avoid computing it twice.
    """
    values, order, scope = list(values), list(order), list(scope)
    if ranges is None:
        ranges = key_ranges(df, order)
    if ranges is None:
        return df
    columns = df.columns
    bits = [max(1, (hi - lo).bit_length()) for lo, hi in ranges]
    steps = _steps(bits, fan_bits)
    depth = len(steps)

    # Normalized order keys: non-negative, so shifting keeps their order.
    knames = [f"_k{i}" for i in range(len(order))]
    base = df.select("*", *[(F.col(c) - F.lit(lo)).alias(k) for c, (lo, _), k in zip(order, ranges, knames)])

    def level_key(t: int) -> list[tuple[int, int]]:
        """(key column, shift) pairs identifying a block at tree level t."""
        if t == 0:
            return [(j, 0) for j in range(len(order))]
        i, _, after = steps[t - 1]
        key = [(j, 0) for j in range(i)]
        if after < bits[i]:
            key.append((i, after))
        return key

    def names(t: int) -> list[str]:
        return [f"_L{t}_{p}" for p in range(len(level_key(t)))]

    # 1. Leaf fill within level-1 blocks.
    level1 = [
        (F.shiftright(F.col(knames[j]), s) if s else F.col(knames[j])).alias(n)
        for (j, s), n in zip(level_key(1), names(1))
    ]
    rows = base.select("*", *level1)
    # Named by their own columns where these are whole keys, so that rows which are already dealt out and sorted by
    # them, such as those of deduplicated sessions, are neither shuffled nor sorted again.
    leaf_order = order[steps[0][0]]
    blocks = [n if s else order[j] for (j, s), n in zip(level_key(1), names(1))]
    w_leaf = Window.partitionBy(*scope, *blocks).orderBy(leaf_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = rows.select("*", *[F.last(v, ignorenulls=True).over(w_leaf).alias(f"_loc_{v}") for v in values])
    if depth == 1:
        return local.select(*[F.col(f"_loc_{c}").alias(c) if c in values else F.col(c) for c in columns])

    # 2. Up-sweep: block summaries and earlier-sibling values per level.
    local = write_table(local.drop(*values, *knames), "leaf_fill")
    last_row = [F.max_by(F.col(f"_loc_{v}"), F.col(leaf_order)).alias(v) for v in values]
    summary = write_table(local.groupBy(*scope, *names(1)).agg(*last_row), "leaf_summaries")

    def inherit(carry: DataFrame) -> DataFrame:
        """Each row's own leaf value, or else what its block inherits.

        Rows that lack no value inherit nothing, so only the others are shuffled for the join.
        """
        lacking = reduce(Column.__or__, [F.col(f"_loc_{v}").isNull() for v in values])
        filled = local.where(lacking).join(carry, on=[*scope, *names(1)], how="left")
        whole = local.where(~lacking).select(*[F.col(f"_loc_{c}").alias(c) if c in values else F.col(c) for c in columns])
        return whole.unionByName(filled.select(
            *[F.coalesce(F.col(f"_loc_{c}"), F.col(f"_in_{c}")).alias(c) if c in values else F.col(c) for c in columns]
        ))

    if summary.count() <= 2**fan_bits:
        w = Window.partitionBy(*scope).orderBy(*names(1)).rowsBetween(Window.unboundedPreceding, -1)
        return inherit(summary.select(*scope, *names(1), *[F.last(v, ignorenulls=True).over(w).alias(f"_in_{v}") for v in values]))
    siblings: dict[int, DataFrame] = {}
    for t in range(2, depth + 1):
        i, before, after = steps[t - 1]
        child_names, parent_names = names(t - 1), names(t)
        child = child_names[-1]
        parent_cols = [F.col(n).alias(p) for n, p in zip(child_names[:-1], parent_names)]
        if after < bits[i]:
            parent_cols.append(F.shiftright(F.col(child), after - before).alias(parent_names[-1]))
        keyed = summary.select("*", *parent_cols)
        w = Window.partitionBy(*scope, *parent_names).orderBy(child).rowsBetween(Window.unboundedPreceding, -1)
        siblings[t - 1] = keyed.select(
            *scope, *child_names, *parent_names,
            *[F.last(v, ignorenulls=True).over(w).alias(f"_pre_{v}") for v in values],
        )
        if t < depth:
            summary = keyed.groupBy(*scope, *parent_names).agg(
                *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(child))).alias(v) for v in values]
            )

    # 3. Down-sweep: what each block inherits from everything before it.
    top = depth - 1
    carry = siblings[top].select(*scope, *names(top), *[F.col(f"_pre_{v}").alias(f"_in_{v}") for v in values])
    for t in range(top, 1, -1):
        parent = carry.select(*scope, *names(t), *[F.col(f"_in_{v}").alias(f"_up_{v}") for v in values])
        carry = siblings[t - 1].join(parent, on=[*scope, *names(t)], how="left").select(
            *scope, *names(t - 1),
            *[F.coalesce(F.col(f"_pre_{v}"), F.col(f"_up_{v}")).alias(f"_in_{v}") for v in values],
        )
    return inherit(carry)
