"""Prefix scans in arrival order that never put a whole key (or all rows) in one task.

Arrival order decides count windows, running sums, as-of lookups and
watermarks.  A window function partitioned only by key would sort a hot key's
history in one task, and an unpartitioned one all rows.  These operators scan
in two levels instead:

1. Rows are cut into *blocks*: contiguous ranges of the order, from a block
   column that never decreases along the order (a time bin or an offset
   range).  Each block is scanned by its own window function.
2. Each block is summarised by one row; a window over that small table gives
   the carry of all earlier blocks of the key, which is joined back on
   (key, block) and combined with the in-block result.

All aggregates here are associative (sum, count, max, last-by-order), so the
result equals a single scan.  The edges of time blocks come from approximate
quantiles (:func:`even_blocks`), so a few wrong clocks or a busy hour do not
fill one block with most rows.

The rows themselves are shuffled once: the window and the join of the carry
use the same columns, in which a missing key is a flag and a filled value.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1_000_000
STRETCHES = 64
_BLOCK = "_blk"


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: ``out = kind(column)`` over earlier rows of the key.

    ``kind`` is 'sum' (NULL while every value is NULL), 'count' or 'max'
    (also over structs, which gives the latest row by a leading order field).
    ``inclusive`` includes the current row.
    """
    out: str
    kind: str
    column: Column | str
    inclusive: bool = True


def _stretch(value: Column, edges: list[int], first: int = 0) -> Column:
    """How many of the sorted ``edges`` are at or below ``value``, by halving."""
    if not edges:
        return F.lit(first).cast("bigint")
    middle = len(edges) // 2
    return F.when(value < F.lit(edges[middle]), _stretch(value, edges[:middle], first)) \
        .otherwise(_stretch(value, edges[middle + 1:], first + middle + 1))


def even_blocks(df: DataFrame, time_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Column:
    """A block column over ``time_col``: contiguous ranges of about ``rows_per_block`` rows.

    One statistics pass finds up to ``STRETCHES`` stretches of equal row counts.
    Larger tables need more blocks than that; each stretch is then cut evenly by
    time, the two outer ones as finely as their neighbours, however far a wrong
    clock extends them.  Rows without a time have no block.
    """
    shares = [i / STRETCHES for i in range(1, STRETCHES)]
    stats = df.agg(F.count(time_col).alias("n"), F.percentile_approx(time_col, shares).alias("edges")).first()
    time = F.col(time_col)
    blocks = -(-stats["n"] // int(rows_per_block))
    count = max(1, min(blocks, STRETCHES))
    edges = sorted({int(stats["edges"][i * STRETCHES // count - 1]) for i in range(1, count)})
    stretch = _stretch(time, edges)
    parts = -(-blocks // STRETCHES)
    if parts > 1 and len(edges) > 1:
        widths = [-(-(high - low) // parts) for low, high in pairwise(edges)]
        start, width = (F.element_at(F.array(*map(F.lit, values)), (stretch + 1).cast("int"))
                        for values in ([edges[0], *edges], [widths[0], *widths, widths[-1]]))
        stretch = stretch * F.lit(1 << 40) + F.floor((time - start) / width)
    return F.when(time.isNotNull(), stretch)


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, within)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    both_null = carry.isNull() & within.isNull()
    return F.when(both_null, F.lit(None)).otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0)))


def _agg(kind: str, col: Column) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "count":
        return F.count(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"unknown prefix kind {kind!r}")


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` treating NULL as one key (NULL is a valid group key)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _filled(df: DataFrame, key: str) -> Column:
    """The key with NULL replaced by an empty value of its type (a flag beside it tells them apart)."""
    kind = df.schema[key].dataType
    empty = F.lit("") if kind.typeName() in ("string", "binary") else F.lit(0)
    return F.coalesce(F.col(key), empty.cast(kind))


def prefix_scan(df: DataFrame, keys: list[str], order_cols: list[str], block: Column,
                prefixes: list[Prefix]) -> DataFrame:
    """Add each :class:`Prefix` column, scanning rows of each key in ``order_cols`` order.

    ``block`` must not decrease along ``order_cols`` (for example a time bin of
    the first order column).  ``keys`` may be empty for one global order.
    """
    # Rows without a block come first, as NULL does in the order.
    staged = df.withColumn(_BLOCK, F.coalesce(block.cast("bigint"), F.lit(-(1 << 63))))
    staged = staged.withColumns({f"_key_{k}": _filled(df, k) for k in keys}
                                | {f"_no_{k}": F.col(k).isNull() for k in keys}) if keys else staged
    key_part = [f"{mark}_{k}" for k in keys for mark in ("_key", "_no")]
    part = [*key_part, _BLOCK]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    w_in = Window.partitionBy(*part).orderBy(*order)
    cols = {}
    for p in prefixes:
        frame = w_in.rowsBetween(Window.unboundedPreceding, 0 if p.inclusive else -1)
        src = F.col(p.column) if isinstance(p.column, str) else p.column
        cols[f"_in_{p.out}"] = _agg(p.kind, src).over(frame)
        cols[f"_src_{p.out}"] = src
    staged = staged.withColumns(cols)
    # One row per (key, block): the block's total, then the carry of earlier blocks.
    totals = staged.groupBy(*part).agg(*[
        _agg("sum" if p.kind == "count" else p.kind,
             F.col(f"_src_{p.out}") if p.kind != "count" else F.col(f"_src_{p.out}").isNotNull().cast("long")
             ).alias(f"_tot_{p.out}") for p in prefixes])
    w_blk = Window.partitionBy(*key_part).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*part, *[
        _agg("sum" if p.kind == "count" else p.kind, F.col(f"_tot_{p.out}")).over(w_blk).alias(f"_carry_{p.out}")
        for p in prefixes])
    # The carry table has one row per (key, block); adaptive execution measures
    # it after its shuffle and broadcasts it only when it is small.
    joined = staged.join(carries, part, "left")
    return joined.select(*df.columns, *[
        _combine(p.kind, F.col(f"_carry_{p.out}"), F.col(f"_in_{p.out}")).alias(p.out) for p in prefixes])


def time_block(time_col: str, width: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(int(width)))


def ranked(df: DataFrame, keys: list[str], order_cols: list[str], block: Column, out: str = "rn") -> DataFrame:
    """Number rows of each key 1, 2, ... in ``order_cols`` order (two-level, skew-safe)."""
    return prefix_scan(df, keys, order_cols, block, [Prefix(out, "count", F.lit(1))])


def previous_in_order(df: DataFrame, keys: list[str], order_col: str, value_col: str, block: Column,
                      out: str) -> DataFrame:
    """The ``value_col`` of the previous row of the key in ``order_col`` order (NULL for the first).

    Rows of one key must have distinct ``order_col`` values.  The previous row
    is the one with the largest order value below the current row, found as
    the maximum of (order, value) structs over earlier rows.
    """
    tagged = df.withColumn("_prev_pair", F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))
    scanned = prefix_scan(tagged, keys, [order_col], block,
                          [Prefix("_prev_best", "max", "_prev_pair", inclusive=False)])
    return scanned.withColumn(out, F.col("_prev_best")["v"]).drop("_prev_pair", "_prev_best")
