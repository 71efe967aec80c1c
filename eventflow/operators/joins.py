"""Join operators: dimension, window, co-group, interval and as-of lookups.

Every join has an equality key, so Spark hashes or sort-merges on it; only a
dimension whose row count is checked below a bound is broadcast.  Range
conditions (interval joins, as-of lookups) are turned into equi-joins on a
time bin or on an interval table, so a hot key never meets all partners of
its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops reading past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def dimension_join(facts: DataFrame, dim: DataFrame, on: list[str] | Column, how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension only below a checked size.

    The dimension is read once per run: broadcast, it is shipped once to every
    executor; otherwise both sides shuffle on the key (and adaptive execution
    splits a skewed fact partition).
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_broadcast_rows) else dim
    return facts.join(side, on, how)


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str,
                  lower_ms: int, upper_ms: int, lower_inclusive: bool = True,
                  upper_inclusive: bool = True) -> DataFrame:
    """Pair rows of equal key with ``left_time + lower <= right_time <= left_time + upper``.

    Either bound may be exclusive.  Time is cut into bins of width
    ``max(upper - lower, 1)``: a right row lands in one bin, and a left row's
    range touches at most two bins, so the join is an equi-join on
    ``(key, bin)`` that emits each pair once and never pairs a hot key across
    all of its history.  Columns of both inputs must already be distinct.
    """
    width = max(int(upper_ms) - int(lower_ms), 1)
    lt, rt = F.col(left_time), F.col(right_time)
    lo_bin = F.floor((lt + F.lit(int(lower_ms))) / F.lit(width))
    hi_bin = F.floor((lt + F.lit(int(upper_ms))) / F.lit(width))
    left_b = left.withColumn("_lbin", F.explode(F.sequence(lo_bin, hi_bin)))
    right_b = right.withColumn("_rbin", F.floor(rt / F.lit(width)))
    lo_ok = (rt >= lt + F.lit(int(lower_ms))) if lower_inclusive else (rt > lt + F.lit(int(lower_ms)))
    hi_ok = (rt <= lt + F.lit(int(upper_ms))) if upper_inclusive else (rt < lt + F.lit(int(upper_ms)))
    joined = left_b.join(right_b, (F.col(left_key) == F.col(right_key)) &
                         (F.col("_lbin") == F.col("_rbin")) & lo_ok & hi_ok, "inner")
    return joined.drop("_lbin", "_rbin")


def asof_intervals(versions: DataFrame, key: str, valid_from: str, tie_break: str,
                   valid_to: str = "_valid_to") -> DataFrame:
    """Turn versioned rows into ``[valid_from, valid_to)`` intervals per key.

    Versions of a key are ordered by (valid_from, tie_break); each lasts until
    the next one starts, the last one forever (NULL end).  Of several versions
    starting together, only the one with the largest ``tie_break`` keeps a
    non-empty interval.
    """
    w = Window.partitionBy(key).orderBy(F.col(valid_from), F.col(tie_break))
    return versions.withColumn(valid_to, F.lead(valid_from).over(w))


def asof_join(facts: DataFrame, intervals: DataFrame, fact_key: Column, fact_time: Column,
              interval_key: str, valid_from: str, valid_to: str = "_valid_to",
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join each fact to the interval of its key that holds its time.

    Intervals of a key do not overlap, so each fact matches at most one row:
    the output has exactly one row per fact and no pairs are multiplied.
    """
    cond = ((fact_key == intervals[interval_key]) & (intervals[valid_from] <= fact_time) &
            (intervals[valid_to].isNull() | (fact_time < intervals[valid_to])))
    side = F.broadcast(intervals) if fits_broadcast(intervals, max_broadcast_rows) else intervals
    return facts.join(side, cond, "left")
