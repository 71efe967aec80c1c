"""Count windows, count triggers (accumulating, purging, evicting) and continuous triggers.

In batch form a key's rows are numbered in arrival order by the two-level
scan of :mod:`eventflow.operators.ordering`; count windows are then plain
aggregations on ``(key, (rn - 1) div n)``, spread over many tasks even for a
hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordering import Prefix, prefix_scan


def long_sum(col: str | Column) -> Column:
    """64-bit sum of non-NULL values (NULL when all are NULL); never wraps at 32 bits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("bigint"))


def accumulating_trigger(df: DataFrame, keys: list[str], order_cols: list[str], block: Column,
                         value_col: str, every: int) -> DataFrame:
    """Fire every ``every`` rows of a key with the running total of all rows so far.

    Returns keys, rn, total for each firing.
    """
    scanned = prefix_scan(df, keys, order_cols, block, [
        Prefix("rn", "count", F.lit(1)), Prefix("total", "sum", F.col(value_col).cast("bigint"))])
    return scanned.where(F.col("rn") % F.lit(int(every)) == 0).select(*keys, "rn", "total")


def count_windows(ranked_df: DataFrame, keys: list[str], n: int, value_col: str,
                  keep_last: int | None = None, emit_partial: bool = False) -> DataFrame:
    """Disjoint windows of ``n`` consecutive rows per key, from a ``rn`` column.

    Output per window: keys, window_index (1-based), rn (of its last row),
    row_count, total (of the last ``keep_last`` rows when an evictor keeps
    only those), first_seq and last_seq.  Incomplete windows are dropped
    unless ``emit_partial``.
    """
    n = int(n)
    win = ((F.col("rn") - 1) / F.lit(n)).cast("bigint") + 1
    staged = ranked_df.withColumn("window_index", win)
    value = F.col(value_col).cast("bigint")
    if keep_last is not None:
        kept_from = F.col("window_index") * F.lit(n) - F.lit(min(int(keep_last), n))
        value = F.when(F.col("rn") > kept_from, value)
    grouped = staged.groupBy(*keys, "window_index").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(value).alias("total"),
        F.max("rn").alias("rn"), F.min_by("seq", "rn").alias("first_seq"),
        F.max_by("seq", "rn").alias("last_seq"))
    if not emit_partial:
        grouped = grouped.where(F.col("row_count") == F.lit(n))
    return grouped


def continuous_fire_times(first_ms: Column, window_start: Column, size_ms: int, interval_ms: int) -> Column:
    """Fire times of a continuous event-time trigger, as an array.

    The first firing is the first multiple of ``interval`` after the window's
    first row, then every ``interval`` while below the window's last
    millisecond, then once at that last millisecond.
    """
    last = window_start + F.lit(int(size_ms) - 1)
    first_fire = first_ms - F.pmod(first_ms, F.lit(int(interval_ms))) + F.lit(int(interval_ms))
    early = F.when(first_fire <= last - 1,
                   F.sequence(first_fire, last - 1, F.lit(int(interval_ms)).cast("bigint")))
    return F.concat(F.coalesce(early, F.array().cast("array<bigint>")), F.array(last))
