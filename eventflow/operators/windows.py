"""Tumbling-window aggregations keyed by user, partition or any column.

Windows are expressed as a computed ``window_start_ms`` grouping column rather
than Spark's ``window`` struct, so batch and streaming jobs share one
definition and millisecond sizes stay exact.  Counts and sums are built-in
aggregates, so Spark combines them map-side before the shuffle; a hot key is
spread over its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import col_of, window_start


def with_window(df: DataFrame, time_col: str | Column, size_ms: int,
                start: str = "window_start_ms", end: str | None = "window_end_ms") -> DataFrame:
    """Add the tumbling window bounds of ``time_col``."""
    df = df.withColumn(start, window_start(col_of(time_col), size_ms))
    if end:
        df = df.withColumn(end, F.col(start) + F.lit(int(size_ms)))
    return df


def window_counts(df: DataFrame, keys: list[str], time_col: str | Column, size_ms: int,
                  count_col: str = "event_count", distinct_on: list[str] | None = None) -> DataFrame:
    """Rows per key and tumbling window: keys, count, window_start_ms, window_end_ms.

    With ``distinct_on``, rows equal in those columns count once.  When such
    copies always share their key and window (copies of one log record), this
    replaces a separate dedup: Spark plans the distinct count with a single
    exchange on (keys, window).
    """
    windowed = with_window(df, time_col, size_ms, end=None)
    counted = F.count_distinct(*[F.col(c) for c in distinct_on]) if distinct_on else F.count(F.lit(1))
    return (windowed.groupBy(*keys, "window_start_ms")
            .agg(counted.alias(count_col))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(int(size_ms)))
            .select(*keys, count_col, "window_start_ms", "window_end_ms"))


def window_ordered_lists(df: DataFrame, keys: list[str], time_col: str | Column, size_ms: int,
                         order_cols: list[str], list_cols: dict[str, str],
                         count_col: str = "event_count") -> DataFrame:
    """Per key and window, the values of ``list_cols`` in ``order_cols`` order.

    ``list_cols`` maps an output array column to its source column.  Each group
    collects (order, value) structs and sorts them once; NULL values stay as
    NULL elements.  The collected list is the window's content by definition.
    """
    windowed = with_window(df, time_col, size_ms, end=None)
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                    *[F.col(src).alias(out) for out, src in list_cols.items()])
    grouped = windowed.groupBy(*keys, "window_start_ms").agg(
        F.count(F.lit(1)).alias(count_col), F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(
        *keys, "window_start_ms",
        (F.col("window_start_ms") + F.lit(int(size_ms))).alias("window_end_ms"),
        count_col,
        *[F.col("_items")[out].alias(out) for out in list_cols])


def window_reduce(df: DataFrame, keys: list[str], time_col: str | Column, size_ms: int, value_col: str,
                  order_cols: list[str], merge, finish=None, out: str = "result") -> DataFrame:
    """Fold each key's window values pairwise in arrival order, then apply ``finish``.

    ``merge(acc, value)`` and ``finish(acc)`` are Column functions, evaluated
    in the JVM by ``aggregate`` over the window's ordered values.  Use a
    built-in aggregate instead when one exists (sum, min, max ...).
    """
    ordered = window_ordered_lists(df, keys, time_col, size_ms, order_cols, {"_vals": value_col})
    vals = F.col("_vals")
    folded = F.aggregate(F.slice(vals, 2, F.greatest(F.size(vals) - 1, F.lit(0))), vals[0], merge)
    result = finish(folded) if finish is not None else folded
    return ordered.select(*keys, "window_start_ms", "window_end_ms", result.alias(out))


def show_labeled(df: DataFrame, label: str, n: int = 20) -> None:
    """Print rows with a label in front, as a labelled print sink does."""
    df.select(F.lit(label).alias("label"), "*").show(n, truncate=False)
