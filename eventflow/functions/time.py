"""Epoch-millisecond time helpers shared by every windowed operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """A TIMESTAMP column as epoch milliseconds (bigint)."""
    return F.unix_millis(col_of(ts))


def window_start(t: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window ``[start, start + size)`` holding ``t``.

    ``start = t - pmod(t, size)``: windows are aligned to the epoch, a time equal
    to a window's end belongs to the next window, and negative times work the
    same way.
    """
    t = col_of(t)
    return (t - F.pmod(t, F.lit(int(size_ms)))).cast("bigint")


def window_end(t: str | Column, size_ms: int) -> Column:
    return window_start(t, size_ms) + F.lit(int(size_ms))
