"""Event-time watermarks, allowed lateness, re-firings and the late side output (batch form).

The watermark a row meets is the largest event time of all rows that arrived
before it (any key) minus the out-of-orderness delay; it is NULL for the first
row.  Against its tumbling window's end a row is

* ``on_time``  when the watermark is NULL or below the end,
* ``late``     when it is in ``[end, end + lateness)``: the row joins the window
  and fires it again with the cumulative count,
* ``too_late`` otherwise: it only goes to the side output.

A window fires on time once, after the first row that lifts the watermark to
its end (or at end of input, with a NULL watermark); a window with only late
rows has no on-time firing.

The global running maximum uses the two-level scan of
:mod:`eventflow.operators.ordering` (time blocks of arrival), never one task.

With several sources (:func:`slowest_source`) the slowest active one holds the
watermark back; one that has been silent for long does not.

A stream runs the same steps on each micro-batch: it passes the largest event
time reached before and the counts of the windows still open
(:func:`open_windows`), and leaves out the firings at end of input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import window_start
from eventflow.operators.ordering import Prefix, null_safe_left_join, prefix_scan

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


def classify(events: DataFrame, order_cols: list[str], time_col: str, block: Column, size_ms: int,
             delay_ms: int, lateness_ms: int, progress_col: str | None = None,
             reached: int | None = None) -> DataFrame:
    """Add window bounds, ``wm_before_ms``, ``_max_incl`` (running max with the row) and ``status``.

    The watermark follows the running maximum of ``progress_col``, by default the
    event time itself.  ``reached`` is the maximum of events that arrived before all of these.
    """
    staged = events.withColumn("window_start_ms", window_start(time_col, size_ms)) \
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(int(size_ms)))
    scanned = prefix_scan(staged, [], order_cols, block, [
        Prefix("_max_before", "max", progress_col or time_col, inclusive=False),
        Prefix("_max_incl", "max", progress_col or time_col, inclusive=True)])
    if reached is not None:
        scanned = scanned.withColumns({c: F.greatest(c, F.lit(int(reached))) for c in ("_max_before", "_max_incl")})
    wm = F.col("_max_before") - F.lit(int(delay_ms))
    end = F.col("window_end_ms")
    status = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
              .when(wm < end + F.lit(int(lateness_ms)), F.lit(LATE))
              .otherwise(F.lit(TOO_LATE)))
    return scanned.withColumn("wm_before_ms", wm).withColumn("status", status).drop("_max_before")


def slowest_source(events: DataFrame, source_col: str, order_cols: list[str], time_col: str, block: Column,
                   idle_ms: int, out: str) -> DataFrame:
    """Add ``out``: after each event, the smallest of the active sources' largest event times so far.

    A source is active while its latest event came at most ``idle_ms`` before the
    current one, by the first of ``order_cols``.  Every source takes two columns of the
    scan, so this is meant for the partitions of a topic, not for thousands of devices.
    """
    arrival = F.col(order_cols[0])
    sources = [row[0] for row in events.select(source_col).distinct().collect()]
    if not sources:
        return events.withColumn(out, F.col(time_col))
    own = [F.col(source_col).eqNullSafe(F.lit(source)) for source in sources]
    scanned = prefix_scan(events, [], order_cols, block, [
        Prefix(f"_{name}_{i}", "max", F.when(is_own, column))
        for i, is_own in enumerate(own) for name, column in (("last", arrival), ("reached", F.col(time_col)))])
    active = [F.when(F.col(f"_last_{i}") >= arrival - F.lit(int(idle_ms)), F.col(f"_reached_{i}"))
              for i in range(len(sources))]
    return scanned.select(*events.columns, F.array_min(F.array(*active)).alias(out))


def _on_time_watermarks(classified: DataFrame, ends: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """For each window end E, the watermark after the first row lifting it to >= E (NULL if never).

    That watermark is the smallest running maximum ``v >= E + delay``, minus the
    delay.  Running maxima are bucketed by ``size_ms`` of value: a bucket holds
    at most ``size_ms`` distinct values, so probing the target's own bucket is a
    bounded equi-join; otherwise the answer is the smallest value of the next
    non-empty bucket, carried over the small bucket table.
    """
    size = F.lit(int(size_ms))
    values = classified.select(F.col("_max_incl").alias("v")).distinct() \
        .withColumn("b", F.floor(F.col("v") / size))
    probes = ends.withColumn("target", F.col("window_end_ms") + F.lit(int(delay_ms))) \
        .withColumn("b", F.floor(F.col("target") / size))
    in_bucket = probes.join(values, "b", "inner").where(F.col("v") >= F.col("target")) \
        .groupBy("window_end_ms").agg(F.min("v").alias("_same"))
    # All buckets that hold values or probes, each with its smallest value (if
    # any); a window over this small table gives the next non-empty bucket's
    # smallest value for every bucket.
    buckets = values.groupBy("b").agg(F.min("v").alias("_bmin")) \
        .unionByName(probes.select("b", F.lit(None).cast("bigint").alias("_bmin"))) \
        .groupBy("b").agg(F.min("_bmin").alias("_bmin"))
    # A running minimum in descending bucket order (a growing frame, linear
    # time) gives the smallest value of all later buckets.
    later = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_min = buckets.select("b", F.min("_bmin").over(later).alias("_next"))
    result = probes.join(next_min, "b", "left").join(in_bucket, "window_end_ms", "left")
    first_v = F.coalesce("_same", "_next")
    return result.select("window_end_ms", (first_v - F.lit(int(delay_ms))).alias("_fire_wm"))


def open_windows(classified: DataFrame, keys: list[str], earlier: DataFrame | None = None) -> DataFrame:
    """Counted rows per window, ``n_on_time`` and ``n_late``, with those of ``earlier`` rows added."""
    counts = classified.where(F.col("status") != F.lit(TOO_LATE)).select(
        *keys, "window_start_ms", "window_end_ms", (F.col("status") == F.lit(ON_TIME)).cast("bigint").alias("n_on_time"),
        (F.col("status") == F.lit(LATE)).cast("bigint").alias("n_late"))
    if earlier is not None:
        counts = counts.unionByName(earlier.select(counts.columns))
    return counts.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))


def firings(classified: DataFrame, keys: list[str], order_cols: list[str], size_ms: int, delay_ms: int,
            earlier: DataFrame | None = None, reached: int | None = None, at_end: bool = True) -> DataFrame:
    """One row per window firing: keys, bounds, pane_index, timing, event_count, watermark_ms.

    For a stretch of a longer input, ``earlier`` holds the :func:`open_windows` before it
    and ``reached`` the largest event time before it, whose firings are not repeated.
    Without ``at_end``, windows that the watermark has not reached don't fire yet.
    """
    late_rows = classified.where(F.col("status") == F.lit(LATE))
    per_window = open_windows(classified, keys, earlier)
    due = per_window.where(F.col("n_on_time") > 0)
    if reached is not None:
        due = due.where(F.col("window_end_ms") > F.lit(int(reached) - int(delay_ms)))
    fire_wm = _on_time_watermarks(classified, due.select("window_end_ms").distinct(), size_ms, delay_ms)
    on_time = due.join(fire_wm, "window_end_ms", "left").select(
        *keys, "window_start_ms", "window_end_ms", F.lit(0).alias("pane_index"),
        F.lit(ON_TIME).alias("timing"), F.col("n_on_time").alias("event_count"),
        F.col("_fire_wm").alias("watermark_ms"))
    if not at_end:
        on_time = on_time.where(F.col("watermark_ms").isNotNull())
    w = Window.partitionBy(*keys, "window_start_ms").orderBy(*order_cols)
    here = F.count(F.lit(1)).over(Window.partitionBy(*keys, "window_start_ms"))
    late = null_safe_left_join(late_rows.withColumns({"_k": F.row_number().over(w), "_here": here}),
                               per_window.drop("window_end_ms"), [*keys, "window_start_ms"])
    # Late rows of the window up to this one; n_late also counts those still to come here.
    so_far = F.col("n_late") - F.col("_here") + F.col("_k")
    has_on_time = (F.col("n_on_time") > 0).cast("int")
    late = late.select(*keys, "window_start_ms", "window_end_ms",
                       (has_on_time + so_far - 1).alias("pane_index"), F.lit(LATE).alias("timing"),
                       (F.col("n_on_time") + so_far).alias("event_count"),
                       F.col("wm_before_ms").alias("watermark_ms"))
    out = on_time.unionByName(late)
    return out.withColumn("pane_index", F.col("pane_index").cast("int")) \
        .withColumn("event_count", F.col("event_count").cast("bigint"))
