"""Streams over the two tuple feeds that keep their state in tables, one version per micro-batch.

Each micro-batch runs the operators of the batch jobs over its own rows and what the one
before left.  So a busy key is spread over many tasks, the watermark needs no
timers, no tuple is dropped for its age, and a replayed batch starts from the same state.

Windows read their rows from a table of all tuples so far, cut by day of the window: a
micro-batch reads only the days and row groups of the windows that the watermark
reaches, and of closed windows that got late tuples.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import window_start
from eventflow.operators import triggers, upsert
from eventflow.plans import tuples as tuple_jobs
from eventflow.session import run_folder
from eventflow.sources import tables
from eventflow.streaming.runtime import run_available, table_stream

COLUMNS = ["seq", "source", "key", "value", "arrival_ms"]
CONNECTED_SCHEMA = "seq bigint, key string, value int, right_seq bigint, right_value int, right_arrival_ms bigint"
GROUP_SCHEMA = "key string, window_start_ms bigint, left_values array<int>, right_values array<int>"
FIRED_SCHEMA = ("key string, window_start_ms bigint, window_end_ms bigint, fire_ms bigint, fire_index int, "
                "event_times array<bigint>, watermark_ms bigint")
# How far the watermark stays behind the newest tuple, longer than any disorder of the feeds.
DELAY_MS = 30 * 60_000
DAY_MS = 86_400_000


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _newest(spark: SparkSession, marks_dir: str, batch: DataFrame, batch_id: int, time: str) -> tuple[int | None, int | None]:
    """The largest ``time`` reached before this micro-batch and after it."""
    mark = upsert.batch_rows(spark, marks_dir, batch_id - 1)
    before = None if mark is None else mark.first()["newest_ms"]
    inside = batch.agg(F.max(time)).first()[0]
    return before, max((t for t in (before, inside) if t is not None), default=None)


def _mark(spark: SparkSession, marks_dir: str, batch_id: int, newest: int | None) -> None:
    upsert.append_batch(spark.createDataFrame([(newest,)], "newest_ms bigint"), marks_dir, batch_id)


# --- connected feeds ---------------------------------------------------------------------

def _connect(spark: SparkSession, data_dir: str, ttl_ms: int | None, folder: str | None) -> DataFrame:
    out = folder or run_folder(spark, "stream-connect")
    result, stored, marks = (os.path.join(out, name) for name in ("result", "stored", "marks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before, newest = _newest(spark, marks, batch, batch_id, "arrival_ms")
        kept = upsert.batch_rows(spark, stored, batch_id - 1)
        rows = batch if kept is None else batch.unionByName(kept)
        upsert.append_batch(tuple_jobs.with_latest_right(rows, ttl_ms), result, batch_id)
        right = rows.where((F.col("source") == "right") & F.col("key").isNotNull())
        if ttl_ms is not None and before is not None:
            right = right.where(F.col("arrival_ms") > F.lit(before - int(ttl_ms)))
        upsert.append_batch(upsert.latest_per_key(right, ["key"], ["arrival_ms", "seq"]).select(*COLUMNS), stored, batch_id)
        _mark(spark, marks, batch_id, newest)
        batch.unpersist()

    run_available(table_stream(spark, data_dir, tables.KEYED_TUPLES).select(*COLUMNS).writeStream.foreachBatch(write), out)
    return upsert.read_or_empty(spark, result, CONNECTED_SCHEMA).select(_names(CONNECTED_SCHEMA))


def stream_connect_latest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Connected feeds as a stream: each left tuple with the latest right tuple of its key that arrived before it.

    State is one right tuple per key.
    """
    return _connect(spark, data_dir, None, folder)


def stream_connect_latest_ttl(spark: SparkSession, data_dir: str, ttl_ms: int = 60_000,
                              folder: str | None = None) -> DataFrame:
    """As stream_connect_latest, but a right tuple expires ``ttl_ms`` after it arrived.

    It leaves the state with the first micro-batch that starts after that, by the clock of arrivals.
    """
    return _connect(spark, data_dir, ttl_ms, folder)


# --- windows ---------------------------------------------------------------------------

def _keep(spark: SparkSession, rows: DataFrame, rows_dir: str, batch_id: int, size_ms: int,
          watermark: int | None) -> tuple[DataFrame | None, DataFrame | None]:
    """Add a micro-batch to the table of tuples; returns the table, and the closed windows that got late tuples."""
    closed = F.lit(False) if watermark is None else F.col("window_start_ms") + F.lit(size_ms) <= F.lit(watermark)
    new = upsert.stored(rows.withColumns({"late": closed, "day": F.floor(F.col("window_start_ms") / F.lit(DAY_MS))}),
                        rows_dir, batch_id, ("day",))
    every = upsert.read_if_exists(spark, rows_dir)
    late = new.where("late").select("day", "key", "window_start_ms").distinct()
    return (None if every is None else every.where(F.col(upsert.BATCH_COLUMN) <= F.lit(batch_id)),
            None if watermark is None or late.isEmpty() else late)


def _between(low: int | None, high: int | None, size_ms: int, reach: int) -> Column:
    """Windows that end after ``low`` and whose start plus ``reach`` is not after ``high``; bounds on days prune folders."""
    start, day = F.col("window_start_ms"), F.col("day")
    inside = F.lit(True)
    if low is not None:
        inside = inside & (start > F.lit(low - size_ms)) & (day >= F.lit((low - size_ms) // DAY_MS))
    if high is not None:
        inside = inside & (start <= F.lit(high - reach)) & (day <= F.lit((high - reach) // DAY_MS))
    # Tuples without a time belong to no window that closes.
    return inside | start.isNull() if high is None else inside


def _with_late(due: DataFrame, every: DataFrame, late: DataFrame | None) -> DataFrame:
    """The rows of due windows and all rows of the windows in ``late``."""
    if late is None:
        return due
    again = late.select(*[F.col(c).alias(f"_{c}") for c in late.columns])
    same = (F.col("day") == F.col("_day")) & F.col("key").eqNullSafe(F.col("_key")) \
        & (F.col("window_start_ms") == F.col("_window_start_ms"))
    return due.unionByName(every.join(again, same, "left_semi"))


def _reached(spark: SparkSession, marks_dir: str) -> int | None:
    """The newest time that any micro-batch reached."""
    return upsert.read_or_empty(spark, marks_dir, "newest_ms bigint").agg(F.max("newest_ms")).first()[0]


def stream_window_cogroup(spark: SparkSession, data_dir: str, window_ms: int = 20, delay_ms: int = DELAY_MS,
                          folder: str | None = None) -> DataFrame:
    """Co-group of the two feeds per key and arrival window, each group emitted once when its window closes.

    A tuple that comes after its window closed replaces the group by the complete one.  The groups
    still open at the end of the available input are added to the result; the stream's next start goes on with them.
    """
    out = folder or run_folder(spark, "stream-cogroup")
    groups, rows_dir, marks = (os.path.join(out, name) for name in ("groups", "tuples", "marks"))
    stream = table_stream(spark, data_dir, tables.KEYED_TUPLES).select(
        *COLUMNS, window_start("arrival_ms", window_ms).alias("window_start_ms"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before, newest = _newest(spark, marks, batch, batch_id, "arrival_ms")
        passed = None if before is None else before - delay_ms
        every, late = _keep(spark, batch, rows_dir, batch_id, window_ms, passed)
        if every is not None and newest is not None:
            due = every.where(_between(passed, newest - delay_ms, window_ms, window_ms))
            upsert.append_batch(tuple_jobs.cogrouped(_with_late(due, every, late)), groups, batch_id)
        _mark(spark, marks, batch_id, newest)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), out)
    closed = upsert.latest_per_key(upsert.read_or_empty(spark, groups, f"{GROUP_SCHEMA}, {upsert.BATCH_COLUMN} bigint"),
                                   ["key", "window_start_ms"], [upsert.BATCH_COLUMN]).select(_names(GROUP_SCHEMA))
    newest = _reached(spark, marks)
    if newest is None:
        return closed
    still_open = spark.read.parquet(rows_dir).where(_between(newest - delay_ms, None, window_ms, window_ms))
    return closed.unionByName(tuple_jobs.cogrouped(still_open))


def _firings(rows: DataFrame, size_ms: int, interval_ms: int, low: int | None, high: int | None,
             batch_id: int | None) -> DataFrame:
    """Firings of windows between two watermarks; with ``batch_id``, also those that its tuples came too late for."""
    batch = F.col(upsert.BATCH_COLUMN)
    windows = rows.groupBy("key", "window_start_ms").agg(
        F.sort_array(F.collect_list(F.struct("arrival_ms", "seq", "event_ms")))["event_ms"].alias("event_times"),
        F.min(F.struct(batch.alias("b"), "arrival_ms", "seq", "event_ms")).alias("first"),
        F.sort_array(F.collect_set(F.when(F.col("late"), batch))).alias("late_in"))
    end = F.col("window_start_ms") + F.lit(size_ms)
    times = triggers.continuous_fire_times(F.col("first.event_ms"), F.col("window_start_ms"), size_ms, interval_ms)
    numbered = F.transform(times, lambda t, i: F.struct(t.alias("fire_ms"), (i + 1).cast("int").alias("fire_index")))
    new = F.col("first.b") == F.lit(batch_id)
    fires = F.filter(numbered, lambda f: (F.lit(True) if low is None else (f["fire_ms"] > F.lit(low)) | F.coalesce(new, F.lit(False)))
                     & (F.lit(True) if high is None else f["fire_ms"] <= F.lit(high)))
    if batch_id is not None:
        after = F.filter("late_in", lambda b: b > F.col("first.b"))
        again = F.array(F.struct((end - 1).alias("fire_ms"), (F.size(times) + F.size(after)).cast("int").alias("fire_index")))
        fires = F.when(F.array_contains(after, F.lit(batch_id)), again).otherwise(fires)
    return windows.select("key", "window_start_ms", end.alias("window_end_ms"), "event_times", F.explode(fires).alias("f")) \
        .select("key", "window_start_ms", "window_end_ms", "f.fire_ms", "f.fire_index", "event_times",
                F.lit(high).cast("bigint").alias("watermark_ms"))


def stream_continuous_trigger(spark: SparkSession, data_dir: str, size_ms: int = 5, interval_ms: int = 2,
                              delay_ms: int = DELAY_MS, folder: str | None = None) -> DataFrame:
    """Event-time windows per key that fire again every ``interval_ms`` of watermark progress.

    Each firing lists the window's event times seen so far, with the watermark
    that triggered it.  Tuples that come after their window's last firing make it fire once more, complete.
    The result adds the firings that the watermark has not reached at the end of the available input.
    """
    out = folder or run_folder(spark, "stream-continuous")
    fired, rows_dir, marks = (os.path.join(out, name) for name in ("fired", "tuples", "marks"))
    stream = table_stream(spark, data_dir, tables.KEYED_TUPLES).where(F.col("event_ms").isNotNull()).select(
        "seq", "key", "event_ms", "arrival_ms", window_start("event_ms", size_ms).alias("window_start_ms"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before, newest = _newest(spark, marks, batch, batch_id, "event_ms")
        passed = None if before is None else before - delay_ms
        # The last firing is at the window's last millisecond.
        every, late = _keep(spark, batch, rows_dir, batch_id, size_ms - 1, passed)
        if every is not None and newest is not None:
            due = every.where(_between(passed, newest - delay_ms, size_ms - 1, 0))
            upsert.append_batch(_firings(_with_late(due, every, late), size_ms, interval_ms, passed, newest - delay_ms,
                                         batch_id), fired, batch_id)
        _mark(spark, marks, batch_id, newest)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), out)
    result = upsert.read_or_empty(spark, fired, FIRED_SCHEMA).select(_names(FIRED_SCHEMA))
    newest = _reached(spark, marks)
    if newest is None:
        return result
    still_open = spark.read.parquet(rows_dir).where(_between(newest - delay_ms, None, size_ms - 1, 0))
    return result.unionByName(_firings(still_open, size_ms, interval_ms, newest - delay_ms, None, None))
