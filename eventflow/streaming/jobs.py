"""Streaming jobs: each reads its tables as file streams, runs to the end of the available
input with a checkpoint, and returns the content of its result table(s).

Result tables live in a fresh folder under ``spark.checkpoint.dir`` unless a
folder is given.  Sinks are written per micro-batch (``foreachBatch``) into
batch-id partitions, so a restart from the checkpoint replays a batch without
duplicating it; upserting sinks are read back as the latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators import records as rec, routing, upsert
from eventflow.operators.joins import dimension_join, interval_join
from eventflow.operators.lateness import LATE, ON_TIME, TOO_LATE, classify
from eventflow.operators.ordering import even_blocks
from eventflow.plans import lateness as late_job, text as text_job
from eventflow.plans.behavior import DECODED_COLUMNS, LIVE_TOPIC, REPLAY_TOPIC
from eventflow.plans.log_ops import merge_into_archive, read_archive
from eventflow.session import run_folder
from eventflow.sources import message_log as log, tables
from eventflow.streaming.runtime import run_available, table_stream

SIDE_OUTPUT_SCHEMA = ("topic string, partition int, offset bigint, record_ms bigint, user_id int, item_id int, "
                      "category string, client_ip string, action string, ts bigint, wm_ms bigint")

WINDOW_COUNT_SCHEMA = "user_id int, window_start_ms bigint, window_end_ms bigint, event_count bigint"
# Watermark delay on tuple times, longer than any disorder of the feeds.
TUPLE_DELAY = "30 minutes"


def _folder(spark: SparkSession, name: str, folder: str | None) -> str:
    return folder or run_folder(spark, name)


def _read_sink(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """A sink table's rows (with ``batch_id``), or no rows of the stream's schema if none were written."""
    found = upsert.read_if_exists(spark, table)
    if found is not None:
        return found
    return spark.createDataFrame([], like.schema).withColumn(upsert.BATCH_COLUMN, F.lit(None).cast("bigint"))


def record_stream(spark: SparkSession, tables_dir: str, records: DataFrame | None = None,
                   max_files: int | None = None) -> DataFrame:
    """The log as a stream: ``records`` when given (for example a live topic read with
    :func:`eventflow.sources.kafka.read_stream`), else a file stream of the archived table."""
    if records is not None:
        return records.select(*tables.RECORD_COLUMNS)
    return table_stream(spark, tables_dir, tables.BROKER_RECORDS, max_files)


def _stored_once(spark: SparkSession, path: str, first: DataFrame) -> DataFrame:
    """A small table fixed at a job's first start: written then, and only read by every restart."""
    found = upsert.read_if_exists(spark, path)
    if found is None:
        first.coalesce(1).write.parquet(path)
        found = spark.read.schema(first.schema).parquet(path)
    return found


def unseen_records(spark: SparkSession, batch: DataFrame, seen_dir: str, batch_id: int) -> DataFrame:
    """The batch's records whose log position no earlier batch held, each once.

    Positions are kept in a table, so a record counts once however late a copy
    of it arrives, and no record is dropped for its age.  Only the part of the table
    in the batch's offset ranges is read.
    """
    fresh = rec.distinct_records(batch)
    seen = upsert.read_if_exists(spark, seen_dir)
    if seen is not None:
        earlier = seen.where((F.col(upsert.BATCH_COLUMN) != batch_id) & log.batch_offset_window(batch))
        fresh = fresh.join(earlier.select(*rec.RECORD_KEY), rec.RECORD_KEY, "left_anti")
    fresh = fresh.persist()
    upsert.append_batch(fresh.select(*rec.RECORD_KEY), seen_dir, batch_id)
    return fresh


# --- archive, decode, counters ---------------------------------------------------------

def stream_topic_archive(spark: SparkSession, data_dir: str, records: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Copy both topics into an archive table keyed by log position, each record once."""
    out = _folder(spark, "stream-archive", folder)
    archive = os.path.join(out, "archive")
    stream = record_stream(spark, data_dir, records)
    run_available(stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_into_archive(spark, batch, archive, batch_id)), out)
    return read_archive(spark, archive)


def stream_decode_quarantine(spark: SparkSession, data_dir: str, records: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Decode the log as a stream into an events sink and a quarantine sink, in one pass."""
    out = _folder(spark, "stream-decode", folder)
    events_dir, quarantine_dir = os.path.join(out, "events"), os.path.join(out, "quarantine")
    decoded = rec.decode_records(record_stream(spark, data_dir, records), keep_value=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = unseen_records(spark, batch.persist(), os.path.join(out, "seen"), batch_id)
        valid = batch.where(F.col("reason").isNull())
        upsert.append_batch(valid.select(*DECODED_COLUMNS), events_dir, batch_id)
        bad = batch.where(F.col("reason").isNotNull())
        upsert.append_batch(bad.select("topic", "partition", "offset", "record_ms", "value", "reason"),
                            quarantine_dir, batch_id)
        batch.unpersist()

    run_available(decoded.writeStream.foreachBatch(write), out)
    events = _read_sink(spark, events_dir, decoded.select(*DECODED_COLUMNS)) \
        .select(F.lit("events").alias("sink"), *rec.RECORD_KEY)
    bad = _read_sink(spark, quarantine_dir, decoded.select(*rec.RECORD_KEY)) \
        .select(F.lit("quarantine").alias("sink"), *rec.RECORD_KEY)
    return events.unionByName(bad)


COUNTER_NAMES = ["rows_read", "rows_repeated", "events_valid", "records_invalid", "events_without_ts",
                 "events_without_user"]


def stream_named_counters(spark: SparkSession, data_dir: str, records: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Decode counters per micro-batch, summed over committed batches.

    A batch counts as repeated every row whose log position an earlier batch
    (or the same batch) already held; seen positions are kept in a table keyed
    by position, and a replayed batch rewrites its own counter row.
    """
    out = _folder(spark, "stream-counters", folder)
    seen_dir, counters_dir = os.path.join(out, "seen"), os.path.join(out, "counters")
    stream = record_stream(spark, data_dir, records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*rec.RECORD_KEY, "timestamp", "value").persist()
        fresh = batch.dropDuplicates(rec.RECORD_KEY)
        seen = upsert.read_if_exists(spark, seen_dir)
        if seen is not None:
            earlier = seen.where((F.col(upsert.BATCH_COLUMN) != batch_id) & log.batch_offset_window(batch))
            fresh = fresh.join(earlier.select(*rec.RECORD_KEY), rec.RECORD_KEY, "left_anti")
        decoded = rec.decode_records(fresh)
        valid = F.col("reason").isNull()
        stats = decoded.agg(F.count(F.lit(1)).alias("fresh"), F.count_if(valid).alias("events_valid"),
                            F.count_if(~valid).alias("records_invalid"),
                            F.count_if(valid & F.col("ts").isNull()).alias("events_without_ts"),
                            F.count_if(valid & F.col("user_id").isNull()).alias("events_without_user"))
        rows_read = F.lit(batch.count()).cast("bigint")
        row = stats.select(
            rows_read.alias("rows_read"), (rows_read - F.col("fresh")).alias("rows_repeated"), "events_valid",
            "records_invalid", "events_without_ts", "events_without_user")
        upsert.append_batch(row, counters_dir, batch_id)
        upsert.append_batch(fresh.select(*rec.RECORD_KEY), seen_dir, batch_id)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), out)
    empty = spark.createDataFrame([], ", ".join(f"{n} bigint" for n in COUNTER_NAMES))
    sums = (upsert.read_if_exists(spark, counters_dir) or empty).agg(*[F.sum(n).alias(n) for n in COUNTER_NAMES])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("counter_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("counter_value"))
        for n in COUNTER_NAMES])).alias("c")).select("c.*")


def stream_processing_time_counts(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                                  folder: str | None = None, window_ms: int = 50) -> DataFrame:
    """Replayed events per user and tumbling window of the clock at which the job processes them.

    The clock is that of the micro-batch, which Spark keeps in the checkpoint: a batch run again
    after a stop counts in the same windows, and replaces its earlier counts.
    Shows how fast a replay works through each user's events.  Records that do not
    decode go to ``quarantine`` below ``folder``.
    """
    out = _folder(spark, "stream-processing-time", folder)
    counts_dir = os.path.join(out, "counts")
    replayed = record_stream(spark, data_dir, records).where(F.col("topic") == REPLAY_TOPIC)
    clock = F.unix_millis(F.current_timestamp())
    events = rec.decode_records(replayed, keep_value=True).withColumn("window_start_ms", clock - F.pmod(clock, F.lit(window_ms)))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_records(spark, batch, os.path.join(out, "seen"), batch_id)
        upsert.append_batch(fresh.where(F.col("reason").isNotNull()).select(
            *rec.RECORD_KEY, "record_ms", "value", "reason"), os.path.join(out, "quarantine"), batch_id)
        upsert.append_batch(fresh.where(F.col("reason").isNull()).groupBy("user_id", "window_start_ms").agg(
            F.count(F.lit(1)).alias("event_count")), counts_dir, batch_id)
        fresh.unpersist()

    run_available(events.writeStream.foreachBatch(write), out)
    counts = upsert.read_or_empty(spark, counts_dir, "user_id int, window_start_ms bigint, event_count bigint")
    # Batches that started within one window share it.
    return counts.groupBy("user_id", "window_start_ms").agg(F.sum("event_count").alias("event_count")).select(
        "user_id", "event_count", "window_start_ms", (F.col("window_start_ms") + window_ms).alias("window_end_ms"))


def stream_ingest_lag(spark: SparkSession, data_dir: str, records: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Running event-to-record delay statistics per partition, upserted each micro-batch."""
    out = _folder(spark, "stream-lag", folder)
    table = os.path.join(out, "lag")
    events = rec.decode_records(record_stream(spark, data_dir, records))
    keys, sums_dir = ["topic", "partition"], os.path.join(out, "sums")

    def totals(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(
            F.sum("event_count").alias("event_count"), F.min("min_lag_ms").alias("min_lag_ms"),
            F.max("max_lag_ms").alias("max_lag_ms"), (F.sum("lag_sum") / F.sum("event_count")).alias("mean_lag_ms"))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_records(spark, batch, os.path.join(out, "seen"), batch_id)
        lag = F.col("record_ms") - F.col("ts")
        upsert.append_batch(fresh.where(F.col("reason").isNull() & F.col("ts").isNotNull()).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("event_count"), F.min(lag).alias("min_lag_ms"), F.max(lag).alias("max_lag_ms"),
            F.sum(lag).alias("lag_sum")), sums_dir, batch_id)
        fresh.unpersist()
        sums = upsert.read_if_exists(spark, sums_dir)
        if sums is not None:
            upsert.append_batch(totals(sums.where(F.col(upsert.BATCH_COLUMN) <= batch_id)), table, batch_id)

    run_available(events.writeStream.foreachBatch(write), out)
    empty = spark.createDataFrame([], "topic string, partition int, event_count bigint, min_lag_ms bigint, "
                                      "max_lag_ms bigint, mean_lag_ms double")
    return upsert.latest_per_key(_read_sink(spark, table, empty), keys, [upsert.BATCH_COLUMN])


# --- event-time windows with watermarks --------------------------------------------------

WINDOW_KEY = ["user_id", "window_start_ms", "window_end_ms"]


def _count_windows(spark: SparkSession, stream: DataFrame, out: str, delay_ms: int, after_batch) -> None:
    """Count live events per user and 4 s window, one partial count per micro-batch in the table ``parts``.

    A row is left out only if its window had ended ``delay_ms`` before the
    largest event time of rows recorded in earlier minutes; so neither the split
    into batches nor the order of files loses a row that was in time.  Then
    ``after_batch(batch_id, touched windows, old watermark, new watermark)`` runs.
    """
    events = rec.decode_records(stream.where(F.col("topic") == LIVE_TOPIC))
    parts_dir, maxima_dir, seen_dir = (os.path.join(out, n) for n in ("parts", "maxima", "seen"))
    minute = F.floor(F.col("record_ms") / 60_000).alias("minute")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_records(spark, batch, seen_dir, batch_id)
        events = fresh.where(F.col("reason").isNull() & F.col("ts").isNotNull())
        upsert.append_batch(events.groupBy(minute).agg(F.max("ts").alias("max_ts")), maxima_dir, batch_id)
        maxima = upsert.read_if_exists(spark, maxima_dir)
        if maxima is not None:
            # One row per minute of record time.
            by_minute = maxima.where(F.col(upsert.BATCH_COLUMN) <= batch_id).groupBy("minute").agg(F.max("max_ts").alias("max_ts"))
            before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
            marks = by_minute.select("minute", (F.max("max_ts").over(before) - delay_ms).alias("wm_ms"))
            start = F.col("ts") - F.pmod(F.col("ts"), F.lit(late_job.WINDOW_MS))
            counted = events.select("user_id", minute, start.alias("window_start_ms")).withColumn(
                "window_end_ms", F.col("window_start_ms") + late_job.WINDOW_MS).join(marks, "minute").where(
                    F.col("wm_ms").isNull() | (F.col("wm_ms") < F.col("window_end_ms"))).groupBy(*WINDOW_KEY).agg(
                        F.count(F.lit(1)).alias("event_count"))
            upsert.append_batch(counted, parts_dir, batch_id)
            old, new = (maxima.where(F.col(upsert.BATCH_COLUMN) < last).agg(F.max("max_ts")).first()[0]
                        for last in (batch_id, batch_id + 1))
            after_batch(batch_id, *(None if m is None else m - delay_ms for m in (old, new)))
        fresh.unpersist()

    run_available(events.writeStream.foreachBatch(write), out)


def _window_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*WINDOW_KEY).agg(F.sum("event_count").alias("event_count"))


def stream_user_window_counts(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                              folder: str | None = None) -> DataFrame:
    """Per-user 4 s event-time window counts, each window emitted once when the 3 s watermark closes it.

    At the end of the available input the windows still open are added from the
    stream's own partial counts; a later start goes on with them.  A row for
    a window that was emitted already is dropped.
    """
    out = _folder(spark, "stream-window-counts", folder)
    parts_dir, closed_dir = os.path.join(out, "parts"), os.path.join(out, "closed")
    end = F.col("window_end_ms")

    def close(batch_id: int, old: int | None, new: int | None) -> None:
        parts = upsert.read_if_exists(spark, parts_dir)
        if parts is not None and new is not None:
            due = (end <= new) if old is None else (end <= new) & (end > old)
            upsert.append_batch(_window_sums(parts.where((F.col(upsert.BATCH_COLUMN) <= batch_id) & due)), closed_dir, batch_id)

    _count_windows(spark, record_stream(spark, data_dir, records), out, late_job.DELAY_MS, close)
    parts = upsert.read_if_exists(spark, parts_dir)
    if parts is None:
        return spark.createDataFrame([], WINDOW_COUNT_SCHEMA)
    newest = spark.read.parquet(os.path.join(out, "maxima")).agg(F.max("max_ts")).first()[0] - late_job.DELAY_MS
    result = _window_sums(parts.where(end > newest))
    closed = upsert.read_if_exists(spark, closed_dir)
    return result if closed is None else closed.select(result.columns).unionByName(result)


def stream_late_data_totals(spark: SparkSession, data_dir: str, records: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Per-user 4 s window totals under an 8 s watermark (3 s out-of-orderness + 5 s lateness).

    Each micro-batch upserts the new totals of the windows it touched.
    """
    out = _folder(spark, "stream-late-totals", folder)
    parts_dir, table = os.path.join(out, "parts"), os.path.join(out, "totals")

    def update(batch_id: int, old: int | None, new: int | None) -> None:
        parts = upsert.read_if_exists(spark, parts_dir)
        if parts is not None:
            touched = parts.where(F.col(upsert.BATCH_COLUMN) == batch_id).select(
                F.col("user_id").alias("user"), F.col("window_start_ms").alias("start"))
            same = F.col("user_id").eqNullSafe(F.col("user")) & (F.col("window_start_ms") == F.col("start"))
            earlier = parts.where(F.col(upsert.BATCH_COLUMN) <= batch_id)
            upsert.append_batch(_window_sums(earlier.join(touched, same, "left_semi")), table, batch_id)

    _count_windows(spark, record_stream(spark, data_dir, records), out, late_job.DELAY_MS + late_job.LATENESS_MS, update)
    found = upsert.read_if_exists(spark, table)
    if found is None:
        return spark.createDataFrame([], WINDOW_COUNT_SCHEMA)
    return upsert.latest_per_key(found, ["user_id", "window_start_ms"], [upsert.BATCH_COLUMN])


def stream_late_side_output(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                            folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Live-topic events whose window had expired when they arrived, written to their own sink.

    Each micro-batch is judged in arrival order: a row meets the largest event
    time of all earlier rows, those of earlier batches (kept as one maximum
    per batch in a small table) and the earlier rows of its own batch (the
    two-level scan), minus 3 s.  So the side output is the same however the
    input is split into batches.  The same ``foreachBatch`` writes the side
    output and the batch's window counts to their own tables.
    """
    out = _folder(spark, "stream-late-side", folder)
    side_dir, maxima_dir, counts_dir = (os.path.join(out, n) for n in ("side", "maxima", "counts"))
    live = record_stream(spark, data_dir, records, max_files).where(F.col("topic") == LIVE_TOPIC)
    events = rec.decode_records(live).where(F.col("reason").isNull() & F.col("ts").isNotNull()).drop("reason")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = unseen_records(spark, batch, os.path.join(out, "seen"), batch_id)
        maxima = upsert.read_if_exists(spark, maxima_dir)
        earlier = None
        if maxima is not None:
            earlier = maxima.where(F.col(upsert.BATCH_COLUMN) < batch_id).agg(F.max("max_ts")).first()[0]
        local = classify(batch, late_job.ARRIVAL, "ts", even_blocks(batch, "record_ms"), late_job.WINDOW_MS,
                         late_job.DELAY_MS, late_job.LATENESS_MS)
        carried = F.lit(None if earlier is None else int(earlier) - late_job.DELAY_MS).cast("bigint")
        wm = F.greatest(F.col("wm_before_ms"), carried)
        end = F.col("window_end_ms")
        status = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
                  .when(wm < end + F.lit(late_job.LATENESS_MS), F.lit(LATE))
                  .otherwise(F.lit(TOO_LATE)))
        judged = local.withColumn("wm_ms", wm).withColumn("status", status).persist()
        upsert.append_batch(judged.where(F.col("status") == TOO_LATE).select(*DECODED_COLUMNS, "wm_ms"),
                            side_dir, batch_id)
        upsert.append_batch(judged.where(F.col("status") != TOO_LATE)
                            .groupBy("user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("event_count")),
                            counts_dir, batch_id)
        upsert.append_batch(batch.agg(F.max("ts").alias("max_ts")), maxima_dir, batch_id)
        judged.unpersist()
        batch.unpersist()

    run_available(events.writeStream.foreachBatch(write), out)
    side = upsert.read_if_exists(spark, side_dir)
    if side is None:
        return spark.createDataFrame([], SIDE_OUTPUT_SCHEMA)
    return side.select(*DECODED_COLUMNS, "wm_ms")


# --- text -------------------------------------------------------------------------

def stream_word_count_running(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running word counts per route; main and rejected totals go to separate upserting sinks."""
    out = _folder(spark, "stream-words", folder)
    main_dir, rejected_dir = os.path.join(out, text_job.MAIN), os.path.join(out, text_job.REJECTED)
    lines = table_stream(spark, data_dir, tables.TEXT_LINES)
    counts = text_job.routed_words(lines).groupBy("route", "word").agg(F.count(F.lit(1)).alias("occurrences"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upsert.merge_batch(batch.where(F.col("route") == text_job.MAIN), main_dir, ["route", "word"], batch_id)
        upsert.merge_batch(batch.where(F.col("route") == text_job.REJECTED), rejected_dir, ["route", "word"], batch_id)
        batch.unpersist()

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), out)
    main, rejected = (upsert.read_merged(spark, d, ["route", "word"], counts.schema) for d in (main_dir, rejected_dir))
    result = main.unionByName(rejected)
    return result.select("route", "word", "occurrences")


# --- tuple feeds -----------------------------------------------------------------------

def _tuple_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    df = table_stream(spark, data_dir, tables.KEYED_TUPLES)
    if source is not None:
        df = df.where(F.col("source") == source)
    return df


def stream_union_keyed_sum(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Union of the two feeds as streams with a running keyed sum, upserted per key."""
    out = _folder(spark, "stream-union", folder)
    table = os.path.join(out, "totals")
    merged = routing.checked_union(_tuple_stream(spark, data_dir, "left"), _tuple_stream(spark, data_dir, "right"))
    totals = merged.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"),
                                       F.count(F.lit(1)).alias("row_count"))
    run_available(totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert.merge_batch(batch, table, ["key"], batch_id)), out)
    return upsert.read_merged(spark, table, ["key"], totals.schema)


def _windowed_side(df: DataFrame, prefix: str) -> DataFrame:
    timed = df.withColumn("arrival_ts", F.timestamp_millis("arrival_ms")).withWatermark("arrival_ts", TUPLE_DELAY)
    timed = timed.withColumn("w", F.window("arrival_ts", "20 milliseconds"))
    return timed.select(*[F.col(c).alias(prefix + c) for c in ("seq", "key", "value", "arrival_ts", "w")])


def stream_window_join(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """20 ms arrival-window join of the two feeds as streams; watermarks bound the join state."""
    out = _folder(spark, "stream-window-join", folder)
    table = os.path.join(out, "pairs")
    left = _windowed_side(_tuple_stream(spark, data_dir, "left"), "l_")
    right = _windowed_side(_tuple_stream(spark, data_dir, "right"), "r_")
    pairs = left.join(right, (F.col("l_key") == F.col("r_key")) & (F.col("l_w") == F.col("r_w"))).select(
        F.col("l_key").alias("key"), F.unix_millis("l_w.start").alias("window_start_ms"),
        F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
        F.col("l_value").alias("left_value"), F.col("r_value").alias("right_value"))
    run_available(pairs.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: upsert.append_batch(batch, table, batch_id)), out)
    return _read_sink(spark, table, pairs).drop(upsert.BATCH_COLUMN)


def stream_interval_join(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Interval join on event time (left - 20 ms < right < left + 2 ms) of the two feeds as streams."""
    out = _folder(spark, "stream-interval-join", folder)
    table = os.path.join(out, "pairs")

    def side(source: str, p: str) -> DataFrame:
        df = _tuple_stream(spark, data_dir, source).where(F.col("key").isNotNull() & F.col("event_ms").isNotNull())
        df = df.withColumn("t", F.timestamp_millis("event_ms")).withWatermark("t", TUPLE_DELAY)
        return df.select(*[F.col(c).alias(p + c) for c in ("seq", "key", "value", "event_ms", "t")])

    left, right = side("left", "l_"), side("right", "r_")
    # Rows meet by key and time bin, so a busy key's row is not compared with all that its state holds.
    # The bounds on the watermarked times let Spark drop rows from the state.
    pairs = interval_join(left, right, "l_key", "r_key", "l_event_ms", "r_event_ms", -20, 2, False, False).where(
        (F.col("r_t") > F.col("l_t") - F.expr("INTERVAL 20 MILLISECONDS")) &
        (F.col("r_t") < F.col("l_t") + F.expr("INTERVAL 2 MILLISECONDS"))).select(
        F.col("l_key").alias("key"), F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
        F.col("l_value").alias("left_value"), F.col("r_value").alias("right_value"),
        F.col("l_event_ms").alias("left_event_ms"), F.col("r_event_ms").alias("right_event_ms"),
        F.greatest("l_event_ms", "r_event_ms").alias("out_ms"))
    run_available(pairs.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: upsert.append_batch(batch, table, batch_id)), out)
    return _read_sink(spark, table, pairs).drop(upsert.BATCH_COLUMN)


def stream_dimension_join(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Left tuples as a stream joined with the key dimension, read once as a static table."""
    out = _folder(spark, "stream-dimension-join", folder)
    table = os.path.join(out, "enriched")
    facts = _tuple_stream(spark, data_dir, "left").select("seq", "key", "value")
    dim = tables.key_attributes(spark, data_dir).select(F.col("key").alias("_dim_key"), "attr_id", "attr_value")
    joined = dimension_join(facts, dim, F.col("key") == F.col("_dim_key")).select(
        "seq", "key", "value", "attr_id", "attr_value")
    run_available(joined.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: upsert.append_batch(batch, table, batch_id)), out)
    return _read_sink(spark, table, joined).drop(upsert.BATCH_COLUMN)


# --- partitions and offsets ---------------------------------------------------------------

def stream_offset_resume(spark: SparkSession, data_dir: str, group_id: str = "replay-counter",
                         folder: str | None = None) -> DataFrame:
    """Restart a consumer group as a stream from its committed offsets, committing progress per batch.

    Output rows are stored once per log position (a replayed batch adds
    nothing); each batch appends the group's new commits.
    """
    out = _folder(spark, "stream-resume", folder)
    rows_dir, commits_dir = os.path.join(out, "rows"), os.path.join(out, "commits")
    starts = _stored_once(spark, os.path.join(out, "starts"), log.resume_starts(
        tables.broker_records(spark, data_dir), tables.group_offsets(spark, data_dir), group_id))
    records = table_stream(spark, data_dir, tables.BROKER_RECORDS)
    # One row per topic partition: bounded by the partition count.
    read = records.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset")) \
        .select("topic", "partition", "offset", "start_offset", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upsert.insert_new_keys(spark, batch, rows_dir, rec.RECORD_KEY, batch_id,
                               existing_filter=log.batch_offset_window(batch))
        upsert.append_batch(log.commit_rows(batch, group_id), commits_dir, batch_id)
        batch.unpersist()

    run_available(read.writeStream.foreachBatch(write), out)
    result = upsert.read_if_exists(spark, rows_dir)
    if result is None:
        return spark.createDataFrame([], read.schema)
    return result.drop(upsert.BATCH_COLUMN)


def topic_tail_from_latest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read the log as an unbounded stream from the latest offsets: only records appended after the first start.

    The end offsets of the archive are stored at the first start and kept by
    restarts.  What is appended comes from the archive table itself and from ``later_records``.
    """
    out = _folder(spark, "topic-tail", folder)
    table = os.path.join(out, "tail")
    records = tables.broker_records(spark, data_dir)
    ends = _stored_once(spark, os.path.join(out, "ends"),
                        log.partition_bounds(records).select("topic", "partition", "log_end_offset"))
    stream = table_stream(spark, data_dir, tables.BROKER_RECORDS).select(*tables.RECORD_COLUMNS).unionByName(
        table_stream(spark, data_dir, tables.LATER_RECORDS).select(*tables.RECORD_COLUMNS))
    # Partitions unknown at start begin at their earliest offset (left join, NULL end).
    tail = stream.join(F.broadcast(ends), ["topic", "partition"], "left") \
        .where(F.col("log_end_offset").isNull() | (F.col("offset") >= F.col("log_end_offset"))) \
        .select(*tables.RECORD_COLUMNS)
    run_available(tail.writeStream.foreachBatch(
        lambda batch, batch_id: upsert.insert_new_keys(spark, batch, table, rec.RECORD_KEY, batch_id,
                                                       existing_filter=log.batch_offset_window(batch))), out)
    result = upsert.read_if_exists(spark, table)
    if result is None:
        return spark.createDataFrame([], records.schema)
    return result.drop(upsert.BATCH_COLUMN)


