"""The late-data job over the live topic: watermarks, allowed lateness, re-firings, side output.

Events are the valid events of the live topic with an event time, each record
once, in arrival order (record time, partition, offset).  Windows are 4 s of
event time per user; the watermark trails the largest event time seen by 3 s
of out-of-orderness, and windows accept late rows for 5 s more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import window_end, window_start
from eventflow.operators import lateness as lt, records as rec, upsert
from eventflow.operators.ordering import DEFAULT_ROWS_PER_BLOCK, even_blocks
from eventflow.plans.behavior import DECODED_COLUMNS, LIVE_TOPIC
from eventflow.plans.sql_fragments import VALID_EVENTS_SQL
from eventflow.session import materialize, run_folder
from eventflow.sources import tables

ARRIVAL = ["record_ms", "partition", "offset"]
WINDOW_MS = 4000
DELAY_MS = 3000
LATENESS_MS = 5000
# A partition without an event for this long no longer holds the watermark back.
IDLE_MS = 20_000


def decoded_live_topic(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The live topic's valid events with an event time, and the records set aside with a reason, each once.

    Every record is decoded a single time; the saved result, with the raw value
    of records set aside only, serves both.
    """
    records = tables.broker_records(spark, data_dir).where(F.col("topic") == F.lit(LIVE_TOPIC))
    decoded = rec.decode_records(records, keep_value=True) \
        .withColumn("reason", F.coalesce("reason", F.when(F.col("ts").isNull(), F.lit("no_ts")))) \
        .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded = materialize(spark, decoded, "decoded")
    quarantined = decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "record_ms", "value", "reason")
    return (rec.distinct_records(decoded.where(F.col("reason").isNull()).drop("reason", "value")),
            rec.distinct_records(quarantined))


def classified_events(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                      lateness_ms: int = LATENESS_MS, topic: str = LIVE_TOPIC,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, events: DataFrame | None = None) -> DataFrame:
    """Valid live-topic events with window bounds, the watermark each met, and its status.

    The decoded events are written once as a table in the shared checkpoint
    folder: the block statistics and the scan then read them instead of
    decoding the log twice, and the lineage is cut for recovery.  ``events`` are
    the events when they are decoded already.
    """
    if events is None:
        events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True, topic=topic)
    events = materialize(spark, events, "live-events")
    return lt.classify(events, ARRIVAL, "ts", even_blocks(events, "record_ms", rows_per_block), size_ms, delay_ms, lateness_ms)


def classified_by_slowest_partition(spark: SparkSession, data_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                                    events: DataFrame | None = None) -> DataFrame:
    """As :func:`classified_events`, with a watermark that waits for the slowest active partition."""
    if events is None:
        events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True, topic=LIVE_TOPIC)
    events = materialize(spark, events, "live-events")
    block = even_blocks(events, "record_ms", rows_per_block)
    # Saved, as the scan below reads it twice: for the blocks' totals and for the rows.
    paced = materialize(spark, lt.slowest_source(events, "partition", ARRIVAL, "ts", block, IDLE_MS, "slowest_ts"), "paced")
    return lt.classify(paced, ARRIVAL, "ts", block, WINDOW_MS, DELAY_MS, LATENESS_MS, progress_col="slowest_ts")


def lateness_status(spark: SparkSession, data_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every live-topic event with its window, the watermark it met and on_time / late / too_late."""
    c = classified_events(spark, data_dir, rows_per_block=rows_per_block)
    return c.select("topic", "partition", "offset", "user_id", "ts", "window_start_ms", "window_end_ms",
                    "wm_before_ms", "status")


_CLASSIFIED_SQL = f"""
WITH e AS (SELECT * FROM ({VALID_EVENTS_SQL}) WHERE topic = 'app.behavior.v2' AND ts IS NOT NULL),
c AS (
  SELECT *, ts - (ts % 4000 + 4000) % 4000 AS ws, ts - (ts % 4000 + 4000) % 4000 + 4000 AS we,
    max(ts) OVER (ORDER BY record_ms, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - @DELAY@ AS wm,
    max(ts) OVER (ORDER BY record_ms, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
  FROM e),
s AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < we THEN 'on_time' WHEN wm < we + @LATENESS@ THEN 'late'
                 ELSE 'too_late' END AS status
  FROM c)
"""
CLASSIFIED_SQL = _CLASSIFIED_SQL.replace("@DELAY@", str(DELAY_MS)).replace("@LATENESS@", str(LATENESS_MS))

LATENESS_STATUS_SQL = CLASSIFIED_SQL + """
SELECT topic, "partition", "offset", user_id, ts, ws AS window_start_ms, we AS window_end_ms,
       wm AS wm_before_ms, status FROM s
"""


def monotonous_lateness_status(spark: SparkSession, data_dir: str,
                               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Live-topic events against a watermark with no delay and no allowed lateness."""
    c = classified_events(spark, data_dir, delay_ms=0, lateness_ms=0, rows_per_block=rows_per_block)
    return c.select("topic", "partition", "offset", "user_id", "ts", "window_end_ms", "wm_before_ms", "status")


MONOTONOUS_LATENESS_STATUS_SQL = _CLASSIFIED_SQL.replace("@DELAY@", "0").replace("@LATENESS@", "0") + """
SELECT topic, "partition", "offset", user_id, ts, we AS window_end_ms, wm AS wm_before_ms, status FROM s
"""


def late_side_output(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Events that arrived after their window expired, unchanged, with the watermark they met.

    The side output is written to its own table, ``output_dir`` or a fresh folder of the run.
    """
    c = classified_events(spark, data_dir, rows_per_block=rows_per_block)
    side = c.where(F.col("status") == F.lit(lt.TOO_LATE)).select(
        *DECODED_COLUMNS, F.col("wm_before_ms").alias("wm_ms"))
    return upsert.stored(side, output_dir or run_folder(spark, "late-side-output"))


LATE_SIDE_OUTPUT_SQL = CLASSIFIED_SQL + """
SELECT topic, "partition", "offset", record_ms, user_id, item_id, category, client_ip, action, ts, wm AS wm_ms
FROM s WHERE status = 'too_late'
"""


def _fired(classified: DataFrame) -> DataFrame:
    return lt.firings(classified, ["user_id"], ARRIVAL, WINDOW_MS, DELAY_MS).select(
        "user_id", "window_start_ms", "window_end_ms", "pane_index", "timing", "event_count", "watermark_ms")


def late_data_windows(spark: SparkSession, data_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      output_dir: str | None = None) -> DataFrame:
    """Every firing of the late-data job: on-time firings and one re-firing per late row.

    The classified rows feed several branches (window counts, running maxima,
    late rows), so they are saved once to the shared checkpoint folder rather
    than recomputed per branch.

    Below ``output_dir`` (by default a fresh folder of the run), live-topic
    records that do not decode or lack an event time go to ``quarantine``,
    too-late events to ``late_side_output``, all firings to ``firings``, and the
    latest firing of each user and window to ``windows``.  Each output is
    written for batch 0 with partition overwrite, so running the job again
    after a stop replaces its earlier output instead of adding to it.
    """
    events, quarantined = decoded_live_topic(spark, data_dir)
    classified = materialize(spark, classified_events(spark, data_dir, rows_per_block=rows_per_block, events=events),
                             "classified")
    return _write_outputs(quarantined, classified, output_dir or run_folder(spark, "late-data"))


def _write_outputs(quarantined: DataFrame, classified: DataFrame, out: str) -> DataFrame:
    upsert.append_batch(quarantined, os.path.join(out, "quarantine"), batch_id=0)
    upsert.append_batch(classified.where(F.col("status") == F.lit(lt.TOO_LATE))
                        .select(*DECODED_COLUMNS, F.col("wm_before_ms").alias("wm_ms")),
                        os.path.join(out, "late_side_output"), batch_id=0)
    fired = upsert.stored(_fired(classified), os.path.join(out, "firings"))
    upsert.append_batch(upsert.latest_per_key(fired, ["user_id", "window_start_ms"], ["pane_index"]),
                        os.path.join(out, "windows"), batch_id=0)
    return fired


LATE_DATA_WINDOWS_SQL = CLASSIFIED_SQL + """,
w AS (SELECT user_id, ws, we, count(*) FILTER (WHERE status = 'on_time') AS n_on
      FROM s WHERE status <> 'too_late' GROUP BY ALL),
l AS (SELECT s.user_id, s.ws, s.we, s.wm, w.n_on,
             row_number() OVER (PARTITION BY s.user_id, s.ws ORDER BY record_ms, "partition", "offset") AS k
      FROM s JOIN w ON s.user_id IS NOT DISTINCT FROM w.user_id AND s.ws = w.ws WHERE s.status = 'late')
SELECT user_id, ws AS window_start_ms, we AS window_end_ms, 0 AS pane_index, 'on_time' AS timing,
       n_on AS event_count, (SELECT min(mx) FROM s WHERE mx >= w.we + 3000) - 3000 AS watermark_ms
FROM w WHERE n_on > 0
UNION ALL
SELECT user_id, ws, we, CAST(n_on > 0 AS INTEGER) + k - 1, 'late', n_on + k, wm FROM l
"""


def late_data_windows_by_partition_watermark(spark: SparkSession, data_dir: str,
                                             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                                             output_dir: str | None = None) -> DataFrame:
    """The late-data job with one watermark per topic partition, of which the smallest counts.

    A partition that lags behind the others does not lose its events as late:
    the watermark waits for it.  A partition silent for over 20 s is not waited
    for.  On a topic with one partition this equals :func:`late_data_windows`; the
    outputs below ``output_dir`` are the same too.
    """
    events, quarantined = decoded_live_topic(spark, data_dir)
    classified = materialize(spark, classified_by_slowest_partition(spark, data_dir, rows_per_block, events), "classified")
    return _write_outputs(quarantined, classified, output_dir or run_folder(spark, "late-data-partitions"))


_BY_PARTITION_SQL = f"""
WITH e AS (SELECT * FROM ({VALID_EVENTS_SQL}) WHERE topic = 'app.behavior.v2' AND ts IS NOT NULL),
seen AS (
  SELECT e.record_ms, e."partition", e."offset",
    max(e.record_ms) FILTER (WHERE e."partition" = p.source) OVER arrived AS last_ms,
    max(e.ts) FILTER (WHERE e."partition" = p.source) OVER arrived AS reached
  FROM e CROSS JOIN (SELECT DISTINCT "partition" AS source FROM e) p
  WINDOW arrived AS (PARTITION BY p.source ORDER BY e.record_ms, e."partition", e."offset")),
slowest AS (
  SELECT record_ms, "partition", "offset", min(reached) AS slowest_ts
  FROM seen WHERE last_ms >= record_ms - {IDLE_MS} GROUP BY ALL),
c AS (
  SELECT e.*, ts - (ts % 4000 + 4000) % 4000 AS ws, ts - (ts % 4000 + 4000) % 4000 + 4000 AS we,
    max(slowest_ts) OVER (ORDER BY record_ms, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm,
    max(slowest_ts) OVER (ORDER BY record_ms, "partition", "offset") AS mx
  FROM e JOIN slowest USING (record_ms, "partition", "offset")),
s AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < we THEN 'on_time' WHEN wm < we + 5000 THEN 'late'
                 ELSE 'too_late' END AS status
  FROM c)
"""
LATE_DATA_WINDOWS_BY_PARTITION_WATERMARK_SQL = LATE_DATA_WINDOWS_SQL.replace(CLASSIFIED_SQL, _BY_PARTITION_SQL)


def lateness_final(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The late-data job's upserted result: the latest firing per user and window.

    Firings are appended to a result table, then read back keeping the last
    pane per (user, window), as a sink keeping one row per key holds it;
    applying the firings again gives the same table.
    """
    fired = _fired(materialize(spark, classified_events(spark, data_dir, rows_per_block=rows_per_block),
                               "classified"))
    target = table_dir or run_folder(spark, "lateness-final")
    upsert.append_batch(fired, target, batch_id=0)
    latest = upsert.latest_per_key(upsert.read_or_empty(spark, target, fired.schema),
                                   ["user_id", "window_start_ms"], ["pane_index"])
    return latest.select("user_id", "window_start_ms", "window_end_ms", "event_count",
                         (F.col("pane_index") + 1).cast("int").alias("pane_count"),
                         F.col("timing").alias("last_timing"))


LATENESS_FINAL_SQL = CLASSIFIED_SQL + """
SELECT user_id, ws AS window_start_ms, we AS window_end_ms, count(*) AS event_count,
       CAST(max(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) + count(*) FILTER (WHERE status = 'late') AS INTEGER)
         AS pane_count,
       CASE WHEN count(*) FILTER (WHERE status = 'late') > 0 THEN 'late' ELSE 'on_time' END AS last_timing
FROM s WHERE status <> 'too_late' GROUP BY ALL
"""


def apply_side_output(spark: SparkSession, table_dir: str, side: DataFrame) -> DataFrame:
    """Add the events of a late side output to the window counts in ``table_dir``, and return the repaired table.

    The table's batch 0 holds the counts of the late-data job.  Repaired windows are upserted as
    batch 1, always from the counts of batch 0, so applying a side output again changes nothing.
    """
    keys = ["user_id", "window_start_ms", "window_end_ms"]
    counted = upsert.batch_rows(spark, table_dir, 0)
    late = side.select("user_id", window_start("ts", WINDOW_MS).alias("window_start_ms"),
                       window_end("ts", WINDOW_MS).alias("window_end_ms"),
                       F.lit(0).cast("bigint").alias("counted"), F.lit(1).cast("bigint").alias("backfilled"))
    both = late if counted is None else late.unionByName(counted.select(*late.columns))
    repaired = both.groupBy(*keys).agg(F.sum("counted").alias("counted"), F.sum("backfilled").alias("backfilled"))
    upsert.append_batch(repaired.where(F.col("backfilled") > 0), table_dir, batch_id=1)
    latest = upsert.latest_per_key(
        upsert.read_or_empty(spark, table_dir, repaired.withColumn(upsert.BATCH_COLUMN, F.lit(1)).schema), keys, [upsert.BATCH_COLUMN])
    return latest.select(*keys, "counted", "backfilled", (F.col("counted") + F.col("backfilled")).alias("event_count"))


def late_data_backfill(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The late-data job's window counts made complete with the events of its late side output.

    Per user and window: the events the job counted, those that came after the window expired, and their sum.
    """
    classified = materialize(spark, classified_events(spark, data_dir, rows_per_block=rows_per_block), "classified")
    target = table_dir or run_folder(spark, "late-data-backfill")
    final = upsert.latest_per_key(_fired(classified), ["user_id", "window_start_ms"], ["pane_index"])
    upsert.append_batch(final.select("user_id", "window_start_ms", "window_end_ms", F.col("event_count").alias("counted"),
                                     F.lit(0).cast("bigint").alias("backfilled")), target, batch_id=0)
    return apply_side_output(spark, target, classified.where(F.col("status") == F.lit(lt.TOO_LATE)))


LATE_DATA_BACKFILL_SQL = CLASSIFIED_SQL + """
SELECT user_id, ws AS window_start_ms, we AS window_end_ms, count(*) FILTER (WHERE status <> 'too_late') AS counted,
       count(*) FILTER (WHERE status = 'too_late') AS backfilled, count(*) AS event_count
FROM s GROUP BY ALL
"""


def late_rows_by_partition_hour(spark: SparkSession, data_dir: str,
                                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """On-time, late and too-late live-topic events per partition and hour of record time."""
    c = classified_events(spark, data_dir, rows_per_block=rows_per_block)
    hour = (F.col("record_ms") - F.pmod("record_ms", F.lit(3_600_000))).alias("hour_start_ms")
    return c.groupBy("topic", "partition", hour).agg(
        F.count_if(F.col("status") == lt.ON_TIME).alias("on_time_count"),
        F.count_if(F.col("status") == lt.LATE).alias("late_count"),
        F.count_if(F.col("status") == lt.TOO_LATE).alias("too_late_count"))


LATE_ROWS_BY_PARTITION_HOUR_SQL = CLASSIFIED_SQL + """
SELECT topic, "partition", record_ms - record_ms % 3600000 AS hour_start_ms,
       count(*) FILTER (WHERE status = 'on_time') AS on_time_count,
       count(*) FILTER (WHERE status = 'late') AS late_count,
       count(*) FILTER (WHERE status = 'too_late') AS too_late_count
FROM s GROUP BY ALL
"""


def lateness_by_user(spark: SparkSession, data_dir: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per user: live-topic events on time, late and too late, and the share lost to lateness.

    Shows which users' clients send events so late that the late-data job
    drops them (the too-late rows leave the counts for the side output).
    """
    c = classified_events(spark, data_dir, rows_per_block=rows_per_block)
    counts = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("status") == lt.ON_TIME).alias("on_time_count"),
        F.count_if(F.col("status") == lt.LATE).alias("late_count"),
        F.count_if(F.col("status") == lt.TOO_LATE).alias("too_late_count"))
    return counts.withColumn("too_late_share", F.col("too_late_count") / F.col("event_count"))


LATENESS_BY_USER_SQL = CLASSIFIED_SQL + """
SELECT user_id, count(*) AS event_count, count(*) FILTER (WHERE status = 'on_time') AS on_time_count,
       count(*) FILTER (WHERE status = 'late') AS late_count,
       count(*) FILTER (WHERE status = 'too_late') AS too_late_count,
       count(*) FILTER (WHERE status = 'too_late') / count(*) AS too_late_share
FROM s GROUP BY user_id
"""
