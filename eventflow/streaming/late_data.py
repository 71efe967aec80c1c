"""The late-data job as a stream: windows that fire, fire again for late events, and expire.

Micro-batches run through the same steps as the batch job (:mod:`eventflow.operators.lateness`),
each starting from what the one before left: the largest event time reached, and
two counts per window that can still take events.  So the watermark advances
after every event, also inside a micro-batch, and the split into batches
changes no row.  Events are taken in arrival order within a micro-batch; one that
comes in a later micro-batch meets the watermark reached by then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import lateness as lt, records as rec, upsert
from eventflow.operators.ordering import even_blocks
from eventflow.plans import lateness as late_job
from eventflow.plans.behavior import DECODED_COLUMNS, LIVE_TOPIC
from eventflow.session import run_folder
from eventflow.streaming.jobs import record_stream, unseen_records
from eventflow.streaming.runtime import run_available

KEYS = ["user_id"]
FIRING_SCHEMA = ("user_id int, window_start_ms bigint, window_end_ms bigint, pane_index int, timing string, "
                 "event_count bigint, watermark_ms bigint")


def stream_late_data_windows(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                             folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every firing of the late-data job, computed by a stream: the rows of ``late_data_windows``.

    Below ``folder`` the stream writes ``quarantine`` (records that do not decode or lack an event time),
    ``late_side_output`` (events that came after their window expired), ``firings``, and
    ``windows``, the versions of each user's windows for readers that want the latest.  State is kept in
    ``open`` and ``reached``, per micro-batch, so a replayed batch starts from the same state.

    The result adds the windows still open at the end of the available input, which fire without
    a watermark.  They stay open in the stream's state: a later start with more input goes on with them.
    """
    out = folder or run_folder(spark, "stream-late-data")
    quarantine, side, fired, windows, open_dir, reached_dir = (os.path.join(out, n) for n in (
        "quarantine", "late_side_output", "firings", "windows", "open", "reached"))
    live = record_stream(spark, data_dir, records, max_files).where(F.col("topic") == LIVE_TOPIC)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_records(spark, batch, os.path.join(out, "seen"), batch_id)
        usable = F.col("reason").isNull() & F.col("ts").isNotNull()
        upsert.append_batch(fresh.where(~usable).select(
            *rec.RECORD_KEY, "record_ms", "value", F.coalesce("reason", F.lit("no_ts")).alias("reason")),
            quarantine, batch_id)
        events = fresh.where(usable).select(*DECODED_COLUMNS)
        state, earlier = upsert.batch_rows(spark, reached_dir, batch_id - 1), upsert.batch_rows(spark, open_dir, batch_id - 1)
        before = None if state is None else state.first()["ts"]
        judged = lt.classify(events, late_job.ARRIVAL, "ts", even_blocks(events, "record_ms"), late_job.WINDOW_MS,
                             late_job.DELAY_MS, late_job.LATENESS_MS, reached=before).persist()
        upsert.append_batch(judged.where(F.col("status") == lt.TOO_LATE).select(
            *DECODED_COLUMNS, F.col("wm_before_ms").alias("wm_ms")), side, batch_id)
        new = upsert.stored(lt.firings(judged, KEYS, late_job.ARRIVAL, late_job.WINDOW_MS, late_job.DELAY_MS,
                                       earlier, before, at_end=False), fired, batch_id)
        upsert.append_batch(upsert.latest_per_key(new, [*KEYS, "window_start_ms"], ["pane_index"]), windows, batch_id)
        newest = judged.agg(F.max("_max_incl")).first()[0]
        newest = before if newest is None else newest
        counts = lt.open_windows(judged, KEYS, earlier)
        if newest is not None:
            # A window takes late events until the watermark passes its end by the allowed lateness.
            counts = counts.where(F.col("window_end_ms") > int(newest) - late_job.DELAY_MS - late_job.LATENESS_MS)
        upsert.append_batch(counts, open_dir, batch_id)
        upsert.append_batch(spark.createDataFrame([(newest,)], "ts bigint"), reached_dir, batch_id)
        judged.unpersist()
        fresh.unpersist()

    run_available(rec.decode_records(live, keep_value=True).writeStream.foreachBatch(write), out)
    result = upsert.read_or_empty(spark, fired, FIRING_SCHEMA)
    columns = [c.split()[0] for c in FIRING_SCHEMA.split(", ")]
    marks = upsert.read_if_exists(spark, reached_dir)
    if marks is None:
        return result.select(columns)
    last = marks.agg(F.max_by(F.struct(upsert.BATCH_COLUMN, "ts"), upsert.BATCH_COLUMN)).first()[0]
    still_open = upsert.batch_rows(spark, open_dir, last[upsert.BATCH_COLUMN])
    if still_open is None:
        return result.select(columns)
    watermark = F.lit(None if last["ts"] is None else last["ts"] - late_job.DELAY_MS).cast("bigint")
    at_end = still_open.where((F.col("n_on_time") > 0) & (watermark.isNull() | (F.col("window_end_ms") > watermark)))
    return result.select(columns).unionByName(at_end.select(
        *KEYS, "window_start_ms", "window_end_ms", F.lit(0).alias("pane_index"), F.lit(lt.ON_TIME).alias("timing"),
        F.col("n_on_time").alias("event_count"), F.lit(None).cast("bigint").alias("watermark_ms")))
