"""Stream jobs give their batch results whatever the micro-batch split, and after a restart.

Input tables are rewritten as folders of several files, appended one after
another in arrival order, and streamed one file per micro-batch.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from eventflow.plans import behavior, lateness, log_ops, text, tuples
from eventflow.streaming import feeds, jobs, keyed_scans, late_data
from eventflow.streaming.runtime import MAX_FILES_CONF
from tests.conftest import rows_of

PIECES = 3


def _split(spark, data_root, folder, name, order_col):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    order = F.unix_millis(order_col) if name == "broker_records" else F.col(order_col)
    bounds = src.select(order.alias("_o")).approxQuantile("_o", [i / PIECES for i in range(1, PIECES)], 0.0)
    edges = [None, *bounds, None]
    target = os.path.join(folder, f"{name}.parquet")
    for lo, hi in zip(edges, edges[1:]):
        part = src
        if lo is not None:
            part = part.where(order > lo)
        if hi is not None:
            part = part.where(order <= hi)
        part.coalesce(1).write.mode("append").parquet(target)
    return target


@pytest.fixture(scope="module")
def split_data(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split"))
    _split(spark, data_root, folder, "keyed_tuples", "arrival_ms")
    _split(spark, data_root, folder, "broker_records", "timestamp")
    _split(spark, data_root, folder, "text_lines", "line_id")
    for name in ("key_attributes", "group_offsets"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.conf.set(MAX_FILES_CONF, "1")
    yield folder
    spark.conf.unset(MAX_FILES_CONF)


PAIRS = [
    ("stream_union_keyed_sum", tuples.union_keyed_sum),
    ("stream_window_join", tuples.window_join),
    ("stream_interval_join", tuples.interval_join_exclusive),
    ("stream_dimension_join", tuples.dimension_join),
    ("stream_word_count_running", text.side_output_word_count),
    ("stream_topic_archive", log_ops.archive_merge),
    ("stream_offset_resume", log_ops.resume_from_committed_offsets),
    ("stream_ingest_lag", behavior.ingest_lag_by_partition),
    ("stream_named_counters", behavior.decode_counters),
    ("stream_late_side_output", lateness.late_side_output),
]


@pytest.mark.parametrize("job,batch", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_equals_batch(spark, split_data, job, batch):
    want = batch(spark, split_data)
    got = getattr(jobs, job)(spark, split_data)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_interval_join_stream_meets_by_key_and_time(spark, table_dir, monkeypatch, capsys):
    """Made-up tuples of one busy key, in both feeds every 10 ms: state is looked up by time too, and dropped."""
    spark.range(4000).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, "left").otherwise("right").alias("source"),
        F.lit("busy").alias("key"), F.lit(1).alias("value"), (F.floor(F.col("id") / 2) * 10 + 10**12).alias("event_ms"),
        F.col("id").alias("arrival_ms")).write.parquet(os.path.join(table_dir, "keyed_tuples.parquet"))
    queries, run = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda *args: queries.append(run(*args)))
    got = jobs.stream_interval_join(spark, table_dir)
    want = tuples.interval_join_exclusive(spark, table_dir)
    assert rows_of(got.select(*want.columns)) == rows_of(want) and want.count() == 3999
    queries[0].explain()
    join = next(line for line in capsys.readouterr().out.splitlines() if "StreamingSymmetricHashJoin" in line)
    assert "_lbin" in join and "_rbin" in join and join.count("predicate") == 2, join


@pytest.mark.parametrize("job", ["keyed_running_sum", "count_trigger_accumulating", "count_trigger_evicting", "count_window_sums"])
def test_keyed_scans_as_streams_equal_batch(spark, split_data, data_root, job):
    for folder in (split_data, os.path.join(data_root, "odd")):
        want = getattr(tuples, job)(spark, folder)
        got = getattr(keyed_scans, f"stream_{job}")(spark, folder, rows_per_block=100)  # busy keys span many blocks
        assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_idle_gaps_as_stream_equal_batch(spark, split_data, data_root):
    for folder in (split_data, os.path.join(data_root, "odd")):
        want = log_ops.idle_partition_gaps(spark, folder)
        got = keyed_scans.stream_idle_partition_gaps(spark, folder, offsets_per_block=50)
        assert rows_of(got.select(*want.columns)) == rows_of(want)


@pytest.mark.parametrize("job", ["connect_latest", "connect_latest_ttl", "window_cogroup"])
def test_feeds_as_streams_equal_batch(spark, split_data, data_root, job):
    for folder in (split_data, os.path.join(data_root, "odd")):
        want = getattr(tuples, job)(spark, folder)
        got = getattr(feeds, f"stream_{job}")(spark, folder)
        assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_decode_sinks_partition_the_records(spark, split_data):
    got = jobs.stream_decode_quarantine(spark, split_data)
    events = rows_of(got.where(F.col("sink") == "events").drop("sink"))
    bad = rows_of(got.where(F.col("sink") == "quarantine").drop("sink"))
    assert events == rows_of(behavior.decode_behavior_events(spark, split_data).select("topic", "partition", "offset"))
    assert bad == rows_of(behavior.decode_quarantine(spark, split_data).select("topic", "partition", "offset"))


def test_window_totals_within_allowed_range(spark, split_data):
    final = {(r["user_id"], r["window_start_ms"]): r["event_count"]
             for r in lateness.lateness_final(spark, split_data).collect()}
    status = lateness.lateness_status(spark, split_data)
    every = {(r["user_id"], r["window_start_ms"]): r["n"]
             for r in status.groupBy("user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("n")).collect()}
    on_time = {(r["user_id"], r["window_start_ms"]): r["n"]
               for r in status.where(F.col("status") == "on_time").groupBy("user_id", "window_start_ms")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {(r["user_id"], r["window_start_ms"]): r["event_count"]
              for r in jobs.stream_late_data_totals(spark, split_data).collect()}
    assert set(final) <= set(totals)
    assert all(final.get(k, 0) <= v <= every[k] for k, v in totals.items())
    counts = {(r["user_id"], r["window_start_ms"]): r["event_count"]
              for r in jobs.stream_user_window_counts(spark, split_data).collect()}
    assert all(on_time.get(k, 0) <= v <= every[k] for k, v in counts.items())
    assert set(on_time) <= set(counts)


def test_restart_from_checkpoint_does_not_double_count(spark, split_data, tmp_path):
    folder = str(tmp_path / "restart")
    partial = str(tmp_path / "partial")
    files = sorted(f for f in os.listdir(os.path.join(split_data, "keyed_tuples.parquet")) if f.endswith(".parquet"))
    os.makedirs(os.path.join(partial, "keyed_tuples.parquet"))
    src = os.path.join(split_data, "keyed_tuples.parquet")
    dst = os.path.join(partial, "keyed_tuples.parquet")
    ordered = sorted(files, key=lambda f: os.path.getmtime(os.path.join(src, f)))
    for f in ordered[:2]:
        os.link(os.path.join(src, f), os.path.join(dst, f))
    jobs.stream_union_keyed_sum(spark, partial, folder=folder)
    for f in ordered[2:]:
        os.link(os.path.join(src, f), os.path.join(dst, f))
    again = jobs.stream_union_keyed_sum(spark, partial, folder=folder)
    assert rows_of(again) == rows_of(tuples.union_keyed_sum(spark, split_data))


def test_late_data_stream_fires_as_the_batch_job(spark, split_data, tmp_path):
    """Over several micro-batches, with a stop after the second, and started again without new input."""
    partial, folder = str(tmp_path / "partial"), str(tmp_path / "run")
    src, dst = (os.path.join(d, "broker_records.parquet") for d in (split_data, partial))
    os.makedirs(dst)
    files = sorted((f for f in os.listdir(src) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(os.path.join(src, f)))
    for landed in (files[:2], files[2:], []):
        for f in landed:
            os.link(os.path.join(src, f), os.path.join(dst, f))
        got = rows_of(late_data.stream_late_data_windows(spark, partial, folder=folder))
        assert got == rows_of(lateness.late_data_windows(spark, partial))
    side = spark.read.parquet(os.path.join(folder, "late_side_output"))
    want = lateness.late_side_output(spark, split_data)
    assert rows_of(side.select(want.columns)) == rows_of(want)
    assert rows_of(late_data.stream_late_data_windows(spark, split_data)) == got


def test_processing_time_windows_hold_every_event_once(spark, split_data, tmp_path):
    folder, began = str(tmp_path / "run"), time.time() * 1000
    got = jobs.stream_processing_time_counts(spark, split_data, folder=folder)
    rows, ended = got.collect(), time.time() * 1000
    assert len({(r["user_id"], r["window_start_ms"]) for r in rows}) == len(rows)
    assert all(r["window_start_ms"] % 50 == 0 and r["window_end_ms"] == r["window_start_ms"] + 50 for r in rows)
    assert all(r["window_end_ms"] > began and r["window_start_ms"] <= ended for r in rows)
    events = behavior.decode_behavior_events(spark, split_data).where(F.col("topic") == behavior.REPLAY_TOPIC)
    assert rows_of(got.groupBy("user_id").agg(F.sum("event_count"))) == rows_of(events.groupBy("user_id").count())
    assert rows_of(jobs.stream_processing_time_counts(spark, split_data, folder=folder)) == rows_of(got)


def test_continuous_trigger_fires_each_time_once(spark, split_data):
    got = feeds.stream_continuous_trigger(spark, split_data, delay_ms=50)
    assert got.where(F.col("watermark_ms").isNotNull()).count() > 0
    assert got.groupBy("key", "window_start_ms", "fire_index").count().where("count > 1").count() == 0
    last = got.groupBy("key", "window_start_ms").agg(F.max("fire_ms").alias("m"))
    assert last.where(F.col("m") != F.col("window_start_ms") + 4).count() == 0
    full = feeds.stream_continuous_trigger(spark, split_data)
    want = tuples.continuous_trigger_lists(spark, split_data)
    assert rows_of(full.select(*want.columns)) == rows_of(want)


def test_evictor_keeping_several_rows_across_batches(spark, split_data):
    got = keyed_scans.stream_count_trigger_evicting(spark, split_data, every=5, keep=3)
    want = tuples.count_trigger_evicting(spark, split_data, every=5, keep=3)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_stream_jobs_take_any_record_stream(spark, split_data):
    from eventflow.streaming.runtime import table_stream
    stream = table_stream(spark, split_data, "broker_records")
    got = jobs.stream_ingest_lag(spark, "/nonexistent", records=stream)
    want = behavior.ingest_lag_by_partition(spark, split_data)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
