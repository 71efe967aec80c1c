"""Streams over single-record files that land out of time order, and restarts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import behavior, lateness, log_ops, tuples
from eventflow.sources import tables
from eventflow.streaming import feeds, jobs
from eventflow.streaming.runtime import MAX_FILES_CONF
from tests.conftest import rows_of

SCHEMA = "topic string, partition int, offset bigint, ms bigint, timestamp_type int, key binary, value binary"
# Made-up events: (offset, record second, event second); one is hours behind, one is a copy.
ROWS = [(3, 9_000, 8_999), (0, 0, 0), (4, 9_001, 9_000), (1, 2, 1), (1, 2, 1), (2, 30, 3)]


def _append(spark, folder, name, rows):
    made = [("app.behavior.v2", 0, offset, record * 1000, 0, None,
             json.dumps({"userId": 7, "ts": event * 1000}).encode()) for offset, record, event in rows]
    for row in made:
        spark.createDataFrame([row], SCHEMA).withColumn("timestamp", F.timestamp_millis("ms")).drop("ms").coalesce(1) \
            .write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def log_dir(spark, tmp_path):
    _append(spark, str(tmp_path), "broker_records", ROWS)
    spark.conf.set(MAX_FILES_CONF, "1")
    yield str(tmp_path)
    spark.conf.unset(MAX_FILES_CONF)


def test_no_record_is_lost_for_its_age(spark, log_dir):
    assert jobs.stream_decode_quarantine(spark, log_dir).count() == 5
    want = behavior.ingest_lag_by_partition(spark, log_dir)
    assert rows_of(jobs.stream_ingest_lag(spark, log_dir).select(want.columns)) == rows_of(want)


def test_no_window_is_lost_and_restarts_repeat_none(spark, log_dir, tmp_path):
    final = {tuple(r) for r in lateness.lateness_final(spark, log_dir).select("user_id", "window_start_ms").collect()}
    totals = {tuple(r) for r in jobs.stream_late_data_totals(spark, log_dir).select("user_id", "window_start_ms").collect()}
    assert final <= totals
    folder = str(tmp_path / "run")
    once = rows_of(jobs.stream_user_window_counts(spark, log_dir, folder=folder))
    assert once == rows_of(jobs.stream_user_window_counts(spark, log_dir, folder=folder))
    assert len({r[:2] for r in once}) == len(once)


def test_tail_returns_what_lands_after_the_first_start(spark, log_dir, tmp_path):
    folder = str(tmp_path / "run")
    _append(spark, log_dir, "later_records", [(4, 9_001, 9_000), (5, 9_002, 9_001)])
    assert [r.offset for r in jobs.topic_tail_from_latest(spark, log_dir, folder=folder).collect()] == [5]
    _append(spark, log_dir, "broker_records", [(6, 9_003, 9_003)])
    assert sorted(r.offset for r in jobs.topic_tail_from_latest(spark, log_dir, folder=folder).collect()) == [5, 6]


def test_no_connected_tuple_is_lost_for_its_age(spark, tmp_path):
    # Made-up tuples: each in a file of its own, the fourth hours behind the third.
    rows = [(0, "right", "a", 5, 1_000), (1, "left", "a", 1, 2_000), (2, "left", "a", 2, 20_000_000), (3, "left", "a", 3, 3_000)]
    for row in rows:
        spark.createDataFrame([row], "seq long, source string, key string, value int, arrival_ms long") \
            .withColumn("event_ms", F.col("arrival_ms")).coalesce(1).write.mode("append").parquet(str(tmp_path / "keyed_tuples.parquet"))
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        got = {r.seq: r.right_value for r in feeds.stream_connect_latest_ttl(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    assert got == {1: 5, 2: None, 3: 5}


TUPLE_SCHEMA = "seq bigint, source string, key string, value int, arrival_ms bigint, event_ms bigint"


def _tuple_files(spark, folder, rows):
    for row in rows:
        spark.createDataFrame([row], TUPLE_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "keyed_tuples.parquet"))


def test_windows_of_late_tuples_are_complete(spark, tmp_path):
    """Made-up tuples, one per micro-batch; the fifth comes hours after its window closed, the last has no key."""
    rows = [(0, "left", "a", 1, 1_000, 1_000), (1, "right", "a", 2, 1_001, 1_001), (2, "left", "a", 3, 1_002, 1_003),
            (3, "left", "b", 4, 20_000_000, 20_000_000), (4, "right", "a", 5, 1_003, 1_002), (5, "left", None, 6, 20_000_001, None)]
    _tuple_files(spark, str(tmp_path), rows)
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        folder = str(tmp_path / "run")
        groups = feeds.stream_window_cogroup(spark, str(tmp_path), folder=folder)
        assert rows_of(groups) == rows_of(tuples.window_cogroup(spark, str(tmp_path)))
        closed = spark.read.parquet(os.path.join(folder, "groups")).orderBy("batch_id").collect()
        assert [(r.left_values, r.right_values) for r in closed] == [([1, 3], [2]), ([1, 3], [2, 5])]
        fired = feeds.stream_continuous_trigger(spark, str(tmp_path)).where("key = 'a'").orderBy("fire_index").collect()
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    assert [(r.fire_ms, r.event_times) for r in fired] == [
        (1_002, [1_000, 1_001, 1_003]), (1_004, [1_000, 1_001, 1_003]), (1_004, [1_000, 1_001, 1_003, 1_002])]


def test_expired_tuples_leave_the_state(spark, tmp_path):
    """Made-up right tuples of different keys, 50 s apart, one per micro-batch."""
    _tuple_files(spark, str(tmp_path), [(i, "right", f"k{i}", i, 50_000 * i, 0) for i in range(6)])
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        feeds.stream_connect_latest_ttl(spark, str(tmp_path), folder=str(tmp_path / "run"))
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    stored = spark.read.parquet(str(tmp_path / "run" / "stored")).groupBy("batch_id").agg(F.sort_array(F.collect_list("key")))
    assert dict(stored.collect())[5] == ["k3", "k4", "k5"]


def test_no_tuples_give_empty_tables(spark, tmp_path):
    spark.createDataFrame([], TUPLE_SCHEMA).write.parquet(str(tmp_path / "keyed_tuples.parquet"))
    for job in (feeds.stream_connect_latest, feeds.stream_connect_latest_ttl, feeds.stream_window_cogroup, feeds.stream_continuous_trigger):
        assert job(spark, str(tmp_path)).count() == 0


def test_an_empty_log_gives_empty_tables(spark, tmp_path):
    spark.createDataFrame([], tables.RECORD_SCHEMA).write.parquet(str(tmp_path / "broker_records.parquet"))
    for job in (lateness.lateness_final, log_ops.archive_merge, jobs.stream_topic_archive, jobs.stream_user_window_counts,
                jobs.stream_late_data_totals, jobs.stream_ingest_lag):
        assert job(spark, str(tmp_path)).count() == 0


def test_no_text_gives_no_words(spark, tmp_path):
    spark.createDataFrame([], "line_id long, text string, source string, line_no long, line string").write.parquet(
        str(tmp_path / "text_lines.parquet"))
    assert jobs.stream_word_count_running(spark, str(tmp_path)).count() == 0
