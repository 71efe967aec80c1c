"""Sink laws: archive merges ignore batch order and repeats; whole-job outputs survive reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventflow.plans import lateness, log_ops, text
from eventflow.sources import message_log, tables
from tests.conftest import rows_of


def test_archive_merge_ignores_order_and_repeats(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    records = tables.broker_records(spark, data_dir)
    live = records.where(F.col("topic") == "app.behavior.v2")
    replay = records.where(F.col("topic") == "app.behavior.replay")
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    log_ops.merge_into_archive(spark, live, one, 0)
    log_ops.merge_into_archive(spark, replay, one, 1)
    log_ops.merge_into_archive(spark, live, one, 2)
    log_ops.merge_into_archive(spark, replay, two, 0)
    log_ops.merge_into_archive(spark, live, two, 1)
    log_ops.merge_into_archive(spark, live, two, 1)
    want = rows_of(log_ops.archive_merge(spark, data_dir))
    assert rows_of(log_ops.read_archive(spark, one)) == want
    assert rows_of(log_ops.read_archive(spark, two)) == want


def test_whole_late_data_job_outputs_partition_the_records(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "late")
    first = rows_of(lateness.late_data_windows(spark, data_dir, output_dir=out))
    assert rows_of(lateness.late_data_windows(spark, data_dir, output_dir=out)) == first
    read = {n: spark.read.parquet(os.path.join(out, n)) for n in ("quarantine", "late_side_output", "firings", "windows")}
    assert read["firings"].count() == len(first)
    final = lateness.lateness_final(spark, data_dir).select("user_id", "window_start_ms", "event_count")
    assert rows_of(read["windows"].select(*final.columns)) == rows_of(final)
    live = tables.broker_records(spark, data_dir).where(F.col("topic") == "app.behavior.v2") \
        .select("partition", "offset").distinct().count()
    counted = lateness.lateness_status(spark, data_dir).where(F.col("status") != "too_late").count()
    assert read["quarantine"].count() + read["late_side_output"].count() + counted == live


def test_replay_outputs_are_rerunnable(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "replay")
    log_ops.offset_replay_window_counts(spark, data_dir, output_dir=out)
    counts = log_ops.offset_replay_window_counts(spark, data_dir, output_dir=out)
    stored = spark.read.parquet(os.path.join(out, "counts")).drop("batch_id")
    assert rows_of(stored.select(*counts.columns)) == rows_of(counts)
    scanned = log_ops.offset_range_scan(spark, data_dir).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert counts.agg(F.sum("event_count")).first()[0] + quarantined == scanned


def test_single_outputs_hold_the_result_once_after_two_runs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    for job in (lateness.late_side_output, text.side_output_word_count, log_ops.publish_behavior_events):
        out = str(tmp_path / job.__name__)
        job(spark, data_dir, output_dir=out)
        result = job(spark, data_dir, output_dir=out)
        assert spark.read.parquet(out).count() == result.count() > 0
    routes = [spark.read.parquet(str(tmp_path / "side_output_word_count" / f"route={r}")) for r in ("main", "rejected")]
    assert all(r.count() for r in routes)
    published = spark.read.parquet(str(tmp_path / "publish_behavior_events"))
    assert published.where("key is null and topic = 'behavior-out'").count() == published.count()


def test_resumed_group_goes_on_from_its_own_commits(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "odd"), str(tmp_path / "group")
    read = log_ops.resume_from_committed_offsets(spark, data_dir, output_dir=out)
    ends = rows_of(read.groupBy("topic", "partition").agg(F.max("offset") + 1))
    commits = message_log.latest_commits(spark.read.parquet(os.path.join(out, "commits")))
    assert ends and rows_of(commits.select("topic", "partition", "committed_offset")) == ends
    assert log_ops.resume_from_committed_offsets(spark, data_dir, output_dir=out).count() == 0
    assert spark.read.parquet(os.path.join(out, "records")).count() == read.count()


def test_applying_a_side_output_again_changes_nothing(spark, data_root, tmp_path):
    data_dir, table, side_dir = os.path.join(data_root, "sf0.001"), str(tmp_path / "counts"), str(tmp_path / "side")
    once = rows_of(lateness.late_data_backfill(spark, data_dir, table_dir=table))
    side = lateness.late_side_output(spark, data_dir, output_dir=side_dir)
    assert side.count() > 0
    assert rows_of(lateness.apply_side_output(spark, table, side)) == once
