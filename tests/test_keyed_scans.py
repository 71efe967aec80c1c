"""Keyed scans over streams: carries between micro-batches, restarts and keys that pause."""

from __future__ import annotations

import os

import pytest

from eventflow.streaming import keyed_scans
from eventflow.streaming.runtime import MAX_FILES_CONF

SCHEMA = "seq bigint, source string, key string, value int, arrival_ms bigint, event_ms bigint"


def _land(spark, folder: str, rows: list[tuple]) -> None:
    """One more file of the table, read by a micro-batch of its own."""
    spark.createDataFrame([(seq, "left", key, value, seq, seq) for seq, key, value in rows], SCHEMA) \
        .coalesce(1).write.mode("append").parquet(os.path.join(folder, "keyed_tuples.parquet"))


@pytest.fixture
def one_file_a_batch(spark):
    spark.conf.set(MAX_FILES_CONF, "1")
    yield
    spark.conf.unset(MAX_FILES_CONF)


def test_windows_stay_open_while_a_key_pauses(spark, table_dir, tmp_path, one_file_a_batch):
    run = str(tmp_path / "run")
    sums = lambda: sorted((tuple(r) for r in keyed_scans.stream_count_window_sums(spark, table_dir, n=3, folder=run).collect()), key=repr)
    _land(spark, table_dir, [(1, "a", 10), (2, "a", None), (3, None, 5)])
    assert sums() == []
    _land(spark, table_dir, [(4, "b", 1)])                                  # "a" and the missing key pause
    assert sums() == []
    _land(spark, table_dir, [(5, "a", 7), (6, None, None), (7, None, 6)])
    full = [("a", 1, 3, 17, 1, 5), (None, 1, 3, 11, 3, 7)]
    assert sums() == full
    _land(spark, table_dir, [(8, "b", 1)])                                  # full windows are not emitted again
    assert sums() == full
    _land(spark, table_dir, [(9, "a", None), (10, "a", None), (11, "a", None), (12, "b", 2**31 - 1)])
    assert sums() == [("a", 1, 3, 17, 1, 5), ("a", 2, 3, None, 9, 11), ("b", 1, 3, 2**31 + 1, 4, 12), (None, 1, 3, 11, 3, 7)]


def test_carries_do_not_grow_with_the_number_of_batches(spark, table_dir, tmp_path, one_file_a_batch):
    run = str(tmp_path / "run")
    for seq in range(5):
        _land(spark, table_dir, [(seq, "a", 1)])
        got = keyed_scans.stream_keyed_running_sum(spark, table_dir, folder=run)
        assert sorted(r.running_total for r in got.collect()) == list(range(1, seq + 2))
    assert spark.read.parquet(os.path.join(run, "carries")).count() == 2


def test_empty_table(spark, table_dir):
    _land(spark, table_dir, [])
    for job in (keyed_scans.stream_keyed_running_sum, keyed_scans.stream_count_trigger_accumulating,
                keyed_scans.stream_count_trigger_evicting, keyed_scans.stream_count_window_sums):
        assert job(spark, table_dir).count() == 0
