"""User-function jobs agree with the same work written with built-in operators."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.operators import callbacks as cb
from eventflow.plans import behavior, callbacks, lateness, tuples
from eventflow.sources import custom_source, tables
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_custom_source_reads_every_row(spark, data_dir):
    got = callbacks.custom_source_scan(spark, data_dir)
    assert rows_of(got) == rows_of(spark.read.parquet(os.path.join(data_dir, "keyed_tuples.parquet")))


def test_flat_map_resource_equals_dimension_join(spark, data_dir):
    got = callbacks.custom_flat_map_resource(spark, data_dir)
    assert rows_of(got) == rows_of(tuples.dimension_join(spark, data_dir))


def test_lookup_reads_only_the_attributes_of_its_keys(spark, data_dir):
    path = tables.table_path(data_dir, tables.KEY_ATTRIBUTES)
    key = spark.read.parquet(path).where("key is not null").first().key
    assert list(callbacks.AttributeLookup(path).attributes([key])) == [key]


def test_accumulator_equals_builtin_count(spark, small_dir):
    data_dir = small_dir
    got = callbacks.custom_aggregate_function(spark, data_dir)
    assert rows_of(got.select("user_id", "event_count", "window_start_ms", "window_end_ms")) == \
        rows_of(behavior.user_window_counts(spark, data_dir))


class MergesPerKey(cb.Accumulator):
    """Counts rows, and how many merges its task made since the key finished before."""

    merges = 0

    def create(self):
        return 0

    def add(self, acc, rows):
        return acc + len(rows)

    def merge(self, a, b):
        self.merges += 1
        return a + b

    def finish(self, acc):
        merges, self.merges = self.merges, 0
        return acc, merges


def test_accumulators_are_held_for_few_keys_at_a_time(spark, monkeypatch):
    """Made-up rows of 2,001 keys, one of them missing, ten rows each."""
    monkeypatch.setattr(cb, "HELD_PARTIALS", 100)
    key = F.col("id") % 2001
    df = spark.range(20_010).repartition(5).select(F.when(key > 0, key).alias("k"), "id")
    got = cb.aggregate_with(df, ["k"], MergesPerKey(), "k long, n long, merges long").collect()
    assert sorted((r.k or 0, r.n) for r in got) == [(k, 10) for k in range(2001)]
    assert 0 < max(r.merges for r in got) < 10


def test_reduce_function_may_depend_on_the_order(spark):
    """Made-up rows: one window longer than an Arrow batch, one of a missing user, one lone row."""
    rows = [(1, i % 4000, i, str(i % 10)) for i in range(12_000)] + [(None, 5, 0, "a"), (None, 6, 1, "b"), (2, 4001, 7, "x")]
    df = spark.createDataFrame(rows, "user int, ts long, seq long, word string").repartition(5)
    joined = cb.reduce_windows(df, ["user"], "ts", 4000, ["seq"], ["word"], lambda a, b: {"word": a["word"] + b["word"]})
    assert {(r["user"], r["window_start_ms"]): r["word"] for r in joined.collect()} == {
        (1, 0): "0123456789" * 1200, (None, 0): "ab", (2, 4000): "x"}


def test_groups_are_cut_whole_and_cheaply():
    """Made-up sorted rows in small batches: groups span batches, and many small ones take little time."""
    keys = [None] * 7 + ["a"] * 5 + ["b"] + ["c"] * 4
    table = pa.table({"k": pa.array(keys, pa.string()), "n": pa.array([None, *range(1, len(keys))], pa.int64())})
    for size in (1, 3, 5, 100):
        groups = [(g.first("k"), g["n"]) for g in cb.sorted_groups(table.to_batches(size), ["k"])]
        assert groups == [(None, [None, 1, 2, 3, 4, 5, 6]), ("a", [7, 8, 9, 10, 11]), ("b", [12]), ("c", [13, 14, 15, 16])]
    many = pa.table({"k": range(300_000), "value": range(300_000)})
    began = time.process_time()
    assert sum(sum(g["value"]) for g in cb.sorted_groups(many.to_batches(10_000), ["k"])) == 300_000 * 299_999 // 2
    assert time.process_time() - began < 10


def test_group_functions_may_return_frames_rows_or_nothing(spark):
    """Made-up rows: a frame for one window, two rows for another, none for the third."""
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("b", 3, 7), ("c", 4, 1)], "k string, t long, v int")
    answers = {"a": lambda rows: rows.frame()[["k", "v"]], "b": lambda rows: [{"k": "b", "v": v} for v in (7, None)]}
    got = cb.apply_window_function(df, ["k"], "t", 10, lambda ctx, rows: answers.get(ctx.key[0], lambda rows: None)(rows),
                                   "k string, v int")
    assert rows_of(got) == sorted([("a", 5), ("a", None), ("b", 7), ("b", None)], key=repr)


def test_cogroup_function_sees_both_sides(spark, small_dir):
    data_dir = small_dir
    got = callbacks.custom_cogroup_function(spark, data_dir)
    groups = tuples.window_cogroup(spark, data_dir).select(
        "key", "window_start_ms", F.size("left_values").cast("bigint").alias("left_count"),
        F.size("right_values").cast("bigint").alias("right_count"))
    assert rows_of(got.select("key", "window_start_ms", "left_count", "right_count")) == rows_of(groups)
    joined = tuples.window_join(spark, data_dir).count()
    assert (got.where(F.col("key").isNotNull()).agg(F.sum("pair_count")).first()[0] or 0) == joined


def test_window_function_matches_final_counts(spark, small_dir):
    data_dir = small_dir
    got = callbacks.custom_window_function(spark, data_dir)
    final = lateness.lateness_final(spark, data_dir)
    assert rows_of(got.select("user_id", "window_start_ms", "event_count")) == \
        rows_of(final.select("user_id", "window_start_ms", "event_count"))


def test_custom_source_streams_each_file_once(spark, tmp_path):
    """Files arrive in any order of names, between runs that go on from one checkpoint."""
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    custom_source.register(spark)
    for i, name in enumerate(["m", "a", "z", "b"]):
        pq.write_table(pa.table({"n": range(i * 10, i * 10 + 10)}), source / f"{name}.parquet", row_group_size=3)
        query = spark.readStream.format(custom_source.SOURCE_NAME).option("path", str(source)).load().writeStream \
            .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True) \
            .start(out, format="parquet")
        query.awaitTermination()
        assert sorted(r["n"] for r in spark.read.parquet(out).collect()) == list(range(i * 10 + 10))


def test_byte_ranges_hold_each_row_group_once(spark, tmp_path, monkeypatch):
    pq.write_table(pa.table({"n": range(1000)}), tmp_path / "t.parquet", row_group_size=50)
    monkeypatch.setattr(custom_source, "SPLIT_BYTES", 700)
    reader = custom_source.RowGroupReader(str(tmp_path), 64)
    parts = reader.partitions()
    assert len(parts) > 5
    assert sorted(n for p in parts for b in reader.read(p) for n in b["n"].to_pylist()) == list(range(1000))
