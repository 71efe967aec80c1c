"""Two-level scans give the single-scan answer whatever the block size.

Tiny blocks force every key's history across many blocks, so the carry of
earlier blocks is exercised; the DuckDB statements use one global window.
"""

from __future__ import annotations

import contextlib
import io
import os
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from eventflow.operators.ordering import even_blocks, ranked
from eventflow.plans import lateness, log_ops, tuples
from tests.conftest import duck_rows, rows_of

CASES = [
    (tuples, "keyed_running_sum", {"rows_per_block": 7}),
    (tuples, "count_trigger_accumulating", {"rows_per_block": 5}),
    (tuples, "count_trigger_purging", {"rows_per_block": 3}),
    (tuples, "count_trigger_evicting", {"rows_per_block": 3}),
    (tuples, "count_window_sums", {"rows_per_block": 11}),
    (tuples, "connect_tagged_sums", {"rows_per_block": 4}),
    (tuples, "connect_latest", {"rows_per_block": 6}),
    (tuples, "connect_latest_ttl", {"rows_per_block": 6}),
    (tuples, "broadcast_pair_sums", {"rows_per_block": 9}),
    (lateness, "lateness_status", {"rows_per_block": 13}),
    (lateness, "late_data_windows", {"rows_per_block": 13}),
    (log_ops, "idle_partition_gaps", {"offsets_per_block": 5}),
    (log_ops, "offset_gap_report", {"offsets_per_block": 5}),
]


@pytest.mark.parametrize("module,job,params", CASES, ids=[c[1] for c in CASES])
def test_small_blocks_match_single_scan(spark, data_root, module, job, params):
    data_dir = os.path.join(data_root, "sf0.001")
    got = rows_of(getattr(module, job)(spark, data_dir, **params))
    assert got == duck_rows(data_dir, getattr(module, job.upper() + "_SQL"))


def test_a_wrong_clock_leaves_blocks_even(spark):
    """100,000 rows of one hour and one record at time 0, for more and for fewer blocks than stretches."""
    hour = spark.range(100_000).select((F.lit(1_777_000_000_000) + F.col("id") * 36).alias("ms"))
    times = hour.union(spark.createDataFrame([(0,), (None,)], "ms bigint"))
    for rows_per_block in (500, 1000, 5000):
        blocks = times.withColumn("block", even_blocks(times, "ms", rows_per_block))
        sizes = [r["count"] for r in blocks.groupBy("block").count().collect()]
        assert max(sizes) <= 2 * rows_per_block and len(sizes) <= 2 * 100_000 / rows_per_block + 2
        steps = blocks.where("ms is not null").groupBy("block").agg(F.min("ms").alias("a"), F.max("ms").alias("b")) \
            .orderBy("block").collect()
        assert all(one["b"] < two["a"] for one, two in pairwise(steps))


def test_rows_are_shuffled_once(spark, tmp_path):
    """Only the carry table meets the rows after their one exchange."""
    rows = spark.range(1000).select(F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("key"), F.col("id").alias("ms"))
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scanned = ranked(rows, ["key"], ["ms"], even_blocks(rows, "ms", 100))
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            scanned.explain()
        # One exchange of the rows, one of the partial block totals, two of the small carry table.
        assert plan.getvalue().count("Exchange hashpartitioning") == 4
        assert scanned.where("rn = 200").count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
