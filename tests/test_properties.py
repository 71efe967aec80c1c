"""Properties: quantiles within their rank bound, results independent of partitioning,
firings consistent with row statuses, and count triggers equal to a plain-Python version."""

from __future__ import annotations

import os

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventflow.plans import behavior, lateness, tuples
from tests.conftest import rows_of, write_table

TUPLES = "seq bigint, source string, key string, value int, event_ms bigint, arrival_ms bigint"


def test_quantiles_within_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r["topic"], r["partition"]): r for r in behavior.ingest_lag_quantiles(spark, data_dir).collect()}
    lags = behavior._lagged_events(spark, data_dir).groupBy("topic", "partition") \
        .agg(F.sort_array(F.collect_list("lag_ms")).alias("lags")).collect()
    for r in lags:
        values, n = r["lags"], len(r["lags"])
        row = got[(r["topic"], r["partition"])]
        assert row["event_count"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_results_ignore_shuffle_partitions(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    results = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append((rows_of(lateness.lateness_status(spark, data_dir)),
                        rows_of(tuples.count_window_sums(spark, data_dir)),
                        rows_of(tuples.connect_latest(spark, data_dir))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_last_firing_counts_the_window_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    status = lateness.lateness_status(spark, data_dir).where(F.col("status") != "too_late") \
        .groupBy("user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))
    final = lateness.lateness_final(spark, data_dir).select("user_id", "window_start_ms", "event_count")
    assert rows_of(status) == rows_of(final)


def _brute_force(rows, every):
    """Count triggers computed row by row: accumulating, purging and keep-last-1 sums per firing."""
    by_key = {}
    for seq, _, key, value, _, arrival in sorted(rows, key=lambda r: (r[5], r[0])):
        by_key.setdefault(key, []).append(value)
    acc, purge, evict = set(), set(), set()
    for key, values in by_key.items():
        for rn in range(every, len(values) + 1, every):
            def total(vs):
                present = [v for v in vs if v is not None]
                return sum(present) if present else None
            acc.add((key, rn, total(values[:rn])))
            purge.add((key, rn, total(values[rn - every:rn])))
            evict.add((key, rn, total(values[rn - 1:rn])))
    return acc, purge, evict


tuple_rows = st.lists(st.tuples(
    st.sampled_from(["a", "A", " a", "", None, "ops-monitor"]),
    st.one_of(st.none(), st.integers(-5, 5), st.just(2_147_483_647)),
    st.integers(0, 6)), min_size=0, max_size=40)


@settings(max_examples=6, deadline=None)
@given(tuple_rows)
def test_count_triggers_match_brute_force(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("prop"))
    table = [(i + 1, "left", k, v, 1_700_000_000_000 + t, 1_700_000_000_000 + t) for i, (k, v, t) in enumerate(rows)]
    write_table(spark, folder, "keyed_tuples", table, TUPLES)
    acc, purge, evict = _brute_force(table, 2)
    assert {tuple(r) for r in tuples.count_trigger_accumulating(spark, folder, rows_per_block=3).collect()} == acc
    assert {tuple(r) for r in tuples.count_trigger_purging(spark, folder, rows_per_block=3).collect()} == purge
    assert {tuple(r) for r in tuples.count_trigger_evicting(spark, folder, rows_per_block=3).collect()} == evict
