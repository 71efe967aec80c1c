"""The watermark of the slowest partition against a plain loop over the events."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators import lateness as lt, records as rec
from eventflow.operators.ordering import time_block
from eventflow.plans import lateness
from eventflow.sources import tables
from tests.conftest import rows_of


def _loop(events):
    """(partition, offset) -> watermark met, by one pass in arrival order."""
    met, reached, heard, watermark = {}, {}, {}, None
    for e in sorted(events, key=lambda e: (e.record_ms, e.partition, e.offset)):
        met[e.partition, e.offset] = watermark
        heard[e.partition] = e.record_ms
        reached[e.partition] = max(e.ts, reached.get(e.partition, e.ts))
        slowest = min(ts for p, ts in reached.items() if heard[p] >= e.record_ms - lateness.IDLE_MS) - lateness.DELAY_MS
        watermark = slowest if watermark is None else max(watermark, slowest)
    return met


@pytest.mark.parametrize("folder,rows_per_block", [("sf0.001", 100), ("odd", 1_000_000)])
def test_watermarks_equal_a_plain_loop(spark, data_root, folder, rows_per_block):
    events = lateness.classified_by_slowest_partition(spark, os.path.join(data_root, folder), rows_per_block).collect()
    assert events and {(e.partition, e.offset): e.wm_before_ms for e in events} == _loop(events)


def test_one_partition_gives_the_plain_watermark(spark):
    """Made-up events of one partition, some of them far out of order."""
    events = spark.range(500).select(
        F.lit(3).alias("partition"), F.col("id").alias("offset"), (F.col("id") * 900).alias("record_ms"),
        (F.col("id") * 900 - F.pmod(F.xxhash64("id"), F.lit(12_000))).alias("ts"))
    block = time_block("record_ms", 50_000)
    paced = lt.slowest_source(events, "partition", lateness.ARRIVAL, "ts", block, lateness.IDLE_MS, "slowest_ts")
    sizes = (lateness.WINDOW_MS, lateness.DELAY_MS, lateness.LATENESS_MS)
    got = lt.classify(paced, lateness.ARRIVAL, "ts", block, *sizes, progress_col="slowest_ts").drop("slowest_ts")
    assert rows_of(got) == rows_of(lt.classify(events, lateness.ARRIVAL, "ts", block, *sizes))


@pytest.mark.parametrize("job", [lateness.late_data_windows_by_partition_watermark, lateness.late_data_windows])
def test_jobs_decode_each_record_once(spark, data_root, monkeypatch, tmp_path, job):
    """Events and quarantine come from one decoding, and together hold every record of the topic."""
    calls, decode = [], rec.decode_records
    monkeypatch.setattr(rec, "decode_records", lambda *args, **kwargs: calls.append(args) or decode(*args, **kwargs))
    folder = os.path.join(data_root, "sf0.001")
    job(spark, folder, output_dir=str(tmp_path))
    assert len(calls) == 1
    records = tables.broker_records(spark, folder).where(F.col("topic") == lateness.LIVE_TOPIC)
    events = rec.valid_events(records, require_ts=True)
    aside = spark.read.parquet(str(tmp_path / "quarantine"))
    want = records.select(*rec.RECORD_KEY, "value").distinct().join(events, rec.RECORD_KEY, "left_anti")
    assert aside.where("reason is null").count() == 0 and want.count() > 0
    assert rows_of(aside.select(*rec.RECORD_KEY, "value")) == rows_of(want)
