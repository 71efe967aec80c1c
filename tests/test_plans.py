"""Plan shapes: filters reach the scan, native jobs stay in the JVM, scans are partitioned."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from eventflow.operators import records
from eventflow.plans import behavior, lateness, log_ops, tuples
from eventflow.sources import tables

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_offset_range_is_pushed_to_the_scan(spark, small):
    text = _plan(log_ops.offset_range_scan(spark, small))
    assert "GreaterThanOrEqual(offset,0)" in text and "LessThan(offset,500)" in text
    assert "EqualTo(topic,app.behavior.replay)" in text


@pytest.mark.parametrize("job", [behavior.user_window_counts, behavior.decode_quarantine, lateness.lateness_status,
                                 tuples.count_window_sums, tuples.connect_latest, tuples.window_join,
                                 tuples.interval_join_exclusive, log_ops.offset_gap_report],
                         ids=lambda f: f.__name__)
def test_native_jobs_have_no_python(spark, small, job):
    text = _plan(job(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_columns_are_pruned(spark, small):
    text = _plan(tuples.union_keyed_sum(spark, small))
    assert "ReadSchema: struct<source:string,key:string,value:int>" in text or \
        "struct<source:string,key:string,value:int>" in text


def test_global_watermark_scan_is_partitioned_by_block(spark, small):
    text = _plan(lateness.lateness_status(spark, small, rows_per_block=50))
    assert "hashpartitioning(_blk" in text


def test_copies_of_records_are_found_without_sorting(spark, small):
    events = records.valid_events(tables.broker_records(spark, small), require_ts=True)
    text = _plan(events)
    assert "HashAggregate" in text and "Sort" not in text
    assert events.count() == events.select(*records.RECORD_KEY).distinct().count()
