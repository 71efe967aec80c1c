"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os

from eventflow.__main__ import available_jobs, main


def test_lists_every_job_family():
    jobs = available_jobs()
    for name in ("late_data_windows", "window_join", "decode_quarantine", "stream_union_keyed_sum",
                 "custom_source_scan", "offset_range_scan"):
        assert name in jobs


def test_runs_a_job_with_parameters(spark, data_root, tmp_path):
    out = str(tmp_path / "windows")
    assert main(["count_window_sums", os.path.join(data_root, "sf0.001"), out, "--param", "n=3"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r["row_count"] == 3 for r in rows)
