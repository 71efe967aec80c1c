"""Upsert tables that merge old versions: latest row per key, replays, and size after many batches."""

from __future__ import annotations

import os
import random

from eventflow.operators import upsert

SCHEMA = "key string, total bigint"


def test_many_batches_keep_few_versions(spark, tmp_path):
    table, draw, want = str(tmp_path / "totals"), random.Random(3), {}
    keys = [None, "", *"abcdefgh"]
    for batch_id in range(17):
        rows = {} if batch_id in (4, 5, 8) else {k: batch_id * 100 + i for i, k in enumerate(draw.sample(keys, 6))}
        batch = spark.createDataFrame(list(rows.items()), SCHEMA).coalesce(1)
        for _ in range(2 if batch_id % 5 == 3 else 1):      # some batches are applied again
            upsert.merge_batch(batch, table, ["key"], batch_id)
        want |= rows
        if batch_id in (0, 5, 7, 8, 16):
            got = upsert.read_merged(spark, table, ["key"], SCHEMA).collect()
            assert len(got) == len(want) and {r.key: r.total for r in got} == want
    assert spark.read.parquet(os.path.join(table, "levels")).count() <= 5 * len(keys)


def test_nothing_written_gives_no_rows(spark, tmp_path):
    table = str(tmp_path / "none")
    assert upsert.read_merged(spark, table, ["key"], SCHEMA).collect() == []
    upsert.merge_batch(spark.createDataFrame([], SCHEMA), table, ["key"], 0)
    assert upsert.read_merged(spark, table, ["key"], SCHEMA).collect() == []
