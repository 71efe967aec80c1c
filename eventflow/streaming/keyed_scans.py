"""Running sums, count triggers, count windows and idle partitions over streams.

Each micro-batch is scanned in arrival order by the two-level scan of the batch
jobs, so a busy key is spread over many tasks.  What earlier micro-batches left is
one carry row per key, which goes before the key's new rows: it counts for all rows
before them.  Rows of earlier micro-batches are never read again.

Carries live in a table with two slots used in turn.  A micro-batch reads the one
before its own and writes the other, so a replay after a failure starts from the same
carries, and the table does not grow with the number of micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import triggers, upsert
from eventflow.operators.ordering import (
    DEFAULT_ROWS_PER_BLOCK, Prefix, even_blocks, null_safe_left_join, prefix_scan, time_block)
from eventflow.plans.log_ops import DEFAULT_OFFSETS_PER_BLOCK
from eventflow.plans.tuples import ARRIVAL
from eventflow.session import run_folder
from eventflow.sources import message_log as log, tables
from eventflow.streaming.runtime import run_available, table_stream

# From a micro-batch and the carries before it: the rows to emit, and the carries after it.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def _run(stream: DataFrame, folder: str, schema: str, step: Step) -> DataFrame:
    """Run ``step`` on every micro-batch and return all rows emitted so far."""
    spark = stream.sparkSession
    result, carries = os.path.join(folder, "result"), os.path.join(folder, "carries")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = upsert.batch_rows(spark, carries, (batch_id - 1) % 2) if batch_id else None
        emitted, after = step(batch, before)
        upsert.append_batch(emitted, result, batch_id)
        upsert.append_batch(after, carries, batch_id % 2)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), folder)
    names = [column.split()[0] for column in schema.split(", ")]
    return upsert.read_or_empty(spark, result, schema).select(names)


def _tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, tables.KEYED_TUPLES).select("seq", "key", "value", "arrival_ms")


def _after_carries(batch: DataFrame, carries: DataFrame | None) -> DataFrame:
    """New rows, each counting as one, and the carries, which have no arrival time and so come first."""
    rows = batch.select("key", "seq", "value", "arrival_ms", F.col("value").cast("bigint").alias("amount"),
                        F.lit(1).cast("bigint").alias("n"), F.lit(1).alias("new"))
    if carries is None:
        return rows
    return rows.unionByName(carries.select("key", "seq", "amount", "n", F.lit(0).alias("new")), allowMissingColumns=True)


# --- running totals ----------------------------------------------------------------------

def _running_totals(batch: DataFrame, carries: DataFrame | None, rows_per_block: int) -> tuple[DataFrame, DataFrame]:
    """New rows with their number ``rn`` and the total of their key so far, and the next carries."""
    rows = _after_carries(batch, carries)
    scanned = prefix_scan(rows, ["key"], ["new", *ARRIVAL], even_blocks(batch, "arrival_ms", rows_per_block),
                          [Prefix("rn", "sum", "n"), Prefix("total", "sum", "amount")])
    after = rows.groupBy("key").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return scanned.where(F.col("new") == 1), after.withColumn("seq", F.lit(None).cast("bigint"))


def stream_keyed_running_sum(spark: SparkSession, data_dir: str, folder: str | None = None,
                             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The running total of each key after every row, as an unbounded keyed sum emits it from a stream."""
    def step(batch, carries):
        scanned, after = _running_totals(batch, carries, rows_per_block)
        return scanned.select("seq", "key", "value", F.col("total").alias("running_total")), after

    return _run(_tuples(spark, data_dir), folder or run_folder(spark, "stream-running-sum"),
                "seq bigint, key string, value int, running_total bigint", step)


def stream_count_trigger_accumulating(spark: SparkSession, data_dir: str, every: int = 2, folder: str | None = None,
                                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Accumulating count trigger as a stream: every ``every`` rows of a key, the sum of all its rows so far."""
    def step(batch, carries):
        scanned, after = _running_totals(batch, carries, rows_per_block)
        return scanned.where(F.col("rn") % F.lit(int(every)) == 0).select("key", "rn", "total"), after

    return _run(_tuples(spark, data_dir), folder or run_folder(spark, "stream-count-accumulating"),
                "key string, rn bigint, total bigint", step)


# --- count windows -------------------------------------------------------------------------

def _count_windows(spark: SparkSession, data_dir: str, n: int, keep: int | None, folder: str,
                   rows_per_block: int) -> DataFrame:
    """Windows of ``n`` rows per key, each emitted once it is full.

    The carry of a key is its open window so far: row number, sum and first row.
    """
    full = F.col("rn") % F.lit(int(n)) == 0

    def step(batch, carries):
        ranked = prefix_scan(_after_carries(batch, carries), ["key"], ["new", *ARRIVAL],
                             even_blocks(batch, "arrival_ms", rows_per_block), [Prefix("rn", "sum", "n")])
        # The carry of a full window only numbers the rows after it.
        windows = triggers.count_windows(ranked.where((F.col("new") == 1) | ~full), ["key"], n, "amount",
                                         keep_last=keep, emit_partial=True)
        done = windows.where(full).withColumn("row_count", F.lit(int(n)).cast("bigint"))
        last = windows.select("key", F.col("rn").alias("n"), F.col("total").alias("amount"), F.col("first_seq").alias("seq"))
        if carries is not None:
            last = last.unionByName(carries.select("key", "n", "amount", "seq"))
        return done, upsert.latest_per_key(last.withColumn("version", F.col("n")), ["key"], ["version"]).drop("version")

    return _run(_tuples(spark, data_dir), folder, "key string, window_index bigint, rn bigint, row_count bigint, "
                "total bigint, first_seq bigint, last_seq bigint", step)


def stream_count_trigger_evicting(spark: SparkSession, data_dir: str, every: int = 2, keep: int = 1,
                                  folder: str | None = None, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Purging count trigger as a stream: every ``every`` rows of a key, the sum of the last ``keep`` of them."""
    return _count_windows(spark, data_dir, every, keep, folder or run_folder(spark, "stream-count-evicting"),
                          rows_per_block).select("key", "rn", "total")


def stream_count_window_sums(spark: SparkSession, data_dir: str, n: int = 5, folder: str | None = None,
                             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Keyed count windows of ``n`` rows as a stream; a window that never fills is never emitted."""
    return _count_windows(spark, data_dir, n, None, folder or run_folder(spark, "stream-count-windows"),
                          rows_per_block).drop("rn")


# --- idle partitions -----------------------------------------------------------------------

def stream_idle_partition_gaps(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                               idleness_ms: int = 20_000, folder: str | None = None,
                               offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK) -> DataFrame:
    """Topic partitions silent for longer than the idleness timeout, reported as records arrive.

    The carry is the last record of each partition; records up to its offset are repeats.
    """
    if records is None:
        records = table_stream(spark, data_dir, tables.BROKER_RECORDS)
    partition = ["topic", "partition"]

    def step(batch, carries):
        rows = batch.groupBy(*partition, "offset").agg(F.first("record_ms").alias("record_ms"))
        if carries is not None:
            last = carries.select(*partition, F.col("offset").alias("last_offset"))
            fresh = null_safe_left_join(rows, last, partition).where(
                F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).drop("last_offset")
            rows = fresh.unionByName(carries.select(*rows.columns))
        after = upsert.latest_per_key(rows.withColumn("version", F.col("offset")), partition, ["version"]).drop("version")
        return log.idle_gaps(rows, idleness_ms, time_block("offset", offsets_per_block)), after

    stream = records.select(*partition, "offset", F.unix_millis("timestamp").alias("record_ms"))
    return _run(stream, folder or run_folder(spark, "stream-idle"), "topic string, partition int, gap_start_ms bigint, "
                "gap_end_ms bigint, gap_ms bigint, next_offset bigint", step)
