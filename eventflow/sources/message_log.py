"""Offset-addressed reads of an archived message log and consumer-group offsets.

A record is addressed by (topic, partition, offset); offsets rise with
arrival within a partition.  Start offsets are inclusive and stop offsets
exclusive.  Offset bounds are plain column predicates, so Spark pushes them
into the Parquet scan (row groups outside the range are skipped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import epoch_ms
from eventflow.operators.ordering import previous_in_order
from eventflow.operators.records import RECORD_KEY, distinct_records

PartitionRanges = dict[int, tuple[int, int]]


def offset_range_condition(start: int | None = None, stop: int | None = None,
                           ranges: PartitionRanges | None = None) -> Column:
    """Predicate for ``start <= offset < stop``, the same in every partition or per partition.

    A start below a partition's first offset simply reads from its first
    offset (earliest); offsets missing from the log are absent rows.
    """
    if ranges:
        cond = None
        for part, (lo, hi) in sorted(ranges.items()):
            c = (F.col("partition") == F.lit(int(part))) & (F.col("offset") >= F.lit(int(lo))) & \
                (F.col("offset") < F.lit(int(hi)))
            cond = c if cond is None else (cond | c)
        return cond if cond is not None else F.lit(False)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("offset") >= F.lit(int(start)))
    if stop is not None:
        cond = cond & (F.col("offset") < F.lit(int(stop)))
    return cond


def read_offset_range(records: DataFrame, topic: str, start: int | None = 0, stop: int | None = 500,
                      ranges: PartitionRanges | None = None) -> DataFrame:
    """Records of ``topic`` within the offset range of each partition, each record once."""
    scoped = records.where((F.col("topic") == F.lit(topic)) & offset_range_condition(start, stop, ranges))
    return distinct_records(scoped)


def latest_commits(commits: DataFrame) -> DataFrame:
    """The current commit of each (group_id, topic, partition): latest committed_at, ties to larger id.

    A rewind that is the latest commit wins over larger earlier offsets.
    """
    order = F.struct(F.col("committed_at"), F.col("commit_id"))
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", order).alias("committed_offset"),
        epoch_ms(F.max_by("committed_at", order)).alias("committed_ms"),
        F.count(F.lit(1)).alias("commit_count"))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset and log end offset (largest offset + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end_offset"))


def resume_starts(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Start offset per partition of the group's topics when the group restarts.

    The latest commit, reset to the partition's first offset when it lies
    beyond the log end; partitions without a commit start at their first offset.
    """
    latest = latest_commits(commits.where(F.col("group_id") == F.lit(group_id))) \
        .select("topic", "partition", "committed_offset")
    # One row per topic of the group: bounded by the topic count, safe to broadcast.
    topics = latest.select("topic").distinct()
    bounds = partition_bounds(records.join(F.broadcast(topics), "topic", "left_semi"))
    starts = bounds.join(latest, ["topic", "partition"], "left")
    start = (F.when(F.col("committed_offset").isNull() |
                    (F.col("committed_offset") > F.col("log_end_offset")), F.col("first_offset"))
             .otherwise(F.col("committed_offset")))
    return starts.select("topic", "partition", start.alias("start_offset"))


def read_from_starts(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset, each record once, with that start."""
    # One row per topic partition: bounded by the partition count, not the data.
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "inner") \
        .where(F.col("offset") >= F.col("start_offset"))
    return distinct_records(joined)


def commit_rows(read: DataFrame, group_id: str) -> DataFrame:
    """New commits after a read: for each partition read, the next offset to read.

    Commit ids are unique and rise with time; the numbering sees one row per partition.
    """
    number = F.row_number().over(Window.orderBy("topic", "partition"))
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")) \
        .select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
                F.current_timestamp().alias("committed_at"),
                (F.unix_micros(F.current_timestamp()) + number).alias("commit_id"))


def batch_offset_window(batch: DataFrame) -> Column:
    """A predicate matching the offset range a batch covers in each of its topic partitions.

    One bound per partition is collected to the driver (bounded by the number
    of partitions).  Stored records outside the window cannot collide with the
    batch, and Parquet row-group statistics skip them.
    """
    bounds = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")) \
        .collect()
    window = None
    for b in bounds:
        c = ((F.col("topic") == F.lit(b["topic"])) & (F.col("partition") == F.lit(b["partition"])) &
             F.col("offset").between(int(b["lo"]), int(b["hi"])))
        window = c if window is None else (window | c)
    return window if window is not None else F.lit(False)


def idle_gaps(records_ms: DataFrame, idleness_ms: int, block: Column) -> DataFrame:
    """Gaps longer than ``idleness_ms`` between consecutive records of a partition (offset order).

    ``records_ms`` holds distinct records with ``record_ms``.  ``block`` cuts
    each partition into offset ranges so one busy partition is scanned by many tasks.
    """
    prev = previous_in_order(records_ms, ["topic", "partition"], "offset", "record_ms", block, "_prev_ms")
    gaps = prev.where(F.col("_prev_ms").isNotNull()) \
        .withColumn("gap_ms", F.col("record_ms") - F.col("_prev_ms"))
    return gaps.where(F.col("gap_ms") > F.lit(int(idleness_ms))).select(
        "topic", "partition", F.col("_prev_ms").alias("gap_start_ms"), F.col("record_ms").alias("gap_end_ms"),
        "gap_ms", F.col("offset").alias("next_offset"))


__all__ = ["RECORD_KEY", "offset_range_condition", "read_offset_range", "latest_commits",
           "partition_bounds", "resume_starts", "read_from_starts", "commit_rows", "batch_offset_window",
           "idle_gaps"]
