"""Reading and writing a live Kafka topic with Spark's Kafka source and sink.

These build the standard options of ``format("kafka")``: bounded offset
ranges per partition (``startingOffsets`` / ``endingOffsets`` JSON, stop
exclusive), streams from the latest or earliest offsets or from a consumer
group's committed offsets, and keyless writes.  The rows have the same
columns as the archived log table (key, value, topic, partition, offset,
timestamp, timestampType), so every job runs unchanged on either.  The
connector package must be on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = -2
LATEST = -1


def offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """``{"topic": {"partition": offset}}``, with -2 for earliest and -1 for latest."""
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(offsets.items())}})


def range_options(brokers: str, topic: str, ranges: dict[int, tuple[int, int]],
                  client_options: dict[str, str] | None = None) -> dict[str, str]:
    """Options for a bounded batch read of ``[start, stop)`` in each listed partition.

    ``failOnDataLoss=false`` lets a start below the log's first offset read from
    the earliest available record instead of failing.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "assign": json.dumps({topic: sorted(int(p) for p in ranges)}),
        "startingOffsets": offsets_json(topic, {p: lo for p, (lo, _) in ranges.items()}),
        "endingOffsets": offsets_json(topic, {p: hi for p, (_, hi) in ranges.items()}),
        "failOnDataLoss": "false",
    }
    opts.update({f"kafka.{k}": v for k, v in (client_options or {}).items()})
    return opts


def stream_options(brokers: str, topic: str, starting: str | dict[int, int] = "latest",
                   group_id: str | None = None, client_options: dict[str, str] | None = None) -> dict[str, str]:
    """Options for an unbounded stream from 'latest', 'earliest' or explicit per-partition offsets."""
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "failOnDataLoss": "false",
            "startingOffsets": starting if isinstance(starting, str) else offsets_json(topic, starting)}
    if group_id:
        opts["kafka.group.id"] = group_id
    opts.update({f"kafka.{k}": v for k, v in (client_options or {}).items()})
    return opts


def _as_log_rows(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def read_range(spark: SparkSession, brokers: str, topic: str, ranges: dict[int, tuple[int, int]],
               client_options: dict[str, str] | None = None) -> DataFrame:
    """A bounded batch read of offset ranges, with the archived log's columns."""
    return _as_log_rows(spark.read.format("kafka").options(**range_options(brokers, topic, ranges,
                                                                           client_options)).load())


def read_stream(spark: SparkSession, brokers: str, topic: str, starting: str | dict[int, int] = "latest",
                group_id: str | None = None, client_options: dict[str, str] | None = None) -> DataFrame:
    """An unbounded stream of the topic, with the archived log's columns."""
    return _as_log_rows(spark.readStream.format("kafka").options(
        **stream_options(brokers, topic, starting, group_id, client_options)).load())


def write_records(df: DataFrame, brokers: str, topic: str, value_col: str = "value_text") -> None:
    """Write keyless string records to a topic (a batch write)."""
    df.select(F.col(value_col).cast("string").alias("value")) \
        .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
