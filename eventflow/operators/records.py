"""Record-level operators over the message-log archive: dedup, decode, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.codec import EVENT_COLUMNS, with_decoded_event
from eventflow.functions.time import epoch_ms
from eventflow.session import spread_for_cpu

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows equal in those three columns are copies of one record, equal in every
    column, so whole rows are compared: a hash aggregation, where keeping the
    first of each text or binary column would sort all rows before and after
    the shuffle.  Copies are combined map-side.  Project away unneeded columns
    first so the shuffle stays narrow.
    """
    return df.distinct()


def decode_records(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode each record's value: log position, record_ms, event fields, reason.

    The result holds valid and invalid records; ``reason`` is NULL for valid
    events.  Decoding is a narrow, per-row JVM expression.
    """
    cols = RECORD_KEY + ["timestamp", "value"]
    decoded = with_decoded_event(spread_for_cpu(records.select(*cols)), "value")
    out = [*RECORD_KEY, epoch_ms("timestamp").alias("record_ms"), *EVENT_COLUMNS, "reason"]
    if keep_value:
        out.append("value")
    return decoded.select(*out)


def valid_events(records: DataFrame, require_ts: bool = False, topic: str | None = None,
                 dedup: bool = True) -> DataFrame:
    """Valid behaviour events, each record once.

    ``topic`` restricts to one topic (pushed to the Parquet scan);
    ``require_ts`` keeps only events with an event time.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    events = decode_records(records).where(F.col("reason").isNull()).drop("reason")
    if require_ts:
        events = events.where(F.col("ts").isNotNull())
    return distinct_records(events) if dedup else events
