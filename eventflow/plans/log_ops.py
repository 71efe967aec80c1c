"""Jobs on the message log itself: offset ranges, consumer groups, archive health and merge.

``*_SQL`` constants state each result for DuckDB over views named like the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import event_json
from eventflow.functions.time import epoch_ms
from eventflow.operators import records as rec, upsert, windows
from eventflow.operators.ordering import previous_in_order, time_block
from eventflow.plans.behavior import REPLAY_TOPIC
from eventflow.plans.sql_fragments import DECODED_RECORDS_SQL, VALID_EVENTS_SQL
from eventflow.session import run_folder
from eventflow.sources import message_log as log, tables
from eventflow.sources.tables import RECORD_COLUMNS

DEFAULT_OFFSETS_PER_BLOCK = 1_000_000


def offset_range_scan(spark: SparkSession, data_dir: str, topic: str = REPLAY_TOPIC, start: int = 0,
                      stop: int = 500, ranges: log.PartitionRanges | None = None) -> DataFrame:
    """Records of a topic with start <= offset < stop in every partition, as stored, each once."""
    return log.read_offset_range(tables.broker_records(spark, data_dir), topic, start, stop, ranges) \
        .select(*RECORD_COLUMNS)


OFFSET_RANGE_SCAN_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", timestamp_type, key, value
FROM broker_records WHERE topic = 'app.behavior.replay' AND "offset" >= 0 AND "offset" < 500
"""


def offset_replay_window_counts(spark: SparkSession, data_dir: str, topic: str = REPLAY_TOPIC,
                                start: int = 0, stop: int = 500, size_ms: int = 50,
                                output_dir: str | None = None) -> DataFrame:
    """Bounded replay: offsets [start, stop) of every partition, valid events per user per window of record time.

    The read stops at each partition's stop offset.  Below ``output_dir`` (by
    default a fresh folder of the run) the records that do not decode go to
    ``quarantine`` and the counts to ``counts``, each written with partition
    overwrite so a rerun after a stop neither loses nor repeats records.
    """
    out = output_dir or run_folder(spark, "offset-replay")
    records = tables.broker_records(spark, data_dir)
    scoped = records.where((F.col("topic") == F.lit(topic)) & log.offset_range_condition(start, stop))
    decoded = rec.decode_records(scoped, keep_value=True)
    events = decoded.where(F.col("reason").isNull())
    counts = windows.window_counts(events, ["user_id"], "record_ms", size_ms, distinct_on=rec.RECORD_KEY)
    bad = decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "record_ms", "value", "reason")
    upsert.append_batch(rec.distinct_records(bad), os.path.join(out, "quarantine"), batch_id=0)
    return upsert.stored(counts, os.path.join(out, "counts"))


OFFSET_REPLAY_WINDOW_COUNTS_SQL = f"""
SELECT user_id, count(*) AS event_count, record_ms - (record_ms % 50 + 50) % 50 AS window_start_ms,
       record_ms - (record_ms % 50 + 50) % 50 + 50 AS window_end_ms
FROM ({VALID_EVENTS_SQL}) WHERE topic = 'app.behavior.replay' AND "offset" >= 0 AND "offset" < 500
GROUP BY ALL
"""


def latest_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed offset of every consumer group for every topic partition."""
    return log.latest_commits(tables.group_offsets(spark, data_dir))


LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset,
       epoch_ms(arg_max(committed_at, (committed_at, commit_id))) AS committed_ms, count(*) AS commit_count
FROM group_offsets GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: log end offset minus the latest committed offset."""
    latest = log.latest_commits(tables.group_offsets(spark, data_dir))
    ends = log.partition_bounds(tables.broker_records(spark, data_dir)).select(
        "topic", "partition", "log_end_offset")
    joined = latest.join(ends, ["topic", "partition"], "left")
    return joined.select("group_id", "topic", "partition", "committed_offset", "log_end_offset",
                         (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
                         (F.col("committed_offset") > F.col("log_end_offset")).alias("out_of_range"))


CONSUMER_LAG_SQL = f"""
WITH l AS ({LATEST_COMMITTED_OFFSETS_SQL}),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM broker_records GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag, l.committed_offset > e.log_end_offset AS out_of_range
FROM l LEFT JOIN e ON l.topic = e.topic AND l."partition" = e."partition"
"""


def resume_from_committed_offsets(spark: SparkSession, data_dir: str, group_id: str = "replay-counter",
                                  output_dir: str | None = None) -> DataFrame:
    """Restart a consumer group: every record from the group's latest commit on, per partition.

    Out-of-range starts reset to the partition's first offset.  Below
    ``output_dir`` (by default a fresh folder of the run) the records read go to
    ``records`` and then the group's new offsets to ``commits``.  Another run on
    the same folder goes on from those; one that stopped before its commit is
    written again under the same batch number.
    """
    out = output_dir or run_folder(spark, "resumed-group")
    records, commits = tables.broker_records(spark, data_dir), tables.group_offsets(spark, data_dir)
    earlier = upsert.read_if_exists(spark, os.path.join(out, "commits"))
    batch_id = 0
    if earlier is not None:
        batch_id = earlier.agg(F.max(upsert.BATCH_COLUMN)).first()[0] + 1
        commits = commits.unionByName(earlier.drop(upsert.BATCH_COLUMN), allowMissingColumns=True)
    starts = log.resume_starts(records, commits, group_id)
    read = upsert.stored(log.read_from_starts(records, starts).select(
        "topic", "partition", "offset", "start_offset", "value"), os.path.join(out, "records"), batch_id)
    upsert.append_batch(log.commit_rows(read, group_id), os.path.join(out, "commits"), batch_id)
    return read


RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH c AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, commit_id)) AS committed
  FROM group_offsets WHERE group_id = 'replay-counter' GROUP BY ALL),
b AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS leo
      FROM broker_records WHERE topic IN (SELECT topic FROM c) GROUP BY ALL),
s AS (SELECT b.topic, b."partition",
        CASE WHEN c.committed IS NULL OR c.committed > b.leo THEN b.first_offset ELSE c.committed END AS start_offset
      FROM b LEFT JOIN c ON b.topic = c.topic AND b."partition" = c."partition")
SELECT DISTINCT ON (r.topic, r."partition", r."offset") r.topic, r."partition", r."offset", s.start_offset, r.value
FROM broker_records r JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start_offset
"""


def _distinct_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    records = tables.broker_records(spark, data_dir)
    return records.groupBy(*rec.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), epoch_ms(F.first("timestamp")).alias("record_ms"))


def idle_partition_gaps(spark: SparkSession, data_dir: str, idleness_ms: int = 20_000,
                        offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK) -> DataFrame:
    """Stretches where a topic partition sent nothing for longer than the idleness timeout."""
    distinct = _distinct_record_times(spark, data_dir).drop("copies")
    return log.idle_gaps(distinct, idleness_ms, time_block("offset", offsets_per_block))


IDLE_PARTITION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  epoch_ms("timestamp") AS ms FROM broker_records),
p AS (SELECT *, lag(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev AS gap_start_ms, ms AS gap_end_ms, ms - prev AS gap_ms, "offset" AS next_offset
FROM p WHERE prev IS NOT NULL AND ms - prev > 20000
"""


def offset_gap_report(spark: SparkSession, data_dir: str,
                      offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK) -> DataFrame:
    """Per topic partition: offset span, records, missing offsets, repeated rows, backward time steps."""
    distinct = _distinct_record_times(spark, data_dir)
    prev = previous_in_order(distinct, ["topic", "partition"], "offset", "record_ms",
                             time_block("offset", offsets_per_block), "_prev_ms")
    report = prev.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("record_ms") < F.col("_prev_ms")).alias("backward_steps"),
        F.min("record_ms").alias("min_ms"), F.max("record_ms").alias("max_ms"))
    return report.select(
        "topic", "partition", "first_offset", "last_offset", "distinct_records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_records")).alias("missing_offsets"),
        "repeated_rows", "backward_steps", "min_ms", "max_ms")


OFFSET_GAP_REPORT_SQL = """
WITH g AS (SELECT topic, "partition", "offset", count(*) AS copies, min(epoch_ms("timestamp")) AS ms
           FROM broker_records GROUP BY ALL),
p AS (SELECT *, lag(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM g)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS distinct_records, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (WHERE ms < prev) AS backward_steps,
       min(ms) AS min_ms, max(ms) AS max_ms
FROM p GROUP BY ALL
"""


def merge_into_archive(spark: SparkSession, batch: DataFrame, archive_dir: str, batch_id: int) -> None:
    """Upsert a batch of log records into the archive keyed by (topic, partition, offset).

    Stored records are checked only within the batch's offset range of each
    topic partition (one bound per partition, collected to the driver), so a
    batch of new offsets skips the archive's older row groups.
    """
    batch = batch.select(*RECORD_COLUMNS).persist()
    upsert.insert_new_keys(spark, batch, archive_dir, rec.RECORD_KEY, batch_id,
                           existing_filter=log.batch_offset_window(batch))
    batch.unpersist()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return upsert.read_or_empty(spark, archive_dir, tables.RECORD_SCHEMA).select(*RECORD_COLUMNS)


def archive_merge(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Merge the archived rows into a table keyed by log position; returns the table after the merge.

    Merging the same rows again, under the same or another batch id, or
    batches in another order, leaves the table unchanged.
    """
    target = archive_dir or run_folder(spark, "archive")
    merge_into_archive(spark, tables.broker_records(spark, data_dir), target, batch_id=0)
    return read_archive(spark, target)


ARCHIVE_MERGE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", timestamp_type, key, value
FROM broker_records
"""


def publish_behavior_events(spark: SparkSession, data_dir: str, output_topic: str = "behavior-out",
                            output_dir: str | None = None) -> DataFrame:
    """Valid events with event time as keyless JSON records of an output topic.

    The records are written to ``output_dir`` (by default a fresh folder of the
    run) in the message-log layout (topic, key, value) with their source
    position, in arrival order; the write replaces an earlier attempt, so each
    input record is published once.
    """
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True)
    out = events.orderBy("record_ms", "topic", "partition", "offset").select(
        F.lit(output_topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.encode(event_json(), "UTF-8").alias("value"), F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    published = upsert.stored(out, output_dir or run_folder(spark, "published-events"))
    return published.select("topic", F.decode("value", "UTF-8").alias("value_text"), "source_topic",
                            "source_partition", "source_offset")


def retried_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: valid event payloads a producer delivered again at new offsets.

    A producer retry repeats the same value under a new offset (unlike an
    archived copy, which repeats the offset too).  Counts distinct records
    whose exact value bytes occur at more than one offset of the partition:
    retried_values (payloads seen more than once) and extra_deliveries
    (deliveries beyond the first).  Grouping on the value combines map-side.
    """
    decoded = rec.decode_records(tables.broker_records(spark, data_dir), keep_value=True) \
        .where(F.col("reason").isNull()).select(*rec.RECORD_KEY, "value")
    per_value = rec.distinct_records(decoded).groupBy("topic", "partition", "value") \
        .agg(F.count(F.lit(1)).alias("deliveries"))
    return per_value.groupBy("topic", "partition").agg(
        F.count_if(F.col("deliveries") > 1).alias("retried_values"),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("extra_deliveries"),
        F.count(F.lit(1)).alias("distinct_values"))


RETRIED_DELIVERIES_SQL = f"""
WITH v AS (SELECT topic, "partition", value, count(*) AS deliveries
           FROM ({DECODED_RECORDS_SQL}) WHERE reason IS NULL GROUP BY ALL)
SELECT topic, "partition", count(*) FILTER (WHERE deliveries > 1) AS retried_values,
       sum(deliveries - 1)::BIGINT AS extra_deliveries, count(*) AS distinct_values
FROM v GROUP BY ALL
"""
