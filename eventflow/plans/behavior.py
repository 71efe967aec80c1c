"""Jobs over decoded behaviour events from the message-log archive.

Each job reads ``broker_records`` (and a dimension where named), decodes the
JSON values in the JVM, keeps each (topic, partition, offset) once and
aggregates with built-in functions.  ``*_SQL`` constants state the same result
for DuckDB over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import EVENT_COLUMNS, EVENT_FIELDS, event_json, with_decoded_event
from eventflow.operators import joins, records as rec, windows
from eventflow.plans.sql_fragments import DECODED_RECORDS_SQL, VALID_EVENTS_SQL
from eventflow.sources import tables

LIVE_TOPIC = "app.behavior.v2"
REPLAY_TOPIC = "app.behavior.replay"

DECODED_COLUMNS = ["topic", "partition", "offset", "record_ms", *EVENT_COLUMNS]


def decode_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived record whose value is a valid event, decoded, with its log position."""
    records = tables.broker_records(spark, data_dir)
    return rec.valid_events(records).select(*DECODED_COLUMNS)


DECODE_BEHAVIOR_EVENTS_SQL = VALID_EVENTS_SQL


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records whose value is not a valid event, with raw bytes and a reason."""
    decoded = rec.decode_records(tables.broker_records(spark, data_dir), keep_value=True)
    bad = decoded.where(F.col("reason").isNotNull())
    return rec.distinct_records(bad).select("topic", "partition", "offset", "record_ms", "value", "reason")


DECODE_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", record_ms, value, reason
FROM ({DECODED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""


def decode_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named counters of a decode run: rows read and repeated, valid, invalid, missing fields.

    Counted in one pass: rows are grouped per record (combining copies
    map-side), then one global aggregate of partial counts yields every
    counter, independent of partitioning.
    """
    decoded = rec.decode_records(tables.broker_records(spark, data_dir))
    per_record = decoded.groupBy(*rec.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason"),
        F.first("ts").alias("ts"), F.first("user_id").alias("user_id"))
    valid = F.col("reason").isNull()
    totals = per_record.agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("rows_repeated"),
        F.count_if(valid).alias("events_valid"),
        F.count_if(~valid).alias("records_invalid"),
        F.count_if(valid & F.col("ts").isNull()).alias("events_without_ts"),
        F.count_if(valid & F.col("user_id").isNull()).alias("events_without_user"))
    names = ["rows_read", "rows_repeated", "events_valid", "records_invalid",
             "events_without_ts", "events_without_user"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("counter_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint")
                 .alias("counter_value")) for n in names])).alias("c")).select("c.*")


DECODE_COUNTERS_SQL = f"""
WITH d AS ({DECODED_RECORDS_SQL})
SELECT 'rows_read' AS counter_name, (SELECT count(*) FROM broker_records) AS counter_value
UNION ALL SELECT 'rows_repeated', (SELECT count(*) FROM broker_records) - (SELECT count(*) FROM d)
UNION ALL SELECT 'events_valid', (SELECT count(*) FROM d WHERE reason IS NULL)
UNION ALL SELECT 'records_invalid', (SELECT count(*) FROM d WHERE reason IS NOT NULL)
UNION ALL SELECT 'events_without_ts', (SELECT count(*) FROM d WHERE reason IS NULL AND ts IS NULL)
UNION ALL SELECT 'events_without_user', (SELECT count(*) FROM d WHERE reason IS NULL AND user_id IS NULL)
"""


def user_window_counts(spark: SparkSession, data_dir: str, size_ms: int = 4000) -> DataFrame:
    """Events per user per tumbling event-time window over both topics, late or not.

    Copies of a record share user and window, so they are dropped by a
    distinct count of log positions within each window (one shuffle).
    """
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True, dedup=False)
    return windows.window_counts(events, ["user_id"], "ts", size_ms, distinct_on=rec.RECORD_KEY)


USER_WINDOW_COUNTS_SQL = f"""
SELECT user_id, count(*) AS event_count, ts - (ts % 4000 + 4000) % 4000 AS window_start_ms,
       ts - (ts % 4000 + 4000) % 4000 + 4000 AS window_end_ms
FROM ({VALID_EVENTS_SQL}) WHERE ts IS NOT NULL
GROUP BY ALL
"""


def user_window_event_lists(spark: SparkSession, data_dir: str, size_ms: int = 4000) -> DataFrame:
    """Per user and window, the actions and item ids in arrival order (a full-window function)."""
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True)
    return windows.window_ordered_lists(
        events, ["user_id"], "ts", size_ms,
        order_cols=["record_ms", "topic", "partition", "offset"],
        list_cols={"actions": "action", "item_ids": "item_id"})


USER_WINDOW_EVENT_LISTS_SQL = f"""
SELECT user_id, ts - (ts % 4000 + 4000) % 4000 AS window_start_ms,
       ts - (ts % 4000 + 4000) % 4000 + 4000 AS window_end_ms, count(*) AS event_count,
       list(action ORDER BY record_ms, topic, "partition", "offset") AS actions,
       list(item_id ORDER BY record_ms, topic, "partition", "offset") AS item_ids
FROM ({VALID_EVENTS_SQL}) WHERE ts IS NOT NULL
GROUP BY ALL
"""


def _lagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True)
    return events.withColumn("lag_ms", F.col("record_ms") - F.col("ts"))


def ingest_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-record delay per topic partition: count, min, max, mean."""
    return _lagged_events(spark, data_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("event_count"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").cast("double").alias("mean_lag_ms"))


INGEST_LAG_BY_PARTITION_SQL = f"""
SELECT topic, "partition", count(*) AS event_count, min(record_ms - ts) AS min_lag_ms,
       max(record_ms - ts) AS max_lag_ms, avg(record_ms - ts) AS mean_lag_ms
FROM ({VALID_EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
"""


def ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p95 / p99 delay per topic partition, with an exact count.

    ``percentile_approx`` keeps a mergeable sketch per partition (partial
    aggregation), with rank error at most ``count / accuracy``.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (_lagged_events(spark, data_dir).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("event_count"), q.alias("_q"))
            .select("topic", "partition", "event_count",
                    F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p95_ms"),
                    F.col("_q")[2].cast("bigint").alias("p99_ms")))


def partition_throughput(spark: SparkSession, data_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Records, valid events, value bytes and max offset per partition per minute of record time."""
    decoded = rec.decode_records(tables.broker_records(spark, data_dir), keep_value=True)
    slim = decoded.select(*rec.RECORD_KEY, "record_ms", F.col("reason").isNull().alias("valid"),
                          F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("nbytes"))
    distinct = rec.distinct_records(slim)
    return (windows.with_window(distinct, "record_ms", size_ms, end=None)
            .groupBy("topic", "partition", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("record_count"), F.count_if("valid").alias("valid_count"),
                 F.sum("nbytes").cast("bigint").alias("value_bytes"), F.max("offset").alias("max_offset")))


PARTITION_THROUGHPUT_SQL = f"""
SELECT topic, "partition", record_ms - (record_ms % 60000 + 60000) % 60000 AS window_start_ms,
       count(*) AS record_count, count(*) FILTER (WHERE reason IS NULL) AS valid_count,
       sum(coalesce(octet_length(value), 0)) AS value_bytes, max("offset") AS max_offset
FROM ({DECODED_RECORDS_SQL}) GROUP BY ALL
"""


def encode_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded event back as compact JSON, null fields left out."""
    events = decode_behavior_events(spark, data_dir)
    return events.select("topic", "partition", "offset", event_json().alias("json"))


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose event changes under encode-then-decode, with the first differing field.

    A correct codec returns no rows.
    """
    events = decode_behavior_events(spark, data_dir)
    encoded = events.withColumn("_json", F.encode(event_json(), "UTF-8"))
    again = with_decoded_event(
        encoded.select("topic", "partition", "offset",
                       *[F.col(c).alias("_orig_" + c) for c in EVENT_COLUMNS], "_json"), "_json")
    diff = None
    for field in sorted(EVENT_FIELDS):
        col = EVENT_FIELDS[field][0]
        differs = ~F.col("_orig_" + col).eqNullSafe(F.col(col)) | F.col("reason").isNotNull()
        diff = F.when(differs, F.lit(field)) if diff is None else diff.when(differs, F.lit(field))
    return (again.withColumn("field", diff).where(F.col("field").isNotNull())
            .select("topic", "partition", "offset", "field"))


TOPIC_ROUND_TRIP_SQL = """
SELECT CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS INTEGER) AS "partition",
       CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS VARCHAR) AS field
WHERE false
"""


def behavior_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to the item catalog on item id; unknown or null items give nothing."""
    events = decode_behavior_events(spark, data_dir)
    catalog = tables.item_catalog(spark, data_dir).select(
        F.col("item_id").alias("_cat_item_id"), F.col("category").alias("catalog_category"),
        "title", "list_price_cents")
    joined = joins.dimension_join(events, catalog, F.col("item_id").cast("bigint") == F.col("_cat_item_id"))
    return joined.select("topic", "partition", "offset", "user_id", "item_id",
                         F.col("category").alias("event_category"), "catalog_category", "title",
                         "list_price_cents")


BEHAVIOR_ITEM_JOIN_SQL = f"""
SELECT e.topic, e."partition", e."offset", e.user_id, e.item_id, e.category AS event_category,
       c.category AS catalog_category, c.title, c.list_price_cents
FROM ({VALID_EVENTS_SQL}) e JOIN item_catalog c ON c.item_id = e.item_id
"""


def behavior_profile_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its user's profile version valid at the event time (or NULLs).

    Profile versions become non-overlapping validity intervals per user, and
    events join them on user id plus a range test: one output row per event,
    whatever the number of versions or the skew of a hot user.
    """
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True) \
        .where(F.col("user_id").isNotNull())
    profiles = tables.user_profiles(spark, data_dir).select(
        F.col("user_id").alias("_p_user"), "profile_row_id", "valid_from_ms", "segment", "region")
    intervals = joins.asof_intervals(profiles, "_p_user", "valid_from_ms", "profile_row_id")
    joined = joins.asof_join(events, intervals, F.col("user_id").cast("bigint"), F.col("ts"),
                             "_p_user", "valid_from_ms")
    return joined.select("topic", "partition", "offset", "user_id", "ts", "profile_row_id",
                         "segment", "region")


BEHAVIOR_PROFILE_ASOF_SQL = f"""
WITH e AS (SELECT * FROM ({VALID_EVENTS_SQL}) WHERE ts IS NOT NULL AND user_id IS NOT NULL),
m AS (
  SELECT e.topic, e."partition", e."offset", e.user_id, e.ts, p.profile_row_id, p.segment, p.region,
         row_number() OVER (PARTITION BY e.topic, e."partition", e."offset"
                            ORDER BY p.valid_from_ms DESC, p.profile_row_id DESC) AS rn
  FROM e LEFT JOIN user_profiles p ON p.user_id = e.user_id AND p.valid_from_ms <= e.ts
)
SELECT topic, "partition", "offset", user_id, ts, profile_row_id, segment, region FROM m WHERE rn = 1
"""
