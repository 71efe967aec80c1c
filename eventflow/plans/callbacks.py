"""Jobs that run user-supplied functions: window functions, co-group functions,
mergeable accumulators, per-partition resources and a custom source.

The functions defined here are examples of what a user passes; they run on
executors in Arrow batches, after Spark has partitioned and shuffled the rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import callbacks as cb, records as rec
from eventflow.plans import lateness as late_job
from eventflow.plans.sql_fragments import VALID_EVENTS_SQL
from eventflow.sources import custom_source, tables

# Ship these functions to executors by value, so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- full-window function ----------------------------------------------------------

WINDOW_SUMMARY_SCHEMA = ("user_id int, window_start_ms bigint, window_end_ms bigint, event_count bigint, "
                         "item_id_sum bigint, first_action string, last_action string, watermark_ms bigint")


def window_summary(ctx: cb.WindowContext, rows: cb.Rows) -> dict:
    """Size, item sum and first / last action (arrival order) of one user's window."""
    arrival, actions = list(zip(rows["record_ms"], rows["partition"], rows["offset"])), rows["action"]
    items = [item for item in rows["item_id"] if item is not None]
    return {"user_id": ctx.key[0], "window_start_ms": ctx.window_start_ms, "window_end_ms": ctx.window_end_ms,
            "event_count": len(rows), "item_id_sum": sum(items) if items else None,
            "first_action": actions[arrival.index(min(arrival))], "last_action": actions[arrival.index(max(arrival))],
            "watermark_ms": ctx.watermark_ms}


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-data job's window function over the rows each window counted (on time and late).

    Context per window: the user, the window bounds and the latest watermark
    any of its rows met.
    """
    counted = late_job.classified_events(spark, data_dir).where(F.col("status") != "too_late") \
        .select("user_id", "item_id", "action", "ts", "record_ms", "partition", "offset", "wm_before_ms")
    return cb.apply_window_function(counted, ["user_id"], "ts", late_job.WINDOW_MS, window_summary,
                                    WINDOW_SUMMARY_SCHEMA, watermark_col="wm_before_ms")


# --- co-group function ---------------------------------------------------------------

PAIR_SUMMARY_SCHEMA = ("key string, window_start_ms bigint, left_count bigint, right_count bigint, "
                       "left_sum bigint, right_sum bigint, pair_count bigint")


def pair_summary(key: str | None, window_start_ms: int, left: cb.Rows, right: cb.Rows) -> dict:
    """Per key and window: rows and sums of each side, and how many left-right pairs they form."""
    def total(side: cb.Rows) -> int | None:
        values = [value for value in side["value"] if value is not None]
        return sum(values) if values else None

    return {"key": key, "window_start_ms": window_start_ms, "left_count": len(left),
            "right_count": len(right), "left_sum": total(left), "right_sum": total(right),
            "pair_count": len(left) * len(right)}


def custom_cogroup_function(spark: SparkSession, data_dir: str, window_ms: int = 20) -> DataFrame:
    """A function called once per key and 20 ms arrival window with the left and right tuples."""
    left = tables.keyed_tuples(spark, data_dir, "left").select("key", "value", "arrival_ms")
    right = tables.keyed_tuples(spark, data_dir, "right").select("key", "value", "arrival_ms")
    return cb.cogroup_windows(left, right, "key", "arrival_ms", window_ms, pair_summary, PAIR_SUMMARY_SCHEMA)


# --- reduce function -------------------------------------------------------------------

EVENT_FIELDS = ["item_id", "category", "client_ip", "action", "ts"]


def latest_known(so_far: dict, event: dict) -> dict:
    """The next event, with what it does not say taken from the events before it."""
    return {field: so_far[field] if value is None else value for field, value in event.items()}


def custom_reduce_function(spark: SparkSession, data_dir: str,
                           fn: Callable[[dict, dict], dict] = latest_known) -> DataFrame:
    """The events of each user and 4 s window folded pairwise, in arrival order, into one event.

    ``fn`` takes the event so far and the next one and returns one event.  By default each field
    holds the window's last known value, which gives one complete event per user
    and window where clients leave out fields that did not change.
    """
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True)
    return cb.reduce_windows(events, ["user_id"], "ts", late_job.WINDOW_MS, ["record_ms", *rec.RECORD_KEY],
                             EVENT_FIELDS, fn)


CUSTOM_REDUCE_FUNCTION_SQL = f"""
SELECT user_id, ts - (ts % 4000 + 4000) % 4000 AS window_start_ms, ts - (ts % 4000 + 4000) % 4000 + 4000 AS window_end_ms,
       last(item_id ORDER BY record_ms, topic, "partition", "offset") FILTER (WHERE item_id IS NOT NULL) AS item_id,
       last(category ORDER BY record_ms, topic, "partition", "offset") FILTER (WHERE category IS NOT NULL) AS category,
       last(client_ip ORDER BY record_ms, topic, "partition", "offset") FILTER (WHERE client_ip IS NOT NULL) AS client_ip,
       last(action ORDER BY record_ms, topic, "partition", "offset") FILTER (WHERE action IS NOT NULL) AS action,
       last(ts ORDER BY record_ms, topic, "partition", "offset") AS ts
FROM ({VALID_EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
"""


# --- mergeable accumulator -----------------------------------------------------------

class CountAndSpan(cb.Accumulator):
    """Counts events and tracks the earliest and latest event time."""

    def create(self):
        return (0, None, None)

    def add(self, acc, rows):
        n, lo, hi = acc
        ts = rows["ts"]
        lo2, hi2 = int(ts.min()), int(ts.max())
        return (n + len(rows), lo2 if lo is None else min(lo, lo2), hi2 if hi is None else max(hi, hi2))

    def merge(self, a, b):
        def pick(f, x, y):
            return y if x is None else x if y is None else f(x, y)
        return (a[0] + b[0], pick(min, a[1], b[1]), pick(max, a[2], b[2]))

    def finish(self, acc):
        return acc

    def add_grouped(self, batch, keys):
        stats = batch.groupby(keys, dropna=False, sort=False)["ts"].agg(["count", "min", "max"])
        return {cb._norm_key(k): (int(n), int(lo), int(hi))
                for k, n, lo, hi in zip(stats.index, stats["count"], stats["min"], stats["max"])}


ACCUMULATED_SCHEMA = "user_id int, window_start_ms bigint, event_count bigint, first_ts bigint, last_ts bigint"


def custom_aggregate_function(spark: SparkSession, data_dir: str, size_ms: int = 4000) -> DataFrame:
    """Events per user per 4 s event-time window through a user accumulator (create, add, merge, finish)."""
    events = rec.valid_events(tables.broker_records(spark, data_dir), require_ts=True) \
        .select("user_id", "ts", (F.col("ts") - F.pmod("ts", F.lit(int(size_ms)))).alias("window_start_ms"))
    out = cb.aggregate_with(events, ["user_id", "window_start_ms"], CountAndSpan(), ACCUMULATED_SCHEMA)
    return out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(int(size_ms)))


# --- per-partition resource ----------------------------------------------------------

ENRICHED_SCHEMA = "seq bigint, key string, value int, attr_id bigint, attr_value int"


class AttributeLookup:
    """A per-task resource: reads the attributes of given keys from the dimension, standing in for a connection."""

    def __init__(self, path: str):
        import pyarrow.dataset as ds
        self.table = ds.dataset(path, format="parquet")

    def attributes(self, keys: list[str]) -> dict[str, pd.DataFrame]:
        import pyarrow.dataset as ds
        found = self.table.to_table(columns=["key", "attr_id", "attr_value"], filter=ds.field("key").isin(keys)).to_pandas()
        return {k: g[["attr_id", "attr_value"]] for k, g in found.groupby("key", sort=False)}

    def close(self) -> None:
        self.table = None


def expand_with_attributes(lookup: AttributeLookup, rows: pd.DataFrame) -> pd.DataFrame:
    """Each fact row becomes one row per dimension row of its key (none if the key has none)."""
    parts = []
    rows = rows[rows["key"].notna()]
    by_key = lookup.attributes(rows["key"].unique().tolist()) if len(rows) else {}
    for key, group in rows.groupby("key", sort=False):
        attrs = by_key.get(key)
        if attrs is not None:
            parts.append(group[["seq", "key", "value"]].merge(attrs, how="cross"))
    if not parts:
        return pd.DataFrame(columns=["seq", "key", "value", "attr_id", "attr_value"])
    out = pd.concat(parts, ignore_index=True)
    out["value"] = out["value"].astype("Int32")
    out["attr_value"] = out["attr_value"].astype("Int32")
    return out


def custom_flat_map_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left tuples expanded by a per-partition dimension lookup opened and closed around each task.

    Tuples are partitioned by key, and each batch reads only the attributes of
    its own keys, so the dimension may be of any size.
    """
    path = tables.table_path(data_dir, tables.KEY_ATTRIBUTES)
    facts = tables.keyed_tuples(spark, data_dir, "left").select("seq", "key", "value").repartition("key")
    return cb.flat_map_with_resource(facts, lambda: AttributeLookup(path), expand_with_attributes,
                                     lambda lookup: lookup.close(), ENRICHED_SCHEMA)


# --- custom source ----------------------------------------------------------------------

def custom_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All keyed tuples read through the user-written row-group source, one partition per row group."""
    custom_source.register(spark)
    return spark.read.format(custom_source.SOURCE_NAME) \
        .option("path", tables.table_path(data_dir, tables.KEYED_TUPLES)).load()
