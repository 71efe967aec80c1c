"""Jobs over the two keyed tuple feeds (``keyed_tuples``: left and right).

Arrival order is ``(arrival_ms, seq)``.  Keys compare exactly; NULL is one
key for groupings and never matches in joins.  Sums are 64-bit.  Operators
needing arrival order use the two-level scan, whose block width is derived
from ``rows_per_block``.  ``*_SQL`` constants state each result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import joins, routing, triggers
from eventflow.operators.ordering import DEFAULT_ROWS_PER_BLOCK, Prefix, even_blocks, prefix_scan, ranked
from eventflow.operators.windows import with_window
from eventflow.sources import tables

ARRIVAL = ["arrival_ms", "seq"]


def _arrival_block(df: DataFrame, rows_per_block: int):
    return even_blocks(df, "arrival_ms", rows_per_block)


def _ranked(df: DataFrame, keys: list[str], rows_per_block: int) -> DataFrame:
    return ranked(df, keys, ARRIVAL, _arrival_block(df, rows_per_block))


# --- union and keyed sums -------------------------------------------------------

def union_keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of both feeds (schemas checked), then one total and row count per key."""
    left = tables.keyed_tuples(spark, data_dir, "left")
    right = tables.keyed_tuples(spark, data_dir, "right")
    merged = routing.checked_union(left, right)
    return merged.groupBy("key").agg(triggers.long_sum("value").alias("total"),
                                     F.count(F.lit(1)).alias("row_count"))


UNION_KEYED_SUM_SQL = """
SELECT key, sum(value::BIGINT) AS total, count(*) AS row_count FROM keyed_tuples GROUP BY key
"""


def keyed_running_sum(spark: SparkSession, data_dir: str,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """After each row, the running 64-bit total of its key, as an unbounded keyed sum emits it."""
    df = tables.keyed_tuples(spark, data_dir).select("seq", "key", "value", "arrival_ms")
    scanned = prefix_scan(df, ["key"], ARRIVAL, _arrival_block(df, rows_per_block),
                          [Prefix("running_total", "sum", F.col("value").cast("bigint"))])
    return scanned.select("seq", "key", "value", "running_total")


KEYED_RUNNING_SUM_SQL = """
SELECT seq, key, value, sum(value::BIGINT) OVER (PARTITION BY key ORDER BY arrival_ms, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM keyed_tuples
"""


# --- count triggers and count windows -------------------------------------------

def count_trigger_accumulating(spark: SparkSession, data_dir: str, every: int = 2,
                               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every ``every`` rows of a key, the running sum of all its rows so far."""
    df = tables.keyed_tuples(spark, data_dir).select("seq", "key", "value", "arrival_ms")
    return triggers.accumulating_trigger(df, ["key"], ARRIVAL, _arrival_block(df, rows_per_block),
                                         "value", every)


COUNT_TRIGGER_ACCUMULATING_SQL = """
SELECT key, rn, total FROM (
  SELECT key, row_number() OVER w AS rn, sum(value::BIGINT) OVER w AS total
  FROM keyed_tuples WINDOW w AS (PARTITION BY key ORDER BY arrival_ms, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn % 2 = 0
"""


def _purging(spark: SparkSession, data_dir: str, every: int, keep: int | None,
             rows_per_block: int) -> DataFrame:
    df = tables.keyed_tuples(spark, data_dir).select("seq", "key", "value", "arrival_ms")
    wins = triggers.count_windows(_ranked(df, ["key"], rows_per_block), ["key"], every, "value",
                                  keep_last=keep)
    return wins.select("key", "rn", "total")


def count_trigger_purging(spark: SparkSession, data_dir: str, every: int = 2,
                          rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every ``every`` rows of a key, the sum of just those rows; the window is then cleared."""
    return _purging(spark, data_dir, every, None, rows_per_block)


COUNT_TRIGGER_PURGING_SQL = """
SELECT key, rn, total FROM (
  SELECT key, row_number() OVER w AS rn,
         sum(value::BIGINT) OVER (PARTITION BY key ORDER BY arrival_ms, seq
                                  ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS total
  FROM keyed_tuples WINDOW w AS (PARTITION BY key ORDER BY arrival_ms, seq))
WHERE rn % 2 = 0
"""


def count_trigger_evicting(spark: SparkSession, data_dir: str, every: int = 2, keep: int = 1,
                           rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Purging count trigger whose evictor keeps the last ``keep`` rows before summing."""
    return _purging(spark, data_dir, every, keep, rows_per_block)


COUNT_TRIGGER_EVICTING_SQL = """
SELECT key, rn, total FROM (
  SELECT key, row_number() OVER (PARTITION BY key ORDER BY arrival_ms, seq) AS rn, value::BIGINT AS total
  FROM keyed_tuples)
WHERE rn % 2 = 0
"""


def count_window_sums(spark: SparkSession, data_dir: str, n: int = 5,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every ``n`` consecutive rows of a key form a window; only full windows are emitted."""
    df = tables.keyed_tuples(spark, data_dir).select("seq", "key", "value", "arrival_ms")
    wins = triggers.count_windows(_ranked(df, ["key"], rows_per_block), ["key"], n, "value")
    return wins.select("key", "window_index", "row_count", "total", "first_seq", "last_seq")


COUNT_WINDOW_SUMS_SQL = """
SELECT key, (rn - 1) // 5 + 1 AS window_index, count(*) AS row_count, sum(value::BIGINT) AS total,
       arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ms, seq) AS rn FROM keyed_tuples)
GROUP BY key, window_index HAVING count(*) = 5
"""


def connect_tagged_sums(spark: SparkSession, data_dir: str, left_n: int = 1, right_n: int = 2,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Connected feeds: left summed in count windows of 1 ('input'), right of 2 ('input2')."""
    out = []
    for source, n, tag in (("left", left_n, "input"), ("right", right_n, "input2")):
        df = tables.keyed_tuples(spark, data_dir, source).select("seq", "key", "value", "arrival_ms")
        wins = triggers.count_windows(_ranked(df, ["key"], rows_per_block), ["key"], n, "value")
        out.append(wins.select(F.lit(tag).alias("tag"), "key", "window_index", "total", "last_seq"))
    return out[0].unionByName(out[1])


CONNECT_TAGGED_SUMS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY source, key ORDER BY arrival_ms, seq) AS rn
           FROM keyed_tuples)
SELECT 'input' AS tag, key, rn AS window_index, value::BIGINT AS total, seq AS last_seq
FROM r WHERE source = 'left'
UNION ALL
SELECT 'input2', key, (rn - 1) // 2 + 1 AS w, sum(value::BIGINT), arg_max(seq, rn)
FROM r WHERE source = 'right' GROUP BY key, w HAVING count(*) = 2
"""


# --- connected streams with shared state (as-of in arrival order) ----------------

def with_latest_right(df: DataFrame, ttl_ms: int | None = None,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Each left row of ``df`` with the latest right row of its key that arrived before it, if younger than ``ttl_ms``."""
    right_row = F.when(F.col("source") == "right", F.struct(
        F.col("arrival_ms").alias("a"), F.col("seq").alias("s"), F.col("value").alias("v")))
    scanned = prefix_scan(df.withColumn("_right", right_row), ["key"], ARRIVAL,
                          _arrival_block(df, rows_per_block),
                          [Prefix("_latest", "max", "_right", inclusive=False)])
    live = F.col("key").isNotNull() & F.col("_latest").isNotNull()
    if ttl_ms is not None:
        live = live & (F.col("arrival_ms") - F.col("_latest")["a"] < F.lit(int(ttl_ms)))
    return (scanned.where(F.col("source") == "left")
            .select("seq", "key", "value",
                    F.when(live, F.col("_latest")["s"]).alias("right_seq"),
                    F.when(live, F.col("_latest")["v"]).alias("right_value"),
                    F.when(live, F.col("_latest")["a"]).alias("right_arrival_ms")))


def _connect_latest(spark: SparkSession, data_dir: str, ttl_ms: int | None,
                    rows_per_block: int) -> DataFrame:
    df = tables.keyed_tuples(spark, data_dir).select("seq", "source", "key", "value", "arrival_ms")
    return with_latest_right(df, ttl_ms, rows_per_block)


def connect_latest(spark: SparkSession, data_dir: str,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Each left tuple with the latest right tuple of its key that arrived before it."""
    return _connect_latest(spark, data_dir, None, rows_per_block)


def connect_latest_ttl(spark: SparkSession, data_dir: str, ttl_ms: int = 60_000,
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """As connect_latest, but the stored right tuple expires ``ttl_ms`` after it arrived."""
    return _connect_latest(spark, data_dir, ttl_ms, rows_per_block)


_CONNECT_LATEST_BASE = """
WITH m AS (
  SELECT *, max(CASE WHEN source = 'right' THEN struct_pack(a := arrival_ms, s := seq, v := value) END)
         OVER (PARTITION BY key ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
  FROM keyed_tuples)
SELECT seq, key, value,
  CASE WHEN {live} THEN r.s END AS right_seq, CASE WHEN {live} THEN r.v END AS right_value,
  CASE WHEN {live} THEN r.a END AS right_arrival_ms
FROM m WHERE source = 'left'
"""
CONNECT_LATEST_SQL = _CONNECT_LATEST_BASE.format(live="key IS NOT NULL AND r IS NOT NULL")
CONNECT_LATEST_TTL_SQL = _CONNECT_LATEST_BASE.format(
    live="key IS NOT NULL AND r IS NOT NULL AND arrival_ms - r.a < 60000")


# --- window joins, co-group, dimension and interval joins -------------------------

def _side(spark: SparkSession, data_dir: str, source: str, prefix: str, window_ms: int) -> DataFrame:
    df = tables.keyed_tuples(spark, data_dir, source).select("seq", "key", "value", "arrival_ms")
    df = with_window(df, "arrival_ms", window_ms, start="window_start_ms", end=None)
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def window_join(spark: SparkSession, data_dir: str, window_ms: int = 20) -> DataFrame:
    """Pairs of left and right tuples of one key arriving in the same tumbling window."""
    left = _side(spark, data_dir, "left", "l_", window_ms)
    right = _side(spark, data_dir, "right", "r_", window_ms)
    cond = (F.col("l_key") == F.col("r_key")) & (F.col("l_window_start_ms") == F.col("r_window_start_ms"))
    return left.join(right, cond, "inner").select(
        F.col("l_key").alias("key"), F.col("l_window_start_ms").alias("window_start_ms"),
        F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
        F.col("l_value").alias("left_value"), F.col("r_value").alias("right_value"))


_WINDOWED_SIDES_SQL = """
WITH l AS (SELECT *, arrival_ms - (arrival_ms % 20 + 20) % 20 AS w FROM keyed_tuples WHERE source = 'left'),
     r AS (SELECT *, arrival_ms - (arrival_ms % 20 + 20) % 20 AS w FROM keyed_tuples WHERE source = 'right')
"""

WINDOW_JOIN_SQL = _WINDOWED_SIDES_SQL + """
SELECT l.key, l.w AS window_start_ms, l.seq AS left_seq, r.seq AS right_seq, l.value AS left_value,
       r.value AS right_value
FROM l JOIN r ON l.key = r.key AND l.w = r.w
"""


def window_outer_join(spark: SparkSession, data_dir: str, window_ms: int = 20) -> DataFrame:
    """Matched pairs plus every left or right tuple without a partner in its window."""
    left = _side(spark, data_dir, "left", "l_", window_ms)
    right = _side(spark, data_dir, "right", "r_", window_ms)
    cond = (F.col("l_key") == F.col("r_key")) & (F.col("l_window_start_ms") == F.col("r_window_start_ms"))
    return left.join(right, cond, "full_outer").select(
        F.coalesce("l_key", "r_key").alias("key"),
        F.coalesce("l_window_start_ms", "r_window_start_ms").alias("window_start_ms"),
        F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
        F.col("l_value").alias("left_value"), F.col("r_value").alias("right_value"))


WINDOW_OUTER_JOIN_SQL = _WINDOWED_SIDES_SQL + """
SELECT coalesce(l.key, r.key) AS key, coalesce(l.w, r.w) AS window_start_ms, l.seq AS left_seq,
       r.seq AS right_seq, l.value AS left_value, r.value AS right_value
FROM l FULL OUTER JOIN r ON l.key = r.key AND l.w = r.w
"""


def cogrouped(df: DataFrame) -> DataFrame:
    """Per key and ``window_start_ms``, the left and right values in arrival order (either may be empty)."""
    item = F.struct("arrival_ms", "seq", "value")

    def side(name: str):
        return F.sort_array(F.collect_list(F.when(F.col("source") == name, item)))["value"]

    return df.groupBy("key", "window_start_ms").agg(
        side("left").alias("left_values"), side("right").alias("right_values"))


def window_cogroup(spark: SparkSession, data_dir: str, window_ms: int = 20) -> DataFrame:
    """Per key and window, the left and right values in arrival order (either may be empty)."""
    df = tables.keyed_tuples(spark, data_dir).select("seq", "source", "key", "value", "arrival_ms")
    return cogrouped(with_window(df, "arrival_ms", window_ms, end=None))


WINDOW_COGROUP_SQL = """
SELECT key, arrival_ms - (arrival_ms % 20 + 20) % 20 AS window_start_ms,
       coalesce(list(value ORDER BY arrival_ms, seq) FILTER (WHERE source = 'left'), []) AS left_values,
       coalesce(list(value ORDER BY arrival_ms, seq) FILTER (WHERE source = 'right'), []) AS right_values
FROM keyed_tuples GROUP BY ALL
"""


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left tuples enriched with every key_attributes row of the same key (inner)."""
    facts = tables.keyed_tuples(spark, data_dir, "left").select("seq", "key", "value")
    dim = tables.key_attributes(spark, data_dir).select(
        F.col("key").alias("_dim_key"), "attr_id", "attr_value")
    joined = joins.dimension_join(facts, dim, F.col("key") == F.col("_dim_key"))
    return joined.select("seq", "key", "value", "attr_id", "attr_value")


DIMENSION_JOIN_SQL = """
SELECT t.seq, t.key, t.value, a.attr_id, a.attr_value
FROM keyed_tuples t JOIN key_attributes a ON t.key = a.key WHERE t.source = 'left'
"""


def _interval(spark: SparkSession, data_dir: str, lower: int, upper: int, lower_inclusive: bool,
              upper_inclusive: bool) -> DataFrame:
    def side(source: str, p: str) -> DataFrame:
        df = tables.keyed_tuples(spark, data_dir, source).where(
            F.col("key").isNotNull() & F.col("event_ms").isNotNull())
        return df.select(*[F.col(c).alias(p + c) for c in ("seq", "key", "value", "event_ms")])

    joined = joins.interval_join(side("left", "l_"), side("right", "r_"), "l_key", "r_key",
                                 "l_event_ms", "r_event_ms", lower, upper, lower_inclusive, upper_inclusive)
    return joined.select(
        F.col("l_key").alias("key"), F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
        F.col("l_value").alias("left_value"), F.col("r_value").alias("right_value"),
        F.col("l_event_ms").alias("left_event_ms"), F.col("r_event_ms").alias("right_event_ms"),
        F.greatest("l_event_ms", "r_event_ms").alias("out_ms"))


def interval_join_exclusive(spark: SparkSession, data_dir: str, lower_ms: int = -20,
                            upper_ms: int = 2) -> DataFrame:
    """Left and right tuples of a key with left - 20 ms < right < left + 2 ms (event time)."""
    return _interval(spark, data_dir, lower_ms, upper_ms, False, False)


def interval_join_inclusive(spark: SparkSession, data_dir: str, lower_ms: int = -2,
                            upper_ms: int = 2) -> DataFrame:
    """Left and right tuples of a key at most 2 ms apart in event time, bounds included."""
    return _interval(spark, data_dir, lower_ms, upper_ms, True, True)


_INTERVAL_SQL = """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.value AS left_value, r.value AS right_value,
       l.event_ms AS left_event_ms, r.event_ms AS right_event_ms, greatest(l.event_ms, r.event_ms) AS out_ms
FROM keyed_tuples l JOIN keyed_tuples r ON l.key = r.key AND {cond}
WHERE l.source = 'left' AND r.source = 'right'
"""
INTERVAL_JOIN_EXCLUSIVE_SQL = _INTERVAL_SQL.format(
    cond="r.event_ms > l.event_ms - 20 AND r.event_ms < l.event_ms + 2")
INTERVAL_JOIN_INCLUSIVE_SQL = _INTERVAL_SQL.format(
    cond="r.event_ms >= l.event_ms - 2 AND r.event_ms <= l.event_ms + 2")


# --- continuous trigger ----------------------------------------------------------

def _continuous(spark: SparkSession, data_dir: str, size_ms: int, interval_ms: int, as_of: bool) -> DataFrame:
    df = tables.keyed_tuples(spark, data_dir).where(F.col("event_ms").isNotNull()) \
        .select("seq", "key", "event_ms", "arrival_ms")
    df = with_window(df, "event_ms", size_ms, end=None)
    grouped = df.groupBy("key", "window_start_ms").agg(
        F.sort_array(F.collect_list(F.struct("arrival_ms", "seq", "event_ms"))).alias("_rows"))
    first_ms = F.col("_rows")[0]["event_ms"]
    fires = triggers.continuous_fire_times(first_ms, F.col("window_start_ms"), size_ms, interval_ms)
    out = grouped.select("key", "window_start_ms",
                         (F.col("window_start_ms") + F.lit(int(size_ms))).alias("window_end_ms"),
                         F.col("_rows")["event_ms"].alias("_times"),
                         F.posexplode(fires).alias("_pos", "fire_ms"))
    times = F.filter("_times", lambda t: t <= F.col("fire_ms")) if as_of else F.col("_times")
    return out.select("key", "window_start_ms", "window_end_ms", "fire_ms",
                      (F.col("_pos") + 1).cast("int").alias("fire_index"), times.alias("event_times"))


def continuous_trigger_lists(spark: SparkSession, data_dir: str, size_ms: int = 5,
                             interval_ms: int = 2) -> DataFrame:
    """Event-time windows per key firing every ``interval_ms`` and at their end, with full lists."""
    return _continuous(spark, data_dir, size_ms, interval_ms, as_of=False)


def continuous_trigger_as_of(spark: SparkSession, data_dir: str, size_ms: int = 5,
                             interval_ms: int = 2) -> DataFrame:
    """As continuous_trigger_lists, each firing listing only times not later than it."""
    return _continuous(spark, data_dir, size_ms, interval_ms, as_of=True)


_CONTINUOUS_SQL = """
WITH g AS (
  SELECT key, event_ms - (event_ms % 5 + 5) % 5 AS s,
         list(event_ms ORDER BY arrival_ms, seq) AS times,
         arg_min(event_ms, (arrival_ms, seq)) AS f
  FROM keyed_tuples WHERE event_ms IS NOT NULL GROUP BY ALL),
fires AS (
  SELECT key, s, times, unnest(list_concat(
     CASE WHEN f - (f % 2 + 2) % 2 + 2 <= s + 3 THEN range(f - (f % 2 + 2) % 2 + 2, s + 4, 2) ELSE [] END,
     [s + 4])) AS fire_ms
  FROM g)
SELECT key, s AS window_start_ms, s + 5 AS window_end_ms, fire_ms,
       CAST(row_number() OVER (PARTITION BY key, s ORDER BY fire_ms) AS INTEGER) AS fire_index,
       {times} AS event_times
FROM fires
"""
CONTINUOUS_TRIGGER_LISTS_SQL = _CONTINUOUS_SQL.format(times="times")
CONTINUOUS_TRIGGER_AS_OF_SQL = _CONTINUOUS_SQL.format(times="list_filter(times, lambda t: t <= fire_ms)")


# --- replication, counters, custom partitioning ------------------------------------

def broadcast_pair_sums(spark: SparkSession, data_dir: str, replicas: int = 4,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Copy each left value to ``replicas`` tasks, then sum consecutive pairs in global order.

    The rows after the copy are counted in the named counter 'num-lines'
    (available on the returned frame's ``observation`` attribute after an action).
    """
    left = tables.keyed_tuples(spark, data_dir, "left").select("seq", "value", "arrival_ms")
    copies, obs = routing.named_counters(routing.replicate(left, replicas), "num-lines",
                                         {"num-lines": F.count(F.lit(1))})
    block = _arrival_block(left, max(1, rows_per_block // max(1, replicas)))
    ranked_rows = ranked(copies, [], ["arrival_ms", "seq", "replica"], block)
    pairs = ranked_rows.withColumn("pair_index", ((F.col("rn") + 1) / 2).cast("bigint"))
    out = pairs.groupBy("pair_index").agg(
        F.min_by("seq", "rn").alias("first_seq"), F.min_by("replica", "rn").cast("int").alias("first_replica"),
        triggers.long_sum("value").alias("total"))
    out.observation = obs
    return out


BROADCAST_PAIR_SUMS_SQL = """
WITH c AS (SELECT t.seq, t.value, t.arrival_ms, r.replica FROM keyed_tuples t,
           (SELECT range AS replica FROM range(4)) r WHERE t.source = 'left'),
n AS (SELECT *, row_number() OVER (ORDER BY arrival_ms, seq, replica) AS rn FROM c)
SELECT (rn + 1) // 2 AS pair_index, arg_min(seq, rn) AS first_seq,
       CAST(arg_min(replica, rn) AS INTEGER) AS first_replica, sum(value::BIGINT) AS total
FROM n GROUP BY pair_index
"""


def named_counter_lines(spark: SparkSession, data_dir: str, replicas: int = 4) -> DataFrame:
    """Copy every tuple to ``replicas`` tasks and count the copies in the named counter 'num-lines'.

    Runs the job, then reports the merged counter as one row.
    """
    rows = tables.keyed_tuples(spark, data_dir).select("seq")
    copies, obs = routing.named_counters(routing.replicate(rows, replicas), "num-lines",
                                         {"num-lines": F.count(F.lit(1))})
    copies.write.format("noop").mode("overwrite").save()
    return routing.counters_frame(spark, {"num-lines": obs.get["num-lines"]})


NAMED_COUNTER_LINES_SQL = """
SELECT 'num-lines' AS counter_name, 4 * count(*) AS counter_value FROM keyed_tuples
"""


def custom_partition_parity(spark: SparkSession, data_dir: str, num_partitions: int = 2) -> DataFrame:
    """Left tuples placed in partition 0 (even value) or 1 (odd or NULL value)."""
    left = tables.keyed_tuples(spark, data_dir, "left").select(
        "seq", "value", routing.parity_partition(F.col("value")).alias("partition_id"))
    return routing.place_by_id(left, "partition_id", num_partitions)


CUSTOM_PARTITION_PARITY_SQL = """
SELECT seq, value, CASE WHEN value % 2 = 0 THEN 0 ELSE 1 END AS partition_id
FROM keyed_tuples WHERE source = 'left'
"""
