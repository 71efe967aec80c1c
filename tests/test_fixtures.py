"""Known inputs and outputs of the keyed-stream jobs, on small tables each test builds.

Each test writes the tables a job reads into its own folder, runs the job and
compares the rows as a multiset.  Rows include NULL keys, NULL values,
negative values and ties where the rule has to decide.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventflow.operators import joins
from eventflow.plans import lateness, text, tuples
from tests.conftest import rows_of, write_table

TUPLES = "seq bigint, source string, key string, value int, event_ms bigint, arrival_ms bigint"
BASE = 1_700_000_000_000


def _tuples(spark, folder, left, right, arrival=None):
    """left/right: lists of (key, value); seq numbers follow the listed order."""
    rows, seq = [], 0
    for source, items in (("left", left), ("right", right)):
        for key, value in items:
            seq += 1
            t = BASE + (arrival(seq) if arrival else 0)
            rows.append((seq, source, key, value, t, t))
    write_table(spark, folder, "keyed_tuples", rows, TUPLES)


FOO_BAR = ["foo", "bar", "bar", "bar", "foo", "bar", "foo", "foo", "bar", "foo", "foo"]


def test_union_keyed_sum(spark, table_dir):
    _tuples(spark, table_dir, [(k, 1) for k in "foo bar bar bar foo".split()],
            [(k, 1) for k in "bar foo foo bar foo foo".split()])
    assert rows_of(tuples.union_keyed_sum(spark, table_dir)) == [("bar", 5, 5), ("foo", 6, 6)]


def test_union_keeps_null_and_wide_values(spark, table_dir):
    _tuples(spark, table_dir, [(None, 2_147_483_647), ("a", None), ("A", 1)],
            [(None, 2_147_483_647), ("a", None), (" a", 2)])
    assert rows_of(tuples.union_keyed_sum(spark, table_dir)) == sorted(
        [(None, 4_294_967_294, 2), ("a", None, 2), ("A", 1, 1), (" a", 2, 1)], key=repr)


def test_window_join_cogroup_and_dimension(spark, table_dir):
    _tuples(spark, table_dir, [("foo", 1), ("bar", 2), ("foo", 3)],
            [("bar", 12), ("foo", 13), ("foo", 14), ("bar", 15)])
    pairs = {(r["key"], r["left_value"], r["right_value"]) for r in tuples.window_join(spark, table_dir).collect()}
    assert pairs == {("foo", 1, 13), ("foo", 1, 14), ("foo", 3, 13), ("foo", 3, 14), ("bar", 2, 12), ("bar", 2, 15)}
    groups = {r["key"]: (r["left_values"], r["right_values"])
              for r in tuples.window_cogroup(spark, table_dir).collect()}
    assert groups == {"foo": ([1, 3], [13, 14]), "bar": ([2], [12, 15])}
    write_table(spark, table_dir, "key_attributes",
                [(1, "foo", 11, 0), (2, "bar", 12, 0), (3, "foo", 13, 0)],
                "attr_id bigint, key string, attr_value int, loaded_ms bigint")
    dim = {(r["key"], r["value"], r["attr_value"]) for r in tuples.dimension_join(spark, table_dir).collect()}
    assert dim == {("bar", 2, 12), ("foo", 1, 11), ("foo", 1, 13), ("foo", 3, 11), ("foo", 3, 13)}


def test_one_sided_cogroup_and_outer_join(spark, table_dir):
    _tuples(spark, table_dir, [("only-left", 1), (None, 2)], [("only-right", 3), (None, 4)])
    groups = {(r["key"], tuple(r["left_values"]), tuple(r["right_values"]))
              for r in tuples.window_cogroup(spark, table_dir).collect()}
    assert groups == {("only-left", (1,), ()), ("only-right", (), (3,)), (None, (2,), (4,))}
    outer = tuples.window_outer_join(spark, table_dir).collect()
    assert len(outer) == 4 and all(r["left_seq"] is None or r["right_seq"] is None for r in outer)


def test_connect_tagged_sums(spark, table_dir):
    _tuples(spark, table_dir, [("foo", 1), ("foo", 3), ("bar", 2)],
            [("bar", 12), ("foo", 13), ("foo", 14), ("bar", 15)], arrival=lambda s: s)
    got = {(r["key"], r["total"], r["tag"]) for r in tuples.connect_tagged_sums(spark, table_dir).collect()}
    assert got == {("bar", 2, "input"), ("bar", 27, "input2"), ("foo", 1, "input"), ("foo", 3, "input"),
                   ("foo", 27, "input2")}


def _count_trigger_table(spark, folder, value_is_seq=False):
    rows = [(i + 1, "left", k, (i + 1) if value_is_seq else 1, BASE + i, BASE + i) for i, k in enumerate(FOO_BAR)]
    write_table(spark, folder, "keyed_tuples", rows, TUPLES)


def _sums(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["key"], r["rn"])):
        out.setdefault(r["key"], []).append(r["total"])
    return out


def test_count_triggers(spark, table_dir):
    _count_trigger_table(spark, table_dir)
    assert _sums(tuples.count_trigger_accumulating(spark, table_dir)) == {"foo": [2, 4, 6], "bar": [2, 4]}
    assert _sums(tuples.count_trigger_purging(spark, table_dir)) == {"foo": [2, 2, 2], "bar": [2, 2]}
    assert _sums(tuples.count_trigger_evicting(spark, table_dir)) == {"foo": [1, 1, 1], "bar": [1, 1]}


def test_evictor_keeps_the_newest_row(spark, table_dir):
    _count_trigger_table(spark, table_dir, value_is_seq=True)
    assert _sums(tuples.count_trigger_evicting(spark, table_dir)) == {"foo": [5, 8, 11], "bar": [3, 6]}
    assert _sums(tuples.count_trigger_evicting(spark, table_dir, keep=2)) == \
        _sums(tuples.count_trigger_purging(spark, table_dir))


def test_continuous_trigger(spark, table_dir):
    now = 1661247865098
    rows = [(i + 1, "left", k, 1, now + i, BASE + i) for i, k in enumerate(FOO_BAR)]
    write_table(spark, table_dir, "keyed_tuples", rows, TUPLES)
    got = tuples.continuous_trigger_lists(spark, table_dir).collect()
    assert len(got) == 10
    off = 1661247865000
    fires = {}
    for r in got:
        fires.setdefault((r["key"], r["window_start_ms"] - off), []).append(r["fire_ms"] - off)
        assert r["event_times"] == sorted(r["event_times"])
    assert {k: sorted(v) for k, v in fires.items()} == {
        ("foo", 95): [99], ("bar", 95): [99], ("foo", 100): [104], ("bar", 100): [102, 104],
        ("foo", 105): [106, 108, 109], ("bar", 105): [108, 109]}
    lists = {(r["key"], r["window_start_ms"] - off): [t - off for t in r["event_times"]] for r in got}
    assert lists[("bar", 100)] == [100, 101, 103] and lists[("foo", 105)] == [105, 107, 108]
    as_of = {(r["key"], r["fire_ms"] - off): [t - off for t in r["event_times"]]
             for r in tuples.continuous_trigger_as_of(spark, table_dir).collect()}
    assert as_of[("bar", 102)] == [100, 101] and as_of[("foo", 106)] == [105]


def test_side_output_word_count(spark, table_dir):
    line = "a b dfghyr c d asdada g t a c d asdada b s a x dfghyr a c b t s asdada"
    write_table(spark, table_dir, "text_lines",
                [(1, "ingest-01", 0, line), (2, "ingest-01", 0, None), (3, "ingest-02", 0, "  \t ")],
                "line_id bigint, channel string, received_ms bigint, text string")
    got = {(r["route"], r["word"]): r["occurrences"] for r in text.side_output_word_count(spark, table_dir).collect()}
    assert got == {("main", "a"): 4, ("main", "b"): 3, ("main", "c"): 3, ("main", "d"): 2, ("main", "g"): 1,
                   ("main", "s"): 2, ("main", "t"): 2, ("main", "x"): 1,
                   ("rejected", "rejected: asdada"): 3, ("rejected", "rejected: dfghyr"): 2}


def test_tokens_split_on_non_ascii(spark, table_dir):
    write_table(spark, table_dir, "text_lines", [(1, "c", 0, "Héllo, ДОМ wörld_1 ab12 三 x")],
                "line_id bigint, channel string, received_ms bigint, text string")
    toks = [r["token"] for r in sorted(text.tokenize_lines(spark, table_dir).collect(), key=lambda r: r["position"])]
    assert toks == ["h", "llo", "w", "rld_1", "ab12", "x"]


def test_broadcast_pairs_counter_and_partitioner(spark, table_dir):
    _tuples(spark, table_dir, [(None, v) for v in [1, 3, 3, 4, 5, 6, 7, 8, 9]], [], arrival=lambda s: s)
    pairs = tuples.broadcast_pair_sums(spark, table_dir)
    got = pairs.collect()
    assert len(got) == 18 and sum(r["total"] for r in got) == 184
    assert pairs.observation.get["num-lines"] == 36
    assert tuples.named_counter_lines(spark, table_dir).collect()[0]["counter_value"] == 36
    _tuples(spark, table_dir, [(None, v) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, -3, -4, None]], [])
    placed = tuples.custom_partition_parity(spark, table_dir)
    assert placed.rdd.getNumPartitions() == 2
    by_part = placed.select("value", "partition_id", F.spark_partition_id().alias("pid")).collect()
    assert all(r["pid"] == r["partition_id"] for r in by_part)
    assert sorted(r["value"] for r in by_part if r["pid"] == 0) == [-4, 2, 4, 6, 8]


def test_interval_bounds(spark):
    left = spark.createDataFrame([("k", 100)], "lk string, lt bigint")
    right = spark.createDataFrame([("k", t) for t in (80, 81, 101, 102)], "rk string, rt bigint")

    def matched(lo_inc, hi_inc):
        out = joins.interval_join(left, right, "lk", "rk", "lt", "rt", -20, 2, lo_inc, hi_inc)
        return sorted(r["rt"] for r in out.collect())

    assert matched(False, False) == [81, 101]
    assert matched(False, True) == [81, 101, 102]
    assert matched(True, False) == [80, 81, 101]
    assert matched(True, True) == [80, 81, 101, 102]


LATE_ROWS = [(0, 1000), (0, 3999), (1, 6999), (0, 2000), (1, 7000), (0, 500), (2, 3000), (1, 11999),
             (0, 100), (1, 12000), (0, 3500)]


def _live_topic(spark, folder, rows):
    """Log records of the live topic, made up for the test: one event per (user, ts) in arrival order."""
    import datetime
    recs = []
    for i, (user, ts) in enumerate(rows):
        value = json.dumps({"userId": user, "ts": BASE + ts, "action": "click"}).encode()
        when = datetime.datetime.fromtimestamp((BASE + i) / 1000, tz=datetime.timezone.utc)
        recs.append(("app.behavior.v2", 0, i, when, 0, None, bytearray(value)))
    write_table(spark, folder, "broker_records", recs,
                "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, "
                "key binary, value binary")


def test_lateness_status_and_firings(spark, table_dir):
    _live_topic(spark, table_dir, LATE_ROWS)
    status = sorted(lateness.lateness_status(spark, table_dir).collect(), key=lambda r: r["offset"])
    assert [r["status"] for r in status] == ["on_time"] * 5 + ["late", "late", "on_time", "late", "on_time",
                                                               "too_late"]
    wm = [None if r["wm_before_ms"] is None else r["wm_before_ms"] - BASE for r in status]
    assert wm == [None, -2000, 999, 3999, 3999, 4000, 4000, 4000, 8999, 8999, 9000]
    fired = {(r["user_id"], r["window_start_ms"] - BASE, r["pane_index"]):
             (r["timing"], r["event_count"], None if r["watermark_ms"] is None else r["watermark_ms"] - BASE)
             for r in lateness.late_data_windows(spark, table_dir).collect()}
    assert fired == {
        (0, 0, 0): ("on_time", 3, 4000), (0, 0, 1): ("late", 4, 4000), (0, 0, 2): ("late", 5, 8999),
        (2, 0, 0): ("late", 1, 4000), (1, 4000, 0): ("on_time", 2, 8999),
        (1, 8000, 0): ("on_time", 1, None), (1, 12000, 0): ("on_time", 1, None)}
    final = {(r["user_id"], r["window_start_ms"] - BASE): (r["event_count"], r["pane_count"], r["last_timing"])
             for r in lateness.lateness_final(spark, table_dir).collect()}
    assert final[(0, 0)] == (5, 3, "late") and final[(2, 0)] == (1, 1, "late")
    side = lateness.late_side_output(spark, table_dir).collect()
    assert [(r["offset"], r["wm_ms"] - BASE) for r in side] == [(10, 9000)]


def test_empty_live_topic(spark, table_dir):
    _live_topic(spark, table_dir, [])
    assert lateness.late_data_windows(spark, table_dir).count() == 0


def test_window_reduce_folds_in_arrival_order(spark):
    from eventflow.operators.windows import window_reduce
    rows = [("a", 10, 3, 1), ("a", 11, 1, 2), ("a", 12, 2, 3), ("b", 10, None, 4), ("b", 20, 5, 5)]
    df = spark.createDataFrame(rows, "k string, t bigint, v int, seq bigint")
    # Fold a*10 + b keeps the order visible: 3, 1, 2 -> 312.
    got = window_reduce(df, ["k"], "t", 100, "v", ["t", "seq"],
                        lambda acc, x: acc * 10 + x, lambda acc: acc + 0).collect()
    assert {(r["k"], r["result"]) for r in got} == {("a", 312), ("b", None)}
