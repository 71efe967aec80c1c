"""The event codec: validity reasons, exact field values and the encode round trip."""

from __future__ import annotations

import json

import pytest

from eventflow.functions.codec import event_json, with_decoded_event

# Made-up record values covering each validity rule.
CASES = [
    (b'{"action":"click","category":"c1","itemId":7,"ts":1660750589948,"userId":2}', None),
    (b'{"userId":1,"extra":{"deep":[1,2]},"sdk":"x"}', None),
    (b'  {"ts":null,"category":"C\xef\xbc\x91 "}', None),
    (b'{"UserId":3}', None),
    (b'{"userId":"1"}', "type"),
    (b'{"itemId":1.5}', "type"),
    (b'{"itemId":2.0}', "type"),
    (b'{"ts":1e3}', "type"),
    (b'{"userId":2147483648}', "type"),
    (b'{"userId":-2147483648}', None),
    (b'{"category":5}', "type"),
    (b'{"action":null,"clientIp":["a"]}', "type"),
    (b'[1,2,3]', "malformed"),
    (b'null', "malformed"),
    (b'ping', "malformed"),
    (b'', "malformed"),
    (b'{"a":1', "malformed"),
    (b'{"ts":1}x', "malformed"),
    (b'{"ts":1}] junk', "malformed"),
    (b'{"ts":1},"x"', "malformed"),
    (b'{"ts":1},{"ts":2}', "malformed"),
    (b"{'ts':1}", "malformed"),
    (b'{"userId":\xff}', "malformed"),
    (b'{"ts":1,"x":1,"x":2}', None),
    (b'{"ts":1,"trace":{"line":1,"line":2}}', None),
    (b'{"ts":1,"ts":2}', None),
    (b'{}', None),
    (None, "null"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, bytearray(v) if v is not None else None) for i, (v, _) in enumerate(CASES)],
                               "i int, value binary")
    return {r["i"]: r for r in with_decoded_event(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(decoded, i):
    assert decoded[i]["reason"] == CASES[i][1]


def test_values_are_exact(decoded):
    first = decoded[0]
    assert (first["user_id"], first["item_id"], first["category"], first["action"], first["ts"]) == \
        (2, 7, "c1", "click", 1660750589948)
    assert decoded[2]["category"] == "C１ " and decoded[2]["ts"] is None
    assert decoded[3]["user_id"] is None
    assert decoded[4]["user_id"] is None
    repeats = [i for i, (value, _) in enumerate(CASES) if value and value.startswith(b'{"ts":1,')]
    assert [decoded[i]["ts"] for i in repeats] == [1, 1, 2]


def test_encode_leaves_out_nulls_and_round_trips(spark, decoded):
    rows = [decoded[i] for i, (_, reason) in enumerate(CASES) if reason is None]
    df = spark.createDataFrame([(r["user_id"], r["item_id"], r["category"], r["client_ip"], r["action"], r["ts"])
                                for r in rows],
                               "user_id int, item_id int, category string, client_ip string, action string, ts bigint")
    texts = [r[0] for r in df.select(event_json()).collect()]
    assert "{}" in texts
    for t, r in zip(texts, rows):
        obj = json.loads(t)
        assert all(v is not None for v in obj.values())
        assert obj.get("userId") == r["user_id"] and obj.get("ts") == r["ts"]
