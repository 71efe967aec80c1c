"""Kafka source options for offset ranges and streams (no broker needed)."""

from __future__ import annotations

import json

from eventflow.sources import kafka


def test_range_options_start_inclusive_stop_exclusive():
    opts = kafka.range_options("b:9092", "app.behavior.replay", {0: (0, 500), 2: (10, 500)}, {"group.id": "g"})
    assert json.loads(opts["startingOffsets"]) == {"app.behavior.replay": {"0": 0, "2": 10}}
    assert json.loads(opts["endingOffsets"]) == {"app.behavior.replay": {"0": 500, "2": 500}}
    assert json.loads(opts["assign"]) == {"app.behavior.replay": [0, 2]}
    assert opts["failOnDataLoss"] == "false" and opts["kafka.group.id"] == "g"


def test_stream_options():
    assert kafka.stream_options("b:9092", "t")["startingOffsets"] == "latest"
    opts = kafka.stream_options("b:9092", "t", {1: 7, 0: kafka.EARLIEST}, group_id="late-window-job")
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": -2, "1": 7}}
    assert opts["kafka.group.id"] == "late-window-job" and opts["subscribe"] == "t"
