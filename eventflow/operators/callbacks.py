"""User-supplied functions run per window, per co-group, per accumulator and per partition.

These are the slow path, for logic with no column expression; the data is
still partitioned and shuffled by Spark and handed to Python in Arrow batches:

* :func:`apply_window_function` - a function over all rows of each key and
  tumbling window, with key, window bounds and watermark as context.
* :func:`cogroup_windows` - a function called once per key and window with the
  left and the right rows, either possibly empty.
* :func:`reduce_windows` - a function of two rows folds each key and window in
  order; only the result so far is held, never the window's rows.
* :func:`aggregate_with` - an incremental aggregation with a mergeable
  accumulator: partial accumulators per stretch of the input, one shuffle and
  sort of the partials, then merge and finish per key.  A hot key costs one
  partial per stretch, not its rows, and memory does not grow with the keys.
* :func:`flat_map_with_resource` - a per-partition function that opens a
  resource, expands each row into rows and closes the resource
  (``mapInPandas`` with ``try`` / ``finally``).

Grouped functions run as ``repartition(keys)`` + ``sortWithinPartitions`` +
``mapInArrow``: Spark shuffles and sorts, and Python is entered once per
partition rather than once per group.  Windows are often many and small, so a
group is a slice of plain lists (:class:`Rows`); a pandas frame for each would
take longer than most functions.
"""

from __future__ import annotations

import math
import pickle
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship these functions to executors by value, so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Results of many small groups are handed back to Spark in batches of this many rows.
OUTPUT_BATCH_ROWS = 10_000
# Partial accumulators that a task holds before it hands them on.
HELD_PARTIALS = 50_000


def _norm_key(k) -> tuple:
    k = k if isinstance(k, tuple) else (k,)
    return tuple(None if pd.isna(x) else x for x in k)


def _values(column: pa.Array) -> list:
    """The column as a list, with None for missing values."""
    kind = column.type
    if pa.types.is_string(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not (pa.types.is_integer(kind) or pa.types.is_floating(kind)):
        return column.to_pylist()
    values = column.fill_null(0).to_numpy(zero_copy_only=False).tolist()
    if column.null_count:
        for i in np.flatnonzero(column.is_null().to_numpy(zero_copy_only=False)):
            values[i] = None
    # One object for all NaN, so that keys holding it compare equal.
    return [math.nan if v != v else v for v in values] if pa.types.is_floating(kind) else values


class Rows:
    """Some rows: ``rows["name"]`` lists a column's values (None if missing), ``len(rows)`` is their number."""

    __slots__ = ("columns", "start", "stop")

    def __init__(self, columns: dict[str, list], start: int, stop: int):
        self.columns, self.start, self.stop = columns, start, stop

    def __len__(self) -> int:
        return self.stop - self.start

    def __getitem__(self, name: str) -> list:
        return self.columns[name][self.start:self.stop]

    def first(self, name: str) -> Any:
        return self.columns[name][self.start]

    def frame(self) -> pd.DataFrame:
        """The rows as a pandas frame, for functions that need one."""
        return pd.DataFrame({name: self[name] for name in self.columns})


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[Rows]:
    """Cut batches sorted by ``keys`` into whole groups (a group may span batches)."""
    open_key, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {name: _values(column) for name, column in zip(batch.schema.names, batch.columns)}
        marks = list(zip(*(columns[k] for k in keys)))
        starts = [0, *(i for i, (a, b) in enumerate(zip(marks, marks[1:]), 1) if a != b), len(marks)]
        if held is not None and marks[0] == open_key:
            for name, values in held.items():
                values.extend(columns[name][:starts[1]])
            if len(starts) == 2:
                continue
            del starts[0]
        if held is not None:
            yield Rows(held, 0, len(held[keys[0]]))
        for start, stop in zip(starts[:-2], starts[1:-1]):
            yield Rows(columns, start, stop)
        open_key, held = marks[-1], {name: values[starts[-2]:] for name, values in columns.items()}
    if held is not None:
        yield Rows(held, 0, len(held[keys[0]]))


def _batch(records: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in records], f.type) for f in schema], schema=schema)


def _per_group(df: DataFrame, keys: list[str], fn: Callable[[Rows], Any], schema: str,
               order: tuple[str, ...] = ()) -> DataFrame:
    """Run ``fn`` on each group of ``keys``: hash-partition, sort (also by ``order``), one Python call per partition.

    ``fn`` returns a pandas frame, one row (a dict), a list of dicts, or None.
    Rows of many groups are assembled into one batch.
    """
    result = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for group in sorted_groups(batches, keys):
            out = fn(group)
            if isinstance(out, dict):
                records.append(out)
            elif isinstance(out, pd.DataFrame):
                yield pa.RecordBatch.from_pandas(out, result, preserve_index=False)
            elif out is not None:
                records.extend(out)
            if len(records) >= OUTPUT_BATCH_ROWS:
                yield _batch(records, result)
                records = []
        if records:
            yield _batch(records, result)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


@dataclass(frozen=True)
class WindowContext:
    """What a window function knows besides the rows."""
    key: tuple
    window_start_ms: int
    window_end_ms: int
    watermark_ms: int | None


def apply_window_function(df: DataFrame, keys: list[str], time_col: str, size_ms: int,
                          fn: Callable[[WindowContext, Rows], Any], schema: str,
                          watermark_col: str | None = None) -> DataFrame:
    """Run ``fn(context, rows)`` once per key and tumbling window of ``time_col``.

    ``rows`` holds every row of the window (plus a ``_ws`` column, the window
    start); ``fn`` returns a frame, a row as a dict, rows, or None.  ``context.watermark_ms`` is the
    largest value of ``watermark_col`` among them (the latest watermark the
    window's rows met), or None.
    """
    t = F.col(time_col)
    staged = df.withColumn("_ws", (t - F.pmod(t, F.lit(int(size_ms)))).cast("bigint"))
    size = int(size_ms)

    def run(rows: Rows) -> Any:
        start = rows.first("_ws")
        met = [wm for wm in rows[watermark_col] if wm is not None] if watermark_col is not None else []
        return fn(WindowContext(tuple(rows.first(k) for k in keys), start, start + size, max(met, default=None)), rows)

    return _per_group(staged, [*keys, "_ws"], run, schema)


def cogroup_windows(left: DataFrame, right: DataFrame, key: str, time_col: str, size_ms: int,
                    fn: Callable[[Any, int, Rows, Rows], Any], schema: str) -> DataFrame:
    """Call ``fn(key, window_start_ms, left_rows, right_rows)`` per key and tumbling window.

    Groups present on one side only get no rows for the other side.
    ``fn`` returns a frame, a row as a dict, rows, or None.
    """
    size = int(size_ms)

    def windowed(df: DataFrame) -> DataFrame:
        t = F.col(time_col)
        return df.withColumn("_ws", (t - F.pmod(t, F.lit(size))).cast("bigint"))

    def run(rows: Rows) -> Any:
        middle = bisect_left(rows.columns["_side"], 1, rows.start, rows.stop)
        return fn(rows.first(key), rows.first("_ws"), Rows(rows.columns, rows.start, middle),
                  Rows(rows.columns, middle, rows.stop))

    both = windowed(left).withColumn("_side", F.lit(0)).unionByName(
        windowed(right).withColumn("_side", F.lit(1)), allowMissingColumns=True)
    return _per_group(both, [key, "_ws"], run, schema, order=("_side",))


def reduce_windows(df: DataFrame, keys: list[str], time_col: str, size_ms: int, order_cols: list[str],
                   value_cols: list[str], fn: Callable[[dict, dict], dict]) -> DataFrame:
    """Fold the rows of each key and tumbling window in ``order_cols`` order with ``fn(so_far, next)``.

    ``fn`` takes and returns a dict of ``value_cols``; it need not be associative.  A
    lone row stays as it is.  Returns ``keys``, the window's bounds and ``value_cols``.
    Spark shuffles and sorts (with spill); Python holds one Arrow batch and one row per window.
    """
    size, bounds = int(size_ms), ["window_start_ms", "window_end_ms"]
    time = F.col(time_col)
    start = (time - F.pmod(time, F.lit(size))).cast("bigint")
    # Names of their own, as a key or the order may also be among the values.
    staged = df.select(F.struct(*keys, start.alias(bounds[0]), (start + size).alias(bounds[1])).alias("_window"),
                       F.struct(*order_cols).alias("_order"), F.struct(*value_cols).alias("_value"))
    result = staged.select("_window", "_value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, so_far, schema = None, None, None
        for batch in batches:
            schema = batch.schema
            done = []
            for next_window, value in zip(batch.column("_window").to_pylist(), batch.column("_value").to_pylist()):
                if next_window == window:
                    so_far = fn(so_far, value)
                    continue
                if window is not None:
                    done.append({"_window": window, "_value": so_far})
                window, so_far = next_window, value
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if window is not None:
            yield pa.RecordBatch.from_pylist([{"_window": window, "_value": so_far}], schema)

    folded = staged.repartition("_window").sortWithinPartitions("_window", "_order").select("_window", "_value") \
        .mapInArrow(run, result.schema)
    return folded.select("_window.*", "_value.*")


class Accumulator:
    """A mergeable accumulator: ``create``, ``add`` (a batch of rows), ``merge`` and ``finish``.

    ``finish`` returns a tuple matching the result columns after the keys.
    """

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, rows: pd.DataFrame) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def finish(self, acc: Any) -> tuple:
        raise NotImplementedError

    def add_grouped(self, batch: pd.DataFrame, keys: list[str]) -> dict[tuple, Any]:
        """Accumulators of one batch per key; override with a vectorized form when possible."""
        return {_norm_key(k): self.add(self.create(), rows)
                for k, rows in batch.groupby(keys, dropna=False, sort=False)}


def aggregate_with(df: DataFrame, keys: list[str], acc: Accumulator, result_schema: str) -> DataFrame:
    """Aggregate ``df`` per key with ``acc``: partials per stretch of up to ``HELD_PARTIALS`` keys, then merge per key.

    ``result_schema`` lists the key columns followed by the finished values.
    """
    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    partial_schema = f"{key_types}, _acc binary"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}

        def packed() -> pd.DataFrame:
            return pd.DataFrame([(*k, pickle.dumps(v)) for k, v in state.items()], columns=[*keys, "_acc"])

        for batch in batches:
            if batch.empty:
                continue
            for k, a in acc.add_grouped(batch, keys).items():
                state[k] = acc.merge(state[k], a) if k in state else a
            if len(state) >= HELD_PARTIALS:
                yield packed()
                state.clear()
        if state:
            yield packed()

    result = df.sparkSession.createDataFrame([], result_schema).toArrow().schema

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, merged, done = None, None, []

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), result)], schema=result)

        for batch in batches:
            *columns, packed = map(_values, batch.columns)
            for next_key, a in zip(zip(*columns), map(pickle.loads, packed)):
                if next_key == key:
                    merged = acc.merge(merged, a)
                    continue
                if key is not None:
                    done.append((*key, *acc.finish(merged)))
                key, merged = next_key, a
                if len(done) >= OUTPUT_BATCH_ROWS:
                    yield finished()
                    done.clear()
        if key is not None:
            done.append((*key, *acc.finish(merged)))
            yield finished()

    # Sorted, the partials of a key follow each other, so one accumulator is held at a time.
    return df.mapInPandas(partials, partial_schema).repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(finish, result_schema)


def flat_map_with_resource(df: DataFrame, open_resource: Callable[[], Any],
                           expand: Callable[[Any, pd.DataFrame], pd.DataFrame],
                           close_resource: Callable[[Any], None], schema: str) -> DataFrame:
    """Per partition: open a resource, expand every batch of rows into rows, always close it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                out = expand(resource, batch)
                if out is not None and len(out):
                    yield out
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)

