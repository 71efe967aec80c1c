"""Union, routing, custom partitioning, replication and named counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def checked_union(*frames: DataFrame) -> DataFrame:
    """Union of frames that must share one schema (names, types, order).

    Spark would silently widen mismatched types; a stream union of two feeds
    is only meaningful when both carry the same record type.
    """
    first = frames[0]
    for other in frames[1:]:
        if [(f.name, f.dataType) for f in other.schema.fields] != \
                [(f.name, f.dataType) for f in first.schema.fields]:
            raise ValueError(f"union inputs differ: {first.schema.simpleString()} vs "
                             f"{other.schema.simpleString()}")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def route(df: DataFrame, route_col: str, rules: list[tuple[Column, str]], default: str) -> DataFrame:
    """Add ``route_col``: the name of the first rule whose condition holds, else ``default``.

    One pass tags every row; each output (main, side outputs) is then a filter
    on the tag, or one partitioned write of all routes together.
    """
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(route_col, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def replicate(df: DataFrame, copies: int, replica_col: str = "replica") -> DataFrame:
    """Copy every row to each of ``copies`` parallel consumers, tagged 0..copies-1.

    This is the data movement of a broadcast partitioner: the row count is
    multiplied by ``copies``.  (A broadcast join hint is a different thing.)
    """
    return df.withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(int(copies) - 1))))


def place_by_id(df: DataFrame, partition_id: Column | str, num_partitions: int) -> DataFrame:
    """Physically place each row in the partition given by ``partition_id`` (0-based)."""
    pid = F.col(partition_id) if isinstance(partition_id, str) else partition_id
    return df.repartitionById(int(num_partitions), pid)


def set_parallelism(df: DataFrame, n: int) -> DataFrame:
    """Run the following steps with ``n`` tasks: merge partitions without a shuffle, or spread by one."""
    current = df.rdd.getNumPartitions()
    return df.coalesce(int(n)) if int(n) < current else df.repartition(int(n))


def parity_partition(value: Column) -> Column:
    """0 for even values (negative ones too), 1 for odd and NULL values."""
    return F.when(F.pmod(value, F.lit(2)) == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")


def named_counters(df: DataFrame, name: str, counters: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach job-wide named counters to ``df``.

    Each task counts its rows; Spark merges the partial values by name when
    the action finishes and only from successful task attempts, so retries do
    not count twice.  Read them with ``observation.get`` after an action.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(n) for n, c in counters.items()]), obs


def counters_frame(spark, values: dict[str, int]) -> DataFrame:
    """Counter values as rows (counter_name, counter_value)."""
    return spark.createDataFrame([(k, int(v)) for k, v in values.items()],
                                 "counter_name string, counter_value bigint")
