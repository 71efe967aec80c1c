"""Keyed upserts into Parquet tables, idempotent across retries and restarts.

Tables are folders of Parquet files partitioned by ``batch_id``.  Writing a
batch overwrites only that batch's partition (dynamic partition overwrite),
so replaying a batch after a failure or a restart rewrites the same rows
instead of adding them twice.

* :func:`insert_new_keys` stores each key once (an archive of immutable
  records): a batch adds only keys no other batch holds.
* :func:`append_batch` plus :func:`latest_per_key` keep every version and
  read the latest one per key (an upserting result sink); re-applying
  versions in any order gives the same table.
* :func:`merge_batch` and :func:`read_merged` do the same for a long-running
  stream, but merge old versions as they go, so that the table stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


# What reading a folder says that is not there, or that holds no file yet.
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        return None


def batch_rows(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """What one batch wrote to a table, if anything; only its own folder is read."""
    return read_if_exists(spark, f"{table_dir}/{BATCH_COLUMN}={int(batch_id)}")


def read_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The table's rows, or none with the columns of ``schema`` if nothing was written."""
    found = read_if_exists(spark, table_dir)
    return spark.createDataFrame([], schema) if found is None else found


def _write_batch(rows: DataFrame, table_dir: str, batch_id: int, split_by: tuple[str, ...] = ()) -> None:
    (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*split_by, BATCH_COLUMN).parquet(table_dir))


def insert_new_keys(spark: SparkSession, batch: DataFrame, table_dir: str, keys: list[str],
                    batch_id: int, existing_filter: Column | None = None) -> None:
    """Add the batch's rows whose key the table does not hold yet (rows equal by key are copies).

    ``existing_filter`` narrows the stored keys the batch is checked against
    (for example to the batch's key ranges), so the check reads only the
    matching part of a large table.
    """
    if any(f.dataType.typeName() == "binary" for f in batch.schema.fields):
        fresh = batch.distinct()
    else:
        fresh = batch.dropDuplicates(keys)
    existing = read_if_exists(spark, table_dir)
    if existing is not None:
        others = existing.where(F.col(BATCH_COLUMN) != F.lit(int(batch_id)))
        if existing_filter is not None:
            others = others.where(existing_filter)
        others = others.select(*keys)
        fresh = fresh.join(others, keys, "left_anti")
    _write_batch(fresh, table_dir, batch_id)


def append_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store a batch of versioned rows (replaying the same batch id replaces it)."""
    _write_batch(batch, table_dir, batch_id)


def stored(rows: DataFrame, table_dir: str, batch_id: int = 0, split_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as one batch of a table and return them as read back from it.

    Columns in ``split_by`` get a folder per value, all written in one pass.
    """
    _write_batch(rows, table_dir, batch_id, split_by)
    found = read_if_exists(rows.sparkSession, table_dir)
    if found is None:
        return rows.sparkSession.createDataFrame([], rows.schema)
    return found.where(F.col(BATCH_COLUMN) == F.lit(int(batch_id))).select(*rows.columns)


def latest_per_key(df: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """The row with the largest ``version`` per key, as an upserting sink holds it."""
    payload = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    order = F.struct(*[F.col(c) for c in version])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return latest.select(*keys, "_row.*")


def _latest_version(rows: DataFrame, keys: list[str]) -> DataFrame:
    columns = rows.columns
    return latest_per_key(rows.withColumn("_newest", F.col("_version")), keys, ["_newest"]).select(*columns)


def merge_batch(rows: DataFrame, table_dir: str, keys: list[str], batch_id: int) -> None:
    """Upsert micro-batch ``batch_id`` (0, 1, 2, ...), which has at most one row per key, into a table of levels.

    The levels in use are the binary digits of the number of batches: level ``k`` holds the
    latest rows of ``2**k`` successive batches.  A batch is merged with the full levels below the
    first free one and written there, so a row is rewritten a logarithmic number of times,
    and each level has one row per key.  No level that is read now is overwritten: a
    replayed batch finds the same input, and readers of the table as it was can go on.
    """
    spark, count = rows.sparkSession, int(batch_id) + 1
    level = (count & -count).bit_length() - 1
    merged = rows.withColumn("_version", F.lit(int(batch_id)).cast("bigint"))
    for below in range(level):
        found = batch_rows(spark, f"{table_dir}/levels", below)
        merged = merged if found is None else merged.unionByName(found)
    append_batch(_latest_version(merged, keys), f"{table_dir}/levels", level)
    append_batch(spark.createDataFrame([(count,)], "batches bigint"), f"{table_dir}/progress", count % 2)


def read_merged(spark: SparkSession, table_dir: str, keys: list[str], schema) -> DataFrame:
    """The latest row per key of a table written by :func:`merge_batch`, or no rows with the columns of ``schema``."""
    progress = read_or_empty(spark, f"{table_dir}/progress", "batches bigint")
    count = progress.agg(F.max("batches")).first()[0] or 0
    levels = [batch_rows(spark, f"{table_dir}/levels", k) for k in range(count.bit_length()) if count >> k & 1]
    levels = [rows for rows in levels if rows is not None]
    if not levels:
        return spark.createDataFrame([], schema)
    return _latest_version(reduce(DataFrame.unionByName, levels), keys).drop("_version")
