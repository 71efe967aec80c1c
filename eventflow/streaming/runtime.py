"""Running a stream to the end of its available input, and reading its result tables.

Every stream job writes through ``foreachBatch`` into Parquet tables
partitioned by micro-batch id (see :mod:`eventflow.operators.upsert`), with its
checkpoint beside them.  A restart from the checkpoint replays at most the
last micro-batch, which overwrites its own partition: no loss, no duplicates.
"""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventflow.sources.tables import table_path

MAX_FILES_CONF = "eventflow.stream.maxFilesPerTrigger"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet table ``name`` under ``data_dir``.

    The schema is taken from the table (file streams need a fixed schema).  A
    table stored as one file is streamed through a glob that matches just it;
    new files matching the table name are picked up as they land.  The session
    setting ``eventflow.stream.maxFilesPerTrigger`` caps files per micro-batch
    when ``max_files_per_trigger`` is not given.
    """
    path = table_path(data_dir, name)
    if max_files_per_trigger is None:
        conf = spark.conf.get(MAX_FILES_CONF, None)
        max_files_per_trigger = int(conf) if conf else None
    schema = spark.read.parquet(path).schema
    pattern = path[:-1] + "[" + path[-1] + "]" if not _glob.has_magic(path) else path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(pattern)


def run_available(writer: DataStreamWriter, folder: str, name: str = "checkpoint") -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop; checkpoint under ``folder``."""
    query = writer.option("checkpointLocation", os.path.join(folder, name)) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query
