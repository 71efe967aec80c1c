"""Intermediate tables in the shared folder, for results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and go on from the files.

    Against ``checkpoint()`` the rows take a fraction of the room, and later
    steps read only the columns they use.  The folder is fresh for each call; it
    may be cleared once the session has ended.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
