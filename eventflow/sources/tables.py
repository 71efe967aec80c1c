"""Typed readers of the Parquet tables a deployment keeps under one data folder.

Each reader only declares the scan; Catalyst prunes the columns a job does not
use and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROKER_RECORDS = "broker_records"
LATER_RECORDS = "later_records"
KEYED_TUPLES = "keyed_tuples"
KEY_ATTRIBUTES = "key_attributes"
TEXT_LINES = "text_lines"
USER_PROFILES = "user_profiles"
ITEM_CATALOG = "item_catalog"
GROUP_OFFSETS = "group_offsets"

# The columns of an archived message-log record, as a log consumer hands them over.
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]
RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, "
                 "value binary")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def broker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message-log archive: one row per archived record (copies included)."""
    return read_table(spark, data_dir, BROKER_RECORDS).select(*RECORD_COLUMNS)


def keyed_tuples(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Both tuple feeds, or only ``source`` ('left' or 'right')."""
    df = read_table(spark, data_dir, KEYED_TUPLES)
    if source is not None:
        df = df.where(F.col("source") == F.lit(source))
    return df


def key_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KEY_ATTRIBUTES)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_LINES)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_PROFILES)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ITEM_CATALOG)


def group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GROUP_OFFSETS)
