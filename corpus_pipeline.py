"""Prepare a corpus for training: clean, deduplicate, decontaminate, mask personal data, mix.

Each stage reads what the one before has kept and returns the columns of
``documents``; the last adds ``copy``.  Run it as

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/mixture")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import decontamination, mixing, near_duplicates, personal_data, quality_rules
from eventflow.llm.storage import saved
from eventflow.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out failing lines, and documents that are poor or lose too much by it."""
    return quality_rules.clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of the benchmark."""
    return decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until each source has its share, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("personal data", mask),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
