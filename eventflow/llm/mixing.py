"""Mix documents of several sources to target weights by repeating each a Poisson number of times.

A source that should take up ``r`` times the room it has now gets a mean of
``r`` copies per document.  The count of a document is the inverse Poisson
distribution function at a uniform number hashed from the seed and its id, so
any task, run or retry makes the same choice without coordination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.sources.tables import read_table

SEED = 20260504
# Without given weights a source's share follows its size to this power: 1 keeps shares, 0 makes them equal.
EVENNESS = 0.5
# Larger means are drawn as a sum of smaller ones, since exp(-mean) would vanish.
LARGEST_MEAN = 32.0
# Up to so many sources, their rates are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def _source_key(source: Column) -> Column:
    """A key that is never null; a missing source counts as a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, as far as doubles tell them from 1."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    none = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(none.alias("p"), F.array(none).alias("sums")),
        lambda done, k: F.struct(
            (done["p"] * mean / k).alias("p"),
            F.array_append(done["sums"], F.element_at(done["sums"], -1) + done["p"] * mean / k).alias("sums")))
    return steps["sums"]


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, evenness: float = EVENNESS) -> DataFrame:
    """Mean number of copies per document of each source (``key``, ``rate``).

    ``weights`` has columns ``source`` and ``weight``; sources without a
    positive weight are left out of the mixture.  The mixture is as long as the input.
    """
    size = documents.groupBy(_source_key(F.col("source")).alias("key")).agg(
        F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))).alias("size"))
    if weights is None:
        size = size.withColumn("weight", F.pow("size", F.lit(evenness)))
    else:
        own = weights.where("weight > 0").groupBy(_source_key(F.col("source")).alias("key")).agg(F.sum("weight").alias("weight"))
        size = size.join(own, "key")
    total = size.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return size.crossJoin(F.broadcast(total)).select(  # one row of totals
        "key", (F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")).alias("rate"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, seed: int = SEED,
                evenness: float = EVENNESS) -> DataFrame:
    """Documents repeated to their source's target share, in random order over all files.

    The result has the documents' columns and ``copy``, counting the copies of
    a row from 1 (an input column of that name gives way).  Rows that share an
    id get the same count; null and empty texts take part like any other.
    """
    draws = F.ceil(F.col("rate") / LARGEST_MEAN)
    rates = saved(repetition_rates(documents, weights, evenness).select(
        "key", draws.alias("draws"), _distribution(F.col("rate") / draws).alias("sums")), "repetition-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    kept = [c for c in documents.columns if c.lower() != "copy"]
    rows = documents.select(F.struct(*kept).alias("row"), _source_key(F.col("source")).alias("key"))
    count = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.col("draws")), F.lit(0),
        lambda n, draw: n + F.size(F.filter("sums", lambda p: p <= _uniform(F.lit(seed), F.col("row.doc_id"), draw))))
    copies = (rows.join(rates, "key").select("row", count.alias("n")).where("n > 0")
              .select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus mixed so that large sources give way to small ones."""
    return mix_sources(read_table(spark, data_dir, "documents"))
