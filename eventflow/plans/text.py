"""Jobs over text lines: tokenizing and the side-output word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import tokens
from eventflow.operators import routing, upsert
from eventflow.session import run_folder
from eventflow.sources import tables

MAIN = "main"
REJECTED = "rejected"
REJECTED_PREFIX = "rejected: "


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: line id, 1-based position, token and its length."""
    lines = tables.text_lines(spark, data_dir).select("line_id", "text")
    exploded = lines.select("line_id", F.posexplode(tokens(F.col("text"))).alias("pos", "token"))
    return exploded.select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "token",
                           F.length("token").cast("int").alias("token_length"))


TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS position, token, CAST(length(token) AS INTEGER) AS token_length
FROM (
  SELECT line_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT line_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                                    lambda t: length(t) > 0) AS toks
        FROM text_lines WHERE text IS NOT NULL))
"""


def routed_words(lines: DataFrame, max_main_length: int = 5) -> DataFrame:
    """Tokens routed to 'main' (length <= max) or 'rejected' (prefixed), one row per occurrence."""
    words = lines.select(F.explode(tokens(F.col("text"))).alias("token"))
    routed = routing.route(words, "route", [(F.length("token") > F.lit(int(max_main_length)), REJECTED)], MAIN)
    return routed.select("route", F.when(F.col("route") == REJECTED, F.concat(F.lit(REJECTED_PREFIX), "token"))
                         .otherwise(F.col("token")).alias("word"))


def side_output_word_count(spark: SparkSession, data_dir: str, max_main_length: int = 5,
                           output_dir: str | None = None) -> DataFrame:
    """Word counts per route: short words on the main output, longer ones on the rejected side output.

    Counting combines map-side, so frequent words cost little shuffle.  Both
    routes are written in one pass, one folder per route, below ``output_dir``
    (by default a fresh folder of the run), and returned from there.
    """
    counts = routed_words(tables.text_lines(spark, data_dir), max_main_length) \
        .groupBy("route", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    return upsert.stored(counts, output_dir or run_folder(spark, "side-output-word-count"), split_by=("route",))


SIDE_OUTPUT_WORD_COUNT_SQL = """
SELECT CASE WHEN length(t) > 5 THEN 'rejected' ELSE 'main' END AS route,
       CASE WHEN length(t) > 5 THEN 'rejected: ' || t ELSE t END AS word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS t FROM text_lines WHERE text IS NOT NULL)
WHERE length(t) > 0 GROUP BY ALL
"""
