"""How document filters interact: what each removes, and what another had removed before, in every order.

Which filters a document fails is one of a few patterns, so documents are
first counted by pattern; the rest works on these counts.  The step at which an
order removes a pattern is the least position of a filter that it fails:
the min-plus product of the patterns (0 for a failed filter, else infinite) and the
positions that each order gives its filters.  Each step then collects the
weights of the patterns that it removes.

A null flag counts as passed, a null weight as 0, and a null part is ``""``.
Repeated rows count each time.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.sources.tables import read_table

MAX_FILTERS = 7
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
_SPACE = r"[\x20\x09-\x0D]+"

# The audit of the five document filters below, over tables named ``documents`` and ``labels``.
DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
    FROM documents),
marks AS (
    SELECT doc_id, max(CASE WHEN quality = 1 THEN 1 ELSE 0 END) AS good,
           max(CASE WHEN toxic = 1 THEN 1 ELSE 0 END) AS toxic
    FROM labels GROUP BY doc_id),
patterns AS (
    SELECT part,
           concat(CASE WHEN len(words) < 50 THEN 'A' ELSE '' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END,
                  CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' ELSE '' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
                  CASE WHEN doc_id > first_id THEN 'E' ELSE '' END) AS failed,
           count(*) AS n, coalesce(sum(good), 0) AS good, coalesce(sum(toxic), 0) AS toxic
    FROM texts LEFT JOIN marks USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
removals AS (
    SELECT *, CASE WHEN failed = '' THEN 6 ELSE list_min([instr(filter_order, f) FOR f IN string_split(failed, '')]) END AS gone
    FROM patterns, orders),
steps AS (
    SELECT part, filter_order, step, filter_order[step] AS filter,
           sum(CASE WHEN gone > step THEN n ELSE 0 END) AS kept,
           sum(CASE WHEN gone = step THEN n ELSE 0 END) AS removed,
           sum(CASE WHEN gone < step AND contains(failed, filter_order[step]) THEN n ELSE 0 END) AS redundant,
           sum(CASE WHEN failed = filter_order[step] THEN n ELSE 0 END) AS unique_fails,
           sum(CASE WHEN gone = step THEN good ELSE 0 END) AS good_lost,
           sum(CASE WHEN gone = step THEN toxic ELSE 0 END) AS toxic_lost
    FROM removals, (SELECT unnest([1, 2, 3, 4, 5]) AS step) GROUP BY part, filter_order, step)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM steps
"""


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Min-plus product: the step (from 0) at which each order removes each pattern, or their number if none does.

    ``failed[p, f]`` tells whether pattern ``p`` fails filter ``f``;
    ``positions[o, f]`` is the step at which order ``o`` applies it.
    """
    never = failed.shape[1]
    costs = np.where(failed, 0, never)
    return np.minimum((costs[:, None, :] + positions[None]).min(axis=2), never)


def _account(failed: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """The audit's columns (orders x steps) for one part; ``weights`` has a row of counts per pattern, all rows first."""
    n_orders, n = orders.shape
    positions = np.argsort(orders, axis=1)
    gone = removal_steps(failed, positions)
    lost = np.zeros((n_orders, n + 1, weights.shape[1]), np.int64)
    np.add.at(lost, (np.arange(n_orders)[None], gone), weights[:, None])
    removed, count = lost[:, :n, 0], weights[:, 0]
    fails_here = failed[:, orders]
    redundant = (count[:, None, None] * (fails_here & (gone[:, :, None] < np.arange(n)))).sum(axis=0)
    alone = (count[:, None] * (failed & (failed.sum(axis=1) == 1)[:, None])).sum(axis=0)
    share = np.zeros(n, np.int64)
    np.add.at(share, orders, removed)
    return {"kept": count.sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": redundant,
            "unique_fails": alone[orders], "shapley": share[orders], "lost": lost[:, :n, 1:]}


def audit_filters(documents: DataFrame, filters: list[str], part: str, weights: list[str]) -> DataFrame:
    """Per ``part``, order of the filters and step: what is kept, removed, and had been removed before.

    ``filters`` are boolean columns, true for a document that fails; at most ``MAX_FILTERS``, since all orders
    are tried.  ``weights`` are whole numbers per document, of which each step's loss is summed in ``<weight>_lost``.
    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {len(filters)}")
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[f] for f in order) for order in orders]
    n = len(filters)
    pattern = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    counts = documents.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), pattern.alias("pattern")).agg(
        F.count("*").alias("documents"), *(F.coalesce(F.sum(F.col(w).cast("long")), F.lit(0)).alias(f"w{i}") for i, w in enumerate(weights)))
    columns = ["documents", *(f"w{i}" for i in range(len(weights)))]
    # At most two to the number of filters patterns each.
    parts = counts.groupBy("part").agg(F.collect_list("pattern").alias("patterns"),
                                       *(F.collect_list(c).alias(c) for c in columns))

    def run(frames):
        for frame in frames:
            for row in frame.to_dict("records"):
                failed = (np.asarray(row["patterns"])[:, None] >> np.arange(n) & 1).astype(bool)
                made = _account(failed, np.stack([np.asarray(row[c], np.int64) for c in columns], axis=1), orders)
                lost = made.pop("lost")
                yield pd.DataFrame({
                    "part": row["part"], "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
                    **{name: values.ravel() for name, values in made.items()},
                    **{f"{w}_lost": lost[:, :, i].ravel() for i, w in enumerate(weights)}})

    counted = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{w}_lost" for w in weights)]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in counted)
    return parts.mapInPandas(run, schema)


def document_failures(documents: DataFrame) -> DataFrame:
    """Which of five filters each document fails: columns ``A`` to ``E`` beside ``doc_id`` and ``source``.

    A: too few words; B: too few different words; C: too many capitals; D: holds
    symbols of markup or tables; E: repeats the text of a document with a smaller id.
    A null text is empty; a document with a null id repeats no other.
    """
    words = F.filter(F.split("text", _SPACE), lambda w: w != "")
    read = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "source", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").alias("size"), words.alias("words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"), F.col("text").rlike(SYMBOLS).alias("D"))
    n = F.size("words")
    judged = saved(read.select(
        "doc_id", "source", "digest", (n < MIN_WORDS).alias("A"),
        (100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * n).alias("B"),
        (100 * F.col("capitals") > MAX_CAPITALS_PERCENT * F.col("size")).alias("C"), "D"), "judged-documents")
    # One row per text, joined by id: a text that fills a third of the table makes no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return judged.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "source", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of five document filters per source, with the good and the toxic documents that each step loses."""
    marks = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = document_failures(read_table(spark, data_dir, "documents")).join(marks, "doc_id", "left")
    return audit_filters(judged, list("ABCDE"), "source", ["good", "toxic"])
