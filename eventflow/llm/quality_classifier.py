"""Score texts for quality with an additive model of readable text features.

The features are rates and shares, so texts of any length compare.  They are
computed once for all documents; the model is fitted on a bounded sample of
labelled rows, and scoring adds up table look-ups.

Null and empty texts have all features at 0 and get the score of that point.
Without labels, every text gets 0.5 or the share of good labels seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.gam import fit
from eventflow.llm.storage import saved
from eventflow.llm.tokens import NOT_SPACE, Texts, map_texts, mix, sequence_hashes, windows_inside
from eventflow.sources.tables import read_table

# At most about so many labelled rows fit the model; beyond, they are drawn by a hash of their id.
MAX_LABELLED = 50_000

FEATURES = ["log_words", "word_length", "word_length_spread", "symbols", "punctuation", "digits", "capitals",
            "other_letters", "repeated_pairs", "repeated_neighbours", "different_words", "single_character_words",
            "log_line_words", "repeated_lines", "closed_lines"]
_character = np.arange(256)


def _among(characters: bytes) -> np.ndarray:
    return np.isin(_character, np.frombuffer(characters, np.uint8))


_CLASSES = {
    "symbols": _among(b"#*$%&|<>=_~^@\\/{}[]"),
    "punctuation": _among(b".,;:!?'\"()-"),
    "digits": _among(b"0123456789"),
    "capitals": (_character >= 65) & (_character <= 90),
    "other_letters": _character >= 0xC0,  # first byte of each character beyond ASCII
}


def text_features(texts: Texts) -> dict:
    """The values of ``FEATURES`` for each text."""
    words, n_texts = texts.words(fold_case=True), len(texts)
    n = words.counts()
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[texts.offsets])
    per_word_text = lambda values: np.bincount(words.row, values, n_texts)
    characters = np.maximum(per_text(NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)), 1)
    some = np.maximum(n, 1)
    length = (words.end - words.start).astype(float)
    mean = per_word_text(length) / some
    spread = np.sqrt(np.maximum(per_word_text(length**2) / some - mean**2, 0))

    def seen_before(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Share of each text's values that repeat another of it."""
        kept = np.unique(hashes ^ mix(row.astype(np.uint64)), return_index=True)[1]
        different = np.bincount(row[kept], minlength=n_texts)
        return 1 - different / np.maximum(np.bincount(row, minlength=n_texts), 1)

    pairs = np.flatnonzero(windows_inside(words, 2))
    neighbours = pairs[words.hash[pairs] == words.hash[pairs + 1]]
    # Lines with a word: hashed by their words.
    new_line = texts.data == 10
    line = np.concatenate([[0], np.cumsum(new_line)])[words.start] if len(words.start) else words.start
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(line) != 0) | (np.diff(words.row) != 0)])) if len(line) else line
    line_row = words.row[opens]
    place = np.arange(len(line)) - np.repeat(opens, np.diff(np.append(opens, len(line))))
    line_hash = np.add.reduceat(words.hash * mix(place.astype(np.uint64)), opens) if len(opens) else words.hash
    last = np.append(opens[1:], len(line)) - 1
    closed = _among(b".!?:;\"')")[texts.data[words.end[last] - 1]] if len(opens) else opens
    n_lines = np.bincount(line_row, minlength=n_texts)
    made = {
        "log_words": np.log1p(n), "word_length": mean, "word_length_spread": spread,
        **{name: per_text(table[texts.data]) / characters for name, table in _CLASSES.items()},
        "repeated_pairs": seen_before(sequence_hashes(words.hash, 2)[pairs], words.row[pairs]),
        "repeated_neighbours": np.bincount(words.row[neighbours], minlength=n_texts) / some,
        # Common words return in long texts, so this is set against the text's length.
        "different_words": np.where(n > 0, np.log1p((1 - seen_before(words.hash, words.row)) * n) / np.log1p(some), 0),
        "single_character_words": per_word_text(length == 1) / some,
        "log_line_words": np.log1p(n / np.maximum(n_lines, 1)),
        "repeated_lines": seen_before(line_hash, line_row),
        "closed_lines": np.bincount(line_row, closed, n_texts) / np.maximum(n_lines, 1),
    }
    return {name: made[name].astype(np.float32) for name in FEATURES}


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per document ``score`` (0 to 1) and ``predicted``, learned from ``labels`` of rows where ``learn`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others and nulls are
    ignored), ``learn`` is a condition on ``doc_id``.
    """
    features = saved(map_texts(documents, ["doc_id"], text_features, ", ".join(f"{f} float" for f in FEATURES)), "text-features")
    labelled = labels.where(F.col("quality").isin(0, 1) & learn).select("doc_id", F.col("quality").cast("double").alias("quality"))
    share = min(1.0, max_labelled / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = features.join(drawn, "doc_id").select("quality", *FEATURES).toPandas()
    model = fit(rows[FEATURES].to_numpy(float), rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([c.to_numpy(float) for c in columns], axis=1)))

    return features.select("doc_id", score(*FEATURES).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
