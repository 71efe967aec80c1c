"""Score texts for toxicity by the words that come nearest to insults, also spaced out or with characters put in.

Labels belong to documents, so each sentence of a labelled document takes its
label.  Most sentences of a toxic document are harmless, though.  Learning
therefore starts from words that stand in more toxic than clean sentences, and then in turn
picks the worst word of each document and separates those of toxic documents from those of clean ones, with a
string-kernel machine (:mod:`eventflow.llm.string_kernel`).

A word is what stands between spaces, in lower case and without digits and ASCII punctuation; single
characters in a row are one word.
Null and empty texts have no words and get the lowest score.  Repeated rows are
scored alike.  Without labels of both kinds, every text gets 0.5 or the share of toxic ones.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.llm.string_kernel import Machine, Strings, train
from eventflow.llm.tokens import Texts, map_texts, mix, texts_of
from eventflow.sources.tables import read_table

# At most about so many labelled documents are learned from; beyond, they are drawn by a hash of their id.
MAX_LABELLED = 20_000
# Words are suspect if they stand in this many times more of the toxic sentences than of the clean ones.
MIN_LIFT = 5
SUSPECTS = 320
COMMON = 3000
COMMON_LANDMARKS = 160
ROUNDS = 3
_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_LETTER = ((_lower >= 97) & (_lower <= 122)) | (_lower >= 0x80)
# Worst words of clean documents with a lower score teach the machine nothing.
_NEAR_BOUNDARY = -1.0


class _Units:
    """The different words of some texts, spelled out, and where they stand."""

    def __init__(self, texts: Texts):
        words = texts.words(fold_case=True)
        size = words.end - words.start
        joined = np.zeros(len(size), bool)
        joined[1:] = (size[1:] == 1) & (size[:-1] == 1) & (words.row[1:] == words.row[:-1])
        first = np.flatnonzero(~joined)
        count = np.diff(np.append(first, len(size)))
        place = np.arange(len(size)) - np.repeat(first, count)
        keys = np.add.reduceat(words.hash * mix(place.astype(np.uint64)), first) if len(first) else words.hash
        keys = np.where(count == 1, words.hash[first], keys)
        self.row = words.row[first]  # text of each word
        _, chosen, self.which = np.unique(keys, return_index=True, return_inverse=True)
        parts = _runs(first[chosen], count[chosen])
        characters = texts.data[_runs(words.start[parts], size[parts])]
        letters, sizes = _LETTER[characters], np.add.reduceat(size, first)[chosen] if len(first) else size
        owner = np.repeat(np.arange(len(sizes)), sizes)
        sizes = np.bincount(owner[letters], minlength=len(sizes))
        self.strings = Strings(_lower[characters[letters]], sizes)
        self.starts = np.cumsum(sizes) - sizes

    def spelled(self, units: np.ndarray) -> list[bytes]:
        return [self.strings.data[self.starts[u]:self.starts[u] + self.strings.sizes[u]].tobytes() for u in units]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places ``start`` .. ``start + size`` of each run."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _worst(texts: Texts, machine: Machine) -> tuple[np.ndarray, list[bytes | None]]:
    """The highest score of any word of each text (-inf without words), and that word."""
    units = _Units(texts)
    best, word = np.full(len(texts), -np.inf), [None] * len(texts)
    if len(units.row):
        scores = machine.score(units.strings)[units.which]
        order = np.lexsort((-scores, units.row))
        top = order[np.flatnonzero(np.diff(units.row[order], prepend=-1))]
        best[units.row[top]] = scores[top]
        for row, spelled in zip(units.row[top], units.spelled(units.which[top])):
            word[row] = spelled
    return best, word


def _word_counts(sentences: DataFrame) -> DataFrame:
    """In how many toxic and clean sentences each word stands (once with each punctuation around it)."""
    def run(batches):
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for at, texts in texts_of(batch.column(1)):
                units = _Units(texts)
                pairs = np.unique(units.which * len(texts) + units.row)
                toxic, n = labels[at:at + len(texts)][pairs % len(texts)], len(units.starts)
                counts = [np.bincount((pairs // len(texts))[toxic == kind], minlength=n) for kind in (True, False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(units.spelled(np.arange(n)), pa.binary()), *(pa.array(c.astype(np.int64)) for c in counts)],
                    names=["word", "toxic", "clean"])

    found = sentences.select(F.col("toxic") == 1, "text").mapInArrow(run, "word binary, toxic long, clean long")
    return found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _first_words(sentences: DataFrame) -> tuple[dict[bytes, int], list[bytes]]:
    """Words that mark toxic sentences most surely, with their number, and the most common words of clean ones."""
    counts = saved(_word_counts(sentences), "word-counts")
    n = sentences.agg(F.sum((F.col("toxic") == 1).cast("long")), F.sum((F.col("toxic") == 0).cast("long"))).first()
    toxic, clean = (float(x or 0) + 1 for x in n)
    either = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    surplus = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(either * (1 / toxic + 1 / clean))
    suspect = F.col("toxic") / toxic > MIN_LIFT * F.col("clean") / clean
    suspects = {bytes(r.word): r.toxic for r in counts.where(suspect).orderBy(surplus.desc(), "word").limit(SUSPECTS).collect()}
    common = [bytes(r.word) for r in counts.where(~suspect).orderBy(F.desc("clean"), "word").limit(COMMON).collect()]
    return suspects, common


def _worst_words(sentences: DataFrame, machine: Machine) -> list:
    """For each document its label, and the word and score of its worst sentence."""
    def work(texts: Texts) -> dict:
        score, word = _worst(texts, machine)
        return {"score": score, "word": pa.array(word, pa.binary())}

    scored = map_texts(sentences, ["doc_id", "toxic"], work, "score double, word binary")
    return scored.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max(F.struct("score", "word")).alias("worst")).select(
        "toxic", "worst.score", "worst.word").where("word is not null").toPandas()


def _curve(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by logistic regression."""
    x, w = np.stack([score, np.ones(len(score))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - label) + 1e-2 * w)
    return float(w[0]), float(w[1])


def learn(labelled: DataFrame) -> tuple[Machine, float, float]:
    """A machine for words, and the curve from a text's highest score to its probability.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1).  A fifth of the documents serves the curve alone.
    """
    sentences = saved(labelled.select("doc_id", "toxic", F.explode(F.split("text", _SENTENCE_END)).alias("text")), "labelled-sentences")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0
    suspects, common = _first_words(sentences.where(~for_curve))
    landmarks = [*suspects, *common[:COMMON_LANDMARKS]]
    insults, harmless = Counter(suspects), Counter(common)
    machine = train(insults, harmless, landmarks)
    for _ in range(ROUNDS):
        worst = _worst_words(sentences.where(~for_curve), machine)
        harmless.update({bytes(w) for w in worst.word[(worst.toxic == 0) & (worst.score > _NEAR_BOUNDARY)]})
        found = Counter(w for w in map(bytes, worst.word[worst.toxic == 1]) if w not in harmless)
        machine = train(found + insults, harmless, landmarks)
    worst = _worst_words(sentences.where(for_curve), machine)
    return machine, *_curve(worst.score.to_numpy(float), worst.toxic.to_numpy(float))


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per document ``score`` (0 to 1, higher: more likely toxic), learned from ``labels`` of rows where ``learn_from`` holds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others and nulls are ignored), ``learn_from`` is a condition on ``doc_id``.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & learn_from).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    machine, slope, offset = learn(documents.select("doc_id", "text").join(drawn, "doc_id"))

    def work(texts: Texts) -> dict:
        return {"score": 1 / (1 + np.exp(-np.clip(slope * np.maximum(_worst(texts, machine)[0], -100) + offset, -30, 30)))}

    return map_texts(documents, ["doc_id"], work, "score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
