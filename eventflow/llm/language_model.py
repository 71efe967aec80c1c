"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

Counts of all training tokens give the vocabulary and the share of every word
in its class.  A gated recurrent network (:mod:`eventflow.llm.gru`) predicts
classes and frequent words from all text before; rarer words are classed by
their ending, which also places words never seen.  The network is fitted on
all training texts: each partition trains on its own, and their weights are averaged.

Tokens are lower-cased words and one end per text, so null and empty texts have
one token.  An unseen word counts as the one unknown word of its class.
Scores are log10 probabilities.  Without training rows all words are unknown.
Every row is scored by its own text, also when rows share an id or have none; an
empty table gives no rows.  Long texts are scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.gru import Tokens, log_probabilities, new_weights, train
from eventflow.llm.storage import saved
from eventflow.llm.tokens import Texts, map_texts, mix, texts_of
from eventflow.sources.tables import read_table

WORD_GROUPS, GROUP_WORDS = 32, 64      # frequent words that the network tells apart
ENDING_GROUPS = 96
N_INPUTS = WORD_GROUPS * GROUP_WORDS + ENDING_GROUPS + 1    # the last stands for a text's start
COMMON_WORDS = 65_536                  # words whose counts every task holds; others are joined
CHUNK_TOKENS = 300_000                 # tokens that a task trains on at a time
ROUNDS = 3
_END = np.uint64(0x5DEECE66D1234567)


def text_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending group and text of all tokens; each text closes with an end."""
    words = texts.words(fold_case=True)
    n = len(words.hash) + len(texts)
    ends = words.first[1:] + np.arange(len(texts))
    plain = np.ones(n, bool)
    plain[ends] = False
    tail = np.zeros(len(words.hash), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.end - back, words.start)
        tail = tail * np.uint64(257) + (texts.data[at] | 0x20)
    hashes, group = np.full(n, _END), np.zeros(n, np.int64)
    hashes[plain], group[plain] = words.hash, (mix(tail) % np.uint64(ENDING_GROUPS)).astype(np.int64)
    return hashes, group, np.repeat(np.arange(len(texts)), words.counts() + 1)


@dataclass
class Vocabulary:
    """Counts of the common words, and totals of the ending groups without the words told apart."""

    total: int
    distinct: int
    hash: np.ndarray          # sorted
    count: np.ndarray
    place: np.ndarray         # rank among the words told apart, or -1
    group_tokens: np.ndarray
    group_words: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each common word, else -1."""
        if not len(self.hash):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return np.where(self.hash[at] == hashes, at, -1)

    def tokens(self, known: np.ndarray, ending: np.ndarray, row: np.ndarray) -> Tokens:
        return network_tokens(self.numbers(known, ending, row))

    def numbers(self, known: np.ndarray, ending: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Each token as the network knows it: its rank or, after those, its ending group; inverted where a text begins."""
        place = np.where(known >= 0, self.place[known], -1) if len(self.place) else known
        number = np.where(place >= 0, place, WORD_GROUPS * GROUP_WORDS + ending).astype(np.int16)
        fresh = np.concatenate([[True], np.diff(row) != 0])[:len(row)]
        return np.where(fresh, ~number, number)

    def first_weights(self) -> dict[str, np.ndarray]:
        words = np.zeros(WORD_GROUPS * GROUP_WORDS)
        words[self.place[self.place >= 0]] = self.count[self.place >= 0]
        words = words.reshape(WORD_GROUPS, GROUP_WORDS)
        return new_weights(N_INPUTS, np.concatenate([words.sum(axis=1), self.group_tokens]), words)


def network_tokens(numbers: np.ndarray) -> Tokens:
    """What the network reads and predicts, from the numbers that :meth:`Vocabulary.numbers` gives."""
    fresh = numbers < 0
    number = np.where(fresh, ~numbers, numbers).astype(np.int64)
    ending = number - WORD_GROUPS * GROUP_WORDS
    own = ending < 0
    # Frequent words are grouped by rank: neighbours in frequency share a group.
    return Tokens(np.where(fresh, N_INPUTS - 1, np.roll(number, 1)), np.where(own, number // GROUP_WORDS, WORD_GROUPS + ending),
                  np.where(own, number % GROUP_WORDS, -1), fresh)


def count_words(documents: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``word`` (its hash), ``ending`` and ``count``."""
    def run(batches):
        for batch in batches:
            for _, texts in texts_of(batch.column(0)):
                hashes, ending, _ = text_tokens(texts)
                words, first, count = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(count)],
                    names=["word", "ending", "count"])

    return documents.select("text").mapInArrow(run, "word long, ending int, count long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("count").alias("count"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toPandas()
    groups = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros(ENDING_GROUPS), np.zeros(ENDING_GROUPS)
    tokens[groups["ending"]], words[groups["ending"]] = groups["tokens"], groups["words"]
    told = common[:WORD_GROUPS * GROUP_WORDS]
    np.subtract.at(tokens, told["ending"].to_numpy(np.int64), told["count"].to_numpy(float))
    np.subtract.at(words, told["ending"].to_numpy(np.int64), 1)
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order, rank = np.argsort(hashes), np.arange(len(common))
    return Vocabulary(int(groups["tokens"].sum()), int(groups["words"].sum()), hashes[order],
                      common["count"].to_numpy(np.int64)[order], np.where(rank < len(told), rank, -1)[order], tokens, words)


def _averaged(a: tuple, b: tuple) -> tuple:
    """Two sets of weights as one, each by the number of tokens it was fitted on."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    x, y = (np.frombuffer(v[1], np.float32) for v in (a, b))
    return a[0] + b[0], (x + (y - x) * np.float32(b[0] / (a[0] + b[0]))).tobytes()


def numbered_texts(documents: DataFrame, words: Vocabulary) -> DataFrame:
    """All texts as the network reads them, two bytes a token; each row (``numbers``) holds successive whole texts."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(words))

    def run(batches):
        words = Vocabulary(**shared.value)
        parts, size = [], 0
        row = lambda: pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], pa.binary())], names=["numbers"])
        for batch in batches:
            for _, texts in texts_of(batch.column(0)):
                hashes, ending, text = text_tokens(texts)
                parts.append(words.numbers(words.find(hashes), ending, text))
                size += len(hashes)
                if size >= CHUNK_TOKENS:
                    yield row()
                    parts, size = [], 0
        if size:
            yield row()

    return documents.select("text").mapInArrow(run, "numbers binary")


def fit_network(documents: DataFrame, words: Vocabulary) -> tuple[dict[str, np.ndarray], int]:
    """Weights fitted on all texts, and the number of tokens each round has learned from.

    In a round every partition trains on its own texts, beginning with the
    average of what all partitions had learned in the round before.  Texts are
    split into words once; the rounds read the numbers of their tokens.
    """
    weights, fitted = words.first_weights(), 0
    context = documents.sparkSession.sparkContext
    # Kept by partition, so that a round has as many tasks as the table has parts.
    numbered = numbered_texts(documents, words).persist(StorageLevel.DISK_ONLY)
    for round_ in range(ROUNDS):
        shared = context.broadcast(weights)

        def run(batches, shared=shared, rate=0.02 / 2**round_):
            chunks = (network_tokens(np.frombuffer(row.as_buffer(), np.int16)) for batch in batches for row in batch.column(0))
            new, n = train(shared.value, chunks, rate=rate)
            if n:
                flat = np.concatenate([v.ravel() for v in new.values()])
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([flat.tobytes()], pa.binary())], names=["n", "weights"])

        # Averaged in steps between the executors, so that the driver receives few sets of weights.
        fitted, flat = numbered.mapInArrow(run, "n long, weights binary").rdd.map(
            lambda r: (r.n, bytes(r.weights))).treeAggregate((0, b""), _averaged, _averaged)
        if not fitted:
            break
        ends = np.cumsum([v.size for v in weights.values()])
        weights = {k: part.reshape(v.shape) for (k, v), part in zip(
            weights.items(), np.split(np.frombuffer(flat, np.float32), ends[:-1]))}
    numbered.unpersist()
    return weights, fitted


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``documents``: token counts, and log10 probability under word counts and under the model."""
    counts = saved(count_words(training), "word-counts")
    words = vocabulary(counts)
    weights, _ = fit_network(training, words)
    shared = documents.sparkSession.sparkContext.broadcast((vars(words), weights))
    unseen = float(np.log10(0.5))

    def work(texts: Texts) -> dict:
        words, weights = Vocabulary(**shared.value[0]), shared.value[1]
        hashes, ending, row = text_tokens(texts)
        known = words.find(hashes)
        tokens = words.tokens(known, ending, row)
        own = np.where(known >= 0, np.log10(words.count[known] + 0.5), unseen) if len(words.count) else np.full(len(known), unseen)
        share = own - np.log10(words.group_tokens + 0.5 * (words.group_words + 1))[ending]
        score = log_probabilities(weights, tokens) / np.log(10) + np.where(tokens.member >= 0, 0, share)
        rare = np.flatnonzero(known < 0)
        per_text = lambda values: np.bincount(row, values, len(texts))
        ends = np.searchsorted(row[rare], np.arange(len(texts) + 1))
        return {"n_tokens": np.bincount(row, minlength=len(texts)), "n_known": per_text(known >= 0).astype(np.int64),
                "base": per_text(own), "score": per_text(score),
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))}

    kind = "n_tokens long, n_known long, base double, score double, rare array<long>"
    # Ids may be missing or shared, so rows are numbered once, in the saved table.
    first = saved(map_texts(documents, ["doc_id"], work, kind).withColumn("row", F.monotonically_increasing_id()),
                  "scored-documents")
    # Rarer words were scored as unseen; their counts make up the difference.
    rare = first.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
    more = rare.join(counts, "word").groupBy("row").agg(
        F.sum("n").alias("more_known"), F.sum(F.col("n") * (F.log10(F.col("count") + 0.5) - unseen)).alias("more"))
    size = float(np.log10(words.total + 0.5 * (words.distinct + 1)))
    more_score = F.coalesce("more", F.lit(0.0))
    return first.drop("rare").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + more_score - F.col("n_tokens") * size).alias("base_score"),
        (F.col("score") + more_score).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of the ids is held out of learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = score_documents(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
