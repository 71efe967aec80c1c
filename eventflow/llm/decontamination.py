"""Find and remove passages of benchmark items in training documents.

Each chunk of documents is indexed (:mod:`eventflow.llm.fm_index`) and searched
for every ``WINDOW``-word phrase of the benchmark; an item of fewer words is one
phrase.  The documents are read once and never shuffled.  A phrase can only
stand where all words are benchmark words, so the index leaves out other words
and shorter runs; this loses no occurrence.

Words are lower-cased runs of letters and digits.  Null texts have no words, and
an item without words is never found.  Items that share an id count as one;
items with a null id mark words but are not listed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.fm_index import FmIndex
from eventflow.llm.tokens import LETTER_OR_DIGIT, Texts, Words, texts_of
from eventflow.sources.tables import read_table

WINDOW = 10
# A larger benchmark is searched for in several blocks of about this size, one after the other.
BLOCK_CHARS = 20_000_000
SHARD_BYTES = 2_000_000


class Phrases:
    """The distinct phrases of some benchmark items, and which items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        texts = next(texts_of(pa.array([text for _, text in items], pa.large_string()), 2**62), (0, None))[1]
        self.names = [name for name, _ in items]
        words = texts.words(LETTER_OR_DIGIT, True) if texts else None
        self.vocabulary = np.unique(words.hash) if words else np.zeros(0, np.uint64)
        rows, owner = [], []
        for i in range(len(items)):
            own = np.searchsorted(self.vocabulary, words.hash[words.first[i]:words.first[i + 1]]) + 1
            if len(own):
                size = min(window, len(own))
                cut = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(np.pad(cut, ((0, 0), (window - size, 0))))
                owner.append(np.full(len(cut), i))
        every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
        self.rows, which = np.unique(every, axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        # Items of phrase p: items[first[p]:first[p + 1]]
        order = np.argsort(which.ravel(), kind="stable")
        self.items = np.concatenate(owner)[order] if owner else np.zeros(0, np.int64)
        self.first = np.searchsorted(which.ravel()[order], np.arange(len(self.rows) + 1))

    @classmethod
    def restored(cls, parts: dict) -> Phrases:
        """Phrases from the plain arrays that were broadcast."""
        phrases = cls.__new__(cls)
        vars(phrases).update(parts)
        return phrases

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in some texts: phrase, its first word, and its number of words."""
        none = np.zeros(0, np.int64)
        if not len(self.rows) or not len(words.hash):
            return none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == words.hash)
        # Runs of benchmark words inside one text, long enough for the shortest phrase.
        opens = np.ones(len(known), bool)
        opens[1:] = (np.diff(known) != 1) | (np.diff(words.row[known]) != 0)
        run = np.cumsum(opens) - 1
        keep = np.bincount(run, minlength=1)[run] >= self.lengths.min() if len(run) else opens
        known, run = known[keep], run[keep]
        if not len(known):
            return none, none, none
        gap = np.concatenate([[0], np.cumsum(np.diff(run) != 0)])
        place = np.arange(len(known)) + gap
        symbols, word_at = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
        symbols[place], word_at[place] = at[known] + 1, known
        phrase, start = FmIndex(symbols).search(self.rows, self.lengths)
        return phrase, word_at[start], self.lengths[phrase]


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS, window: int = WINDOW) -> list[Phrases]:
    """The benchmark's phrases in blocks of bounded size, so that each fits in every task."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_chars))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n))
    return [Phrases([tuple(r) for r in items.where(block == i).collect()], window) for i in range(n)]


def _search(documents: DataFrame, blocks: list[Phrases], finish, schema) -> DataFrame:
    """One pass per block; what earlier blocks found travels along in ``#hit`` and ``#found``."""
    spark = documents.sparkSession
    names = documents.columns
    text_at = names.index("text")
    carried = documents.select(*documents.columns, F.lit(None).cast("binary").alias("#hit"),
                               F.array().cast("array<string>").alias("#found"))
    for number, block in enumerate(blocks):
        shared, last = spark.sparkContext.broadcast(vars(block)), number == len(blocks) - 1

        def run(batches, shared=shared, last=last):
            phrases = Phrases.restored(shared.value)
            for batch in batches:
                for at, texts in texts_of(batch.column(text_at), SHARD_BYTES):
                    rows = batch.slice(at, len(texts))
                    words = texts.words(LETTER_OR_DIGIT, True)
                    hit = np.zeros(len(words.hash) + 1, np.int64)
                    phrase, start, size = phrases.find(words)
                    np.add.at(hit, start, 1)
                    np.add.at(hit, start + size, -1)
                    hit = np.cumsum(hit[:-1]) > 0
                    found = [set(x) for x in rows.column(len(names) + 1).to_pylist()]
                    for text, p in np.unique(np.stack([words.row[start], phrase]), axis=1).T:
                        found[text].update(phrases.names[i] for i in phrases.items[phrases.first[p]:phrases.first[p + 1]])
                    for i, before in enumerate(rows.column(len(names)).to_pylist()):
                        if before:
                            own = slice(words.first[i], words.first[i + 1])
                            hit[own] |= np.unpackbits(np.frombuffer(before, np.uint8), count=own.stop - own.start) > 0
                    found = [sorted(x - {None}) for x in found]
                    if last:
                        yield finish(rows, texts, words, hit, found)
                    else:
                        packed = [np.packbits(hit[a:b]).tobytes() for a, b in zip(words.first, words.first[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns[:-2], pa.array(packed, pa.binary()), pa.array(found, rows.schema[-1].type)],
                            schema=rows.schema)

        carried = carried.mapInArrow(run, schema if last else carried.schema)
    return carried


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``documents``: its words, those inside a benchmark phrase, and the items found."""
    def finish(rows, texts, words, hit, found):
        counts = np.bincount(words.row[hit], minlength=len(texts))
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(words.counts()), pa.array(counts.astype(np.int64)), pa.array(found, pa.list_(pa.string()))],
            names=["doc_id", "n_words", "n_hit", "items"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _search(documents.select("doc_id", "text"), benchmark_blocks(benchmark, block_chars, window), finish,
                   f"doc_id {kind}, n_words long, n_hit long, items array<string>")


def _without(texts: Texts, i: int, words: Words, hit: np.ndarray) -> str:
    """Text ``i`` without its marked words and what stands between two of them."""
    own = np.arange(words.first[i], words.first[i + 1])
    marked = np.concatenate([[False], hit[own], [False]])
    opens, closes = own[marked[1:-1] & ~marked[:-2]], own[marked[1:-1] & ~marked[2:]]
    at, parts = texts.offsets[i], []
    for a, b in zip(words.start[opens], words.end[closes]):
        parts.append(texts.data[at:a].tobytes())
        at = b
    parts.append(texts.data[at:texts.offsets[i + 1]].tobytes())
    return b"".join(parts).decode("utf-8", "replace")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents without benchmark passages; a text that held nothing else is dropped.

    Texts without such passages, and all other columns, stay as they are, but
    ``n_chars`` follows a changed text.
    """
    names = documents.columns

    def finish(rows, texts, words, hit, found):
        columns = dict(zip(names, rows.columns))
        changed = np.bincount(words.row[hit], minlength=len(texts)) > 0
        old = columns["text"].to_pylist()
        new = [_without(texts, i, words, hit) if changed[i] else old[i] for i in range(len(old))]
        columns["text"] = pa.array(new, columns["text"].type)
        if "n_chars" in columns:
            sizes = [len(t) if c else n for t, c, n in zip(new, changed, columns["n_chars"].to_pylist())]
            columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
        left = np.bincount(words.row[~hit], minlength=len(texts)) > 0
        return pa.RecordBatch.from_arrays(list(columns.values()), names=names).filter(pa.array(left | ~changed))

    return _search(documents, benchmark_blocks(benchmark, block_chars, window), finish, documents.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words they cover."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
