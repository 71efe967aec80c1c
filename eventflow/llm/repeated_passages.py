"""Remove passages that stand in several places, found as repeated paths of a de Bruijn graph.

The graph's edges are the ``WINDOW``-word windows of all texts.  Nearly every
window of a large corpus is unique, so edges are never listed one by one:

1. Each window has an anchor, its ``ANCHOR_WORDS``-word run with the least hash.
   Successive windows with the same anchor form a path without branches, about
   a dozen windows long.  Only paths travel: anchor, a hash of the path's
   words, and its coordinates (document and first window).
2. A path found at several coordinates is repeated as a whole.
3. Where different paths share an anchor, repeats begin, end or branch.  There,
   single windows are read again at their coordinates and compared.
4. Repeated paths and windows of a document are joined to spans, and their
   words are removed.

Words are taken as they are.  Null and empty texts have none; shorter texts than
a window stay whole.  Rows that share an id, or have none, are compared and
cleaned like all others, each by its own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.llm.tokens import Words, mix, sequence_hashes, texts_of, windows_inside
from eventflow.sources.tables import read_table

WINDOW = 35
ANCHOR_WORDS = 8
# What tells the rows of the corpus apart, also those with a shared or missing id; equal rows may share it.
ROW = ["doc", "copy"]
_PLACE_BITS = np.uint64(30)  # a string of 2 GB has at most 2 ** 30 words


def anchors(hashes: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    """For each window, the place of its anchor (the leftmost of equal ones)."""
    runs = sequence_hashes(hashes, anchor_words)
    place = np.arange(len(runs), dtype=np.uint64)
    least = ((runs >> _PLACE_BITS) << _PLACE_BITS) | place
    span, size = window - anchor_words + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = span - size
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    return (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def paths(words: Words, window: int, anchor_words: int) -> dict:
    """Unbranched paths of all texts: text, first window in it, further windows, anchor and hash."""
    edge = sequence_hashes(words.hash, window)
    at = np.flatnonzero(windows_inside(words, window))
    if not len(at):
        return dict.fromkeys(("row", "start", "more", "anchor", "path"), at)
    anchor = anchors(words.hash, window, anchor_words)[at]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(at) != 1)]))
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1]
    more = last - first
    # First and last window overlap, so together they tell all words of the path.
    path = mix(edge[first] + np.uint64(3) * mix(edge[last]) + more.astype(np.uint64))
    row = words.row[first]
    return {"row": row, "start": (first - words.first[row]).astype(np.int32), "more": more.astype(np.int32),
            "anchor": sequence_hashes(words.hash, anchor_words)[anchor[begins]].view(np.int64), "path": path.view(np.int64)}


def _marked(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the columns ``ROW``, which are never null."""
    kind = documents.schema["doc_id"].dataType
    no_id = F.lit("" if kind.typeName() == "string" else 0).cast(kind)
    return documents.select("doc_id", "text", F.coalesce("doc_id", no_id).alias("doc"),
                            F.xxhash64("text", F.col("doc_id").isNull()).alias("copy"))


def _all_paths(documents: DataFrame, window: int, anchor_words: int) -> DataFrame:
    kind = documents.schema["doc"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for at, texts in texts_of(batch.column(2)):
                found = paths(texts.words(), window, anchor_words)
                row = pa.array(found.pop("row") + at)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row),
                                                  *map(pa.array, found.values())], names=[*ROW, *found])

    return documents.select(*ROW, "text").mapInArrow(
        run, f"doc {kind}, copy long, start int, more int, anchor long, path long")


def _single_windows(documents: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Read the windows of some paths again at their coordinates: row, window, two hashes."""
    kind = documents.schema["doc"].dataType.simpleString()
    wanted = places.groupBy(*ROW).agg(F.collect_list("start").alias("start"), F.collect_list("more").alias("more"))

    def run(batches):
        for batch in batches:
            starts, mores = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for at, texts in texts_of(batch.column(2)):
                words = texts.words()
                first = np.concatenate([np.asarray(s) + words.first[i] for i, s in enumerate(starts[at:at + len(texts)])])
                count = np.concatenate([np.asarray(m) + 1 for m in mores[at:at + len(texts)]])
                row = np.repeat(np.arange(len(texts)), [len(s) for s in starts[at:at + len(texts)]])
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
                row = np.repeat(row, count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + at)), batch.column(1).take(pa.array(row + at)),
                    pa.array((place - words.first[row]).astype(np.int32)),
                    pa.array(sequence_hashes(words.hash, window)[place].view(np.int64)),
                    pa.array(sequence_hashes(mix(words.hash), window)[place].view(np.int64))],
                    names=[*ROW, "start", "edge_a", "edge_b"])

    return documents.select(*ROW, "text").join(wanted, ROW).mapInArrow(
        run, f"doc {kind}, copy long, start int, edge_a long, edge_b long")


def _repeated_spans(documents: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Where repeated windows begin: the row, word ``start``, and how many ``more`` follow at once."""
    found = _all_paths(documents, window, anchor_words)
    # Most anchors stand in one place only; their paths end here.
    # (Keys that are counted and then joined are saved between, so that Spark can split a hot one in the join.)
    shared = saved(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    found = saved(found.join(shared, "anchor"), "paths-with-shared-anchors")
    by_path = saved(found.groupBy("anchor", "path").agg(
        F.count("*").alias("n"), F.min(F.struct(*ROW, "start", "more")).alias("place")), "distinct-paths")
    whole = found.join(by_path.where("n > 1").select("anchor", "path"), ["anchor", "path"]).select(*ROW, "start", "more")
    # One place of each path stands for all, as the others are repeated as a whole.
    forks = by_path.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor")
    single = saved(_single_windows(documents, by_path.join(forks, "anchor").select("place.*"), window), "windows-at-forks")
    edges = ["edge_a", "edge_b"]
    again = saved(single.groupBy(*edges).agg(F.count("*").alias("n")).where("n > 1").select(*edges), "repeated-windows")
    return whole.union(single.join(again, edges).select(*ROW, "start", F.lit(0).alias("more")))


def _kept(documents: DataFrame, window: int, anchor_words: int, work, schema: str) -> DataFrame:
    """Call ``work`` with each text's words as bytes and the marks of those to remove."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = _marked(documents)
    # Equal rows bring the same spans; a set holds each once.
    spans = _repeated_spans(rows, window, anchor_words).groupBy(*ROW).agg(F.collect_set(F.struct("start", "more")).alias("s")) \
        .select(*ROW, F.col("s.start").alias("start"), F.col("s.more").alias("more"))

    def run(batches):
        for batch in batches:
            starts, mores = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for at, texts in texts_of(batch.column(1)):
                words, made = texts.words(), []
                for i in range(len(texts)):
                    a, b = words.first[i], words.first[i + 1]
                    steps = np.zeros(b - a + 1, np.int64)
                    if starts[at + i]:
                        start = np.asarray(starts[at + i])
                        np.add.at(steps, np.minimum(start, b - a), 1)
                        np.add.at(steps, np.minimum(start + np.asarray(mores[at + i]) + window, b - a), -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    made.append(work(texts, words.start[a:b], words.end[a:b], gone))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(c) for c in zip(*made))],
                    names=["doc_id", *(c.split()[0] for c in schema.split(", "))])

    return rows.join(spans, ROW, "left").select("doc_id", "text", "start", "more").mapInArrow(
        run, f"doc_id {kind}, {schema}")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, and ``kept_text``, the other words joined by spaces."""
    def work(texts, start, end, gone):
        kept = [texts.data[a:b].tobytes() for a, b in zip(start[~gone], end[~gone])]
        return len(gone), int(gone.sum()), b" ".join(kept).decode("utf-8", "replace")

    return _kept(documents, window, anchor_words, work, "n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once repeated 35-word passages are gone, as counts and a digest."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
