"""Near-duplicate documents: one-permutation hashing, banded buckets and star-shaped candidate pairs.

1. Each text becomes its set of word shingles, hashed.  One permutation of the
   hash space is cut into ``BINS`` bins; the least hash of each bin is the
   signature, and empty bins borrow from occupied ones chosen by a fixed
   sequence (optimal densification).
2. Texts with equal sets form a class; only its smallest id goes on.
3. Some bins make a band, and texts that agree in a band share a bucket.  The
   hub of a bucket is the member that shares most buckets with others.  Each
   text is compared with the best hub it meets, then with those of its buckets that
   still hold texts of other groups.  What is then left in such buckets is searched
   completely by rare shingles; so nothing is cut off, and no group is expanded into all its pairs.
4. Links are confirmed on the full shingle sets and joined to components.

Texts are compared after A-Z are lower-cased.  Fewer words than a shingle form one
shingle; null or blank texts have none and are linked with nothing.  Rows that
share an id are one document; a null id is never linked.  Bands are
as long as they can be while two texts just at the threshold share no bucket, and
so may be missed, in fewer than one of 10,000 pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.storage import saved
from eventflow.llm.tokens import Texts, map_texts, mix, sequence_hashes
from eventflow.sources.tables import read_table

BINS = 256
MAX_MISSED = 1e-4
SHINGLE_WORDS = 5
MIN_PERCENT = 80
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_TRIES = 4096


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text."""
    words = texts.words(fold_case=True)
    hashes = sequence_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.first, words.first[1:]):
        if b - a >= size:
            sets.append(np.unique(hashes[a:b - size + 1]))
        else:
            sets.append(sequence_hashes(words.hash[a:b], int(b - a)) if b > a else hashes[:0])
    return sets


def band_rows(min_percent: int) -> int:
    """The most bins per band with which pairs at the threshold are missed less often than ``MAX_MISSED``."""
    missed = lambda rows: (1 - (min_percent / 100) ** rows) ** (BINS // rows)
    return max((rows for rows in range(1, BINS + 1) if missed(rows) < MAX_MISSED), default=1)


def _lenders() -> np.ndarray:
    """For each bin, the bins it tries to borrow from, in order."""
    return np.random.default_rng(29).integers(0, BINS, (_TRIES, BINS))


def signature(hashes: np.ndarray, lenders: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin takes that of the first occupied lender."""
    where = (hashes >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(where, prepend=-1))
    least, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[where[first]], full[where[first]] = hashes[first], True
    empty = np.flatnonzero(~full)
    for some in (lenders[:24], lenders):
        found = full[some[:, empty]]
        turn = found.argmax(axis=0)
        got = found[turn, np.arange(len(empty))]
        least[empty[got]] = least[some[turn[got], empty[got]]]
        empty = empty[~got]
        if not len(empty):
            break
    least[empty] = hashes[0]
    return least


def _features(documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Set size, fingerprint and band keys of each text (no bands where only equal sets can be linked)."""
    n_rows = band_rows(min_percent)
    n_bands = BINS // n_rows
    multipliers = np.random.default_rng(31).integers(1, 2**63, n_rows, dtype=np.uint64) | np.uint64(1)
    salts = mix(np.arange(n_bands, dtype=np.uint64) + np.uint64(97))

    def work(texts: Texts) -> dict:
        lenders = _lenders()
        sets = shingle_sets(texts, shingle_words)
        bands = []
        for s in sets:
            # The nearest other set has one shingle more.
            if 100 * len(s) < min_percent * (len(s) + 1):
                bands.append(None)
            else:
                rows = signature(s, lenders)[:n_bands * n_rows].reshape(n_bands, n_rows)
                bands.append(mix((mix(rows) * multipliers).sum(axis=1) ^ salts).view(np.int64))
        other = np.uint64(0x9FB21C651E98DF25)
        return {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "print_a": np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64),
            "print_b": np.array([mix(s ^ other).sum() for s in sets], np.uint64).view(np.int64),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }

    return map_texts(documents, ["doc_id"], work,
                     "n_shingles long, print_a long, print_b long, bands array<long>")


def _shingles(documents: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle sets of some documents."""
    def work(texts: Texts) -> dict:
        sets = [s.view(np.int64) for s in shingle_sets(texts, shingle_words)]
        return {"shingles": pa.array(sets, pa.list_(pa.int64()))}

    return map_texts(documents.join(ids, "doc_id", "left_semi"), ["doc_id"], work, "shingles array<long>")


def _compared(pairs: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (``hub``, ``doc``) with the distance of their full sets (1 - similarity), and whether they are ``linked``."""
    pairs = saved(pairs, "pairs")
    ids = pairs.select(F.col("hub").alias("doc_id")).union(pairs.select("doc")).distinct()
    sets = saved(_shingles(documents, ids, shingle_words).dropDuplicates(["doc_id"]), "shingles")
    both = (pairs.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("x")), "hub")
            .join(sets.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("y")), "doc"))
    counted = both.select("hub", "doc", F.size(F.array_intersect("x", "y")).alias("common"),
                          (F.size("x") + F.size("y")).alias("sizes"))
    either = F.col("sizes") - F.col("common")
    return saved(counted.select("hub", "doc", (1 - F.col("common") / either).alias("distance"),
                                (F.col("common") * 100 >= either * min_percent).alias("linked")), "compared")


def _unsettled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Members of the buckets that hold texts of different groups, with their group as ``part``."""
    named = members.withColumn("part", F.col("doc"))
    if labels is not None:
        named = members.join(labels.select(F.col("node").alias("doc"), "component"), "doc", "left").select(
            *members.columns, F.coalesce("component", "doc").alias("part"))
    named = saved(named, "labelled-buckets")
    mixed = saved(named.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                  .where("low < high").select("bucket"), "unsettled-buckets")
    return saved(named.join(mixed, "bucket"), "unsettled-members")


def _hub_pairs(named: DataFrame, min_percent: int) -> DataFrame:
    """Each member of a bucket with the bucket's hub, if they are of different groups and similar size."""
    hubs = saved(named.groupBy("bucket").agg(
        F.max(F.struct("weight", F.negative("doc").alias("order"), "doc", "n", "part")).alias("hub")), "hubs")
    sizes = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * min_percent
    return named.join(hubs, "bucket").where(F.col("part") != F.col("hub.part")).where(sizes).select(
        "doc", F.col("hub.doc").alias("hub"), F.col("hub.weight").alias("hub_weight"))


def _rare_shingles(texts: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Those shingles of each text of which two similar texts must share one.

    With shingles sorted from rare to common, these are the first
    ``n - min_percent * n / 100 + 1``.  Texts that merely share a frequent passage have none in common.
    ``room`` is how many shingles a text can have in common with one whose first common shingle this is.
    """
    sets = saved(_shingles(documents, texts.select(F.col("doc").alias("doc_id")), shingle_words)
                 .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("doc"), F.explode("shingles").alias("shingle")), "unsettled-shingles")
    # Shingles of a single text can be common to no pair, but take their place in the order.
    counts = saved(sets.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle-counts")
    shared = sets.join(counts, "shingle").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
    rarest = F.col("n") - F.ceil(F.col("n") * min_percent / 100) + 1 - (F.col("n") - F.size("shared"))
    return shared.join(texts, "doc").where(rarest > 0).select(
        *texts.columns, F.size("shared").alias("m"), F.posexplode(F.slice("shared", F.lit(1), rarest.cast("int"))).alias("at", "s")).select(
            *texts.columns, "s.shingle", (F.col("m") - F.col("at")).alias("room"))


def _can_be_linked(min_percent: int):
    """Whether texts ``a`` and ``b`` have room for enough common shingles, if the joined one is their first."""
    return F.least("a.room", "b.room") * (100 + min_percent) >= (F.col("a.n") + F.col("b.n")) * min_percent


def _remaining_pairs(named: DataFrame, stars: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """All pairs of different groups, among the texts of unsettled buckets, that could still be linked.

    ``stars`` tells which hub a text is linked with, and at which distance.  As
    the distance of sets obeys the triangle inequality, hubs that are far apart
    rule out all pairs of their stars at once.
    """
    texts = named.select("doc", "part", "n").distinct().join(stars, "doc", "left").select(
        "doc", "part", "n", F.coalesce("hub", "doc").alias("hub"), F.coalesce("distance", F.lit(0.0)).alias("reach"))
    rare = saved(_rare_shingles(saved(texts, "unsettled-texts"), documents, shingle_words, min_percent), "rare-shingles")
    by_star = saved(rare.groupBy("shingle", "hub", "part").agg(
        F.max("reach").alias("reach"), F.max("room").alias("room"), F.min("n").alias("n")), "shingles-of-stars")
    a, b = by_star.alias("a"), by_star.alias("b")
    meetings = saved(a.join(b, "shingle").where(
        (F.col("a.hub") < F.col("b.hub")) & (F.col("a.part") != F.col("b.part")) & _can_be_linked(min_percent)).select(
            "shingle", F.col("a.hub").alias("hub"), F.col("b.hub").alias("doc"), (F.col("a.reach") + F.col("b.reach")).alias("reach"),
            F.col("b.room").alias("room_b"), F.col("b.n").alias("n_b")),
        "meetings-of-stars")
    met = saved(meetings.groupBy("hub", "doc").agg(F.max("reach").alias("reach")), "stars-that-meet")
    most = 1 - min_percent / 100 + 1e-9
    near = _compared(met.select("hub", "doc"), documents, shingle_words, min_percent).join(met, ["hub", "doc"]) \
        .where(F.col("distance") <= F.col("reach") + most).select("hub", "doc", "distance")
    # Only texts that hold the shingle at which their stars meet are brought together.
    near = saved(near.join(meetings, ["hub", "doc"]).groupBy(
        F.col("hub").alias("hub_a"), F.col("doc").alias("hub_b"), "distance", F.col("shingle").alias("at")).agg(
            F.max("room_b").alias("room_b"), F.min("n_b").alias("n_b")), "near-stars")
    a, b = rare.alias("a"), rare.alias("b")
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * min_percent
    has_room = F.least("a.room", "room_b") * (100 + min_percent) >= (F.col("a.n") + F.col("n_b")) * min_percent
    return (near.join(a, (F.col("hub_a") == F.col("a.hub")) & (F.col("at") == F.col("a.shingle")) & has_room)
            .join(b, (F.col("hub_b") == F.col("b.hub")) & (F.col("at") == F.col("b.shingle")))
            .where((F.col("a.part") != F.col("b.part")) & sizes & _can_be_linked(min_percent) & (near["distance"] <= F.col("a.reach") + F.col("b.reach") + most))
            .select(F.col("a.doc").alias("hub"), F.col("b.doc").alias("doc")).distinct())


def _links(members: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame | None:
    """Component of each linked text, from buckets of (``bucket``, ``doc``, ``n``, ``weight``)."""
    compared = lambda pairs: _compared(pairs, documents, shingle_words, min_percent).where("linked")
    # Members of a large group share many buckets; the best hub they meet links most of them at once.
    first = _hub_pairs(members.withColumn("part", F.col("doc")), min_percent)
    stars = compared(first.groupBy("doc").agg(
        F.max_by("hub", F.struct("hub_weight", F.negative("hub"))).alias("hub"))).select("doc", "hub", "distance")
    edges = stars.select("hub", "doc")
    for further in (lambda left: _hub_pairs(left, min_percent).select("hub", "doc").distinct(),
                    lambda left: _remaining_pairs(left, stars, documents, shingle_words, min_percent)):
        labels = None if edges.isEmpty() else connected_components(edges)
        left = _unsettled(members, labels)
        if left.isEmpty():
            return labels
        edges = edges.union(compared(further(left)).select("hub", "doc"))
    return None if edges.isEmpty() else connected_components(edges)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row: ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (it is that one).

    Documents are linked if at least ``min_percent`` per cent of the shingles
    of both are shared.
    """
    features = saved(_features(documents, shingle_words, min_percent), "shingle-features")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = saved(features.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")), "equal-sets")
    buckets = saved(classes.where("bands is not null").select(
        F.col("first_id").alias("doc"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")), "buckets")
    # Keys that are counted and then joined are saved between, so that Spark can split a hot one in the join.
    shared = saved(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared-keys")
    members = buckets.join(shared, "bucket")
    weights = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    members = saved(members.join(weights, "doc").select("bucket", "doc", "n", "weight"), "shared-buckets")
    labels = _links(members, documents, shingle_words, min_percent)
    groups = classes.select(*prints, F.col("first_id").alias("component_id"))
    if labels is not None:
        groups = groups.join(labels.withColumnRenamed("node", "component_id"), "component_id", "left").select(
            *prints, F.coalesce("component", "component_id").alias("component_id"))
    alone = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    linked = features.drop("bands").where(~alone).join(groups, prints)
    return (linked.select("doc_id", "n_shingles", "component_id")
            .union(features.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         min_percent: int = MIN_PERCENT) -> DataFrame:
    """The documents with one of each near-duplicate group left, that with the smallest id."""
    dropped = near_duplicate_groups(documents, shingle_words, min_percent).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)
