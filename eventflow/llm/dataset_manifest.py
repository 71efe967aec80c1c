"""A hash-tree manifest of a dataset, with a proof for every document.

Each document is a leaf.  Runs of ``FAN_OUT`` neighbours are hashed to their
parent until one node is left: first within each source, in the order of the
ids, then over the sources.  Whoever knows the root can check a copy of one document
with its proof, the siblings on the way up.

Proofs are found by pointer jumping.  At first each node holds its own siblings and
points to its parent.  A self-join appends what the node pointed to holds, and takes over its
pointer, so the distance doubles each time.  Nodes that no leaf can point to any
more are left out.  A join thus has either many ancestors, each for few leaves, or so few of
them that Spark broadcasts them.

Documents that share an id are ordered by their hash; a null id comes first.
Null and empty texts have different leaves.  An empty table has no root, and no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.operators.ordering import even_blocks, null_safe_left_join, ranked

FAN_OUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# So many levels are hashed in one step, from groups of at most FAN_OUT ** LEVELS nodes.
LEVELS = 6
# The tree over the roots of all sources; those of the sources are numbered from 0.
TOP = -1

_NODE = "struct<tree: bigint, height: int, place: bigint>"
_NODES_SCHEMA = "tree bigint, top int, height int, place bigint, hash binary, before binary, after binary"


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document: each field as its size in bytes, a colon and its value, or ``-`` for null."""
    parts = []
    for name in FIELDS:
        value = fields[name].cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def _hash_up(group: pa.Table) -> pa.Table:
    """The nodes above some neighbours, ``LEVELS`` high or to the root, and the siblings of all but the highest."""
    rows = sorted(zip(group["place"].to_pylist(), group["hash"].to_pylist()))
    tree, top, height = (group[c][0].as_py() for c in ("tree", "top", "height"))
    first, level, made = rows[0][0], [h for _, h in rows], []
    for height in range(height, min(height + LEVELS, top)):
        above = []
        for at in range(0, len(level), FAN_OUT):
            run = level[at:at + FAN_OUT]
            made += [(tree, top, height, first + at + i, own, b"".join(run[:i]), b"".join(run[i + 1:])) for i, own in enumerate(run)]
            above.append(hashlib.sha256("".join(h.hex() for h in run).encode()).digest())
        first, level = first // FAN_OUT, above
        height += 1
    made += [(tree, top, height, first + i, own, None, None) for i, own in enumerate(level)]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*made), types)]
    return pa.table(columns, names=["tree", "top", "height", "place", "hash", "before", "after"])


def _height(leaves: Column) -> Column:
    """Levels above so many leaves until one node is left."""
    return sum(((leaves > F.lit(FAN_OUT**i)).cast("int") for i in range(39)), F.lit(0))


def hash_trees(leaves: DataFrame) -> DataFrame:
    """All nodes of some trees, from ``tree``, ``top`` (its height), ``place`` and ``hash`` of their leaves.

    ``before`` and ``after`` are the hashes of a node's siblings; both are null for a root.
    """
    highest = leaves.agg(F.max("top")).first()[0] or 0
    level, nodes = leaves.select("tree", "top", F.lit(0).alias("height"), "place", "hash"), []
    for base in range(0, max(highest, 1), LEVELS):
        made = saved(level.groupBy("tree", F.floor(F.col("place") / FAN_OUT**LEVELS).alias("part")).applyInArrow(
            _hash_up, _NODES_SCHEMA), "hash-tree")
        unfinished = F.col("before").isNull() & (F.col("height") < F.col("top"))
        nodes.append(made.where(~unfinished))
        level = made.where(unfinished).select("tree", "top", "height", "place", "hash")
    whole = nodes[0]
    for more in nodes[1:]:
        whole = whole.union(more)
    return whole


def _pointers(nodes: DataFrame) -> DataFrame:
    """Each node but the roots with its siblings as ``path`` and its parent as ``up``; a source's root is a leaf at the top."""
    parent = F.struct("tree", (F.col("height") + 1).alias("height"), F.floor(F.col("place") / FAN_OUT).alias("place"))
    root = F.struct(F.lit(TOP).alias("tree"), F.lit(0).alias("height"), F.col("tree").alias("place"))
    reaches_root = (F.col("tree") != TOP) & (F.col("height") + 1 >= F.col("top"))
    inside = F.col("height") < F.col("top")
    return nodes.where(inside | ((F.col("tree") != TOP) & (F.col("height") == 0))).select(
        F.struct("tree", "height", "place").cast(_NODE).alias("node"), "hash",
        F.when(reaches_root, root.cast(_NODE)).otherwise(parent.cast(_NODE)).alias("up"),
        F.when(inside, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:binary,after:binary>>")).alias("path"))


def _jump(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Append the path of the node that each one points to, and point to where that points."""
    far = ancestors.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
    kept = [c for c in nodes.columns if c not in ("up", "path")]
    return nodes.join(far, "up", "left").select(
        *kept, F.coalesce("_up", "up").alias("up"), F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path")).alias("path"))


def paths_to_root(nodes: DataFrame, depth: int) -> DataFrame:
    """Every leaf of the sources (``tree``, ``place``, ``hash``) with all siblings up to the root, lowest first."""
    pointers = saved(_pointers(nodes), "tree-pointers")
    at_bottom = (F.col("node.tree") != TOP) & (F.col("node.height") == 0)
    leaves, ancestors = pointers.where(at_bottom), pointers.where(~at_bottom).drop("hash")
    for step in range(depth.bit_length()):
        leaves = _jump(leaves, ancestors)
        # From here on, leaves point at least twice as far.
        needed = (F.col("node.tree") == TOP) | (F.col("node.height") >= 2 << step)
        ancestors = saved(_jump(ancestors.where(needed), ancestors), "tree-pointers")
    return leaves.select("node.tree", "node.place", "hash", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(path, leaf, lambda own, step: F.unhex(F.sha2(F.concat(_hex(step["before"]), _hex(own), _hex(step["after"])), 256)))


def verified_documents(documents: DataFrame, received: str = "text") -> DataFrame:
    """The manifest of ``documents``, and whether the texts that a copy holds agree with it.

    ``received`` names the column with the copy's text.  Per document: ``leaf``,
    ``subroot`` of its source, ``root``, ``proof_sha256`` (over the siblings, lowest level first),
    ``folded_root`` (from the received text and the proof) and ``verified`` (it equals ``root``).
    """
    fields = {name: F.col(name) for name in FIELDS}
    other = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_hash(fields | {"text": F.col(received)}))
    leaves = saved(documents.select("doc_id", "source", leaf_hash(fields).alias("hash"), other.alias("received")), "leaves")
    # The order of sources is that of their bytes, of which the first four cut it into ranges.
    start = F.conv(F.rpad(F.hex(F.substring(F.col("source").cast("binary"), 1, 4)), 8, "0"), 16, 10).cast("long")
    sources = ranked(leaves.groupBy("source").agg(F.count("*").alias("leaves")), [], ["source"], start, "tree")
    sources = saved(sources.select("source", (F.col("tree") - 1).alias("tree"), _height(F.col("leaves")).alias("top")), "sources")
    placed = ranked(leaves, ["source"], ["doc_id", "hash"], even_blocks(leaves, "doc_id"), "place")
    placed = saved(null_safe_left_join(placed, sources, ["source"]).withColumn("place", F.col("place") - 1), "placed-leaves")
    nodes = hash_trees(placed)
    subroots = saved(nodes.where("height = top").select("tree", F.col("hash").alias("subroot")), "subroots")
    n_sources = sources.count()
    top = hash_trees(subroots.select(F.lit(TOP).cast("long").alias("tree"), _height(F.lit(n_sources)).alias("top"),
                                     F.col("tree").alias("place"), F.col("subroot").alias("hash")))
    highest = [nodes.agg(F.max("top")).first()[0] or 0, top.agg(F.max("top")).first()[0] or 0]
    root = top.where("height = top").select("hash").first()
    paths = paths_to_root(nodes.union(top), sum(highest))
    whole = (placed.select("tree", "place", "doc_id", "received").join(paths, ["tree", "place"]).join(subroots, "tree"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), "")
    root_hash = F.lit(root[0].hex() if root else None).cast("string")
    return whole.select(
        "doc_id", _hex(F.col("hash")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), root_hash.alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), _hex(folded(F.coalesce("received", "hash"), F.col("path"))).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
