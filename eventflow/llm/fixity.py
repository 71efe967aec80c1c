"""Web archives and their fixity audit: hash trees over ordered offset ranges, compared from the root down.

An archive is stored as rows of ``archive``, ``offset`` and ``record`` (the
bytes of one WARC record).  A tree's leaves are ranges of ``RANGE_BYTES``
offsets; the hash of a leaf covers offset and content of all records that begin
in it, in order.  Each higher node hashes ``FAN_OUT`` neighbours.  Two replicas
are compared at the roots, and only below nodes that differ are the children
looked at, so sound archives cost one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

RANGE_BYTES = 1 << 16
FAN_OUT = 16


def warc_record(url: Column, record_id: Column, date: Column, payload: Column) -> Column:
    """A WARC/1.1 resource record with the payload's digest, as bytes; nulls count as empty."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Date: "), date, F.lit("\r\nWARC-Record-ID: <urn:uuid:"), record_id,
        F.lit(">\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def record_hashes(archive: DataFrame) -> DataFrame:
    """Offset, length and SHA-256 of each record; a missing record hashes as empty."""
    record = F.coalesce("record", F.lit(b""))
    return archive.select("archive", "offset", F.octet_length(record).alias("length"), F.sha2(record, 256).alias("hash"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The tree's levels from the leaves to the roots: ``archive``, ``node`` and ``hash``.

    Each level is a grouped sum over ranges of bounded size, so one large
    archive is hashed by many tasks.
    """
    entry = F.concat_ws(":", "offset", "length", "hash")
    level = records.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        F.sha2(F.concat_ws(",", F.transform(F.sort_array(F.collect_list(F.struct("offset", entry.alias("entry")))),
                                            lambda x: x["entry"])), 256).alias("hash"))
    levels = [saved(level, "fixity-leaves")]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        level = levels[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
            F.sha2(F.concat_ws(",", F.transform(
                F.sort_array(F.collect_list(F.struct(F.col("node").alias("child"), "hash"))),
                lambda x: F.concat_ws(":", x["child"], x["hash"]))), 256).alias("hash"))
        levels.append(saved(level, "fixity-level"))
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ, or that only one side has."""
    keys = [F.col("a.archive").eqNullSafe(F.col("b.archive")), F.col("a.node") == F.col("b.node")]
    return left.alias("a").join(right.alias("b"), keys[0] & keys[1], "full").where(
        ~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(
            F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.node", "b.node").alias("node"))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two replicas of some archives differ: ``archive``, ``offset``, ``fault`` and both hashes.

    A record is ``changed``, ``missing`` from the replica or ``extra`` in it.
    Equal replicas, and empty ones, give no rows.  Records repeated at one offset count once.
    """
    sides = [saved(record_hashes(side).distinct(), "fixity-records") for side in (primary, replica)]
    left, right = (hash_tree(side) for side in sides)
    # A shorter tree has its root as the only node of each higher level.
    while len(left) != len(right):
        short = left if len(left) < len(right) else right
        short.append(short[-1].select("archive", "node", F.sha2(F.concat_ws(":", "node", "hash"), 256).alias("hash")))
    suspects = _differing(left[-1], right[-1])
    for a, b in zip(left[-2::-1], right[-2::-1]):
        below = lambda level, up=suspects: level.alias("c").join(
            up.alias("p"), F.col("c.archive").eqNullSafe(F.col("p.archive"))
            & (F.floor(F.col("c.node") / FAN_OUT) == F.col("p.node")), "left_semi")
        suspects = saved(_differing(below(a), below(b)), "fixity-suspects")
    inside = lambda side: side.alias("r").join(
        suspects.alias("s"), F.col("r.archive").eqNullSafe(F.col("s.archive"))
        & (F.floor(F.col("r.offset") / RANGE_BYTES) == F.col("s.node")), "left_semi")
    a, b = inside(sides[0]).alias("a"), inside(sides[1]).alias("b")
    same_place = F.col("a.archive").eqNullSafe(F.col("b.archive")) & (F.col("a.offset") == F.col("b.offset"))
    return a.join(b, same_place, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.offset", "b.offset").alias("offset"),
        F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("changed").alias("fault"),
        F.col("a.hash").alias("primary_hash"), F.col("b.hash").alias("replica_hash"))
