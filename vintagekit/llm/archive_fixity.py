"""Fixity audit of archive replicas with Merkle trees over record offsets.

Each archive file is a sequence of records. Records are hashed, and ordered ranges of offsets are
hashed into trees, one for each file and replica. Two replicas agree if their roots do; where they
don't, only mismatching branches are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized

#: Bytes in the offset range of a lowest node, and how many nodes the one above it joins.
RANGE_BYTES = 1 << 20
FAN_OUT = 32
NODE = ["file", "node"]


def warc_record(url: str, page_id: str, body: str):
    """The bytes of a WARC 1.0 resource record with an HTML body, from three column names."""
    content = F.coalesce(F.col(body), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")), F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary"))


def _records(records: DataFrame) -> DataFrame:
    """Level 0 of the trees: the digest of each record; its node is the offset."""
    digest = F.coalesce(F.sha2("record", 256), F.lit("missing"))
    leaves = records.where(F.col("file").isNotNull() & F.col("offset").isNotNull()).select(
        "file", F.col("offset").cast("long").alias("node"), digest.alias("digest")).distinct()
    # A record stated twice with different bytes stands as both.
    return materialized(leaves.groupBy(*NODE).agg(F.concat_ws("+", F.array_sort(F.collect_set("digest"))).alias("digest")))


def _width(level: int) -> int:
    """How many nodes of ``level`` (offsets for level 0) one node above it spans."""
    return FAN_OUT if level else RANGE_BYTES


def _above(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes one level above those of ``level``."""
    return materialized(
        nodes.groupBy("file", F.floor(F.col("node") / _width(level)).cast("long").alias("above"))
        .agg(F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("node", "digest")))), 256).alias("digest"))
        .withColumnRenamed("above", "node"))


def build_trees(original: DataFrame, replica: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The levels of both replicas' trees, equally high: records first, and last one node for each file."""
    levels = [(_records(original), _records(replica))]
    while len(levels) == 1 or any(side.where(F.col("node") > 0).limit(1).count() for side in levels[-1]):
        levels.append(tuple(_above(side, len(levels) - 1) for side in levels[-1]))
    return levels


def differing_records(levels: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The level-0 nodes that differ, with digests ``a`` and ``b``; below nodes that agree nothing is compared."""
    branch = None
    for level in range(len(levels) - 1, -1, -1):
        sides = levels[level]
        if branch is not None:
            parents = branch.select("file", F.col("node").alias("above"))
            sides = [side.withColumn("above", F.floor(F.col("node") / _width(level)).cast("long")).join(parents, ["file", "above"], "left_semi").drop("above") for side in sides]
        a, b = (side.withColumnRenamed("digest", name) for side, name in zip(sides, "ab"))
        branch = materialized(a.join(b, NODE, "full").where(~F.col("a").eqNullSafe(F.col("b"))))
    return branch


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that differ between two replicas: ``file``, ``offset`` and ``status``.

    Both tables have ``file``, ``offset`` (of the record's first byte) and ``record`` (its bytes).
    Status is ``DAMAGED`` (other bytes), ``LOST`` (only in the original) or ``ADDED`` (only in the
    replica). A null record differs from any bytes. Rows without file or offset belong to no archive
    and are passed over; rows repeated with the same bytes count once.
    """
    status = F.when(F.col("b").isNull(), "LOST").when(F.col("a").isNull(), "ADDED").otherwise("DAMAGED")
    return differing_records(build_trees(original, replica)).select("file", F.col("node").alias("offset"), status.alias("status"))
