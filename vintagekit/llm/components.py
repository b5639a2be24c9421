"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds one row per undirected link between the nodes in columns ``a`` and ``b``;
    loops, repeats and nulls are ignored. Returns ``node`` and ``component``, without nodes
    that have no link. Each round hangs a node's larger neighbours, then its smaller ones,
    under the smallest neighbour, so the number of rounds grows with the logarithm of the
    longest chain and no node's neighbours are gathered in one row.
    """
    edges = materialized(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct())
    seen = _digest(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.join(smallest, "u").where(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").select(
            F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
        edges = materialized(smaller.distinct())
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
