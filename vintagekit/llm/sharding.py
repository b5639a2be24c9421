"""A uniformly random shuffle of a table into shards whose sizes differ by one row at most.

How many rows each partition sends to each shard is drawn first, from the multivariate
hypergeometric distribution: these are the counts that a uniform permutation of the whole table
would give. Each partition is permuted on its own, sends its rows in stretches of the drawn lengths,
and the arrived rows are permuted again. Every order of the table is equally likely.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized

#: Partitions beyond this number are joined, so that the matrix stays small.
MAX_PARTITIONS = 16_384
#: Each shard is permuted in so many parts.
PARTS = 1024
#: ``monotonically_increasing_id`` counts the rows of a partition in these bits.
ROW_BITS = 33


def draw_marked(rng: np.random.Generator, marked: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` balls are marked, taken without return from an urn of ``marked`` and ``others``.

    The chances follow from each other by their exact ratios. Counts more than twelve standard
    deviations from the mean are left out; their chance is below the precision of a double.
    """
    total = marked + others
    mean = drawn * marked / max(total, 1)
    reach = 30 + 12 * math.sqrt(mean * others / max(total, 1))
    low = max(0, drawn - others, int(mean - reach))
    count = np.arange(low, min(drawn, marked, int(mean + reach)), dtype=float)
    ratios = np.log(marked - count) + np.log(drawn - count) - np.log(count + 1) - np.log(others - drawn + count + 1)
    chances = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(held: list[int], wanted: list[int], rng: np.random.Generator) -> list[list[int]]:
    """For each partition with ``held`` rows, how many go to each shard that has room for ``wanted`` rows."""
    room, matrix = list(wanted), []
    for rows in held:
        sent = []
        for shard, free in enumerate(room):
            sent.append(draw_marked(rng, free, sum(room[shard + 1:]), rows - sum(sent)))
        room = [free - n for free, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` in random order: each row with its ``shard`` (from 0) and its ``slot`` there (gapless from 0).

    Nulls, empty values and repeated rows are rows like any other; an empty table stays empty. Columns
    named ``shard`` or ``slot`` are replaced. The rows are written once after the first permutation, so
    a lost executor changes nothing. The driver holds one small matrix, partitions by shards.
    """
    spark = rows.sparkSession
    packed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row")).coalesce(MAX_PARTITIONS)
    permuted = materialized(packed.sortWithinPartitions(F.rand(seed)).withColumn("place", F.monotonically_increasing_id()))
    permuted = permuted.withColumn("partition", F.shiftright("place", ROW_BITS).cast("int"))
    held = sorted(tuple(r) for r in permuted.groupBy("partition").count().collect())

    total = sum(n for _, n in held)
    wanted = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix([n for _, n in held], wanted, np.random.default_rng(seed))
    ends = [(partition, [sum(sent[:shard + 1]) for shard in range(shards)]) for (partition, _), sent in zip(held, matrix)]
    ends = spark.createDataFrame(ends, "partition int, ends array<bigint>")

    number = F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    sent = permuted.join(F.broadcast(ends), "partition").select(
        "row", F.size(F.filter("ends", lambda end: end <= number)).alias("shard"), F.xxhash64(F.lit(seed), "place").alias("draw"))
    sent = sent.withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sent.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("draw"))
    placed = sent.join(F.broadcast(parts), ["shard", "part"]).withColumn("slot", F.col("first") + within - 1)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")
