"""SimHash near-duplicates: fingerprints within a few bits of each other, and their groups.

The search is a generalised pigeonhole. The 64 bits are split into parts; if two fingerprints
differ in at most D bits and the parts' thresholds t satisfy sum(t + 1) = D + 1, then in at least
one part they differ in at most that part's threshold. Correlated bits share a part, because
together they discriminate less, and thresholds are chosen by dynamic programming on the expected
number of candidates. Candidates are found by an equality join and verified on all 64 bits, so
the split decides the cost only, never the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vintagekit.llm.components import connected_components
from vintagekit.llm.storage import materialized
from vintagekit.session import ship_package

BITS = 64
#: Costs relative to one probe row that is shuffled and sorted.
CANDIDATE_COST = 0.05


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """The unsigned SimHash of one UTF-8 text; 0 if it has no words.

    ASCII letters are lower-cased and words end at ASCII white space. Shingles count as often
    as they occur; a text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(itertools.accumulate((len(w) + 1 for w in words), initial=0))
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], seed) for a, b in zip(starts[:last], starts[min(shingle_words, len(words)):])]
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(ones, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every row; null texts count as empty."""
    ship_package(docs.sparkSession)
    key = docs.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, StructType([key, StructField("fingerprint", LongType())]))


def _joint_ones(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Over all fingerprints: their number, and how often each pair of bits is set together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view("u1").reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel().astype(np.int64)) for x in (i, j, total)], names=["i", "j", "n"])

    joint = np.zeros((BITS, BITS))
    for i, j, n in nodes.select("fingerprint").mapInArrow(run, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        joint[i, j] = n
    return nodes.count(), joint


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of about equal size, each grown around a bit by its strongest correlations."""
    free, out = set(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [min(free)]
        free.discard(part[0])
        while len(part) < math.ceil((len(free) + len(part)) / k):
            best = max(sorted(free), key=lambda b: correlation[b, part].sum())
            part.append(best)
            free.discard(best)
        out.append(part)
    return out


def plan_parts(rows: int, joint: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts (lists of bits) with their thresholds, of least expected cost over all numbers of parts."""
    share = np.diag(joint) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(joint / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 1)

    def cost(part: list[int], threshold: int) -> float:
        probes = sum(math.comb(len(part), k) for k in range(threshold + 1))
        free_bits = len(part) ** 2 / (correlation[np.ix_(part, part)] ** 2).sum()
        differ = min(0.5, max(1e-3, float(np.mean(2 * share[part] * (1 - share[part])))))
        near = 0.0
        for k in range(min(threshold, int(free_bits)) + 1):
            ways = math.lgamma(free_bits + 1) - math.lgamma(k + 1) - math.lgamma(free_bits - k + 1)
            near += math.exp(ways + k * math.log(differ) + (free_bits - k) * math.log(1 - differ))
        return rows * (1 + probes) + CANDIDATE_COST * rows * rows / 2 * min(near, 1)

    plans = []
    for count in range(min(2, max_distance + 1), max_distance + 2):
        parts = correlated_parts(correlation, count)
        best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for part in parts:  # best[s]: the cheapest thresholds so far with sum(t + 1) = s; -1 leaves a part out
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for spent, (so_far, chosen) in best.items():
                for t in range(-1, max_distance - spent + 1):
                    option = (so_far + (cost(part, t) if t >= 0 else 0), (*chosen, t))
                    step[spent + t + 1] = min(step.get(spent + t + 1, option), option)
            best = step
        total, chosen = best[max_distance + 1]
        plans.append((total, [(p, t) for p, t in zip(parts, chosen) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flipped(part: int, masked: Column, flips: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, flips)), lambda f: F.struct(F.lit(part).alias("part"), f.bitwiseXOR(masked).alias("key")))


def hamming_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Each pair ``a`` > ``b`` of nodes whose fingerprints differ in at most ``max_distance`` bits, once.

    ``nodes`` has one row for each different ``fingerprint``, with its ``node``.
    """
    parts = plan_parts(*_joint_ones(nodes), max_distance)
    masks = [_signed(bits) for bits, _ in parts]
    probes, entries = [], []
    for k, (bits, threshold) in enumerate(parts):
        flips = [_signed(c) for n in range(threshold + 1) for c in itertools.combinations(bits, n)]
        masked = F.col("fingerprint").bitwiseAND(F.lit(masks[k]))
        entries.append(F.struct(F.lit(k).alias("part"), masked.alias("key")))
        probes.append(_flipped(k, masked, flips))
    probe = nodes.select(F.explode(F.concat(*probes)).alias("s"), "node", "fingerprint").select("s.*", F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    entry = nodes.select(F.explode(F.array(*entries)).alias("s"), "node", "fingerprint").select("s.*", F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    differing = F.col("fa").bitwiseXOR(F.col("fb"))
    # A pair near in several parts is taken from the first of them.
    first = F.lit(True)
    for k in range(len(parts) - 1):
        first = first & ((F.col("p.part") <= k) | (F.bit_count(differing.bitwiseAND(F.lit(masks[k]))) > parts[k][1]))
    return probe.alias("p").join(
        entry.alias("e"), (F.col("p.part") == F.col("e.part")) & (F.col("p.key") == F.col("e.key")) & (F.col("a") > F.col("b"))
        & (F.bit_count(differing) <= max_distance) & first).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints that differ in at most ``max_distance`` bits are linked; ``component_id`` is the
    smallest id reachable over links. Texts without words have fingerprint zero and are linked like
    others. Rows without an id keep a null component unless a named row shares their fingerprint.
    Repeated rows come back as often as given. Other columns are not read.
    """
    rows = materialized(fingerprints(docs, id_col, text_col, shingle_words).withColumnRenamed(id_col, "_id"))
    nodes = materialized(rows.groupBy("fingerprint").agg(F.min("_id").alias("node")))
    component = connected_components(hamming_links(nodes.where(F.col("node").isNotNull()), max_distance), "a", "b")
    classes = materialized(nodes.join(component, "node", "left")
                           .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return rows.join(classes, "fingerprint").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
