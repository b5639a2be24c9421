"""Repeated passages found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides where a chunk ends, so the same passage is cut at
the same places wherever it stands and whatever was inserted before it. Chunks are compared by a
128-bit digest, and neighbouring repeated chunks form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized
from vintagekit.session import ship_package

WINDOW = 16
#: Bytes of text that a task cuts at once.
SLICE_BYTES = 1 << 21
#: One random 32-bit number for each byte value; zero for byte 0, which pads between texts.
GEAR = np.random.default_rng(32).integers(1, 1 << 32, 256, dtype=np.uint32)
GEAR[0] = 0


def _lowest_of(values: np.ndarray, count: int) -> np.ndarray:
    """For each place the lowest of ``count`` values that begin there."""
    lowest, reach = values, 1
    while reach < count:
        step = min(reach, count - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return lowest


def chunk_ends(texts: list[bytes], apart: int) -> list[np.ndarray]:
    """For each text the ends of its chunks; the last is its length. Empty texts have none.

    A place ends a chunk if the hash of the 16 bytes before it is lower than at the ``apart`` places
    before it, and no higher than at those after it. So the choice depends on nearby bytes only, and
    chunks have about twice ``apart`` bytes. One letter repeated is a single chunk.
    """
    pad = bytes(WINDOW + apart)
    sums = GEAR[np.frombuffer(pad + pad.join(texts) + pad, np.uint8)]
    reach = 1
    while reach < WINDOW:  # sums of 2, 4, ... 16 bytes
        sums[reach:] += sums[:-reach] << np.uint32(reach)
        reach *= 2
    near = _lowest_of(sums, apart)
    inner = sums[apart:-apart]
    low = np.flatnonzero((inner < near[:len(inner)]) & (inner <= near[apart + 1:])) + apart + 1
    out, start = [], len(pad)
    for text in texts:
        end = start + len(text)
        a, b = np.searchsorted(low, (start + 1, end))
        out.append(np.append(low[a:b], end) - start if text else np.empty(0, np.int64))
        start = end + len(pad)
    return out


def byte_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts in ``column`` have about ``SLICE_BYTES`` together, or are single."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def chunk_table(docs: DataFrame, id_col: str, text_col: str, apart: int) -> DataFrame:
    """One row for each chunk: ``id``, byte range ``start`` to ``end`` and ``digest``."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for whole in batches:
            for batch in byte_slices(whole, 1):
                texts = [t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
                ends = chunk_ends(texts, apart)
                counts = [len(e) for e in ends]
                starts = [np.concatenate(([0], e[:-1])) if len(e) else e for e in ends]
                digests = [digest(t[a:b]) for t, s, e in zip(texts, starts, ends) for a, b in zip(s.tolist(), e.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(texts)), counts))),
                    pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(ends).astype(np.int32)), pa.array(digests, pa.binary())],
                    names=["id", "start", "end", "digest"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, start int, end int, digest binary")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", apart: int = 20, min_passage: int = 140) -> DataFrame:
    """One row for each passage of at least ``min_passage`` bytes in whole chunks that stands elsewhere too.

    Columns: ``id_col``, the byte range ``start`` to ``end`` in the UTF-8 text, ``first`` (no part of
    it stands earlier: in a row with a smaller id, or earlier in the same one) and ``source_id`` (the
    smallest id that holds its beginning). Removing all passages that are not ``first`` leaves one
    copy of everything. At either edge of a repeat, up to a chunk and its surroundings are not reported,
    about 70 bytes together, so the default finds passages from some 210 bytes, or 35 English words, on.
    Rows that share an id count as one document; rows without an id and null texts are passed over.
    """
    chunks = chunk_table(docs.where(F.col(id_col).isNotNull()), id_col, text_col, apart)
    place = F.struct("id", "start")
    repeated = materialized(chunks.groupBy("digest").agg(F.min(place).alias("origin"), F.max(place).alias("last"))
                            .where(F.col("origin") != F.col("last")).select("digest", "origin"))
    found = chunks.join(repeated, "digest").select("id", F.struct(
        "start", "end", (F.col("origin") == place).alias("first"), F.col("origin.id").alias("source_id")).alias("c"))
    # Neighbours with the same standing form one passage; a row holds the repeats of one text.
    rows = found.groupBy("id").agg(F.array_sort(F.array_distinct(F.collect_list("c"))).alias("c"))

    def breaks(step: int):
        other = lambda i: F.get("c", i + step)
        near, far = ("end", "start") if step < 0 else ("start", "end")
        return F.filter("c", lambda c, i: F.coalesce((other(i)[near] != c[far]) | (other(i)["first"] != c["first"]), F.lit(True)) | (i + step < 0))

    passages = F.zip_with(breaks(-1), breaks(1), lambda a, b: a.withField("end", b["end"]))
    return (rows.select("id", F.explode(passages).alias("p")).where(F.col("p.end") - F.col("p.start") >= min_passage)
            .select(F.col("id").alias(id_col), "p.start", "p.end", "p.first", "p.source_id"))
