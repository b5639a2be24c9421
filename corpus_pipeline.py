"""Prepare a training corpus: filter, deduplicate, decontaminate, mask and encode documents.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with the columns
of the documents table; the last one adds the encoding. Between stages the documents are written to
the shared folder, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm import benchmark_leaks, line_quality, private_data, sentencepiece_codec, simhash
from vintagekit.llm.storage import materialized


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, true to the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject short, repetitive and boilerplate documents; cut boilerplate lines out of the others.

    Null and empty texts are too short. Repeated rows get the same verdict.
    """
    return _recounted(line_quality.keep_good_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, of repeated ids any one.

    Rows are told apart by their place, so repeated rows, different texts under one id and rows
    without an id each count for themselves. Null and empty texts are copies of each other.
    """
    place = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    rows = materialized(docs.select(F.struct(*docs.columns).alias("doc"), place.alias("place")))
    groups = simhash.near_duplicates(rows.select("place", "doc.text"), "place")
    others = materialized(groups.where("component_id <> place").select("place"))
    return rows.join(others, "place", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table. Null and empty texts hold none."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind. Every row stays, null and empty texts as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    masked = private_data.with_private_data(rows).select("doc", private_data.mask_spans(F.col("text"), F.col("spans")).alias("text"))
    return _recounted(masked.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text (``piece_ids``) and whether they decode to it again (``round_trip``).

    Null and empty texts have no ids. Every row stays.
    """
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode_pieces(docs, model, decoded_col="round_trip")
    # The space sign of the pieces is read as a space.
    same = F.col("round_trip") == F.translate(F.coalesce("text", F.lit("")), sentencepiece_codec.SPACE, " ")
    return encoded.withColumn("round_trip", same)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, folder))
    return docs
