"""The corpus operators applied to the tables of one folder, with production settings.

Each function takes the session and the folder and returns one table, usually with digests that let
two runs be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm import (
    benchmark_leaks, chunks, licences, line_quality, private_data, ranked_search, sentencepiece_codec, sharding, simhash, toxicity, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text):
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most four differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licences.find_licences(_table(spark, folder, "documents"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *[F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{k}") for k in private_data.BASE],
                        _sha256(text(base)).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def _of_kind(kind: str):
    return lambda s: s["base"] & (s["kind"] == kind)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents, or several times in one."""
    return chunks.repeated_passages(_table(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = sentencepiece_codec.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model, decoded_col="decoded")
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of each document."""
    return line_quality.assess_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.size("boilerplate").alias("n_boilerplate_lines"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels; ``held_out`` marks the rest."""
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted", "clauses")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return ranked_search.search_ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in at most 32 whitened components, one row per component.

    Entries are first rounded down to 64ths, as whole numbers, so that sums over them are exact.
    """
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = whitening.usable_vectors(_table(spark, folder, "embeddings"), "embedding").select("vec_id", whole.alias("x"))
    fitted = whitening.fit_whitening(vectors, "x")
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whitening.whiten(vectors, fitted, "x").select("vec_id", whitening.squared_distance(F.col("x"), fitted).alias("deviation"), "whitened")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                       F.get(F.array(*[F.lit(float(e)) for e in fitted.explained]), F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document after a random shuffle into sixteen shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
