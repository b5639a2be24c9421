"""Control rows: parse, validate (the metadata gate) and queue them run by run.

A control row announces one complete landed batch. Its text fields are parsed with
null-on-failure semantics; a row that fails any rule is quarantined as
``INVALID_CONTROL_METADATA`` before any data is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.functions import digits_only_bigint, parse_iso_instant

BATCH_ID_PATTERN = r"\A[0-9]{8}-[0-9a-f]{16}\z"
SHA256_PATTERN = r"\A[0-9a-f]{64}\z"


def landing_dir(table_id, batch_id, prefix: str = "stats/"):
    """Canonical folder of a batch: <prefix><table_id>/batch_id=<batch_id>/."""
    return F.concat(F.lit(prefix), table_id, F.lit("/batch_id="), batch_id, F.lit("/"))


def resolve_release_time(control: DataFrame) -> DataFrame:
    """Adds ingested_at, release_ts (release time, else ingestion time) and the declared count."""
    return (
        control
        .withColumn("ingested_at", parse_iso_instant("ingested_at_utc"))
        .withColumn("release_ts", F.coalesce(parse_iso_instant("source_last_modified_utc"), F.col("ingested_at")))
        .withColumn("expected_record_count", digits_only_bigint("source_record_count"))
    )


def validate_control(control: DataFrame, datasets: DataFrame, prefix: str = "stats/") -> DataFrame:
    """Adds ``is_valid``: the metadata gate. Null anywhere counts as a failure.

    ``datasets`` is the catalog of known tables; it is tiny and fixed, so it is broadcast.
    """
    catalog = F.broadcast(datasets.select(
        F.col("table_id").alias("_known_table"),
        F.substring(F.regexp_replace("table_id", "-", ""), 1, 8).alias("_product_id"),
    ).distinct())
    parsed = resolve_release_time(control)
    joined = parsed.join(catalog, parsed["table_id"] == catalog["_known_table"], "left")
    d = landing_dir(F.col("table_id"), F.col("batch_id"), prefix)
    rules = [
        F.col("expected_record_count") > 0,
        F.col("release_ts").isNotNull(),
        F.col("ingested_at").isNotNull(),
        F.col("_known_table").isNotNull(),
        F.col("batch_id").rlike(BATCH_ID_PATTERN),
        F.col("batch_id").startswith(F.concat(F.col("_product_id"), F.lit("-"))),
        F.col("source_archive_sha256").rlike(SHA256_PATTERN),
        F.col("data_csv_sha256").rlike(SHA256_PATTERN),
        F.col("data_path") == F.concat(d, F.lit("data.csv")),
        F.col("manifest_path") == F.concat(d, F.lit("manifest.json")),
    ]
    ok = F.lit(True)
    for r in rules:
        ok = ok & F.coalesce(r, F.lit(False))
    return joined.withColumn("is_valid", ok).drop("_known_table", "_product_id")


def control_verdicts(control: DataFrame, datasets: DataFrame, prefix: str = "stats/") -> DataFrame:
    """One row per control row (repeats kept) with parsed times, count and the gate verdict."""
    return validate_control(control, datasets, prefix).select(
        "batch_id", "source_file", "source_loaded_at", "ingested_at", "release_ts",
        "expected_record_count", "is_valid",
    )
