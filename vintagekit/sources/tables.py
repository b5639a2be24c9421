"""Readers for the landed tables, with explicit column selections.

Every reader selects the columns it needs by name so the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CONTROL_FIELDS = (
    "table_id", "batch_id", "subject", "source_url", "source_last_modified_utc",
    "ingested_at_utc", "source_archive_sha256", "data_csv_sha256", "source_record_count",
    "data_path", "manifest_path",
)
CONTROL_LINEAGE = ("source_file", "source_row_number", "source_loaded_at")
CONTROL_COLUMNS = CONTROL_FIELDS + CONTROL_LINEAGE

POSITIONAL = tuple(f"c{i:02d}" for i in range(1, 18))
RAW_COLUMNS = ("table_id", "batch_id") + POSITIONAL + ("source_file", "source_row_number", "source_loaded_at")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_control(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_control").select(*CONTROL_COLUMNS)


def read_source_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_rows").select(*RAW_COLUMNS)


def read_datasets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "datasets").select("table_id", "title", "subject")


def read_downloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "downloads").select(
        "download_id", "table_id", "source_url", "last_modified", "fetched_at", "content")


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest_files").select("path", "body", "modification_time")
