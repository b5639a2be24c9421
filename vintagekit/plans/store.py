"""The processing store: append-only Parquet logs under one root folder.

Parquet tables cannot be updated in place, so every table is an append-only log and
mutable state (the batch ledger, validity intervals, current rows) is derived on read.
Each processing attempt tags its rows with ``attempt_id`` and writes its finished run rows
last; readers keep only rows of attempts that finished, so a failed or interrupted attempt
is invisible and a retried one leaves no duplicates.

A compaction writes the visible rows anew into a folder of their own and then switches to it with
one small file, whose name holds the folder's name. Readers and later attempts use the last such
folder. Version logs are divided into buckets of areas, so that an increment reads only those it changes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagekit.specs import DATASETS, LABOUR, POPULATION, DatasetSpec

FINISHED = ("SUCCEEDED", "COMPLETED_WITH_QUARANTINE")

RUN_SCHEMA = (
    "run_loaded_at timestamp, run_id string, status string, batches_published bigint, "
    "batches_quarantined bigint, error_message string, event_seq int, attempt_id string, "
    "epoch bigint, written_at timestamp"
)

TABLES = (
    "control_log", "runs", "queue", "late_gate", "batch_events", "quality", "quarantine",
    "outcomes", "raw", "population_versions", "labour_versions", "decisions",
)


# A "small" side whose values take more bytes than this is joined by shuffle instead of broadcast.
BROADCAST_BYTE_LIMIT = 64 << 20

# The version logs are partitioned by this hash of the area.
BUCKETS = 16


def bucket_of(area: str) -> Column:
    return F.pmod(F.xxhash64(area), F.lit(BUCKETS)).cast("string")


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its measured size is small; else leave it to the planner."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself reaches them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


# The schema of each log that was read before: its files need not be opened for it again.
_schemas: dict[str, StructType] = {}


@dataclass(frozen=True)
class Store:
    root: str

    def switches(self, spark: SparkSession) -> list[str]:
        """The compactions so far, ``<number>-<folder>`` each, in order."""
        path, fs = hadoop_path(spark, os.path.join(self.root, "compactions"))
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def folder(self, spark: SparkSession) -> str:
        """The folder of the tables: that of the last finished compaction, if there was one."""
        done = self.switches(spark)
        return os.path.join(self.root, done[-1].split("-", 1)[1]) if done else self.root

    def path(self, spark: SparkSession, name: str) -> str:
        return os.path.join(self.folder(spark), name)

    def exists(self, spark: SparkSession, name: str) -> bool:
        path, fs = hadoop_path(spark, self.path(spark, name))
        return fs.exists(path)

    def append(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(df.sparkSession, name))

    def read_all(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame | None:
        """Every row of a log, committed or not; None when nothing was written yet."""
        if not self.exists(spark, name):
            if schema is None:
                return None
            return spark.createDataFrame([], schema)
        path = self.path(spark, name)
        if path in _schemas:
            return spark.read.schema(_schemas[path]).parquet(path)
        rows = spark.read.parquet(path)
        _schemas[path] = rows.schema
        return rows

    def committed_attempts(self, spark: SparkSession) -> DataFrame:
        """Each finished attempt, with its increment (``epoch``) and the time it became visible."""
        runs = self.read_all(spark, "runs", RUN_SCHEMA)
        return (runs.filter(F.col("status").isin(*FINISHED))
                .groupBy("attempt_id", "epoch").agg(F.max("written_at").alias("committed_at")))

    def read_attempts(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
        """Rows of finished attempts, with ``attempt_id`` and ``committed_at``."""
        return self.read_all(spark, name, schema).join(self.committed_attempts(spark).drop("epoch"), "attempt_id")

    def last_loads(self, spark: SparkSession) -> DataFrame:
        """The attempt that loaded each batch last; rows of its earlier loads no longer count."""
        admitted = self.read_attempts(spark, "batch_events").filter("admitted")
        return admitted.groupBy("batch_id").agg(F.max_by("attempt_id", "committed_at").alias("attempt_id"))

    def last_loaded(self, spark: SparkSession, raw: DataFrame) -> DataFrame:
        """Those of the ``raw`` rows that each batch's last load wrote.

        The list of loads has one row per batch and goes to the raw rows, which stay where they are.
        """
        return raw.join(sized_broadcast(self.last_loads(spark)), ["batch_id", "attempt_id"], "left_semi")

    def read(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame | None:
        """Rows of finished attempts only (the visible state); of ``raw``, each batch's last load."""
        df = self.read_all(spark, name, schema)
        if df is None:
            return None
        if name == "raw":
            return self.last_loaded(spark, df).drop("attempt_id")
        done = self.committed_attempts(spark).select("attempt_id").distinct()
        return df.join(done, "attempt_id", "left_semi").drop("attempt_id")


def versions_name(spec: DatasetSpec) -> str:
    return "population_versions" if spec is POPULATION else "labour_versions"


def version_columns(spec: DatasetSpec) -> list[str]:
    return [*spec.key_cols, "batch_id", "cma_name", "province_name", spec.measure_col, "unit",
            "record_hash", "source_release_ts", "run_loaded_at"]


def history_order() -> list:
    return [F.col("source_release_ts"), F.col("run_loaded_at"), F.col("batch_id")]


def derive_validity(versions: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Type-2 history from a version log: valid_to is the next version's valid_from.

    Logged rows that repeat the version before them are none.
    The window is per business key, whose size is the number of versions of one cell,
    so no partition grows with the data.
    """
    w = Window.partitionBy(*spec.key_cols).orderBy(*history_order())
    changed = F.lag("record_hash").over(w).isNull() | (F.lag("record_hash").over(w) != F.col("record_hash"))
    out = (versions.withColumn("_changed", changed).filter("_changed").drop("_changed")
           .withColumn("valid_from_ts", F.col("source_release_ts"))
           .withColumn("valid_to_ts", F.lead("source_release_ts").over(w))
           .withColumn("is_current", F.col("valid_to_ts").isNull()))
    return out


def history(spark: SparkSession, store: Store, spec: DatasetSpec) -> DataFrame:
    """The committed type-2 history of one dataset, with run order kept as a column."""
    return derive_validity(standing_versions(spark, store, spec).drop("bucket"), spec)


def standing_versions(spark: SparkSession, store: Store, spec: DatasetSpec) -> DataFrame:
    """The committed version log without the rows of withdrawn batches."""
    versions = store.read(spark, versions_name(spec), history_schema(spec))
    if not store.exists(spark, "decisions"):
        return versions
    withdrawn = store.read(spark, "decisions").filter(F.col("decision") == "WITHDRAWN").select("batch_id")
    return versions.join(withdrawn, "batch_id", "left_anti")


def history_schema(spec: DatasetSpec) -> str:
    keys = "cma_dguid string, ref_year int" + (", metric_name string" if spec is LABOUR else "")
    measure = "population bigint" if spec is POPULATION else "metric_value decimal(18,3)"
    return (f"{keys}, batch_id string, cma_name string, province_name string, {measure}, "
            "unit string, record_hash string, source_release_ts timestamp, run_loaded_at timestamp, "
            "attempt_id string, bucket string")


def public_history(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """History columns in published order (drops run order)."""
    cols = [*spec.key_cols, "batch_id", "cma_name", "province_name", spec.measure_col, "unit",
            "record_hash", "source_release_ts", "valid_from_ts", "valid_to_ts", "is_current"]
    return df.select(*cols)


__all__ = ["Store", "DATASETS", "derive_validity", "history", "public_history", "versions_name"]
