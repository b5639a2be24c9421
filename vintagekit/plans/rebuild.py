"""Rebuild a lost store from the landing area alone.

Manifests are the record of what was landed; a marker stands in where a folder's manifest is missing
or damaged. All batches are processed as one run on an empty store, so none can be late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.plans import process
from vintagekit.plans.store import Store
from vintagekit.sources import landing
from vintagekit.sources.tables import CONTROL_COLUMNS

MANIFEST, MARKER = "MANIFEST", "MARKER"


def _folder(path: str) -> F.Column:
    """The text up to the last slash; empty without one."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def surviving_control(manifests: DataFrame, markers: DataFrame) -> DataFrame:
    """One control row for each landed batch, with ``control_source``: MANIFEST or MARKER.

    A folder's valid manifest goes before its markers, and the latest marker before others. Ties and
    folders of the same batch are decided by the greatest row, so the order of files doesn't matter.
    Folders with neither a valid manifest nor a marker give no row.
    """
    written = manifests.select("path", F.col("modification_time").alias("source_loaded_at"))
    stated = (landing.manifest_control_rows(landing.validate_manifests(manifests))
              .join(written.distinct(), F.col("manifest_path") == F.col("path"))
              .withColumnRenamed("path", "source_file").withColumn("source_row_number", F.lit(1).cast("bigint")))
    order = ["source_loaded_at", *[c for c in CONTROL_COLUMNS if c != "source_loaded_at"]]

    def greatest(rows: DataFrame, key: F.Column, first: tuple[str, ...] = ()) -> DataFrame:
        fields = [*first, *order, *(["control_source"] if "control_source" not in first else [])]
        return rows.groupBy(key.alias("_key")).agg(F.max(F.struct(*fields)).alias("r")).select("r.*")

    both = (stated.select(*CONTROL_COLUMNS, F.lit(MANIFEST).alias("control_source"), F.lit(1).alias("rank"))
            .unionByName(markers.select(*CONTROL_COLUMNS, F.lit(MARKER).alias("control_source"), F.lit(0).alias("rank"))))
    return greatest(greatest(both, _folder("source_file"), ("rank",)), F.col("batch_id")).select(*CONTROL_COLUMNS, "control_source")


def rebuild_store(spark: SparkSession, store: Store, manifests: DataFrame, markers: DataFrame,
                  source_rows: DataFrame | Callable[[DataFrame], DataFrame], datasets: DataFrame) -> DataFrame:
    """Processes every landed batch into the empty ``store``; returns the control rows that it used.

    The run is named by the latest time in the landing area, so a second rebuild gives the same rows.
    """
    if not store.committed_attempts(spark).isEmpty():
        raise ValueError(f"{store.root} already holds processed batches")
    control = surviving_control(manifests, markers).checkpoint()
    last = control.agg(F.max("source_loaded_at").alias("run_loaded_at"))
    process.process_increment(spark, store, control.drop("control_source").crossJoin(F.broadcast(last)), source_rows, datasets)
    return control
