"""Merge the files of a store that many small runs have written, and leave out what failed runs left.

The visible rows of every table are written into a new folder; then one small file switches readers
and later runs to it. Until that moment, a stop leaves the store as it was. While a compaction runs,
no other run may write. The files of before stay where they are, for readers that still use them;
``Store.switches`` tells which folders are no longer used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.plans.store import TABLES, Store, hadoop_path

#: Tables partitioned by these columns; rows of one value are written together.
PARTITIONS = {"raw": ("table_id", "batch_id"), "population_versions": ("bucket",), "labour_versions": ("bucket",)}
#: Tables that also count rows of unfinished attempts: batches seen once, and what became of each run.
WHOLE = ("control_log", "runs")


def visible_rows(spark: SparkSession, store: Store, name: str) -> DataFrame | None:
    """The rows of a table that readers see, with their ``attempt_id``."""
    rows = store.read_all(spark, name)
    if rows is None or name in WHOLE:
        return rows
    if name == "raw":
        return store.last_loaded(spark, rows).select(rows.columns)
    return rows.join(store.committed_attempts(spark).select("attempt_id").distinct(), "attempt_id", "left_semi").select(rows.columns)


def data_files(spark: SparkSession, folder: str) -> int:
    """The number of Parquet files below ``folder``."""
    path, fs = hadoop_path(spark, folder)
    found, files = fs.listFiles(path, True), 0
    while found.hasNext():
        files += found.next().getPath().getName().endswith(".parquet")
    return files


def compact(spark: SparkSession, store: Store) -> dict[str, tuple[int, int]]:
    """Compacts every table; returns how many data files each had before and has now.

    Small partitions of rows are merged and large ones split by their size, so a batch with a third
    of all rows is written by many tasks.
    """
    switches, old = store.switches(spark), store.folder(spark)
    folder, files = uuid.uuid4().hex, {}
    for name in TABLES:
        rows = visible_rows(spark, store, name)
        keys = PARTITIONS.get(name, ())
        if rows is None or keys and rows.isEmpty():  # a partitioned table without rows has no files
            continue
        writer = rows.hint("rebalance", *map(F.col, keys)).write
        (writer.partitionBy(*keys) if keys else writer).parquet(f"{store.root}/{folder}/{name}")
        files[name] = (data_files(spark, f"{old}/{name}"), data_files(spark, f"{store.root}/{folder}/{name}"))
    path, fs = hadoop_path(spark, f"{store.root}/compactions/{len(switches) + 1:06d}-{folder}")
    fs.create(path, False).close()
    return files
