"""Explicit decisions about single batches: admit releases that came late, withdraw published ones.

Both put the histories right as if the releases had been published in order, or never. Each decision
is logged with its batch, release time and reason, and becomes visible with the finished run rows, like
any other attempt. Earlier audit rows and raw rows stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.plans import process
from vintagekit.plans.store import Store, history
from vintagekit.specs import DATASETS

LISTED = ("subject", "cma_dguid", "ref_year", "metric_name", "batch_id", "value", "record_hash", "valid_from_ts", "valid_to_ts", "is_current")


def admit_late(spark: SparkSession, store: Store, source_rows: DataFrame | Callable[[DataFrame], DataFrame], datasets: DataFrame,
               batch_ids: list[str] | None = None, prefix: str = "stats/") -> None:
    """Publishes batches quarantined as late, if they pass the gates after that one; all of them, or those in ``batch_ids``.

    They keep the run they were last processed in, and take their place by release time: closed
    intervals are split, and what later releases restated may become a version of its own.
    """
    late = process.ledger(spark, store).filter(F.col("status_reason") == "OUT_OF_ORDER_SOURCE_RELEASE")
    if batch_ids is not None:
        late = late.filter(F.col("batch_id").isin(batch_ids))
    late = late.select("batch_id", F.col("run_loaded_at").alias("last_run")).checkpoint()
    if late.isEmpty():
        return
    control = store.read_all(spark, "control_log").join(late, "batch_id").withColumn("run_loaded_at", F.col("last_run")).drop("last_run", "attempt_id")
    process.process_increment(spark, store, process.dedupe_run_batch(control).checkpoint(), source_rows, datasets, prefix, admit_late=True)


def last_but_one(spark: SparkSession, store: Store) -> list[str]:
    """For each table the published batch before the newest one, where there is one."""
    newest = Window.partitionBy("table_id").orderBy(F.desc("source_release_ts"), F.desc("run_loaded_at"), F.desc("batch_id"))
    published = process.ledger(spark, store).filter(F.col("status") == "PUBLISHED")
    return [r.batch_id for r in published.withColumn("n", F.row_number().over(newest)).filter("n = 2").collect()]


def withdraw(spark: SparkSession, store: Store, batch_ids: list[str]) -> None:
    """Takes published batches out of the histories and marks them WITHDRAWN in the ledger.

    Where a later release only repeated a withdrawn value, it now has a version of its own. A
    withdrawn batch that is signalled again is skipped. Batches that aren't published are left alone.
    """
    attempt, ledger = uuid.uuid4().hex, process.ledger(spark, store)
    published = ledger.filter(F.col("status") == "PUBLISHED").checkpoint()
    gone = published.filter(F.col("batch_id").isin(batch_ids)).withColumns(
        {"status": F.lit("WITHDRAWN"), "admitted": F.lit(False)}).checkpoint()  # this event loads no raw rows
    if gone.isEmpty():
        return
    others = published.join(gone.select("batch_id"), "batch_id", "left_anti")
    for spec in DATASETS:
        stated = history(spark, store, spec).join(gone.select("batch_id"), "batch_id", "left_semi")
        first = stated.groupBy(*spec.key_cols).agg(F.min("source_release_ts").alias("first"))
        facts = process.published_facts_of(store.read(spark, "raw"), others, spec)
        # What repeats the version before it is left out when the history is read.
        again = facts.join(first, list(spec.key_cols)).filter(F.col("source_release_ts") >= F.col("first")).checkpoint()
        if not again.isEmpty():
            process.append_versions(store, spec, again, attempt)
    tag = F.lit(attempt).alias("attempt_id")
    events = [c for c in store.read(spark, "batch_events").columns if c in gone.columns]
    store.append(gone.select(*events, tag), "batch_events")
    process.log_decisions(store, gone.withColumn("decision", F.lit("WITHDRAWN")), attempt)
    process.finish_runs(spark, store, gone.select("run_loaded_at").distinct(), gone, attempt)


def listed_versions(spark: SparkSession, store: Store) -> DataFrame:
    """Every version of both histories in one table."""
    parts = []
    for spec in DATASETS:
        metric = F.col("metric_name") if spec.metric_col else F.lit(None).cast("string")
        parts.append(history(spark, store, spec).select(
            F.lit(spec.subject).alias("subject"), "cma_dguid", "ref_year", metric.alias("metric_name"), "batch_id",
            F.col(spec.measure_col).cast("decimal(21,3)").alias("value"), "record_hash", "valid_from_ts", "valid_to_ts", "is_current"))
    return reduce(DataFrame.unionByName, parts)
