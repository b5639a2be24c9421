"""Whether the newest release still states what is served."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.functions import is_number_text, round_text_half_up
from vintagekit.operators.conform import target_cells
from vintagekit.specs import DatasetSpec


def _statements(raw: DataFrame, published: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per cell of ``spec``: when a value was last stated, whether the newest release states one, and its status text."""
    place = F.struct("source_release_ts", "run_loaded_at", "batch_id")
    batches = published.filter(F.col("table_id") == spec.table_id)
    newest = batches.agg(F.max(place)["batch_id"].alias("newest"))
    batches = batches.select("batch_id", "source_release_ts").crossJoin(F.broadcast(newest))
    is_newest, is_valid = F.col("batch_id") == F.col("newest"), F.coalesce(is_number_text(spec.value_col), F.lit(False))
    keys = [F.col(spec.area_col).alias("cma_dguid"), round_text_half_up(spec.year_col, 0).try_cast("int").alias("ref_year")]
    if spec.metric_col:
        keys.append(F.col(spec.metric_col).alias("metric_name"))
    rows = raw.filter((F.col("table_id") == spec.table_id) & target_cells(spec)).join(batches, "batch_id")
    return rows.groupBy(*keys).agg(
        F.max(F.when(is_valid, F.col("source_release_ts"))).alias("last_stated_ts"),
        F.max(is_newest & is_valid).alias("confirmed"),
        F.max(F.when(is_newest, F.col(spec.status_col))).alias("source_status"))


def value_coverage(raw: DataFrame, ledger: DataFrame, current: dict[DatasetSpec, DataFrame]) -> DataFrame:
    """One row for every area, year and measure: CONFIRMED, STALE or MISSING.

    ``current`` has the served rows of each dataset. A value is confirmed if the dataset's newest published
    release has a valid row for it, and stale if only older ones do. ``source_status`` is the greatest
    status text that the newest release gives for it, also where it gives no number.
    """
    published = ledger.filter(F.col("status") == "PUBLISHED")
    served = reduce(DataFrame.union, [rows.select("cma_dguid", "ref_year") for rows in current.values()])
    # Years are few, so they travel as one array.
    years = served.agg(F.collect_set("ref_year").alias("years"))
    grid = served.select("cma_dguid").distinct().crossJoin(F.broadcast(years)).select("cma_dguid", F.explode("years").alias("ref_year"))
    parts = []
    for spec, rows in current.items():
        keys = list(spec.key_cols)
        cells = grid.withColumn("metric_name", F.explode(F.array(*map(F.lit, spec.metrics)))) if spec.metric_col else grid
        found = (cells.join(_statements(raw, published, spec), keys, "left")
                 .join(rows.select(*keys, F.lit(True).alias("is_served")), keys, "left"))
        coverage = F.when(F.col("confirmed"), F.lit("CONFIRMED")).when(F.col("is_served"), F.lit("STALE")).otherwise(F.lit("MISSING"))
        metric = F.col("metric_name") if spec.metric_col else F.lit(None).cast("string")
        parts.append(found.select(F.lit(spec.subject).alias("subject"), "cma_dguid", "ref_year", metric.alias("metric_name"),
                                  coverage.alias("coverage"), "last_stated_ts", "source_status"))
    return reduce(DataFrame.unionByName, parts)
