"""Profiling of raw releases: frequent values, geography types and approximate distincts.

All three are grouped aggregations with map-side combine; the top-k step is a ranking
window per (dataset, column) that Spark bounds with a per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.sources.tables import POSITIONAL

DEFAULT_PROFILE_COLUMNS = ("c04", "c05", "c06", "c07")
#: Groups in which the sketches of a dataset are merged before the last step.
MERGERS = 64


def _top_k(counts: DataFrame, group: list[str], value: str, k: int, rank_col: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("row_count").desc(), F.col(value).asc_nulls_first())
    return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def profile_values(raw: DataFrame, columns: tuple[str, ...] = DEFAULT_PROFILE_COLUMNS, limit: int = 100) -> DataFrame:
    """Most frequent values (null is a value) of each chosen column per dataset, with counts."""
    long = raw.select("table_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = long.groupBy("table_id", "column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    top = _top_k(counts, ["table_id", "column_name"], "value", limit, "value_rank")
    return top.select("table_id", "column_name", "value_rank", "value", "row_count")


def profile_key_types(raw: DataFrame, area_col: str = "c03", limit: int = 100) -> DataFrame:
    """Frequency of geography types (characters 5 to 9 of the area ID) per dataset."""
    typed = raw.select("table_id", F.substring(F.col(area_col), 5, 5).alias("geo_type"))
    counts = typed.groupBy("table_id", "geo_type").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    top = _top_k(counts, ["table_id"], "geo_type", limit, "_rank")
    return top.select("table_id", "geo_type", "row_count")


def approx_distinct_profile(raw: DataFrame, columns: tuple[str, ...] = (*POSITIONAL, "batch_id"),
                            lg_config_k: int = 14) -> DataFrame:
    """HLL sketch distinct estimates and exact non-null counts of every column per dataset.

    ``lg_config_k`` = 14 gives 2^14 buckets, a relative standard error of about 0.8%.
    Sketches are built map-side and merged in two steps, first into ``MERGERS`` groups of tasks per
    dataset, so no task merges the sketches of all others; a column of only nulls estimates 0.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(MERGERS))
    parts = raw.withColumn("_group", group).groupBy("table_id", "_group").agg(
        *[F.hll_sketch_agg(c, lg_config_k).alias(f"d_{c}") for c in columns], *[F.count(c).alias(f"n_{c}") for c in columns])
    wide = parts.groupBy("table_id").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(f"d_{c}")).alias(f"d_{c}") for c in columns], *[F.sum(f"n_{c}").alias(f"n_{c}") for c in columns])
    return wide.select("table_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").cast("double").alias("distinct_estimate"),
                 F.col(f"n_{c}").cast("bigint").alias("non_null_rows")) for c in columns])))
