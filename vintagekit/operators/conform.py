"""Conform positional raw rows into typed facts, and check their grain and contract.

The raw table holds every field as text. Conforming keeps the metropolitan-area target
cells of one dataset, parses year and value with half-up rounding, derives the province
from the name, and hashes the raw text so that any restatement, even 6.7 -> 6.70, is a
new version downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.functions import is_number_text, pipe_sha256, round_text_half_up
from vintagekit.specs import DATASETS, LABOUR, POPULATION, DatasetSpec

LINEAGE = ("batch_id", "source_file", "source_row_number")


def target_cells(spec: DatasetSpec) -> Column:
    """Rows of ``spec``'s table for metropolitan-area target cells, with or without a value."""
    cond = F.col(spec.area_col).startswith(spec.area_prefix)
    for col, text in spec.slice_filters:
        cond = cond & (F.col(col) == F.lit(text))
    if spec.metric_col is not None:
        cond = cond & F.col(spec.metric_col).isin(*spec.metrics)
    return F.coalesce(cond & is_number_text(spec.year_col), F.lit(False))


def conform_predicate(spec: DatasetSpec) -> Column:
    """Rows of ``spec``'s table that are metropolitan-area target cells with numbers."""
    return target_cells(spec) & F.coalesce(is_number_text(spec.value_col), F.lit(False))


def _conformed_columns(spec: DatasetSpec) -> list[Column]:
    year = round_text_half_up(spec.year_col, 0)
    value = round_text_half_up(spec.value_col, spec.value_scale)
    cols = [
        F.col(spec.area_col).alias("cma_dguid"),
        F.col(spec.name_col).alias("cma_name"),
        F.substring_index(F.col(spec.name_col), ", ", -1).alias("province_name"),
        year.try_cast("int").alias("ref_year"),
    ]
    if spec.metric_col is None:
        cols.append(value.try_cast("bigint").alias("population"))
    else:
        cols.append(F.col(spec.metric_col).alias("metric_name"))
        cols.append(value.try_cast("decimal(18,3)").alias("metric_value"))
    cols.append(F.col(spec.unit_col).alias("unit"))
    cols.append(pipe_sha256(*spec.hash_cols).alias("record_hash"))
    return cols


def _violation_flags(spec: DatasetSpec) -> list[tuple[str, Column]]:
    """(rule, broken) per not-null or numeric-width rule of the history table."""
    year = round_text_half_up(spec.year_col, 0)
    value = round_text_half_up(spec.value_col, spec.value_scale)
    flags = [
        ("NULL_NAME", F.col(spec.name_col).isNull()),
        ("NULL_UNIT", F.col(spec.unit_col).isNull()),
        ("YEAR_RANGE", F.coalesce((year < 0) | (year > 9999), F.lit(True))),
    ]
    if spec.metric_col is None:
        flags.append(("POPULATION_RANGE", F.coalesce(F.abs(value) >= F.lit(10 ** 18), F.lit(True))))
    else:
        flags.append(("VALUE_RANGE", F.coalesce(F.abs(value) >= F.lit(10 ** 15), F.lit(True))))
    return flags


def violated_rules(spec: DatasetSpec) -> Column:
    """Array of the contract rules a conformed row of ``spec`` breaks (empty when none)."""
    return F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in _violation_flags(spec)]),
                    lambda x: x.isNotNull())


def conform(raw: DataFrame, spec: DatasetSpec, keep: tuple[str, ...] = LINEAGE,
            with_violations: bool = False) -> DataFrame:
    """Valid fact rows of ``spec`` in ``raw`` (repeats kept), with lineage columns ``keep``.

    With ``with_violations`` an array column ``violations`` lists the broken contract rules.
    """
    rows = raw.filter((F.col("table_id") == F.lit(spec.table_id)) & conform_predicate(spec))
    cols = [F.col(k) for k in keep] + _conformed_columns(spec)
    if with_violations:
        cols.append(violated_rules(spec).alias("violations"))
    return rows.select(*cols)


def conform_levels(raw: DataFrame, spec: DatasetSpec = POPULATION) -> DataFrame:
    """Population facts: one row per valid raw row, keyed by (cma_dguid, ref_year)."""
    return conform(raw, spec)


def conform_metrics(raw: DataFrame, spec: DatasetSpec = LABOUR) -> DataFrame:
    """Labour facts: one row per valid raw row, keyed by (cma_dguid, ref_year, metric_name)."""
    return conform(raw, spec)


def contract_violations(raw: DataFrame) -> DataFrame:
    """One row per (fact row, broken not-null or numeric-width rule), repeats kept."""
    parts = []
    for spec in DATASETS:
        facts = conform(raw, spec, with_violations=True)
        parts.append(
            facts.select(
                F.lit(spec.subject).alias("subject"), "batch_id", "source_file", "source_row_number",
                F.explode("violations").alias("rule"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def batch_grain(raw: DataFrame, group_cols: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Per group: valid rows, distinct business keys, surplus, passes (valid > 0, no surplus).

    Counts keys in two aggregations, first by (group, key), so a hot batch or a hot key
    spreads over the shuffle instead of landing in one task.
    """
    parts = []
    for spec in DATASETS:
        facts = conform(raw, spec, keep=group_cols)
        per_key = facts.groupBy(*group_cols, *spec.key_cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.groupBy(*group_cols).agg(
            F.sum("n").alias("valid_rows"), F.count(F.lit(1)).alias("distinct_keys")))
    stats = reduce(DataFrame.unionByName, parts)
    return stats.groupBy(*group_cols).agg(
        F.sum("valid_rows").alias("valid_rows"), F.sum("distinct_keys").alias("distinct_keys"))


def batch_grain_check(raw: DataFrame) -> DataFrame:
    """Business-key uniqueness of the conformed rows of every batch of the raw rows."""
    batches = raw.groupBy("batch_id").agg(F.max("table_id").alias("table_id"))
    grain = batch_grain(raw)
    out = batches.join(grain, "batch_id", "left").select(
        "batch_id", "table_id",
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
    )
    out = out.withColumn("surplus", F.col("valid_rows") - F.col("distinct_keys"))
    return out.withColumn("passes", (F.col("valid_rows") > 0) & (F.col("surplus") == 0))


def file_row_uniqueness(raw: DataFrame) -> DataFrame:
    """Per source file: loaded rows, distinct row numbers, repeats, greatest row number."""
    per_row = raw.groupBy("source_file", "source_row_number").agg(F.count(F.lit(1)).alias("n"))
    out = per_row.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("loaded_rows"),
        F.count("source_row_number").cast("bigint").alias("distinct_rows"),
        F.max("source_row_number").alias("max_row_number"),
    )
    out = out.withColumn("repeated_rows", F.col("loaded_rows") - F.col("distinct_rows"))
    return out.select("source_file", "loaded_rows", "distinct_rows", "repeated_rows", "max_row_number",
                      (F.col("repeated_rows") == 0).alias("unique"))
