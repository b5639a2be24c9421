"""Checks and analyses over the type-2 histories.

The histories are derived from append-only version logs; these operators verify their
invariants and measure how releases revised them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.operators.conform import conform
from vintagekit.plans.store import Store
from vintagekit.specs import DATASETS, DatasetSpec


def history_integrity(histories: dict[DatasetSpec, DataFrame]) -> DataFrame:
    """Per history: keys, versions, current rows and keys breaking the type-2 invariants."""
    parts = []
    for spec, h in histories.items():
        keys = list(spec.key_cols)
        w = Window.partitionBy(*keys).orderBy("valid_from_ts", "run_loaded_at", "batch_id")
        nxt = F.lead("valid_from_ts").over(w)
        flagged = h.withColumn("_gap", ~F.col("valid_to_ts").eqNullSafe(nxt))
        per_key = flagged.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("is_current")).alias("current_rows"),
            F.max(F.col("_gap").cast("int")).alias("gap"))
        bad = (F.col("current_rows") != 1) | (F.col("gap") == 1)
        parts.append(per_key.agg(
            F.count(F.lit(1)).cast("bigint").alias("keys"),
            F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("versions"),
            F.coalesce(F.sum("current_rows"), F.lit(0)).cast("bigint").alias("current_rows"),
            F.count_if(bad).cast("bigint").alias("bad_keys"),
        ).select(F.lit(spec.subject).alias("subject"), "keys", "versions", "current_rows", "bad_keys"))
    return reduce(DataFrame.unionByName, parts)


def revision_intensity(histories: dict[DatasetSpec, DataFrame]) -> DataFrame:
    """Per dataset and reference year: keys, versions, revised keys and most versions of a key."""
    parts = []
    for spec, h in histories.items():
        per_key = h.groupBy(*spec.key_cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.groupBy("ref_year").agg(
            F.count(F.lit(1)).cast("bigint").alias("keys"),
            F.sum("n").cast("bigint").alias("versions"),
            F.count_if(F.col("n") > 1).cast("bigint").alias("revised_keys"),
            F.max("n").cast("bigint").alias("max_versions"),
        ).select(F.lit(spec.subject).alias("subject"), "ref_year", "keys", "versions", "revised_keys",
                 "max_versions"))
    return reduce(DataFrame.unionByName, parts)


def published_batches(spark: SparkSession, store: Store) -> DataFrame:
    """Published batches with their release time and publishing run."""
    events = store.read(spark, "batch_events")
    return events.filter(F.col("status") == "PUBLISHED").select(
        "batch_id", "table_id", "source_release_ts", "run_loaded_at")


def published_facts(spark: SparkSession, store: Store, spec: DatasetSpec) -> DataFrame:
    """Valid rows of every published batch of ``spec``, from the stored raw table.

    The join is on the raw table's partition column; when Spark broadcasts the published
    list (its size statistics decide), dynamic partition pruning limits the scan to
    published batches.
    """
    pub = published_batches(spark, store).filter(F.col("table_id") == spec.table_id)
    raw = store.read(spark, "raw").filter(F.col("table_id") == spec.table_id)
    facts = conform(raw, spec, keep=("batch_id",))
    return facts.join(pub.drop("table_id"), "batch_id", "inner")


def release_revisions(spark: SparkSession, store: Store, _source_rows: DataFrame | None = None) -> DataFrame:
    """Per published batch: keys it added, revised, restated unchanged, or left out."""
    parts = []
    for spec in DATASETS:
        keys = list(spec.key_cols)
        facts = published_facts(spark, store, spec)
        w = Window.partitionBy(*keys).orderBy("source_release_ts", "run_loaded_at", "batch_id")
        f = facts.withColumn("_prev", F.lag("record_hash").over(w)).withColumn("_n", F.row_number().over(w))
        kind = (F.when(F.col("_n") == 1, F.lit("new"))
                .when(F.col("_prev").eqNullSafe(F.col("record_hash")), F.lit("unchanged"))
                .otherwise(F.lit("changed")))
        per_batch = f.groupBy("batch_id").agg(
            F.count_if(kind == "new").cast("bigint").alias("new_keys"),
            F.count_if(kind == "changed").cast("bigint").alias("changed_keys"),
            F.count_if(kind == "unchanged").cast("bigint").alias("unchanged_keys"))
        pub = published_batches(spark, store).filter(F.col("table_id") == spec.table_id)
        b = pub.join(per_batch, "batch_id", "left").fillna(0, ["new_keys", "changed_keys", "unchanged_keys"])
        # Keys stated before a batch = new keys of all earlier published batches of the table.
        wb = (Window.partitionBy("table_id").orderBy("source_release_ts", "run_loaded_at", "batch_id")
              .rowsBetween(Window.unboundedPreceding, -1))
        b = b.withColumn("_before", F.coalesce(F.sum("new_keys").over(wb), F.lit(0)))
        parts.append(b.select(
            "batch_id", "table_id", "source_release_ts", "new_keys", "changed_keys", "unchanged_keys",
            (F.col("_before") - F.col("changed_keys") - F.col("unchanged_keys")).cast("bigint").alias("absent_keys")))
    return reduce(DataFrame.unionByName, parts)


def area_name_variants(spark: SparkSession, store: Store, _source_rows: DataFrame | None = None) -> DataFrame:
    """Spellings of each area's name across published releases, with counts and span."""
    facts = reduce(DataFrame.unionByName, [
        published_facts(spark, store, spec).select("cma_dguid", "cma_name", "batch_id", "source_release_ts")
        for spec in DATASETS])
    per_name = facts.groupBy("cma_dguid", "cma_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("batch_id").cast("bigint").alias("batches"),
        F.min("source_release_ts").alias("first_release_ts"),
        F.max("source_release_ts").alias("last_release_ts"))
    variants = per_name.groupBy("cma_dguid").agg(F.count(F.lit(1)).cast("bigint").alias("variant_count"))
    return per_name.join(variants, "cma_dguid", "inner")


def version_listing(histories: dict[DatasetSpec, DataFrame]) -> DataFrame:
    """Every version of both histories with dataset, business key, batch and hash."""
    parts = []
    for spec, h in histories.items():
        metric = F.col("metric_name") if "metric_name" in spec.key_cols else F.lit(None).cast("string")
        parts.append(h.select(F.lit(spec.subject).alias("subject"), "cma_dguid", "ref_year",
                              metric.alias("metric_name"), "batch_id", "record_hash", "is_current"))
    return reduce(DataFrame.unionByName, parts)


def value_revisions(histories: dict[DatasetSpec, DataFrame]) -> DataFrame:
    """Versions that replaced an earlier version of the same key, with old and new values.

    A window per business key orders its versions; the measure becomes DECIMAL(18,3)
    for both datasets so the two histories stack in one table.
    """
    parts = []
    for spec, h in histories.items():
        w = Window.partitionBy(*spec.key_cols).orderBy("valid_from_ts", "run_loaded_at", "batch_id")
        value = F.col(spec.measure_col).cast("decimal(18,3)")
        v = (h.withColumn("value", value).withColumn("previous_value", F.lag("value").over(w))
             .withColumn("previous_batch_id", F.lag("batch_id").over(w))
             .filter(F.col("previous_batch_id").isNotNull()))
        metric = F.col("metric_name") if spec.metric_col else F.lit(None).cast("string")
        parts.append(v.select(
            F.lit(spec.subject).alias("subject"), "cma_dguid", "ref_year", metric.alias("metric_name"),
            "batch_id", "source_release_ts", "previous_batch_id", "previous_value", "value",
            (F.col("value") - F.col("previous_value")).cast("decimal(18,3)").alias("change")))
    return reduce(DataFrame.unionByName, parts)


def batch_lineage(spark: SparkSession, store: Store, histories: dict[DatasetSpec, DataFrame]) -> DataFrame:
    """Every version with the landed file, row and value text that first stated it."""
    parts = []
    for spec, h in histories.items():
        keys = [*spec.key_cols, "batch_id"]
        raw = store.read(spark, "raw").filter(F.col("table_id") == spec.table_id)
        stated = conform(raw, spec, keep=("batch_id", "source_file", "source_row_number", "source_loaded_at", spec.value_col))
        metric = F.col("metric_name") if spec.metric_col else F.lit(None).cast("string")
        parts.append(h.select(*keys, "is_current", "record_hash").join(stated.drop("record_hash"), keys).select(
            F.lit(spec.subject).alias("subject"), "cma_dguid", "ref_year", metric.alias("metric_name"), "batch_id", "is_current",
            "record_hash", "source_file", "source_row_number", "source_loaded_at", F.col(spec.value_col).alias("raw_value")))
    return reduce(DataFrame.unionByName, parts)
