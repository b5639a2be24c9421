"""Ready-made jobs over a folder of landed tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that read the
historized state run the processing pass once per tables folder and session, into a
store under the session's shared checkpoint folder, and then serve views of it; the
store is append-only, so every later view reads the same committed state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.operators import conform as conform_ops
from vintagekit.operators import control as control_ops
from vintagekit.operators import history as history_ops
from vintagekit.operators import coverage, insights, marts, monitoring, profiling, timeline
from vintagekit.plans import decisions, process, rebuild
from vintagekit.plans.store import Store, history, public_history
from vintagekit.session import configure, new_work_dir, shared_dir
from vintagekit.sources import csvfiles, landed, landing, tables
from vintagekit.specs import LABOUR, POPULATION

DEFAULT_AS_OF = "2025-01-01 00:00:00"

_lock = threading.Lock()
_stores: dict[tuple[str, str], Store] = {}


def _store_key(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, os.path.abspath(tables_dir))


def processed_store(spark: SparkSession, tables_dir: str) -> Store:
    """The store holding the full processing of ``tables_dir``'s control rows (made once)."""
    configure(spark)
    key = _store_key(spark, tables_dir)
    with _lock:
        if key in _stores:
            return _stores[key]
        digest = hashlib.sha1("|".join(key).encode()).hexdigest()[:16]
        store = Store(os.path.join(shared_dir(spark), "vintagekit", "store", digest))
        if store.committed_attempts(spark).isEmpty():
            run_processing(spark, store, tables_dir)
        _stores[key] = store
        return store


def run_processing(spark: SparkSession, store: Store, tables_dir: str) -> str:
    control = tables.read_control(spark, tables_dir)
    return process.process_increment(spark, store, control, tables.read_source_rows(spark, tables_dir),
                                     tables.read_datasets(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Control and conformance (no processing needed)


def control_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return control_ops.control_verdicts(tables.read_control(spark, tables_dir), tables.read_datasets(spark, tables_dir))


def population_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return conform_ops.conform_levels(tables.read_source_rows(spark, tables_dir))


def labour_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return conform_ops.conform_metrics(tables.read_source_rows(spark, tables_dir))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return conform_ops.contract_violations(tables.read_source_rows(spark, tables_dir))


def batch_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return conform_ops.batch_grain_check(tables.read_source_rows(spark, tables_dir))


def file_row_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return conform_ops.file_row_uniqueness(tables.read_source_rows(spark, tables_dir))


def profile_source_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return profiling.profile_values(tables.read_source_rows(spark, tables_dir))


def profile_geo_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return profiling.profile_key_types(tables.read_source_rows(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return profiling.approx_distinct_profile(tables.read_source_rows(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Processing results


def process_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return monitoring.ledger_view(process.ledger(spark, store))


def population_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return public_history(history(spark, store, POPULATION), POPULATION)


def labour_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return public_history(history(spark, store, LABOUR), LABOUR)


def _current(spark, tables_dir, spec):
    store = processed_store(spark, tables_dir)
    return marts.current_view(history(spark, store, spec), spec)


def population_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir, POPULATION)


def labour_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir, LABOUR)


def labour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.pivot_metrics(labour_current(spark, tables_dir))


def population_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.period_growth(population_current(spark, tables_dir)).select(
        "cma_dguid", "ref_year", "population", "prior_population", "population_yoy_pct")


def cma_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.conform_dimension(population_current(spark, tables_dir), labour_current(spark, tables_dir))


_panels: dict[tuple[str, str], DataFrame] = {}


def cma_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area-by-year panel, materialized once per processed folder (reliable checkpoint).

    The outlook, trend and dashboard jobs read the panel several times; serving them from
    one materialized mart avoids recomputing both histories for every reference.
    """
    processed_store(spark, tables_dir)
    key = _store_key(spark, tables_dir)
    if key not in _panels:
        panel = marts.panel_mart(population_current(spark, tables_dir), labour_current(spark, tables_dir))
        _panels[key] = panel.checkpoint()
    return _panels[key]


def regional_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.outlook(cma_year_panel(spark, tables_dir))


def fastest_growth_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.fastest_growth(regional_outlook(spark, tables_dir), 10)


def employment_rate_declines_bottom10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.largest_declines(regional_outlook(spark, tables_dir), 10)


def growth_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.growth_scatter(regional_outlook(spark, tables_dir))


def largest_areas_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.largest_latest(cma_year_panel(spark, tables_dir), 15)


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.panel_coverage(cma_year_panel(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.kpi_summary(regional_outlook(spark, tables_dir))


def kpi_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.kpi_scorecards(dashboard_kpis(spark, tables_dir))


def indexed_trend_top6(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.indexed_trend(cma_year_panel(spark, tables_dir), 6)


def trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.trend_export(cma_year_panel(spark, tables_dir))


def export_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = cma_year_panel(spark, tables_dir)
    return insights.export_consistency(insights.trend_export(panel), marts.outlook(panel))


def labour_rate_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.labour_rate_consistency(cma_year_panel(spark, tables_dir))


def population_as_of(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    store = processed_store(spark, tables_dir)
    h = marts.as_of_view(history(spark, store, POPULATION), POPULATION, instant)
    return h.select("cma_dguid", "ref_year", "population", "batch_id", "valid_from_ts")


def labour_as_of(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    store = processed_store(spark, tables_dir)
    h = marts.as_of_view(history(spark, store, LABOUR), LABOUR, instant)
    return h.select("cma_dguid", "ref_year", "metric_name", "metric_value", "batch_id", "valid_from_ts")


def panel_as_of(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    store = processed_store(spark, tables_dir)
    pop = marts.as_of_view(history(spark, store, POPULATION), POPULATION, instant)
    lab = marts.as_of_view(history(spark, store, LABOUR), LABOUR, instant)
    return marts.panel_mart(pop, lab)


def history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return history_ops.history_integrity({
        POPULATION: history(spark, store, POPULATION), LABOUR: history(spark, store, LABOUR)})


def revision_intensity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return history_ops.revision_intensity({
        POPULATION: history(spark, store, POPULATION), LABOUR: history(spark, store, LABOUR)})


def value_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return history_ops.value_revisions({
        POPULATION: history(spark, store, POPULATION), LABOUR: history(spark, store, LABOUR)})


def release_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return history_ops.release_revisions(spark, store, tables.read_source_rows(spark, tables_dir))


def area_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return history_ops.area_name_variants(spark, store, tables.read_source_rows(spark, tables_dir))


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return monitoring.run_log(process.run_rows(spark, store))


def quality_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return store.read(spark, "quality").select(
        "run_loaded_at", "batch_id", "check_name", "severity", "passed", "actual_value", "expected_value")


def quarantine_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return store.read(spark, "quarantine").select("run_loaded_at", "batch_id", "table_id", "reason", "payload")


def batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return store.read(spark, "outcomes").select(
        "batch_id", "run_loaded_at", "source_records", "valid_records", "published_records", "filtered_records")


def raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return store.read(spark, "raw").select(*tables.RAW_COLUMNS)


def batch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return monitoring.batch_health(process.ledger(spark, store))


def batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return monitoring.batch_latency(process.ledger(spark, store))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.quality_summary(quality_log(spark, tables_dir))


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.reconciliation(batch_outcomes(spark, tables_dir))


def operations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health, quality and reconciliation of every batch side by side, newest first."""
    return monitoring.operations_report(batch_health(spark, tables_dir), quality_summary(spark, tables_dir),
                                        reconciliation(spark, tables_dir))


def batch_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed file and row behind every version of both histories."""
    store = processed_store(spark, tables_dir)
    return history_ops.batch_lineage(spark, store, {
        POPULATION: history(spark, store, POPULATION), LABOUR: history(spark, store, LABOUR)})


def release_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return monitoring.release_high_water(process.ledger(spark, store))


def late_release_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return store.read(spark, "late_gate").select(
        "run_loaded_at", "batch_id", "table_id", "release_ts", "high_water", "is_late")


def run_work_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = processed_store(spark, tables_dir)
    return store.read(spark, "queue").select("run_loaded_at", "position", "batch_id", "release_ts", "action")


def replay_published_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes everything, replays every control row in one later run, lists all versions."""
    configure(spark)
    store = Store(new_work_dir(spark, "replay-store"))
    run_processing(spark, store, tables_dir)
    process.replay_all(spark, store, tables.read_control(spark, tables_dir),
                       tables.read_source_rows(spark, tables_dir), tables.read_datasets(spark, tables_dir))
    return history_ops.version_listing({POPULATION: history(spark, store, POPULATION),
                                        LABOUR: history(spark, store, LABOUR)})


def _panel_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the panel's rows, made once per processed folder."""
    store, key = processed_store(spark, tables_dir), _store_key(spark, tables_dir)
    if key not in _changes:
        _changes[key] = timeline.panel_versions(history(spark, store, POPULATION), history(spark, store, LABOUR)).checkpoint()
    return _changes[key]


_changes: dict[tuple[str, str], DataFrame] = {}


def panel_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel rows that each release added or changed."""
    return timeline.change_feed(_panel_changes(spark, tables_dir))


def outlook_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional outlook as it read after every release."""
    store = processed_store(spark, tables_dir)
    instants = [history(spark, store, spec).select("valid_from_ts") for spec in (POPULATION, LABOUR)]
    return timeline.outlook_over_time(_panel_changes(spark, tables_dir), instants[0].union(instants[1]))


def growth_labour_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether labour-market rates moved with population growth, for every year."""
    return insights.growth_labour_link(cma_year_panel(spark, tables_dir))


def value_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the newest release confirms each served value, leaves an older one standing, or none exists."""
    store = processed_store(spark, tables_dir)
    current = {POPULATION: population_current(spark, tables_dir), LABOUR: labour_current(spark, tables_dir)}
    return coverage.value_coverage(store.read(spark, "raw"), process.ledger(spark, store), current)


def rebuild_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds a lost store from manifests, markers and data files, and compares each batch with its former status."""
    former = process.ledger(spark, processed_store(spark, tables_dir)).select("batch_id", F.col("status").alias("former_status"))
    store = Store(new_work_dir(spark, "rebuilt-store"))
    used = rebuild.rebuild_store(spark, store, tables.read_manifest_files(spark, tables_dir), tables.read_control(spark, tables_dir),
                                 tables.read_source_rows(spark, tables_dir), tables.read_datasets(spark, tables_dir))
    versions = [history(spark, store, spec).select("batch_id") for spec in (POPULATION, LABOUR)]
    return (monitoring.landed_batches(process.ledger(spark, store), versions[0].union(versions[1]))
            .join(used.select("batch_id", "control_source"), "batch_id").join(former, "batch_id", "left").select(
                "batch_id", "table_id", "control_source", "source_release_ts", "status", "status_reason", "expected_record_count",
                "actual_record_count", "valid_record_count", "published_records", "former_status"))


def _decided_versions(spark: SparkSession, store: Store, decision: str, flag: str) -> DataFrame:
    """Every version of both histories; ``flag``: whether its batch was so decided."""
    decided = store.read(spark, "decisions").filter(F.col("decision") == decision).select("batch_id", F.lit(True).alias(flag)).distinct()
    return decisions.listed_versions(spark, store).join(decided, "batch_id", "left").fillna(False, [flag]).select(*decisions.LISTED, flag)


def admit_late_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes everything, admits all releases quarantined as late, and lists both histories."""
    configure(spark)
    store = Store(new_work_dir(spark, "admission-store"))
    run_processing(spark, store, tables_dir)
    decisions.admit_late(spark, store, tables.read_source_rows(spark, tables_dir), tables.read_datasets(spark, tables_dir))
    if not store.exists(spark, "decisions"):
        return decisions.listed_versions(spark, store).withColumn("was_late", F.lit(False))
    return _decided_versions(spark, store, "ADMITTED", "was_late")


def withdraw_release(spark: SparkSession, tables_dir: str, batch_ids: list[str] | None = None) -> DataFrame:
    """Processes everything, withdraws published batches, and lists both histories; ``is_new`` marks versions that this brought up.

    Without ``batch_ids``, the last but one published batch of each table is withdrawn.
    """
    configure(spark)
    store = Store(new_work_dir(spark, "withdrawal-store"))
    run_processing(spark, store, tables_dir)
    before = decisions.listed_versions(spark, store).checkpoint()
    decisions.withdraw(spark, store, decisions.last_but_one(spark, store) if batch_ids is None else batch_ids)
    keys = ["subject", "cma_dguid", "ref_year", "metric_name", "batch_id"]
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in keys])
    after = decisions.listed_versions(spark, store)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys])
    return after.join(old, same, "left").select(*decisions.LISTED, F.col("old_subject").isNull().alias("is_new"))


# --------------------------------------------------------------------------------------
# Landing


def content_address_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return landing.content_address(tables.read_downloads(spark, tables_dir), tables.read_datasets(spark, tables_dir))


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return landing.scan_archives(tables.read_downloads(spark, tables_dir))


def unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return landing.unpack_archives(_scanned(spark, tables_dir))


def inspect_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return landing.inspect_extracts(_scanned(spark, tables_dir))


def parse_http_last_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return landing.parse_last_modified(tables.read_downloads(spark, tables_dir))


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of each new batch, after writing its body at its manifest path in a fresh folder."""
    configure(spark)
    root = new_work_dir(spark, "manifests")
    downloads = tables.read_downloads(spark, tables_dir)
    datasets = tables.read_datasets(spark, tables_dir)
    outcomes = landing.landing_outcomes(landing.content_address(downloads, datasets), landing.scan_archives(downloads))
    m = landing.build_manifests(outcomes, downloads, datasets).checkpoint()
    landing.write_manifests(m, root).count()
    return m.select("batch_id", "schema_version", "table_id", "product_id", "subject", "source_url",
                    "source_last_modified", "source_last_modified_utc", "ingested_at_utc", "source_archive",
                    "data_csv", "source_record_count", "source_columns", "status", "body")


def land_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every download into a fresh landing folder and returns the outcomes."""
    configure(spark)
    root = new_work_dir(spark, "landing")
    return landing.land(tables.read_downloads(spark, tables_dir), tables.read_datasets(spark, tables_dir), root).drop("differing_files")


def audit_landed_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the downloads, then audits every landed archive and data file against its manifest."""
    configure(spark)
    downloads = tables.read_downloads(spark, tables_dir)
    datasets = tables.read_datasets(spark, tables_dir)
    root = new_work_dir(spark, "landing")
    outcomes = landing.land(downloads, datasets, root).checkpoint()
    return landing.audit_artifacts(spark, root, landing.stored_manifests(outcomes, root))


def validate_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    v = landing.validate_manifests(tables.read_manifest_files(spark, tables_dir))
    return v.select("path", "path_batch_id", "is_valid", "failures")


def manifest_control_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker rows of the valid manifests; writes the manifests, then each row as a one-row marker CSV beside its own."""
    configure(spark)
    root = new_work_dir(spark, "markers")
    valid = landing.validate_manifests(tables.read_manifest_files(spark, tables_dir)).where("is_valid").checkpoint()
    landing.write_manifests(valid.withColumn("manifest_path", F.col("path")), root).count()
    rows = landing.manifest_control_rows(valid)
    marker = F.regexp_replace("manifest_path", r"manifest\.json$", landing.MARKER_NAME)
    landing.write_markers(rows.withColumn("marker_path", marker), root).count()
    return rows


def land_and_process(spark: SparkSession, downloads: DataFrame, datasets: DataFrame, root: str, store: Store) -> None:
    """Lands fetched archives under ``root``, then processes every landed batch as one run."""
    configure(spark)
    shared_dir(spark)
    landing.land(downloads, datasets, root).count()
    now = dt.datetime.now(dt.timezone.utc)
    control = landed.ready_batches(spark, root, now).checkpoint()
    process.process_increment(spark, store, control, landed.landed_rows(root, now), datasets)


def stored_outlook(spark: SparkSession, store: Store) -> DataFrame:
    """The regional outlook over the histories of ``store``."""
    current = [marts.current_view(history(spark, store, spec), spec) for spec in (POPULATION, LABOUR)]
    return marts.outlook(marts.panel_mart(*current).checkpoint())


# --------------------------------------------------------------------------------------
# CSV dialects and exports


def control_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every control row as a marker CSV and reads all of them back by header."""
    configure(spark)
    root = new_work_dir(spark, "control-csv")
    control = tables.read_control(spark, tables_dir)
    named = control.withColumn("file_name", F.concat(F.lit("control-"), F.monotonically_increasing_id().cast("string"),
                                                     F.lit(".csv")))
    csvfiles.write_control_files(named, root).count()
    return csvfiles.scan_control_csv(spark, root)


def positional_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each data file as CSV and reads it back by position with file lineage."""
    configure(spark)
    root = new_work_dir(spark, "positional-csv")
    header = ",".join(f"c{i:02d}" for i in range(1, 18))
    rows = tables.read_source_rows(spark, tables_dir)
    csvfiles.write_positional_files(rows, root, header).count()
    return csvfiles.scan_positional_csv(rows.select(F.col("source_file").alias("path")).distinct(), root)


def outlook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.outlook_export_rows(regional_outlook(spark, tables_dir))


def outlook_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ordered outlook snapshot with its receipt; returns the exported rows."""
    rows = outlook_rows(spark, tables_dir).checkpoint()
    root = new_work_dir(spark, "exports")
    receipt = csvfiles.export_snapshot(spark, rows, [F.col("export_position")], f"{root}/regional_outlook")
    receipt.write.json(f"{root}/regional_outlook_receipt")
    return rows


def trend_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ordered trend extract (by name, then year) and returns its rows."""
    rows = trend_rows(spark, tables_dir).checkpoint()
    root = new_work_dir(spark, "exports")
    receipt = csvfiles.export_snapshot(spark, rows, [F.col("cma_name"), F.col("ref_year"), F.col("cma_dguid")],
                                       f"{root}/trend")
    receipt.write.json(f"{root}/trend_receipt")
    return rows


__all__ = [name for name in dir() if not name.startswith("_")]

