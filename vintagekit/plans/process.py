"""Process control rows run by run: admit, load, gate and historize each announced batch.

Every distinct ``run_loaded_at`` of the control rows is one run. A serial model would
handle runs in order and batches one at a time. This pass does the same work set-based:

* The data-dependent gates (record count, grain, contract) depend only on a batch's file,
  so they are counted once for all candidate batches in one aggregation over the raw rows.
  Batches published before are skipped without reading their files.
* Only the release-order gate couples runs: a batch is late when its release time is
  earlier than the latest release of its table published in an earlier run. That mark is
  a running maximum over runs of the control-level table, which is tiny next to the data.
  It is solved as a fixpoint: assume which signals are skips, compute the marks, derive
  which batches publish (and so which later signals are skips) and repeat until nothing
  changes. Signals that fail the gate never raise the mark, so the fixpoint is exact; it
  settles in one or two rounds on real control streams. Runs processed before count like
  those of this pass, so a run may arrive in several increments.
* Type-2 history is a window per business key over the stored current version and the
  rows of newly published batches, ordered by release time, run and batch.

Outputs are appended to a :class:`~vintagekit.plans.store.Store`, tagged with the attempt,
and become visible when the finished run rows are written, last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.functions import round_text_half_up
from vintagekit.operators.conform import conform, conform_predicate, violated_rules
from vintagekit.operators.control import validate_control
from vintagekit.session import shared_dir, together
from vintagekit.plans.store import (
    RUN_SCHEMA, Store, bucket_of, history_order, sized_broadcast, standing_versions, version_columns, versions_name,
)
from vintagekit.sources.tables import CONTROL_COLUMNS, CONTROL_FIELDS, POSITIONAL
from vintagekit.specs import DATASETS, LABOUR, POPULATION

EVENT_SCHEMA = (
    "run_loaded_at timestamp, run_id string, batch_id string, table_id string, subject string, "
    "source_url string, source_release_ts timestamp, ingested_at timestamp, "
    "expected_record_count bigint, actual_record_count bigint, valid_record_count bigint, "
    "data_path string, manifest_path string, status string, status_reason string, "
    "admitted boolean, attempt_id string"
)


def run_id_of(col) -> F.Column:
    return F.concat(F.lit("run-"), F.date_format(col, "yyyyMMdd'T'HHmmss.SSSSSS'Z'"))


# ---------------------------------------------------------------------------------------
# Prior state


def prior_state(spark: SparkSession, store: Store):
    """Published batches, each earlier run's latest release per table, and batches in a final status."""
    events = store.read(spark, "batch_events", EVENT_SCHEMA)
    published = events.filter(F.col("status") == "PUBLISHED")
    prior_pub = published.select("batch_id").distinct()
    prior_releases = published.groupBy("table_id", "run_loaded_at").agg(F.max("source_release_ts").alias("release_ts"))
    final = events.filter(F.col("status").isin("PUBLISHED", "QUARANTINED")).select("batch_id").distinct()
    return prior_pub, prior_releases, final


# ---------------------------------------------------------------------------------------
# Work queue


def recover_pending(logged: DataFrame, signalled: DataFrame, final: DataFrame) -> DataFrame:
    """Logged control rows whose batch is neither signalled now nor in a final status."""
    return (logged.select(*CONTROL_COLUMNS)
            .join(signalled.select("batch_id").distinct(), "batch_id", "left_anti")
            .join(final, "batch_id", "left_anti"))


def build_queue(spark: SparkSession, store: Store, control: DataFrame, final: DataFrame) -> DataFrame:
    """Signalled rows plus recovered ones, one per (run, batch): the latest, else the greatest.

    Recovered rows are control rows logged earlier whose batch never reached a final status
    (for example after a failed attempt); they join the first run of this increment.
    """
    logged = store.read_all(spark, "control_log")
    queue = control
    if logged is not None:
        first_run = control.agg(F.min("run_loaded_at")).first()[0]
        recovered = recover_pending(logged, control, final).withColumn(
            "run_loaded_at", F.lit(first_run).cast("timestamp"))
        queue = queue.unionByName(recovered.select(*queue.columns))
    return dedupe_run_batch(queue)


def dedupe_run_batch(control: DataFrame) -> DataFrame:
    fields = ["source_loaded_at", *[c for c in CONTROL_COLUMNS if c != "source_loaded_at"]]
    packed = F.max(F.struct(*[F.col(c) for c in fields])).alias("_row")
    return (control.groupBy("run_loaded_at", "batch_id").agg(packed)
            .select("run_loaded_at", *[F.col(f"_row.{c}").alias(c) for c in fields]))


# ---------------------------------------------------------------------------------------
# Data gates, counted once per candidate batch


def few_values(df: DataFrame, column: str, limit: int = 100) -> list | None:
    """The distinct values of ``column``, or None if there are more than ``limit``."""
    found = [r[0] for r in df.select(column).distinct().limit(limit + 1).collect()]
    return found if len(found) <= limit else None


def load_candidates(source_rows: DataFrame | Callable[[DataFrame], DataFrame], candidates: DataFrame) -> DataFrame:
    """Raw rows of each candidate's data file, tagged with the candidate's table and batch.

    The names of a few files are pushed down to the scan, so an increment of one run doesn't read all others.
    """
    files = few_values(candidates, "data_path")
    if callable(source_rows):
        source_rows = source_rows(candidates)
    elif files is not None:
        source_rows = source_rows.filter(F.col("source_file").isin(files))
    rows = source_rows.select(*POSITIONAL, "source_file", "source_row_number", "source_loaded_at")
    cand = candidates.select("batch_id", "table_id", "data_path")
    cand = sized_broadcast(cand) if files is None else F.broadcast(cand)
    return rows.join(cand, rows["source_file"] == cand["data_path"], "inner")


CANDIDATE_KEY = ("batch_id", "table_id", "data_path")

# Contract rules of the history tables, in sorted order.
ALL_RULES = ("NULL_NAME", "NULL_UNIT", "POPULATION_RANGE", "VALUE_RANGE", "YEAR_RANGE")


def data_gate_stats(loaded: DataFrame) -> DataFrame:
    """Per candidate: loaded, distinct (file,row), valid, distinct keys, filtered, broken rules.

    Row numbers are gathered as one bit each in blocks of 64, and keys once each. So tasks keep and
    exchange a small part of their rows, and a batch holding a third of all rows is still spread over
    many tasks before the final merge.
    """
    K = list(CANDIDATE_KEY)
    key = F.lit(None)
    broken = F.lit(None)
    for spec in DATASETS:
        is_spec = (F.col("table_id") == spec.table_id) & conform_predicate(spec)
        parts = [F.col(spec.area_col), round_text_half_up(spec.year_col, 0).try_cast("int")]
        parts.append(F.col(spec.metric_col) if spec.metric_col else F.lit(None).cast("string"))
        key = F.when(is_spec, F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])).otherwise(key)
        broken = F.when(is_spec, violated_rules(spec)).otherwise(broken)
    flagged = loaded.select(*K, "source_row_number", key.alias("_key"), broken.alias("_broken"))
    number, no_key = F.col("source_row_number"), F.when(F.lit(False), F.col("_key"))
    row = F.struct(F.shiftright(number, 6).alias("block"), no_key.alias("key"), F.lit(True).alias("is_row"))
    own_key = F.struct(F.lit(None).cast("bigint").alias("block"), F.col("_key").alias("key"), F.lit(False).alias("is_row"))
    items = flagged.select("*", F.explode(F.when(F.col("_key").isNull(), F.array(row)).otherwise(F.array(row, own_key))).alias("_item"))
    is_row = F.col("_item.is_row")
    bit = F.expr("shiftleft(1L, cast(source_row_number & 63 as int))")
    has_rule = [F.bool_or(F.coalesce(F.array_contains("_broken", r), F.lit(False))).alias(f"_has_{r}") for r in ALL_RULES]
    seen = items.groupBy(*K, "_item.is_row", "_item.block", "_item.key").agg(
        F.count_if(is_row).alias("rows"), F.count_if(is_row & F.col("_key").isNotNull()).alias("valid_rows"),
        F.bit_or(F.when(is_row, bit)).alias("bits"), *has_rule)
    stats = seen.groupBy(*K).agg(
        F.sum("rows").cast("bigint").alias("actual"),
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.sum("valid_rows").cast("bigint").alias("valid"),
        F.count_if(~F.col("is_row")).cast("bigint").alias("distinct_keys"),
        F.sum(F.col("rows") - F.col("valid_rows")).cast("bigint").alias("filtered"),
        *[F.bool_or(f"_has_{r}").alias(f"_has_{r}") for r in ALL_RULES])
    rules = F.filter(F.array(*[F.when(F.col(f"_has_{r}"), F.lit(r)) for r in ALL_RULES]), lambda x: x.isNotNull())
    return stats.select(*K, "actual", "distinct_rows", "valid", "distinct_keys", "filtered",
                        rules.alias("violated_rules"))


def published_facts_of(raw: DataFrame, published: DataFrame, spec) -> DataFrame:
    """Valid rows of ``spec``'s newly published batches in ``raw``, with release time and run."""
    batches = published.filter(F.col("table_id") == spec.table_id).select("batch_id", "source_release_ts", "run_loaded_at")
    return conform(raw, spec, keep=("batch_id",)).join(sized_broadcast(batches), "batch_id")


# ---------------------------------------------------------------------------------------
# Release-order gate across runs


def high_water_marks(sig: DataFrame, prior_releases: DataFrame) -> DataFrame:
    """Per (table, run): the latest release published in earlier runs, of this pass or before it."""
    releases = sig.filter(F.col("is_valid")).select(
        "table_id", "run_loaded_at", F.when(F.col("intrinsic_ok") & ~F.col("skip"), F.col("release_ts")).alias("release_ts"))
    per_run = (releases.unionByName(prior_releases).groupBy("table_id", "run_loaded_at")
               .agg(F.max("release_ts").alias("run_max")))
    w = Window.partitionBy("table_id").orderBy("run_loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_run.select("table_id", "run_loaded_at", F.max("run_max").over(w).alias("high_water"))


def resolve_runs(base: DataFrame, prior_releases: DataFrame, admit_late: bool = False) -> DataFrame:
    """Decide SKIP/PROCESS, lateness and the publishing run of every signal (see module doc).

    With ``admit_late`` no release counts as late.

    Each round settles at least one more run, because a run depends on earlier ones only.
    """
    sig = base.withColumn("skip", F.col("prior_pub"))
    while True:
        marks = high_water_marks(sig, prior_releases)
        s = (sig.join(marks, ["table_id", "run_loaded_at"], "left")
             .withColumn("is_late", F.lit(not admit_late) & F.col("is_valid") & F.col("high_water").isNotNull()
                         & (F.col("release_ts") < F.col("high_water"))))
        s = s.withColumn("publishes", F.col("intrinsic_ok") & ~F.col("is_late") & ~F.col("prior_pub"))
        first = s.filter("publishes").groupBy("batch_id").agg(F.min("run_loaded_at").alias("pub_run"))
        s = (s.join(first, "batch_id", "left")
             .withColumn("new_skip", F.col("prior_pub") | (F.col("pub_run").isNotNull()
                                                           & (F.col("run_loaded_at") > F.col("pub_run")))))
        s = s.checkpoint()
        if s.filter(F.col("new_skip") != F.col("skip")).isEmpty():
            return s.drop("skip").withColumnRenamed("new_skip", "skip")
        sig = s.select(*base.columns, F.col("new_skip").alias("skip")).checkpoint()


# ---------------------------------------------------------------------------------------
# The pass


def _status_columns(s: DataFrame) -> DataFrame:
    grain_reason = F.when(F.col("table_id") == POPULATION.table_id, F.lit(POPULATION.grain_reason)) \
        .otherwise(F.lit(LABOUR.grain_reason))
    reason = (F.when(~F.col("is_valid"), F.lit("INVALID_CONTROL_METADATA"))
              .when(F.col("is_late"), F.lit("OUT_OF_ORDER_SOURCE_RELEASE"))
              .when(~F.col("count_ok"), F.lit("SOURCE_RECORD_COUNT_MISMATCH"))
              .when(~F.col("grain_ok"), grain_reason)
              .when(~F.col("contract_ok"), F.lit("CONTRACT_VIOLATION")))
    s = s.withColumn("status_reason", reason)
    s = s.withColumn("status", F.when(F.col("status_reason").isNull(), F.lit("PUBLISHED"))
                     .otherwise(F.lit("QUARANTINED")))
    s = s.withColumn("admitted", F.col("is_valid") & ~F.col("is_late"))
    s = s.withColumn("actual_record_count", F.when(F.col("admitted"), F.col("actual")))
    s = s.withColumn("valid_record_count", F.when(F.col("admitted") & F.col("count_ok"), F.col("valid")))
    return s


def _payload(s: DataFrame) -> F.Column:
    meta = F.to_json(F.struct(*[F.col(c) for c in CONTROL_FIELDS]))
    late = F.to_json(F.struct(F.col("release_ts").alias("source_release_ts"),
                              F.col("high_water").alias("latest_published_release_ts")),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    count = F.to_json(F.struct(F.col("expected_record_count").alias("expected"), F.col("actual").alias("actual")))
    grain = F.to_json(F.struct(F.col("valid").alias("valid_records"),
                               F.col("distinct_keys").alias("distinct_business_keys")))
    contract = F.to_json(F.struct(F.col("violated_rules").alias("violated_rules")))
    r = F.col("status_reason")
    return (F.when(r == "INVALID_CONTROL_METADATA", meta)
            .when(r == "OUT_OF_ORDER_SOURCE_RELEASE", late)
            .when(r == "SOURCE_RECORD_COUNT_MISMATCH", count)
            .when(r.endswith("_GRAIN"), grain)
            .when(r == "CONTRACT_VIOLATION", contract))


def process_increment(spark: SparkSession, store: Store, control: DataFrame,
                      source_rows: DataFrame | Callable[[DataFrame], DataFrame],
                      datasets: DataFrame, prefix: str = "stats/", epoch: int | None = None, admit_late: bool = False) -> str:
    """Process all runs of ``control`` against ``store``; returns the attempt ID.

    ``control`` has the control table's columns; a ``run_loaded_at`` column, if present,
    names each row's run (else its ``source_loaded_at`` does). ``source_rows`` has the rows of all
    data files, or is a function that reads those of the batches it is given. With ``admit_late``
    only the given batches are processed, without the release-order gate; see ``plans.decisions``.
    """
    shared_dir(spark)
    attempt = uuid.uuid4().hex
    if "run_loaded_at" not in control.columns:
        control = control.withColumn("run_loaded_at", F.col("source_loaded_at"))
    control = control.select(*CONTROL_COLUMNS, "run_loaded_at")
    tag = F.lit(attempt).alias("attempt_id")
    store.append(control.select("*", tag), "control_log")
    runs = control.select("run_loaded_at").distinct()
    now = F.current_timestamp()
    store.append(runs.select(
        "run_loaded_at", run_id_of(F.col("run_loaded_at")).alias("run_id"), F.lit("RUNNING").alias("status"),
        F.lit(None).cast("bigint").alias("batches_published"), F.lit(None).cast("bigint").alias("batches_quarantined"),
        F.lit(None).cast("string").alias("error_message"), F.lit(0).alias("event_seq"), tag,
        F.lit(epoch).cast("bigint").alias("epoch"), now.alias("written_at")), "runs")
    try:
        _process(spark, store, control, source_rows, datasets, prefix, attempt, runs, epoch, admit_late)
    except Exception as exc:
        message = str(exc)
        store.append(runs.select(
            "run_loaded_at", run_id_of(F.col("run_loaded_at")).alias("run_id"), F.lit("FAILED").alias("status"),
            F.lit(None).cast("bigint").alias("batches_published"),
            F.lit(None).cast("bigint").alias("batches_quarantined"),
            F.lit(message).alias("error_message"), F.lit(1).alias("event_seq"), tag,
            F.lit(epoch).cast("bigint").alias("epoch"), F.current_timestamp().alias("written_at")), "runs")
        raise
    return attempt


def _process(spark, store, control, source_rows, datasets, prefix, attempt, runs, epoch, admit_late):
    tag = F.lit(attempt).alias("attempt_id")
    prior_pub, prior_releases, final = prior_state(spark, store)
    queue = dedupe_run_batch(control) if admit_late else build_queue(spark, store, control, final)
    verdicts = (validate_control(queue, datasets, prefix)
                .join(prior_pub.withColumn("prior_pub", F.lit(True)), "batch_id", "left")
                .fillna(False, ["prior_pub"]).checkpoint())

    candidates = verdicts.filter("is_valid and not prior_pub").select(*CANDIDATE_KEY).distinct()
    loaded = load_candidates(source_rows, candidates)
    stats = data_gate_stats(loaded).checkpoint()

    zero = ["actual", "distinct_rows", "valid", "distinct_keys", "filtered"]
    signals = verdicts.join(sized_broadcast(stats), list(CANDIDATE_KEY), "left")
    signals = signals.select(*[c for c in signals.columns if c not in zero], *[
        F.when(F.col("is_valid"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in zero])
    signals = (signals
               .withColumn("count_ok", F.coalesce(F.col("actual") == F.col("expected_record_count"), F.lit(False)))
               .withColumn("grain_ok", F.coalesce((F.col("valid") > 0) & (F.col("valid") == F.col("distinct_keys")),
                                                  F.lit(False)))
               .withColumn("contract_ok", F.col("violated_rules").isNull() | (F.size("violated_rules") == 0))
               .withColumn("intrinsic_ok", F.col("is_valid") & F.col("count_ok") & F.col("grain_ok")
                           & F.col("contract_ok")))
    resolved = resolve_runs(signals, prior_releases, admit_late)
    resolved = _status_columns(resolved)

    # Work queue of every run, with its order and action.
    wq = Window.partitionBy("run_loaded_at").orderBy(F.col("release_ts").asc_nulls_last(), "batch_id")
    logs = {"queue": resolved.select(
        "run_loaded_at", F.row_number().over(wq).alias("position"), "batch_id", "release_ts",
        F.when(F.col("skip"), F.lit("SKIP")).otherwise(F.lit("PROCESS")).alias("action"), tag)}

    processed = resolved.filter(~F.col("skip"))
    logs["late_gate"] = processed.filter("is_valid").select(
        "run_loaded_at", "batch_id", "table_id", "release_ts", "high_water", "is_late", tag)

    logs["batch_events"] = processed.select(
        "run_loaded_at", run_id_of(F.col("run_loaded_at")).alias("run_id"), "batch_id", "table_id", "subject",
        "source_url", F.col("release_ts").alias("source_release_ts"), "ingested_at", "expected_record_count",
        "actual_record_count", "valid_record_count", "data_path", "manifest_path", "status", "status_reason",
        "admitted", tag)

    if admit_late:
        log_decisions(store, processed.withColumn("decision", F.when(F.col("status") == "PUBLISHED", F.lit("ADMITTED")).otherwise(F.lit("REFUSED")))
                      .withColumnRenamed("release_ts", "source_release_ts"), attempt)
    admitted = processed.filter("admitted")
    checks = F.array(
        F.struct(F.lit("SOURCE_RECORD_COUNT").alias("check_name"), F.col("count_ok").alias("passed"),
                 F.col("actual").cast("string").alias("actual_value"), F.col("expected_record_count").cast("string").alias("expected_value")),
        F.struct(F.lit("SOURCE_FILE_UNIQUENESS").alias("check_name"),
                 (F.col("distinct_rows") == F.col("actual")).alias("passed"),
                 F.col("distinct_rows").cast("string").alias("actual_value"), F.col("actual").cast("string").alias("expected_value")),
        F.when(F.col("count_ok"), F.struct(
            F.when(F.col("table_id") == POPULATION.table_id, F.lit(POPULATION.grain_check))
            .otherwise(F.lit(LABOUR.grain_check)).alias("check_name"),
            (F.col("valid") == F.col("distinct_keys")).alias("passed"),
            (F.col("valid") - F.col("distinct_keys")).cast("string").alias("actual_value"),
            F.lit("0").alias("expected_value"))),
    )
    quality = (admitted
               .select("run_loaded_at", run_id_of(F.col("run_loaded_at")).alias("run_id"), "batch_id",
                       F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("c"))
               .select("run_loaded_at", "run_id", "batch_id", "c.check_name", F.lit("ERROR").alias("severity"),
                       "c.passed", "c.actual_value", "c.expected_value", tag))
    logs["quality"] = quality

    quarantined = processed.filter(F.col("status") == "QUARANTINED")
    logs["quarantine"] = quarantined.select("run_loaded_at", "batch_id", "table_id", F.col("status_reason").alias("reason"),
                                            _payload(quarantined).alias("payload"), tag)

    # Raw rows of every admitted batch; those of a retried one replace its earlier load.
    raw = load_candidates(source_rows, admitted.select(*CANDIDATE_KEY).distinct())
    raw = raw.select("table_id", "batch_id", *POSITIONAL, "source_file", "source_row_number", "source_loaded_at", tag)
    together(spark, lambda: store.append(raw, "raw", partition_by=("table_id", "batch_id")),
             *[partial(store.append, rows, name) for name, rows in logs.items()])

    # History: new versions of published batches.
    published = processed.filter(F.col("status") == "PUBLISHED").select(
        *CANDIDATE_KEY, F.col("release_ts").alias("source_release_ts"), "run_loaded_at")
    # The datasets with a newly published batch: at most one row per known dataset.
    publishing = {r[0] for r in published.select("table_id").distinct().collect()}
    published_ids = few_values(published, "batch_id")
    overtaken = overtaken_batches(spark, store, published)
    overtaken_tables = {r[0] for r in overtaken.select("table_id").distinct().collect()}
    new_counts = [spark.createDataFrame([], "batch_id string, published_records bigint")]
    for spec in DATASETS:
        if spec.table_id not in publishing:
            continue
        written = store.read_all(spark, "raw").filter((F.col("table_id") == spec.table_id) & (F.col("attempt_id") == attempt))
        if published_ids is not None:
            written = written.filter(F.col("batch_id").isin(published_ids))
        pub_facts = published_facts_of(written, published, spec)
        if spec.table_id in overtaken_tables:
            pub_facts = pub_facts.unionByName(published_facts_of(store.read(spark, "raw"), overtaken, spec))
        new = new_versions(spark, store, spec, pub_facts.checkpoint())
        new = new.checkpoint()
        append_versions(store, spec, new, attempt)
        new_counts.append(new.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("published_records")))
    versions_per_batch = reduce(DataFrame.unionByName, new_counts)

    outcomes = (processed.filter(F.col("status") == "PUBLISHED")
                .join(versions_per_batch, "batch_id", "left")
                .select("run_loaded_at", "batch_id", F.col("actual").alias("source_records"),
                        F.col("valid").alias("valid_records"),
                        F.coalesce("published_records", F.lit(0)).cast("bigint").alias("published_records"),
                        F.coalesce("filtered", F.lit(0)).cast("bigint").alias("filtered_records"), tag))
    store.append(outcomes, "outcomes")

    finish_runs(spark, store, runs, processed, attempt, epoch)


def log_decisions(store: Store, batches: DataFrame, attempt: str) -> None:
    """Logs what was decided about each batch, and why if it was refused."""
    store.append(batches.select("batch_id", "table_id", "source_release_ts", "decision", F.col("status_reason").alias("reason"),
                                F.current_timestamp().alias("decided_at"), F.lit(attempt).alias("attempt_id")), "decisions")


def finish_runs(spark: SparkSession, store: Store, runs: DataFrame, processed: DataFrame, attempt: str, epoch: int | None = None) -> None:
    """Writes the finished row of each run, which makes the rows of ``attempt`` visible; ``processed`` has its batches with their status."""
    # A run that arrives in several increments is summed over all of them: the last status of each batch.
    outcome = ["run_loaded_at", "batch_id", "status"]
    earlier = store.read_attempts(spark, "batch_events", EVENT_SCHEMA).select(*outcome, "committed_at")
    statuses = (processed.select(*outcome, F.current_timestamp().alias("committed_at")).unionByName(earlier)
                .groupBy("run_loaded_at", "batch_id").agg(F.max_by("status", "committed_at").alias("status")))
    totals = statuses.groupBy("run_loaded_at").agg(
        F.count_if(F.col("status") == "PUBLISHED").cast("bigint").alias("batches_published"),
        F.count_if(F.col("status") == "QUARANTINED").cast("bigint").alias("batches_quarantined"))
    finished = (runs.join(totals, "run_loaded_at", "left")
                .fillna(0, ["batches_published", "batches_quarantined"])
                .select("run_loaded_at", run_id_of(F.col("run_loaded_at")).alias("run_id"),
                        F.when(F.col("batches_quarantined") > 0, F.lit("COMPLETED_WITH_QUARANTINE"))
                        .otherwise(F.lit("SUCCEEDED")).alias("status"),
                        "batches_published", "batches_quarantined",
                        F.lit(None).cast("string").alias("error_message"), F.lit(1).alias("event_seq"), F.lit(attempt).alias("attempt_id"),
                        F.lit(epoch).cast("bigint").alias("epoch"), F.current_timestamp().alias("written_at")))
    store.append(finished, "runs")


def overtaken_batches(spark: SparkSession, store: Store, published: DataFrame) -> DataFrame:
    """Batches published before whose place in history is after a batch of ``published``.

    There are none unless a run arrives in several increments. What these batches restated
    unchanged may be a change now, so their facts are compared again.
    """
    place = F.struct("source_release_ts", "run_loaded_at", "batch_id")
    first = published.groupBy("table_id").agg(F.min(place).alias("first"))
    earlier = store.read(spark, "batch_events", EVENT_SCHEMA).filter(F.col("status") == "PUBLISHED")
    return earlier.join(first, "table_id").filter(place > F.col("first")).select(
        "batch_id", "table_id", "source_release_ts", "run_loaded_at")


def append_versions(store: Store, spec, versions: DataFrame, attempt: str) -> None:
    rows = versions.select(*version_columns(spec), F.lit(attempt).alias("attempt_id"), bucket_of("cma_dguid").alias("bucket"))
    store.append(rows.repartition("bucket"), versions_name(spec), partition_by=("bucket",))


def new_versions(spark: SparkSession, store: Store, spec, pub_facts: DataFrame) -> DataFrame:
    """Rows of newly published batches whose hash differs from the key's preceding row.

    Only the buckets with areas of the new rows are read. The stored current version of each key is reduced with a grouped max (map-side
    combine) before it meets the new rows in a window partitioned by business key. Rows
    that belong before the stored version are all kept; reading the history drops repeats.
    """
    keys = list(spec.key_cols)
    new_rows = pub_facts.select(*version_columns(spec)).withColumn("_stored", F.lit(False))
    touched = [r[0] for r in pub_facts.select(bucket_of("cma_dguid")).distinct().collect()]
    stored = standing_versions(spark, store, spec).filter(F.col("bucket").isin(touched))
    order = F.struct(F.col("source_release_ts"), F.col("run_loaded_at"), F.col("batch_id"))
    latest = (stored.groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in version_columns(spec) if c not in keys]), order).alias("v"))
              .select(*keys, "v.*").withColumn("_stored", F.lit(True)))
    both = new_rows.unionByName(latest.select(*new_rows.columns))
    w = Window.partitionBy(*keys).orderBy(*history_order())
    both = both.withColumn("_prev", F.lag("record_hash").over(w)).withColumn("_n", F.row_number().over(w))
    both = both.withColumn("_before_stored", F.max("_stored").over(w.rowsBetween(0, Window.unboundedFollowing)))
    changed = (F.col("_n") == 1) | ~F.col("_prev").eqNullSafe(F.col("record_hash"))
    return both.filter(~F.col("_stored") & (changed | F.col("_before_stored"))).select(*version_columns(spec))


def run_rows(spark: SparkSession, store: Store) -> DataFrame:
    """One row per run: its latest run event (RUNNING, a finished status, or FAILED)."""
    runs = store.read_all(spark, "runs", RUN_SCHEMA)
    latest = runs.groupBy("run_loaded_at").agg(
        F.max_by(F.struct("status", "batches_published", "batches_quarantined", "error_message", "run_id"),
                 F.struct("event_seq", "written_at")).alias("r"))
    return latest.select("run_loaded_at", "r.*")


def ledger(spark: SparkSession, store: Store) -> DataFrame:
    """The batch ledger: the last processing event of every batch, plus first sighting."""
    events = store.read_attempts(spark, "batch_events", EVENT_SCHEMA)
    keep = [c for c in events.columns if c not in ("batch_id", "attempt_id", "committed_at")]
    latest = events.groupBy("batch_id").agg(
        F.max_by(F.struct(*keep), F.struct("run_loaded_at", "committed_at")).alias("e"))
    seen = store.read_all(spark, "control_log")  # failed attempts have seen their batches, too
    first_seen = seen.groupBy("batch_id").agg(F.min("run_loaded_at").alias("first_seen_at"))
    return latest.select("batch_id", "e.*").join(first_seen, "batch_id", "left")


def replay_all(spark: SparkSession, store: Store, control: DataFrame, source_rows: DataFrame, datasets: DataFrame,
               prefix: str = "stats/", delay_seconds: int = 86400) -> str:
    """Signals every control row again in one run later than all others, and processes it.

    Published batches are skipped without audit rows; quarantined ones are retried.
    """
    latest = store.read_all(spark, "runs", RUN_SCHEMA).agg(F.max("run_loaded_at")).first()[0]
    later = control.agg(F.max("source_loaded_at")).first()[0]
    base = max(t for t in (latest, later) if t is not None)
    replay_at = F.lit(base).cast("timestamp") + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    copies = control.withColumn("source_loaded_at", replay_at).withColumn("run_loaded_at", replay_at)
    return process_increment(spark, store, copies, source_rows, datasets, prefix)
