"""The set-based processing pass equals the serial one-batch-at-a-time model."""

from __future__ import annotations

import os

import pytest

from serial_model import history_rows, run_model

from vintagekit.plans import process
from vintagekit.plans.store import Store, history
from vintagekit.sources import tables
from vintagekit.specs import LABOUR, POPULATION


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def processed(request, spark, data_root):
    from vintagekit.session import new_work_dir

    folder = os.path.join(data_root, request.param)
    control = tables.read_control(spark, folder)
    source = tables.read_source_rows(spark, folder)
    datasets = tables.read_datasets(spark, folder)
    store = Store(new_work_dir(spark, "store"))
    process.process_increment(spark, store, control, source, datasets)
    model = run_model(_rows(control), _rows(source), [r["table_id"] for r in _rows(datasets)])
    return spark, store, model


def test_ledger_matches(processed):
    spark, store, model = processed
    got = {r["batch_id"]: (r["status"], r["status_reason"], r["actual_record_count"], r["valid_record_count"],
                           r["expected_record_count"], r["run_loaded_at"])
           for r in _rows(process.ledger(spark, store))}
    want = {b: (e["status"], e["reason"], e["actual"], e["valid"], e["expected"], e["run"])
            for b, e in model.ledger.items()}
    assert got == want


@pytest.mark.parametrize("spec", [POPULATION, LABOUR], ids=["population", "labour"])
def test_history_matches(processed, spec):
    spark, store, model = processed
    h = history(spark, store, spec)
    cols = [*spec.key_cols, "batch_id", "record_hash", "source_release_ts", "valid_to_ts", "is_current"]
    got = sorted(tuple(r[c] for c in cols) for r in _rows(h.select(*cols)))
    want = sorted(history_rows(model, spec.table_id))
    assert got == want


def test_logs_match(processed):
    spark, store, model = processed
    q = sorted((r["run_loaded_at"], r["batch_id"], r["check_name"], r["passed"], r["actual_value"],
                r["expected_value"]) for r in _rows(store.read(spark, "quality")))
    assert q == sorted(model.quality)
    qr = sorted((r["run_loaded_at"], r["batch_id"], r["reason"]) for r in _rows(store.read(spark, "quarantine")))
    assert qr == sorted(model.quarantine)
    oc = sorted((r["batch_id"], r["run_loaded_at"], r["source_records"], r["valid_records"],
                 r["published_records"], r["filtered_records"]) for r in _rows(store.read(spark, "outcomes")))
    assert oc == sorted(model.outcomes)
    runs = sorted((r["run_loaded_at"], r["status"], r["batches_published"], r["batches_quarantined"])
                  for r in _rows(process.run_rows(spark, store)))
    assert runs == sorted(model.runs)


def test_raw_load_once_per_batch(processed):
    spark, store, model = processed
    raw = store.read(spark, "raw")
    got = {r["batch_id"]: r["n"] for r in _rows(raw.groupBy("batch_id").count().withColumnRenamed("count", "n"))}
    assert got == {b: n for b, n in model.loaded.items() if n}


def test_queue_and_release_gate_match(processed):
    spark, store, model = processed
    q = sorted((r["run_loaded_at"], r["position"], r["batch_id"], r["release_ts"], r["action"])
               for r in _rows(store.read(spark, "queue")))
    assert q == sorted(model.queues)
    late = sorted((r["run_loaded_at"], r["batch_id"], r["table_id"], r["release_ts"], r["high_water"], r["is_late"])
                  for r in _rows(store.read(spark, "late_gate")))
    assert late == sorted(model.late)
