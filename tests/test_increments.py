"""Increments of any cut give the same state as one pass, and retried files replace earlier loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from test_gate_scenarios import A, B, POP, bid, control_row, day, ledger_of, pop_rows, run_scenario
from vintagekit.plans import process
from vintagekit.plans.store import Store, history
from vintagekit.session import new_work_dir
from vintagekit.specs import POPULATION


def _state(spark, store):
    versions = history(spark, store, POPULATION).select("cma_dguid", "batch_id", "record_hash", "valid_to_ts", "is_current")
    runs = process.run_rows(spark, store).select("run_loaded_at", "status", "batches_published", "batches_quarantined")
    return ledger_of(spark, store), sorted(map(str, versions.collect())), sorted(map(str, runs.collect()))


def test_run_split_over_increments_equals_one_pass(spark):
    control, source = [], []
    # Made-up releases: 2 and 3 belong to one run; 3 restates area A as 1 did, 2 had changed it.
    for n, release, run, values in [(1, 1, 2, {(A, 2020): 10, (B, 2020): 20}), (2, 3, 9, {(A, 2020): 11, (B, 2020): 21}),
                                    (3, 4, 9, {(A, 2020): 10, (B, 2020): 21})]:
        control.append(control_row(POP, n, day(release), day(run), 2))
        source += pop_rows(bid(POP, n), control[-1]["data_path"], values)
    whole, c, s, d = run_scenario(spark, control, source)
    store = Store(new_work_dir(spark, "split"))
    for n in (1, 3, 2):
        process.process_increment(spark, store, c.where(F.col("batch_id") == bid(POP, n)), s, d)
    assert _state(spark, store) == _state(spark, whole)
    assert ledger_of(spark, store)[bid(POP, 2)] == ("PUBLISHED", None)


def test_completed_file_replaces_its_earlier_load(spark):
    control = [control_row(POP, 1, day(1), day(2), 2)]
    source = pop_rows(bid(POP, 1), control[0]["data_path"], {(A, 2020): 10, (B, 2020): 20})
    store, c, _, d = run_scenario(spark, control, source[:1])
    assert ledger_of(spark, store) == {bid(POP, 1): ("QUARANTINED", "SOURCE_RECORD_COUNT_MISMATCH")}
    _, _, complete, _ = run_scenario(spark, control, source)
    process.replay_all(spark, store, c, complete, d)
    assert ledger_of(spark, store) == {bid(POP, 1): ("PUBLISHED", None)}
    assert store.read(spark, "raw").count() == 2 == history(spark, store, POPULATION).count()


def test_batch_of_a_failed_run_keeps_its_first_sighting(spark, monkeypatch):
    control = [control_row(POP, n, day(n), day(n + 1), 1) for n in (1, 3)]
    source = [r for n, c in zip((1, 3), control) for r in pop_rows(bid(POP, n), c["data_path"], {(A, 2020): n})]
    _, c, s, d = run_scenario(spark, control, source)
    store = Store(new_work_dir(spark, "recovered"))
    with monkeypatch.context() as lost:
        lost.setattr(process, "_process", lambda *a: 1 / 0)
        try:
            process.process_increment(spark, store, c.where(F.col("batch_id") == bid(POP, 1)), s, d)
        except ZeroDivisionError:
            pass
    process.process_increment(spark, store, c.where(F.col("batch_id") == bid(POP, 3)), s, d)
    seen = {r.batch_id: r.first_seen_at for r in process.ledger(spark, store).collect()}
    assert seen == {bid(POP, 1): day(2), bid(POP, 3): day(4)}
    assert isinstance(seen[bid(POP, 1)], dt.datetime)
