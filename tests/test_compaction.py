"""A compacted store reads the same, has fewer files and goes on as before."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from test_gate_scenarios import A, B, POP, bid, control_row, day, ledger_of, pop_rows, run_scenario
from vintagekit.plans import compaction, process
from vintagekit.plans.store import TABLES, Store, history
from vintagekit.session import new_work_dir
from vintagekit.specs import POPULATION


def _seen(spark, store):
    """Every visible row of every table."""
    return {name: Counter(map(str, compaction.visible_rows(spark, store, name).select(sorted(compaction.visible_rows(spark, store, name).columns)).collect()))
            for name in TABLES if store.exists(spark, name)}


def test_compaction_changes_no_visible_row(spark, monkeypatch):
    control, source = [], []
    for n in range(1, 6):  # made-up releases, one run each
        control.append(control_row(POP, n, day(n), day(n + 1), 2))
        source += pop_rows(bid(POP, n), control[-1]["data_path"], {(A, 2020): n, (B, 2020): 7})
    whole, c, s, d = run_scenario(spark, control, source)
    store = Store(new_work_dir(spark, "compacted"))
    step = lambda n: process.process_increment(spark, store, c.where(F.col("batch_id") == bid(POP, n)), s, d)
    for n in (1, 2, 3):
        step(n)
    real = Store.append
    with monkeypatch.context() as broken:  # a run that wrote all its data, but didn't finish
        broken.setattr(Store, "append", lambda self, df, name, partition_by=(): 1 / 0 if name == "outcomes" else real(self, df, name, partition_by))
        with pytest.raises(ZeroDivisionError):
            process.replay_all(spark, store, c.where(F.col("batch_id") == bid(POP, 4)), s, d)
    before = _seen(spark, store)

    with monkeypatch.context() as broken:  # a compaction that stops leaves everything as it was
        broken.setattr(compaction, "data_files", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact(spark, store)
    assert not store.switches(spark) and _seen(spark, store) == before

    files = compaction.compact(spark, store)
    assert _seen(spark, store) == before and len(store.switches(spark)) == 1
    assert all(new <= old for old, new in files.values()) and files["batch_events"][1] < files["batch_events"][0]
    attempts = {r[0] for r in store.committed_attempts(spark).select("attempt_id").collect()}
    for name in set(files) - set(compaction.WHOLE):
        assert {r[0] for r in store.read_all(spark, name).select("attempt_id").distinct().collect()} <= attempts, name

    step(4)
    compaction.compact(spark, store)
    step(5)
    assert ledger_of(spark, store) == ledger_of(spark, whole)
    versions = lambda st: Counter(map(str, history(spark, st, POPULATION).drop("run_loaded_at").collect()))
    assert versions(store) == versions(whole)


def test_an_increment_reads_only_the_buckets_of_its_areas(spark):
    control = [control_row(POP, n, day(n), day(n + 1), 1) for n in (1, 2)]
    source = [r for n, c in zip((1, 2), control) for r in pop_rows(bid(POP, n), c["data_path"], {(A, 2020): n})]
    store, *_ = run_scenario(spark, control, source)
    facts = store.read(spark, "population_versions").where(F.col("cma_dguid") == A).drop("bucket")
    plan = process.new_versions(spark, store, POPULATION, facts)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
