"""Snapshot exports keep text exactly; revision counts agree with the outcome log."""

from __future__ import annotations

import glob
import hashlib
import os

from vintagekit.plans import jobs


def test_revision_counts_match_outcomes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rev = {r.batch_id: r for r in jobs.release_revisions(spark, folder).collect()}
    out = {r.batch_id: r for r in jobs.batch_outcomes(spark, folder).collect()}
    assert set(rev) == set(out)
    for b, r in rev.items():
        assert r.new_keys + r.changed_keys == out[b].published_records
        assert r.new_keys + r.changed_keys + r.unchanged_keys == out[b].valid_records
        assert r.absent_keys >= 0
    rec = jobs.reconciliation(spark, folder).collect()
    assert all(r.reconciles and r.published_records <= r.valid_records for r in rec)
    integrity = {r.subject: r for r in jobs.history_integrity(spark, folder).collect()}
    assert all(r.bad_keys == 0 and r.current_rows == r.keys for r in integrity.values())


def test_as_of_after_last_release_equals_current(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    late = "2099-01-01 00:00:00"
    a = sorted(tuple(r) for r in jobs.population_as_of(spark, folder, late).select(
        "cma_dguid", "ref_year", "population", "batch_id").collect())
    c = sorted(tuple(r) for r in jobs.population_current(spark, folder).select(
        "cma_dguid", "ref_year", "population", "batch_id").collect())
    assert a == c
    pa = sorted(tuple(r) for r in jobs.panel_as_of(spark, folder, late).collect())
    p = sorted(tuple(r) for r in jobs.cma_year_panel(spark, folder).collect())
    assert pa == p


def test_value_revisions_and_latency_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    integrity = {r.subject: r for r in jobs.history_integrity(spark, folder).collect()}
    revisions = jobs.value_revisions(spark, folder).collect()
    for subject, r in integrity.items():
        assert sum(1 for v in revisions if v.subject == subject) == r.versions - r.keys
    assert all(v.change == v.value - v.previous_value for v in revisions)
    for r in jobs.batch_latency(spark, folder).collect():
        if r.source_release_ts is not None:
            want = int((r.processed_at - r.source_release_ts).total_seconds() // 1)
            assert r.release_to_processing_seconds == want
