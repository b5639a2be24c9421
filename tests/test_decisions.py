"""Admitted and withdrawn releases leave the histories that publishing in order, or not at all, would give."""

from __future__ import annotations

from test_gate_scenarios import A, B, POP, bid, control_row, day, ledger_of, pop_rows, run_scenario
from vintagekit.plans import decisions

#: Made-up releases: number, release day, run day and the values of two areas.
RELEASES = [(1, 1, 2, (10, 20)), (2, 5, 6, (10, 21)), (3, 3, 7, (11, 20)), (4, 8, 9, (10, 21)), (5, 9, 10, (12, 21)), (6, 2, 11, (10, 20))]


def _scenario(spark, numbers, in_order=False):
    control, source = [], []
    for n, release, run, (a, b) in RELEASES:
        if n in numbers:
            control.append(control_row(POP, n, day(release), day(20 if in_order else run), 2 if n != 6 else 3))
            source += pop_rows(bid(POP, n), control[-1]["data_path"], {(A, 2020): a, (B, 2020): b})
    return run_scenario(spark, control, source)


def _listed(spark, store):
    return sorted(map(str, decisions.listed_versions(spark, store).collect()))


def test_late_releases_take_their_place(spark):
    store, _, source, datasets = _scenario(spark, range(1, 7))
    late = ("QUARANTINED", "OUT_OF_ORDER_SOURCE_RELEASE")
    assert ledger_of(spark, store)[bid(POP, 3)] == ledger_of(spark, store)[bid(POP, 6)] == late
    decisions.admit_late(spark, store, source, datasets)
    assert ledger_of(spark, store)[bid(POP, 3)] == ("PUBLISHED", None)
    assert ledger_of(spark, store)[bid(POP, 6)] == ("QUARANTINED", "SOURCE_RECORD_COUNT_MISMATCH")
    assert _listed(spark, store) == _listed(spark, _scenario(spark, range(1, 6), in_order=True)[0])
    log = {r.batch_id: (r.decision, r.reason) for r in store.read(spark, "decisions").collect()}
    assert log == {bid(POP, 3): ("ADMITTED", None), bid(POP, 6): ("REFUSED", "SOURCE_RECORD_COUNT_MISMATCH")}
    assert store.read(spark, "quarantine").where(f"batch_id = '{bid(POP, 3)}'").count() == 1


def test_withdrawn_releases_leave_no_trace_in_the_history(spark):
    store, control, source, datasets = _scenario(spark, (1, 2, 4, 5))
    before = _listed(spark, store)
    decisions.withdraw(spark, store, ["unknown"])
    assert _listed(spark, store) == before
    assert decisions.last_but_one(spark, store) == [bid(POP, 4)]
    decisions.withdraw(spark, store, [bid(POP, 2), bid(POP, 5)])
    assert _listed(spark, store) == _listed(spark, _scenario(spark, (1, 4))[0])
    assert {b: s for b, (s, _) in ledger_of(spark, store).items()} == {
        bid(POP, 1): "PUBLISHED", bid(POP, 2): "WITHDRAWN", bid(POP, 4): "PUBLISHED", bid(POP, 5): "WITHDRAWN"}
    assert store.read(spark, "raw").count() == 8
