"""Whether the newest release confirms what is served, on made-up releases of one table."""

from __future__ import annotations

from test_gate_scenarios import A, B, POP, bid, control_row, day, pop_rows, run_scenario
from vintagekit.operators import marts
from vintagekit.operators.coverage import value_coverage
from vintagekit.plans import process
from vintagekit.plans.store import history
from vintagekit.specs import LABOUR, POPULATION


def test_confirmed_stale_and_missing_values(spark):
    # The newest release marks one value as suppressed and leaves another out; a later one is quarantined.
    releases = [(1, {(A, 2020): 10, (A, 2021): 11, (B, 2020): 20}, 3), (2, {(A, 2020): 10, (A, 2021): None}, 2), (3, {(B, 2021): 5}, 9)]
    control, source = [], []
    for n, values, count in releases:
        control.append(control_row(POP, n, day(n), day(n + 1), count))
        rows = pop_rows(bid(POP, n), control[-1]["data_path"], values)
        source += [r | {"c13": "x" if r["c12"] is None else "E" if n == 1 else None} for r in rows]
    store, *_ = run_scenario(spark, control, source)
    current = {spec: marts.current_view(history(spark, store, spec), spec) for spec in (POPULATION, LABOUR)}
    found = value_coverage(store.read(spark, "raw"), process.ledger(spark, store), current).collect()
    at = lambda r: r.last_stated_ts and r.last_stated_ts.day
    got = {(r.cma_dguid, r.ref_year): (r.coverage, at(r), r.source_status) for r in found if r.subject == "population"}
    assert got == {(A, 2020): ("CONFIRMED", day(2).day, None), (A, 2021): ("STALE", day(1).day, "x"),
                   (B, 2020): ("STALE", day(1).day, None), (B, 2021): ("MISSING", None, None)}
    labour = [r for r in found if r.subject == "labour_market"]
    assert len(labour) == 4 * 7 == len({(r.cma_dguid, r.ref_year, r.metric_name) for r in labour})
    assert {(r.coverage, r.last_stated_ts, r.source_status) for r in labour} == {("MISSING", None, None)}
