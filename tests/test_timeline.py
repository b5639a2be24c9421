"""The panel and outlook over time against the views of single instants."""

from __future__ import annotations

import math
import os
import statistics

from vintagekit.operators import marts
from vintagekit.plans import jobs


def _rows(df, *drop):
    return sorted(map(str, df.drop(*drop).collect()))


def test_every_instant_reads_as_its_own_view(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed, outlooks = jobs.panel_change_feed(spark, folder).collect(), jobs.outlook_by_release(spark, folder)
    instants = sorted({r[0] for spec in (jobs.POPULATION, jobs.LABOUR) for r in jobs.history(
        spark, jobs.processed_store(spark, folder), spec).select("valid_from_ts").distinct().collect()})
    assert {r.change_ts for r in feed} <= set(instants) and len(instants) > 2
    for at in (instants[0], instants[len(instants) // 2], instants[-1]):
        panel = jobs.panel_as_of(spark, folder, at)
        latest = {}
        for r in sorted((r for r in feed if r.change_ts <= at), key=lambda r: r.change_ts):
            assert (r.change_type == "INSERT") == ((r.cma_dguid, r.ref_year) not in latest)
            latest[r.cma_dguid, r.ref_year] = tuple(r[c] for c in panel.columns)
        assert sorted(latest.values(), key=str) == sorted(map(tuple, panel.collect()), key=str)
        assert _rows(outlooks.where(outlooks.as_of_ts == at), "as_of_ts") == _rows(marts.outlook(panel))
    assert _rows(outlooks.where(outlooks.as_of_ts == instants[-1]), "as_of_ts") == _rows(jobs.regional_outlook(spark, folder))
