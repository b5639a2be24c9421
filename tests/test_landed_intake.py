"""From fetched archives to the outlook: landed markers start the processing of their data files."""

from __future__ import annotations

import datetime as dt

from test_landing import zip_of
from vintagekit.plans import jobs, process
from vintagekit.plans.store import Store
from vintagekit.session import new_work_dir
from vintagekit.specs import LABOUR, PANEL, POPULATION

AREA = "2021S0503997"


def _csv(spec, cells):
    """A made-up data file; its last records are a blank line and a quoted line break."""
    lines = [",".join(["REF_DATE", "GEO", "DGUID", "VALUE", *[f"F{i}" for i in range(5, 18)]])]
    for cell in cells:
        fields = {spec.name_col: '"Nordhaven, Prov"', spec.area_col: AREA, spec.unit_col: "Units", **dict(spec.slice_filters), **cell}
        lines.append(",".join(fields.get(f"c{i:02d}", "") for i in range(1, 18)))
    return "\n".join([*lines, "", '2019,"two\nlines"', ""]).encode()


def test_archives_reach_the_outlook(spark):
    population = [{POPULATION.year_col: str(y), POPULATION.value_col: v} for y, v in ((2019, "100"), (2020, "110"))]
    labour = [{LABOUR.year_col: str(y), LABOUR.metric_col: m, LABOUR.value_col: "5.5"} for y in (2019, 2020) for m, _ in PANEL.metric_columns]
    at = dt.datetime(2026, 1, 5)
    rows = [(1, POPULATION.table_id, zip_of({"p.csv": _csv(POPULATION, population)})), (2, LABOUR.table_id, zip_of({"l.csv": _csv(LABOUR, labour)})),
            (3, "99-99-9999-01", zip_of({"x.csv": _csv(POPULATION, population)}))]
    downloads = spark.createDataFrame([(n, t, "https://example.test/t.zip", "Mon, 05 Jan 2026 09:12:05 GMT", at, c) for n, t, c in rows],
                                      "download_id bigint, table_id string, source_url string, last_modified string, fetched_at timestamp, content binary")
    datasets = spark.createDataFrame([(s.table_id, s.subject, s.subject) for s in (POPULATION, LABOUR)], "table_id string, title string, subject string")
    root, store = new_work_dir(spark, "landing"), Store(new_work_dir(spark, "landed-store"))
    jobs.land_and_process(spark, downloads, datasets, root, store)
    got = {r.table_id: (r.status, r.status_reason, r.actual_record_count) for r in process.ledger(spark, store).collect()}
    assert got == {POPULATION.table_id: ("PUBLISHED", None, 4), LABOUR.table_id: ("PUBLISHED", None, 16)}
    outlook = jobs.stored_outlook(spark, store).collect()
    assert [(r.cma_dguid, r.ref_year, r.population_change_since_2019) for r in outlook] == [(AREA, 2020, 10)]
