"""A store rebuilt from the landing area has the histories that publishing in release order gives."""

from __future__ import annotations

import json

import pytest

from test_gate_scenarios import A, B, POP, bid, control_row, day, ledger_of, pop_rows, run_scenario
from vintagekit.plans import decisions, rebuild
from vintagekit.plans.store import Store
from vintagekit.session import new_work_dir

#: Made-up releases: number, release day, run day and the values of two areas. The third came late.
RELEASES = [(1, 1, 2, (10, 20)), (2, 5, 6, (10, 21)), (3, 3, 7, (11, 20)), (4, 8, 9, (10, 21))]


def _manifest(row, **changes):
    artifact = lambda role, name, sha: {"role": role, "path": row["data_path"].replace("data.csv", name), "media_type": "x", "sha256": sha, "size_bytes": 9}
    body = {"schema_version": "1.0", "status": "READY", "product_id": row["batch_id"][:8], "source_record_count": int(row["source_record_count"]),
            "source_archive": artifact("source_archive", "source.zip", row["source_archive_sha256"]), "data_csv": artifact("data_csv", "data.csv", row["data_csv_sha256"])}
    body |= {k: row[k] for k in ("table_id", "batch_id", "subject", "source_url", "source_last_modified_utc", "ingested_at_utc")}
    return (row["manifest_path"], json.dumps(body | changes), row["source_loaded_at"])


def _scenario(spark, in_order):
    control, source = [], []
    for n, release, run, (a, b) in RELEASES:
        control.append(control_row(POP, n, day(release), day(20 if in_order else run), 2))
        source += pop_rows(bid(POP, n), control[-1]["data_path"], {(A, 2020): a, (B, 2020): b})
    return control, run_scenario(spark, control, source)


def _listed(spark, store):
    return sorted(map(str, decisions.listed_versions(spark, store).collect()))


def test_rebuilt_from_manifests_and_markers(spark):
    rows, (lost, markers, source, datasets) = _scenario(spark, in_order=False)
    assert ledger_of(spark, lost)[bid(POP, 3)] == ("QUARANTINED", "OUT_OF_ORDER_SOURCE_RELEASE")
    # The second manifest is damaged, the fourth is gone, and the first folder lost its marker.
    manifests = [_manifest(rows[0]), _manifest(rows[1], status="PART"), _manifest(rows[2])]
    left = markers.where(f"batch_id <> '{bid(POP, 1)}'")
    # A later marker of the second batch counts; its earlier one announced a wrong number of rows.
    wrong = left.where(f"batch_id = '{bid(POP, 2)}'").selectExpr(*[
        {"source_record_count": "'7' source_record_count", "source_loaded_at": "source_loaded_at - interval 1 day source_loaded_at"}.get(c, c) for c in left.columns])
    results = []
    for order in (1, -1):
        store = Store(new_work_dir(spark, "rebuilt"))
        files = spark.createDataFrame(manifests[::order], "path string, body string, modification_time timestamp")
        used = rebuild.rebuild_store(spark, store, files, left.union(wrong).orderBy("batch_id", ascending=order > 0), source, datasets)
        assert {r.batch_id: r.control_source for r in used.collect()} == {
            bid(POP, 1): "MANIFEST", bid(POP, 2): "MARKER", bid(POP, 3): "MANIFEST", bid(POP, 4): "MARKER"}
        assert set(ledger_of(spark, store).values()) == {("PUBLISHED", None)}
        results.append(_listed(spark, store))
    assert results[0] == results[1] == _listed(spark, _scenario(spark, in_order=True)[1][0])
    with pytest.raises(ValueError):
        rebuild.rebuild_store(spark, store, files, left, source, datasets)


def test_nothing_landed(spark):
    _, (_, markers, source, datasets) = _scenario(spark, in_order=False)
    files = spark.createDataFrame([("stats/x/manifest.json", "{", day(1))], "path string, body string, modification_time timestamp")
    assert rebuild.surviving_control(files, markers.limit(0)).count() == 0
