"""Every gate and history rule on small control streams built by the test."""

from __future__ import annotations

import datetime as dt

import pytest

from serial_model import history_rows, run_model

from vintagekit.plans import process
from vintagekit.plans.store import Store, history
from vintagekit.session import new_work_dir
from vintagekit.sources.tables import CONTROL_COLUMNS, RAW_COLUMNS
from vintagekit.specs import POPULATION

POP = "71-10-0930-01"
LAB = "36-10-0521-01"
T0 = dt.datetime(2024, 1, 1)


def bid(table, n):
    return f"{table.replace('-', '')[:8]}-{n:016x}"


def control_row(table, n, release, run, count, **over):
    b = over.pop("batch_id", bid(table, n))
    d = f"stats/{table}/batch_id={b}/"
    row = dict(table_id=table, batch_id=b, subject="population" if table == POP else "labour_market",
               source_url="https://example.test/x.zip",
               source_last_modified_utc=release.strftime("%Y-%m-%dT%H:%M:%S+00:00") if release else None,
               ingested_at_utc=(run - dt.timedelta(minutes=5)).strftime("%Y-%m-%dT%H:%M:%S+00:00"),
               source_archive_sha256=f"{n:016x}" + "a" * 48, data_csv_sha256="b" * 64,
               source_record_count=str(count), data_path=d + "data.csv", manifest_path=d + "manifest.json",
               source_file=d + "_READY.csv", source_row_number=1, source_loaded_at=run)
    row.update(over)
    return row


def pop_rows(table_batch, path, values, extra=()):
    """Population target cells {(dguid, year): value}; ``extra`` adds raw rows as given."""
    rows = []
    for i, ((dguid, year), v) in enumerate(sorted(values.items()), start=1):
        rows.append(dict(c01=str(year), c02=f"Area {dguid[-3:]}, Prov", c03=dguid, c04="Total - gender",
                         c05="All ages", c06="Persons", c12=None if v is None else str(v)))
    rows.extend(extra)
    out = []
    for i, r in enumerate(rows, start=1):
        full = {f"c{j:02d}": None for j in range(1, 18)}
        full.update(r)
        out.append(dict(table_id=POP, batch_id=table_batch, **full, source_file=path, source_row_number=i,
                        source_loaded_at=T0))
    return out


def run_scenario(spark, control, source):
    c = spark.createDataFrame([tuple(r[k] for k in CONTROL_COLUMNS) for r in control],
                              ", ".join(f"{k} {'bigint' if k == 'source_row_number' else 'timestamp' if k == 'source_loaded_at' else 'string'}" for k in CONTROL_COLUMNS))
    s = spark.createDataFrame([tuple(r[k] for k in RAW_COLUMNS) for r in source],
                              ", ".join(f"{k} {'bigint' if k == 'source_row_number' else 'timestamp' if k == 'source_loaded_at' else 'string'}" for k in RAW_COLUMNS))
    d = spark.createDataFrame([(POP, "Population", "population"), (LAB, "Labour", "labour_market")],
                              "table_id string, title string, subject string")
    store = Store(new_work_dir(spark, "scenario"))
    process.process_increment(spark, store, c, s, d)
    return store, c, s, d


def ledger_of(spark, store):
    return {r.batch_id: (r.status, r.status_reason) for r in process.ledger(spark, store).collect()}


A = "2021S0503001"
B = "2021S0503002"


def day(n):
    return T0 + dt.timedelta(days=n)


def test_every_gate(spark):
    control, source = [], []
    # 1 publishes; 2 is late (older than 1, published earlier); 3 has the same release as 1 and passes.
    control.append(control_row(POP, 1, day(10), day(11), 2))
    source += pop_rows(bid(POP, 1), control[-1]["data_path"], {(A, 2020): 10, (B, 2020): 20})
    control.append(control_row(POP, 2, day(5), day(12), 2))
    source += pop_rows(bid(POP, 2), control[-1]["data_path"], {(A, 2020): 11, (B, 2020): 21})
    control.append(control_row(POP, 3, day(10), day(13), 2))
    source += pop_rows(bid(POP, 3), control[-1]["data_path"], {(A, 2020): 12, (B, 2020): 22})
    # 4 declares one row too many; 5 states a key twice; 6 has no valid rows; 7 has a null unit.
    control.append(control_row(POP, 4, day(20), day(21), 3))
    source += pop_rows(bid(POP, 4), control[-1]["data_path"], {(A, 2021): 1, (B, 2021): 2})
    dup = dict(c01="2021.0", c02="Area 001, Prov", c03=A, c04="Total - gender", c05="All ages", c06="Persons", c12="5")
    control.append(control_row(POP, 5, day(20), day(22), 3))
    source += pop_rows(bid(POP, 5), control[-1]["data_path"], {(A, 2021): 1, (B, 2021): 2}, extra=[dup])
    control.append(control_row(POP, 6, day(20), day(23), 1))
    source += pop_rows(bid(POP, 6), control[-1]["data_path"], {(A, 2021): None})
    nounit = dict(c01="2022", c02="Area 001, Prov", c03=A, c04="Total - gender", c05="All ages", c06=None, c12="9")
    control.append(control_row(POP, 7, day(20), day(24), 1))
    source += pop_rows(bid(POP, 7), control[-1]["data_path"], {}, extra=[nounit])
    # 8 has an upper-case batch ID; 9 a declared count of ' 42'; 10 no release time and a bad ingestion time.
    control.append(control_row(POP, 0xab8, day(20), day(25), 2, batch_id=bid(POP, 0xab8).upper()))
    control.append(control_row(POP, 9, day(20), day(25), 2, source_record_count=" 42"))
    control.append(control_row(POP, 10, None, day(25), 2, ingested_at_utc="yesterday"))
    store, c, s, d = run_scenario(spark, control, source)
    got = ledger_of(spark, store)
    assert got == {
        bid(POP, 1): ("PUBLISHED", None),
        bid(POP, 2): ("QUARANTINED", "OUT_OF_ORDER_SOURCE_RELEASE"),
        bid(POP, 3): ("PUBLISHED", None),
        bid(POP, 4): ("QUARANTINED", "SOURCE_RECORD_COUNT_MISMATCH"),
        bid(POP, 5): ("QUARANTINED", "INVALID_POPULATION_GRAIN"),
        bid(POP, 6): ("QUARANTINED", "INVALID_POPULATION_GRAIN"),
        bid(POP, 7): ("QUARANTINED", "CONTRACT_VIOLATION"),
        bid(POP, 0xab8).upper(): ("QUARANTINED", "INVALID_CONTROL_METADATA"),
        bid(POP, 9): ("QUARANTINED", "INVALID_CONTROL_METADATA"),
        bid(POP, 10): ("QUARANTINED", "INVALID_CONTROL_METADATA"),
    }
    payloads = {r.batch_id: r.payload for r in store.read(spark, "quarantine").collect()}
    assert '"violated_rules":["NULL_UNIT"]' in payloads[bid(POP, 7)]
    assert '"expected":3' in payloads[bid(POP, 4)] and '"actual":2' in payloads[bid(POP, 4)]
    assert '"valid_records":3' in payloads[bid(POP, 5)] and '"distinct_business_keys":2' in payloads[bid(POP, 5)]
    assert '"source_record_count":" 42"' in payloads[bid(POP, 9)]
    assert "source_last_modified_utc" not in payloads[bid(POP, 10)]
    # Equal release times: batch 3 closes batch 1's versions with a zero-length interval.
    h = {(r.cma_dguid, r.batch_id): (r.valid_from_ts, r.valid_to_ts, r.is_current)
         for r in history(spark, store, POPULATION).collect()}
    assert h[(A, bid(POP, 1))] == (day(10), day(10), False)
    assert h[(A, bid(POP, 3))] == (day(10), None, True)
    model = run_model(control, source, [POP, LAB])
    assert {b: (e["status"], e["reason"]) for b, e in model.ledger.items()} == got


def test_revisions_absent_keys_and_return_to_old_value(spark):
    control, source = [], []
    for n, (vals, rel) in enumerate([({(A, 2020): 10, (B, 2020): 20}, 1), ({(A, 2020): 11}, 2),
                                     ({(A, 2020): 10}, 3)], start=1):
        control.append(control_row(POP, n, day(rel), day(rel + 1), len(vals)))
        source += pop_rows(bid(POP, n), control[-1]["data_path"], vals)
    store, c, s, d = run_scenario(spark, control, source)
    h = sorted((r.cma_dguid, r.batch_id, r.is_current) for r in history(spark, store, POPULATION).collect())
    assert h == [(A, bid(POP, 1), False), (A, bid(POP, 2), False), (A, bid(POP, 3), True), (B, bid(POP, 1), True)]
    model = run_model(control, source, [POP, LAB])
    cols = ["cma_dguid", "ref_year", "batch_id", "record_hash", "source_release_ts", "valid_to_ts", "is_current"]
    got = sorted(tuple(r[c] for c in cols) for r in history(spark, store, POPULATION).select(*cols).collect())
    assert got == sorted(history_rows(model, POP))


def test_replay_changes_nothing_and_quarantined_retry(spark):
    control, source = [], []
    control.append(control_row(POP, 1, day(1), day(2), 1))
    source += pop_rows(bid(POP, 1), control[-1]["data_path"], {(A, 2020): 10})
    control.append(control_row(POP, 2, day(3), day(4), 5))
    source += pop_rows(bid(POP, 2), control[-1]["data_path"], {(A, 2020): 11})
    store, c, s, d = run_scenario(spark, control, source)
    before = sorted(tuple(r) for r in history(spark, store, POPULATION).select("cma_dguid", "batch_id",
                                                                                "record_hash").collect())
    quality_before = store.read(spark, "quality").count()
    process.replay_all(spark, store, c, s, d)
    after = sorted(tuple(r) for r in history(spark, store, POPULATION).select("cma_dguid", "batch_id",
                                                                               "record_hash").collect())
    assert after == before
    runs = sorted(process.run_rows(spark, store).collect(), key=lambda r: r.run_loaded_at)
    assert (runs[-1].batches_published, runs[-1].batches_quarantined) == (0, 1)
    # Only the retried quarantined batch adds quality rows; the published one is skipped silently.
    added = store.read(spark, "quality").count() - quality_before
    assert added == 2
    assert ledger_of(spark, store)[bid(POP, 2)] == ("QUARANTINED", "SOURCE_RECORD_COUNT_MISMATCH")
    raw = store.read(spark, "raw").groupBy("batch_id").count().collect()
    assert sorted((r.batch_id, r["count"]) for r in raw) == [(bid(POP, 1), 1), (bid(POP, 2), 1)]


def test_failed_attempt_is_invisible(spark, monkeypatch):
    control, source = [], []
    control.append(control_row(POP, 1, day(1), day(2), 1))
    source += pop_rows(bid(POP, 1), control[-1]["data_path"], {(A, 2020): 10})
    real_append = Store.append

    def failing(self, df, name, partition_by=()):
        if name == "outcomes":
            raise RuntimeError("simulated loss of the writer")
        return real_append(self, df, name, partition_by)

    monkeypatch.setattr(Store, "append", failing)
    with pytest.raises(RuntimeError):
        run_scenario(spark, control, source)
    monkeypatch.setattr(Store, "append", real_append)
    store = Store(new_work_dir(spark, "scenario"))
    c = spark.createDataFrame([tuple(r[k] for k in CONTROL_COLUMNS) for r in control],
                              ", ".join(f"{k} {'bigint' if k == 'source_row_number' else 'timestamp' if k == 'source_loaded_at' else 'string'}" for k in CONTROL_COLUMNS))
    s = spark.createDataFrame([tuple(r[k] for k in RAW_COLUMNS) for r in source],
                              ", ".join(f"{k} {'bigint' if k == 'source_row_number' else 'timestamp' if k == 'source_loaded_at' else 'string'}" for k in RAW_COLUMNS))
    d = spark.createDataFrame([(POP, "Population", "population")], "table_id string, title string, subject string")
    monkeypatch.setattr(Store, "append", failing)
    with pytest.raises(RuntimeError):
        process.process_increment(spark, store, c, s, d)
    monkeypatch.setattr(Store, "append", real_append)
    assert store.read(spark, "batch_events").count() == 0
    assert store.read(spark, "population_versions").count() == 0
    statuses = [r.status for r in process.run_rows(spark, store).collect()]
    assert statuses == ["FAILED"]
    process.process_increment(spark, store, c, s, d)
    assert ledger_of(spark, store) == {bid(POP, 1): ("PUBLISHED", None)}
    assert store.read(spark, "population_versions").count() == 1
    assert [r.status for r in process.run_rows(spark, store).collect()] == ["SUCCEEDED"]
