"""What a processing pass keeps and exchanges stays small beside the rows that it reads."""

from __future__ import annotations

from test_gate_scenarios import POP, T0, control_row, pop_rows

from vintagekit.plans import process
from vintagekit.plans.store import Store
from vintagekit.sources.tables import CONTROL_COLUMNS, RAW_COLUMNS
from vintagekit.session import together


def frame(spark, rows, columns):
    kinds = {"source_row_number": "bigint", "source_loaded_at": "timestamp"}
    return spark.createDataFrame([tuple(r[k] for k in columns) for r in rows], ", ".join(f"{k} {kinds.get(k, 'string')}" for k in columns))


def loaded_rows(spark, scratch):
    control = control_row(POP, 1, T0, T0, 300)
    path = control["data_path"]
    rows = pop_rows(control["batch_id"], path, {(f"2021S0503{a:03d}", 2000 + y): a + y for a in range(30) for y in range(10)})
    rows += [rows[0], {**rows[1], "source_row_number": 1000}, {**rows[2], "c03": "other", "source_row_number": 1001}]
    frame(spark, rows, RAW_COLUMNS).write.parquet(f"{scratch}/rows")
    return frame(spark, [control], CONTROL_COLUMNS), spark.read.parquet(f"{scratch}/rows")


def test_gate_statistics_exchange_blocks_instead_of_rows(spark, scratch):
    control, rows = loaded_rows(spark, scratch)
    stats = process.data_gate_stats(process.load_candidates(rows, control))
    assert "Expand" not in stats._jdf.queryExecution().executedPlan().toString()
    found = stats.first()
    assert [found[c] for c in ("actual", "distinct_rows", "valid", "distinct_keys", "filtered")] == [303, 302, 302, 300, 1]


def test_an_increment_reads_only_the_files_of_its_batches(spark, scratch):
    control, rows = loaded_rows(spark, scratch)
    plan = process.load_candidates(rows, control)._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert f"EqualTo(source_file,stats/{POP}/" in pushed


def test_partitioned_logs_are_written_without_sorting(spark, scratch):
    spark.sql(f"CREATE TABLE partitioned_log (v BIGINT, batch_id STRING) USING parquet PARTITIONED BY (batch_id) LOCATION '{scratch}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO partitioned_log SELECT id, string(id % 3) FROM range(9)").first()[0]
        assert "Sort" not in plan
    finally:
        spark.sql("DROP TABLE partitioned_log")


def test_logs_are_written_together(spark, scratch):
    store = Store(scratch)
    together(spark, *[lambda name=name: store.append(spark.range(3), name) for name in ("queue", "quality")])
    assert [store.read_all(spark, name).count() for name in ("queue", "quality")] == [3, 3]


def test_stored_rows_are_read_without_an_exchange(spark, scratch):
    control, rows = loaded_rows(spark, scratch)
    store = Store(f"{scratch}/store")
    datasets = spark.createDataFrame([(POP, "t", "population")], "table_id string, title string, subject string")
    process.process_increment(spark, store, control, rows, datasets)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the planner could not tell how few loads there are
    try:
        stored = store.read(spark, "raw")
        plan = stored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any("BroadcastHashJoin" in line and "attempt_id" in line for line in plan.splitlines())
    assert stored.count() == 303
