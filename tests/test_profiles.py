"""Profiling jobs against exact counts computed independently in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from vintagekit.plans import jobs

COLUMNS = [f"c{i:02d}" for i in range(1, 18)] + ["batch_id"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_tolerance(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    parquet = os.path.join(path, "source_rows.parquet")
    exact = {}
    for c in COLUMNS:
        for table_id, d, n in con.execute(
                f"SELECT table_id, count(DISTINCT {c}), count({c}) FROM read_parquet('{parquet}') GROUP BY 1").fetchall():
            exact[(table_id, c)] = (d, n)
    got = {(r.table_id, r.column_name): r for r in jobs.approx_distinct_profile(spark, path).collect()}
    assert set(got) == set(exact)
    for key, (d, n) in exact.items():
        r = got[key]
        assert r.non_null_rows == n, key
        if d < 50:
            assert abs(r.distinct_estimate - d) <= 1, (key, r.distinct_estimate, d)
        else:
            assert abs(r.distinct_estimate - d) <= 0.06 * d, (key, r.distinct_estimate, d)
