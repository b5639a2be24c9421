"""Jobs with reference SQL return exactly what the SQL states, on every tables folder."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_rows, spark_rows

from vintagekit.plans import jobs, oracle

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle.all_sql()))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    cols, want = duck_rows(oracle.sql_for(name), path)
    got_df = getattr(jobs, name)(spark, path)
    assert list(got_df.columns) == cols
    got = spark_rows(got_df, cols)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"spark-only {only_spark} sql-only {only_sql}"
