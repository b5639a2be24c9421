"""Physical plans of the serving jobs: no unpartitioned windows, no Python operators."""

from __future__ import annotations

import os

import pytest

from vintagekit.plans import jobs

SERVING = ["population_history", "labour_history", "population_current", "labour_pivot", "population_yoy",
           "cma_dimension", "regional_outlook", "dashboard_kpis", "trend_rows", "release_revisions",
           "history_integrity", "batch_health", "quality_summary", "population_facts", "batch_grain_check",
           "profile_source_values", "approx_distinct_profile"]
PYTHON_NODES = ("MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_groups(line: str) -> list[str]:
    """Top-level bracket groups of a Window node: [exprs], [partition keys]?, [order keys]."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(line[line.index("Window ") + len("Window "):]):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(line[line.index("Window ") + len("Window ") + start + 1:
                                   line.index("Window ") + len("Window ") + i])
    return groups


def test_window_parser_sees_both_shapes():
    partitioned = "+- Window [lead(x#1) windowspecdefinition(a#2, b#3 ASC NULLS FIRST)], [a#2], [b#3 ASC NULLS FIRST]"
    global_ = "+- Window [row_number() windowspecdefinition(b#3 DESC)], [b#3 DESC NULLS FIRST]"
    assert len(window_groups(partitioned)) == 3 and len(window_groups(global_)) == 2


@pytest.mark.parametrize("name", SERVING)
def test_plan_shape(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} runs Python: {node}"
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            groups = window_groups(line)
            assert len(groups) == 3 and groups[1].strip(), f"{name} has an unpartitioned window: {line[:200]}"
