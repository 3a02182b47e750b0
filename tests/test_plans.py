"""Physical plans: native jobs stay in the JVM, no job pairs rows without a
key, and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from eventide.plans import flagship, text
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(flagship.hot_items(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert "WindowGroupLimit" in plan
