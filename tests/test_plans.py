"""Physical plans: no Cartesian products or nested-loop joins anywhere, and
Python runs only inside the order-dependent folds (on batches of sorted rows)."""

from __future__ import annotations

import inspect

import pytest

from deskline.plans import feed_jobs, issue_jobs

JOBS = sorted(
    (f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn)
    for module in (feed_jobs, issue_jobs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])

FOLDS = {"issue_jobs.correlate_tickets"}


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_pairs_and_no_row_python(spark, small_dir, name, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas"):
        assert operator not in plan
    if name not in FOLDS:
        assert "MapInArrow" not in plan
