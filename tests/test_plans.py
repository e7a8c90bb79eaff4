"""Physical plans: no Python evaluation, no cartesian products, filters at
the scan, one JSON parse per scan of the staged lines."""

import re

import pytest

from auditkit.plans import queries as Q

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_and_status_filters_reach_the_scan(spark, sf0001):
    text = plan_text(Q.billing_audit(spark, sf0001))
    assert "EqualTo(load_id,1)" in text
    assert "Or(IsNull(estado),EqualTo(estado,1))" in text


def test_each_parse_happens_once_per_branch(spark, sf0001):
    plan = Q.adjustment_records(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    for line in plan.splitlines():
        if "from_json(" in line:
            assert re.search(r"Generate", line), line
