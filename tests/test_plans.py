"""Physical plans stay JVM-side, avoid all-pairs joins and push filters into the scans."""

from __future__ import annotations

import pytest

from shoplytics.operators import sql as reference
from shoplytics.plans import jobs

PLAN_CHECKED = sorted(
    set(reference.names())
    | {"conversion_funnel", "product_funnel", "page_transition_matrix", "input_quality_checks", "revenue_by_channel"}
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_and_no_all_pairs(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_session_range_reaches_the_scan(spark, sf001):
    df = jobs.conversion_by_device(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(created_at" in text or "created_at < " in text
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    pushed = [line for line in explained.splitlines() if line.startswith("PushedFilters")]
    assert any("LessThan(created_at,2012-04-14T00:00)" in p and "EqualTo(utm_source,gsearch)" in p for p in pushed)
    assert "ReadSchema: struct<website_session_id:bigint,created_at:timestamp_ntz,utm_source:string,utm_campaign:string,device_type:string>" in explained


@pytest.mark.parametrize("name", ["next_pageview", "product_pathing", "cross_sell_impact"])
def test_next_views_are_found_without_sorting_all_views(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    join = next(line for line in plan.splitlines() if "Join [website_session_id" in line and "website_pageview_id" in line)
    assert "ShuffledHashJoin" in join
