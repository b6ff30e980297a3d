"""Physical plans stay on the JVM and never build all pairs of rows."""

import pytest

from leadflow import jobs

JOBS = [
    "pick_latest_responses",
    "fill_stage_actuals",
    "plan_stage1",
    "plan_stage3",
    "plan_stage4",
    "resolve_final_status",
    "open_leads",
    "current_task",
    "funnel_conversion",
    "stage_punctuality",
    "input_integrity_report",
    "orphan_responses",
    "working_day_lookup",
    "plan_consistency_check",
    "approx_latency_quantiles",
    "new_leads_since_state",
    "qualification_propensity",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    text = _plan(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_filters_reach_the_scan(spark, small):
    text = _plan(jobs.pick_latest_responses(spark, small))
    assert "PushedFilters: [In(step" in text


def test_newest_answer_combines_before_the_shuffle(spark, small):
    text = _plan(jobs.pick_latest_responses(spark, small))
    assert "partial_max" in text and "Window" not in text
