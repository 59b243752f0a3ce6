"""Physical-plan properties that matter at scale."""

import re
from fleetlens.plans import activity, demand, latency


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_scan_once_and_shuffle_on_function(spark, tiny):
    plan = _plan(activity.labelled_features(spark, tiny))
    assert plan.count("FileScan parquet") == 1
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and exchanges[0][0] == "hashpartitioning" and "hashfunction" in exchanges[0][1]
    assert "partial_sum" in plan


def test_no_python_udfs_in_core_plans(spark, tiny):
    jobs = [
        activity.function_statistics,
        demand.fleet_minute_load,
        demand.function_idle_gaps,
        demand.invocation_share_curve,
        latency.function_day_profile,
    ]
    for job in jobs:
        plan = _plan(job(spark, tiny))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_hot_group_aggregates_are_partial(spark, tiny):
    plan = _plan(demand.daily_app_demand(spark, tiny))
    partial = plan.find("partial_sum")
    exchange = plan.rfind("Exchange hashpartitioning")
    # The partial aggregate sits below (printed after) the last exchange.
    assert partial > exchange > 0
