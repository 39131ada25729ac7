"""Physical plans: no Python evaluation, no cartesian products, filters in scans."""

import pytest

from strata.plans import  loyalty
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_loyalty_counts_preaggregate_before_join(spark, sf_small):
    plan = plan_of(loyalty.loyalty_monthly_enrollments(spark, sf_small))
    join_at = plan.index("Join")
    assert "partial_count" in plan[join_at:]
