"""Queries with no exact answer, checked against brute force on sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from strata.operators.churn import fit_cancellation_model
from strata.plans import loyalty, movies
from strata.plans.tables import movies_migration_projection
from strata.session import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_monthly_active_members_within_5_percent(spark, sf):
    est = loyalty.approx_monthly_active_members(spark, sf)
    exact = read_table(spark, sf, "flight_activity").groupBy("Year", "Month").agg(
        F.count_distinct("Loyalty_Number").alias("n")
    )
    j = est.join(exact, [est.Year.eqNullSafe(exact.Year), est.Month.eqNullSafe(exact.Month)], "full_outer")
    for r in j.collect():
        assert r.n is not None and r.approx_members is not None
        assert abs(r.approx_members - r.n) <= 0.05 * r.n


def test_top_members_bounds(spark, sf):
    act = read_table(spark, sf, "flight_activity")
    n = act.count()
    exact = {r.Loyalty_Number: r["count"] for r in act.groupBy("Loyalty_Number").count().collect()}
    top = loyalty.approx_top_active_members(spark, sf).collect()
    assert len(top) == min(10, len(exact))
    c10 = sorted(exact.values(), reverse=True)[9]
    listed = {r.Loyalty_Number for r in top}
    for r in top:
        assert exact[r.Loyalty_Number] >= c10 - 0.001 * n
        assert abs(r.approx_rows - exact[r.Loyalty_Number]) <= 0.001 * n
    assert all(k in listed for k, v in exact.items() if v > c10 + 0.001 * n)


def test_limit_preview_rows_come_from_input(spark, sf):
    preview = movies.limit_preview(spark, sf).collect()
    full = movies_migration_projection(read_table(spark, sf, "movies_raw")).collect()
    assert len(preview) == min(10, len(full))
    pool = [tuple(r) for r in full]
    for r in preview:
        pool.remove(tuple(r))


def test_cancellation_model_quality(spark, sf):
    hist, act = read_table(spark, sf, "loyalty_history"), read_table(spark, sf, "flight_activity")
    res = fit_cancellation_model(hist, act)
    assert res.heldout_auc >= 0.85
    scores = res.scores
    assert scores.count() == hist.select("Loyalty_Number").distinct().count()
    assert scores.where("cancel_probability < 0 OR cancel_probability > 1 OR cancel_probability IS NULL").count() == 0
