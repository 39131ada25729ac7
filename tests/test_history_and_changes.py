"""Past and lost grants, enforced expectations and monthly changes on small made-up rows."""

from datetime import datetime, timedelta, timezone

import pytest

from strata.operators import access, trends
from strata.operators.quality import enforce_expectations

START = datetime(2020, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    entries = [
        ("GRANT", "select ", "v", "ann"), ("GRANT", "SELECT", "v", "bob"), ("REPLACE", None, "v", None),
        ("GRANT", "SELECT", "v", "bob"), ("REPLACE", None, "w", None), ("GRANT", "SELECT", "t", "ann"), ("REVOKE", "SELECT", "t", "ann"),
    ]
    rows = [(i, START + timedelta(days=i), *e) for i, e in enumerate(entries)]
    return spark.createDataFrame(rows, "seq long, logged_at timestamp, action string, privilege string, object_id string, principal string")


def test_grants_lost_by_replacement(log):
    assert [(r.principal, r.object_id, r.privilege, r.grant_seq, r.replace_seq) for r in access.lost_by_replacement(log).collect()] == [("ann", "v", "SELECT", 0, 2)]


@pytest.mark.parametrize(("day", "held"), [(-1, set()), (1, {("ann", "v", 0), ("bob", "v", 1)}), (2, set()), (5, {("bob", "v", 3), ("ann", "t", 5)}), (9, {("bob", "v", 3)})])
def test_grants_as_of(log, day, held):
    assert {(r.principal, r.object_id, r.grant_seq) for r in access.grants_as_of(log, START + timedelta(days=day)).collect()} == held


def test_enforced_expectations(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (None, "b"), (None, None)], "n int, t string")
    kept, report = enforce_expectations(df, {"n": ("drop", "n > 0"), "t": ("drop", "t = 'a'"), "any": ("fail", "true")})
    assert [tuple(r) for r in kept.collect()] == [(1, "a")]
    assert [tuple(r) for r in report.collect()] == [("n", "drop", 2, 2), ("t", "drop", 1, 3), ("any", "fail", 4, 0)]
    with pytest.raises(ValueError):
        enforce_expectations(df, {"t": ("fail", "t = 'a'")})


def test_monthly_changes_never_bridge_gaps(spark):
    history = spark.createDataFrame([("1",), ("1",), ("2",)], "Loyalty_Number string")
    dates = [("1", "2021", "12"), ("2", "2021", "12"), ("1", "2022", " 01"), ("2", "2022", "3"), ("1", "2022", "12"), ("2", "x", "1"), ("2", "2022", "13"), ("3", "2022", "1")]
    activity = spark.createDataFrame(dates, "Loyalty_Number string, Year string, Month string")
    found = {(r.Year, r.Month): tuple(r)[2:] for r in trends.monthly_changes(history, activity).collect()}
    change = (2 - 3) / 3 * 100
    assert found == {(2021, 12): (3, None, None), (2022, 1): (2, pytest.approx(change), None), (2022, 3): (1, None, None), (2022, 12): (2, None, pytest.approx(change))}
