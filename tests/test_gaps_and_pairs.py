"""Silences, product pairs, cohorts and schema upgrades on small made-up rows."""

import datetime as dt
from itertools import combinations

import pytest

from helpers import rows
from strata.operators.access import membership_cycles
from strata.operators.churn import fit_cancellation_model
from strata.operators.gaps import silences
from strata.operators.graph import without_dead_ends
from strata.plans import baskets, tables
from strata.plans.upgrade import check_successor, fingerprint, upgrade_schema
from strata.session import fresh_schema, work_dir
from strata.streaming import jobs

START = dt.datetime(2020, 1, 1, 11, 59, 59, 999_999)
HOUR = dt.timedelta(hours=1)


def test_silences_with_one_busy_device(spark):
    busy = [(1, START + k * dt.timedelta(minutes=1)) for k in range(3000)]
    early = dt.datetime(1969, 12, 31, 23, 59, 59)
    # Just 12 hours are no silence; a microsecond more is one, also across 1970.
    others = [(2, START), (2, START + 12 * HOUR), (2, START + 24 * HOUR + dt.timedelta(microseconds=1)), (3, early), (None, START + 100 * HOUR), (4, None)]
    df = spark.createDataFrame(busy + others + busy[:9], "device_id int, time timestamp")
    found = rows(silences(df, "device_id", "time", 12 * HOUR), "device_id", "silent_from", "resumed_at")
    assert found == [
        (1, busy[-1][1], None), (2, START + 12 * HOUR, START + 24 * HOUR + dt.timedelta(microseconds=1)),
        (2, START + 24 * HOUR + dt.timedelta(microseconds=1), None), (3, early, None),
    ]


def test_pairs_of_one_very_large_order(spark):
    item = "array<struct<item_id string, item_name string, item_revenue_in_usd double>>"
    large = [(f"i{k:03d}", None, 1.0) for k in range(100)]
    orders = [(1, large + large[:5]), (1, large + large[:5]), (2, [("i002", "x", None), None, (None, "x", 1.0), ("i001", "x", 2.0)]), (3, None), (4, [])]
    df = spark.createDataFrame(orders, f"order_id long, items {item}")
    found = {(r.item_a, r.item_b): r.orders for r in baskets.items_bought_together(df, block=7).collect()}
    assert found == {pair: 1 + (pair == ("i001", "i002")) for pair in combinations([i[0] for i in large], 2)}
    sales = {r.item_id: (r.orders, r.units, r.revenue_usd) for r in baskets.product_sales(df).collect()}
    assert sales["i001"] == (2, 3, 4.0) and sales["i002"] == (2, 3, 2.0) and sales[None] == (1, 1, 1.0)


def test_fingerprints_tell_any_changed_row(spark):
    schema = "a string, b string, c array<struct<d: double, e: timestamp>>"
    base = [("x", None, [(1.0, START)]), ("", "y", []), ("", "y", None), ("x", None, [(1.0, START)])]
    of = lambda data: fingerprint(spark.createDataFrame(data, schema))
    assert of(base) == of(base[::-1])
    changed = [
        base[:3], base + base[:1], [(None, "x", base[0][2]), *base[1:]], [(*base[0][:2], [(1.0, START + dt.timedelta(microseconds=1))]), *base[1:]],
        [base[0], *base[1:3], base[1]], [base[0], base[1], base[1], base[3]],
    ]
    assert len({of(base), *map(of, changed)}) == len(changed) + 1


def test_upgrade_keeps_external_files_and_repeats(spark):
    source, target, folder = fresh_schema(spark, "old"), fresh_schema(spark, "new"), work_dir(spark, "ext")
    df = spark.createDataFrame([(1, ""), (1, ""), (2, None)], "k int, v string")
    tables.replace_table(df, f"{source}.kept", "It's a comment")
    tables.register_external(df, folder, f"{source}.outside")
    for _ in range(2):
        found = rows(upgrade_schema(spark, source, target), "source_table", "method", "source_rows", "target_rows")
        assert found == [("kept", "COPIED", 3, 3), ("outside", "REGISTERED", 3, 3)]
    assert tables.table_comment(spark, f"{target}.kept") == "It's a comment"
    assert tables.table_location(spark, f"{target}.outside") == tables.table_location(spark, f"{source}.outside")
    tables.replace_table(df.limit(2), f"{target}.kept", "It's a comment")
    with pytest.raises(ValueError, match="other rows"):
        check_successor(spark, f"{source}.kept", f"{target}.kept")


def test_empty_text_cannot_name_a_partition(spark):
    df = spark.createDataFrame([(1, ""), (2, "a")], "k int, part string")
    with pytest.raises(Exception, match="empty text in partition column part"):
        tables.replace_table(df, f"{fresh_schema(spark, 'parts')}.t", partition_by=["part"])


def test_only_edges_near_cycles_are_followed(spark):
    chain = [(f"c{k}", f"c{k + 1}") for k in range(5)]
    edges = [("a", "b"), ("b", "a"), ("b", "c0"), ("u", "a"), ("s", "s"), *chain]
    df = spark.createDataFrame(edges, "member string, group_name string")
    assert rows(without_dead_ends(df, "member", "group_name"), "member", "group_name") == [("a", "b"), ("b", "a"), ("s", "s")]
    assert rows(membership_cycles(df), "group_name", "shortest_cycle") == [("a", 2), ("b", 2), ("s", 1)]


def _land(spark, landing, name, readings, schema):
    spark.createDataFrame(readings, schema).coalesce(1).write.option("timestampFormat", jobs.JSON_TIMESTAMP_FORMAT).json(f"{landing}/{name}")


def test_a_fast_clock_closes_no_hours(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    day = dt.timedelta(days=1)
    _land(spark, landing, "a", [(1, "m", "n", START, 60.0, START), (2, "m", "n", START + 900 * day, 1.0, START)], jobs.UNSYNCED_SCHEMA)
    jobs.split_future_readings(spark, f"{landing}/*", sink, ckpt)
    _land(spark, landing, "b", [(1, "m", "n", START, 80.0, START + day), (1, "m", "n", START + 4 * day, 9.0, START + 4 * day)], jobs.UNSYNCED_SCHEMA)
    jobs.split_future_readings(spark, f"{landing}/*", sink, ckpt)
    future, hourly = jobs.split_future_readings(spark, f"{landing}/*", sink, ckpt)
    assert rows(future, "device_id", "time") == [(2, START + 900 * day)]
    assert rows(hourly, "device_id", "avg_heartrate") == [(1, 70.0)]


def test_late_and_resent_readings_keep_the_latest(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    batches = [
        [(1, "m", "n", START, 60.0, START), (1, None, "n", START, 1.0, START), (1, "k", "n", START, None, START)],
        [(2, "m", "n", START - HOUR, 50.0, START + HOUR), (2, "", "n", START, 51.0, START)],
        [(1, "m", "n", START, 60.0, START + HOUR), (None, "", "n", START, 40.0, START)],
    ]
    for k, batch in enumerate(batches):
        _land(spark, landing, str(k), batch, jobs.READINGS_SCHEMA)
        found = jobs.latest_heartrates(spark, f"{landing}/*", sink, ckpt)
    assert rows(found, "mrn", "heartrate", "device_id", "arrived_at") == [("", 51.0, 2, START), ("m", 60.0, 1, START)]
    assert found.count() == jobs.latest_heartrates(spark, f"{landing}/*", sink, ckpt).count()


def test_cancellation_model_takes_many_values_and_absurd_years(spark):
    members = [(str(k), f"card {k}", "999999999" if k % 9 == 0 else "2020", "1", "2022" if k % 2 else None) for k in range(60)]
    history = spark.createDataFrame(members, "Loyalty_Number string, Loyalty_Card string, Enrollment_Year string, Enrollment_Month string, Cancellation_Year string")
    history = history.selectExpr("*", *(f"'x' AS {c}" for c in ("Education", "Gender", "Marital_Status", "Enrollment_Type")), "'1' AS CLV", "'2' AS Salary")
    activity = spark.createDataFrame([(str(k), "999999999", "1") for k in range(60)], "Loyalty_Number string, Year string, Month string")
    activity = activity.selectExpr("*", *(f"'1' AS {c}" for c in ("Total_Flights", "Distance", "Points_Accumulated", "Points_Redeemed")))
    model = fit_cancellation_model(history, activity)
    assert model.scores.count() == 60 and 0 <= model.heldout_auc <= 1
