"""Access rules on small made-up catalogs (names are invented for the test)."""

import datetime as dt

from helpers import rows
from strata.operators import access

T0 = dt.datetime(2020, 1, 1)


def _m(spark, edges):
    return spark.createDataFrame(edges, "member string, group_name string")


def _log(spark, entries):
    return spark.createDataFrame(
        [(i + 1, T0, a, p, o, who) for i, (a, p, o, who) in enumerate(entries)],
        "seq long, logged_at timestamp, action string, privilege string, object_id string, principal string",
    )


def test_closure_handles_cycles_and_chains(spark):
    m = _m(spark, [("u1", "team"), ("team", "dept"), ("dept", "all"), ("all", "team"), ("u1", "team")])
    got = rows(access.group_closure(m), "member", "group_name")
    assert ("u1", "all") in got and ("team", "team") in got and ("dept", "dept") in got
    assert len(got) == len(set(got))
    assert rows(access.membership_cycles(m), "group_name", "shortest_cycle") == [
        ("all", 3), ("dept", 3), ("team", 3)
    ]


def test_grants_in_force_rules(spark):
    log = _log(
        spark,
        [
            ("GRANT", " select", "t1", "g"),
            ("REVOKE", "SELECT", "t1", "g"),
            ("GRANT", "SELECT", "t1", "g"),
            ("GRANT", "MODIFY", "v1", "g"),
            ("REPLACE", None, "v1", None),
            ("REVOKE", "USAGE", "c", "h"),
            ("GRANT", "usage", "c", "ghost"),
        ],
    )
    got = rows(access.grants_in_force(log), "principal", "object_id", "privilege", "grant_seq")
    assert got == [("g", "t1", "SELECT", 3), ("ghost", "c", "USAGE", 7)]


def _catalog(spark):
    sec = spark.createDataFrame(
        [
            ("cat", "CATALOG", None, "owner"),
            ("cat.s", "SCHEMA", "cat", "owner"),
            ("cat.s.t", "TABLE", "cat.s", "owner"),
            ("cat.s.v", "VIEW", "cat.s", "owner"),
            ("cat.s.f", "FUNCTION", "cat.s", "owner"),
        ],
        "object_id string, object_type string, parent_id string, owner string",
    ).withColumn("created_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    uses = spark.createDataFrame([("cat.s.v", "cat.s.t"), ("cat.s.v", "cat.s.f")], "view_id string, object_id string")
    return sec, uses


def test_access_walkthrough(spark):
    """The analyst can read the view (running with its owner's rights) but not
    the table, until catalog USAGE is revoked."""
    sec, uses = _catalog(spark)
    m = _m(spark, [("ana", "analysts")])
    steps = [
        ("GRANT", "USAGE", "cat", "analysts"),
        ("GRANT", "USAGE", "cat.s", "ana"),  # the chain may mix identities
        ("GRANT", "SELECT", "cat.s.v", "analysts"),
    ]
    ea = access.effective_object_access(m, _log(spark, steps), sec)
    mine = rows(ea.where("principal = 'ana'"), "object_id", "privilege")
    assert mine == [("cat.s.v", "SELECT")]
    via = rows(access.view_indirect_access(m, _log(spark, steps), sec, uses).where("principal = 'ana'"),
               "view_id", "object_id")
    assert via == [("cat.s.v", "cat.s.f"), ("cat.s.v", "cat.s.t")]
    revoked = steps + [("REVOKE", "USAGE", "cat", "analysts")]
    ea2 = access.effective_object_access(m, _log(spark, revoked), sec)
    assert rows(ea2.where("principal = 'ana'"), "object_id") == []
    assert ("owner", "cat.s.t", "OWNER") in rows(ea2, "principal", "object_id", "privilege")


def test_location_prefix_rules(spark):
    files = spark.createDataFrame(
        [("/lake/zone1/a",), ("/lake/zone10/b",), ("/lake/zone3/restricted/c",), ("/lake/zone1/a",), ("x",)],
        "path string",
    ).selectExpr("path", "1L as size_bytes", "current_timestamp() as modified_at")
    locs = spark.createDataFrame(
        [("l1", "/lake/zone1", "o"), ("l1b", "/lake/zone1/", "o"), ("l3", "/lake/zone3", "o"),
         ("l3r", "/lake/zone3/restricted", "o")],
        "location_id string, url string, owner string",
    )
    got = rows(access.file_locations(files, locs), "path", "location_id")
    assert got == [("/lake/zone1/a", "l1"), ("/lake/zone1/a", "l1b"),
                   ("/lake/zone3/restricted/c", "l3"), ("/lake/zone3/restricted/c", "l3r")]
    assert rows(access.files_outside_locations(files, locs), "path") == [("/lake/zone10/b",), ("x",)]
    log = _log(spark, [("GRANT", "READ FILES", "l3", "team"), ("GRANT", "write files", "l3r", "analysts")])
    m = _m(spark, [("ana", "analysts"), ("analysts", "team")])
    pfa = access.principal_file_access("ana", files, locs, log, m)
    assert rows(pfa, "path", "can_read", "can_write") == [("/lake/zone3/restricted/c", True, True)]
    audit = rows(access.file_access_audit(files, locs, log), "path", "principal", "privilege")
    assert audit == [("/lake/zone3/restricted/c", "analysts", "WRITE FILES"),
                     ("/lake/zone3/restricted/c", "team", "READ FILES")]


def test_is_member_through_nesting(spark):
    m = _m(spark, [("u", "t"), ("t", "analysts"), ("x", "y")])
    assert access.is_member(m, "u", "analysts") is True
    assert access.is_member(m, "x", "analysts") is False
    assert access.is_member(m, "nobody", "analysts") is False
