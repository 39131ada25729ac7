"""Small made-up rows whose right results are known: text that is easily lost, misread or destroyed."""

import json

import pytest

from strata.functions.text import parse_double
from strata.operators import protection
from strata.operators.graph import reachable
from strata.plans.tables import clone_table, migrate_in_place
from strata.session import fresh_schema, work_dir
from strata.sources.files import read_header_csv, text_schema, write_header_csv
from strata.streaming.jobs import ingest_to_parquet, read_landing, read_sink


def test_long_chains_are_followed_to_their_end(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a int, b int")
    assert reachable(edges, "a", "b").count() == 20 * 21 // 2


def test_csv_keeps_empty_text_nulls_and_line_breaks(spark):
    rows = [("1", ""), ("2", None), ("3", "two\nlines, \"quoted\""), ("4", " x ")]
    folder, schema = work_dir(spark, "csv-test"), text_schema(["k", "v"])
    write_header_csv(spark.createDataFrame(rows, schema).coalesce(1), folder)
    assert sorted(map(tuple, read_header_csv(spark, folder).collect())) == rows
    sink = work_dir(spark, "csv-sink")
    ingest_to_parquet(read_landing(spark, folder, "csv", schema), sink, work_dir(spark, "csv-check"))
    assert sorted(map(tuple, read_sink(spark, sink).collect())) == rows


def test_only_decimal_text_is_a_number(spark):
    texts = ["4.5", " 7 ", "-.5", "1e3", "4.5f", "0x1p3", "NaN", "Infinity", "1e999", "", "1,5", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(parse_double("t")).collect()] == [4.5, 7.0, -0.5, 1000.0] + [None] * 8


def test_days_are_cut_in_utc(spark):
    df = spark.sql("SELECT timestamp_seconds(s) AS time FROM VALUES (-1), (0), (86399), (86400) AS t(s)")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        days = df.select(protection.day_of().alias("d")).selectExpr("unix_seconds(d)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in days] == [-86400, 0, 0, 86400]


def test_tables_survive_copies_and_migration(spark):
    old, new = fresh_schema(spark, "old"), fresh_schema(spark, "new")
    spark.range(5).write.saveAsTable(f"{old}.numbers")
    with pytest.raises(ValueError):
        clone_table(spark, f"{old}.numbers", f"{old}.numbers")
    assert clone_table(spark, f"{old}.numbers", f"{new}.numbers").count() == 5
    folder = work_dir(spark, "table-test")
    spark.createDataFrame([("a", "b")], "x string, y string").write.option("header", True).csv(folder)
    for name in ("texts", "taken"):
        spark.sql(f"CREATE TABLE {old}.{name} (x STRING, y STRING) USING csv OPTIONS (header 'true') LOCATION '{folder}'")
    spark.range(9).write.saveAsTable(f"{new}.taken")
    found = {r.source_table: (r.outcome, r.target_rows) for r in migrate_in_place(spark, old, new).collect()}
    assert found == {"numbers": ("REFUSED", None), "texts": ("REGISTERED", 1), "taken": ("REFUSED", None)}
    assert spark.table(f"{new}.texts").collect()[0].asDict() == {"x": "a", "y": "b"}
    assert spark.table(f"{new}.taken").count() == 9
