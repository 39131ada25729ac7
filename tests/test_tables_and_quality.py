import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from helpers import rows
from strata.operators import quality, trends
from strata.plans import movies, tables
from strata.session import fresh_schema, work_dir
from strata.sources.files import normalize_headers, read_header_csv, write_header_csv


def test_create_once_refuses_second_run(spark):
    s = fresh_schema(spark, "t")
    df = spark.createDataFrame([("a",), ("a",)], "x string")
    tables.create_table_once(df, f"{s}.b")
    with pytest.raises(AnalysisException):
        tables.create_table_once(spark.createDataFrame([("z",)], "x string"), f"{s}.b")
    assert rows(spark.table(f"{s}.b"), "x") == [("a",), ("a",)]


def test_clone_is_independent_and_keeps_metadata(spark):
    s, d = fresh_schema(spark, "src"), fresh_schema(spark, "dst")
    tables.replace_table(spark.createDataFrame([(1, "x")], "a int, b string"), f"{s}.t", "hello", {"quality": "bronze"})
    clone = tables.clone_table(spark, f"{s}.t", f"{d}.t")
    assert clone.columns == ["a", "b"]
    assert tables.table_comment(spark, f"{d}.t") == "hello"
    assert tables.table_properties(spark, f"{d}.t").get("quality") == "bronze"
    spark.sql(f"INSERT INTO {s}.t VALUES (2, 'y')")
    spark.sql(f"DROP TABLE {s}.t")
    assert rows(spark.table(f"{d}.t"), "a") == [(1,)]


def test_external_table_survives_drop(spark):
    s = fresh_schema(spark, "ext")
    folder = work_dir(spark, "ext")
    df = spark.range(20)
    tables.register_external(df, folder, f"{s}.e")
    tables.register_external(df, folder, f"{s}.e")  # writing twice leaves one copy
    assert spark.table(f"{s}.e").count() == 20
    spark.sql(f"DROP TABLE {s}.e")
    assert spark.read.parquet(folder).count() == 20


def test_partitioned_table_keeps_text_year(spark):
    s = fresh_schema(spark, "p")
    df = spark.createDataFrame([("1", "2021"), ("2", None), ("3", "2021")], "k string, Year string")
    out = tables.replace_table(df, f"{s}.p", "c", {"quality": "silver"}, ["Year"]).select("k", "Year")
    assert dict(out.dtypes)["Year"] == "string"
    assert rows(out, "k", "Year") == [("1", "2021"), ("2", None), ("3", "2021")]
    tables.replace_table(df, f"{s}.p", "c", {"quality": "silver"}, ["Year"])
    assert tables.table_properties(spark, f"{s}.p")["quality"] == "silver"
    assert spark.table(f"{s}.p").count() == 3


def test_expectation_report_counts_null_as_failure(spark):
    df = spark.createDataFrame([("R",), ("pg-13",), (" R",), (None,), ("NR",)], "mpaa string")
    r = quality.expectation_report(df, movies.EXPECTATIONS).first()
    assert (r.expectation, r.passed, r.failed) == ("valid_mpaa_rating", 2, 3)


def test_csv_roundtrip_keeps_quotes_commas_breaks_and_spaces(spark):
    folder = work_dir(spark, "csv")
    df = spark.createDataFrame([("a, \"b\"\nc", " R", None)], "t string, m string, n string")
    write_header_csv(df, folder)
    write_header_csv(df, folder)
    back = read_header_csv(spark, folder)
    assert [tuple(r) for r in back.collect()] == [("a, \"b\"\nc", " R", None)]


def test_header_normalize_and_collision():
    class Fake:
        def __init__(self, cols):
            self.columns = cols

        def toDF(self, *names):
            return list(names)

    assert normalize_headers(Fake(["Loyalty Number", "City"])) == ["Loyalty_Number", "City"]
    with pytest.raises(ValueError):
        normalize_headers(Fake(["a b", "a_b"]))


def test_preaggregated_counts_equal_brute_force(spark):
    h = spark.createDataFrame(
        [("1", "2020", None), ("1", "2020", None), ("2", "2021", "2022"), (" 3", "2021", None), ("4", None, "2022")],
        "Loyalty_Number string, Enrollment_Year string, Cancellation_Year string",
    )
    a = spark.createDataFrame(
        [("1", "2021", "1"), ("1", "2021", "2"), ("2", "2022", "1"), ("3", "2022", "1"), ("4", None, "5"), ("9", "2021", "1")],
        "Loyalty_Number string, Year string, Month string",
    ).withColumn("Points_Accumulated", F.lit("1"))
    j = trends.member_activity(h, a)
    brute = rows(j.groupBy("Enrollment_Year", "Month").count(), "Enrollment_Year", "Month", "count")
    fast = rows(trends.joined_counts(h, a, "Enrollment_Year", ["Month"], "n"), "Enrollment_Year", "Month", "n")
    assert brute == fast
    yearly = trends.yearly_totals(h, a)
    got = rows(yearly, "Enrollment_Year", "Total_Enrollments", "Cancellation_Year", "Total_Cancellations")
    assert (None, 1, None, None) in got and (None, None, None, 4) in got
    yoy = trends.yoy_trend(yearly).where("Enrollment_Year = '2021'").first()
    assert yoy.Enrollment_Percentage_Change == pytest.approx(-75.0)
    dm = rows(trends.distinct_member_counts(h, a), "year", "enrolled_members", "cancelled_members")
    assert dm == [("2020", 1, 0), ("2021", 1, 0), ("2022", 0, 2)]
