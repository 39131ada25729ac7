"""Airline loyalty: member history joined to monthly flight activity.

Entry points taking ``(spark, source_dir)`` read the Parquet tables
``loyalty_history`` and ``flight_activity`` from ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import sketches, trends
from strata.operators.churn import fit_cancellation_model
from strata.plans.tables import create_table_once, replace_table
from strata.session import fresh_schema, read_table
from strata.sources.files import csv_layouts, read_csv_by_name, read_header_csv

HISTORY_COLUMNS = [
    "Loyalty_Number", "Country", "Province", "City", "Postal_Code", "Gender", "Education", "Salary", "Marital_Status",
    "Loyalty_Card", "CLV", "Enrollment_Type", "Enrollment_Year", "Enrollment_Month", "Cancellation_Year", "Cancellation_Month",
]


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "loyalty_history"), read_table(spark, source_dir, "flight_activity")


def build_loyalty_pipeline(
    spark: SparkSession, history_csv: str, activity_csv: str, schema: str, line_breaks: bool = True
) -> DataFrame:
    """Bronze tables from both header CSVs, and the silver table of yearly
    enrollment and cancellation totals aligned by year. Returns silver."""
    history = read_header_csv(spark, history_csv, line_breaks=line_breaks)
    activity = read_header_csv(spark, activity_csv, line_breaks=line_breaks)
    hb = replace_table(history, f"{schema}.loyalty_history_bronze", "Member history as loaded", {"quality": "bronze"})
    ab = replace_table(activity, f"{schema}.flight_activity_bronze", "Flight activity as loaded", {"quality": "bronze"})
    return replace_table(
        trends.yearly_totals(hb, ab),
        f"{schema}.loyalty_yearly_silver",
        "Enrollment and cancellation totals by year",
        {"quality": "silver"},
    )


def load_member_files(spark: SparkSession, folder: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Store member CSV files of any column order as one bronze table, matching columns by name.

    A column that a file lacks is NULL in its rows. A header that repeats a name stops the
    job before anything is written."""
    rows = read_csv_by_name(spark, csv_layouts(spark, folder), HISTORY_COLUMNS, line_breaks)
    return replace_table(rows, table, "Member history as loaded", {"quality": "bronze"})


def store_member_activity(history: DataFrame, activity: DataFrame, table: str) -> DataFrame:
    """Store the joined rows partitioned by activity ``Year`` and read them back
    by column name (the partition column keeps its text type)."""
    joined = trends.member_activity(history, activity)
    replace_table(joined, table, "Members joined to monthly flight activity", {"quality": "silver"}, ["Year"])
    return history.sparkSession.table(table).select(*joined.columns)


# -- entry points -----------------------------------------------------------


def loyalty_member_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.member_activity(*_tables(spark, source_dir))


def loyalty_monthly_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    h, a = _tables(spark, source_dir)
    return trends.joined_counts(h, a, "Enrollment_Year", ["Month"], "Enrollments")


def loyalty_monthly_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    h, a = _tables(spark, source_dir)
    return trends.joined_counts(h, a, "Cancellation_Year", ["Month"], "Cancellations")


def loyalty_yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.yearly_totals(*_tables(spark, source_dir))


def loyalty_yoy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.yoy_trend(trends.yearly_totals(*_tables(spark, source_dir)))


def loyalty_distinct_member_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.distinct_member_counts(*_tables(spark, source_dir))


def loyalty_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.retention_cohorts(read_table(spark, source_dir, "loyalty_history"))


def loyalty_points_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.points_statement(read_table(spark, source_dir, "flight_activity"))


def loyalty_monthly_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of member activity against the month and the year before, stored by month."""
    changes = trends.monthly_changes(*_tables(spark, source_dir))
    table = replace_table(changes, f"{fresh_schema(spark, 'loyalty')}.monthly_activity", "Monthly activity and its change", partition_by=["Month"])
    return table.select(changes.columns)


def partitioned_member_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = fresh_schema(spark, "loyalty")
    return store_member_activity(*_tables(spark, source_dir), f"{schema}.member_activity")


def ctas_create_once(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = fresh_schema(spark, "loyalty")
    history, _ = _tables(spark, source_dir)
    return create_table_once(history, f"{schema}.loyalty_history_bronze")


def approx_monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    _, activity = _tables(spark, source_dir)
    return sketches.approx_distinct(activity, ["Year", "Month"], "Loyalty_Number", "approx_members")


def approx_top_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    _, activity = _tables(spark, source_dir)
    return sketches.top_by_count(activity, "Loyalty_Number", 10, "approx_rows")


def loyalty_cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_cancellation_model(*_tables(spark, source_dir)).scores


# -- reference SQL (DuckDB) over the raw tables -------------------------------

_J = """loyalty_history h JOIN flight_activity a ON h.Loyalty_Number = a.Loyalty_Number"""
ALL_HISTORY_SQL = "SELECT * FROM loyalty_history"
MEMBER_ACTIVITY_SQL = f"SELECT h.*, a.Points_Accumulated, a.Year, a.Month FROM {_J}"
MONTHLY_ENROLLMENTS_SQL = f"""
SELECT h.Enrollment_Year, a.Month, count(*) AS Enrollments FROM {_J} GROUP BY 1, 2
"""
MONTHLY_CANCELLATIONS_SQL = f"""
SELECT h.Cancellation_Year, a.Month, count(*) AS Cancellations FROM {_J} GROUP BY 1, 2
"""
YEARLY_TOTALS_SQL = f"""
SELECT e.Enrollment_Year, e.Total_Enrollments, c.Cancellation_Year, c.Total_Cancellations
FROM (SELECT h.Enrollment_Year, count(*) AS Total_Enrollments FROM {_J} GROUP BY 1) e
FULL OUTER JOIN (SELECT h.Cancellation_Year, count(*) AS Total_Cancellations FROM {_J} GROUP BY 1) c
  ON e.Enrollment_Year = c.Cancellation_Year
"""
YOY_TREND_SQL = f"""
SELECT *,
  (Total_Enrollments - lag(Total_Enrollments) OVER we) / nullif(lag(Total_Enrollments) OVER we, 0) * 100.0
    AS Enrollment_Percentage_Change,
  (Total_Cancellations - lag(Total_Cancellations) OVER wc) / nullif(lag(Total_Cancellations) OVER wc, 0) * 100.0
    AS Cancellation_Percentage_Change
FROM ({YEARLY_TOTALS_SQL})
WINDOW we AS (ORDER BY Enrollment_Year NULLS FIRST, Cancellation_Year NULLS FIRST,
                       Total_Enrollments NULLS FIRST, Total_Cancellations NULLS FIRST),
       wc AS (ORDER BY Cancellation_Year NULLS FIRST, Enrollment_Year NULLS FIRST,
                       Total_Cancellations NULLS FIRST, Total_Enrollments NULLS FIRST)
"""
RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT Loyalty_Number, Enrollment_Year AS e, Cancellation_Year AS c FROM loyalty_history WHERE Enrollment_Year IS NOT NULL),
k AS (SELECT e, c, count(*) AS cancelled FROM m WHERE c IS NOT NULL GROUP BY 1, 2)
SELECT e AS Enrollment_Year, c AS Cancellation_Year, cancelled,
       (SELECT count(*) FROM m WHERE m.e = k.e AND (m.c IS NULL OR m.c > k.c)) AS remaining,
       (SELECT count(*) FILTER (WHERE m.c IS NULL OR m.c > k.c) / count(*) * 100 FROM m WHERE m.e = k.e) AS Retention_Percentage
FROM k
"""
POINTS_STATEMENT_SQL = r"""
WITH p AS (
  SELECT Loyalty_Number, TRY_CAST(regexp_extract(Year, '^ *([0-9]+) *$', 1) AS INTEGER) AS Year,
         TRY_CAST(regexp_extract(Month, '^ *([0-9]+) *$', 1) AS INTEGER) AS Month,
         TRY_CAST(Points_Accumulated AS DOUBLE) AS e, TRY_CAST(Points_Redeemed AS DOUBLE) AS r
  FROM flight_activity),
m AS (
  SELECT Loyalty_Number, Year, Month, coalesce(sum(e) FILTER (WHERE isfinite(e)), 0) AS points_earned,
         coalesce(sum(r) FILTER (WHERE isfinite(r)), 0) AS points_redeemed
  FROM p WHERE Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 GROUP BY 1, 2, 3)
SELECT *, (SELECT sum(b.points_earned - b.points_redeemed) FROM m b
           WHERE b.Loyalty_Number IS NOT DISTINCT FROM m.Loyalty_Number AND (b.Year, b.Month) <= (m.Year, m.Month)) AS balance
FROM m
"""
DISTINCT_MEMBER_COUNTS_SQL = f"""
WITH j AS (SELECT DISTINCT h.Loyalty_Number, h.Enrollment_Year, h.Cancellation_Year FROM {_J}),
e AS (SELECT Enrollment_Year AS year, count(DISTINCT Loyalty_Number) AS n FROM j
      WHERE Enrollment_Year IS NOT NULL GROUP BY 1),
c AS (SELECT Cancellation_Year AS year, count(DISTINCT Loyalty_Number) AS n FROM j
      WHERE Cancellation_Year IS NOT NULL GROUP BY 1)
SELECT coalesce(e.year, c.year) AS year, coalesce(e.n, 0) AS enrolled_members,
       coalesce(c.n, 0) AS cancelled_members
FROM e FULL OUTER JOIN c ON e.year = c.year
"""
