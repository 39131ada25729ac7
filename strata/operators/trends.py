"""Joins, grouped counts and period-over-period change for the loyalty data.

``J`` is the inner join of member history to monthly flight activity on the
exact ``Loyalty_Number`` text. Counting J rows by a history column equals
counting activity rows per member first and summing those counts over the
history rows, so the activity side is pre-aggregated to one row per member (or
per member and month) before the join. That removes the join's skew (one
corporate member holds a large share of activity) and shrinks the shuffle to
the number of members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import parse_double

KEY = "Loyalty_Number"
ACTIVITY_COLUMNS = ["Points_Accumulated", "Year", "Month"]


def member_activity(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Every (history row, activity row) pair with equal ``Loyalty_Number``:
    all history columns, then ``Points_Accumulated, Year, Month``."""
    return history.join(activity.select(KEY, *ACTIVITY_COLUMNS), KEY, "inner")


def _activity_counts(activity: DataFrame, *by: str) -> DataFrame:
    return activity.groupBy(KEY, *by).agg(F.count(F.lit(1)).alias("n"))


def joined_counts(
    history: DataFrame, activity: DataFrame, year_col: str, by: list[str], name: str
) -> DataFrame:
    """Number of J rows per ``(year_col, *by)``; ``by`` columns come from activity."""
    counts = _activity_counts(activity, *by)
    return (
        history.select(KEY, year_col)
        .join(counts, KEY)
        .groupBy(year_col, *by)
        .agg(F.sum("n").cast("bigint").alias(name))
    )


def yearly_totals(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Enrollment totals full-outer-joined to cancellation totals by year.

    J is counted once by (Enrollment_Year, Cancellation_Year); both totals are
    sums over that small table. NULL years never match, so each side's NULL
    group stays a row of its own."""
    counts = _activity_counts(activity)
    pairs = (
        history.select(KEY, "Enrollment_Year", "Cancellation_Year")
        .join(counts, KEY)
        .groupBy("Enrollment_Year", "Cancellation_Year")
        .agg(F.sum("n").alias("n"))
    )
    e = pairs.groupBy("Enrollment_Year").agg(
        F.sum("n").cast("bigint").alias("Total_Enrollments")
    ).alias("e")
    c = pairs.groupBy("Cancellation_Year").agg(
        F.sum("n").cast("bigint").alias("Total_Cancellations")
    ).alias("c")
    return e.join(
        c, F.col("e.Enrollment_Year") == F.col("c.Cancellation_Year"), "full_outer"
    ).select(
        "Enrollment_Year", "Total_Enrollments", "Cancellation_Year", "Total_Cancellations"
    )


def percent_change(value: str, order: list[str], partition_by: list[str] | None = None):
    """``(value - previous) / previous * 100`` where previous is the value on
    the row just before in ``order`` (ascending, NULLs first). NULL when there
    is no previous row, either value is NULL, or the previous value is 0."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if partition_by:
        w = w.partitionBy(*partition_by)
    prev = F.lag(value).over(w)
    return F.try_divide(F.col(value) - prev, prev) * F.lit(100.0)


def yoy_trend(yearly: DataFrame) -> DataFrame:
    """Add enrollment and cancellation percentage change to the yearly table.

    The windows have no partition: the input holds about one row per year, so
    a single task is the right size. Each measure is ordered by its own year,
    then the other year, then the totals, which leaves no ties."""
    return yearly.withColumns(
        {
            "Enrollment_Percentage_Change": percent_change(
                "Total_Enrollments",
                ["Enrollment_Year", "Cancellation_Year", "Total_Enrollments", "Total_Cancellations"],
            ),
            "Cancellation_Percentage_Change": percent_change(
                "Total_Cancellations",
                ["Cancellation_Year", "Enrollment_Year", "Total_Cancellations", "Total_Enrollments"],
            ),
        }
    )


def retention_cohorts(history: DataFrame) -> DataFrame:
    """Members who left per enrollment and cancellation year, and the share of the cohort that remained.

    A membership is a distinct member, enrollment and cancellation year. Running totals are taken
    over the counts, of which a cohort has one per year."""
    years = ["Enrollment_Year", "Cancellation_Year"]
    counts = history.select(KEY, *years).where("Enrollment_Year IS NOT NULL").distinct().groupBy(*years).agg(F.count(F.lit(1)).alias("cancelled"))
    cohort = Window.partitionBy("Enrollment_Year")
    # Members who never left come first in this order, then the latest to leave.
    later = cohort.orderBy(F.desc_nulls_first("Cancellation_Year")).rowsBetween(Window.unboundedPreceding, -1)
    found = counts.withColumns(
        {"remaining": F.coalesce(F.sum("cancelled").over(later), F.lit(0)), "all": F.sum("cancelled").over(cohort)}
    )
    share = (F.col("remaining") / F.col("all") * 100).alias("Retention_Percentage")
    return found.where("Cancellation_Year IS NOT NULL").select(*years, "cancelled", "remaining", share)


def points_statement(activity: DataFrame) -> DataFrame:
    """``(member, Year, Month, points_earned, points_redeemed, balance)``, with the balance carried on.

    Points that aren't numbers count as none; rows without a calendar month are left out. The
    running balance is taken over months, so a member with many rows is a short list by then."""
    total = lambda c: F.coalesce(F.sum(parse_double(c)), F.lit(0.0))
    dated = activity.withColumns({"Year": _calendar_number("Year", 9999), "Month": _calendar_number("Month", 12)})
    months = dated.where("Year IS NOT NULL AND Month IS NOT NULL").groupBy(KEY, "Year", "Month").agg(
        total("Points_Accumulated").alias("points_earned"), total("Points_Redeemed").alias("points_redeemed")
    )
    so_far = Window.partitionBy(KEY).orderBy("Year", "Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("balance", F.sum(F.col("points_earned") - F.col("points_redeemed")).over(so_far))


def distinct_member_counts(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct members of J per year, by enrollment and by cancellation year."""
    active = history.select(KEY, "Enrollment_Year", "Cancellation_Year").join(
        activity.select(KEY), KEY, "left_semi"
    )
    kinds = active.select(
        KEY,
        F.explode(
            F.array(
                F.struct(F.lit("E").alias("kind"), F.col("Enrollment_Year").alias("year")),
                F.struct(F.lit("C").alias("kind"), F.col("Cancellation_Year").alias("year")),
            )
        ).alias("k"),
    ).select(KEY, "k.kind", "k.year").where(F.col("year").isNotNull()).distinct()
    return kinds.groupBy("year").agg(
        F.count_if(F.col("kind") == "E").cast("bigint").alias("enrolled_members"),
        F.count_if(F.col("kind") == "C").cast("bigint").alias("cancelled_members"),
    )


def _calendar_number(c: str, last: int):
    """Digits, with spaces around them allowed, as an INT from 1 to ``last``; else NULL."""
    number = F.when(F.trim(F.col(c)).rlike("^[0-9]+$"), F.trim(F.col(c)).try_cast("int"))
    return F.when(number.between(1, last), number)


def monthly_changes(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Rows of member activity per calendar month, and their percentage change against
    the month before and the same month one year before. NULL where that month has none.

    Both sides are counted per member before the join, so heavy members stay small."""
    dated = activity.select(KEY, _calendar_number("Year", 9999).alias("Year"), _calendar_number("Month", 12).alias("Month"))
    members = history.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"))
    rows = _activity_counts(dated.where("Year IS NOT NULL AND Month IS NOT NULL"), "Year", "Month").join(members, KEY)
    months = rows.groupBy("Year", "Month").agg(F.sum(F.col("n") * F.col("copies")).alias("x"))
    months = months.withColumn("at", F.col("Year") * 12 + F.col("Month"))
    # Each month is told to the ones it is compared with, so that gaps are never bridged.
    told = months
    for gap in (1, 12):
        told = told.join(months.select((F.col("at") + gap).alias("at"), F.col("x").alias(f"p{gap}")), "at", "left")
    change = lambda p: (F.col("x") - F.col(p)) / F.col(p) * 100
    return told.select(
        "Year", "Month", F.col("x").alias("Activity_Rows"),
        change("p1").alias("Monthly_Percentage_Change"), change("p12").alias("Yearly_Percentage_Change"),
    )
