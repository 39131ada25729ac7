"""Heart-rate readings: daily means, redaction, row filters and masking.

What a caller sees depends on whether it belongs to a group. That answer is
computed once per query (see :func:`strata.operators.access.is_member`) and
enters the plan as a literal, so Catalyst folds the CASE away and the row
filter reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import mask_keep_last, redact

ROW_FILTER_DEVICE_LIMIT = 30

UTC_DAY_SQL = "timestamp_micros(unix_micros({0}) - pmod(unix_micros({0}), 86400000000))"


def day_of(c: str = "time"):
    """Timestamp truncated to midnight UTC, whatever the session time zone."""
    return F.expr(UTC_DAY_SQL.format(c))


def daily_mean(readings: DataFrame) -> DataFrame:
    """``(mrn, name, avg_heartrate, date)``: mean heart rate per patient and day.
    mrn and name group as exact text; NULLs form groups of their own."""
    return readings.groupBy("mrn", "name", day_of().alias("date")).agg(
        F.avg("heartrate").alias("avg_heartrate")
    ).select("mrn", "name", "avg_heartrate", "date")


def redacted_daily_mean(readings: DataFrame, caller_in_group: bool) -> DataFrame:
    """Daily means with mrn and name shown as 'REDACTED' to group members.
    Groups are formed on the real values first, so patients never merge."""
    d = daily_mean(readings)
    return d.select(
        redact("mrn", caller_in_group).alias("mrn"),
        redact("name", caller_in_group).alias("name"),
        "avg_heartrate",
        "date",
    )


def restricted_readings(readings: DataFrame, caller_in_group: bool) -> DataFrame:
    """``(mrn, time, device_id, heartrate)``; group members see only devices
    below 30 (a NULL device is hidden), others see every row."""
    rows = readings.select("mrn", "time", "device_id", "heartrate")
    if caller_in_group:
        rows = rows.where(F.col("device_id") < ROW_FILTER_DEVICE_LIMIT)
    return rows


def masked_restricted_readings(readings: DataFrame, caller_in_group: bool) -> DataFrame:
    """:func:`restricted_readings` with mrn masked for group members."""
    rows = restricted_readings(readings, caller_in_group)
    if caller_in_group:
        rows = rows.withColumn("mrn", mask_keep_last("mrn"))
    return rows


def masked_identifiers(readings: DataFrame) -> DataFrame:
    """``(value, masked)`` for every distinct non-NULL mrn or name text."""
    values = (
        readings.select(F.explode(F.array("mrn", "name")).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", mask_keep_last("value").alias("masked"))


def late_readings_by_device(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per device and day: readings, readings arriving more than
    ``late_after_seconds`` after measurement, and the largest delay in seconds."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("time")
    return (
        readings.select("device_id", day_of().alias("day"), delay_us.alias("delay_us"))
        .groupBy("device_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("delay_us") > late_after_seconds * 1_000_000).alias("late_readings"),
            (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )
