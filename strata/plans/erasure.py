"""Erasure of patients from stored tables, so that no file of theirs holds an erased row.

Both tables lie in one folder per day (UTC), and only days that lose a row are written
anew. What remains of those days is first written in full beside the tables: a stop between
two steps, or within one, loses nothing, and the next run with the same folder goes on from there.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.protection import UTC_DAY_SQL
from strata.plans.tables import replace_table, table_location


def store_by_day(df: DataFrame, time: str, table: str) -> DataFrame:
    """Store ``df`` as a table with one folder for each UTC day of column ``time``, in a new last column ``day``."""
    if "day" in df.columns:
        raise ValueError("the rows have a column day already")
    day = F.expr(f"date_from_unix_date(CAST(unix_micros({UTC_DAY_SQL.format(time)}) DIV 86400000000 AS INT))")
    return replace_table(df.withColumn("day", day), table, partition_by=["day"])


def erase_patients(readings: str, means: str, record_numbers: DataFrame, work: str) -> DataFrame:
    """Remove all rows of the given ``mrn`` values, as exact text, from two tables of :func:`store_by_day`.

    Rows without a record number stay. ``work`` is a shared folder for this erasure alone: pass it again
    to go on after a stop, and a new one for other patients. It keeps rows of other patients only. Returns for each
    day that lost a row how many rows each table lost and kept; rows without a time are erased too, but have no day."""
    gone = record_numbers.select("mrn").where("mrn IS NOT NULL").distinct()
    lost, lost_means = (
        _erase(table, gone, f"{work}/{name}").toDF("day", f"{name}_erased", f"{name}_left")
        for name, table in (("readings", readings), ("means", means))
    )
    days = lost.join(lost_means, "day", "full").na.fill(0).where("day IS NOT NULL AND readings_erased + means_erased > 0")
    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400)
    return days.select(midnight.alias("day"), "readings_erased", "readings_left", "means_erased", "means_left")


def _erase(table: str, gone: DataFrame, work: str) -> DataFrame:
    """Erase from one table; returns ``(day, erased, left)`` for all its days."""
    spark = gone.sparkSession
    rows = spark.table(table)
    plan = _finished(spark, f"{work}/planned")
    if plan is None:
        plan = uuid.uuid4().hex
        found = rows.join(gone.withColumn("is_gone", F.lit(True)), "mrn", "left").groupBy("day")
        found.agg(F.count("is_gone").alias("erased"), F.count_if(F.col("is_gone").isNull()).alias("left")).write.parquet(f"{work}/{plan}/days")
    days = spark.read.schema("day DATE, erased BIGINT, left BIGINT").parquet(f"{work}/{plan}/days")
    # One row per day of the table, so the driver holds a calendar at most.
    touched = {r.day: r.left for r in days.where("erased > 0").collect()}
    if _finished(spark, f"{work}/planned") is None:
        on_days = F.col("day").isin([d for d in touched if d]) | (F.col("day").isNull() & F.lit(None in touched))
        rows.where(on_days).join(gone, "mrn", "left_anti").select(rows.columns).write.parquet(f"{work}/{plan}/kept")
        _finish(spark, f"{work}/planned", plan)
    if _finished(spark, f"{work}/replaced") is None:
        kept = spark.read.schema(rows.schema).parquet(f"{work}/{plan}/kept")
        replace_days(table, kept, [d for d, left in touched.items() if not left])
        _finish(spark, f"{work}/replaced", plan)
    return days


def replace_days(table: str, kept: DataFrame, emptied: list[date | None]) -> None:
    """Put ``kept`` in place of the days that it holds, and drop the emptied ones with their files."""
    spark = kept.sparkSession
    writer = kept.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(table_location(spark, table))
    for day in emptied:
        value = f"DATE'{day}'" if day else "NULL"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = {value})")
    spark.catalog.refreshTable(table)


def _finish(spark: SparkSession, step: str, plan: str) -> None:
    spark.createDataFrame([(plan,)], "plan string").coalesce(1).write.mode("append").parquet(step)


def _finished(spark: SparkSession, step: str) -> str | None:
    """The plan with which a step was finished, if it was."""
    try:
        row = spark.read.schema("plan STRING").parquet(step).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row.plan
