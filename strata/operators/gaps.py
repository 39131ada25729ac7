"""Silences in event times, found without sorting the events.

Time is cut into slices as long as the silence looked for. None fits inside a slice, so
each key needs only its first and last time per slice: a hash aggregation that shrinks the
rows before they are shuffled. One busy key is then a few rows per day, not one long task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def silences(events: DataFrame, key: str, time: str, longest: timedelta) -> DataFrame:
    """``(key, silent_from, resumed_at, silent_seconds)`` for each pause longer than ``longest``.

    A pause lies between consecutive distinct times of a key. The time from a key's last
    event to the latest of all events counts too, with ``resumed_at`` NULL. Events without
    a key only extend the time observed; those without a time are left out.
    """
    width = longest // timedelta(microseconds=1)
    at = F.unix_micros(time)
    events = events.where(F.col(time).isNotNull())
    slices = (
        events.where(F.col(key).isNotNull())
        .groupBy(key, (at - F.pmod(at, F.lit(width))).alias("slice"))
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    latest = events.agg(F.max(at)).first()[0]
    resumed = F.lead("first").over(Window.partitionBy(key).orderBy("slice"))
    until: Column = F.coalesce(F.unix_micros("resumed_at"), F.lit(latest).cast("long")) - F.unix_micros("silent_from")
    pauses = slices.select(key, F.col("last").alias("silent_from"), resumed.alias("resumed_at")).withColumn("pause", until)
    return pauses.where(F.col("pause") > width).select(
        key, "silent_from", "resumed_at", (F.col("pause") / 1_000_000).alias("silent_seconds")
    )
