"""A directory of keys: the usual name of each, and how many names share it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def directory(events: DataFrame, key: str, name: str, time: str) -> DataFrame:
    """``(key, name, different_names, readings, first_time, last_time)`` for each key that isn't NULL.

    Spaces around names don't count, and a blank name is none. The most frequent name wins,
    the first in code-point order among equals. ``different_names`` ignores case. Rows are
    first counted per key and name, so a key that many rows share is spread over its names.
    """
    clean = F.nullif(F.trim(F.col(name)), F.lit(""))
    counts = events.where(F.col(key).isNotNull()).groupBy(key, clean.alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last")
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("order"), "name")))
    return counts.groupBy(key).agg(
        usual["name"].alias("name"), F.countDistinct(F.lower("name")).alias("different_names"),
        F.sum("n").alias("readings"), F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )
