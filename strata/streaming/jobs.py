"""Incremental ingestion and stateful aggregations over landing folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import parse_double
from strata.operators.protection import day_of
from strata.sources.files import CSV_READ_OPTIONS, restore_empty_text
from strata.sources.payloads import RAW_PAYLOAD_SCHEMA, REPO_SCHEMA, classify_payloads, good_rows, quarantined

# Timestamps in landed JSON carry microseconds and a UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT}

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.IntegerType()),
        T.StructField("mrn", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("heartrate", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
# Readings of devices with clocks of their own, numbered beyond the INT range.
UNSYNCED_SCHEMA = T.StructType([T.StructField("device_id", T.LongType()), *READINGS_SCHEMA.fields[1:]])
MERGE_EVERY = 20  # batches of a change log between two merges
READING_KEY = ["device_id", "mrn", "name", "time", "heartrate"]


def read_landing(
    spark: SparkSession, landing: str, fmt: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the files landing in ``landing`` with a declared schema."""
    opts = dict(CSV_READ_OPTIONS) if fmt == "csv" else dict(JSON_OPTIONS)
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    stream = spark.readStream.format(fmt).schema(schema).options(**opts).load(landing)
    return restore_empty_text(stream) if fmt == "csv" else stream


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each new file's rows to the Parquet folder ``sink`` exactly once."""
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """Committed rows of a file sink (its commit log hides partial writes)."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(sink)


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    return write


def update_to_changelog(aggregated: DataFrame, sink: str, checkpoint: str, keys: list[str]) -> None:
    """Run a streaming aggregation in update mode; each micro-batch's changed
    groups go to partition ``batch_id`` of ``sink``. The aggregation state
    lives in the checkpoint, so a restart continues the running totals. Every
    ``MERGE_EVERY`` batches the log is merged, see :func:`merge_changelog`."""
    write_batch = _batch_writer(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if batch_id and batch_id % MERGE_EVERY == 0:
            merge_changelog(batch.sparkSession, sink, keys)

    _run(aggregated.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_changelog(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of the last merge and of all batches after it, with ``batch_id``."""
    log = spark.read.parquet(sink)
    try:
        marks = spark.read.schema("merged_until BIGINT, folder STRING").parquet(f"{sink}/_merged/marks")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return log
    last = marks.agg(F.max(F.struct("merged_until", "folder")).alias("last")).first().last
    if last is None:
        return log
    merged = spark.read.schema(log.schema).parquet(f"{sink}/_merged/{last.folder}")
    return merged.unionByName(log.where(F.col("batch_id") > last.merged_until))


def merge_changelog(spark: SparkSession, sink: str, keys: list[str]) -> None:
    """Merge the log into one row per key, so that readers skip all batches written so far.

    The merged rows count from the moment their mark is written, which is one small file after all
    of them. A merge that is stopped changes nothing and can be repeated. A batch that the stream repeats after a
    stop holds the same rows again, so it may have been merged before. Merged batches stay where they are."""
    latest = _latest(read_changelog(spark, sink), keys)
    folder = uuid.uuid4().hex
    latest.write.parquet(f"{sink}/_merged/{folder}")
    until = spark.read.schema(latest.schema).parquet(f"{sink}/_merged/{folder}").agg(F.max("batch_id").alias("merged_until"))
    mark = until.where("merged_until IS NOT NULL").withColumn("folder", F.lit(folder))
    mark.coalesce(1).write.mode("append").parquet(f"{sink}/_merged/marks")


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
    return log.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest micro-batch."""
    return _latest(read_changelog(spark, sink), keys).drop("batch_id")


# -- jobs --------------------------------------------------------------------


def ingest_movies(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Append newly landed movie CSV files to the bronze folder; returns bronze."""
    ingest_to_parquet(read_landing(spark, landing, "csv", schema), sink, checkpoint)
    return read_sink(spark, sink, schema)


def ingest_readings(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Append newly landed JSON-lines reading files to bronze; returns bronze."""
    ingest_to_parquet(read_landing(spark, landing, "json", READINGS_SCHEMA), sink, checkpoint)
    return read_sink(spark, sink, READINGS_SCHEMA)


def dedup_readings(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Keep one row per reading (NULL-equal on the five measured columns) with
    its earliest arrival, and write each reading once.

    The state holds, per reading, its earliest arrival and the first and last
    micro-batch times it was seen in (``current_timestamp()`` is the batch
    time in a stream, fixed on retry). A reading is written only in the batch
    where it first appears (first seen equals last seen); later resends update
    the state but are not written again. Files land in arrival order, so the
    first batch holding a reading also holds its earliest arrival. No reading
    is dropped for lateness, so the state keeps one small row per reading."""
    stream = read_landing(spark, landing, "json", READINGS_SCHEMA).withColumn(
        "seen", F.current_timestamp()
    )
    agg = stream.groupBy(*READING_KEY).agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    write_new = _batch_writer(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen"))
        write_new(fresh.select(*READING_KEY, "arrived_at"), batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    schema = T.StructType(READINGS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(sink).drop("batch_id")


def stream_daily_mean(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Daily patient means kept current as readings land, however late."""
    stream = read_landing(spark, landing, "json", READINGS_SCHEMA)
    agg = stream.groupBy("mrn", "name", day_of().alias("date")).agg(
        F.sum("heartrate").alias("hr_sum"), F.count("heartrate").alias("hr_n")
    )
    keys = ["mrn", "name", "date"]
    update_to_changelog(agg, sink, checkpoint, keys)
    cur = latest_per_key(spark, sink, keys)
    return cur.select(
        "mrn", "name", F.try_divide(F.col("hr_sum"), F.col("hr_n")).alias("avg_heartrate"), "date"
    )


def stream_hourly_device_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Readings and mean heart rate per device and hour of measurement, kept
    current as readings land, late ones included."""
    stream = read_landing(spark, landing, "json", READINGS_SCHEMA)
    agg = stream.groupBy("device_id", F.window("time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("heartrate").alias("hr_sum"),
        F.count("heartrate").alias("hr_n"),
    )
    keys = ["device_id", "window_start"]
    update_to_changelog(agg, sink, checkpoint, keys)
    cur = latest_per_key(spark, sink, keys)
    return cur.select(
        "device_id",
        "window_start",
        "readings",
        F.try_divide(F.col("hr_sum"), F.col("hr_n")).alias("avg_heartrate"),
    )


def stream_watermarked_hourly_mean(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly mean heart rate per device, emitted once per hour after the
    watermark (latest event time seen minus ``lateness``) passes the hour's
    end. Readings later than that are dropped and the hour's state freed, so
    state stays bounded however long the stream runs."""
    stream = read_landing(spark, landing, "json", READINGS_SCHEMA).withWatermark("time", lateness)
    agg = stream.groupBy("device_id", F.window("time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("heartrate").alias("avg_heartrate")
    ).select(
        "device_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "avg_heartrate",
    )
    ingest_to_parquet(agg, sink, checkpoint)
    return read_sink(spark, sink)


def split_future_readings(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, lateness: str = "3 days"
) -> tuple[DataFrame, DataFrame]:
    """Set readings aside whose device time lies after their arrival, and take hourly means of the others.

    A clock that runs ahead would move the watermark and close the hours of all other devices, so its
    readings are parted off before the watermark is set. Both tables keep their own progress.
    Returns ``(future-dated readings, hourly means of closed hours)``."""
    ahead = F.coalesce(F.col("time") > F.col("arrived_at"), F.lit(False))
    stream = read_landing(spark, landing, "json", UNSYNCED_SCHEMA)
    ingest_to_parquet(stream.where(ahead), f"{sink}/future", f"{checkpoint}/future")
    hour = F.window("time", "1 hour").alias("hour")
    means = stream.where(~ahead).withWatermark("time", lateness).groupBy("device_id", hour).agg(F.avg("heartrate").alias("avg_heartrate"))
    means = means.select("device_id", F.col("hour.start").alias("window_start"), "avg_heartrate")
    ingest_to_parquet(means, f"{sink}/hourly", f"{checkpoint}/hourly")
    return read_sink(spark, f"{sink}/future", UNSYNCED_SCHEMA), read_sink(spark, f"{sink}/hourly", means.schema)


def latest_heartrates(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """One row per record number with its latest heart rate, however readings arrive.

    Each micro-batch is merged into the stored rows and written to the other of two folders, so a
    batch that is repeated after a stop starts from the same rows. Stored data grows with the patients. Readings
    of one time count by their first arrival, then the smallest device, then the smallest heart rate."""
    values = ["time", "heartrate", "device_id", "arrived_at"]
    schema = "mrn STRING, time TIMESTAMP, heartrate DOUBLE, device_id INT, arrived_at TIMESTAMP, batch_id BIGINT"
    order = [-F.unix_micros("time"), F.col("arrived_at"), F.col("device_id").isNull(), F.col("device_id"), F.col("heartrate")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("mrn IS NOT NULL AND heartrate IS NOT NULL").select("mrn", *values)
        if batch_id:
            before = batch.sparkSession.read.schema(schema).parquet(f"{sink}/{(batch_id - 1) % 2}")
            rows = rows.unionByName(before.select("mrn", *values))
        best = rows.groupBy("mrn").agg(F.min_by(F.struct(*values), F.struct(*order)).alias("best"))
        best.select("mrn", "best.*", F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{sink}/{batch_id % 2}")

    _run(read_landing(spark, landing, "json", READINGS_SCHEMA).writeStream.foreachBatch(merge), checkpoint)
    # The first batch fills folder 0 alone; later the folder with the higher batch number is current.
    stored = spark.read.schema(schema).option("basePath", sink).parquet(f"{sink}/*")
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).select("mrn", *values)


ACTIVITY_TEXT_COLUMNS = [
    "Loyalty_Number", "Year", "Month", "Flights_Booked", "Flights_with_Companions", "Total_Flights",
    "Distance", "Points_Accumulated", "Points_Redeemed", "Dollar_Cost_Points_Redeemed",
]


def points_value(c: str = "Points_Accumulated"):
    """Points text as a number; NULL, empty and non-numeric text skipped."""
    return parse_double(c)


def stream_activity_totals(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, schema: T.StructType
) -> DataFrame:
    """Running activity rows and points per member and year as CSV files land."""
    stream = read_landing(spark, landing, "csv", schema)
    agg = stream.groupBy("Loyalty_Number", "Year").agg(
        F.count(F.lit(1)).alias("activity_rows"), F.sum(points_value()).alias("points")
    )
    keys = ["Loyalty_Number", "Year"]
    update_to_changelog(agg, sink, checkpoint, keys)
    return latest_per_key(spark, sink, keys)


def stream_payloads(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Parse payload rows as JSON-lines files land: repository rows go to
    ``<sink>/repos`` and bad payloads to ``<sink>/quarantine``, each micro-batch
    into its own ``batch_id`` partition. Returns ``(repos, quarantine)``."""
    repos, bad = f"{sink}/repos", f"{sink}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_payloads(batch).cache()
        try:
            _batch_writer(repos)(good_rows(classified), batch_id)
            _batch_writer(bad)(quarantined(classified), batch_id)
        finally:
            classified.unpersist()

    stream = read_landing(spark, landing, "json", RAW_PAYLOAD_SCHEMA)
    _run(stream.writeStream.foreachBatch(write), checkpoint)
    # Declared schemas also read a sink that no batch has filled.
    return (
        spark.read.schema(f"fetch_id BIGINT, {REPO_SCHEMA.toDDL()}").parquet(repos).drop("batch_id"),
        spark.read.schema("fetch_id BIGINT, http_status INT, reason STRING").parquet(bad).drop("batch_id"),
    )
