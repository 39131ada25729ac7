import datetime as dt

from pyspark.sql import functions as F

from helpers import rows
from strata.sources.files import text_schema, write_header_csv
from strata.session import work_dir
from strata.streaming import jobs


def test_streamed_payloads_have_the_declared_columns(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    # Made-up fetches: one listing and one error.
    t = dt.datetime(2020, 1, 1)
    fetches = [(1, "o", t, 200, '[{"name": "a"}]'), (2, "o", t, 404, "{}")]
    spark.createDataFrame(fetches, jobs.RAW_PAYLOAD_SCHEMA).write.option("timestampFormat", jobs.JSON_TIMESTAMP_FORMAT).json(f"{landing}/a")
    repos, bad = jobs.stream_payloads(spark, f"{landing}/*", sink, ckpt)
    assert repos.columns == ["fetch_id", *jobs.REPO_SCHEMA.names] and repos.count() == 1
    assert bad.columns == ["fetch_id", "http_status", "reason"] and bad.count() == 1


def test_file_ingest_resumes_and_counts_each_file_once(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    schema = text_schema(["k", "v"])
    write_header_csv(spark.createDataFrame([("1", "a"), ("1", "a")], schema), f"{landing}/f1")
    jobs.ingest_to_parquet(jobs.read_landing(spark, f"{landing}/*", "csv", schema), sink, ckpt)
    jobs.ingest_to_parquet(jobs.read_landing(spark, f"{landing}/*", "csv", schema), sink, ckpt)
    assert jobs.read_sink(spark, sink, schema).count() == 2
    write_header_csv(spark.createDataFrame([("2", None)], schema), f"{landing}/f2")
    jobs.ingest_to_parquet(jobs.read_landing(spark, f"{landing}/*", "csv", schema), sink, ckpt)
    assert rows(jobs.read_sink(spark, sink, schema), "k", "v") == [("1", "a"), ("1", "a"), ("2", None)]


def test_stream_daily_mean_keeps_state_across_restarts(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    t = dt.datetime(2020, 1, 1, 10)
    late = dt.datetime(2020, 1, 1, 23)

    def land(i, recs):
        spark.createDataFrame(recs, jobs.READINGS_SCHEMA).coalesce(1).write.option(
            "timestampFormat", jobs.JSON_TIMESTAMP_FORMAT
        ).json(f"{landing}/a{i}")

    land(0, [(1, "m", "n", t, 60.0, t), (1, "m", "n", t, 60.0, t)])
    jobs.stream_daily_mean(spark, f"{landing}/*", sink, ckpt)
    land(1, [(1, "m", "n", late, 90.0, late + dt.timedelta(days=2)), (2, "m", "n", t, None, t)])
    out = jobs.stream_daily_mean(spark, f"{landing}/*", sink, ckpt)
    assert rows(out, "mrn", "avg_heartrate") == [("m", 70.0)]
    dedup = jobs.dedup_readings(spark, f"{landing}/*", work_dir(spark, "d"), work_dir(spark, "dc"))
    assert dedup.count() == 3
    assert dedup.where(F.col("heartrate").isNull()).count() == 1


def test_watermark_closes_hours_and_drops_too_late(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    h = dt.datetime(2020, 1, 1, 10, 5)

    def land(i, recs):
        spark.createDataFrame(recs, jobs.READINGS_SCHEMA).coalesce(1).write.option(
            "timestampFormat", jobs.JSON_TIMESTAMP_FORMAT
        ).json(f"{landing}/a{i}")

    land(0, [(1, "m", "n", h, 60.0, h), (1, "m", "n", h, 80.0, h)])
    jobs.stream_watermarked_hourly_mean(spark, f"{landing}/*", sink, ckpt, lateness="1 hour")
    later = h + dt.timedelta(hours=5)
    land(1, [(1, "m", "n", later, 50.0, later)])
    jobs.stream_watermarked_hourly_mean(spark, f"{landing}/*", sink, ckpt, lateness="1 hour")
    land(2, [(1, "m", "n", h, 100.0, later)])  # arrives after its hour closed
    out = jobs.stream_watermarked_hourly_mean(spark, f"{landing}/*", sink, ckpt, lateness="1 hour")
    got = [(r.window_start, r.readings, r.avg_heartrate) for r in out.collect()]
    assert got == [(dt.datetime(2020, 1, 1, 10), 2, 70.0)]


def test_dedup_writes_each_reading_once(spark):
    landing, sink, ckpt = (work_dir(spark, n) for n in ("land", "sink", "ckpt"))
    t = dt.datetime(2020, 1, 1, 10)

    def land(i, recs):
        spark.createDataFrame(recs, jobs.READINGS_SCHEMA).coalesce(1).write.option(
            "timestampFormat", jobs.JSON_TIMESTAMP_FORMAT
        ).json(f"{landing}/a{i}")

    land(0, [(1, None, "n", t, 60.0, t + dt.timedelta(minutes=2)), (1, None, "n", t, 60.0, t + dt.timedelta(minutes=1))])
    jobs.dedup_readings(spark, f"{landing}/*", sink, ckpt)
    land(1, [(1, None, "n", t, 60.0, t + dt.timedelta(days=1)), (2, "m", "n", t, 70.0, t)])
    out = jobs.dedup_readings(spark, f"{landing}/*", sink, ckpt)
    got = rows(out, "device_id", "arrived_at")
    assert got == [(1, t + dt.timedelta(minutes=1)), (2, t)]
    assert jobs.dedup_readings(spark, f"{landing}/*", sink, ckpt).count() == 2
