"""Merging the change log of a streaming aggregation, on small made-up rows."""

import pytest

from helpers import rows
from strata.session import work_dir
from strata.streaming import jobs


def write_batches(spark, sink, batches, first=0):
    for number, batch in enumerate(batches, first):
        jobs._batch_writer(sink)(spark.createDataFrame(batch, "k string, n int"), number)


def test_readers_take_merged_rows_and_newer_batches_only(spark):
    sink = work_dir(spark, "changes")
    write_batches(spark, sink, [[("a", 1), (None, 1)], [("a", 2), ("b", None)]])
    now = lambda: rows(jobs.latest_per_key(spark, sink, ["k"]), "k", "n")
    before = now()
    jobs.merge_changelog(spark, sink, ["k"])
    assert now() == before
    # A merged batch isn't read again, even where it differs now.
    write_batches(spark, sink, [[("wrong", 9)]])
    assert now() == before
    write_batches(spark, sink, [[("b", 5), ("c", 6)]], first=2)
    after = now()
    assert ("a", 2) in after and ("b", 5) in after and ("c", 6) in after and len(after) == 4
    jobs.merge_changelog(spark, sink, ["k"])
    jobs.merge_changelog(spark, sink, ["k"])
    assert now() == after and jobs.read_changelog(spark, sink).count() == 4


def test_stopped_merge_changes_nothing(spark, monkeypatch):
    sink = work_dir(spark, "changes")
    write_batches(spark, sink, [[("a", 1)], [("a", 2)]])
    spark.createDataFrame([("half", 1, 1)], "k string, n int, batch_id long").write.parquet(f"{sink}/_merged/unmarked")
    assert rows(jobs.latest_per_key(spark, sink, ["k"]), "k", "n") == [("a", 2)]


@pytest.mark.parametrize("every", [1, 2])
def test_stream_merges_as_it_goes(spark, monkeypatch, every):
    monkeypatch.setattr(jobs, "MERGE_EVERY", every)
    landing, sink, checkpoint = (work_dir(spark, n) for n in ("landing", "sink", "checkpoint"))
    for part in range(4):
        spark.createDataFrame([("x", part), (f"y{part}", 1)], "k string, n int").coalesce(1).write.mode("append").parquet(landing)
        totals = spark.readStream.schema("k string, n int").parquet(landing).groupBy("k").sum("n").toDF("k", "n")
        jobs.update_to_changelog(totals, sink, checkpoint, ["k"])
        assert ("x", sum(range(part + 1))) in rows(jobs.latest_per_key(spark, sink, ["k"]), "k", "n")
    assert jobs.latest_per_key(spark, sink, ["k"]).count() == 5
    assert spark.read.parquet(f"{sink}/_merged/marks").count() >= 1
