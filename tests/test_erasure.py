"""Erasure of patients, on readings made up for the test."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helpers import rows
from strata.operators.protection import daily_mean
from strata.plans import erasure
from strata.session import fresh_schema, work_dir

START = datetime(2020, 3, 1)


@pytest.fixture
def stored(spark):
    """Two tables in which patient 17 has days alone, with others, and a reading without a time."""
    made = [(m, f"n{m}", START + timedelta(hours=h), float(h)) for m, hours in {"17": (1, 30, 80), "8": (2, 2, 50), "017": (3,)}.items() for h in hours]
    made += [(None, "n", START, 5.0), ("17", "n17", None, 1.0), ("8", "n8", None, 1.0), ("27", "n27", START + timedelta(days=9, microseconds=-1), 1.0)]
    readings = spark.createDataFrame(made, "mrn string, name string, time timestamp, heartrate double")
    schema = fresh_schema(spark, "ward")
    erasure.store_by_day(readings, "time", f"{schema}.readings")
    erasure.store_by_day(daily_mean(readings), "date", f"{schema}.means")
    return f"{schema}.readings", f"{schema}.means"


def files(spark, *tables):
    folders = [Path(erasure.table_location(spark, t).removeprefix("file:")) for t in tables]
    return {p: p.stat().st_mtime_ns for f in folders for p in f.rglob("*") if p.name.endswith(".parquet") and not p.name.startswith(".")}


def contents(spark, tables):
    spark.catalog.clearCache()
    return [rows(spark.table(t), *spark.table(t).columns) for t in tables]


def test_erased_patients_leave_no_trace(spark, stored):
    before, old_files = contents(spark, stored), files(spark, *stored)
    gone = spark.createDataFrame([("17",), ("17",), ("27",), (None,), ("never",)], "mrn string")
    work = work_dir(spark, "erasure")
    found = erasure.erase_patients(*stored, gone, work).orderBy("day").collect()
    assert [((r.day - START).days, *r[1:]) for r in found] == [(0, 1, 4, 1, 3), (1, 1, 0, 1, 0), (3, 1, 0, 1, 0), (8, 1, 0, 1, 0)]
    after = contents(spark, stored)
    assert after == [[r for r in table if r[0] not in ("17", "27")] for table in before]
    kept_files = files(spark, *stored)
    assert all(not {"17", "27"} & set(pq.ParquetFile(p).read(["mrn"])["mrn"].to_pylist()) for p in kept_files)
    assert all("17" not in pq.ParquetFile(p).read()["mrn"].to_pylist() for p in Path(work.removeprefix("file:")).rglob("kept/*.parquet"))
    # The day on which nobody was erased keeps its files.
    untouched = {p: t for p, t in old_files.items() if "day=2020-03-03" in str(p)}
    assert untouched and untouched.items() <= kept_files.items()
    assert erasure.erase_patients(*stored, gone, work_dir(spark, "erasure")).count() == 0
    assert files(spark, *stored) == kept_files


def test_stopped_erasure_goes_on(spark, stored, monkeypatch):
    before, work = contents(spark, stored), work_dir(spark, "erasure")
    gone = spark.createDataFrame([("17",)], "mrn string")

    def stop(table, kept, emptied):
        """Loses the files of a day that has rows to keep, as a stop in the midst of a replacement can."""
        for path in files(spark, table):
            if "day=2020-03-01" in str(path):
                path.unlink()
        raise RuntimeError("stopped")

    for step in (stop, erasure.replace_days):
        monkeypatch.setattr(erasure, "replace_days", step)
        if step is stop:
            with pytest.raises(RuntimeError, match="stopped"):
                erasure.erase_patients(*stored, gone, work)
    assert erasure.erase_patients(*stored, gone, work).count() == 3
    assert contents(spark, stored) == [[r for r in table if r[0] != "17"] for table in before]
