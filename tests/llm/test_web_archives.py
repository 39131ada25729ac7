"""Archives survive the round trip, and every record can be read alone."""

import gzip
import io
import json
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from strata.llm import web_archives as archives
from strata.session import work_dir

LONG = "<p>é</p>" * 200
PAGES = [
    (1, "http://a.example/ü x", LONG), (2, "http://a.example/2\r\nX: y", LONG), (2, None, LONG), (3, "u", "short"), (4, "u", "short"),
    (5, "u", None), (6, "u", ""), (None, "u", LONG), (8, "u", "WARC/1.1\r\n\r\n\r\n" * 100), (9, "u", "x" * 3_000_000),
]


def test_pages_survive_the_round_trip(spark):
    df = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string").coalesce(1)
    streams = archives.write_archives(archives.with_originals(df), work_dir(spark, "streams"))
    normal = archives.normalise_archives(streams, work_dir(spark, "records"))
    index = archives.read_index(normal)
    found = archives.read_records(index).collect()
    assert len(found) == len(PAGES)
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    for row in found:
        whole = html[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(whole), sha1(whole).hexdigest())
        revisit = row.page_id in (1, None)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == whole
    one = archives.read_records(index.where(F.col("record_id") == "<urn:page:8>")).collect()
    assert [bytes(r.payload) for r in one] == [html[8]]


def test_each_record_is_a_gzip_member():
    first, second = (archives.record({"page_id": k, "url": "u", "payload": b"p" * k, "refers_to": None}, "d") for k in (3, 2_000_000))
    target, index = io.BytesIO(), io.BytesIO()
    assert archives.split_stream(io.BytesIO(first + b"\r\n" + second), target, index, "n") == 2
    _, offset, length, *_ = json.loads(index.getvalue().splitlines()[1])
    assert gzip.decompress(target.getvalue()[offset : offset + length]) == second
    with pytest.raises(EOFError):
        archives.split_stream(io.BytesIO(first[:-9]), io.BytesIO(), io.BytesIO(), "n")


def test_no_pages_give_no_archives(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    streams = archives.write_archives(archives.with_originals(df), work_dir(spark, "streams"))
    normal = archives.normalise_archives(streams, work_dir(spark, "records"))
    assert streams.count() == 0 and archives.read_records(archives.read_index(normal)).count() == 0
