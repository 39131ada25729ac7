"""WARC archives of web pages that can be read record by record.

Crawlers often write an archive as one gzip stream, which can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip member of its own
and lists the members' offsets in an index beside the archive. Readers then take
any records out of any archive without the rest.

Tasks write files under names of their own and report those that they finished, so files
of a lost or repeated task are never read.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.shared_files import located
from strata.session import read_table, stored, work_dir

ARCHIVE_BYTES = 256 << 20  # of records before compression, after which a task starts its next archive
PIECE = 1 << 20
LEVEL = 1
LEAST_SHARED = 1000  # bytes of a payload that is worth a reference instead of a copy
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, records long"
INDEX = "archive string, offset long, length long, record_type string, record_id string, target string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def page_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record(page: dict, date: str) -> bytes:
    """A response, or where ``refers_to`` names another page, a revisit without the payload."""
    payload, original = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        head |= {"WARC-Refers-To": record_id(original), "WARC-Profile": PROFILE}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head.items())]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or response's head, names in lower case."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def split_stream(source: io.BufferedIOBase, target: io.IOBase, index: io.IOBase, name: str) -> int:
    """Rewrite a stream of records, one gzip member each, and write where they lie. Returns their number.

    Holds no more than a piece of a record at a time. A stream that ends within a record raises ``EOFError``.
    """
    offset = count = 0
    while True:
        lines = [source.readline()]
        while lines[-1].strip():
            lines.append(source.readline())
        if len(lines) == 1:
            if not lines[0]:
                return count
            continue  # blank lines between records
        head = b"".join(lines)
        about = fields(head)
        member = zlib.compressobj(LEVEL, wbits=31)
        length = target.write(member.compress(head))
        left = int(about["content-length"]) + 4
        while left:
            piece = source.read(min(left, PIECE))
            if not piece:
                raise EOFError(f"{name} ends within a record")
            left -= len(piece)
            length += target.write(member.compress(piece))
        length += target.write(member.flush())
        row = [name, offset, length, about["warc-type"], about.get("warc-record-id"), about.get("warc-target-uri")]
        index.write(json.dumps(row).encode() + b"\n")
        offset, count = offset + length, count + 1


def with_originals(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload`` and ``refers_to``.

    Of pages with equal payloads of ``least`` bytes or more, those with the largest
    ``page_id`` stand for the rest, which refer to it. Only payloads that occur again are looked up.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.when(F.octet_length("payload") >= least, F.sha1("payload")))
    shared = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    rows = rows.join(shared.where("copies > 1").drop("copies"), "digest", "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("original")), F.col("original"))
    return rows.select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url``, ``payload`` and ``refers_to`` as records of archives that are one gzip stream each.

    Returns the archives. Rows without an id get a random record id; an empty table gives no archive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(folder)
        system.create_dir(base, recursive=True)
        rows = (row for batch in batches for part in slices(batch, "payload") for row in part.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with system.open_output_stream(f"{base}/{name}", compression=None) as file, gzip.GzipFile("", "wb", LEVEL, file, 0) as stream:
                while row is not None and size < ARCHIVE_BYTES:
                    size += stream.write(record(row, date))
                    count, row = count + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return stored(pages.mapInArrow(run, ARCHIVES), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with a gzip member for every record and an index beside it, into ``folder``.

    Takes archives with one member for all records, one for each, or anything between. Returns the new archives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(folder)
        system.create_dir(base, recursive=True)
        for old in (a for batch in batches for a in batch.column("archive").to_pylist()):
            name = f"{uuid.uuid4().hex}.warc.gz"
            source_system, path = located(old)
            with (
                source_system.open_input_stream(path, compression=None) as file,
                io.BufferedReader(gzip.GzipFile(fileobj=file), PIECE) as source,
                system.open_output_stream(f"{base}/{name}", compression=None) as target,
                system.open_output_stream(f"{base}/{name}.index", compression=None) as index,
            ):
                count = split_stream(source, target, index, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    each = archives.select("archive").repartitionByRange(max(1, archives.count()), "archive")
    return stored(each.mapInArrow(run, ARCHIVES), "normal-archives")


def read_index(archives: DataFrame) -> DataFrame:
    """Where each record of normalised archives lies, with its type, id and target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in INDEX.split(", ")]
        for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
            system, path = located(f"{archive}.index")
            with io.BufferedReader(system.open_input_stream(path, compression=None)) as lines:
                while some := lines.readlines(PIECE):
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*map(json.loads, some))], names)

    return archives.select("archive").repartitionByRange(max(1, archives.count()), "archive").mapInArrow(run, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The records at the places that ``index`` lists, each read by itself.

    A revisit has no payload, but the size and digest of the one that it refers to. A response whose payload
    doesn't match its digest raises ``ValueError``.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def parsed(data: bytes) -> tuple:
        head, block = data.split(b"\r\n\r\n", 1)
        about = fields(head)
        http, payload = block[: int(about["content-length"])].split(b"\r\n\r\n", 1)
        digest = base64.b32decode(about["warc-payload-digest"].removeprefix("sha1:")).hex()
        original = page_of(about.get("warc-refers-to"))
        if about["warc-type"] == "response" and sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {about['warc-record-id']} is damaged")
        size = int(fields(http)["content-length"])
        return page_of(about["warc-record-id"]), about["warc-target-uri"] or None, about["warc-type"], original, size, digest, payload if original is None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        opened, file, rows, held = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != opened:
                    if file:
                        file.close()
                    system, path = located(archive)
                    opened, file = archive, system.open_input_file(path)
                rows.append(parsed(zlib.decompress(file.read_at(length, offset), 31)))
                held += rows[-1][4]
                if held > PIECE:
                    yield batch_of(rows)
                    rows, held = [], 0
        if file:
            file.close()
        if rows:
            yield batch_of(rows)

    return index.select("archive", "offset", "length").mapInArrow(run, RECORDS)


def page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as whole-file streams, normalise the archives and read every record back."""
    pages = with_originals(read_table(spark, source_dir, "pages"))
    archives = write_archives(pages, work_dir(spark, "warc-streams"))
    normal = normalise_archives(archives, work_dir(spark, "warc-records"))
    return read_records(read_index(normal)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
