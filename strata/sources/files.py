"""Header CSV and plain file helpers.

Raw CSV is read with its header and no type inference, so every column is text,
exactly as the files hold it. Quoting options are set on both sides so that
fields holding commas, quotes or line breaks survive a write and a re-read.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stands for quoted empty text while a file is read, which would else come back as NULL.
EMPTY = "\x02empty\x03"
# Quoted fields may hold line breaks; such files are read whole per task.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "emptyValue": EMPTY}
MAX_ROWS_PER_FILE = 500_000


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the mark for quoted empty text back into empty text."""
    return df.select(
        *(F.when(F.col(f"`{c}`") == EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes)
    )


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable STRING columns with the given names, in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_header_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read header CSV as text; with ``schema`` the names and order are fixed.

    Quoted empty text stays empty; a field without anything is NULL. Files without line
    breaks inside fields are read by many tasks each with ``line_breaks=False``.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return restore_empty_text(reader.csv(path))


def read_header(uri: str) -> list[str]:
    """The first record of a CSV file, which may be compressed; empty for an empty file."""
    local = re.sub(r"^file:/+", "/", uri)
    system, path = (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with system.open_input_stream(path) as raw, io.TextIOWrapper(raw, "utf-8-sig", newline="") as text:
        return next(csv.reader(text), [])


def csv_layouts(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by their header. Tasks read the headers, and no more than those.

    A header that repeats a name raises. Empty files are left out."""

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            yield pa.RecordBatch.from_pydict({"path": paths, "header": pa.array([read_header(p) for p in paths], pa.list_(pa.string()))})

    files = spark.read.format("binaryFile").load(folder).select("path")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, header in files.mapInArrow(headers, "path string, header array<string>").toLocalIterator():
        if repeated := sorted({name for name in header if header.count(name) > 1}):
            raise ValueError(f"{path} repeats the columns {repeated}")
        if header:
            layouts.setdefault(tuple(header), []).append(path)
    return layouts


def read_csv_by_name(
    spark: SparkSession, layouts: dict[tuple[str, ...], list[str]], columns: list[str], line_breaks: bool = True
) -> DataFrame:
    """Read files whose columns differ in order and number, as :func:`csv_layouts` found them.

    Every value goes to the column that its own file's header names. A column that a file
    lacks is NULL in its rows, and those that ``columns`` doesn't name are left out.
    """
    parts = []
    for header, paths in layouts.items():
        by_place = read_header_csv(spark, paths, text_schema([f"c{i}" for i in range(len(header))]), line_breaks)
        parts.append(by_place.select(*(
            (F.col(f"c{header.index(c)}") if c in header else F.lit(None).cast("string")).alias(c) for c in columns
        )))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], text_schema(columns))


def write_header_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV, replacing the folder's contents by default.

    Files hold a bounded number of rows, since a file with line breaks is read by one task.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(path)


def normalize_headers(df: DataFrame, old: str = " ", new: str = "_") -> DataFrame:
    """Replace ``old`` with ``new`` in every column name; fail on a name collision."""
    names = [c.replace(old, new) for c in df.columns]
    seen: dict[str, str] = {}
    for original, renamed in zip(df.columns, names):
        if renamed in seen:
            raise ValueError(
                f"columns {seen[renamed]!r} and {original!r} both become {renamed!r}"
            )
        seen[renamed] = original
    return df.toDF(*names)
