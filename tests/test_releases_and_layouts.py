"""Releases of movie tables, and CSV files that differ in their columns, on small made-up rows."""

import gzip
from pathlib import Path

import pytest

from helpers import rows
from strata.plans import release
from strata.plans.loyalty import HISTORY_COLUMNS, load_member_files
from strata.plans.movies import RAW_COLUMNS
from strata.session import fresh_schema, work_dir
from strata.sources.files import csv_layouts, read_csv_by_name


def folder_of(spark, **files):
    """A new folder with the given texts as CSV files."""
    folder = Path(work_dir(spark, "made_csv").removeprefix("file:"))
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, newline="")
    return str(folder)


def movie_file(titles, columns=RAW_COLUMNS, **values):
    values = {"year": "1999", "budget": "5", "Short": "1"} | values
    lines = [",".join(f'"{t}"' if c == "title" else values.get(c, "0") for c in columns) for t in titles]
    return "\n".join([",".join(columns), *lines]) + "\n"


def titles(spark, schema):
    return [r.title for r in spark.table(f"{schema}.silver").orderBy("title").collect()]


def test_values_follow_their_own_header(spark):
    folder = folder_of(spark, a='﻿x,"y\nz",w\n1,2, 3 \n', b='"y\nz",x\n"",5\n"li\nne",\n', empty="", only_header="x\n")
    with gzip.open(f"{folder}/c.csv.gz", "wt") as file:
        file.write("other,x\n8,9\n")
    found = read_csv_by_name(spark, csv_layouts(spark, folder), ["x", "y\nz", "w"])
    assert rows(found, *found.columns) == [(None, "li\nne", None), ("1", "2", " 3 "), ("5", "", None), ("9", None, None)]


def test_repeated_header_stops_the_load(spark):
    table = f"{fresh_schema(spark, 'members')}.bronze"
    good = ",".join(HISTORY_COLUMNS[::-1]) + "\n" + ",".join(HISTORY_COLUMNS[::-1]) + "\n"
    with pytest.raises(ValueError, match="repeats the columns"):
        load_member_files(spark, folder_of(spark, a=good, b="CLV,City,CLV\n1,2,3\n"), table)
    assert not spark.catalog.tableExists(table)
    assert load_member_files(spark, folder_of(spark, a=good), table).first().asDict() == {c: c for c in HISTORY_COLUMNS}


def test_release_is_all_or_none(spark, monkeypatch):
    staging, production = fresh_schema(spark, "staging"), fresh_schema(spark, "prod")
    run = lambda folder, **how: {r.table_name: (r.outcome, r.prod_rows) for r in release.release_movies(spark, folder, staging, production, **how).collect()}
    assert set(run(folder_of(spark, a=movie_file("ab", RAW_COLUMNS[:-1]))).values()) == {("REFUSED", 0)}
    assert run(folder_of(spark, a=movie_file("ab"), b=movie_file("c", RAW_COLUMNS[::-1])))["silver"] == ("RELEASED", 3)
    reader = spark.table(f"{production}.silver")

    # One of two files lacks a column, and a line break inside quotes is denied: both are refused.
    mixed = folder_of(spark, a=movie_file("xyz"), b=movie_file("w", RAW_COLUMNS[1:]))
    assert run(mixed)["silver"] == ("REFUSED", 3)
    broken = folder_of(spark, a=movie_file(["line\nbreak"]))
    assert run(broken, line_breaks=False)["silver"] == ("REFUSED", 3)
    assert titles(spark, production) == ["a", "b", "c"]

    # The second table can't be moved: the release stops midway.
    moved = []

    def stop_at_second(spark, source, target):
        if moved:
            raise OSError("stopped for the test")
        moved.append(target)
        point(spark, source, target)

    point = release.point_table
    monkeypatch.setattr(release, "point_table", stop_at_second)
    with pytest.raises(OSError):
        run(folder_of(spark, a=movie_file("pq")))
    monkeypatch.setattr(release, "point_table", point)
    assert titles(spark, production) == ["a", "b", "c"]

    # Even a run that is refused itself completes it, and earlier readers keep their rows.
    assert run(mixed) == {"bronze": ("REFUSED", 2), "silver": ("REFUSED", 2), "average_budget": ("REFUSED", 1), "movies_made": ("REFUSED", 1)}
    assert titles(spark, production) == ["p", "q"]
    assert sorted(r.title for r in reader.collect()) == ["a", "b", "c"]
    assert run(broken)["silver"] == ("RELEASED", 1)
