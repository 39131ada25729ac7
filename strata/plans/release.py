"""Releases: several tables replaced together, checked first, with readers left undisturbed.

New rows go to fresh folders, which tables of a staging schema show. A release then points
the production tables at those folders. That is one change of the catalog for each table, so
a reader gets its old or its new rows, whole. Folders of earlier releases stay, since queries
may still read them; drop them when none does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.plans.movies import RAW_COLUMNS, avg_budget_by_year, clean_movies, movies_made_by_year
from strata.plans.tables import (
    describe_detail,
    expose_external,
    partition_columns,
    point_table,
    set_table_metadata,
    table_properties,
)
from strata.sources.files import csv_layouts, read_csv_by_name

MOVIE_TABLES = ("bronze", "silver", "average_budget", "movies_made")
STATE = "release_state"


def stage_table(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` to the new ``folder`` and let external table ``table`` show it."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        if (describe_detail(spark, table).get("Type") or "").upper() != "EXTERNAL":
            raise ValueError(f"{table} is not an external table")
        spark.sql(f"DROP TABLE {table}")
    df.write.parquet(folder)
    return spark.catalog.createTable(table, path=folder, source="parquet")


def finish_release(spark: SparkSession, staging: str, production: str, names: tuple[str, ...]) -> None:
    """Point the production tables at approved staging tables; does nothing when none wait.

    A release that stopped midway is completed by calling this again."""
    last = f"{staging}.{names[-1]}"
    if not spark.catalog.tableExists(last) or table_properties(spark, last).get(STATE) != "approved":
        return
    for name in names:
        source, target = f"{staging}.{name}", f"{production}.{name}"
        if spark.catalog.tableExists(target):
            point_table(spark, source, target)
        else:
            expose_external(spark, source, target)
    set_table_metadata(spark, last, properties={STATE: "released"})


def approve_release(spark: SparkSession, staging: str, production: str, names: tuple[str, ...]) -> None:
    """Release the staging tables, all or none: whatever could refuse one is tested before the first moves."""
    for name in names:
        source, target = f"{staging}.{name}", f"{production}.{name}"
        if spark.catalog.tableExists(target):
            if (describe_detail(spark, target).get("Type") or "").upper() != "EXTERNAL" or partition_columns(spark, target):
                raise ValueError(f"{target} is not an external table without partitions")
            if spark.table(target).dtypes != spark.table(source).dtypes:
                raise ValueError(f"{source} has other columns than {target}")
    set_table_metadata(spark, f"{staging}.{names[-1]}", properties={STATE: "approved"})
    finish_release(spark, staging, production, names)


def release_movies(
    spark: SparkSession, source: str, staging: str, production: str, line_breaks: bool = True
) -> DataFrame:
    """Build the movie tables from a folder of header CSV files and release all of them or none.

    The release is refused, and production stays as it was, when a file lacks one of the raw
    columns or bronze doesn't hold one row per CSV record. Columns may come in any order. With
    ``line_breaks=False`` many tasks share a large file; the records are counted with line
    breaks inside quotes in mind all the same, so a file that has some is refused. A release
    that an earlier run left half done is completed first.

    Returns ``(table_name, outcome, prod_rows)``, with the rows of each production table after it.
    """
    finish_release(spark, staging, production, MOVIE_TABLES)
    layouts = csv_layouts(spark, source)
    outcome = "REFUSED"
    if layouts and all(set(RAW_COLUMNS) <= set(header) for header in layouts):
        home = f"{spark.catalog.getDatabase(production).locationUri.rstrip('/')}/release-{uuid.uuid4().hex}"
        stage = lambda name, df: stage_table(df, f"{staging}.{name}", f"{home}/{name}")
        bronze = stage("bronze", read_csv_by_name(spark, layouts, RAW_COLUMNS, line_breaks))
        if bronze.count() == read_csv_by_name(spark, layouts, RAW_COLUMNS[:1]).count():
            silver = stage("silver", clean_movies(bronze))
            stage("average_budget", avg_budget_by_year(silver))
            stage("movies_made", movies_made_by_year(silver))
            approve_release(spark, staging, production, MOVIE_TABLES)
            outcome = "RELEASED"
    held = lambda table: spark.table(table).count() if spark.catalog.tableExists(table) else 0
    results = [(name, outcome, held(f"{production}.{name}")) for name in MOVIE_TABLES]
    return spark.createDataFrame(results, "table_name string, outcome string, prod_rows bigint")
