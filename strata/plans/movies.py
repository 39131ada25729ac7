"""Movie list: raw CSV to bronze, cleaned silver and yearly gold tables.

Each tier is written as a table and the next tier reads that table, so silver
and gold read columnar Parquet with only the columns they use, never the CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import default_if_null, flag, int_or_sentinel, parse_double, parse_int
from strata.operators.quality import enforce_expectations, expectation_report, observe_expectations, observed_report
from strata.plans.tables import replace_table
from strata.session import fresh_schema, read_table
from strata.sources.files import read_header_csv, text_schema

# The 25 raw columns of the movie CSV, in file order.
RAW_COLUMNS = (
    ["_c0", "title", "year", "length", "budget", "rating", "votes"]
    + [f"r{i}" for i in range(1, 11)]
    + ["mpaa", "Action", "Animation", "Comedy", "Drama", "Documentary", "Romance", "Short"]
)
RAW_SCHEMA = text_schema(RAW_COLUMNS)

# Ratings accepted by the data-quality rule, exact text.
VALID_MPAA = ["NR", "G", "PG", "PG-13", "R", "NC-17"]
EXPECTATIONS = {"valid_mpaa_rating": "mpaa IN (" + ", ".join(f"'{r}'" for r in VALID_MPAA) + ")"}


def _typed(raw: DataFrame) -> dict:
    return {
        "idx": F.col("_c0"),
        "title": F.col("title"),
        "year": parse_int("year"),
        "length": parse_int("length"),
        "budget": int_or_sentinel("budget"),
        "rating": parse_double("rating"),
        "votes": parse_int("votes"),
        "mpaa": default_if_null("mpaa", "NR"),
        **{g: flag(g) for g in ["Action", "Comedy", "Drama", "Documentary", "Romance", "Short"]},
    }


SILVER_COLUMNS = [
    "idx", "title", "year", "length", "budget", "rating", "votes", "mpaa",
    "Action", "Comedy", "Drama", "Documentary", "Romance", "Short",
]
CHECKED_SILVER_COLUMNS = [
    "year", "title", "length", "budget", "rating", "votes", "mpaa",
    "Action", "Drama", "Documentary", "Romance", "Short",
]


def clean_movies(raw: DataFrame) -> DataFrame:
    """The 14-column silver rows: typed, 'NA' budgets as 0, NULL mpaa as 'NR'."""
    t = _typed(raw)
    return raw.select(*[t[c].alias(c) for c in SILVER_COLUMNS])


def clean_movies_checked(raw: DataFrame) -> DataFrame:
    """The 12-column silver rows of the declared-dataset variant."""
    t = _typed(raw)
    return raw.select(*[t[c].alias(c) for c in CHECKED_SILVER_COLUMNS])


def avg_budget_by_year(silver: DataFrame) -> DataFrame:
    """Mean budget per year over movies with a positive budget."""
    return (
        silver.where(F.col("budget") > 0)
        .groupBy("year")
        .agg(F.avg("budget").alias("average_budget"))
    )


def movies_made_by_year(silver: DataFrame) -> DataFrame:
    """Movies per year; the NULL-year group counts 0 (COUNT skips NULL)."""
    return silver.groupBy("year").agg(F.count("year").alias("movies_made"))


def year_sum_by_year(silver: DataFrame) -> DataFrame:
    """Sum of the year column per year, as a 64-bit integer."""
    return silver.groupBy("year").agg(F.sum("year").cast("bigint").alias("year_sum"))


def rating_expectations(silver: DataFrame) -> DataFrame:
    """``(expectation, passed, failed)`` for the rating rule over silver rows."""
    return expectation_report(silver, EXPECTATIONS)


def build_movies_medallion(spark: SparkSession, source: str, schema: str, line_breaks: bool = True) -> DataFrame:
    """Bronze, 14-column silver and two gold tables in ``schema``.

    ``source`` is a folder (or glob) of header CSV files; ``line_breaks=False`` lets many
    tasks share a large file without line breaks inside fields. A rerun replaces all
    four tables. Returns the silver table."""
    raw = read_header_csv(spark, source, RAW_SCHEMA, line_breaks)
    replace_table(raw, f"{schema}.movies_bronze", "Raw movie rows as text", {"quality": "bronze"})
    silver = replace_table(
        clean_movies(spark.table(f"{schema}.movies_bronze")),
        f"{schema}.movies_silver",
        "Typed and cleaned movies",
        {"quality": "silver"},
    )
    replace_table(
        avg_budget_by_year(silver), f"{schema}.movies_avg_budget", "Mean budget per year", {"quality": "gold"}
    )
    replace_table(
        movies_made_by_year(silver), f"{schema}.movies_made", "Movies made per year", {"quality": "gold"}
    )
    return spark.table(f"{schema}.movies_silver")


def build_movies_medallion_checked(
    spark: SparkSession, source: str, schema: str, line_breaks: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Declared-dataset variant: 12-column silver, a comment on every table and
    the rating expectation counted while silver is written (failing rows stay).

    Returns ``(silver table, expectation report)``; the report is also stored
    as ``movies_expectations``."""
    raw = read_header_csv(spark, source, RAW_SCHEMA, line_breaks)
    replace_table(raw, f"{schema}.movies_bronze", "Raw movie rows as text", {"quality": "bronze"})
    silver_rows, obs = observe_expectations(
        clean_movies_checked(spark.table(f"{schema}.movies_bronze")), EXPECTATIONS, "movies_silver"
    )
    silver = replace_table(
        silver_rows, f"{schema}.movies_silver", "Typed movies with the rating expectation", {"quality": "silver"}
    )
    report = replace_table(
        observed_report(spark, obs, EXPECTATIONS),
        f"{schema}.movies_expectations",
        "Pass and fail counts of silver expectations",
        {"quality": "report"},
    )
    replace_table(
        avg_budget_by_year(silver), f"{schema}.movies_avg_budget", "Mean budget per year", {"quality": "gold"}
    )
    replace_table(
        movies_made_by_year(silver), f"{schema}.movies_made", "Movies made per year (a count)", {"quality": "gold"}
    )
    return spark.table(f"{schema}.movies_silver"), report


def silver_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows straight from the raw movie table in a folder of tables."""
    return clean_movies(read_table(spark, source_dir, "movies_raw"))


ENFORCED = {
    "valid_mpaa_rating": ("drop", EXPECTATIONS["valid_mpaa_rating"]),
    "known_year": ("drop", "year IS NOT NULL"),
    "known_idx": ("fail", "idx IS NOT NULL"),
}


def store_enforced_silver(silver: DataFrame, table: str) -> DataFrame:
    """Store the silver rows that keep all expectations; returns the report per expectation.

    When one that must not be broken is, nothing is written and an earlier table stays."""
    kept, report = enforce_expectations(silver, ENFORCED)
    replace_table(kept, table, "Typed movies that keep all expectations", {"quality": "silver"})
    return report


# -- entry points -----------------------------------------------------------


def expectation_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver without bad rows and report how many each expectation dropped."""
    return store_enforced_silver(silver_from_tables(spark, source_dir), f"{fresh_schema(spark, 'movies')}.movies_silver")


def avg_budget_by_year_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_budget_by_year(silver_from_tables(spark, source_dir))


def movies_made_by_year_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return movies_made_by_year(silver_from_tables(spark, source_dir))


def year_sum_by_year_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_sum_by_year(silver_from_tables(spark, source_dir))


def movies_rating_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_expectations(silver_from_tables(spark, source_dir))


def limit_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the migrated movie projection (a preview, not a sample)."""
    from strata.plans.tables import movies_migration_projection

    return movies_migration_projection(read_table(spark, source_dir, "movies_raw")).limit(n)


def movies_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw movie table as header CSV (replacing the folder) and read
    it back as text."""
    from strata.session import work_dir
    from strata.sources.files import write_header_csv

    folder = work_dir(spark, "movies_csv")
    write_header_csv(read_table(spark, source_dir, "movies_raw"), folder)
    return read_header_csv(spark, folder, RAW_SCHEMA)


# -- reference SQL (DuckDB) over the raw tables -------------------------------

# A base-10 INT from text with outer white space, else NULL.
_INT = "TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER)"
_FLAG = "CASE {c} WHEN '1' THEN true WHEN '0' THEN false END"

MOVIES_SILVER_SQL = f"""
SELECT _c0 AS idx, title, {_INT.format(c='year')} AS year, {_INT.format(c='length')} AS length,
       CASE WHEN budget = 'NA' THEN 0 ELSE {_INT.format(c='budget')} END AS budget,
       TRY_CAST(rating AS DOUBLE) AS rating, {_INT.format(c='votes')} AS votes,
       coalesce(mpaa, 'NR') AS mpaa,
       {_FLAG.format(c='Action')} AS Action, {_FLAG.format(c='Comedy')} AS Comedy,
       {_FLAG.format(c='Drama')} AS Drama, {_FLAG.format(c='Documentary')} AS Documentary,
       {_FLAG.format(c='Romance')} AS Romance, {_FLAG.format(c='Short')} AS Short
FROM movies_raw
"""
MOVIES_CHECKED_SILVER_SQL = f"""
SELECT year, title, length, budget, rating, votes, mpaa, Action, Drama, Documentary, Romance, Short
FROM ({MOVIES_SILVER_SQL})
"""
AVG_BUDGET_BY_YEAR_SQL = f"""
SELECT year, avg(budget) AS average_budget FROM ({MOVIES_SILVER_SQL}) WHERE budget > 0 GROUP BY year
"""
MOVIES_MADE_BY_YEAR_SQL = f"""
SELECT year, count(year) AS movies_made FROM ({MOVIES_SILVER_SQL}) GROUP BY year
"""
YEAR_SUM_BY_YEAR_SQL = f"""
SELECT year, CAST(sum(year) AS BIGINT) AS year_sum FROM ({MOVIES_SILVER_SQL}) GROUP BY year
"""
RATING_EXPECTATIONS_SQL = f"""
SELECT 'valid_mpaa_rating' AS expectation,
       CAST(count(*) FILTER (WHERE mpaa IN ('NR', 'G', 'PG', 'PG-13', 'R', 'NC-17')) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE mpaa NOT IN ('NR', 'G', 'PG', 'PG-13', 'R', 'NC-17')) AS BIGINT) AS failed
FROM ({MOVIES_SILVER_SQL})
"""
ALL_MOVIES_SQL = "SELECT * FROM movies_raw"
MOVIES_MIGRATED_SQL = f"""
SELECT _c0 AS idx, title, {_INT.format(c='year')} AS year,
       CASE WHEN budget = 'NA' THEN 0 ELSE {_INT.format(c='budget')} END AS budget,
       TRY_CAST(rating AS DOUBLE) AS rating
FROM movies_raw
"""
