"""Table writes and table movement in the session catalog.

Tables are Parquet. Spark's session catalog cannot replace a Parquet table
atomically, so "replace" is overwrite-then-set-metadata; readers during a
rewrite may see a missing table. Properties and comments are set after every
write because an overwrite clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import int_or_sentinel, parse_double, parse_int

# Properties Spark maintains itself; they are never copied between tables.
_INTERNAL_PROPERTY_PREFIXES = ("transient_lastDdlTime", "spark.sql.", "option.", "is_managed_location")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def set_table_metadata(
    spark: SparkSession, table: str, comment: str | None = None, properties: dict[str, str] | None = None
) -> None:
    """Set a table's comment and properties."""
    props = dict(properties or {})
    if comment is not None:
        props["comment"] = comment
    if props:
        body = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({body})")


def replace_table(
    df: DataFrame,
    table: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as managed table ``table``, replacing data and schema.

    With ``partition_by`` the rows are first rebalanced on the partition
    columns, so each partition gets few files while adaptive execution splits
    a partition value that holds most of the rows across several tasks. Folder names
    can't tell empty text from NULL, so empty text in a partition column stops the write."""
    texts = [c for c, kind in df.dtypes if kind == "string" and c in (partition_by or [])]
    told = {c: F.when(F.col(f"`{c}`") == "", F.raise_error(F.lit(f"empty text in partition column {c}"))).otherwise(F.col(f"`{c}`")) for c in texts}
    writer_df = df.withColumns(told).hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    set_table_metadata(df.sparkSession, table, comment, properties)
    return df.sparkSession.table(table)


def create_table_once(df: DataFrame, table: str) -> DataFrame:
    """Create managed table ``table`` from ``df``; fail if it already exists,
    leaving the existing table untouched."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def table_comment(spark: SparkSession, table: str) -> str | None:
    return spark.catalog.getTable(table).description


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """User-set properties of a table (metadata only; runs on the driver)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {
        r["key"]: r["value"]
        for r in rows
        if r["key"] != "comment" and not r["key"].startswith(_INTERNAL_PROPERTY_PREFIXES)
    }


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def describe_detail(spark: SparkSession, table: str) -> dict[str, str]:
    """``DESCRIBE TABLE EXTENDED`` as a dict of its detail rows."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"]}


def table_location(spark: SparkSession, table: str) -> str | None:
    return describe_detail(spark, table).get("Location")


def clone_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy ``source`` into ``target``: same columns, rows, partitioning,
    comment and properties; the copy shares no files with the source.

    The copy is made under another name first, so a failure leaves the old target."""
    if spark.catalog.tableExists(target) and table_location(spark, source) == table_location(spark, target):
        raise ValueError(f"{target} is the table to copy")
    comment = table_comment(spark, source)
    props = table_properties(spark, source)
    parts = partition_columns(spark, source)
    src = spark.table(source)
    # Partition columns move to the end of a stored schema; keep the source order.
    copy = f"{target}_copy_{uuid.uuid4().hex[:8]}"
    replace_table(src, copy, comment, props, parts or None)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"ALTER TABLE {copy} RENAME TO {target}")
    return spark.table(target).select(*src.columns)


def register_external(df: DataFrame, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``folder`` with ``df`` and register ``table`` over it without
    copying. Dropping the table later leaves the files in place."""
    spark = df.sparkSession
    df.write.mode("overwrite").format(fmt).save(folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source=fmt)
    return spark.table(table)


def expose_external(spark: SparkSession, source: str, target: str) -> None:
    """Make ``target`` an external table over the files of external table ``source``,
    with its columns, options and comment. Another external ``target`` is replaced."""
    location = describe_detail(spark, source)["Location"]
    if spark.catalog.tableExists(target):
        if (describe_detail(spark, target).get("Type") or "").upper() != "EXTERNAL":
            raise ValueError(f"{target} is not an external table")
        spark.sql(f"DROP TABLE {target}")
    spark.sql(f"CREATE TABLE {target} LIKE {source} LOCATION {_quote(location)}")
    if partition_columns(spark, target):
        spark.catalog.recoverPartitions(target)
    set_table_metadata(spark, target, table_comment(spark, source))


def point_table(spark: SparkSession, source: str, target: str) -> None:
    """Let external table ``target`` show the files of ``source``, by one change of the catalog.

    Readers of ``target`` get its old or its new rows, whole, while the old files exist."""
    location = describe_detail(spark, source)["Location"]
    spark.sql(f"ALTER TABLE {target} SET LOCATION {_quote(location)}")
    spark.catalog.refreshTable(target)


def migrate_in_place(spark: SparkSession, source_schema: str, target_schema: str) -> DataFrame:
    """Expose each external table of ``source_schema`` under the same name in
    ``target_schema`` over the same files, with its columns and options; refuse managed
    tables, and names that a managed table or a view has in the target.

    Returns ``(source_table, table_type, outcome, target_rows)``; the row count
    is a Spark job over the exposed table."""
    results = []
    for t in spark.catalog.listTables(source_schema):
        if t.isTemporary:
            continue
        name = f"{source_schema}.{t.name}"
        detail = describe_detail(spark, name)
        kind = (detail.get("Type") or t.tableType or "").upper()
        if kind != "EXTERNAL":
            results.append((t.name, "MANAGED", "REFUSED", None))
            continue
        target = f"{target_schema}.{t.name}"
        if spark.catalog.tableExists(target) and (describe_detail(spark, target).get("Type") or "").upper() != "EXTERNAL":
            results.append((t.name, "EXTERNAL", "REFUSED", None))
            continue
        expose_external(spark, name, target)
        results.append((t.name, "EXTERNAL", "REGISTERED", spark.table(target).count()))
    return spark.createDataFrame(
        results, "source_table string, table_type string, outcome string, target_rows bigint"
    )


def movies_migration_projection(movies: DataFrame) -> DataFrame:
    """Rename, prune and cast the raw movie columns to
    ``idx, title, year INT, budget INT, rating DOUBLE``."""
    return movies.select(
        F.col("_c0").alias("idx"),
        "title",
        parse_int("year").alias("year"),
        int_or_sentinel("budget").alias("budget"),
        parse_double("rating").alias("rating"),
    )


def migrate_transform(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the movie table ``source`` into ``target`` with
    :func:`movies_migration_projection`; the source is left unchanged."""
    return replace_table(movies_migration_projection(spark.table(source)), target)
