"""Upgrade of a whole schema: every table gets a successor that is checked against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.tables import clone_table, describe_detail, expose_external, table_comment

EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fingerprint(df: DataFrame) -> tuple[int, int, int]:
    """The number of rows and two sums over their hashes, the same for any order of rows.

    Tables with equal fingerprints hold the same rows as often, nested values included. A row
    is hashed as JSON, which tells NULL from empty text and from an empty array.
    """
    row = F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns)), {"ignoreNullFields": "false", **EXACT_TIMES})
    hashes = df.select(row.alias("row")).select(*(F.xxhash64(F.lit(salt), "row").cast("decimal(38,0)").alias(salt) for salt in ("a", "b")))
    found = hashes.agg(F.count(F.lit(1)), F.sum("a"), F.sum("b")).first()
    return found[0], int(found[1] or 0), int(found[2] or 0)


def check_successor(spark: SparkSession, source: str, target: str) -> tuple[int, int]:
    """Compare columns, comment and rows of two tables. Returns their row counts; any difference raises."""
    old, new = spark.table(source), spark.table(target)
    if old.dtypes != new.dtypes:
        raise ValueError(f"{target} has other columns than {source}")
    if table_comment(spark, source) != table_comment(spark, target):
        raise ValueError(f"{target} has another comment than {source}")
    before, after = fingerprint(old), fingerprint(new)
    if before != after:
        raise ValueError(f"{target} holds other rows than {source}")
    return before[0], after[0]


def upgrade_schema(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Give every table of schema ``source`` a successor of the same name in schema ``target``.

    A managed table is copied; an external one is exposed over its folder, without copying.
    Views are left out. Each successor is checked, and the first that differs stops the job. A
    rerun replaces the successors. Returns ``(source_table, table_type, method, source_rows, target_rows)``.
    """
    results = []
    for table in spark.catalog.listTables(source):
        old, new = f"{source}.{table.name}", f"{target}.{table.name}"
        kind = "VIEW" if table.isTemporary else describe_detail(spark, old).get("Type", "").upper()
        if kind == "EXTERNAL":
            expose_external(spark, old, new)
        elif kind == "MANAGED":
            clone_table(spark, old, new)
        else:
            continue
        method = "REGISTERED" if kind == "EXTERNAL" else "COPIED"
        results.append((table.name, kind, method, *check_successor(spark, old, new)))
    return spark.createDataFrame(
        results, "source_table string, table_type string, method string, source_rows bigint, target_rows bigint"
    )
