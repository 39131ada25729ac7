"""Data-quality reports: named row expectations and table contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _predicate(p: str | Column) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def expectation_metrics(expectations: dict[str, str | Column]) -> list[Column]:
    """Aggregate columns ``<name>__passed`` and ``<name>__total`` for each rule.
    A NULL predicate counts as a failure."""
    cols: list[Column] = [F.count(F.lit(1)).alias("__total")]
    for name, pred in expectations.items():
        cols.append(F.count_if(F.coalesce(_predicate(pred), F.lit(False))).alias(f"{name}__passed"))
    return cols


def expectation_report(df: DataFrame, expectations: dict[str, str | Column]) -> DataFrame:
    """One row per rule: ``(expectation, passed, failed)``, in a single pass.

    Failing rows are kept in ``df``; this only counts them."""
    wide = df.agg(*expectation_metrics(expectations))
    rows = [
        F.struct(
            F.lit(name).alias("expectation"),
            F.col(f"{name}__passed").cast("bigint").alias("passed"),
            (F.col("__total") - F.col(f"{name}__passed")).cast("bigint").alias("failed"),
        )
        for name in expectations
    ]
    return wide.select(F.inline(F.array(*rows)))


def observe_expectations(
    df: DataFrame, expectations: dict[str, str | Column], name: str
) -> tuple[DataFrame, Observation]:
    """Attach the expectation counts to ``df`` so they are computed while the
    rows are written, with no separate pass. Read them from the observation
    after the write."""
    obs = Observation(name)
    return df.observe(obs, *expectation_metrics(expectations)), obs


def observed_report(
    spark: SparkSession, obs: Observation, expectations: dict[str, str | Column]
) -> DataFrame:
    """Turn observed metrics into ``(expectation, passed, failed)`` rows."""
    m = obs.get
    rows = [
        (name, int(m[f"{name}__passed"]), int(m["__total"]) - int(m[f"{name}__passed"]))
        for name in expectations
    ]
    return spark.createDataFrame(rows, "expectation string, passed bigint, failed bigint")


def table_contract(
    spark: SparkSession,
    table: str,
    expected_columns: list[str],
    expected_rows: int,
    expected_totals: dict[str, int],
) -> DataFrame:
    """Check that a table exists, has the column set, row count and flag totals.

    Returns ``(check_name, expected, actual, ok)``. The row count and totals
    come from one aggregation over the table."""
    exists = spark.catalog.tableExists(table)
    checks: list[tuple[str, str, str]] = [("table_exists", "true", str(exists).lower())]
    if exists:
        t = spark.table(table)
        checks.append(
            ("column_names", ",".join(sorted(expected_columns)), ",".join(sorted(t.columns)))
        )
        aggs = [F.count(F.lit(1)).alias("row_count")] + [
            F.count_if(F.col(c)).alias(c) for c in expected_totals if c in t.columns
        ]
        got = t.agg(*aggs).first().asDict()
        checks.append(("row_count", str(expected_rows), str(got["row_count"])))
        for c, v in expected_totals.items():
            checks.append((f"num_{c}", str(v), str(got.get(c))))
    else:
        checks.append(("column_names", ",".join(sorted(expected_columns)), ""))
        checks.append(("row_count", str(expected_rows), ""))
        for c, v in expected_totals.items():
            checks.append((f"num_{c}", str(v), ""))
    rows = [(n, e, a, e == a) for n, e, a in checks]
    return spark.createDataFrame(rows, "check_name string, expected string, actual string, ok boolean")


def enforce_expectations(
    df: DataFrame, rules: dict[str, tuple[str, str | Column]]
) -> tuple[DataFrame, DataFrame]:
    """Rows that break no 'drop' rule, and a report of passed and dropped rows per rule.

    ``rules`` gives each name an action, 'drop' or 'fail', and a predicate; false and
    NULL break it. A broken 'fail' rule raises an error, before anything is written."""
    holds = {name: F.coalesce(_predicate(p), F.lit(False)) for name, (_, p) in rules.items()}
    counts = df.agg(F.count(F.lit(1)).alias("all"), *(F.count_if(h).alias(n) for n, h in holds.items())).first()
    broken = [n for n, (action, _) in rules.items() if action == "fail" and counts[n] < counts["all"]]
    if broken:
        raise ValueError(f"rows break {', '.join(broken)}")
    kept = df
    for name, (action, _) in rules.items():
        kept = kept.where(holds[name]) if action == "drop" else kept
    report = [(n, action, counts[n], counts["all"] - counts[n]) for n, (action, _) in rules.items()]
    return kept, df.sparkSession.createDataFrame(report, "expectation string, action string, passed bigint, dropped bigint")
