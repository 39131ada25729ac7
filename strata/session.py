"""Session helpers: table loading and shared work folders.

Jobs that must write intermediate files (checkpoints, landing folders, external
tables) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder is read from the session; it is never a
machine-local temporary directory chosen by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Deletes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the session names none, because a local fallback would not be
    visible to executors on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/strata-work/{name}-{uuid.uuid4().hex[:12]}"


def fresh_schema(spark: SparkSession, prefix: str) -> str:
    """Create a schema with a unique name whose tables live under the shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = work_dir(spark, name) + f"/{name}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back.

    Cuts the lineage as :func:`cut_lineage` does, but computes each row only once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that plans do not grow round after round and a
    lost executor does not force recomputation from the first round. Shuffle files
    of the work behind ``df`` are deleted as soon as its rows are written.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A query takes the setting when it is made, so this makes one.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
