"""Transitive closure of an edge table by semi-naive breadth-first rounds.

Round k joins only the pairs first found in round k-1 (the frontier) to the
edges and keeps the pairs never seen before, so each pair is produced once,
with the fewest edges that reach it. Cycles end the loop because a pair that
was already seen is never new again. Each round's new pairs are checkpointed
to the shared checkpoint folder, which keeps plans short and makes a lost
executor cost one round, not the whole history. The driver only learns whether
a round found anything.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.session import cut_lineage


# Rounds whose pairs are kept apart before they are merged, so that plans stay short.
MERGE_ROUNDS = 16


def reachable(
    edges: DataFrame,
    src: str,
    dst: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """All pairs ``(src, dst, depth)`` joined by a chain of one or more edges.

    ``depth`` (INT) is the fewest edges in such a chain. Repeated edges change
    nothing. With ``start`` (a one-column DataFrame named ``src``), only chains
    that begin at those nodes are followed, which is much cheaper when a
    single principal is asked about.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    ).distinct()
    e = cut_lineage(e)
    first = e
    if start is not None:
        first = e.join(start.select(F.col(src).alias("a")).distinct(), "a", "left_semi")
    frontier, size = _materialize(first.withColumn("depth", F.lit(1)))
    found = [frontier]
    step = e.withColumnRenamed("a", "via").withColumnRenamed("b", "nb")
    for depth in count(2):
        if size == 0:
            break
        if len(found) == MERGE_ROUNDS:
            found = [cut_lineage(reduce(DataFrame.unionByName, found))]
        seen = reduce(DataFrame.unionByName, [f.select("a", "b") for f in found])
        nxt = (
            frontier.join(step, frontier["b"] == step["via"])
            .select(frontier["a"], step["nb"].alias("b"))
            .distinct()
            .join(seen, ["a", "b"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier, size = _materialize(nxt)
        found.append(frontier)
    out = reduce(DataFrame.unionByName, found)
    return out.select(
        F.col("a").alias(src), F.col("b").alias(dst), F.col("depth").cast("int")
    )


def without_dead_ends(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """The distinct edges that may lie on a cycle.

    Edges from a node that nothing leads to, or to one that leads nowhere, are dropped until none is left. That
    takes no more rounds than the longest chain outside of cycles has edges, and no round is larger than the edges."""
    left, size = _materialize(edges.select(src, dst).where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct())
    while size:
        reached = left.select(F.col(dst).alias(src)).distinct()
        leading = left.select(F.col(src).alias(dst)).distinct()
        before = size
        left, size = _materialize(left.join(reached, src, "left_semi").join(leading, dst, "left_semi").select(src, dst))
        if size == before:
            break
    return left


def _materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and learn its row count from the same job."""
    obs = Observation()
    saved = cut_lineage(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return saved, int(obs.get["rows"])
