"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage

FEW_EDGES = 1_000_000  # what one task joins up at once, in about 150 MB


def smallest_reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and ``root`` for all edges of a small graph."""
    pairs = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    if not pairs:
        return
    nodes, ends = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        # Hang the larger root of each edge on the smaller one, then shorten all paths.
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    hung = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[root[hung]])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node that isn't a root.

    ``edges`` has two long columns, ``a`` and ``b``; nulls and loops are left out. Up to
    ``FEW_EDGES`` distinct edges go to one task. For more, rounds
    of large and small stars hang all neighbours of a node on the smallest of them until
    only stars are left, which takes few rounds even for long chains. Each round is
    written to the shared checkpoint folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = cut_lineage(edges)
    if edges.count() <= FEW_EDGES:
        return cut_lineage(edges.coalesce(1).mapInArrow(smallest_reached, "node long, root long"))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = cut_lineage(small.select("e.a", F.col("e.m").alias("b")).where("a > b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
