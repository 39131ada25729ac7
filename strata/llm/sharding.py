"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size
is a prime number. Shards take turns, each claiming its most preferred free slot,
until the table is full. A key's hash picks a slot and so a shard in constant
time. Shards get equal shares within one slot, and when a shard leaves, few keys
of the others move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number in each slot. ``size`` must be prime and hold all shards."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, and at least one and at most one per slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size {size} is not a prime number")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8]) % size for d in digests]
    skip = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + skip[shard]) % size
        table[at[shard]] = shard
    return table


def assign_shards(
    df: DataFrame, key: str, spread: Sequence[str] = (), shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row, replacing columns of those names.

    Equal keys share a shard. Rows whose key is null are spread by the columns in
    ``spread`` instead, so that missing keys don't pile up on one shard; without
    such columns they share one. The table has ``size`` small rows, whatever the
    input holds, so it is broadcast. Empty input gives an empty result.
    """
    hashed = F.xxhash64(F.lit("key"), F.col(key))
    if spread:
        hashed = F.when(F.col(key).isNull(), F.xxhash64(F.lit("row"), *spread)).otherwise(hashed)
    table = df.sparkSession.createDataFrame(
        [(slot, shards[s]) for slot, s in enumerate(fill_table(shards, size))], "slot int, shard string"
    )
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "source", "n_chars")
    return assign_shards(documents, "doc_id", spread=("source", "n_chars")).select("doc_id", "slot", "shard")
