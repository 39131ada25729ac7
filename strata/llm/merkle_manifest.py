"""A Merkle tree over the rows of a dataset, which proves or refutes single rows.

Rows of a group are the leaves of its tree, and the roots of all groups are the leaves
of one more. A parent keeps a copy of its hash state before each child. To fold a changed
row into a new root, each parent on the way up resumes the state before the changed child
and takes in the replacement and the siblings to its right; those to its left are never
hashed again.

Trees are built from the bottom in Spark, ``DEPTH`` levels at a time: a task holds one
subtree of at most ``FANOUT ** DEPTH`` nodes, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table, stored

FANOUT = 8
DEPTH = 4
NODE = "tree string, place long, n long, digest string"
PATH = "tree string, place long, subroot string, slots array<int>, families array<string>"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


class Parent:
    """A node with the digests of its children and its hash state before each."""

    def __init__(self, children: list[str]):
        self.children, self.states = children, []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The digest with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update("".join([child, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1 :])


def height(nodes: int) -> int:
    """Levels above so many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def grow(table: pa.Table, depth: int) -> tuple[list[list[Parent]], list[str]]:
    """The parents of each level of a subtree, given its nodes in order, and the digest on top."""
    digests, levels = table["digest"].to_pylist(), []
    for _ in range(min(depth, height(table["n"][0].as_py()))):
        levels.append([Parent(digests[k : k + FANOUT]) for k in range(0, len(digests), FANOUT)])
        digests = [p.digest for p in levels[-1]]
    return levels, digests[0]


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in each ``tree``, and ``n``, the number of its rows.

    Rows are sorted over all tasks, so a tree may be larger than any of them; only one
    row per task and tree is counted up.
    """
    rows = df.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves").withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def build(leaves: DataFrame, depth: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes from which each step of the build started, and the top node of every tree."""

    size = FANOUT**depth

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, place, n = (table[c][0].as_py() for c in ("tree", "place", "n"))
        row = {"tree": [tree], "place": [place // size], "n": [-(-n // size)], "digest": [grow(table, depth)[1]]}
        return pa.table(row)

    steps, nodes = [], leaves
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while not steps or largest > 1:
        steps.append(nodes)
        found = nodes.select("tree", "place", "n", "digest", subtree(depth)).groupBy("tree", "subtree").applyInArrow(climb, NODE)
        nodes, largest = stored(found, "merkle-nodes"), -(-largest // size)
    return steps, nodes


def subtree(depth: int) -> Column:
    return F.expr(f"place div {FANOUT**depth}").alias("subtree")


def under(nodes: DataFrame, above: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str, depth: int) -> DataFrame:
    """Apply ``work`` to the nodes of each subtree and the path that leads up from it."""
    return nodes.withColumn("subtree", subtree(depth)).groupBy("tree", "subtree").cogroup(
        above.withColumnRenamed("place", "subtree").groupBy("tree", "subtree")
    ).applyInArrow(work, schema)


def paths(steps: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """For each node of the steps, from the top down, the slot and the family it has at every level above."""

    def work(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes, top = nodes.sort_by("place"), top.to_pylist()[0]
        levels, _ = grow(nodes, depth)
        rows = []
        for k, place in enumerate(nodes["place"].to_pylist()):
            slots, families = [k // FANOUT**up % FANOUT for up in range(len(levels))], [level[k // FANOUT ** (up + 1)] for up, level in enumerate(levels)]
            rows.append({**top, "place": place, "slots": slots + top["slots"], "families": ["".join(p.children) for p in families] + top["families"]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.string()), ("slots", pa.list_(pa.int32())), ("families", pa.list_(pa.string())),
        ]))

    for nodes in reversed(steps):
        above = under(nodes.select("tree", "place", "n", "digest"), above, work, PATH, depth)
    return above


def prove(rows: DataFrame, order: str, depth: int = DEPTH) -> DataFrame:
    """Proofs and new roots for rows with the columns ``order``, ``tree``, ``digest`` and ``changed``.

    Each ``tree`` (a string, not null) is built from its digests in ascending order of the
    column ``order``, an integer, nulls first; rows that tie stand in order of digest. Returns ``order``, ``digest``,
    ``subroot`` (the root of its tree), ``root`` (of all trees), ``siblings`` (the other children of every
    ancestor, from the lowest, as joined hexadecimal digests) and ``folded_root``, the root
    if ``changed`` stood in place of the digest. No rows give no rows.
    """
    leaves = numbered(rows.select("tree", F.col(order).cast("long").alias("id"), "digest", "changed"), ["id", "digest", "changed"])
    steps, subroots = build(leaves, depth)
    trees = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top_steps, root = build(trees, depth)
    start = root.selectExpr("tree", "place", "'' AS subroot", "cast(array() AS array<int>) AS slots", "cast(array() AS array<string>) AS families")
    above = paths(top_steps, start, depth)
    above = above.drop("tree", "subroot").join(trees.select("place", "name", "digest"), "place")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "slots", "families")
    above = paths(steps[1:], above, depth)

    def work(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes, top = nodes.sort_by("place"), top.to_pylist()[0]
        levels, root = grow(nodes, depth)
        upper = [(slot, Parent([f[k : k + 64] for k in range(0, len(f), 64)])) for slot, f in zip(top["slots"], top["families"])]
        shared = "".join(p.siblings(slot) for slot, p in upper)
        siblings, folded = [], []
        for k, digest in enumerate(nodes["changed"].to_pylist()):
            near = []
            for level in levels:
                k, slot = divmod(k, FANOUT)
                near.append(level[k].siblings(slot))
                digest = level[k].fold(slot, digest)
            for slot, parent in upper:
                digest = parent.fold(slot, digest)
            siblings.append("".join(near) + shared)
            folded.append(digest)
        same = lambda value: pa.array([value] * len(nodes), pa.string())
        root = upper[-1][1].digest if upper else root
        return pa.table({"id": nodes["id"], "digest": nodes["digest"], "subroot": same(top["subroot"]), "root": same(root), "siblings": siblings, "folded_root": folded})

    proofs = under(leaves, above, work, "id long, digest string, subroot string, root string, siblings string, folded_root string", depth)
    return proofs.withColumnRenamed("id", order)


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; null as a dash."""
    text = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def lower_ascii(text: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document, a third of them after a change to their text.

    Trees are per language. A document is verified when its row, as it is found, leads
    to the root of the untouched table.
    """
    values = {c: F.col(c) for c in COLUMNS}
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id",
        # The name of a tree without a language sorts before all others.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        row_digest(values).alias("digest"),
        F.when(touched, row_digest(values | {"text": lower_ascii(F.col("text"))})).alias("changed"),
    )
    proofs = prove(rows.withColumn("changed", F.coalesce("changed", "digest")), "doc_id")
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
