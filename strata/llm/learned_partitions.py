"""Nearest neighbours through partitions that a classifier has learned.

The neighbour graph of a bounded sample of vectors is split into equal parts that cut
few of its edges. A small classifier learns the part of a vector. It deals every
vector to its likeliest part and sends a query to several likely ones, where exact
cosines in double precision decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import runs
from strata.session import cut_lineage, read_table

SAMPLE_OF_PART, MAX_SAMPLE = 250, 20_000  # vectors to learn from
PART_ROWS = 3_000  # vectors for each part, as far as the sample allows
RECALL = 0.96  # of a sample's true neighbours, which sets how many parts a query visits
CELL_ROWS = 20_000  # vectors that a task compares at a time
GRAPH_NEIGHBOURS = 10
HIDDEN, STEPS, BATCH = 128, 400, 512


def graph_of(x: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The ``k`` nearest other rows of each row of unit vectors."""
    found = []
    for at in range(0, len(x), 1000):
        near = x[at : at + 1000] @ x.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        found.append(np.argpartition(-near, min(k, len(x) - 1) - 1, 1)[:, :k])
    return np.concatenate(found)


def split_graph(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Equal parts that cut few edges: nodes move to the part of most neighbours while it has room."""
    random = np.random.default_rng(3)
    room = -(-len(x) // parts)
    centre = x[random.choice(len(x), parts, replace=False)]
    votes = x @ centre.T
    part = np.zeros(len(x), np.int64)
    for _ in range(rounds):
        best = np.sort(votes, 1)
        free = np.full(parts, room)
        wishes = np.argsort(-votes, 1)
        for node in np.argsort(best[:, -2] - best[:, -1], kind="stable") if parts > 1 else range(len(x)):
            part[node] = next(p for p in wishes[node] if free[p])
            free[part[node]] -= 1
        member = np.eye(parts)[part]
        votes = member[graph].sum(1) + 0.5 * member
        np.add.at(votes, graph.ravel(), np.repeat(member, graph.shape[1], 0))
        votes += 1e-3 * (x @ (member.T @ x).T)
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part a score."""

    first: np.ndarray
    second: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(np.c_[x, np.ones(len(x))] @ self.first, 0) @ self.second


def train_router(x: np.ndarray, part: np.ndarray, parts: int) -> Router:
    """Learn the part of each unit vector by gradient descent on the cross-entropy."""
    random = np.random.default_rng(5)
    router = Router(random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1] + 1, HIDDEN)), random.normal(0, 0.1, (HIDDEN, parts)))
    weights = (router.first, router.second)
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = random.integers(0, len(x), BATCH)
        inputs = np.c_[x[rows], np.ones(BATCH)]
        hidden = np.maximum(inputs @ router.first, 0)
        error = hidden @ router.second
        error = np.exp(error - error.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(BATCH), part[rows]] -= 1
        error /= BATCH
        slopes = inputs.T @ (error @ router.second.T * (hidden > 0)), hidden.T @ error
        for w, g, m, v in zip(weights, slopes, mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return router


def visits_for(router: Router, x: np.ndarray, graph: np.ndarray, recall: float) -> int:
    """How many parts the first vectors must visit to meet that share of their neighbours in ``graph``."""
    order = np.argsort(-router.scores(x), 1)
    place = np.argsort(order[: len(graph)], 1)
    met = place[np.arange(len(graph))[:, None], order[:, 0][graph]]
    return int(np.quantile(met, recall, method="higher")) + 1


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first by their largest part, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_in_cell(table: pa.Table, k: int) -> pa.Table:
    """The nearest vectors of each query in a cell; all whose cosine ties with the last."""
    asks = table["query_id"].is_valid().to_numpy()
    vectors = unit(matrix(table["vector"]))
    queries, rows = vectors[asks], vectors[~asks]
    names = table["query_id"].to_numpy()[asks].astype(np.int64)
    held = table["ids"].combine_chunks().filter(pa.array(~asks))
    starts, ids = held.offsets.to_numpy().astype(np.int64), held.values.to_numpy()
    out: list[tuple] = []
    for at in range(0, len(queries) if len(rows) else 0, 256):
        some = queries[at : at + 256]
        near = some @ rows.T
        least = np.partition(near, max(0, near.shape[1] - k - 1), 1)[:, max(0, near.shape[1] - k - 1)]
        query, row = np.nonzero(near >= least[:, None] - 1e-12)
        # Summed pair by pair, equal vectors get equal scores wherever they lie.
        score = (some[query] * rows[row]).sum(1)
        counts = starts[row + 1] - starts[row]
        out.append((np.repeat(names[at + query], counts), ids[runs(starts[row], counts)], np.repeat(score, counts)))
    query, vec, score = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    on = query != vec
    return pa.table({"query_id": query[on], "vec_id": vec[on], "score": score[on]})


def nearest_neighbours(df: DataFrame, queries: str, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors of each row of ``df`` (``vec_id``, ``embedding``) that ``queries`` selects.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine; ties go to the
    smaller id. Vectors that are null, zero or of another length than most, or hold a null,
    NaN or infinite part, take no part. An id that repeats counts once, with its least
    vector. Of equal vectors only the smallest ids can be among the nearest, so one vector
    with those ids stands for all of them.
    """
    spark = df.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = df.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = cut_lineage(rows.select("vec_id", vector.alias("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    order = Window.partitionBy("vector").orderBy("vec_id")
    kept = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    distinct = cut_lineage(kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    count = distinct.count()
    parts = max(1, min(count // PART_ROWS, MAX_SAMPLE // SAMPLE_OF_PART))
    sample = distinct.orderBy(F.xxhash64("vector")).limit(min(MAX_SAMPLE, max(2_000, parts * SAMPLE_OF_PART))).select("vector").toArrow()
    x = unit(matrix(sample["vector"]))
    router, visits = None, 1
    if parts > 1:
        # Every fifth vector is kept from learning, to measure how far queries must look.
        learn, ask = x[np.arange(len(x)) % 5 > 0], x[::5]
        router = train_router(learn, split_graph(learn, graph_of(learn), parts), parts)
        near = np.argpartition(-(ask @ learn.T), k, 1)[:, :k]
        visits = visits_for(router, np.concatenate([ask, learn]), near + len(ask), recall)
    shared = spark.sparkContext.broadcast(router)

    def routed(frame: DataFrame, visits: int) -> DataFrame:
        """Add ``part``, a list of the likeliest parts."""
        def run(batches):
            router = shared.value
            for batch in batches:
                if router is None:
                    found = np.zeros((len(batch), 1), np.int32)
                else:
                    found = np.argsort(-router.scores(unit(matrix(batch.column("vector")))), 1)[:, :visits].astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield batch.append_column("parts", lists)

        fields = ", ".join(f"`{n}` {t}" for n, t in frame.dtypes)
        return frame.mapInArrow(run, f"{fields}, parts array<int>").withColumn("part", F.explode("parts")).drop("parts")

    index = cut_lineage(routed(distinct, 1))
    blocks = {r.part: -(-r["count"] // CELL_ROWS) for r in index.groupBy("part").count().collect()}
    spread = F.element_at(F.create_map(*(F.lit(v) for p in blocks.items() for v in p)), F.col("part"))
    index = index.select(F.lit(None).cast("long").alias("query_id"), "ids", "vector", "part", F.pmod(F.xxhash64("vector"), spread).cast("int").alias("block"))
    asked = routed(rows.where(queries).select(F.col("vec_id").alias("query_id"), "vector"), visits)
    asked = asked.where(spread.isNotNull()).select(
        "query_id", F.array().cast("array<bigint>").alias("ids"), "vector", "part", F.explode(F.sequence(F.lit(0), (spread - 1).cast("int"))).alias("block")
    )
    found = index.union(asked).groupBy("part", "block").applyInArrow(lambda table: nearest_in_cell(table, k), result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), "vec_id % 50 = 0")
