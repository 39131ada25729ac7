"""Log-probability of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs of all training texts. Tasks pack what they have
counted by ranges of word hashes, and one task per range adds it up and writes sorted
arrays to the shared folder. Workers memory-map those arrays to score texts, so the
model's size is bounded by disk and not by the driver or a worker's memory. Words are
known by 64-bit hashes, and in pairs by the upper halves of those.
"""

from __future__ import annotations

import math
import resource
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import shared_files
from strata.llm.batches import filled, map_texts, slices, split_words
from strata.llm.ngram_join import mixed, word_hashes
from strata.llm.toxicity import held_out
from strata.session import read_table, work_dir

RANGE_BYTES = 12 << 20  # of text for each range of hashes, about
HELD_PAIRS = 6_000_000  # pairs that a task counts before it packs them
HALF = np.uint64(32)
COUNTED = {"words": "<u8", "counts": "<u4"}
FILES = {
    "words": COUNTED, "follows": COUNTED,
    "pairs": {"pairs": "<u8", "contexts": "<u8", "totals": "<u8", "counts": "<u4", "once": "<u4", "twice": "<u4", "more": "<u4"},
}
START, END = np.uint64(0x51_7CC1B727220A95), np.uint64(0xA4_093822299F31D0)


def most_open() -> int:
    """How many files a worker may keep mapped: a quarter of its limit, and less than half the usual limit of mappings."""
    limit = resource.getrlimit(resource.RLIMIT_NOFILE)[0]
    return min(limit // 4 if limit > 0 else 30_000, 30_000)


def sum_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts: number of each in the last array, number of the one before, and starts.

    The last array holds hashes of the distinct tokens, first the start and the end mark.
    Words lie between ASCII white space, lower-case for A to Z, and each text ends in an end.
    """
    codes, starts, words = split_words(pc.ascii_lower(filled(texts)))
    known = np.concatenate([[START, END], mixed(word_hashes(words)) if len(words) else np.zeros(0, np.uint64)])
    ends = starts[1:] + np.arange(len(texts))
    token = np.ones(len(codes) + len(texts), np.int64)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = codes + 2
    before = np.concatenate([[0], token[:-1]])[: len(token)]
    begins = starts[:-1] + np.arange(len(texts))
    before[begins] = 0
    return token, before, begins, known


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and counts, as byte planes that compress well."""
    planes = np.concatenate([np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.ravel(), counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel()])
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, size * 12, "zstd", asbytes=True), np.uint8)
    keys = np.ascontiguousarray(planes[: size * 8].reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(keys, dtype=np.uint64), np.ascontiguousarray(planes[size * 8 :].reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def packed(kind: str, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """A row for each range of hashes that holds any of the sorted keys."""
    edges = np.searchsorted(keys, np.array([(r << 64) // ranges for r in range(ranges)], np.uint64))
    for r, (a, b) in enumerate(zip(edges, [*edges[1:], len(keys)])):
        if b > a:
            yield pa.RecordBatch.from_pydict({"kind": [kind], "part": pa.array([r], pa.int32()), "size": [int(b - a)], "data": [pack(keys[a:b], counts[a:b])]})


PACKED = "kind string, part int, size long, data binary"


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [unpack(d, n) for d, n in zip(table["data"].to_pylist(), table["size"].to_pylist())]
    return sum_counts(np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint64)]), np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)]))


def frequency_row(kind: str, counts: np.ndarray) -> dict:
    """How many keys have the counts 1 to 4, and sums over all."""
    return {"kind": [kind], "keys": [len(counts)], "total": [int(counts.sum())]} | {f"n{k}": [int((counts == k).sum())] for k in range(1, 5)}


FREQUENCY = "kind string, keys long, total long, n1 long, n2 long, n3 long, n4 long"


def discounts(row: dict) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give away, estimated from the counts of counts."""
    n = [max(1, row[f"n{k}"]) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3))])


class LanguageModel:
    """Reads the arrays under ``path``. ``words`` and ``pairs`` describe their counts.

    Each range of hashes has one file for each of ``FILES``. A worker keeps as many of them
    mapped as its limit of open files allows, and maps the others while it looks into them.
    """

    def __init__(self, path: str, ranges: int, train: dict, follow: dict, pairs: dict):
        self.path, self.train, self.follow = path, train, follow
        self.edges = np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)
        self.pair_discount, self.word_discount = discounts(pairs), discounts(follow)
        self.maps: dict[str, dict[str, np.ndarray]] = {}

    def arrays(self, part: int, file: str) -> dict[str, np.ndarray]:
        key = f"{part:06d}/{file}"
        found = self.maps.get(key) or shared_files.mapped_together(f"{self.path}/{key}", FILES[file])
        if len(self.maps) < most_open():
            self.maps[key] = found
        return found

    def find(self, wanted: np.ndarray, file: str, keys: str, *values: str) -> list[np.ndarray]:
        """The values stored for each wanted hash, 0 where it isn't there."""
        order = np.argsort(wanted)
        wanted = wanted[order]
        out = [np.zeros(len(wanted), np.int64) for _ in values]
        bounds = np.append(np.searchsorted(wanted, self.edges), len(wanted))
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            a, b = bounds[part : part + 2]
            arrays = self.arrays(part, file)
            if len(known := arrays[keys]):
                at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
                hit = known[at] == wanted[a:b]
                for found, name in zip(out, values):
                    found[order[a:b][hit]] = arrays[name][at[hit]]
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of whole texts."""
        token, before, begins, known = read_tokens(texts)
        count, = self.find(known, "words", "words", "counts")
        upper = known >> HALF << HALF
        follow, = self.find(upper, "follows", "words", "counts")
        total, once, twice, more = self.find(upper, "pairs", "contexts", "totals", "once", "twice", "more")
        seen, = self.find(upper[before] | known[token] >> HALF, "pairs", "pairs", "counts")
        kinds, pairs = max(1, self.follow["keys"]), max(1, self.follow["total"])
        given = sum(self.word_discount[k] * self.follow[f"n{k}"] for k in (1, 2))
        given += self.word_discount[3] * (self.follow["keys"] - self.follow["n1"] - self.follow["n2"])
        spare = given / pairs if self.follow["total"] else 1.0
        base = (follow - self.word_discount[np.minimum(follow, 3)]) / pairs + spare / (kinds + 1)
        rest = self.pair_discount[1] * once + self.pair_discount[2] * twice + self.pair_discount[3] * more
        rest = np.where(total > 0, rest / np.maximum(total, 1), 1.0)
        likely = (seen - self.pair_discount[np.minimum(seen, 3)]) / np.maximum(total, 1)[before] + rest[before] * base[token]
        n, v = self.train["total"], self.train["keys"]
        plain = np.log10((count + 0.1) / (n + 0.1 * (v + 1)))
        add = lambda x: np.add.reduceat(x, begins) if len(begins) else np.zeros(0)
        return {
            "n_tokens": np.diff(np.append(begins, len(token))), "n_known": add((count > 0)[token].astype(np.int64)),
            "train_tokens": np.full(len(begins), n), "base_score": add(plain[token]), "score": add(np.log10(likely)),
        }


def train_model(df: DataFrame) -> LanguageModel:
    """Count every ``text``, null as empty, and write the model to the shared folder."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, "language-model")
    ranges = max(1, math.ceil((df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / RANGE_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple]] = {"word": [], "pair": []}
        size = 0
        for batch in batches:
            for part in slices(batch):
                token, before, _, known = read_tokens(part.column("text"))
                held["word"].append(sum_counts(known[1:], np.bincount(token, minlength=len(known))[1:]))
                held["pair"].append(sum_counts(known[before] >> HALF << HALF | known[token] >> HALF, np.ones(len(token), np.int64)))
                size += len(held["pair"][-1][0])
                if size > HELD_PAIRS:
                    yield from flush(held)
                    size = 0
        yield from flush(held)

    def flush(held: dict[str, list[tuple]]) -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if parts:
                yield from packed(kind, *sum_counts(*map(np.concatenate, zip(*parts))), ranges)
            parts.clear()

    def add_pairs(key: tuple, table: pa.Table) -> pa.Table:
        part, = (k.as_py() for k in key)
        pairs, counts = merged(table)
        context = pairs >> HALF
        first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]][: len(context)])
        add = lambda x: np.add.reduceat(x, first) if len(first) else x
        shared_files.save_together(f"{path}/{part:06d}", "pairs", {
            "pairs": pairs, "contexts": context[first] << HALF, "totals": add(counts).astype("<u8"), "counts": counts.astype("<u4"),
            **{n: add(on.astype(np.int64)).astype("<u4") for n, on in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2))},
        })
        frequent = frequency_row("pair", counts)
        note = np.array([frequent[n][0] for n in ("keys", "total", "n1", "n2", "n3", "n4")], "<i8").tobytes()
        first = pa.RecordBatch.from_pydict({"kind": ["note"], "part": pa.array([part], pa.int32()), "size": [0], "data": [note]})
        return pa.Table.from_batches([first, *packed("follow", *sum_counts(pairs << HALF, np.ones(len(pairs), np.int64)), ranges)])

    def add_words(file: str) -> Callable:
        def work(key: tuple, table: pa.Table) -> pa.Table:
            keys, counts = merged(table)
            shared_files.save_together(f"{path}/{key[0].as_py():06d}", file, {"words": keys, "counts": counts.astype("<u4")})
            return pa.table(frequency_row(file, counts))

        return work

    # Every range gets a row, so that its arrays exist even when they are empty.
    every = spark.range(ranges).select(F.explode(F.array(F.lit("word"), F.lit("pair"))).alias("kind"), F.col("id").cast("int").alias("part"), F.lit(0).cast("long").alias("size"), F.lit(pack(np.zeros(0, np.uint64), np.zeros(0, np.int64))).alias("data"))
    counted = f"{path}/counted"
    df.select("text").mapInArrow(count, PACKED).union(every).write.partitionBy("kind").parquet(counted)
    counted = spark.read.schema(PACKED).parquet(counted)
    followed = f"{path}/followed"
    counted.where("kind = 'pair'").groupBy("part").applyInArrow(add_pairs, PACKED).union(
        every.where("kind = 'word'").withColumn("kind", F.lit("follow"))
    ).write.partitionBy("kind").parquet(followed)
    followed = spark.read.schema(PACKED).parquet(followed)
    words = counted.where("kind = 'word'").groupBy("part").applyInArrow(add_words("words"), FREQUENCY)
    follows = followed.where("kind = 'follow'").groupBy("part").applyInArrow(add_words("follows"), FREQUENCY)
    names = ["keys", "total", "n1", "n2", "n3", "n4"]
    sums = {r.kind: r.asDict() for r in words.union(follows).groupBy("kind").agg(*(F.sum(n).alias(n) for n in names)).collect()}
    notes = [np.frombuffer(r.data, "<i8") for r in followed.where("kind = 'note'").select("data").toLocalIterator()]
    return LanguageModel(path, ranges, sums["words"], sums["follows"], dict(zip(names, map(int, np.sum(notes, 0)))))


def score_texts(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole ``text``, with ``doc_id``. An empty or null text is one end; repeated rows stay."""

    def make():
        return lambda batch: {"doc_id": batch.column("doc_id"), **model.score(batch.column("text"))}

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_texts(df.select("doc_id", "text"), schema, make)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model counted on nine tenths of them."""
    documents = read_table(spark, source_dir, "documents")
    scored = score_texts(documents, train_model(documents.where(~held_out(10))))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
