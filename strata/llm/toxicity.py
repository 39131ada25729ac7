"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts. Both end in the words that
ordinary text uses most; before those, one holds all words or stems that set toxic texts
apart and the other as many bytes of plain words. Each window of a text is compressed
with both. What the toxic dictionary saves in bytes is weighed by how often such a
saving occurs in toxic and in ordinary labelled texts, and the sum is calibrated to a
probability.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import filled, map_texts
from strata.session import read_table

SAMPLE = 4_000  # labelled texts of each class to learn from
WINDOW, STRIDE = 48, 32  # bytes
COMMON_WORDS = 3_000
STEMS = 4, 12  # letters; with the space before, a compressor matches no fewer
CHANCE = 0.01  # that any word at all counts as setting toxic texts apart when none does
LOW, HIGH = -4, 12  # savings beyond these count as these


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor for short windows that finds matches of five bytes or more."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=4, hash_log=14, chain_log=14, window_log=17,
        target_length=16, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def sizes(packer: zstandard.ZstdCompressor, data: bytes, spans: np.ndarray) -> np.ndarray:
    """Compressed size of each span, given as offset and length."""
    packed = packer.multi_compress_to_buffer(zstandard.BufferWithSegments(data, spans.tobytes()))
    return np.fromiter(map(len, packed), np.int64, len(spans))


@dataclass
class ToxicityModel:
    """Dictionaries, evidence per saving, and the calibration of their sum."""

    toxic: bytes
    ordinary: bytes
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(HIGH - LOW + 1))
    slope: float = 1.0
    offset: float = 0.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "packers"}

    def savings(self, texts: pa.Array) -> np.ndarray:
        """How many windows of each text have each saving; a row for each text."""
        if not hasattr(self, "packers"):
            self.packers = compressor(self.ordinary), compressor(self.toxic)
        texts = [t.encode("utf-8", "replace") for t in pc.utf8_lower(filled(texts)).to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = np.where(lengths > 0, 1 + -(-np.maximum(lengths - WINDOW, 0) // STRIDE), 0)
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        ends = np.cumsum(lengths)
        start = (ends - lengths)[owner] + nth * STRIDE
        found = np.zeros((len(texts), HIGH - LOW + 1), np.int64)
        if len(owner):
            spans = np.stack([start, np.minimum(WINDOW, ends[owner] - start)], 1).astype(np.uint64)
            data = b"".join(texts)
            saved = sizes(self.packers[0], data, spans) - sizes(self.packers[1], data, spans)
            np.add.at(found, (owner, np.clip(saved, LOW, HIGH) - LOW), 1)
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        total = self.savings(texts) @ self.evidence
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -30, 30)))


def contrast(k: int, n: int, other_k: int, other_n: int) -> float:
    """Log-likelihood ratio of two shares against one common share."""
    def fit(k: int, n: int, share: float) -> float:
        return sum(c * math.log(p) for c, p in ((k, share), (n - k, 1 - share)) if c)

    common = (k + other_k) / (n + other_n)
    return 2 * (fit(k, n, k / n) + fit(other_k, other_n, other_k / other_n) - fit(k, n, common) - fit(other_k, other_n, common))


def stems(text: str) -> set[str]:
    """The words of a text, and what they begin with."""
    least, most = STEMS
    return {x for w in set(text.lower().split()) for x in (w, *(w[:k] for k in range(least, min(len(w), most + 1))))}


def one_of_copies(texts: list[str]) -> list[str]:
    """Texts that don't share half of their runs of three words with an earlier one."""
    lists = [t.lower().split() for t in texts]
    held = [{zlib.crc32(" ".join(x).encode("utf-8", "replace")) for x in zip(w, w[1:], w[2:])} for w in lists]
    common = Counter(x for own in held for x in own)
    seen: dict[int, list[set[int]]] = {}
    kept = []
    for text, own in zip(texts, held):
        # Copies share runs that hardly any other text has.
        rare = sorted((x for x in own if common[x] > 1), key=lambda x: (common[x], x))[:8]
        if not any(2 * len(own & other) > len(own | other) for x in rare for other in seen.get(x, ())):
            kept.append(text)
            for x in rare:
                seen.setdefault(x, []).append(own)
    return kept


def telling_stems(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words or their beginnings that more toxic texts hold than chance explains, the most telling first.

    Of those that begin alike only the most telling one is kept: its various endings
    would match ordinary words that end alike. Near copies count once, or all their words would tell.
    """
    toxic, ordinary = one_of_copies(toxic), one_of_copies(ordinary)
    (marked, plain), n, m = [Counter(x for t in p for x in stems(t)) for p in (toxic, ordinary)], len(toxic), len(ordinary)
    # By chance alone, a contrast exceeds x with a probability below exp(-x / 2).
    needed = 2 * math.log(max(1, len(marked)) / CHANCE)
    rising = [(c, w) for w, k in marked.items() if k * m > plain[w] * n and (c := contrast(k, n, plain[w], m)) >= needed]
    kept: list[str] = []
    begun: set[str] = set()
    for _, word in sorted(rising, key=lambda x: (-x[0], -len(x[1]), x[1])):
        begins = {word[:k] for k in range(1, len(word) + 1)}
        if word not in begun and begins.isdisjoint(kept):
            kept.append(word)
            begun |= begins
    return kept


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def train(toxic: list[str], ordinary: list[str], toxic_share: float = 0.5) -> ToxicityModel:
    """Learn from texts of both classes; ``toxic_share`` is how common toxic texts are.

    Two thirds of the texts make the dictionaries, the rest the calibration. With no
    text of either class, every text scores the share itself.
    """
    prior = math.log(min(max(toxic_share, 1e-3), 1 - 1e-3) / (1 - min(max(toxic_share, 1e-3), 1 - 1e-3)))
    toxic, ordinary = [list(dict.fromkeys(x)) for x in (toxic, ordinary)]
    if len(toxic) < 3 or len(ordinary) < 3:
        return ToxicityModel(b" " * 8, b" " * 8, offset=prior)
    parts = [(x[: -(len(x) // 3)], x[-(len(x) // 3) :]) for x in (toxic, ordinary)]
    plain = Counter(w for t in parts[1][0] for w in set(t.lower().split()))
    marks = telling_stems(parts[0][0], parts[1][0])
    frequent = [w for w, _ in sorted(plain.items(), key=lambda x: (-x[1], x[0]))]
    special = f" {'  '.join(reversed(marks))} ".encode()
    common = " ".join(reversed(frequent[:COMMON_WORDS])).encode()
    filler = " ".join(frequent[COMMON_WORDS : COMMON_WORDS + 1000 + len(special)]).encode()[: len(special)].ljust(len(special))
    model = ToxicityModel(special + common, filler + common)
    found = [model.savings(pa.array(p[1], pa.string())) for p in parts]
    shares = [(f.sum(0) + 0.5) / (f.sum() + 0.5 * f.shape[1]) for f in found]
    model.evidence = np.maximum(np.log(shares[0] / shares[1]), 0)
    total = np.concatenate(found) @ model.evidence
    model.slope, offset = fit_logistic(total, np.repeat([1.0, 0.0], [len(f) for f in found]))
    model.offset = offset - math.log(len(found[0]) / len(found[1])) + prior
    return model


def train_on(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` texts of each class of ``labels.toxic``, chosen by hashed id.

    Labels that are null or name no document are left out.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (1, 0)]
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in rows.orderBy(F.xxhash64("doc_id"), "text").select("toxic", "text").toLocalIterator():
        if len(texts[row.toxic]) < sample:
            texts[row.toxic].append(row.text)
    return train(texts[1], texts[0], counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """The ``score`` of every whole ``text``, with ``doc_id``. Null reads as empty; repeated rows stay."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        return lambda batch: {"doc_id": batch.column("doc_id"), "score": model.score(batch.column("text"))}

    return map_texts(df.select("doc_id", "text"), "doc_id long, score double", make)


def held_out(parts: int = 5):
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model that learned from the labels of four fifths."""
    documents = read_table(spark, source_dir, "documents")
    model = train_on(documents, read_table(spark, source_dir, "labels").where(~held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
