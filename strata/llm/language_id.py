"""Language of a text by a bidirectional gated recurrent network over its bytes.

Two small recurrent networks read a text from both ends and give each byte position a
probability for every language; a document's probabilities are their mean. Training
is backpropagation through time in numpy on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import filled, map_texts, slices
from strata.llm.toxicity import held_out
from strata.session import read_table

UNKNOWN = "und"
LEAST_SCORE = 0.3  # of a text that is in some known language
UNITS = 12
WINDOW = 128  # bytes that the networks read at a time
SAMPLE = 400  # labelled texts of each language to learn from
STEPS, BATCH, TRAIN_WINDOW = 1200, 256, 32
PAD = 256
GROUP = 4096  # windows read side by side


def squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def read(inputs: np.ndarray, table: np.ndarray, mix: np.ndarray) -> Iterator[tuple]:
    """Run one network over ``inputs`` (steps by windows); yields the state and gates of each step."""
    h = np.zeros((inputs.shape[1], mix.shape[1]), np.float32)
    for x in inputs:
        keep = squash(table[0].take(x, 0) + h @ mix[0])
        reset = squash(table[1].take(x, 0) + h @ mix[1])
        old = h @ mix[2]
        new = old * reset
        new += table[2].take(x, 0)
        np.tanh(new, out=new)
        before, h = h, h - new
        h *= keep
        h += new
        yield h, (before, keep, reset, old, new)


@dataclass
class LanguageModel:
    """Weights of both networks and of the labels; no languages: everything is unknown."""

    languages: list[str]
    table: np.ndarray  # direction, gate, byte, unit
    mix: np.ndarray  # direction, gate, unit, unit
    out: np.ndarray  # both states and a constant, to languages

    def label(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of each language (first axis) at each step of each window."""
        half = self.mix.shape[-1]
        logits = np.empty((len(self.languages), *inputs.shape), np.float32)
        ahead, back = self.out[:half], self.out[half:-1]
        for t, (h, _) in enumerate(read(inputs, self.table[0], self.mix[0])):
            np.matmul(ahead.T, h.T, out=logits[:, t])
        for t, (h, _) in enumerate(read(inputs[::-1], self.table[1], self.mix[1])):
            logits[:, len(inputs) - 1 - t] += back.T @ h.T
        logits += self.out[-1][:, None, None]
        np.exp(logits, out=logits)
        logits /= logits.sum(0)
        return logits

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The mean over all byte positions of each text; zeros for an empty text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = (np.cumsum(lengths) - lengths)[owner] + nth * WINDOW
        data = np.frombuffer(b"".join(texts) + b"\0" * WINDOW, np.uint8)
        total = np.zeros((len(texts), len(self.languages)))
        sums = np.zeros((len(owner), len(self.languages)))
        for k in range(0, len(owner), GROUP):
            rows = slice(k, k + GROUP)
            size = np.minimum(lengths[owner[rows]] - nth[rows] * WINDOW, WINDOW)
            inside = np.arange(WINDOW)[:, None] < size
            inputs = np.where(inside, data[first[rows] + np.arange(WINDOW)[:, None]], PAD)
            sums[rows] = np.einsum("ltw,tw->wl", self.label(inputs), inside.astype(np.float32))
        np.add.at(total, owner, sums)
        return total / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        texts = filled(texts)
        letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = self.probabilities(pc.cast(texts, pa.binary()).to_pylist())
        best = found.argmax(1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        return names, np.clip(np.where(letters, found[np.arange(len(best)), best], 0), 0, 1)


def gradients(model: LanguageModel, inputs: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    half, steps = model.mix.shape[-1], len(inputs)
    runs = [list(read(x, model.table[d], model.mix[d])) for d, x in enumerate((inputs, inputs[::-1]))]
    states = np.stack([np.stack([r[0] for r in runs[0]]), np.stack([r[0] for r in runs[1]])[::-1]])
    features = np.concatenate([states[0], states[1], np.ones((*inputs.shape, 1), np.float32)], 2)
    logits = features @ model.out
    error = np.exp(logits - logits.max(2, keepdims=True))
    error /= error.sum(2, keepdims=True)
    error[:, np.arange(len(truth)), truth] -= 1
    error /= error.shape[0] * error.shape[1]
    out = features.reshape(-1, features.shape[2]).T @ error.reshape(-1, error.shape[2])
    table, mix = np.zeros_like(model.table), np.zeros_like(model.mix)
    for d in (0, 1):
        back = error @ model.out[d * half : (d + 1) * half].T
        order = inputs if d == 0 else inputs[::-1]
        back = back if d == 0 else back[::-1]
        pulls = np.empty((3, steps, len(truth), half), np.float32)
        later = np.zeros((len(truth), half), np.float32)
        for t in range(steps - 1, -1, -1):
            before, keep, reset, old, new = runs[d][t][1]
            dh = later + back[t]
            pulls[2, t] = dh * (1 - keep) * (1 - new * new)
            pulls[0, t] = dh * (before - new) * keep * (1 - keep)
            pulls[1, t] = pulls[2, t] * old * reset * (1 - reset)
            pulled = pulls[2, t] * reset
            later = dh * keep + pulls[0, t] @ model.mix[d, 0].T + pulls[1, t] @ model.mix[d, 1].T + pulled @ model.mix[d, 2].T
            mix[d, 0] += before.T @ pulls[0, t]
            mix[d, 1] += before.T @ pulls[1, t]
            mix[d, 2] += before.T @ pulled
        for gate in range(3):
            for unit in range(half):
                table[d, gate, :, unit] = np.bincount(order.ravel(), pulls[gate, ..., unit].ravel(), PAD + 1)
    return [table, mix, out]


def train(texts: list[bytes], languages: list[str], steps: int = STEPS, units: int = UNITS, seed: int = 7) -> LanguageModel:
    """Learn from labelled texts. Each batch draws languages evenly, then texts, then windows."""
    kinds = sorted(set(languages))
    random = np.random.default_rng(seed)
    model = LanguageModel(
        kinds,
        random.normal(0, 0.3, (2, 3, PAD + 1, units)).astype(np.float32),
        random.normal(0, 0.3, (2, 3, units, units)).astype(np.float32),
        random.normal(0, 0.1, (2 * units + 1, len(kinds))).astype(np.float32),
    )
    by_kind = [[np.frombuffer(t, np.uint8) for t, n in zip(texts, languages) if n == k and t] for k in kinds]
    weights = [model.table, model.mix, model.out]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(kinds) and all(by_kind) else 1):
        truth = random.integers(0, len(kinds), BATCH)
        inputs = np.full((TRAIN_WINDOW, BATCH), PAD)
        for column, kind in enumerate(truth):
            text = by_kind[kind][random.integers(len(by_kind[kind]))]
            at = random.integers(0, max(1, len(text) - TRAIN_WINDOW + 1))
            piece = text[at : at + TRAIN_WINDOW]
            inputs[: len(piece), column] = piece
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, gradients(model, inputs, truth), mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.table[:, :, PAD] = 0  # past the end of a text the state stays zero
    return model


def train_on(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``sample`` texts of each non-null ``lang``, chosen by hashed id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = documents.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    picked = labelled.select("doc_id", "lang", F.row_number().over(order).alias("nth")).where(F.col("nth") <= sample)
    rows = labelled.select("doc_id", "lang", "text").where("text IS NOT NULL").join(
        F.broadcast(picked.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi"
    )
    held: dict[str, list[bytes]] = {}
    for row in rows.orderBy(F.xxhash64("doc_id"), "text").toLocalIterator():
        if len(texts := held.setdefault(row.lang, [])) < sample and row.text:
            texts.append(row.text.encode("utf-8", "replace"))
    return train([t for x in held.values() for t in x], [k for k, x in held.items() for _ in x])


def identify_language(df: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` of every whole ``text``, with ``doc_id``; repeated rows stay.

    Texts that are null or hold no letter are ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def label(batch: pa.RecordBatch) -> dict:
            names, scores = model.predict(batch.column("text"))
            return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": scores}

        return label

    return map_texts(df.select("doc_id", "text"), "doc_id long, lang_pred string, score double", make)


def keep_identified(df: DataFrame, model: LanguageModel, least: float = LEAST_SCORE) -> DataFrame:
    """Rows whose ``text`` is in a known language, with all columns; ``lang`` is filled in where null.

    Texts without letters, and those whose likeliest language scores below ``least``, go.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names, scores = shared.value.predict(part.column("text"))
                names = pa.array(names, pa.string())
                lang = part.schema.get_field_index("lang")
                part = part.set_column(lang, "lang", pc.coalesce(part.column("lang"), names))
                yield part.filter(pc.and_(pc.not_equal(names, UNKNOWN), pa.array(scores >= least)))

    return df.mapInArrow(run, df.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from four fifths of them."""
    documents = read_table(spark, source_dir, "documents")
    labelled = identify_language(documents, train_on(documents.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
