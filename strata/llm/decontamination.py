"""Benchmark passages in documents, also when a few words were changed.

A random walk reads a text word by word and at each step emits the current word and
then, by a hash of that word and the step, moves on or stays. Two texts that differ in
few edits fall back into step soon, so their walks agree at most steps: edit distance
becomes Hamming distance. Keys made of the words at a few random steps therefore
match for near copies. Walks are short and start at every word of a document and of
a benchmark item, so that any part of a copy can give it away, whatever became of
its opening. Items with an equal key are compared exactly, by edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import filled, runs, slices, split_words
from strata.llm.ngram_join import mixed, word_hashes
from strata.session import read_table

SLICE = 1 << 20  # bytes of text that are searched at a time
MIN_WORDS = 8  # shorter items are everyday phrases, for which no document is dropped
EDITS = 0.15  # of an item's words may differ
RECALL = 0.99  # of copies with all of those edits
REACH = 8  # steps of a walk, which reads about half as many words
SAMPLES, STEPS_IN_KEY = 4, 3
TRIED_WALKS = 64  # after which keys count as unfit for so many edits
BLOCK_BYTES = 4 << 20  # of items that are broadcast at a time, about
FILTER_BITS = 20
COMPARED_WORDS = 2 << 20  # of texts that are compared with items at a time
STARTS = 8192  # walks side by side, few enough for a processor's cache


def walk_keys(words: np.ndarray, starts: np.ndarray, walk: int) -> Iterator[np.ndarray]:
    """Keys of the walks from ``starts``: for each sample of steps, a key for each start.

    ``words`` are hashes; walks that run over the end stay on the last word.
    """
    random = np.random.default_rng(1000 + walk)
    chosen = [set(random.choice(REACH, STEPS_IN_KEY, replace=False).tolist()) for _ in range(SAMPLES)]
    words = np.concatenate([words, np.repeat(words[-1:], REACH)])
    moves = mixed(words ^ np.uint64(0x9E3779B97F4A7C15 * (walk + 1) % (1 << 64))).view(np.int64)
    at = starts.astype(np.int64)
    move = np.empty_like(at)
    keys = [np.full(len(at), sample, np.uint64) for sample in range(SAMPLES)]
    for step in range(REACH):
        here = None
        for key, steps in zip(keys, chosen):
            if step in steps:
                here = words[at] if here is None else here
                key += here
                key *= np.uint64(0xD1342543DE82EF95)
        np.take(moves, at, out=move, mode="wrap")
        move >>= step
        move &= 1
        at += move
    yield from keys


def edit_distances(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The fewest word edits that turn each item into some part of its text, and where that ends."""
    width, height = max(map(len, texts)), max(map(len, items))
    text = np.zeros((len(texts), width), np.uint64)
    item = np.zeros((len(items), height), np.uint64)
    for k, (a, b) in enumerate(zip(items, texts)):
        item[k, : len(a)], text[k, : len(b)] = a, b
    sizes, spans = np.array([len(a) for a in items]), np.array([len(b) for b in texts])
    column = np.arange(width + 1)
    row = np.where(column <= spans[:, None], 0, 10**6)
    best = np.zeros((len(items), width + 1), np.int64)
    for k in range(height):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (text != item[:, k : k + 1]))
        row = np.minimum.accumulate(new - column, 1) + column
        row[column > spans[:, None]] = 10**6
        best[sizes == k + 1] = row[sizes == k + 1]
    end = best.argmin(1)
    return best[np.arange(len(items)), end], end


@dataclass
class PassageIndex:
    """Keys of benchmark items for every walk, and the items' words.

    ``owners`` are the places of the keys' starts among the words of all items. ``phrases``
    are short items that must match exactly: for each length, sorted keys and numbers of names.
    """

    names: list
    items: list[np.ndarray]
    walks: int
    keys: np.ndarray
    owners: np.ndarray
    phrases: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self):
        self.sizes = np.array([len(i) for i in self.items], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        held = [self.pair(i, np.full(len(i), k)) for k, i in enumerate(self.items)]
        self.holds = np.zeros(1 << max(16, int(self.sizes.sum()).bit_length() + 4), bool)
        for pairs in held:
            self.holds[pairs & len(self.holds) - 1] = True

    def pair(self, words: np.ndarray, items: np.ndarray) -> np.ndarray:
        """A number for a word in an item."""
        return (words * np.uint64(0xD1342543DE82EF95) + items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)).view(np.int64)

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of ``words``, numbers of items that share a key, and where in the item it starts, each once."""
        present = np.zeros(1 << FILTER_BITS, bool)
        shift = np.uint64(64 - FILTER_BITS)
        present[self.keys >> shift] = True
        total = int(self.sizes.sum())
        found = [np.zeros(0, np.int64)]
        for walk in range(self.walks):
            for start in range(0, len(words), STARTS):
                near = words[start : start + STARTS + REACH + 1]
                for key in walk_keys(near, np.arange(min(STARTS, len(words) - start)), walk):
                    at = np.flatnonzero(present[(key >> shift).view(np.int64)])
                    first, last = (np.searchsorted(self.keys, key[at], side) for side in ("left", "right"))
                    if last.sum() > first.sum():
                        found.append(np.repeat(at + start, last - first) * total + self.owners[runs(first, last - first)])
        pairs = np.unique(np.concatenate(found))
        at, place = pairs // max(1, total), pairs % max(1, total)
        item = np.searchsorted(self.begins, place, "right") - 1
        return at, item, place - self.begins[item]


def item_keys(items: list[np.ndarray], walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one walk from every word with enough others after it, and that word's place among those of all items."""
    sizes = np.array([len(i) for i in items])
    starts = runs(np.cumsum(sizes) - sizes, np.maximum(sizes - STEPS_IN_KEY, 1))
    return np.concatenate(list(walk_keys(np.concatenate(items), starts, walk))), np.tile(starts, SAMPLES)


def edited(item: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """A copy with so many words changed, left out or added, between other words."""
    copy = item.tolist()
    for cut, new in random.permutation([(1, 1), (1, 0), (0, 1)])[random.integers(0, 3, edits)].tolist():
        at = int(random.integers(len(copy)))
        copy[at : at + cut] = random.integers(1, 1 << 62, new).tolist()
    return np.array([*random.integers(1, 1 << 62, REACH), *copy, *random.integers(1, 1 << 62, REACH)], np.uint64)


def walks_for(items: list[np.ndarray], edits: float, recall: float) -> int:
    """How many walks find that share of copies with all allowed edits, tried on copies of some items."""
    random = np.random.default_rng(11)
    some = [items[k] for k in random.integers(0, len(items), 400)]
    copies = [edited(i, int(edits * len(i)), random) for i in some]
    (ends, words), (copy_ends, copy_words) = [(np.cumsum([len(x) for x in xs]), np.concatenate(xs)) for xs in (some, copies)]
    owner = np.tile(np.searchsorted(copy_ends, np.arange(len(copy_words)), "right"), SAMPLES).astype(np.uint64)
    found = np.zeros(len(some), bool)
    for walk in range(TRIED_WALKS):
        keys, places = item_keys(some, walk)
        # Only a key of the copied item itself counts.
        true = mixed(keys) + np.searchsorted(ends, places, "right").astype(np.uint64)
        near = mixed(np.concatenate(list(walk_keys(copy_words, np.arange(len(copy_words)), walk)))) + owner
        found[owner[np.isin(near, true)].view(np.int64)] = True
        if found.mean() >= recall:
            return walk + 1
    raise ValueError(f"{TRIED_WALKS} walks find only {found.mean():.0%} of copies with {edits:.0%} of their words edited")


def phrase_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of that many words."""
    key = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        key = (key + words[k : k + len(key)]) * np.uint64(0xD1342543DE82EF95)
    return key


def build_index(names: list, texts: list[str | None], edits: float = EDITS, recall: float = RECALL, least: int = 1) -> PassageIndex:
    """Index the items that have at least ``least`` words."""
    codes, starts, known = split_words(pc.ascii_lower(filled(pa.array(texts, pa.string()))))
    words = word_hashes(known)[codes] if len(codes) else np.zeros(0, np.uint64)
    sizes = np.diff(starts)
    exact = (sizes < MIN_WORDS) & ((edits * sizes).astype(np.int64) == 0)
    kept, short = [np.flatnonzero((sizes >= max(1, least)) & on) for on in (~exact, exact)]
    items = [words[starts[k] : starts[k + 1]] for k in kept]
    phrases = {}
    for size in np.unique(sizes[short]).tolist():
        own = np.flatnonzero(sizes[short] == size)
        keys = np.concatenate([phrase_keys(words[starts[k] : starts[k + 1]], size) for k in short[own]])
        order = np.argsort(keys, kind="stable")
        phrases[size] = keys[order], own[order] + len(items)
    walks, keys, owners = 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if items:
        walks = walks_for(items, edits, recall)
        keys, owners = (np.concatenate(x) for x in zip(*(item_keys(items, w) for w in range(walks))))
    order = np.argsort(keys, kind="stable")
    return PassageIndex([names[k] for k in [*kept, *short]], items, walks, keys[order], owners[order], phrases)


def find_phrases(index: PassageIndex, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Where each text first holds each of the phrases, as ``find_in`` tells it."""
    for size, (keys, items) in index.phrases.items():
        run = phrase_keys(words, size)
        at = np.flatnonzero(np.isin(run, keys))
        owner = np.searchsorted(starts, at, "right") - 1
        inside = at + size <= starts[owner + 1]
        at, owner = at[inside], owner[inside]
        first = np.searchsorted(keys, run[at])
        once = np.unique(owner * len(keys) + first, return_index=True)[1]
        at, owner, first = at[once], owner[once], first[once]
        count = np.searchsorted(keys, run[at], "right") - first
        begin = np.repeat(at - starts[owner], count)
        yield from zip(np.repeat(owner, count).tolist(), items[runs(first, count)].tolist(), begin.tolist(), (begin + size).tolist(), [0] * len(begin))


def find_in(index: PassageIndex, texts: pa.Array, edits: float) -> list[tuple[int, int, int, int, int]]:
    """Text, item, first word, end word and edits of the best match of each item in each text."""
    codes, starts, known = split_words(pc.ascii_lower(filled(texts)))
    if not len(codes):
        return []
    words = word_hashes(known)[codes]
    phrases = list(find_phrases(index, words, starts))
    if not index.items:
        return sorted(phrases)
    at, item, offset = index.candidates(words)
    owner = np.searchsorted(starts, at, "right") - 1
    allowed = (edits * index.sizes[item]).astype(np.int64)
    # Keys all along a copy tell about the same begin of it, give or take the edits: they are compared together.
    begin = (at - offset) // (allowed + 1) * (allowed + 1)
    order = np.lexsort((begin, item, owner))
    changed = [np.diff(x[order], prepend=-1) != 0 for x in (owner, item)] + [np.diff(begin[order], prepend=np.iinfo(np.int64).min // 2) != 0]
    once = order[np.logical_or.reduce(changed)]
    item, owner, allowed, begin = item[once], owner[once], allowed[once], begin[once]
    end = np.minimum(starts[owner + 1], begin + index.sizes[item] + 2 * allowed + 2)
    begin = np.maximum(starts[owner], begin - allowed - 2)
    if len(item):
        # A match keeps all but the allowed number of an item's words, in any part of the text.
        inside = index.pair(words[runs(begin, end - begin)], np.repeat(item, end - begin)) & len(index.holds) - 1
        shared = np.add.reduceat(index.holds[inside].astype(np.int64), np.cumsum(end - begin) - (end - begin))
        on = shared >= index.sizes[item] - allowed
        item, owner, allowed, begin, end = item[on], owner[on], allowed[on], begin[on], end[on]
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    together = max(1, min(1000, COMPARED_WORDS // int((end - begin).max(initial=1))))
    for k in range(0, len(item), together):
        rows = range(k, min(k + together, len(item)))
        distance, last = edit_distances([index.items[item[r]] for r in rows], [words[begin[r] : end[r]] for r in rows])
        last += begin[k : k + together] - starts[owner[k : k + together]]
        for r, d, e in zip(rows, distance.tolist(), last.tolist()):
            if d <= allowed[r]:
                match = d, max(0, e - int(index.sizes[item[r]])), e
                pair = int(owner[r]), int(item[r])
                best[pair] = min(match, best.get(pair, match))
    return sorted(phrases + [(text, item, first, last, d) for (text, item), (d, first, last) in best.items()])


def indexes(benchmark: DataFrame, edits: float, least: int = 1) -> Iterator[Broadcast]:
    """Indexes of all items with at least ``least`` words (``item_id``, ``text``), each over a block of bounded size."""
    blocks = max(1, math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([r.item_id for r in rows], [r.text for r in rows], edits, least=least))


def find_passages(df: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Benchmark items in every whole ``text``: ``doc_id``, ``item_id``, ``first_word``, ``end_word``, ``edits``.

    One row for each item that a row of ``df`` holds with at most that share of its words
    changed, added or left out; case and white space don't count. Repeated rows give
    repeated results; null and empty texts none.
    """
    names = ["doc_id", "item_id", "first_word", "end_word", "edits"]
    schema = ", ".join(f"{n} long" for n in names)

    def found_with(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, size=SLICE):
                    rows = find_in(shared.value, part.column("text"), edits)
                    text, item, *rest = map(list, zip(*rows)) if rows else ([],) * 5
                    ids = part.column("doc_id").take(pa.array(text, pa.int64()))
                    items = [shared.value.names[i] for i in item]
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (items, *rest))], names)

        return df.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.union, map(found_with, indexes(benchmark, edits)))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Rows of ``df`` whose ``text`` holds no benchmark item of at least ``MIN_WORDS`` words, with all columns."""

    def clean_of(df: DataFrame, shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, size=SLICE):
                    clean = np.ones(len(part), bool)
                    clean[[row[0] for row in find_in(shared.value, part.column("text"), edits)]] = False
                    yield part.filter(pa.array(clean))

        return df.mapInArrow(run, df.schema)

    return reduce(clean_of, indexes(benchmark, edits, MIN_WORDS), df)


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
