"""Phrases whose words stand together far more often than each of them occurs.

Texts are counted in shards. A shard's sorted word runs become an acyclic transducer in
layers: from the start an arc for each first word, from there one for each second and each
third, all ending in one state, with counts as weights. It is cut by prefix into ranges,
each of which holds about the same amount of text. For each range, the transducers of all shards are united and
their weights summed. The counts of a phrase's parts are then looked up in the ranges that hold them.

Words are known by 64-bit hashes of language and word; results are exact up to their collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import filled, slices
from strata.llm.ngram_join import mixed, word_hashes
from strata.session import read_table, stored

MIN_COUNT = 10
TOP = 2000
COVERED = 50  # percent of a phrase's occurrences in a longer phrase that make it a mere part
SHARD_TEXT = 4 << 20
RANGE_TEXT = 16 << 20
SHARD = "range long, names binary, pairs binary, triples binary, langs array<string>, words array<string>, counts array<long>"
ARCS = "lang string, word string, one long, two long, three long, n long, lead long"

# Lower-case letters, white space within a piece as a space, and whatever ends a piece as a line feed.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, the text each is from, and whether it goes on in the piece of the word before."""
    each = [t.encode() for t in filled(texts).to_pylist()]
    data = np.frombuffer(b"\n".join(each).translate(FOLD), np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes()))
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    follows = np.zeros(len(starts), bool)
    follows[1:] = piece[1:] == piece[:-1]
    first = np.cumsum([0, *(len(t) + 1 for t in each)])
    return words, np.searchsorted(first, starts, "right") - 1, follows


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, their summed weights, and where each key has gone."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, weights, len(distinct)).astype(np.int64), at


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one length and of numbers below 2**32, compressed."""
    return zstandard.compress(np.stack(columns).astype("<u4").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes(), 1)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 4, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(rows).view("<u4")[:, :, 0].astype(np.int64)


def range_of(prefix: np.ndarray, ranges: int) -> np.ndarray:
    return ((mixed(prefix) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def shard_transducers(texts: pa.Array, langs: pa.Array, ranges: int) -> pa.RecordBatch:
    """Count the runs of one to three words of some texts: a transducer for each range of prefixes."""
    words, text, follows = pieces(texts)
    coded, tongues = words.dictionary_encode(), langs.fill_null("und").dictionary_encode()
    kinds = max(1, len(coded.dictionary))
    tongue = tongues.indices.to_numpy()[text].astype(np.int64)
    code, distinct = pd.factorize(tongue * kinds + coded.indices.to_numpy())
    lang, word = distinct // kinds, distinct % kinds
    names = word_hashes(coded.dictionary)[word] + mixed(word_hashes(tongues.dictionary))[lang] if len(word) else np.zeros(0, np.uint64)
    names = mixed(names)
    order = np.argsort(names)
    names, lang, word = names[order], lang[order], word[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    code = rank[code]
    counts = np.bincount(code, minlength=len(names))

    size = max(1, len(names))
    begins = np.flatnonzero(follows) - 1
    pair, pair_n, at = summed(code[begins] * size + code[begins + 1], np.ones(len(begins)))
    pair_at = np.full(len(code) + 1, -1)
    pair_at[begins] = at
    begins = np.flatnonzero((pair_at[:-1] >= 0) & (pair_at[1:] >= 0))
    triple, triple_n, _ = summed(pair_at[begins] * size + code[begins + 2], np.ones(len(begins)))

    one, two = pair // size, pair % size
    pair_range = range_of(names[one] * np.uint64(3) + names[two], ranges)
    word_range, triple_range = range_of(names, ranges), pair_range[triple // size]
    by_word, by_pair, by_triple = (np.argsort(r, kind="stable") for r in (word_range, pair_range, triple_range))
    place = np.empty(len(pair), np.int64)  # of a pair among those of its range
    found = np.unique(np.concatenate([word_range, pair_range]))
    cuts = [np.searchsorted(r[o], [found, found + 1]).T.tolist() for r, o in ((word_range, by_word), (pair_range, by_pair), (triple_range, by_triple))]
    rows = {name: [] for name in ("range", "names", "pairs", "triples", "langs", "words", "counts")}
    for k, number in enumerate(found.tolist()):
        w, p, t = (o[slice(*cut[k])] for o, cut in zip((by_word, by_pair, by_triple), cuts))
        place[p] = np.arange(len(p))
        third = triple[t] % size
        local, at = np.unique(np.concatenate([one[p], two[p], third]), return_inverse=True)
        rows["range"].append(number)
        rows["names"].append(names[local].tobytes())
        rows["pairs"].append(packed(at[: len(p)], at[len(p) : 2 * len(p)], pair_n[p]))
        rows["triples"].append(packed(place[triple[t] // size], at[2 * len(p) :], triple_n[t]))
        rows["langs"].append(tongues.dictionary.take(pa.array(lang[w])).to_pylist())
        rows["words"].append(coded.dictionary.take(pa.array(word[w])).to_pylist())
        rows["counts"].append(counts[w].tolist())
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(rows.values(), kinds)], list(rows))


def united(table: pa.Table, least: int) -> pa.Table:
    """Unite the transducers of a range: every run that occurs ``least`` times, and each language's sum of words.

    A run of three words also carries the weight of the arc that leads to its last word.
    """
    each = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
    names = np.unique(np.concatenate(each))
    size = max(1, len(names))
    pairs, triples, before = [], [], 0
    for own, two, three in zip(each, table["pairs"].to_pylist(), table["triples"].to_pylist()):
        spot = np.searchsorted(names, own)
        two, three = unpacked(two, 3), unpacked(three, 3)
        pairs.append(np.stack([spot[two[0]] * size + spot[two[1]], two[2]]))
        triples.append(np.stack([three[0] + before, spot[three[1]], three[2]]))
        before += two.shape[1]
    pairs, triples = np.concatenate(pairs, 1), np.concatenate(triples, 1)
    pair, pair_n, at = summed(pairs[0], pairs[1])
    triple, triple_n, _ = summed(at[triples[0]] * size + triples[1], triples[2])
    often, thrice = pair_n >= least, triple_n >= least
    pair_of = triple[thrice] // size

    words = pa.table({"lang": table["langs"].combine_chunks().flatten(), "word": table["words"].combine_chunks().flatten(), "n": table["counts"].combine_chunks().flatten()})
    words = words.group_by(["lang", "word"]).aggregate([("n", "sum")])
    total = words.group_by("lang").aggregate([("n_sum", "sum")])
    words = words.filter(pa.array(words["n_sum"].to_numpy() >= least))
    own = word_hashes(words["word"].combine_chunks()) + mixed(word_hashes(words["lang"].combine_chunks())) if len(words) else np.zeros(0, np.uint64)

    name = lambda k: pa.array(names[k].view(np.int64))
    none = lambda n, kind=pa.int64(): pa.nulls(n, kind)
    parts = [
        [total["lang"], none(len(total), pa.string()), *[none(len(total))] * 3, total["n_sum_sum"], none(len(total))],
        [words["lang"], words["word"], pa.array(mixed(own).view(np.int64)), none(len(words)), none(len(words)), words["n_sum"], none(len(words))],
        [*[none(int(often.sum()), pa.string())] * 2, name(pair[often] // size), name(pair[often] % size), none(int(often.sum())), pa.array(pair_n[often]), none(int(often.sum()))],
        [*[none(int(thrice.sum()), pa.string())] * 2, name(pair[pair_of] // size), name(pair[pair_of] % size), name(triple[thrice] % size), pa.array(triple_n[thrice]), pa.array(pair_n[pair_of])],
    ]
    columns = [field.split()[0] for field in ARCS.split(", ")]
    return pa.concat_tables([pa.table(dict(zip(columns, part))) for part in parts])


def count_runs(df: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """Frequent runs of one to three words of ``text`` per ``lang``, as arcs, and the number of words of each language.

    A word's arc has its text and the name ``one``; longer runs have the names of their words.
    """
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_TEXT + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(part)
                length += part.column("text").nbytes
                if length > SHARD_TEXT:
                    yield finish(held)
                    held, length = [], 0
        if held:
            yield finish(held)

    def finish(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        return shard_transducers(*(pa.concat_arrays(table[c].chunks) for c in ("text", "lang")), ranges)

    shards = df.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(run, SHARD)
    return stored(shards.groupBy("range").applyInArrow(lambda table: united(table, least), ARCS), "word-runs")


def collocations(df: DataFrame, least: int = MIN_COUNT, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The best phrases of two and three words in ``text``, for each ``lang`` (null: ``und``).

    Words are lower-case for A to Z and stand between spaces and tabs; punctuation and line
    ends part a text into pieces, and phrases lie within one. A phrase occurs ``least`` times
    or more. Its score compares its count ``a`` with those of its two parts, ``l`` and ``r``, where
    it is cut at its weakest point: a million times a * a / (l * r), rounded down. Phrases of which ``covered`` percent lie in one
    longer phrase are left out. Null and empty texts hold nothing, and repeated rows count again.
    """
    arcs = count_runs(df, least)
    word = lambda k: arcs.where("word IS NOT NULL").select(F.col("one").alias(k), F.col("word").alias(f"{k}_word"), F.col("n").alias(f"{k}_n"), F.col("lang").alias(f"{k}_lang"))
    pairs = arcs.where("two IS NOT NULL AND three IS NULL").select("one", "two", F.col("n").alias("a"))
    triples = arcs.where("three IS NOT NULL").select("one", "two", "three", F.col("n").alias("a"), "lead")

    longer = triples.select("one", "two", "a").union(triples.select("two", "three", "a"))
    longer = longer.groupBy("one", "two").agg(F.max("a").alias("longer"))
    pairs = pairs.join(longer, ["one", "two"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
    pairs = pairs.join(word("one"), "one").join(word("two"), "two")
    cut = lambda l, r: F.struct(
        F.expr(f"(cast(1000000 AS decimal(38,0)) * cast(a AS decimal(19,0)) * cast(a AS decimal(19,0))) div (cast({l} AS decimal(19,0)) * cast({r} AS decimal(19,0)))").alias("score"),
        F.col(l).alias("l"), F.col(r).alias("r"),
    )
    pairs = pairs.select(F.col("one_lang").alias("lang"), F.concat_ws(" ", "one_word", "two_word").alias("phrase"), "a", cut("one_n", "two_n").alias("cut"))
    rest = arcs.where("two IS NOT NULL AND three IS NULL").select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("n").alias("rest"))
    triples = triples.join(rest, ["two", "three"]).join(word("one"), "one").join(word("two"), "two").join(word("three"), "three")
    triples = triples.withColumns({"first": cut("one_n", "rest"), "second": cut("lead", "three_n")}).select(
        F.col("one_lang").alias("lang"), F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"), "a",
        F.when(F.col("second.score") < F.col("first.score"), F.col("second")).otherwise(F.col("first")).alias("cut"),
    )
    totals = arcs.where("word IS NULL AND one IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = pairs.union(triples).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
