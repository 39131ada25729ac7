"""Groups of documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches a
threshold. The search is exact up to collisions of 64-bit hashes:

1. Equal sets are one text from here on.
2. Every set is cut into parts by ranges of its hashes, so many that linked sets have an
   equal part: for small sets one more than the most hashes in which they can differ, for
   large ones fewer, as many of them stay equal. Texts of like size with an equal part form
   a cluster, which holds every link of its texts.
3. Clusters are dealt to cells of bounded size. In a cell each text looks for those
   that share enough of its hashes: the short inverted lists are merged, and what
   occurs in them often enough is sought in the long ones by binary search.
4. Links join texts to components, named by their smallest document id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from math import ceil, exp, floor, log2, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import filled, flag_likely, map_texts, slices, split_words
from strata.llm.components import connected_components
from strata.session import cut_lineage, read_table

WORDS = 4
PERCENT = 85
CELL = 1_500_000  # hashes that a search holds at a time, about
TEXT_WEIGHT = 400  # hashes that a text counts for besides its own
SLICE = 1 << 20  # bytes of text that become sets at a time
SURE = 30  # equal parts that linked large sets have on average, at least
NO_SPARE = 1 << 30
LONG_LISTS = 0.05  # the higher, the more lists are merged and the fewer are probed


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to another one."""
    x = x ^ x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def shingle_sets(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the ``width``-word runs of each text, and where each starts.

    A text with fewer words has one run of all its words; one without words has none.
    """
    codes, starts, words = split_words(pc.ascii_lower(filled(texts)))
    counts = np.diff(starts)
    hashed = word_hashes(words)[codes] if len(codes) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), counts)
    rolled = np.zeros(len(hashed), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([hashed[k:], np.zeros(min(k, len(hashed)), np.uint64)])
    last = np.maximum(starts[1:] - width, starts[:-1])
    whole = np.arange(len(hashed)) <= last[owner] if len(hashed) else np.zeros(0, bool)
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[text])
        for h in hashed[starts[text] : starts[text + 1]].tolist():
            value = (value * 0x9E3779B97F4A7C15 + h) % (1 << 64)
        rolled[starts[text]] = value
    rolled, owner = mixed(rolled[whole]), owner[whole]
    order = np.lexsort([rolled, owner])
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


@cache
def size_classes(percent: int) -> list[tuple[int, int, int, int]]:
    """For each class of set sizes: the first size, the largest partner, parts and spare parts.

    A set's linked partner of the same size or more is in its own class or the next.
    A few spare parts make up for parts that are empty in both sets. Differences fall on parts
    at random, so in large sets many parts escape them. Those have fewer and larger parts, of
    which ``SURE`` are expected to be equal, and no spare ones: none is, with a chance of 1e-13.
    """
    if percent == 100:  # only equal sets link, and those are one text already
        return [(1, 1 << 31, 0, NO_SPARE)]
    found, low = [], 1
    while low < 1 << 31:
        high = low * 100 // percent + 1
        partner = (high - 1) * 100 // percent
        apart = (high - 1 + partner) * (100 - percent) // (100 + percent)
        empty = (apart + 1) * exp(-low / (apart + 1))
        spare = max(2, floor(empty + 3 * sqrt(empty)))
        parts = apart + 1 + spare if apart else 0
        enough = lambda p: p * exp(-apart / p) * (1 - exp(-low / p)) >= SURE
        fewer = bisect_left(range(1, parts), True, key=enough) + 1
        found.append((low, partner, min(fewer, parts), NO_SPARE if fewer < parts else spare))
        low = high
    return found


def part_keys(hashes: np.ndarray, starts: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each part of each set, the number of its set, and 1 where the set is a guest.

    A set is cut once as its own size class is, and once, as a guest, as the class before is.

    Linked sets that aren't equal share at least one key. Should all parts that two sets
    have in common be empty, they are more than the spare ones. Then the first empty parts
    of both, all but as many as there are spare less one, have two in common; so for sets
    with that many empty parts each two of those are a key as well.
    """
    classes = np.array(size_classes(percent))
    sizes = np.diff(starts)
    own = np.searchsorted(classes[:, 0], sizes, "right") - 1
    keys, sets, guests = [], [], []
    for step in (0, 1):
        scheme = np.maximum(own - step, 0)
        parts = np.where((own >= step) & (sizes > 0) & (sizes <= classes[scheme, 1]), classes[scheme, 2], 0)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        on = parts[owner] > 0
        owner, value = owner[on], hashes[on]
        if not len(owner):
            continue
        part = ((value >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
        owner, part = owner[first], part[first]
        salt = (scheme[owner] << 32 | part).astype(np.uint64)
        keys.append(mixed(np.add.reduceat(value, first) + mixed(salt)))
        sets.append(owner)
        guests.append(np.full(len(owner), step))
        missing = parts - np.bincount(owner, minlength=len(sizes))
        for text in np.flatnonzero((parts > 0) & (missing > classes[scheme, 3])):
            spare = int(classes[scheme[text], 3])
            empty = np.setdiff1d(np.arange(parts[text]), part[owner == text])[: missing[text] - spare + 1]
            one, two = (empty[i].astype(np.uint64) for i in np.triu_indices(len(empty), 1))
            keys.append(mixed(mixed(one << np.uint64(32) | two) + np.uint64(scheme[text] + 1)))
            sets.append(np.full(len(one), text))
            guests.append(np.full(len(one), step))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(sets), np.concatenate(guests)


def chained(part: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with fewer rows for a part that many nodes have.

    One node stands for all that have a part. The others get a key of their own with it.
    """
    order = np.lexsort([node, part])
    part, node = part[order], node[order]
    first = np.ones(len(part), bool)
    first[1:] = part[1:] != part[:-1]
    head = node[first][np.cumsum(first) - 1]
    pairs = np.unique(np.stack([head[~first], node[~first]], 1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    own = mixed(mixed(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)).view(np.int64)
    return np.concatenate([part[first], own, own]), np.concatenate([node[first], pairs[:, 0], pairs[:, 1]])


def digests(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """An even 64-bit digest of each set. The next odd number stands for the set as a guest."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes), dtype=np.uint64)])
    return mixed(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64) & ~1


def links(hashes: np.ndarray, starts: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones in order of size that link with it.

    With ``t`` hashes needed, up to ``t - 1`` of the longest inverted lists stay out of
    the merge; a text must occur in the others often enough to be probed in those.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    _, code = np.unique(hashes, return_inverse=True)
    holder = rank[np.repeat(np.arange(len(sizes)), sizes)]
    by_code = np.lexsort([holder, code])
    lists, first = holder[by_code], np.concatenate([[0], np.cumsum(np.bincount(code))])
    for at, text in enumerate(order):
        size = int(sizes[text])
        mine = code[starts[text] : starts[text + 1]]
        length = first[mine + 1] - first[mine]
        if size < 2 or (length > 1).sum() * 100 < percent * size:
            continue
        # Sizes fall with the rank: partners are those after this text and not too small.
        least = ceil(percent * size / 100)
        mine = mine[np.argsort(length, kind="stable")]
        kept_out = min(least - 1, int(least / (LONG_LISTS * log2(length.max() + 1) + 1)))
        short, long = mine[: size - kept_out], mine[size - kept_out :]
        merged = np.concatenate([lists[first[c] : first[c + 1]] for c in short])
        found, times = np.unique(merged[merged > at], return_counts=True)
        often = times >= least - kept_out
        found, times = found[often], times[often]
        for c in long if len(found) else ():
            inside = lists[first[c] : first[c + 1]]
            spot = np.minimum(np.searchsorted(inside, found), len(inside) - 1)
            times += inside[spot] == found
        linked = 100 * times >= percent * (size + sizes[order[found]] - times)
        if linked.any():
            yield int(text), order[found[linked]]


def search_cell(table: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of a cell: each text's component in it and number of linked documents.

    Only texts of one cluster link, and not two guests, which meet as hosts elsewhere.
    Where a cluster fills several cells, a cell holds two of its blocks (``side`` 0 and 1)
    and looks only between them; side 2 looks within.
    """
    lengths = pc.binary_length(table["hashes"]).to_numpy() // 8
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    side, copies, text, cluster, guest = (table[n].to_numpy() for n in ("side", "copies", "text", "cluster", "guest"))
    parent, linked = np.arange(len(text)), np.zeros(len(text), np.int64)

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for one, others in links(hashes, np.concatenate([[0], np.cumsum(lengths)]), percent):
        others = others[(cluster[others] == cluster[one]) & (guest[others] + guest[one] < 2) & ((side[others] == 2) | (side[others] != side[one]))]
        if not len(others):
            continue
        linked[one] += copies[others].sum()
        linked[others] += copies[one]
        for other in others.tolist():
            parent[top(other)] = top(one)
    on = np.flatnonzero(linked)
    return pa.table({"text": text[on], "near": text[[top(x) for x in on.tolist()]] if len(on) else text[on], "linked": linked[on]})


def near_duplicate_groups(df: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``group`` and ``key``.

    A set holds the distinct ``width``-word runs of a ``text``, lower-case for A to Z; a
    shorter text is one run. Rows link when ``100 * common >= percent * all``. Null and
    empty texts link with nothing. ``component_id`` is the smallest ``doc_id`` that links
    reach, and ``n_links`` counts the rows that a row links with. ``group`` is the same for
    all rows of a component, also where none has an id, and null without words; ``key``
    hashes id and text. Repeated rows stay, and rows without an id take part.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")

    def describe():
        def work(batch: pa.RecordBatch) -> dict:
            hashes, starts = shingle_sets(batch.column("text"), width)
            return {"doc_id": batch.column("doc_id"), "key": batch.column("key"), "n_shingles": np.diff(starts), "set": digests(hashes, starts)}

        return work

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, size=SLICE):
                hashes, starts = shingle_sets(part.column("text"), width)
                named = digests(hashes, starts)
                new = np.array([not (d in seen or seen.add(d)) for d in named.tolist()], bool)
                key, owner, guest = part_keys(hashes, starts, percent)
                on = new[owner]
                found = chained(key[on].view(np.int64), named[owner[on]] | guest[on])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["part", "node"])

    def sets():
        def work(batch: pa.RecordBatch) -> dict:
            hashes, starts = shingle_sets(batch.column("text"), width)
            data, at = memoryview(hashes.view(np.uint8)), (starts * 8).tolist()
            return {"text": digests(hashes, starts), "hashes": pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary())}

        return work

    texts = df.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    rows = cut_lineage(map_texts(texts, "doc_id long, key long, n_shingles long, set long", describe, SLICE))
    known = rows.where("n_shingles > 0").groupBy(F.col("set").alias("text")).agg(
        F.min("doc_id").alias("first_id"), F.min("key").alias("key"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")
    )
    # Texts with an equal part, each paired with one before it.
    grouped = df.select("text").mapInArrow(keys, "part long, node long").repartition("part").sortWithinPartitions("part", "node")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            part, node = (np.concatenate([a, c.to_numpy()]) for a, c in zip(last, batch.columns))
            on = (part[1:] == part[:-1]) & (node[1:] != node[:-1])
            pairs = np.unique(np.stack([node[1:][on], node[:-1][on]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            last = part[-1:], node[-1:]

    clusters = connected_components(grouped.mapInArrow(neighbours, "a long, b long"))
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("node", "cluster")
    guest = F.col("node").bitwiseAND(1)
    clusters = clusters.select((F.col("node") - guest).alias("text"), guest.alias("guest"), "cluster")
    members = clusters.join(known, "text").select("text", "guest", "cluster", "key", "copies", (F.col("size") + TEXT_WEIGHT).alias("weight"))
    members = cut_lineage(members)
    weights = members.groupBy("cluster").agg(F.sum("weight").alias("total"), F.min("guest").alias("host")).where("host = 0").drop("host")
    cells = max(1, ceil((members.agg(F.sum("weight")).first()[0] or 0) / CELL))
    block = F.pmod(F.xxhash64("text"), F.col("blocks"))
    dealt = members.join(weights.withColumn("blocks", F.ceil(F.col("total") / CELL)), "cluster").withColumn("block", block)
    # A small cluster goes whole to a shared cell, a large one by pairs of its blocks.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = dealt.select("*", other.alias("other")).select(
        "text", "key", "copies", "cluster", "guest",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(cells))).otherwise(
            F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
        ).alias("cell"),
        F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).cast("long").alias("side"),
    )
    # The filter also lets a few other texts through, which find no partner in the join below.
    wanted = flag_likely(texts.select("key", "text"), "key", members.select("key"), "wanted").where("wanted")
    full = map_texts(wanted.select("text"), "text long, hashes binary", sets, SLICE).dropDuplicates(["text"])
    found = full.join(dealt, "text").groupBy("cell").applyInArrow(
        lambda table: search_cell(table, percent), "text long, near long, linked long"
    )
    found = cut_lineage(found)
    roots = connected_components(found.select(F.col("text").alias("a"), F.col("near").alias("b")))
    linked = found.groupBy("text").agg(F.sum("linked").alias("linked"))
    named = known.join(roots.withColumnRenamed("node", "text"), "text", "left").withColumn("root", F.coalesce("root", "text"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").join(linked, "text", "left").select(
        F.col("text").alias("set"), "component_id", F.col("root").alias("group"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(named, "set", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(F.lit(0)).alias("n_links"),
        "group", "key",
    )


def keep_one_of_each(df: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``.

    Texts without words are in no group and stay; rows that repeat id and text are one.
    """
    blank = F.col("group").isNull()
    groups = near_duplicate_groups(df, width, percent).select("doc_id", "key", blank.alias("blank"), F.coalesce("group", "key").alias("group"))
    groups = cut_lineage(groups)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    several = groups.groupBy("blank", "group").agg(first, F.count("*").alias("rows")).where("rows > 1")
    shared = groups.join(several, ["blank", "group"]).select(F.col("key").alias("__row_key"), (F.col("key") != F.col("first.key")).alias("copy"))
    # Most rows are alone in their group. They stay where they are; only the others are shuffled.
    keyed = flag_likely(df.withColumn("__row_key", F.xxhash64("doc_id", "text")), "__row_key", shared.select("__row_key"), "__shared")
    kept = keyed.where("__shared").join(shared.where("copy"), "__row_key", "left_anti").dropDuplicates(["__row_key"])
    return keyed.where("NOT __shared").select(df.columns).union(kept.select(df.columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word runs."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents")).drop("group", "key")
