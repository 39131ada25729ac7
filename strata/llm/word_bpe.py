"""Word-level byte-pair encoding through a compiled lexicon.

The most frequent words of a corpus, counted by Spark, are compiled into a minimal
acyclic transducer: an automaton that shares prefixes and suffixes and whose arcs
add up to the number of the word read, which finds its ids. Workers memory-map the
compiled arrays. Words outside the lexicon are merged pair by pair, so ids always
equal those of the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
from collections.abc import Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import filled, map_texts, runs, slices, split_words
from strata.llm.word_ids import WordIds
from strata.session import read_table

LEXICON_WORDS = 50_000
TOKENIZER_FILE = "word_bpe_49k.json"
END = "</w>"
# The tokenizer's own split of a text: English endings, letters, single digits, other signs.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
LONG = 256  # bytes of a piece that is merged by itself
SLICE = 1 << 20  # bytes of text that are encoded at a time


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def compile_lexicon(words: Sequence[bytes], ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Compile sorted, distinct words into one block of 64-bit numbers.

    It holds five sizes, then the arcs (state and byte, target, output), which
    states end a word, and the ids of all words with their starts.
    """
    register: dict[tuple, int] = {}
    arcs: list[tuple[int, int, int, int]] = []
    counts: list[int] = []
    final: list[bool] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        state = register.get(key)
        if state is None:
            state = register[key] = len(counts)
            output = int(node[0])
            for byte, target in node[1]:
                arcs.append((state, byte, target, output))
                output += counts[target]
            counts.append(output)
            final.append(node[0])
        return state

    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = bool(word)
        last = word
    root = settle([False, path[0][1]])
    table = np.array(sorted(arcs), np.int64).reshape(-1, 4)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    parts = [
        np.array([len(table), len(final), len(words), len(ids), root]),
        table[:, 0] << 8 | table[:, 1], table[:, 2], table[:, 3], np.array(final), starts, ids,
    ]
    return np.concatenate([p.astype(np.int64) for p in parts]).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped from a scratch file of this process."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            data = np.memmap(file, np.int64, "r")
        arcs, states, words, _, self.root = map(int, data[:5])
        self.keys, self.targets, self.outputs, self.final, self.starts, self.flat = np.split(
            data[5:], np.cumsum([arcs, arcs, arcs, states, words + 1])
        )

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 where it isn't in the lexicon."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        found = np.full(len(words), -1)
        left = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        state, number = np.full(len(left), self.root), np.zeros(len(left), np.int64)
        step = 0
        while len(left):
            ends = lengths[left] == step
            done = left[ends]
            found[done] = np.where(self.final[state[ends]] > 0, number[ends], -1)
            left, state, number = left[~ends], state[~ends], number[~ends]
            key = state << 8 | text[starts[left] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[at] == key
            left, state, number = left[on], self.targets[at[on]], number[on] + self.outputs[at[on]]
            step += 1
        return found


class WordBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer: str, lexicon: bytes | None = None):
        described = json.loads(tokenizer)
        vocabulary = described["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        signs = byte_signs()
        self.inner = np.array([vocabulary[s] for s in signs])
        self.last = np.array([vocabulary[s + END] for s in signs])
        pairs = np.array([[vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs[:, 0])
        self.pairs, self.merged = pairs[self.rank, 0], pairs[:, 1]
        names = {i: t for t, i in (vocabulary | self.special).items()}
        self.names = pa.array([names.get(i, "") + " " for i in range(max(names) + 1)])
        self.pieces = regex.compile(PIECES)
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.lexicon = Lexicon(lexicon) if lexicon else None

    def split(self, word: str) -> list[str]:
        """Normalised pieces of a word, and the special tokens that it holds."""
        if "<" in word and (marks := self.marks.findall(word)):
            between = self.marks.split(word)
            return [p for a, m in zip(between, [*marks, ""]) for p in (*self.split(a), m) if p]
        if not word.isascii():
            # Each capital sigma is lowered by itself, wherever it stands.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        word = word.lower()
        return [word] if word.isalpha() else self.pieces.findall(word)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; ``len(self.merged)`` where it can't be joined."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0), self.rank[at], len(self.merged))

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.rank.tolist()))

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of one long piece: the same joins in the same order as in :meth:`merge`, taken from a heap."""
        size, ranks = len(symbols), self.ranks(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks < len(self.merged))
        heap = list(zip(ranks[at].tolist(), at.tolist()))
        heapify(heap)
        ids, after, before = symbols.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            rank, left = heappop(heap)
            right = after[left]
            if ids[left] < 0 or right == size or self.rank_of.get(ids[left] << 32 | ids[right]) != rank:
                continue  # one of the two has been joined since
            ids[left], ids[right] = int(self.merged[rank]), -1
            after[left] = end = after[right]
            if end < size:
                before[end] = left
            for one, two in ((before[left], left), (left, end)):
                if one >= 0 and two < size and (found := self.rank_of.get(ids[one] << 32 | ids[two])) is not None:
                    heappush(heap, (found, one))
        found = np.array(ids)
        return found[found >= 0]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has.

        In each round every piece joins its leftmost pair of the lowest rank, until
        none has such a pair. Pieces of like length go together, and long ones alone.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[text]
        symbols[starts + lengths - 1] = self.last[text[starts + lengths - 1]]
        order = np.argsort(lengths, kind="stable")
        counts = np.zeros(len(pieces), np.int64)
        short = int(np.searchsorted(lengths[order], LONG))
        for piece in order[short:].tolist():
            ids = self.merge_long(symbols[starts[piece] : starts[piece] + lengths[piece]])
            counts[piece] = len(ids)
            symbols[starts[piece] : starts[piece] + len(ids)] = ids
        for k in range(0, short, 4096):
            rows = order[k : min(k + 4096, short)]
            width = int(lengths[rows[-1]])
            ids = np.full((len(rows), width + 1), -1)
            inside = np.arange(width + 1) < lengths[rows, None]
            ids[inside] = symbols[runs(starts[rows], lengths[rows])]
            ranks = self.ranks(ids[:, :-1], ids[:, 1:])
            while True:
                at = ranks.argmin(1)
                best = ranks[np.arange(len(rows)), at]
                on = best < len(self.merged)
                if not on.all():
                    done, kept = rows[~on], ids[~on] >= 0
                    counts[done] = kept.sum(1)
                    symbols[runs(starts[done], counts[done])] = ids[~on][kept]
                    rows, ids, ranks, at, best = rows[on], ids[on], ranks[on], at[on], best[on]
                if not len(rows):
                    break
                row, width = np.arange(len(rows)), ids.shape[1]
                ids[row, at] = self.merged[best]
                ids = np.delete(ids.ravel(), row * width + at + 1).reshape(len(rows), -1)
                ranks = np.delete(ranks.ravel(), row * (width - 1) + at).reshape(len(rows), -1)
                if width == 2:
                    ids, ranks = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1), np.full((len(rows), 1), len(self.merged))
                    continue
                near = np.minimum(at, width - 3)
                ranks[row, near] = self.ranks(ids[row, near], ids[row, near + 1])
                near = np.maximum(at - 1, 0)
                ranks[row, near] = self.ranks(ids[row, near], ids[row, near + 1])
        return symbols[runs(starts, counts)], counts

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words without ASCII white space, in one array, and how many each has."""
        known: dict[str, int] = {}
        parts, counts = [], []
        for word in words:
            pieces = self.split(word)
            counts.append(len(pieces))
            parts += [known.setdefault(p, len(known)) for p in pieces]
        pieces = [p.encode("utf-8", "surrogatepass") for p in known]
        numbers = self.lexicon.numbers(pieces) if self.lexicon else np.full(len(pieces), -1)
        new = np.flatnonzero(numbers < 0)
        special = np.array([self.special.get(p, -1) for p in known] if "<" in "".join(words) else [], np.int64)
        flat, lengths = self.merge([pieces[i] for i in new])
        starts = np.zeros(len(pieces), np.int64)
        sizes = np.zeros(len(pieces), np.int64)
        starts[new], sizes[new] = np.cumsum(lengths) - lengths, lengths
        if self.lexicon:
            old = np.flatnonzero(numbers >= 0)
            first = self.lexicon.starts[numbers[old]]
            starts[old], sizes[old] = first + len(flat), self.lexicon.starts[numbers[old] + 1] - first
            flat = np.concatenate([flat, self.lexicon.flat])
        if len(marks := np.flatnonzero(special >= 0)):
            starts[marks], sizes[marks] = len(flat) + np.arange(len(marks)), 1
            flat = np.concatenate([flat, special[marks]])
        parts, counts = np.array(parts, np.int64), np.array(counts, np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[parts])])
        last = np.cumsum(counts)
        return flat[runs(starts[parts], sizes[parts])], ends[last] - ends[last - counts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[memoryview]:
        """The text of each run of ids in UTF-8: token names with a space between."""
        named = self.names.take(pa.array(ids))
        if not len(named):
            return [memoryview(b"")] * (len(starts) - 1)
        _, offsets, data = named.buffers()
        at = np.frombuffer(offsets, np.int32)[starts].tolist()
        data = memoryview(data)
        return [data[a : max(a, b - 1)] for a, b in zip(at, at[1:])]


def frequent_words(df: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """About ``count`` words that are the most frequent in ``text``, lower-case.

    All texts are counted. A task passes on its ``count`` most frequent words, so a
    word's sum may miss tasks in which it is rare; the order of frequent words hardly
    depends on those.
    """

    def run(batches):
        total = None
        for batch in batches:
            for part in slices(batch):
                codes, _, words = split_words(pc.utf8_lower(filled(part.column("text"))))
                counted = pa.table({"word": words, "n": np.bincount(codes, minlength=len(words))})
                total = pa.concat_tables([t for t in (total, counted) if t]).group_by("word").aggregate([("n", "sum")])
                total = total.rename_columns(["word", "n"])
                if len(total) > 20 * count:
                    total = total.take(pc.select_k_unstable(total, 10 * count, [("n", "descending")]))
        if total:
            top = total.take(pc.select_k_unstable(total, count, [("n", "descending"), ("word", "ascending")]))
            yield from top.combine_chunks().to_batches()

    counted = df.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(count).collect()]


def tokenizer_text(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the word-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def worker_codec(tokenizer: str, lexicon: bytes) -> tuple[WordBpe, WordIds]:
    """The codec of a worker process, which keeps it and the words it knows for its next tasks."""
    codec = WordBpe(tokenizer, lexicon)
    return codec, WordIds(codec.encode)


def compiled(df: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> Broadcast:
    """The tokenizer and a lexicon of the frequent words of ``df``, both of bounded size."""
    words = frequent_words(df, count=lexicon_words)
    plain = WordBpe(tokenizer)
    known = sorted({p.encode() for w in words for p in plain.split(w) if p not in plain.special})
    return df.sparkSession.sparkContext.broadcast((tokenizer, compile_lexicon(known, *plain.merge(known))))


def encode_texts(df: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """The token ids of each ``text`` as a list, with ``doc_id``; null has an empty list."""
    shared = compiled(df, tokenizer, lexicon_words)

    def make():
        _, encode = worker_codec(*shared.value)

        def work(batch: pa.RecordBatch) -> dict:
            ids, starts = encode(batch.column("text"))
            return {"doc_id": batch.column("doc_id"), "n_tokens": np.diff(starts), "ids": pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int32))}

        return work

    return map_texts(df.select("doc_id", "text"), "doc_id long, n_tokens long, ids array<int>", make, SLICE)


def encode_and_decode(df: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode each ``text``, decode the ids again and return both with ``doc_id``.

    Null reads as the empty text, which has no ids. Repeated rows stay.
    """
    shared = compiled(df, tokenizer, lexicon_words)

    def make():
        codec, encode = worker_codec(*shared.value)

        def digest(batch: pa.RecordBatch) -> dict:
            ids, starts = encode(batch.column("text"))
            data, at = memoryview(ids.astype("<u4").view(np.uint8)), (starts * 4).tolist()
            return {
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(starts),
                "ids": [data[a:b].tobytes() for a, b in zip(at, at[1:])],
                "decoded": [x.tobytes() for x in codec.decode(ids, starts)],
            }

        return digest

    return map_texts(df.select("doc_id", "text"), "doc_id long, n_tokens long, ids binary, decoded binary", make)


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode_and_decode(read_table(spark, source_dir, "documents"), tokenizer_text())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
