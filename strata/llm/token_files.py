"""Token ids of a corpus as compressed segments in document order.

Texts are ordered by document id, tokenised, closed with an end id and written as
rows of Parquet files. A row is a segment: the ids and lengths of its documents and
range-coded chunks of their token ids. Readers decode any segment by itself.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import range_coder
from strata.llm.batches import runs, slices, split_words
from strata.llm.word_bpe import END, byte_signs, tokenizer_text
from strata.llm.word_ids import WordIds
from strata.session import read_table, work_dir

END_ID = 1
SEGMENT_IDS = 4_000_000
WORDS_AT_ONCE = 100
SEGMENT = "part int, segment int, n_ids long, doc_ids array<bigint>, lengths array<bigint>, chunks array<binary>"


# Plain words hold these characters only. Each letter has one lower-case form, and none joins with its neighbour.
LETTERS = "A-Za-zÀ-ÖØ-öø-įıĲ-ſЀ-џ"
SIGNS = r"!-/:;=-@\[-`{-~¡«»¿‐-‧"
PLAIN = f"^[{LETTERS}0-9{SIGNS}]+$"
PIECES = f"('s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[{SIGNS}]+)"
# The settings of a tokenizer that lowers plain words and then parts them into these pieces.
LOWERS = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]}
PARTS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}


def parts_plain_words(described: dict) -> bool:
    """Whether a tokenizer parts plain words into ``PIECES`` and ends each with an id that ends nothing else."""
    model, added = described["model"], pa.array([t["content"] for t in described["added_tokens"]], pa.string())
    return (
        (described["normalizer"], described["pre_tokenizer"], model.get("end_of_word_suffix")) == (LOWERS, PARTS, END)
        and all(s + END in model["vocab"] for s in byte_signs())
        and not pc.any(pc.match_substring_regex(added, PLAIN)).as_py()
    )


@lru_cache(maxsize=1)
def library_encoder(tokenizer: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode texts with the tokenizers library, given the tokenizer's JSON text.

    The encoder returns the ids of all texts in one array, and where each text starts in it.
    Where the tokenizer allows it, plain words are parted first, so that the library
    encodes "word", "Word" and "word," as one word and a comma. A worker process keeps
    the encoder, and the words it knows, for its next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    # The same model for pieces, which are lower-case and parted already.
    bare = Tokenizer(model.model)
    bare.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    described = json.loads(tokenizer)
    parted = parts_plain_words(described)
    closing = np.zeros(model.get_vocab_size(), bool)
    closing[[i for t, i in described["model"]["vocab"].items() if t.endswith(END)]] = parted

    def encode_pieces(group: list[str]) -> tuple[list[int], np.ndarray]:
        ids = bare.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids
        return ids, np.diff(np.flatnonzero(closing[ids]), prepend=-1)

    def encode_words(group: list[str]) -> tuple[list[int], np.ndarray]:
        found = model.encode(group, is_pretokenized=True, add_special_tokens=False)
        return found.ids, np.bincount(np.array(found.word_ids, np.int64), minlength=len(group))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(pa.array(words, pa.string()), PLAIN).to_numpy(zero_copy_only=False) & parted
        order = np.argsort(~plain, kind="stable")
        ids, lengths = [], []
        for some, ask in ((order[: plain.sum()], encode_pieces), (order[plain.sum() :], encode_words)):
            for k in range(0, len(some), WORDS_AT_ONCE):  # few at a time, since the library's results take far more memory than the ids
                found, sizes = ask([words[i] for i in some[k : k + WORDS_AT_ONCE].tolist()])
                ids.append(np.array(found, np.uint32))
                lengths.append(sizes)
        back, sizes = np.argsort(order), np.concatenate(lengths)
        return np.concatenate(ids)[runs((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]

    known = WordIds(encode)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, starts, words = split_words(texts)
        if parted:
            plain = pc.match_substring_regex(words, PLAIN)
            words = pc.if_else(plain, pc.utf8_lower(words), words)
            mixed = pc.and_(plain, pc.invert(pc.match_substring_regex(words, f"^[{LETTERS}]+$")))
            spaced = pc.replace_substring_regex(words.filter(mixed), PIECES, r"\1 ")
            words = pc.replace_with_mask(words, mixed, pc.ascii_rtrim_whitespace(spaced))
        ids, begins = known(words)
        lengths = np.diff(begins)[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids[runs(begins[codes], lengths)], ends[starts]

    return encode_texts


def write_token_files(df: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of each ``text`` in ascending ``doc_id`` order, nulls first.

    Null texts read as empty and so hold the end id alone. Rows with the same id stay
    and stand side by side, ordered by a hash of their text, which also lets Spark
    spread an id that many rows share. The tokenizer must drop white space.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def segment(part: int, number: int, held: list[tuple]) -> pa.RecordBatch:
        ids = np.concatenate([h[0] for h in held])
        chunks = [range_coder.encode(ids[k : k + SEGMENT_IDS]) for k in range(0, len(ids), SEGMENT_IDS)]
        row = {
            "part": part, "segment": number, "n_ids": len(ids), "chunks": chunks,
            "doc_ids": [i for h in held for i in h[1]], "lengths": np.concatenate([h[2] for h in held]),
        }
        kinds = {"part": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "chunks": pa.list_(pa.binary())}
        return pa.RecordBatch.from_pylist([row], pa.schema(kinds.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(shared.value)
        part, number, held, total = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for some in slices(batch):
                ids, starts = encode(some.column("text"))
                ends = starts[1:] + np.arange(len(some))
                closed = np.full(len(ids) + len(some), end_id, np.uint32)
                inside = np.ones(len(closed), bool)
                inside[ends] = False
                closed[inside] = ids
                if held and total + len(closed) > SEGMENT_IDS:
                    yield segment(part, number, held)
                    number, held, total = number + 1, [], 0
                held.append((closed, some.column("doc_id").to_pylist(), np.diff(starts) + 1))
                total += len(closed)
        if held:
            yield segment(part, number, held)

    order = ["doc_id", F.xxhash64("text")]
    ordered = df.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Damaged blocks raise an error.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([range_coder.decode(c) for c in row["chunks"]])
                ends = np.cumsum(np.array(row["lengths"]))
                data = memoryview(ids.astype("<u4").view(np.uint8))
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "inside": begins,
                    "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())],
                })

    documents = segments.select("part", "segment", "doc_ids", "lengths", "chunks").mapInArrow(
        run, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    # One row per task that wrote, then one per segment within each: small sums in file order.
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = segments.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("segment_start"))
    return documents.join(starts, ["part", "segment"]).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("segment_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token files of all documents and read where each lies in them."""
    path = work_dir(spark, "token-ids")
    write_token_files(read_table(spark, source_dir, "documents"), tokenizer_text(), path)
    return read_token_files(spark, path)
