"""Arrow helpers shared by the text operators: bounded slices, words and runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
FILTER_WORDS = 1 << 20  # words of 64 bits in a filter of keys, 25 MB in each executor at most


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that the texts of a slice hold about ``size`` bytes.

    After each slice, Arrow gives back the memory that it keeps for later use. Python processes
    outlive their tasks, so what they keep would add up on an executor."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict]], size: int = SLICE_BYTES
) -> DataFrame:
    """Apply a function to slices of ``df``, which needs a ``text`` column.

    ``make`` runs once per task and returns the function, which gives one dict of
    columns per slice. Nothing is kept between tasks, so a lost executor costs
    only the tasks it ran.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            for part in slices(batch, size=size):
                work = work or make()
                out = work(part)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names)], names
                )

    return df.mapInArrow(run, schema)


def flag_likely(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true where the hash ``key`` is among the hashes of ``keys``, and for few other rows.

    ``keys`` has one long column. One bit for each goes to all tasks in a filter of bounded
    size, so ``df`` stays where it is. The more keys there are, the more other rows are flagged.
    """
    word: Callable[[str], Column] = lambda c: F.pmod(F.shiftright(c, 6), F.lit(FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, CAST(`{keys.columns[0]}` & 63 AS INT))")
    words = keys.groupBy(word(keys.columns[0]).alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    found = F.coalesce(F.getbit("__bits", F.col(key).bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return df.withColumn("__word", word(key)).join(F.broadcast(words), "__word", "left").withColumn(flag, found).drop("__word", "__bits")


def filled(texts: pa.Array) -> pa.Array:
    """Texts with null read as empty."""
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, coded by a dictionary.

    Returns the code of each word, the position of each text's first word (with
    the total at the end) and the distinct words.
    """
    lists = pc.ascii_split_whitespace(filled(texts))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return codes, starts, coded.dictionary


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs: ``starts[i], starts[i] + 1, ...`` for each length."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
