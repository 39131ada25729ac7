"""What jobs leave in shuffle files, which lie on the executors' disks."""

import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.llm import ngram_join
from strata.llm.batches import flag_likely
from strata.session import cut_lineage


@pytest.fixture
def shuffled(spark):
    """A function that gives the bytes in shuffle files written since the test began."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in Path(folder).glob("*/shuffle_*.data")}
    before = files()
    return lambda: sum(f.stat().st_size for f in files() - before if f.exists())


def test_cut_lineage_deletes_its_shuffle_files(spark, shuffled):
    assert cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()).count() == 7
    # The count above leaves one small row of each task.
    for _ in range(50):
        if shuffled() < 1000:
            break
        time.sleep(0.2)
    assert shuffled() < 1000


def test_texts_without_copies_are_not_shuffled(spark, shuffled):
    # Made-up texts of random words, one of them twice.
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(64):x}" for _ in range(2000)) for _ in range(40)]
    df = spark.createDataFrame([*enumerate(texts), (99, texts[0])], "doc_id long, text string").repartition(4)
    df = cut_lineage(df)
    time.sleep(1)
    kept = ngram_join.keep_one_of_each(df).collect()
    assert sorted(r.doc_id for r in kept) == list(range(40))
    assert shuffled() < sum(map(len, texts)) / 2


def test_likely_rows_hold_all_wanted_ones(spark):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("key"))
    keys = rows.where("id % 10 = 0").select("key")
    flagged = flag_likely(rows, "key", keys.union(keys), "flag")
    assert flagged.count() == 5000 and flagged.where("id % 10 = 0 AND flag").count() == 500
    assert flagged.where("flag").count() < 520
    assert flag_likely(rows, "key", keys.limit(0), "flag").where("NOT flag").count() == 5000
