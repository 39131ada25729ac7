"""Slices of text leave no spare memory behind in processes that outlive their tasks."""

import pyarrow as pa

from strata.llm import batches


def test_spare_memory_is_given_back_after_each_slice(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    texts = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 10, "c" * 10]})
    seen = [(part.num_rows, len(given_back)) for part in batches.slices(texts, size=10)]
    assert seen == [(1, 0), (2, 1), (1, 2)]
    assert len(given_back) == 3
