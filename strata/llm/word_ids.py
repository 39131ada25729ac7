"""Token ids of whole texts from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from strata.llm.batches import runs, split_words

KEPT_WORDS = 250_000


class WordIds:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer never joins what white space parts, so each distinct word
    is encoded once. Words are remembered between slices; beyond ``KEPT_WORDS`` the less
    used are forgotten, which changes the speed and not the ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` gives the ids of all words in one array, and how many each has."""
        self.encode = encode
        self.index: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.lengths = self.starts = self.used = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the more used half of the words."""
        kept = np.sort(np.argsort(-self.used, kind="stable")[: KEPT_WORDS // 2])
        words = list(self.index)
        self.index = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.flat = self.flat[runs(self.starts[kept], self.lengths[kept])]
        self.lengths, self.used = self.lengths[kept], self.used[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def learn(self, words: list[str]) -> None:
        flat, lengths = self.encode(words)
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.used = np.concatenate([self.used, np.zeros(len(words), np.int64)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts in it."""
        codes, starts, dictionary = split_words(texts)
        words = dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) > KEPT_WORDS:
            self.forget()
        if new := [w for w in words if w not in self.index]:
            self.learn(new)
        if not words:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        slots = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        self.used[slots] += np.bincount(codes, minlength=len(words))
        slots = slots[codes]
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[runs(self.starts[slots], lengths)], ends[starts]
