"""Token ids as the library gives them, with few words asked of it. All texts are made up for the tests."""

import json
import random

import numpy as np
import pyarrow as pa
import tokenizers

from strata.llm import range_coder, token_files
from strata.llm.word_bpe import tokenizer_text


def check_equal(tokenizer: str, texts: list[str]) -> None:
    library = tokenizers.Tokenizer.from_str(tokenizer)
    encode = token_files.library_encoder(tokenizer)
    for part in (texts[::2], texts, [None, ""], []):  # the second time, some words are known
        ids, starts = encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            library.encode(t or "", add_special_tokens=False).ids for t in part
        ]


def mixed_texts() -> list[str]:
    rng = random.Random(4)
    signs = [*"aAbBzZ's 're'll'D 12 ½ëÉΣςſÿŸйЙ_<>|[]^-,.;!?¡«»–’…\x1c\x85\xa0́Kİßñ中ªµ\n\t\x00ﬁ", "<|endoftext|>", "</w>"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)]


def test_ids_of_mixed_texts_equal_the_librarys():
    check_equal(tokenizer_text(), mixed_texts())


def test_every_plain_letter_and_sign_is_encoded_as_by_the_library():
    plain = [chr(c) for c in range(0x2100) if token_files.pc.match_substring_regex(pa.scalar(chr(c)), token_files.PLAIN).as_py()]
    assert len(plain) > 400
    check_equal(tokenizer_text(), [t for c in plain for t in (c, f"x{c}", f"{c}x{c}", f"{c},", f"'{c}{c}'")])


def test_a_tokenizer_that_keeps_case_keeps_it():
    described = json.loads(tokenizer_text())
    described["normalizer"] = None
    check_equal(json.dumps(described), ["Word word WORD, word.", *mixed_texts()[:500]])


def test_an_added_token_made_of_letters_stays_whole():
    described = json.loads(tokenizer_text())
    described["added_tokens"][0]["content"] = "start"
    check_equal(json.dumps(described), ["start restart Start, start.", "the start"])


def test_the_library_is_asked_once_for_forms_of_a_word(monkeypatch):
    asked = []

    class Asked:
        """A tokenizer that notes the words it is given."""

        def __init__(self, model):
            self.__dict__["model"] = model if isinstance(model, original) else original(model)

        @classmethod
        def from_str(cls, text):
            return cls(original.from_str(text))

        def __getattr__(self, name):
            return getattr(self.model, name)

        def __setattr__(self, name, value):
            setattr(self.model, name, value)

        def encode(self, words, **options):
            asked.extend(words)
            return self.model.encode(words, **options)

        def encode_batch_fast(self, texts, **options):
            asked.extend(w for t in texts for w in t.split())
            return self.model.encode_batch_fast(texts, **options)

    original = tokenizers.Tokenizer
    monkeypatch.setattr(tokenizers, "Tokenizer", Asked)
    encode = token_files.library_encoder.__wrapped__(tokenizer_text())
    ids, starts = encode(pa.array(["River river, RIVER.", "river. River, (river)"]))
    assert np.diff(starts).tolist() == [5, 7]
    assert sorted(w for w in asked if w) == sorted(["river", ",", ".", "(", ")"])


def test_repeated_phrases_come_back_from_many_blocks():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 40_000, rng.integers(2, 9)) for _ in range(500)]
    ids = np.concatenate([phrases[k] for k in (500 * rng.random(40_000) ** 3).astype(int)]).astype(np.uint32)
    assert len(ids) > range_coder.BLOCKS_AT_ONCE * range_coder.BLOCK
    data = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(data), ids)
    assert len(data) < 1.5 * len(ids)
