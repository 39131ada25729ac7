"""Each operator against a brute-force version, an exact round trip or known answers.

All texts, numbers and addresses are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import (
    decontamination, language_id, language_model, learned_partitions, ngram_join, personal_data, range_coder,
    sharding, token_files, toxicity, word_bpe,
)
from strata.session import work_dir

ODD_TEXTS = [None, "", " \n ", "word", "a b c d e", "a b c d e", "ÀÉ ß <|endoftext|> x!", "!!! 123", "long " * 30_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, None, None, None, 0.5) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:5], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_stable():
    table = sharding.fill_table(["a", "b", "c"], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_table(["a", "b"], 1009)
    moved = sum(x != y for x, y in zip(table, fewer) if x != 2)
    assert moved < 0.25 * 1009
    with pytest.raises(ValueError):
        sharding.fill_table(["a"], 10)


def test_every_row_gets_a_shard(odd, empty):
    placed = sharding.assign_shards(odd, "doc_id", spread=["text"]).collect()
    assert len(placed) == len(ODD_TEXTS) + 1 and all(r.shard for r in placed)
    assert sharding.assign_shards(empty, "doc_id").count() == 0


def test_toxic_words_are_learned():
    rng = random.Random(1)
    plain = [" ".join(rng.choices(["river", "stone", "morning", "letter", "green", "window", "paper"], k=60)) for _ in range(300)]
    rude = [t[:150] + " blithering nincompoop " + t[150:] for t in plain[:150]]
    model = toxicity.train(rude[:100], plain[150:250], 0.4)
    assert (model.score(pa.array(rude[100:])) > 0.5).mean() > 0.9
    assert (model.score(pa.array(plain[250:] + ["", None])) < 0.5).mean() > 0.9


def test_rare_toxic_words_are_learned_beside_a_frequent_one():
    rng = random.Random(2)
    plain = [" ".join(rng.choices(["river", "stone", "morning", "letter", "green", "window", "paper"], k=60)) for _ in range(1500)]
    rude = [f"{t[:150]} {'blithering' if k % 10 else 'nincompoop'} {t[150:]}" for k, t in enumerate(plain[:600])]
    model = toxicity.train(rude, plain[600:1200], 0.4)
    rare = [f"{t[:150]} nincompoop {t[150:]}" for t in plain[1200:1300]]
    assert (model.score(pa.array(rare)) > 0.5).mean() > 0.9
    assert (model.score(pa.array(plain[1300:])) < 0.5).mean() > 0.9


def test_toxicity_of_odd_rows(odd, empty):
    model = toxicity.train([], [])
    assert toxicity.score_toxicity(odd, model).count() == len(ODD_TEXTS) + 1
    assert toxicity.score_toxicity(empty, model).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [5] * 5000, list(range(3000)), [1 << 21, 0, 1 << 21]])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert range_coder.decode(range_coder.encode(ids)).tolist() == ids.tolist()


def test_range_coder_finds_damage():
    data = bytearray(range_coder.encode(np.random.default_rng(0).integers(0, 999, 5000).astype(np.uint32)))
    data[-30] ^= 4
    with pytest.raises(ValueError):
        range_coder.decode(bytes(data))


def library():
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(word_bpe.tokenizer_text())
    model.no_truncation()
    model.no_padding()
    return model


def test_token_files_keep_order_and_offsets(spark, odd, empty):
    path, none = work_dir(spark, "tokens-test"), work_dir(spark, "tokens-none")
    token_files.write_token_files(odd, word_bpe.tokenizer_text(), path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    model = library()
    sizes = Counter(len(model.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*ODD_TEXTS, ODD_TEXTS[4]])
    assert Counter(r.n_tokens for r in rows) == sizes
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    token_files.write_token_files(empty, word_bpe.tokenizer_text(), none)
    assert token_files.read_token_files(spark, none).count() == 0


def test_word_bpe_equals_the_library(odd, empty):
    rng, model = random.Random(2), library()
    signs = [*"aAbB's 'tre'll 12½ëΣΑΣ\x1c\x85\xa0 !?_-中İßñ\n\t\x00ﬁ", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)]
    codec = word_bpe.WordBpe(word_bpe.tokenizer_text())
    ids, starts = word_bpe.WordIds(codec.encode)(pa.array(texts))
    decoded = codec.decode(ids, starts)
    for k, text in enumerate(texts):
        true = model.encode(text, add_special_tokens=False).ids
        assert ids[starts[k] : starts[k + 1]].tolist() == true
        assert bytes(decoded[k]).decode() == model.decode(true, skip_special_tokens=False)
    assert word_bpe.encode_texts(odd, word_bpe.tokenizer_text()).count() == len(ODD_TEXTS) + 1
    assert word_bpe.encode_and_decode(empty, word_bpe.tokenizer_text()).count() == 0


def test_very_long_words_get_the_librarys_ids():
    """A word of 300,000 letters and shorter ones beside thousands of rare words, with a lexicon."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("etaoinshrdlu") for _ in range(n))
    words = [letters(300_000), "ab" * 500, "a" * 257, *(letters(rng.randint(1, 300)) for _ in range(4500))]
    text = word_bpe.tokenizer_text()
    known = ["of", "the"]
    lexicon = word_bpe.compile_lexicon([w.encode() for w in known], *word_bpe.WordBpe(text).encode(known))
    ids, counts = word_bpe.WordBpe(text, lexicon).encode([*known, *words])
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(text)
    model.no_truncation()
    expected = model.encode([*known, *words], is_pretokenized=True, add_special_tokens=False)
    assert ids.tolist() == expected.ids and counts.tolist() == np.bincount(expected.word_ids).tolist()


def test_lexicon_numbers_words():
    words = sorted({w.encode() for w in ["a", "ab", "abc", "b", "bc", "talking", "walking", "walked"]})
    lexicon = word_bpe.Lexicon(word_bpe.compile_lexicon(words, np.arange(len(words)), np.ones(len(words), np.int64)))
    assert lexicon.numbers([*words, b"", b"abcd", b"wal"]).tolist() == [*range(len(words)), -1, -1, -1]


def test_gradients_of_the_recurrent_network():
    model = language_id.train([b"abc", b"xyz"], ["a", "b"], steps=0, units=3)
    rng = np.random.default_rng(0)
    inputs, truth = rng.integers(97, 101, (5, 4)), np.array([0, 1, 1, 0])
    loss = lambda: -np.log(model.label(inputs)[truth, :, np.arange(4)]).mean()
    for weights, slope in zip((model.table, model.mix, model.out), language_id.gradients(model, inputs, truth)):
        for at in [np.unravel_index(k, weights.shape) for k in np.argsort(-np.abs(slope), axis=None)[:3]]:
            kept = weights[at]
            weights[at] = kept + 0.01
            up = loss()
            weights[at] = kept - 0.01
            down = loss()
            weights[at] = kept
            assert abs((up - down) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4


def test_languages_are_told_apart(odd, empty):
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "en"]}
    texts = [(make(p), k) for k, p in kinds.items() for _ in range(60)]
    model = language_id.train([t.encode() for t, _ in texts[::2]], [k for _, k in texts[::2]], steps=60)
    names, scores = model.predict(pa.array([t for t, _ in texts[1::2]]))
    assert np.mean([a == k for a, (_, k) in zip(names, texts[1::2])]) > 0.95 and (scores <= 1).all()
    found = {(r.doc_id, r.lang_pred == "und") for r in language_id.identify_language(odd, model).collect()}
    assert {i for i, unknown in found if unknown} == {0, 1, 2, 7}
    assert language_id.keep_identified(odd, model, 0).columns == odd.columns
    assert language_id.identify_language(empty, language_id.train_on(empty)).count() == 0


def test_nearest_neighbours_with_ties_and_unsound_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8))
    x[20:60] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in learned_partitions.nearest_neighbours(df, "vec_id % 50 = 0").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        assert [found[q, k] for k in range(1, 6)] == np.lexsort([np.arange(300), -score])[:5].tolist()
    assert learned_partitions.nearest_neighbours(df.limit(0), "true").count() == 0


def plain_bigram_model(texts):
    """Interpolated modified Kneser-Ney probabilities of word pairs, from plain counts."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *t.lower().split()], [*t.lower().split(), "</s>"]))
    follows = Counter(word for _, word in pairs)

    def discount(counts):
        n = [0, *(max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4))]
        y = n[1] / (n[1] + 2 * n[2])
        return lambda c: c and min(max(min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3) + 1] / n[min(c, 3)], 0.1), min(c, 3))

    of_pair, of_word = discount(pairs), discount(follows)
    spare = sum(map(of_word, follows.values())) / len(pairs)
    base = lambda w: (follows[w] - of_word(follows[w])) / len(pairs) + spare / (len(follows) + 1)

    def likely(before, word):
        counts = [c for (b, _), c in pairs.items() if b == before]
        if not counts:
            return base(word)
        return (pairs[before, word] - of_pair(pairs[before, word]) + sum(map(of_pair, counts)) * base(word)) / sum(counts)

    return likely, [*follows, "an unseen word"]


def test_language_model_equals_plain_counts_over_many_ranges(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(words, range(60, 0, -1), k=rng.randint(0, 30))) for _ in range(80)]
    monkeypatch.setattr(language_model, "RANGE_BYTES", sum(map(len, texts)) / 1500)
    monkeypatch.setattr(language_model, "most_open", lambda: 20)
    model = language_model.train_model(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    likely, vocabulary = plain_bigram_model(texts)
    assert len(model.edges) >= 1500
    for before in ("<s>", "w0", "w59", "never"):
        assert sum(likely(before, w) for w in vocabulary) == pytest.approx(1)
    asked = [*texts[:20], "", "W1 never w2", "never never"]
    plain = [sum(math.log10(likely(*p)) for p in zip(["<s>", *t.lower().split()], [*t.lower().split(), "</s>"])) for t in asked]
    assert model.score(pa.array(asked))["score"] == pytest.approx(plain)
    assert len(model.maps) == 20


def test_language_model_handles_odd_rows(spark, odd, empty):
    df = spark.createDataFrame([(1, "a b a c"), (2, "a b"), (3, "c a b b")], "doc_id long, text string")
    model = language_model.train_model(df)
    after_a = [f"a {w}" for w in ("a", "b", "c")]
    scores = model.score(pa.array([*after_a, "a"]))
    first = model.score(pa.array(["a"]))["score"][0]
    assert scores["n_tokens"].tolist() == [3, 3, 3, 2] and scores["train_tokens"][0] == 13 and first < 0
    assert scores["score"][1] > scores["score"][0]
    assert language_model.score_texts(odd, model).count() == len(ODD_TEXTS) + 1
    untrained = language_model.score_texts(odd, language_model.train_model(empty)).collect()
    assert all(r.score < 0 and r.n_known == 0 for r in untrained)


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("ab_%.@@-+ 0125. é", k=rng.randint(0, 40)))
        found = personal_data.fixed_forms(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in email.finditer(text)]
        assert [(a, b) for a, k, b in found if k == 1] == [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    assert personal_data.valid_card("4111 1111 1111 1111") and not personal_data.valid_card("4111 1111 1111 1112")


def test_contexts_reveal_unseen_forms(spark, odd, empty):
    rows = [(i, f"please call me at +1 555 010 {1000 + i} today") for i in range(30)]
    rows += [(98, "room 555 010 4444"), (99, "please call me at 555 010 4444 today")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.spans for r in personal_data.find_personal_data(df).where("doc_id > 97").collect()} == {98: "", 99: "phone:18:30"}
    assert personal_data.mask_personal_data(odd).count() == len(ODD_TEXTS) + 1
    assert personal_data.find_personal_data(empty).count() == 0


def test_addresses_without_signs_are_found(spark):
    rows = [(i, f"please write to user{i}@example.com today") for i in range(30)] + [(99, "please write to jane at example.com today")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.spans for r in found.where("doc_id = 99").collect()] == ["email:16:35"]
    rng, plain = random.Random(8), re.compile(r"[^\s@,;]+(?:@| at )[^\s@,;]+(?:\.| dot )[^\s@,;.]+")
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b", ".", "@", ",", " ", " at ", " dot ", "at"], k=rng.randint(0, 14)))
        assert [(a, b) for a, k, b in personal_data.loose_forms(text, []) if k == 0] == [m.span() for m in plain.finditer(text)]


def test_patterns_of_few_seeds_count_in_large_tables_too(spark, monkeypatch):
    learned = personal_data.instances
    many = spark.range(1_000_000).selectExpr("'email' AS kind", "'write to' AS pattern", "id AS instance", "1 AS seed")
    monkeypatch.setattr(personal_data, "instances", lambda df: learned(df).union(many))
    rows = [(i, f"reach me on +1 555 010 {1000 + i} today") for i in range(8)] + [(99, "reach me on 555 010 4444 today")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.spans for r in personal_data.find_personal_data(df).where("doc_id = 99").collect()] == ["phone:12:24"] * 2
    assert [r.text for r in personal_data.mask_personal_data(df).where("doc_id = 99").collect()] == ["reach me on [phone] today"] * 2


def groups_by_force(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    rng, texts = random.Random(width), []
    for size in (1, 3, 6, 9, 14, 25, 60, 120):
        base = [f"w{rng.randint(0, 999)}" for _ in range(size)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                copy[rng.randrange(size)] = f"x{rng.randint(0, 99)}"
            texts.append(" ".join(copy))
    texts += [None, "", "  "]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(df, width, percent).collect()}
    assert [found[k] for k in range(len(texts))] == groups_by_force(texts, width, percent)
    assert ngram_join.keep_one_of_each(df, width, percent).count() == len(set(found.values()))


def test_large_linked_sets_share_a_part():
    """Sets of 2,000 hashes that differ as much as linked ones may have a key of the same class in common."""
    rng = np.random.default_rng(3)
    for _ in range(200):
        pool = rng.integers(0, 2**64 - 1, 2222, np.uint64)
        one, two = np.unique(pool[:2000]), np.unique(pool[222:])
        keys, sets, _ = ngram_join.part_keys(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]), 80)
        assert len(np.intersect1d(keys[sets == 0], keys[sets == 1]))


def test_only_equal_texts_link_at_100_percent(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e g")], "doc_id long, text string")
    assert [r.component_id for r in ngram_join.near_duplicate_groups(df, 2, 100).orderBy("doc_id").collect()] == [1, 1, 3]


def test_near_duplicates_of_odd_rows(odd, empty):
    assert ngram_join.near_duplicate_groups(odd).count() == len(ODD_TEXTS) + 1
    assert ngram_join.keep_one_of_each(empty).count() == 0


def test_benchmark_passages_with_edits(spark, odd, empty):
    rng = random.Random(6)
    word = lambda: f"w{rng.randint(0, 5000)}"
    items = [[word() for _ in range(n)] for n in (9, 20, 35, 58) for _ in range(15)]
    docs = []
    for item in items:
        copy = list(item)
        if len(item) > 30:
            copy[rng.randrange(len(copy))] = "changed"
        docs.append(" ".join([*(word() for _ in range(50)), *copy, *(word() for _ in range(50))]).upper())
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (97, None), (98, "too short")], "item_id long, text string")
    df = spark.createDataFrame([*enumerate(docs), (100, " ".join(word() for _ in range(3000)))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(df, benchmark).collect()}
    assert all(a == b for a, b in found) and len(found) >= 0.95 * len(items)
    assert decontamination.drop_contaminated(df, benchmark).count() == len(docs) + 1 - len(found)
    assert decontamination.find_passages(odd, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd, benchmark.limit(0)).count() == len(ODD_TEXTS) + 1
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_long_benchmark_items_are_found_without_their_opening():
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    items = [words(n) for n in (8, 59, 100, 200) for _ in range(25)]
    index = decontamination.build_index(list(range(len(items))), [" ".join(t) for t in items])
    copies = [" ".join([*words(40), *t[int(0.15 * len(t)) :], *words(40)]) for t in items]
    assert [row[:2] for row in decontamination.find_in(index, pa.array(copies), 0.15)] == [(k, k) for k in range(len(items))]


def test_short_benchmark_items_are_reported_but_drop_nothing(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote it?"), (2, "who  wrote it?"), (3, "why"), (4, "one two three four five six seven"), (5, "")], "item_id long, text string")
    df = spark.createDataFrame([(1, "Why? So who wrote it? And who wrote it?"), (2, "who wrote"), (3, "it? why"), (4, "one two three 4 five six seven")], "doc_id long, text string")
    found = sorted(tuple(r) for r in decontamination.find_passages(df, benchmark).collect())
    assert found == [(1, 1, 2, 5, 0), (1, 2, 2, 5, 0), (3, 3, 1, 2, 0), (4, 4, 0, 7, 1)]
    assert decontamination.drop_contaminated(df, benchmark).count() == 4


def test_held_out_documents_are_scored_well(spark, data_root):
    if not os.path.isdir(f"{data_root}/sf0.01"):
        pytest.skip("needs the larger tables")
    rows = language_model.document_scores(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
