"""Phrases and scores equal those of a plain count with Python's own integers."""

import random
import re
from collections import Counter, defaultdict

from strata.llm import collocations as phrases


def expected(docs, least, top, covered):
    runs, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in (1, 2, 3):
                for k in range(len(found) - n + 1):
                    runs[lang][tuple(found[k : k + n])] += 1
    rows = []
    for lang, count in runs.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= covered * a for q, b in frequent.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(rows)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_TEXT", 3000)
    rng = random.Random(5)
    vocabulary = ["red", "Blue", "é", "ß x", "No", "the", "a\x1fb", "zebra", "..", "of"]
    docs = [("".join(rng.choice(vocabulary[: rng.randint(3, 10)]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "!"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"])) for _ in range(400)]
    docs += [(None, "en"), ("", None), ("  ", "de"), ("one", "de"), *[("same row here", "de")] * 12, ("long words " * 20_000, "fr")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, one int").repartition(3)
    for least, top, covered in ((10, 50, 50), (3, 2000, 80)):
        found = phrases.collocations(df, least, top, covered)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == expected(docs, least, top, covered)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
