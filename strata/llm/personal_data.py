"""Personal data in text: fixed forms, and forms that their contexts give away.

Fixed forms of email and IP addresses, card and phone numbers are found first. They
are the seeds of a bootstrap: the words before a seed are a pattern, and other text in
a looser form of the same kind is a further instance of the patterns that it follows.
Spark scores the graph of patterns and instances in rounds, each side by the other.
Patterns that end up with high confidence mark identifiers that no fixed form finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import map_texts, slices
from strata.session import cut_lineage, read_table, work_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENCE = 0.8
SEEDS = 5  # distinct seeds that a trusted pattern follows at least
CONTEXT_WORDS, CONTEXT_LENGTH = 2, 80
REVEALED = "revealed spans"  # a column that is added for a while

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't begin inside a run of digits: the run would have begun before.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# Looser forms, which count only after a trusted pattern. That of an email address has a name before.
LOOSE_DOMAIN = re.compile(r"(?=(?:@| at )([^\s@,;]+(?:\.| dot )[^\s@,;.]+))")
NO_NAME = re.compile(r"[\s@,;]")
LOOSE = {
    "ip": re.compile(r"(?<![\w.])(?:[0-9]{1,3}[.,:-]){3}[0-9]{1,3}(?![\w])"),
    "card": re.compile(r"(?<![\w+])[0-9](?:[\x20.-]?[0-9]){11,18}(?!\w)"),
    "phone": re.compile(r"(?<![\w.])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?!\w)"),
}

Span = tuple[int, int, int]  # start, number of the kind, end


def valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def valid_card(text: str) -> bool:
    """14 to 19 digits with a valid Luhn checksum."""
    digits = [int(c) for c in text if c.isdigit()]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right: each sign "@" with the longest name and domain around it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def fixed_forms(text: str) -> list[Span]:
    """Spans of the fixed forms, by start and then kind. Those of one kind don't overlap."""
    found = list(emails(text)) if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if valid_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and valid_card(m[0])]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def loose_emails(text: str) -> Iterator[Span]:
    """Looser email addresses from left to right, such as "jane at example dot com"."""
    done = 0
    for domain in LOOSE_DOMAIN.finditer(text):
        start = domain.start()
        while start > done and not NO_NAME.match(text[start - 1]):
            start -= 1
        if done <= start < domain.start():
            done = domain.end(1)
            yield start, 0, done


def loose_forms(text: str, fixed: list[Span]) -> list[Span]:
    """Spans of the looser forms that touch no fixed one."""
    found = list(loose_emails(text)) if "@" in text or " at " in text else []
    if DIGIT.search(text):
        found += [(m.start(), k, m.end()) for k in (1, 2, 3) for m in LOOSE[KINDS[k]].finditer(text)]
    return [f for f in sorted(found) if all(f[2] <= a or b <= f[0] for a, _, b in fixed)]


def context(text: str, start: int) -> str:
    """The last words before a position, lower-case; empty at the start of a text."""
    words = text[max(0, start - CONTEXT_LENGTH) : start].lower().split()
    return " ".join(words[-CONTEXT_WORDS:]) if len(words) >= CONTEXT_WORDS else ""


def instances(df: DataFrame) -> DataFrame:
    """Distinct pairs of pattern and instance, with whether the instance is a seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column("text").to_pylist():
                    fixed = fixed_forms(text or "")
                    for seed, spans in ((1, fixed), (0, loose_forms(text or "", fixed))):
                        rows += [(KINDS[k], c, text[a:b].lower(), seed) for a, k, b in spans if (c := context(text, a))]
                frame = pd.DataFrame(rows, columns=["kind", "pattern", "instance", "seed"]).drop_duplicates()
                frame["instance"] = pd.util.hash_array(frame["instance"].to_numpy(object), categorize=False).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(frame["kind"], pa.string()), pa.array(frame["pattern"], pa.string()), pa.array(frame["instance"]), pa.array(frame["seed"], pa.int32())
                ], list(frame))

    found = df.select("text").mapInArrow(run, "kind string, pattern string, instance long, seed int")
    return found.groupBy("kind", "pattern", "instance").agg(F.max("seed").alias("seed"))


def trusted_patterns(df: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``kind`` and ``pattern`` of those that score at least ``CONFIDENCE``.

    A seed's score is 1; another instance scores the mean of its patterns. A pattern
    scores the sum of its instances over their number plus 1, so few are not enough.
    """
    graph = cut_lineage(instances(df))
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for nth in range(rounds):
        patterns = scored.groupBy("kind", "pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.sum("seed").alias("seeds")
        )
        if nth < rounds - 1:
            told = graph.where("seed = 0").join(patterns, ["kind", "pattern"]).groupBy("kind", "instance").agg(F.avg("confidence").alias("told"))
            scored = graph.join(told, ["kind", "instance"], "left").withColumn(
                "score", F.when(F.col("seed") == 1, 1.0).otherwise(F.coalesce("told", F.lit(0.0)))
            )
    return patterns.where((F.col("confidence") >= CONFIDENCE) & (F.col("seeds") >= SEEDS)).select("kind", "pattern")


def with_revealed(df: DataFrame, trusted: DataFrame | None) -> DataFrame:
    """``df`` with the looser forms that follow trusted patterns in each text, null where there are none.

    Patterns are joined to the forms, and those to the texts by digest. What was found is
    written to the shared folder first: so Spark knows its size, and broadcasts it only if it is small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for digest, text in zip(part.column("digest").to_pylist(), part.column("text").to_pylist()):
                    spans = loose_forms(text, fixed_forms(text))
                    rows += [(digest, KINDS[k], c, a, k, b) for a, k, b in spans if (c := context(text, a))]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([(n, pa.string()) for n in ("digest", "kind", "pattern")] + [(n, pa.int64()) for n in ("start", "number", "end")])
    forms = df.where("text IS NOT NULL").select(F.sha2("text", 256).alias("digest"), "text").mapInArrow(
        run, "digest string, kind string, pattern string, start long, number long, end long"
    )
    told = forms.distinct().join(trusted_patterns(df) if trusted is None else trusted, ["kind", "pattern"], "left_semi")
    path = work_dir(df.sparkSession, "revealed")
    told.groupBy("digest").agg(F.collect_list(F.array("start", "number", "end")).alias("spans")).write.parquet(path)
    found = df.sparkSession.read.parquet(path)
    return df.join(found, F.sha2(df["text"], 256) == found["digest"], "left").select(df["*"], found["spans"].alias(REVEALED))


def all_forms(text: str, revealed: list[list[int]] | None) -> tuple[list[Span], list[Span]]:
    """The fixed spans of a text, and those with the ones that trusted patterns add."""
    fixed = fixed_forms(text)
    added: list[Span] = []
    for start, kind, end in sorted(map(tuple, revealed or ())):
        if not added or added[-1][2] <= start:
            added.append((start, kind, end))
    return fixed, sorted(fixed + added)


def named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(df: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
    """Personal data in every whole ``text``, with ``doc_id``; null reads as empty, repeated rows stay.

    ``base`` and ``spans`` list kind, start and end in characters, without and with what
    the patterns add; ``n_email`` and so on count the base. Patterns are learned from
    the same texts unless they are given, as ``kind`` and ``pattern``.
    """

    def work(batch: pa.RecordBatch) -> dict:
        found = [all_forms(t or "", r) for t, r in zip(batch.column("text").to_pylist(), batch.column(REVEALED).to_pylist())]
        counts = {f"n_{name}": [sum(s[1] == k for s in f) for f, _ in found] for k, name in enumerate(KINDS)}
        return {"doc_id": batch.column("doc_id"), **counts, "base": [named(f) for f, _ in found], "spans": [named(s) for _, s in found]}

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"
    return map_texts(with_revealed(df.select("doc_id", "text"), trusted), schema, lambda: work)


def mask_personal_data(df: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
    """``df`` with each found span of ``text`` replaced by its kind, such as ``[email]``.

    Where spans overlap, the first in order is replaced and the rest of the others removed.
    Other columns keep their values; null stays null.
    """

    def masked(text: str | None, revealed: list[list[int]] | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for start, kind, end in all_forms(text, revealed)[1]:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = pa.array([masked(*x) for x in zip(part.column("text").to_pylist(), part.column(REVEALED).to_pylist())], pa.string())
                yield part.set_column(part.schema.get_field_index("text"), "text", texts).drop_columns([REVEALED])

    return with_revealed(df, trusted).mapInArrow(run, df.schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    counts = [f"n_{k}" for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base"), 256).alias("base_sha256"), "spans")
