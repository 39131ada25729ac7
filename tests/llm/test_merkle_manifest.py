"""Proofs equal those of a tree that is hashed anew, level by level."""

from hashlib import sha256

import pytest

from strata.llm import merkle_manifest as merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, at):
    """Root of a list of digests, and the siblings on the way up from one of them."""
    siblings = []
    while len(nodes) > 1:
        first = at // 8 * 8
        siblings += nodes[first:at] + nodes[at + 1 : first + 8]
        nodes, at = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        trees.setdefault(row[0], []).append(row)
    names = sorted(trees)
    tops = [climb([r[2] for r in trees[t]], 0)[0] for t in names]
    for t, top in zip(names, tops):
        for k, (_, key, own, changed) in enumerate(trees[t]):
            near, far = climb([r[2] for r in trees[t]], k)[1], climb(tops, names.index(t))
            new = [r[2] for r in trees[t]]
            new[k] = changed
            new_tops = [climb(new, 0)[0] if name == t else old for name, old in zip(names, tops)]
            yield key, own, top, far[0], "".join(near + far[1]), climb(new_tops, 0)[0]


@pytest.mark.parametrize("sizes", [[1], [8, 1, 9], [70, 3, *[1] * 10]])
def test_proofs_equal_a_tree_hashed_anew(spark, sizes):
    rows = [(f"={t}" if t else "", None if k == 5 else k // 2 * 7, digest(str(t), str(k)), digest("new", str(k)) if k % 3 else digest(str(t), str(k))) for t, n in enumerate(sizes) for k in range(n)]
    df = spark.createDataFrame(rows, "tree string, doc_id long, digest string, changed string")
    # Small subtrees, so that a tree takes several steps.
    found = merkle.prove(df, "doc_id", depth=1).select("doc_id", "digest", "subroot", "root", "siblings", "folded_root").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_a_changed_row_is_refuted(spark, tmp_path):
    docs = [(k, None if k == 4 else f"Text {k}" if k % 2 else f"text {k}", None if k < 3 else "en", "s", 7) for k in range(40)]
    spark.createDataFrame([*docs, docs[6]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert len(found) == 41 and len({r.root for r in found}) == 1 and len({r.subroot for r in found}) == 2
    from zlib import crc32

    changed = {k for k, text, *_ in docs if crc32(str(k).encode()) % 3 == 0 and text and text != text.lower()}
    assert {r.doc_id for r in found if not r.verified} == changed and changed


def test_no_rows_give_no_proofs(spark):
    assert merkle.prove(spark.createDataFrame([], "tree string, doc_id long, digest string, changed string"), "doc_id").count() == 0
