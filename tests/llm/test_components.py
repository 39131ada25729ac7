"""Components found by one task and by rounds, against a plain search."""

import random

import pytest

from strata.llm import components


def plain_roots(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [] if start in roots else [start]
        while todo:
            if (node := todo.pop()) not in roots:
                roots[node] = start
                todo.extend(near[node])
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("few", [0, components.FEW_EDGES])
def test_components_equal_a_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    rng = random.Random(4)
    order = rng.sample(range(1000, 1200), 200)
    edges = [*zip(order, order[1:]), *((-5, k) for k in range(2000, 2100))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(7, 7), (2**62, -(2**62))] * 2
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long").repartition(7)
    found = [tuple(r) for r in components.connected_components(df).select("node", "root").collect()]
    assert len(found) == len(set(found)) and dict(found) == plain_roots(edges)


def test_no_edges_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
