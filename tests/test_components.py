"""Components against a plain union of sets, with long chains, stars and nulls."""

import random

from courtvalue.operators.components import connected_components


def test_components_match_union(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 260)] + [(500, i) for i in range(501, 700)] + [(9, 9), (None, 4)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)] + [(1, 2)] * 3
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for x, y in links:
        if x is not None:
            a, b = sorted((root(x), root(y)))
            parent[b] = a
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(found) == len(parent)
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent}


def test_names_and_no_links(spark):
    found = connected_components(spark.createDataFrame([("b", "a"), ("c", "b")], "x string, y string")).collect()
    assert {tuple(r) for r in found} == {("a", "a"), ("b", "a"), ("c", "a")}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
