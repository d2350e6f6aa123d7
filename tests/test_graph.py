"""Connected components against union-find, including a hub and a long chain."""

import random

from permitmap.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(300)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]          # a long chain
    edges += [(2000, 2001 + i) for i in range(150)]             # a hub
    edges += [(5, 5), (7, 8), (8, 7)]                           # self-loop and repeats
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {k: v for k, v in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


def test_skew_safe_join_matches_plain_join(spark):
    from permitmap.operators.relational import skew_safe_join

    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)] + [(None, -1)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (6, "c"), (7, "d")], "k bigint, s string")
    for how in ("inner", "left"):
        got = sorted((tuple(r) for r in skew_safe_join(big, small, "k", how, hot_rows=100).collect()), key=repr)
        want = sorted((tuple(r) for r in big.join(small, "k", how).collect()), key=repr)
        assert got == want
        # the hot key on the right side, the left side preserved
        got = sorted((tuple(r) for r in skew_safe_join(small, big, "k", how, hot_side="right",
                                                         hot_rows=100).collect()), key=repr)
        want = sorted((tuple(r) for r in small.join(big, "k", how).collect()), key=repr)
        assert got == want
