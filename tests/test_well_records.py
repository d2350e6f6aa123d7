"""Records gathered by state well id, against plain Python."""

from itertools import combinations
from math import hypot

import numpy as np
import pandas as pd
import pytest

from permitmap.operators import spread as S


def farthest(points):
    return max((hypot(a[0] - b[0], a[1] - b[1]) for a, b in combinations(points, 2)), default=0.0)


def shapes():
    pick = np.random.default_rng(5)
    turn = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    base = np.array([500_000.0, 3_300_000.0])
    yield "one", base[None]
    yield "copies", np.repeat(base[None], 9, axis=0)
    yield "two", base + [[0, 0], [3, 4]]
    yield "line", base + np.outer(np.arange(12), [7.0, 11.0])
    yield "square", base + [[0, 0], [0, 10], [10, 0], [10, 10], [5, 5], [0, 5]]
    yield "circle", base + 250 * np.c_[np.cos(turn), np.sin(turn)]
    for i in range(40):
        yield f"cloud{i}", base + pick.normal(0, [900, 20 * i + 1], (pick.integers(3, 70), 2))


def test_farthest_distances(spark):
    groups = dict(shapes())
    rows = [(k, float(x), float(y)) for k, xy in groups.items() for x, y in xy]
    order = np.random.default_rng(6).permutation(len(rows))
    odd = [(None, 1.0, 1.0), ("one", None, 1.0), ("nowhere", None, None)]
    df = spark.createDataFrame([rows[i] for i in order] + odd, "well string, shape_x double, shape_y double").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        got = {r["well"]: r["spread"] for r in S.farthest_distances(df, "well").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: pytest.approx(farthest(xy), abs=3e-4) for k, xy in groups.items()}


def test_a_large_group_is_held_as_its_hull():
    pick = np.random.default_rng(7)
    sizes = []

    def finish(rows):
        sizes.append(len(rows))
        return S.diameters(rows)

    batches = (pd.DataFrame({"key": "a", "x": xy[:, 0], "y": xy[:, 1]}) for xy in (pick.normal(0, 500, (5000, 2)) for _ in range(20)))
    assert len(list(S.by_key(finish)(batches))) == 1
    assert sizes[0] < 100
