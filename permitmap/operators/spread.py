"""How far apart the points of each group lie.

The farthest two points of a group are corners of its convex hull, so a group is reduced
to its hull on every task before anything is shuffled, and the hulls are merged as they
stream past. However many points a group has, a task holds its corners and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Decimals of a metre that are kept. They bound the corners that a hull can have.
DECIMALS = 4


def hull(xy: np.ndarray) -> np.ndarray:
    """Corners of the convex hull of points (rows of x, y), counter-clockwise."""
    xy = np.unique(np.round(xy, DECIMALS), axis=0)
    if len(xy) < 3:
        return xy

    def chain(points: np.ndarray) -> list:
        kept: list = []
        for x, y in points.tolist():
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    return np.array(chain(xy) + chain(xy[::-1]))


def diameter(corners: np.ndarray) -> float:
    """Greatest distance between two corners of a convex hull.

    The two lie on parallel lines that enclose the hull. Turning such lines around it, one
    always touches an edge when the other changes corners, so each edge is compared with
    the corners opposite.
    """
    n = len(corners)
    edges = np.roll(corners, -1, axis=0) - corners
    if n < 3:
        return float(np.hypot(*edges[0]))
    angles = np.unwrap(np.arctan2(edges[:, 1], edges[:, 0]))
    opposite = np.searchsorted(np.concatenate([angles, angles + 2 * np.pi]), angles + np.pi)
    # neighbours too: parallel edges have two opposite corners
    pairs = [corners[(np.arange(n) + end) % n] - corners[(opposite + near) % n] for end in (0, 1) for near in (-1, 0, 1)]
    return float(max(np.hypot(p[:, 0], p[:, 1]).max() for p in pairs))


def hulls(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows sorted by ``key``, of which each key keeps the corners of its hull."""
    key = rows["key"].to_numpy()
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    xy = rows[["x", "y"]].to_numpy()
    small = np.repeat(sizes < 3, sizes)
    parts = [rows[small]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        corners = hull(xy[start:start + size])
        parts.append(pd.DataFrame({"key": key[start], "x": corners[:, 0], "y": corners[:, 1]}))
    return pd.concat(parts)


def diameters(rows: pd.DataFrame) -> pd.DataFrame:
    """``key, spread`` of rows sorted by ``key``."""
    key, xy = rows["key"].to_numpy(), rows[["x", "y"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    ends = np.r_[starts[1:], len(key)]
    # of one or two points, the first and the last are the farthest
    spread = np.hypot(*(xy[ends - 1] - xy[starts]).T)
    for i in np.flatnonzero(ends - starts > 2):
        spread[i] = diameter(hull(xy[starts[i]:ends[i]]))
    return pd.DataFrame({"key": key[starts], "spread": spread})


def by_key(finish: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``finish`` to batches sorted by ``key``, each key's rows complete.

    A key that may go on in the next batch is carried there as its hull.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if carried is None else pd.concat([carried, batch])
            last = (rows["key"] == rows["key"].iloc[-1]).to_numpy()
            carried = hulls(rows[last])
            if not last.all():
                yield finish(rows[~last])
        if carried is not None:
            yield finish(carried)

    return run


def farthest_distances(points: DataFrame, key: str, x: str = "shape_x", y: str = "shape_y") -> DataFrame:
    """``key, spread``: the greatest planar distance between two points of each key.

    Right to 0.2 mm, 0 for a single point. Rows without a key or a coordinate are left out.
    """
    rows = points.select(F.col(key).alias("key"), F.col(x).alias("x"), F.col(y).alias("y")).dropna()
    corners = rows.sortWithinPartitions("key").mapInPandas(by_key(hulls), rows.schema)
    kind = rows.schema["key"].dataType.simpleString()
    merged = corners.repartition("key").sortWithinPartitions("key")
    return merged.mapInPandas(by_key(diameters), f"key {kind}, spread double").withColumnRenamed("key", key)
