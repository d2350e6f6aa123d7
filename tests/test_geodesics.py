"""Geodesic vertices against an integration of the geodesic's differential equations."""

import numpy as np

from permitmap.functions.geodesics import with_geodesic

A, E2 = 6378137.0, (2 - 1 / 298.257222101) / 298.257222101


def followed(lat, azimuth, length, steps=400):
    """Latitude and longitude (radians, from the start's) at equal steps along a geodesic."""
    def slope(y):
        w = np.sqrt(1 - E2 * np.sin(y[0]) ** 2)
        across = A / w
        return np.array([np.cos(y[2]) * w ** 3 / (A * (1 - E2)), np.sin(y[2]) / (across * np.cos(y[0])), np.sin(y[2]) * np.tan(y[0]) / across])

    y, h, out = np.array([lat, 0.0, azimuth]), length / steps, []
    for _ in range(steps + 1):
        out.append(y[:2])
        a = slope(y)
        b = slope(y + h / 2 * a)
        c = slope(y + h / 2 * b)
        y = y + h / 6 * (a + 2 * b + 2 * c + slope(y + h * c))
    return np.array(out)


def metres(lat, d):
    return np.array([d[0] * A * (1 - E2) / (1 - E2 * np.sin(lat) ** 2) ** 1.5, d[1] * np.cos(lat) * A / np.sqrt(1 - E2 * np.sin(lat) ** 2)])


def test_vertices_lie_on_the_ellipsoids_geodesic(spark):
    ends = [(-89.2, 28.2, -82.1, 32.3), (-85.0, 30.5, -84.9, 30.5), (-86.0, 29.0, -86.0, 32.0), (-82.1, 30.0, -89.2, 30.0), (-85, 31, -85.02, 30.9), (1.0, -3.0, 9.0, 5.0)]
    made = spark.createDataFrame([(i, *map(float, e), 8) for i, e in enumerate(ends)], "i int, a double, b double, c double, d double, n int")
    found = {r["i"]: r["line"] for r in with_geodesic(made, "a", "b", "c", "d", "n", "line").collect()}
    for i, (lon0, lat0, lon1, lat1) in enumerate(ends):
        start, goal = np.radians(lat0), np.radians([lat1, lon1 - lon0])
        ahead = metres((start + goal[0]) / 2, goal - [start, 0])
        aim = np.array([np.arctan2(ahead[1], ahead[0]), np.hypot(*ahead)])
        for _ in range(8):
            miss = followed(start, *aim)[-1] - goal
            turn = (followed(start, aim[0] + 1e-6, aim[1])[-1] - goal - miss) / 1e-6
            longer = followed(start, aim[0], aim[1] + 1)[-1] - goal - miss
            aim = aim - np.linalg.solve(np.array([turn, longer]).T, miss)
        path = followed(start, *aim)
        assert len(found[i]) == 7
        for k, vertex in enumerate(found[i], 1):
            point = np.array([np.radians(vertex["lat"]), np.radians(vertex["lon"] - lon0)])
            near = path[50 * k]
            off = metres(near[0], point - near)
            along = metres(near[0], path[50 * k + 1] - path[50 * k - 1])
            # The vertices are spaced evenly on the sphere, so only the distance across the line counts.
            step = off @ along / (along @ along)
            assert abs(step) < 2
            back = followed(start, aim[0], aim[1] * k / 8 + step * np.hypot(*along))[-1]
            assert np.hypot(*metres(near[0], point - back)) < 0.001
