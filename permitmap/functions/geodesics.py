"""Points along the shortest line between two positions on the ellipsoid.

The line is a great circle on an auxiliary sphere, whose longitudes differ a little from
the ellipsoid's. Vincenty's series for that difference is accurate to a fraction of a
millimetre: it is solved for the angle between the end points (the inverse problem) and
then applied to every point in between (the direct one). All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitmap.functions.projection import UTM16N

FLATTENING = 1 / UTM16N.inv_f
# The series converges by a factor of over 300 per round.
ROUNDS = 6


def let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def flattening_term(cos2_alpha: str) -> str:
    """Vincenty's ``C``, from the squared cosine of the line's azimuth at the equator."""
    f = repr(FLATTENING) + "D"
    return f"({f} / 16 * {cos2_alpha} * (4 + {f} * (4 - 3 * {cos2_alpha})))"


def longitude_excess(c: str, sin_alpha: str, sigma: str, cos2_middle: str) -> str:
    """By how much a longitude on the sphere exceeds that on the ellipsoid, for an arc
    ``sigma`` whose middle has ``cos(2 sigma_m) = cos2_middle``."""
    inner = f"{cos2_middle} + {c} * cos({sigma}) * (2 * {cos2_middle} * {cos2_middle} - 1)"
    return f"(1 - {c}) * {FLATTENING!r}D * {sin_alpha} * ({sigma} + {c} * sin({sigma}) * ({inner}))"


def with_geodesic(df: DataFrame, lon0: str, lat0: str, lon1: str, lat1: str, parts: str, out: str) -> DataFrame:
    """Add ``out``: the points that cut the geodesic from 0 to 1 into ``parts`` pieces.

    An array of ``struct<lon, lat>`` in degrees without the two ends, so it is empty for one
    piece. For ends up to a quarter of the globe apart.
    """
    reduced = f"atan({(1 - FLATTENING)!r}D * tan(radians({{}})))"
    df = df.withColumns({
        "__u0": F.expr(reduced.format(lat0)), "__u1": F.expr(reduced.format(lat1)), "__span": F.expr(f"radians({lon1} - {lon0})"),
    })
    # The second end as seen from the first, for a longitude difference l on the sphere.
    east, north = "cos(__u1) * sin(l)", "(cos(__u0) * sin(__u1) - sin(__u0) * cos(__u1) * cos(l))"
    ahead = "(sin(__u0) * sin(__u1) + cos(__u0) * cos(__u1) * cos(l))"
    arc = f"struct(atan2(hypot({east}, {north}), {ahead}) AS sigma, cos(__u0) * sin(atan2({east}, {north})) AS sa)"
    middle = "cos(v.sigma) - 2 * sin(__u0) * sin(__u1) / greatest(1 - v.sa * v.sa, 1e-12D)"
    better = let(arc, "v", let(flattening_term("(1 - v.sa * v.sa)"), "c", let(middle, "m", f"__span + {longitude_excess('c', 'v.sa', 'v.sigma', 'm')}")))
    df = df.withColumn("__l", F.expr(f"aggregate(sequence(1, {ROUNDS}), __span, (l, i) -> {better})"))
    start = let("__l", "l", f"struct(atan2({east}, {north}) AS azimuth, atan2(hypot({east}, {north}), {ahead}) AS sigma)")
    df = df.withColumn("__line", F.expr(let(start, "s", (
        "struct(s.azimuth AS azimuth, s.sigma AS sigma, cos(__u0) * sin(s.azimuth) AS sa, atan2(tan(__u0), cos(s.azimuth)) AS first, "
        f"{flattening_term('(1 - pow(cos(__u0) * sin(s.azimuth), 2))')} AS c)"))))
    up = "(sin(__u0) * cos(t) + cos(__u0) * sin(t) * cos(__line.azimuth))"
    along = "(cos(__u0) * cos(t) - sin(__u0) * sin(t) * cos(__line.azimuth))"
    side = "sin(__line.azimuth) * sin(t)"
    excess = longitude_excess("__line.c", "__line.sa", "t", "cos(2 * __line.first + t)")
    point = (f"struct({lon0} + degrees(atan2({side}, {along}) - {excess}) AS lon, "
             f"degrees(atan2({up}, {(1 - FLATTENING)!r}D * hypot({side}, {along}))) AS lat)")
    steps = f"transform(slice(sequence(0, {parts}), 2, {parts} - 1), k -> __line.sigma * k / {parts})"
    return df.withColumn(out, F.expr(f"transform({steps}, t -> {point})")).drop("__u0", "__u1", "__span", "__l", "__line")
