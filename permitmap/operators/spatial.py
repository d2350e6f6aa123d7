"""Spatial transforms: locating mixed-format coordinates, converting points back to
degrees, and assigning points to polygons.

``locate`` turns (longitude, latitude, format label) columns into one UTM zone
16N point in a single projection pass over the table: routing, DMS conversion and
the transverse Mercator series are all column expressions, so the whole job runs
inside Spark's generated code with no per-row Python.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.functions.projection import UTM16N, TransverseMercator, with_projected, with_unprojected

_counter = itertools.count()


def _tmp_prefix() -> str:
    return f"__loc{next(_counter)}"


def fence(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass ``cols`` through a one-row generator so later filters on them stay put.

    Catalyst pushes a filter below a projection by substituting each column with
    the expression that computed it. For the projection series that substitution
    multiplies the expression many times over (every intermediate is used several
    times), bloating generated code past the JVM's method limits. A generator's
    output cannot be substituted, so filters on these columns are evaluated on
    the computed values instead. Column order is preserved.
    """
    order = df.columns
    others = [C.q(c) for c in order if c not in cols]
    inner = ", ".join(C.q(c) for c in cols)
    fenced = df.selectExpr(*others, f"inline(array(struct({inner})))")
    return fenced.selectExpr(*[C.q(c) for c in order])


def locate(
    df: DataFrame,
    x: str,
    y: str,
    label: str | None,
    *,
    route_out: str | None = "route",
    x_out: str = "shape_x",
    y_out: str = "shape_y",
    default_label: str | None = None,
    fixed_format: str | None = None,
    lon_out: str | None = None,
    lat_out: str | None = None,
    envelopes: dict[str, C.Envelope] = C.ENVELOPES,
    tm: TransverseMercator = UTM16N,
) -> DataFrame:
    """Add the routed format and the UTM point of raw ordinates ``x``/``y``.

    A row is routed to DD, DMS or UTM when its label names that format and both
    ordinates lie strictly inside its envelope; otherwise the route and the point
    are NULL and the row is kept. ``default_label`` stands in for a NULL label
    (ERP sites read a missing format as DMS); ``fixed_format`` ignores labels
    altogether (the well inventory is always DMS). DD and DMS are projected; UTM
    values are the point as given. ``lon_out``/``lat_out`` optionally keep the
    routed signed degrees.
    """
    p = _tmp_prefix()
    rt = route_out or f"{p}_route"
    lon, lat, px, py = f"{p}_lon", f"{p}_lat", f"{p}_px", f"{p}_py"
    if fixed_format is not None:
        eff = C.lit(fixed_format)
    else:
        eff = C.q(label)
        if default_label is not None:
            eff = f"coalesce({eff}, {C.lit(default_label)})"
    qx, qy, qr = C.q(x), C.q(y), C.q(rt)
    df = df.withColumn(rt, F.expr(C.route_sql(eff, qx, qy, envelopes)))
    df = df.withColumns({
        lon: F.expr(C.degrees_sql(qr, qx, "x")),
        lat: F.expr(C.degrees_sql(qr, qy, "y")),
    })
    df = with_projected(df, lon, lat, px, py, tm)
    cols = {
        x_out: F.expr(f"CASE WHEN {qr} = 'UTM' THEN {qx} ELSE {C.q(px)} END"),
        y_out: F.expr(f"CASE WHEN {qr} = 'UTM' THEN {qy} ELSE {C.q(py)} END"),
    }
    if lon_out:
        cols[lon_out] = F.col(lon)
    if lat_out:
        cols[lat_out] = F.col(lat)
    df = df.withColumns(cols)
    drop = [lon, lat, px, py]
    if not route_out:
        drop.append(rt)
    return fence(df.drop(*drop), list(cols))


def to_degrees(
    df: DataFrame,
    x: str,
    y: str,
    lon_out: str = "longitude",
    lat_out: str = "latitude",
    decimals: int | None = 8,
    tm: TransverseMercator = UTM16N,
) -> DataFrame:
    """Add NAD83 degrees of a UTM point, rounded as published layers store them.
    A NULL point gives NULL degrees."""
    p = _tmp_prefix()
    lo, la = f"{p}_lo", f"{p}_la"
    df = with_unprojected(df, x, y, lo, la, tm)
    if decimals is None:
        return fence(df.withColumnsRenamed({lo: lon_out, la: lat_out}), [lon_out, lat_out])
    df = df.withColumns({
        lon_out: F.expr(f"round({C.q(lo)}, {decimals})"),
        lat_out: F.expr(f"round({C.q(la)}, {decimals})"),
    })
    return fence(df.drop(lo, la), [lon_out, lat_out])


# ------------------------------------------------------------ points in polygons

# Polygons are arrays of rings (first ring outer, the rest holes), each an array
# of struct<x, y> vertices; a ring closes implicitly.

_EDGES = """transform(shape, r -> zip_with(r, concat(slice(r, 2, size(r)), slice(r, 1, 1)),
    (a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y)))"""


def _inside_ring(edges: str, px: str, py: str) -> str:
    """Even-odd ray cast of point (px, py) against one ring's edge array."""
    return (
        f"(aggregate({edges}, 0, (acc, e) -> acc + IF((e.y1 > {py}) != (e.y2 > {py}), "
        f"IF({px} < e.x1 + (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1), 1, 0), 0)) % 2 = 1)"
    )


def _on_edge(edges: str, px: str, py: str, tol: float) -> str:
    """True when (px, py) lies on one of the edges, within ``tol`` metres."""
    return (
        f"exists({edges}, e -> abs(({px} - e.x1) * (e.y2 - e.y1) - ({py} - e.y1) * (e.x2 - e.x1)) "
        f"<= {tol!r} * hypot(e.x2 - e.x1, e.y2 - e.y1) "
        f"AND {px} BETWEEN least(e.x1, e.x2) - {tol!r} AND greatest(e.x1, e.x2) + {tol!r} "
        f"AND {py} BETWEEN least(e.y1, e.y2) - {tol!r} AND greatest(e.y1, e.y2) + {tol!r})"
    )


def contains_expr(edges_col: str, px: str, py: str, tol: float = 1e-6) -> Column:
    """Containment of point (px, py) in a polygon given as its ring edge arrays:
    on any ring's edge, or inside the first ring and outside every other ring."""
    outer = _inside_ring(f"{edges_col}[0]", px, py)
    holes = f"exists(slice({edges_col}, 2, size({edges_col})), h -> {_inside_ring('h', px, py)})"
    edge = f"exists({edges_col}, ring -> {_on_edge('ring', px, py, tol)})"
    return F.expr(f"({edge}) OR (({outer}) AND NOT ({holes}))")


def polygon_strips(polygons: DataFrame, id_cols: list[str], shape: str = "shape",
                   height: float = 1000.0, tol: float = 1e-6) -> DataFrame:
    """Cut each polygon into horizontal strips of ``height`` metres.

    Returns ``id_cols, __strip, __x0, __x1, __edges``: per strip the edges that reach
    it (still one array per ring) and the range of x they cover. A ray along x from a
    point meets edges of the point's own strip only, so a strip is all that its points
    need, however detailed the rest of the outline is. Each edge is kept in the few
    strips it crosses.
    """
    g = C.lit(height)
    rings = polygons.select(*id_cols, F.expr(_EDGES.replace("shape", C.q(shape))).alias("__rings"))
    tall = rings.withColumns({
        "__low": F.expr(f"floor((array_min(transform(flatten(__rings), e -> e.y1)) - {tol!r}D) / {g})"),
        "__high": F.expr(f"floor((array_max(transform(flatten(__rings), e -> e.y1)) + {tol!r}D) / {g})"),
    })
    strips = tall.select(*id_cols, "__rings", F.explode(F.sequence("__low", "__high")).alias("__strip"))
    near = strips.select(*id_cols, "__strip", F.expr(
        f"transform(__rings, r -> filter(r, e -> floor((least(e.y1, e.y2) - {tol!r}D) / {g}) <= __strip "
        f"AND floor((greatest(e.y1, e.y2) + {tol!r}D) / {g}) >= __strip))").alias("__edges"))
    return near.withColumns({
        "__x0": F.expr(f"array_min(transform(flatten(__edges), e -> least(e.x1, e.x2))) - {tol!r}D"),
        "__x1": F.expr(f"array_max(transform(flatten(__edges), e -> greatest(e.x1, e.x2))) + {tol!r}D"),
    })


# Bytes of one edge (four doubles) and of a strip's other columns, roughly.
EDGE_BYTES = 32
STRIP_BYTES = 200


def points_in_polygons(points: DataFrame, polygons: DataFrame, id_cols: list[str],
                       x: str = "shape_x", y: str = "shape_y", shape: str = "shape",
                       height: float = 1000.0, max_bytes: int = 256 << 20) -> DataFrame:
    """One row per (point row, polygon) where the polygon contains the point.

    Points with a NULL position never match; a point inside two overlapping
    polygons appears twice. Points meet polygons by an equi-join on horizontal
    strips. The strips are broadcast while their edges take at most ``max_bytes``,
    otherwise they are shuffled like any other join side. The exact test runs as
    Spark higher-order functions over the strip's edges.
    """
    strips = polygon_strips(polygons, id_cols, shape, height)
    size = strips.agg(F.expr(f"sum({STRIP_BYTES} + {EDGE_BYTES} * size(flatten(__edges)))")).first()[0] or 0
    if size <= max_bytes:
        strips = F.broadcast(strips)
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("__at", F.floor(F.col(y) / F.lit(height)))
    pts = fence(pts, ["__at"])
    joined = pts.join(strips, (F.col("__at") == F.col("__strip")) & F.col(x).between(F.col("__x0"), F.col("__x1")))
    return (
        joined.where(contains_expr("__edges", C.q(x), C.q(y)))
        .drop("__at", "__strip", "__x0", "__x1", "__edges")
    )
