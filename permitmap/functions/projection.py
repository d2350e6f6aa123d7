"""Transverse Mercator between NAD83 degrees and UTM zone 16N, as Spark columns.

The projection library the permitting system relied on is not available, so the
forward and inverse maps are written with Krüger's series to fourth order in the
third flattening ``n`` (Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 85, 2011). Inside the district's envelope the forward map
is accurate far below a millimetre and the round trip below 1e-11 degrees.

Intermediate quantities are added as named columns in separate projections, so
each trigonometric term is evaluated once per row and the logical plan stays small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """Ellipsoid and zone parameters; defaults are GRS80 and UTM zone 16N."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    k0: float = 0.9996
    lon0: float = -87.0
    false_easting: float = 500000.0
    false_northing: float = 0.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def e(self) -> float:
        n = self.n
        return 2.0 * math.sqrt(n) / (1.0 + n)

    @property
    def radius(self) -> float:
        """k0 times the rectifying radius A."""
        n = self.n
        return self.k0 * self.a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)

    @property
    def alpha(self) -> tuple[float, float, float, float]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )

    @property
    def beta(self) -> tuple[float, float, float, float]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )

    @property
    def delta(self) -> tuple[float, float, float, float]:
        n = self.n
        return (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )


UTM16N = TransverseMercator()


def _tmp(prefix: str, name: str) -> str:
    return f"__{prefix}_{name}"


def _q(name: str) -> str:
    return "`" + name + "`"


def _d(v: float) -> str:
    """A double literal in SQL text."""
    return f"({v!r}D)"


def _series(terms: tuple[float, ...], fmt: str) -> str:
    """``sum_j c_j * fmt(2j)`` as SQL text; ``fmt`` receives the multiplier."""
    return " + ".join(f"{_d(c)} * {fmt.format(k=_d(2.0 * j))}" for j, c in enumerate(terms, start=1))


def with_projected(
    df: DataFrame,
    lon: str,
    lat: str,
    x_out: str,
    y_out: str,
    tm: TransverseMercator = UTM16N,
) -> DataFrame:
    """Add ``x_out``/``y_out``: the projection of degree columns ``lon``/``lat``.

    NULL degrees give NULL metres.
    """
    t, dl, xi, eta = (_tmp("fwd", s) for s in ("t", "dl", "xi", "eta"))
    first, second, third = forward_steps(_q(lon), _q(lat), *map(_q, (t, dl, xi, eta)), tm)
    df = df.withColumns({t: F.expr(first[0]), dl: F.expr(first[1])})
    df = df.withColumns({xi: F.expr(second[0]), eta: F.expr(second[1])})
    df = df.withColumns({x_out: F.expr(third[0]), y_out: F.expr(third[1])})
    return df.drop(t, dl, xi, eta)


def forward_steps(lon: str, lat: str, t: str, dl: str, xi: str, eta: str,
                  tm: TransverseMercator = UTM16N) -> list[tuple[str, str]]:
    """The projection as three pairs of SQL expressions: ``t`` and ``dl`` from
    degrees, ``xi`` and ``eta`` from those, then metres."""
    e, sphi = _d(tm.e), f"sin(radians({lat}))"
    sx = _series(tm.alpha, f"cos({{k}} * {xi}) * sinh({{k}} * {eta})")
    sy = _series(tm.alpha, f"sin({{k}} * {xi}) * cosh({{k}} * {eta})")
    return [
        (f"sinh(atanh({sphi}) - {e} * atanh({e} * {sphi}))", f"radians({lon} - ({_d(tm.lon0)}))"),
        (f"atan2({t}, cos({dl}))", f"atanh(sin({dl}) / sqrt(1.0D + {t} * {t}))"),
        (f"{_d(tm.false_easting)} + {_d(tm.radius)} * ({eta} + {sx})",
         f"{_d(tm.false_northing)} + {_d(tm.radius)} * ({xi} + {sy})"),
    ]


def projected_points(points: str) -> str:
    """SQL for an array of ``(x, y)`` metres from an array of ``(lon, lat)`` degrees."""
    for a, b in zip(forward_steps("p.lon", "p.lat", "p.t", "p.dl", "p.xi", "p.eta"), (("t", "dl"), ("xi", "eta"), ("x", "y"))):
        points = f"transform({points}, p -> struct({a[0]} AS {b[0]}, {a[1]} AS {b[1]}))"
    return points


def with_unprojected(
    df: DataFrame,
    x: str,
    y: str,
    lon_out: str,
    lat_out: str,
    tm: TransverseMercator = UTM16N,
) -> DataFrame:
    """Add ``lon_out``/``lat_out``: NAD83 degrees of projected columns ``x``/``y``.

    NULL metres give NULL degrees.
    """
    xi, eta, xi1, eta1, chi = (_tmp("inv", s) for s in ("xi", "eta", "xi1", "eta1", "chi"))
    df = df.withColumns({
        xi: F.expr(f"({_q(y)} - {_d(tm.false_northing)}) / {_d(tm.radius)}"),
        eta: F.expr(f"({_q(x)} - {_d(tm.false_easting)}) / {_d(tm.radius)}"),
    })
    bxi = _series(tm.beta, f"sin({{k}} * {_q(xi)}) * cosh({{k}} * {_q(eta)})")
    beta = _series(tm.beta, f"cos({{k}} * {_q(xi)}) * sinh({{k}} * {_q(eta)})")
    df = df.withColumns({
        xi1: F.expr(f"{_q(xi)} - ({bxi})"),
        eta1: F.expr(f"{_q(eta)} - ({beta})"),
    })
    df = df.withColumn(chi, F.expr(f"asin(sin({_q(xi1)}) / cosh({_q(eta1)}))"))
    dphi = _series(tm.delta, f"sin({{k}} * {_q(chi)})")
    df = df.withColumns({
        lat_out: F.expr(f"degrees({_q(chi)} + {dphi})"),
        lon_out: F.expr(f"{_d(tm.lon0)} + degrees(atan2(sinh({_q(eta1)}), cos({_q(xi1)})))"),
    })
    return df.drop(xi, eta, xi1, eta1, chi)
