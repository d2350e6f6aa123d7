"""Coordinate formats, their validity envelopes and the statuses derived from them.

A raw position is (longitude column, latitude column, format label). The label is
``DD`` (signed decimal degrees), ``DMS`` (packed ``dddmmss.ss``; longitude stored
positive with west implied) or ``UTM`` (zone 16N metres, easting in the longitude
column). Every envelope bound is exclusive and encloses a 100-mile buffer around
the district; a value exactly on a bound is not located.

Expressions are assembled as Spark SQL text and handed to ``F.expr`` once, so a
large expression costs one call into the JVM rather than one per operator.
Arguments named ``x``, ``y`` or ``label`` are column names; ``*_sql`` helpers
also accept SQL snippets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DD = "DD"
DMS = "DMS"
UTM = "UTM"
FORMATS = (DD, DMS, UTM)


@dataclass(frozen=True)
class Envelope:
    """Open box ``xmin < x < xmax``, ``ymin < y < ymax`` for one format.

    For DMS the box applies to the *negated* longitude.
    """

    xmin: float
    xmax: float
    ymin: float
    ymax: float


# Validity envelopes per format (x bounds, then y bounds), exclusive.
ENVELOPES: dict[str, Envelope] = {
    DD: Envelope(-89.3, -82.0, 28.1, 32.4),
    DMS: Envelope(-891800.0, -820000.0, 280600.0, 322400.0),
    UTM: Envelope(278384.0, 970683.0, 3113692.0, 3592337.0),
}

# Packed DMS values beyond this magnitude are not convertible.
DMS_LIMIT = 2_000_000.0


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit(v: float | str | None) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(float(v)) + "D"


def formats_sql() -> str:
    return ", ".join(lit(f) for f in FORMATS)


# ----------------------------------------------------------------- SQL text

def envelope_x_sql(fmt: str, x: str) -> str:
    """The value compared with the x bounds: DMS longitude is negated."""
    return f"(-{x})" if fmt == DMS else x


def inside_sql(fmt: str, x: str, y: str, envelopes: dict[str, Envelope] = ENVELOPES) -> str:
    """Both ordinates non-NULL and strictly inside ``fmt``'s envelope (never NULL)."""
    e = envelopes[fmt]
    xx = envelope_x_sql(fmt, x)
    return (
        f"coalesce({xx} > {lit(e.xmin)} AND {xx} < {lit(e.xmax)} "
        f"AND {y} > {lit(e.ymin)} AND {y} < {lit(e.ymax)}, false)"
    )


def dms_sql(v: str) -> str:
    """Packed ``[d]ddmmss[.s]`` to signed decimal degrees, sign kept.

    ``sign(v) * (d + m/60 + s/3600)`` with ``d = floor(|v|/10000)``,
    ``m = floor(|v|/100) mod 100`` and ``s = |v| mod 100`` (fraction kept).
    Minutes or seconds of 60 and more are taken as they are. NULL, or a magnitude
    above 2,000,000, gives NULL.
    """
    a = f"abs({v})"
    return (
        f"CASE WHEN {a} <= {lit(DMS_LIMIT)} THEN signum({v}) * ("
        f"CAST(floor({a} / 10000.0D) AS DOUBLE) "
        f"+ CAST(floor({a} / 100.0D) % 100 AS DOUBLE) / 60.0D "
        f"+ ({a} % 100.0D) / 3600.0D) END"
    )


def route_sql(label: str, x: str, y: str, envelopes: dict[str, Envelope] = ENVELOPES) -> str:
    """``DD``, ``DMS`` or ``UTM`` when the label names that format and both
    ordinates lie strictly inside its envelope; NULL otherwise. Case-sensitive."""
    whens = " ".join(
        f"WHEN {label} = {lit(f)} AND {inside_sql(f, x, y, envelopes)} THEN {lit(f)}" for f in FORMATS
    )
    return f"CASE {whens} END"


def infer_format_sql(x: str, y: str, envelopes: dict[str, Envelope] = ENVELOPES, legacy: bool = False) -> str:
    """First of DD, DMS, UTM whose envelope strictly contains the pair, else
    ``Invalid``. ``legacy=True`` reproduces the original salvage rule, whose UTM
    branch repeats the DMS test and so never fires."""
    utm = inside_sql(DMS if legacy else UTM, x, y, envelopes)
    return (
        f"CASE WHEN {inside_sql(DD, x, y, envelopes)} THEN 'DD' "
        f"WHEN {inside_sql(DMS, x, y, envelopes)} THEN 'DMS' "
        f"WHEN {utm} THEN 'UTM' ELSE 'Invalid' END"
    )


def degrees_sql(rt: str, v: str, axis: str) -> str:
    """Signed degrees of one ordinate given its route (NULL for UTM or unrouted);
    ``axis`` is ``"x"`` (longitude; DMS negated, west) or ``"y"``."""
    dms = f"-({dms_sql(v)})" if axis == "x" else dms_sql(v)
    return f"CASE WHEN {rt} = 'DD' THEN {v} WHEN {rt} = 'DMS' THEN {dms} END"


VALID = "Valid"
MISSING = "Missing"
INVALID = "Invalid"
UNKNOWN_CODE = "Invalid: Unknown coord code"
TOO_SMALL = "Invalid: Too small"
TOO_LARGE = "Invalid: Too large"


def axis_status_sql(label: str | None, v: str, axis: str, envelopes: dict[str, Envelope] = ENVELOPES,
                    fixed_format: str | None = None) -> str:
    """Per-axis grade, first match wins: Missing, Invalid: Unknown coord code,
    Invalid: Too small, Invalid: Too large, Valid. Bounds are inclusive here, so a
    value on a bound is Valid although it gets no point. ``fixed_format`` grades
    against one format regardless of any label."""
    parts = [f"WHEN {v} IS NULL THEN {lit(MISSING)}"]
    fmts = (fixed_format,) if fixed_format else FORMATS
    if not fixed_format:
        parts.append(f"WHEN {label} IS NULL OR {label} NOT IN ({formats_sql()}) THEN {lit(UNKNOWN_CODE)}")
    for fmt in fmts:
        e = envelopes[fmt]
        lo, hi = (e.xmin, e.xmax) if axis == "x" else (e.ymin, e.ymax)
        vv = envelope_x_sql(fmt, v) if axis == "x" else v
        is_fmt = "" if fixed_format else f"{label} = {lit(fmt)} AND "
        parts.append(f"WHEN {is_fmt}{vv} < {lit(lo)} THEN {lit(TOO_SMALL)}")
        parts.append(f"WHEN {is_fmt}{vv} > {lit(hi)} THEN {lit(TOO_LARGE)}")
    return f"CASE {' '.join(parts)} ELSE {lit(VALID)} END"


def pair_status_sql(sx: str, sy: str) -> str:
    """Valid if both axes are Valid, Missing if both are Missing, else Invalid."""
    return (
        f"CASE WHEN {sx} = 'Valid' AND {sy} = 'Valid' THEN 'Valid' "
        f"WHEN {sx} = 'Missing' AND {sy} = 'Missing' THEN 'Missing' ELSE 'Invalid' END"
    )


def format_status_sql(label: str) -> str:
    """Missing if the label is NULL, Valid if DD, DMS or UTM, else Invalid."""
    return f"CASE WHEN {label} IS NULL THEN 'Missing' WHEN {label} IN ({formats_sql()}) THEN 'Valid' ELSE 'Invalid' END"


def shape_status_sql(x: str) -> str:
    """Valid when the point exists, else Missing."""
    return f"CASE WHEN {x} IS NOT NULL THEN 'Valid' ELSE 'Missing' END"


# ----------------------------------------------------------- Column wrappers

def strictly_inside(fmt: str, x: str, y: str, envelopes: dict[str, Envelope] = ENVELOPES) -> Column:
    return F.expr(inside_sql(fmt, q(x), q(y), envelopes))


def dms_to_degrees(v: str) -> Column:
    return F.expr(dms_sql(q(v)))


def route(label: str, x: str, y: str, envelopes: dict[str, Envelope] = ENVELOPES) -> Column:
    return F.expr(route_sql(q(label), q(x), q(y), envelopes))


def infer_format(x: str, y: str, envelopes: dict[str, Envelope] = ENVELOPES, legacy: bool = False) -> Column:
    return F.expr(infer_format_sql(q(x), q(y), envelopes, legacy))


def axis_status(label: str | None, v: str, axis: str, envelopes: dict[str, Envelope] = ENVELOPES,
                fixed_format: str | None = None) -> Column:
    return F.expr(axis_status_sql(q(label) if label else None, q(v), axis, envelopes, fixed_format))


def pair_status(sx: str, sy: str) -> Column:
    return F.expr(pair_status_sql(q(sx), q(sy)))


def format_status(label: str) -> Column:
    return F.expr(format_status_sql(q(label)))


def shape_status(x: str) -> Column:
    return F.expr(shape_status_sql(q(x)))


def grade_columns(label: str | None, x: str, y: str, fixed_format: str | None = None,
                  prefix: str = "status_", suffix: str = "") -> dict[str, Column]:
    """Per-axis and pair statuses as ``{name: Column}``; the pair status is written
    in terms of the axis expressions so all three fit in one projection."""
    lab = q(label) if label else None
    sx = axis_status_sql(lab, q(x), "x", fixed_format=fixed_format)
    sy = axis_status_sql(lab, q(y), "y", fixed_format=fixed_format)
    return {
        f"{prefix}longitude{suffix}": F.expr(sx),
        f"{prefix}latitude{suffix}": F.expr(sy),
        f"{prefix}ll{suffix}": F.expr(pair_status_sql(f"({sx})", f"({sy})")),
    }
