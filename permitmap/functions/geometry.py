"""Planar geometry on projected points held as plain ``x``/``y`` columns.

A point is located when its ``x`` is non-NULL; jobs keep ``x`` and ``y`` NULL
together. Distances are planar metres in UTM zone 16N. Arguments are column
names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitmap.functions.coords import q


def distance_sql(x0: str, y0: str, x1: str, y1: str) -> str:
    return f"hypot({x1} - {x0}, {y1} - {y0})"


def distance(x0: str, y0: str, x1: str, y1: str) -> Column:
    """Planar distance; NULL if either point is absent."""
    return F.expr(distance_sql(q(x0), q(y0), q(x1), q(y1)))


def bearing(x0: str, y0: str, x1: str, y1: str) -> Column:
    """Compass bearing from point 0 to point 1 in whole degrees.

    ``(450 - degrees(atan2(dy, dx))) mod 360`` rounded half away from zero, so
    359.5 and above gives 360. NULL unless the distance is above zero (Spark's
    ``atan2(0, 0)`` is 0, which would otherwise read as north).
    """
    dx = f"({q(x1)} - {q(x0)})"
    dy = f"({q(y1)} - {q(y0)})"
    return F.expr(
        f"CASE WHEN hypot({dx}, {dy}) > 0 THEN "
        f"CAST(round((450.0D - degrees(atan2({dy}, {dx}))) % 360.0D, 0) AS BIGINT) END"
    )


def movement_status(x_old: str, y_old: str, x_new: str, y_new: str,
                    new_name: str = "New", old_name: str = "Old") -> Column:
    """Same, Missing: Both, Missing: <new>, Missing: <old> or Moved.

    Points are compared exactly; there is no distance tolerance.
    """
    xo, yo, xn, yn = q(x_old), q(y_old), q(x_new), q(y_new)
    return F.expr(
        f"CASE WHEN {xo} IS NULL AND {xn} IS NULL THEN 'Missing: Both' "
        f"WHEN {xn} IS NULL THEN 'Missing: {new_name}' "
        f"WHEN {xo} IS NULL THEN 'Missing: {old_name}' "
        f"WHEN {xo} = {xn} AND {yo} = {yn} THEN 'Same' ELSE 'Moved' END"
    )


def grid_cell(v: str, cell: float = 1000.0) -> Column:
    """Index of the ``cell``-metre grid column/row holding ``v``."""
    return F.expr(f"CAST(floor({q(v)} / {cell!r}D) AS BIGINT)")
