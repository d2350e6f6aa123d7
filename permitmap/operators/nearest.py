"""Nearest neighbours between two point tables, however far apart and however crowded.

The plane is cut into square cells that shrink fourfold from round to round. Each round
keeps, for every cell that holds points, the partner cells that can hold the nearest
partner of some point in it: those no farther away than the whole of another occupied
partner cell. That work grows with the occupied cells, not with the rows. It ends once no
kept partner cell is crowded, and only then do the points themselves meet partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from permitmap.operators.relational import skew_safe_join
from permitmap.sources.checkpoints import materialize

# The smallest cells measure 1/128 m, those of level n 2**n times as much: 65 km at first.
UNITS_PER_METRE = 128
FIRST_LEVEL = 23
STEP = 2
# Level at which all positions in metres share one cell.
WHOLE = 40
# Partners in a cell above which it is cut further.
CROWDED = 32
# Metres added to every bound, so that rounding cannot exclude a partner.
SLACK = 0.01


def cell_columns(level: int, prefix: str, x: str = "x", y: str = "y") -> list:
    """The cell at ``level`` that holds each position."""
    return [F.expr(f"shiftright(CAST(floor({v} * {UNITS_PER_METRE}) AS BIGINT), {level}) AS {prefix}{a}") for v, a in ((x, "x"), (y, "y"))]


def _boxes(points: DataFrame, level: int, above: int, prefix: str) -> DataFrame:
    """Occupied cells with the box around their points and the cell they lie in at level ``above``."""
    cells = points.select("x", "y", *cell_columns(level, f"{prefix}c"), *cell_columns(above, f"{prefix}p"))
    return cells.groupBy(*[f"{prefix}{k}" for k in ("cx", "cy", "px", "py")]).agg(
        F.min("x").alias(f"{prefix}x0"), F.max("x").alias(f"{prefix}x1"),
        F.min("y").alias(f"{prefix}y0"), F.max("y").alias(f"{prefix}y1"), F.count(F.lit(1)).alias(f"{prefix}n"))


def _near_cells(pairs: DataFrame, points: DataFrame, partners: DataFrame, level: int, above: int) -> DataFrame:
    """``qcx, qcy, wcx, wcy, wn, reach``: the pairs of cells at ``level`` that remain of those at ``above``."""
    inner = skew_safe_join(pairs, _boxes(partners, level, above, "w"), ["wpx", "wpy"])
    both = inner.join(_boxes(points, level, above, "q"), ["qpx", "qpy"])
    both = both.withColumns({
        "least": F.expr("hypot(greatest(wx0 - qx1, qx0 - wx1, 0D), greatest(wy0 - qy1, qy0 - wy1, 0D))"),
        "most": F.expr("hypot(greatest(wx1 - qx0, qx1 - wx0), greatest(wy1 - qy0, qy1 - wy0))"),
    })
    reach = F.min("most").over(Window.partitionBy("qcx", "qcy")) + SLACK
    return both.withColumn("reach", reach).where("least <= reach").select("qcx", "qcy", "wcx", "wcy", "wn", "reach")


def nearest(points: DataFrame, partners: DataFrame, point_id: str, partner_id: str, tie: float = 0.002,
            crowded: int = CROWDED) -> DataFrame:
    """``point_id, partner_id, distance``: the nearest partner of every point.

    Both sides have columns ``x`` and ``y`` in metres; rows without a position are left
    out. Among partners within ``tie`` metres of the smallest distance the smallest id
    wins. Without partners there are no rows. ``point_id`` must be unique.
    """
    placed = "x IS NOT NULL AND y IS NOT NULL"
    points = materialize(points.where(placed).select(point_id, "x", "y"))
    # Partners at one position differ in their id alone.
    partners = materialize(partners.where(placed).groupBy("x", "y").agg(F.min(partner_id).alias(partner_id)))

    whole = F.lit(0).cast("bigint")
    pairs = points.sparkSession.range(1).select(*[whole.alias(k) for k in ("qpx", "qpy", "wpx", "wpy")])
    level, above = FIRST_LEVEL, WHOLE
    while True:
        pairs = materialize(_near_cells(pairs, points, partners, level, above))
        if level < STEP or (pairs.agg(F.max("wn")).first()[0] or 0) <= crowded:
            break
        pairs = pairs.selectExpr("qcx AS qpx", "qcy AS qpy", "wcx AS wpx", "wcy AS wpy")
        level, above = level - STEP, level

    inside = partners.select(partner_id, F.col("x").alias("wx"), F.col("y").alias("wy"), *cell_columns(level, "wc"))
    reachable = skew_safe_join(pairs, inside, ["wcx", "wcy"]).select("qcx", "qcy", "reach", partner_id, "wx", "wy")
    met = skew_safe_join(points.select("*", *cell_columns(level, "qc")), reachable, ["qcx", "qcy"])
    met = met.withColumn("distance", F.expr("hypot(wx - x, wy - y)")).where("distance <= reach")
    closest = F.min("distance").over(Window.partitionBy(point_id))
    return (
        met.select(point_id, partner_id, "distance").withColumn("__closest", closest)
        .where(F.col("distance") <= F.col("__closest") + tie)
        .groupBy(point_id).agg(F.min(partner_id).alias(partner_id), F.min_by("distance", partner_id).alias("distance"))
    )
