"""Sums over all partners within a fixed distance of a point, however crowded the area.

Points and partners are counted in square cells. A partner cell that lies wholly within
reach of a whole cell of points is added as a sum, one that lies wholly outside is dropped,
and only the cells that the limit crosses are cut into smaller ones. Points meet single
partners once the cells along the limit hold few of them, so a crowd costs what its cells
do, not the product of its members.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitmap.operators.nearest import CROWDED, STEP, UNITS_PER_METRE, cell_columns
from permitmap.operators.relational import skew_safe_join
from permitmap.sources.checkpoints import materialize


def _boxes(points: DataFrame, level: int, above: int, prefix: str, *sums: str) -> DataFrame:
    """Occupied cells with the box around their points, their sums and the cell above."""
    cells = points.select("x", "y", *sums, *cell_columns(level, f"{prefix}c"), *cell_columns(above, f"{prefix}p"))
    return cells.groupBy(*[f"{prefix}{k}" for k in ("cx", "cy", "px", "py")]).agg(
        F.min("x").alias(f"{prefix}x0"), F.max("x").alias(f"{prefix}x1"), F.min("y").alias(f"{prefix}y0"), F.max("y").alias(f"{prefix}y1"),
        F.count(F.lit(1)).alias(f"{prefix}positions"), *[F.sum(s).alias(s) for s in sums])


def sums_within(points: DataFrame, partners: DataFrame, point_id: str, amount: str, metres: float, crowded: int = CROWDED) -> DataFrame:
    """``point_id, partners, amount``: how many partners lie at most ``metres`` from each
    point, and the sum of their amounts.

    Both sides have ``x`` and ``y`` in metres; rows without a position are left out, as are
    points without any partner. ``point_id`` must be unique.
    """
    placed = "x IS NOT NULL AND y IS NOT NULL"
    points = materialize(points.where(placed).select(point_id, "x", "y"))
    partners = materialize(partners.where(placed).groupBy("x", "y").agg(F.count(F.lit(1)).alias("partners"), F.sum(amount).alias(amount)))
    sums = ("partners", amount)

    above = ceil(log2(metres * UNITS_PER_METRE))
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    pairs = (points.select(*cell_columns(above, "qp")).distinct().select("*", around.alias("dx")).select("*", around.alias("dy"))
             .selectExpr("qpx", "qpy", "qpx + dx AS wpx", "qpy + dy AS wpy"))
    found = []
    while True:
        level = max(above - STEP, 0)
        both = skew_safe_join(pairs, _boxes(partners, level, above, "w", *sums), ["wpx", "wpy"]).join(_boxes(points, level, above, "q"), ["qpx", "qpy"])
        both = materialize(both.withColumns({
            "least": F.expr("hypot(greatest(wx0 - qx1, qx0 - wx1, 0D), greatest(wy0 - qy1, qy0 - wy1, 0D))"),
            "most": F.expr("hypot(greatest(wx1 - qx0, qx1 - wx0), greatest(wy1 - qy0, qy1 - wy0))"),
        }).where(F.col("least") <= metres).select("qcx", "qcy", "wcx", "wcy", "wpositions", "most", *sums))
        whole = both.where(F.col("most") <= metres).groupBy("qcx", "qcy").agg(*[F.sum(s).alias(s) for s in sums])
        found.append(points.select(point_id, *cell_columns(level, "qc")).join(whole, ["qcx", "qcy"]).select(point_id, *sums))
        crossed = both.where(F.col("most") > metres)
        if not level or (crossed.agg(F.max("wpositions")).first()[0] or 0) <= crowded:
            break
        pairs = crossed.selectExpr("qcx AS qpx", "qcy AS qpy", "wcx AS wpx", "wcy AS wpy")
        above = level

    single = partners.select(F.col("x").alias("wx"), F.col("y").alias("wy"), *sums, *cell_columns(level, "wc"))
    reachable = skew_safe_join(crossed.select("qcx", "qcy", "wcx", "wcy"), single, ["wcx", "wcy"]).drop("wcx", "wcy")
    met = skew_safe_join(points.select("*", *cell_columns(level, "qc")), reachable, ["qcx", "qcy"])
    found.append(met.where(F.expr("hypot(wx - x, wy - y)") <= metres).select(point_id, *sums))
    return reduce(DataFrame.unionByName, found).groupBy(point_id).agg(*[F.sum(s).alias(s) for s in sums])
