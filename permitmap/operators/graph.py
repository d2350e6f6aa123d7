"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in a logarithmic
number of rounds and never gathers a component's nodes in one place: every step
is a grouped minimum (partially aggregated before the shuffle) and an equi-join.
Each round's edges are written to the session's checkpoint directory, so a lost
executor only recomputes the current round and the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitmap.sources.checkpoints import materialize


def _normalise(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Undirected edges as (a, b) with a > b, without self-loops or repeats."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _with_minimum(rows: DataFrame, minima: DataFrame, node: str) -> DataFrame:
    """``rows`` joined to the one minimum ``m`` of their ``node``.

    A hub's rows meet a single minimum. Joining on the node and a second key makes
    Spark deal out both sides anew, and adaptive execution may then split the
    hub's rows over several tasks; joined on the node alone, the aggregated side
    would keep its layout and bind all of them to one task.
    """
    second = F.xxhash64(node).alias("__deal")
    return rows.select("*", second).join(minima.select("*", second), [node, "__deal"]).drop("__deal")


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest of u's
    neighbourhood (u included)."""
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        _with_minimum(sym.where(F.col("v") > F.col("u")), mins, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    joined = _with_minimum(e, e.groupBy("a").agg(F.min("b").alias("m")), "a")
    ends = F.explode(F.array("a", "b")).alias("a")
    return joined.select(ends, F.col("m").alias("b")).where(F.col("a") != F.col("b")).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and two order-free hash sums."""
    mixed = F.xxhash64("a", "b")
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the
    smallest node id of its component. Nodes without edges are not listed."""
    e = materialize(_normalise(edges, src, dst))
    before, after = None, _fingerprint(e)
    while before != after:
        e = materialize(_small_star(materialize(_large_star(e))))
        before, after = after, _fingerprint(e)
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(roots).distinct()
