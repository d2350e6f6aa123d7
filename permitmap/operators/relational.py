"""Dictionary decoding, skew-safe joins and the shared aggregations.

The code dictionary is the only table every layer joins many times. It is fixed
in size, so it is broadcast, but only after its row count has been checked: above
the bound the hint is dropped and Spark plans an ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a fixed table is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


class CodeBook:
    """The code dictionary (``ref_codes``) prepared for repeated decoding.

    ``label(code)`` is ``tp_dsc`` and ``alias(code)`` is ``alias_tp_dsc`` of the
    row with ``tp_id = code``; an unknown code decodes to NULL.
    """

    def __init__(self, ref_codes: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
        codes = ref_codes.select("tp_id", "tp_dsc", "alias_tp_dsc")
        n = codes.count()
        self.small = n <= max_rows
        self.codes = codes

    def decode(self, df: DataFrame, labels: dict[str, str] | None = None,
               aliases: dict[str, str] | None = None) -> DataFrame:
        """Add one decoded column per entry: ``{code column: output column}``.

        Each entry is a left join against the broadcast dictionary, so rows never
        multiply (``tp_id`` is unique) and no shuffle is added. The joins read
        the same dictionary plan, so lookups of the same label column share one
        broadcast.
        """
        entries = [(c, o, "tp_dsc") for c, o in (labels or {}).items()]
        entries += [(c, o, "alias_tp_dsc") for c, o in (aliases or {}).items()]
        if not entries:
            return df
        side = F.broadcast(self.codes) if self.small else self.codes
        base = [f"`{c}`" for c in df.columns]
        outs = []
        for code_col, out, kind in entries:
            name = f"__code_{out}"
            df = df.join(side.alias(name), F.expr(f"`{code_col}` = {name}.tp_id"), "left")
            outs.append(f"{name}.{kind} AS `{out}`")
        return df.selectExpr(*base, *outs)


def average_allocation(alloc: DataFrame, keys: list[str] | None = None,
                       out: str = "station_allocation_gpd") -> DataFrame:
    """Mean ``alloc_qty`` per group, rounded to an integer, halves away from zero.

    NULL quantities are ignored and repeated rows count each time; a group whose
    quantities are all NULL averages to NULL. NULL keys form groups like any other
    value. Partial aggregation runs before the shuffle, so a site holding a large
    share of the rows sends one partial row per task, not its rows.
    """
    keys = keys or ALLOCATION_KEYS
    return alloc.groupBy(*keys).agg(F.round(F.avg("alloc_qty"), 0).cast("bigint").alias(out))


ALLOCATION_KEYS = [
    "site_id", "proj_wtr_srce_id", "stn_id",
    "use_lvl_1_tp_cd", "use_lvl_2_tp_cd", "use_lvl_3_tp_cd", "use_lvl_4_tp_cd",
]


def first_station_per_project(links: DataFrame) -> DataFrame:
    """The smallest linked ``stn_id`` per project (``cur_id``)."""
    return links.groupBy("cur_id").agg(F.min("stn_id").alias("stn_id"))


# A key with more rows than this on the large side of a join is treated as hot.
HOT_KEY_ROWS = 2_000_000


def skew_safe_join(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner",
                   hot_side: str = "left", hot_rows: int | None = None,
                   counts_from: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` (a column or a list of columns) where one key may hold
    a large share of one side.

    Keys with more than ``hot_rows`` rows on ``hot_side`` are hot. Their rows on
    that side are spread over ``ceil(rows / hot_rows)`` salt values by a hash of
    the whole row (stable if a task is re-run), and their rows on the other side
    are copied once per salt value, so no task receives more than about
    ``hot_rows`` rows of one key whatever the skew. Everything happens in one
    join: other keys carry salt 0. With ``how="left"`` and the hot side on the
    right, a copy that meets an empty salt slice is dropped (a hot key always has
    rows on the hot side, so no genuine unmatched row is lost).

    Hot keys are found with a partially aggregated count; there are at most
    ``rows / hot_rows`` of them (five million at 10^13 rows), a proven bound
    under which their table is broadcast. ``hot_rows`` defaults to
    :data:`HOT_KEY_ROWS`. ``counts_from`` names a cheaper frame with the same
    keys (e.g. the raw table before its labels are decoded) to count them from;
    counting more rows than the hot side holds only adds salt values.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    keys = [key] if isinstance(key, str) else list(key)
    big, other = (left, right) if hot_side == "left" else (right, left)
    counted = counts_from if counts_from is not None else big
    hot = F.broadcast(
        counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > F.lit(hot_rows))
        .select(*keys, F.ceil(F.col("__n") / F.lit(float(hot_rows))).cast("int").alias("__fan"))
    )
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    big_s = (
        big.join(hot, keys, "left")
        .withColumn("__salt", F.coalesce(F.pmod(row_hash, F.col("__fan")), F.lit(0)).cast("int"))
        .withColumn("__m", F.lit(True))
        .drop("__fan")
    )
    other_s = other.join(hot, keys, "left").withColumn(
        "__salt",
        F.explode(F.when(F.col("__fan").isNotNull(), F.sequence(F.lit(0), F.col("__fan") - 1))
                  .otherwise(F.array(F.lit(0)))),
    )
    l_side, r_side = (big_s, other_s) if hot_side == "left" else (other_s, big_s)
    joined = l_side.join(r_side, [*keys, "__salt"], how)
    if how == "left":
        joined = joined.where(F.col("__fan").isNull() | F.col("__m").isNotNull())
    return joined.drop("__salt", "__fan", "__m")
