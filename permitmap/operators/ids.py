"""Integer ids for the rows of a table.

Layers need a unique integer per row; the values are otherwise arbitrary. The
default uses ``monotonically_increasing_id``: each task numbers its own rows in
a range reserved for its partition, so no shuffle and no single task is needed.

With ``order_by`` ids are consecutive in the order of a business key, so they can be
repeated: every build over the same rows gives each row the same id, however many
partitions or machines take part. Layers that are built apart but refer to each other
by row need this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitmap.sources.checkpoints import materialize


def assign_row_ids(df: DataFrame, col: str = "objectid", *, dense: bool = False, start: int = 1,
                   order_by: list[str] | None = None) -> DataFrame:
    """Add a unique bigint ``col`` to every row of ``df``.

    ``dense`` gives consecutive ids from ``start``, ``order_by`` also the order of these
    columns. Rows that are equal in them follow a hash of all columns; only rows that are
    equal throughout may swap ids.
    """
    if order_by:
        df = _sorted(df, order_by)
    elif not dense:
        return df.withColumn(col, F.monotonically_increasing_id() + F.lit(start))
    return _numbered(df, col, start)


def _sorted(df: DataFrame, order_by: list[str]) -> DataFrame:
    """``df`` in ranges of its keys, each range sorted. A frequent key takes as many
    ranges as its rows need, because ties are cut by the row's hash."""
    columns = ", ".join(f"`{c}`" for c in df.columns)
    nulls = ", ".join(f"isnull(`{c}`)" for c in df.columns)
    order = [*(F.col(f"`{c}`") for c in order_by), F.expr(f"xxhash64({columns}, concat_ws('', {nulls}))")]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _numbered(df: DataFrame, col: str, start: int) -> DataFrame:
    """Consecutive ids in the order of partitions and of rows within them.

    The rows are first written to the session's checkpoint directory, so a lost executor
    cannot deal them out anew; a row count per partition then gives its first id.
    """
    pid, pos = "__rid_part", "__rid_pos"
    fixed = materialize(df.withColumns({
        pid: F.spark_partition_id(),
        pos: F.monotonically_increasing_id(),
    }))
    counts = fixed.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"), F.min(pos).alias("__first"))
    w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = fixed.join(F.broadcast(offsets.select(pid, "__first", "__off")), pid)
    out = out.withColumn(col, F.col("__off") + (F.col(pos) - F.col("__first")) + F.lit(start))
    return out.drop(pid, pos, "__first", "__off")
