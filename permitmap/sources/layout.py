"""File layouts and indexes that let readers skip files.

``cluster_by_key`` range-partitions a layer on its lookup keys and sorts within
each file, so every file covers a narrow key range and Parquet's min/max
statistics (plus optional Bloom filters) let a key lookup open only the files
that can hold the key. It costs one range shuffle of the layer at write time, paid once
per refresh instead of on every read. A layer can be sorted by one key only; for its other
keys :func:`key_files` lists the files that hold each value. For spatial lookups
:func:`cluster_by_grid` gives every file a compact block of grid cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort each partition by them.

    Rows that share a key (often NULL) are ordered by a hash of the row, so that a
    frequent key spreads over as many files as its rows need.
    """
    cols = [F.col(k) for k in keys]
    ranges = [*cols, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    parted = df.repartitionByRange(partitions, *ranges) if partitions else df.repartitionByRange(*ranges)
    return parted.sortWithinPartitions(*cols)


def sort_within_files(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort each output file by ``keys`` without moving rows between tasks.

    Row-group statistics then cover narrow key ranges and, with Bloom filters
    on the keys (:func:`bloom_options`), a key lookup skips the row groups and
    files that cannot hold it. Unlike a range layout this needs no sampling pass
    over the (possibly expensive) input and no extra shuffle.
    """
    return df.sortWithinPartitions(*[F.col(k) for k in keys])


def with_grid_cells(df: DataFrame, x: str = "shape_x", y: str = "shape_y", cell: float = 1000.0,
                    cx: str = "cell_x", cy: str = "cell_y") -> DataFrame:
    """Add the grid cell of each point (NULL for unlocated rows)."""
    return df.withColumns({
        cx: F.expr(f"CAST(floor(`{x}` / {cell!r}D) AS BIGINT)"),
        cy: F.expr(f"CAST(floor(`{y}` / {cell!r}D) AS BIGINT)"),
    })


def spread_bits_sql(value: str) -> str:
    """The low 16 bits of ``value``, each followed by a zero bit."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = f"(({value} | shiftleft({value}, {shift})) & {mask}L)"
    return value


def cluster_by_grid(df: DataFrame, cx: str = "cell_x", cy: str = "cell_y", partitions: int | None = None) -> DataFrame:
    """Deal out rows along a Z-order curve through their grid cells.

    The curve visits neighbouring cells together in both directions, so a range of it is a
    block, where sorting by one axis and then the other gives strips across the whole map.
    A window then meets few files, whose statistics on both axes tell readers so. Rows
    without a cell come first.
    """
    cells = [f"(CAST({c} AS BIGINT) + 32768 & 65535)" for c in (cx, cy)]
    place = F.expr(f"{spread_bits_sql(cells[0])} | shiftleft({spread_bits_sql(cells[1])}, 1)")
    return cluster_by_key(df.withColumn("__place", place), ["__place"], partitions).drop("__place")


def key_files(layer: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``(name, value, file)``: the files of a written layer that hold each value of the
    lookup columns ``keys``. Sorted, so that a reader skips most of the index."""
    pairs = ", ".join(f"'{k}', CAST(`{k}` AS STRING)" for k in keys)
    found = layer.selectExpr(f"stack({len(keys)}, {pairs}) AS (name, value)", "element_at(split(input_file_name(), '/'), -1) AS file")
    return found.where("value IS NOT NULL").distinct().sortWithinPartitions("name", "value")


def bloom_options(columns: list[str]) -> dict[str, str]:
    """Parquet writer options that add a Bloom filter on each lookup column."""
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}
