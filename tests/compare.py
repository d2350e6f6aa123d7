"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCE_TABLES = (
    "reg_proj", "proj_site", "prty_role", "cmplnc_item", "stn", "proj_stn", "proj_alloc",
    "well_inv", "ref_codes", "basins", "lineage_cols", "lineage_maps",
)


def duckdb_rows(sql: str, location: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # one thread: a multi-threaded dictionary cache in some DuckDB builds fails
    # intermittently on the wider reference queries
    con.execute("SET threads = 1")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 3)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 3)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (_norm(v) for v in row))


def rows_equal(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_results(spark_rows: list[tuple], ref_rows: list[tuple], tol: float = 1e-6) -> list[str]:
    """Differences between two multisets of rows (empty when they match)."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(rows_equal(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
