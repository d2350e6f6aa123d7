"""Recoding of flags, location methods and permit numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitmap.functions.coords import lit, q


def flag_sql(c: str, null_as: str = "Unknown") -> str:
    """0 -> No, 1 -> Yes, anything else -> Unknown; NULL -> ``null_as``."""
    c = q(c)
    return (
        f"CASE WHEN {c} IS NULL THEN '{null_as}' WHEN {c} = 0 THEN 'No' "
        f"WHEN {c} = 1 THEN 'Yes' ELSE 'Unknown' END"
    )


def flag(c: str, null_as: str = "Unknown") -> Column:
    return F.expr(flag_sql(c, null_as))


# Location-method labels (compared upper-cased) and the class each maps to.
LOCATION_METHOD_CLASSES: dict[str, tuple[str, ...]] = {
    "GPS": ("GPS1", "GPS2", "GPS3", "GPS3S", "GPS4"),
    "Digitize": ("DIGITIZE",),
    "Other": ("CONTROL SURVEY", "MAP", "OTHER/UNKNOWN", "RESOURCE SURVEY"),
}


def _in_list(values) -> str:
    return ", ".join(lit(v) if isinstance(v, str) else str(v) for v in values)


def location_method_sql(label: str) -> str:
    """Collapse a station's location-method label, ignoring case; unknown -> NULL."""
    u = f"upper({q(label)})"
    whens = " ".join(f"WHEN {u} IN ({_in_list(v)}) THEN {lit(k)}" for k, v in LOCATION_METHOD_CLASSES.items())
    return f"CASE {whens} END"


def location_method(label: str) -> Column:
    return F.expr(location_method_sql(label))


# Numeric location codes of the well inventory and the class each maps to.
LOCATION_CODE_CLASSES: dict[str, tuple[int, ...]] = {
    "GIS": (1, 8),
    "GPS": (2, 3),
    "Other": (0, 4, 5, 6, 7),
}


def location_code_sql(code: str) -> str:
    """Collapse the inventory's numeric location code; other values -> NULL."""
    c = q(code)
    whens = " ".join(f"WHEN {c} IN ({_in_list(v)}) THEN {lit(k)}" for k, v in LOCATION_CODE_CLASSES.items())
    return f"CASE {whens} END"


def location_code(code: str) -> Column:
    return F.expr(location_code_sql(code))


PERMIT_PART_NAMES = ("permit_type", "county_fips", "official_permit_number", "sequence_number")
PERMIT_PART_WIDTH = 8


def with_permit_number_parts(df: DataFrame, app_no: str, check_width: bool = True,
                             names: tuple[str, ...] = PERMIT_PART_NAMES) -> DataFrame:
    """Add the four parts of a hyphenated permit number ``TYPE-CCC-NNNNN-S``.

    Parts 1-3 are the text before the first, second and third hyphen, NULL when
    that closing hyphen is missing. Part 4 is everything after the third hyphen,
    or the whole string when there are fewer than three. Empty parts are NULL.
    With ``check_width`` a part longer than 8 characters fails the job. The
    split runs once per row; each part is then read from its result.
    """
    s = q(app_no)
    arr = "__permit_parts"
    df = df.withColumn(arr, F.expr(f"split({s}, '-', 4)"))
    n = f"size({arr})"
    raw = [
        f"CASE WHEN {n} >= 2 THEN {arr}[0] END",
        f"CASE WHEN {n} >= 3 THEN {arr}[1] END",
        f"CASE WHEN {n} >= 4 THEN {arr}[2] END",
        f"CASE WHEN {n} >= 4 THEN {arr}[3] ELSE {s} END",
    ]
    df = df.withColumns({name: F.expr(f"nullif({p}, '')") for name, p in zip(names, raw)}).drop(arr)
    if not check_width:
        return df
    checked = {}
    for name in names:
        msg = f"'permit number part {name} longer than {PERMIT_PART_WIDTH} characters: '"
        checked[name] = F.expr(
            f"CASE WHEN length({q(name)}) > {PERMIT_PART_WIDTH} THEN raise_error(concat({msg}, {s})) "
            f"ELSE {q(name)} END")
    return df.withColumns(checked)
