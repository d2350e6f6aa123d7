"""Lineage catalog jobs: mappings, gap reports, end-to-end traces, key checks
and catalog maintenance. Values are reported as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitmap.operators import lineage as LG
from permitmap.sources.tables import load_sources


def _tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    src = load_sources(spark, location, cleaned=False)
    return src["lineage_cols"], src["lineage_maps"]


def lineage_source_target_map(spark: SparkSession, location: str) -> DataFrame:
    """Every edge from a source-system column to the target column it maps to."""
    cols, maps = _tables(spark, location)
    return LG.mapping(cols, maps, LG.SOURCE, LG.TARGET, "source", "target")


def lineage_target_derived_map(spark: SparkSession, location: str) -> DataFrame:
    """Every edge from a target-system column to the derived column it feeds."""
    cols, maps = _tables(spark, location)
    return LG.mapping(cols, maps, LG.TARGET, LG.DERIVED, "target", "derived")


def lineage_unmapped_source(spark: SparkSession, location: str) -> DataFrame:
    """Source columns never mapped to the target system."""
    cols, maps = _tables(spark, location)
    return LG.unmatched(cols, maps, LG.SOURCE, LG.SOURCE, "from_id")


def lineage_unsourced_target(spark: SparkSession, location: str) -> DataFrame:
    """Target columns with no origin in the source system."""
    cols, maps = _tables(spark, location)
    return LG.unmatched(cols, maps, LG.TARGET, LG.SOURCE, "to_id")


def lineage_unused_target(spark: SparkSession, location: str) -> DataFrame:
    """Target columns that feed no derived column."""
    cols, maps = _tables(spark, location)
    return LG.unmatched(cols, maps, LG.TARGET, LG.TARGET, "from_id")


def lineage_unsourced_derived(spark: SparkSession, location: str) -> DataFrame:
    """Derived columns with no origin in the target system."""
    cols, maps = _tables(spark, location)
    return LG.unmatched(cols, maps, LG.DERIVED, LG.TARGET, "to_id")


def lineage_end_to_end(spark: SparkSession, location: str) -> DataFrame:
    """Trace every source column through the target system to its derived columns."""
    cols, maps = _tables(spark, location)
    return LG.end_to_end(cols, maps)


def lineage_constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Catalog rows that break its keys: repeated names or edges, dangling or
    wrong-stage edges."""
    cols, maps = _tables(spark, location)
    return LG.constraint_violations(cols, maps)
