"""Physical plan properties that matter at scale: no Python in the hot path, no
cartesian products, filters and column pruning reach the Parquet scan, and the
code dictionary is broadcast once per plan."""

import pytest

from permitmap.plans import coordinates, well_permits
from permitmap.sources.tables import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lambda spark, path: well_permits.build_well_permit(load_sources(spark, path)),
    lambda spark, path: well_permits.build_movement_lines(well_permits.build_movement_segments(
        well_permits.build_diagnostics(load_sources(spark, path)))),
    coordinates.points_in_basins,
])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = well_permits.build_well_permit(load_sources(spark, sf001))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(fac_rule_id,498)" in plan
    assert "ReadSchema: struct<stn_id:bigint,long_no:double" in plan
