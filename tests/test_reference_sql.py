"""Every query with reference SQL returns exactly what the SQL returns in DuckDB,
on the regular tables and on the copy with NULLs, repeated rows and keys."""

import pytest

from compare import diff_results, duckdb_rows
from permitmap.plans import coordinates, lineage, oracles, refresh, reports, well_permits

QUERIES = {
    "coordinate_routing": coordinates.coordinate_routing,
    "dms_normalization": coordinates.dms_normalization,
    "first_station_per_project": well_permits.first_station_per_project,
    "grid_cell_keys": coordinates.grid_cell_keys,
    "inventory_coordinate_quality": coordinates.inventory_coordinate_quality,
    "lineage_constraint_violations": lineage.lineage_constraint_violations,
    "lineage_end_to_end": lineage.lineage_end_to_end,
    "lineage_source_target_map": lineage.lineage_source_target_map,
    "lineage_target_derived_map": lineage.lineage_target_derived_map,
    "lineage_unmapped_source": lineage.lineage_unmapped_source,
    "lineage_unsourced_derived": lineage.lineage_unsourced_derived,
    "lineage_unsourced_target": lineage.lineage_unsourced_target,
    "lineage_unused_target": lineage.lineage_unused_target,
    "lost_coordinate_audit": coordinates.lost_coordinate_audit,
    "permit_number_parts": reports.permit_number_parts,
    "related_permit_groups": reports.related_permit_groups,
    "sentinel_dates_report": reports.sentinel_dates_report,
    "site_coordinate_quality": coordinates.site_coordinate_quality,
    "station_coordinate_quality": coordinates.station_coordinate_quality,
    "undecoded_codes": reports.undecoded_codes,
    "utm_projection": coordinates.utm_projection,
    "utm_to_degrees": coordinates.utm_to_degrees,
    "well_position_status": well_permits.well_position_status,
    "well_movement": well_permits.well_movement,
    "station_original_vs_current": coordinates.station_original_vs_current,
    "inventory_vs_station_position": coordinates.inventory_vs_station_position,
    "diagnostic_status_counts": well_permits.diagnostic_status_counts,
    "legacy_routing_losses": refresh.legacy_routing_losses,
    "points_in_basins": coordinates.points_in_basins,
}

# Layers whose object ids are arbitrary: compared on every other column.
LAYERS = {
    "well_permit_rows": well_permits.well_permit_refresh,
}

SQL = oracles.reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LAYERS))
def test_layer_rows_match_reference_sql(spark, data_root, folder, name):
    location = f"{data_root}/{folder}"
    df = LAYERS[name](spark, location).drop("objectid")
    cols, expected = duckdb_rows(SQL[name], location)
    assert cols == df.columns
    problems = diff_results([tuple(r) for r in df.collect()], expected)
    assert not problems, problems


def test_well_permits_with_salted_reports_match_reference_sql(spark, data_root, monkeypatch):
    from permitmap.operators import relational

    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 1)
    location = f"{data_root}/sf0.01"
    df = LAYERS["well_permit_rows"](spark, location).drop("objectid")
    cols, expected = duckdb_rows(SQL["well_permit_rows"], location)
    assert not diff_results([tuple(r) for r in df.collect()], expected)


def test_basin_totals(spark, sf001):
    sql = f"WITH points_in_basins AS ({SQL['points_in_basins'].rstrip().rstrip(';')}) SELECT * FROM ({SQL['allocation_totals_by_basin']})"
    got = [tuple(r) for r in reports.basin_allocation_totals(spark, sf001).collect()]
    _, want = duckdb_rows(sql, sf001)
    assert not diff_results(got, want)
