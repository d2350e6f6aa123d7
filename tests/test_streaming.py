"""Streaming jobs: results equal the batch jobs whatever the batch boundaries,
and a restart neither loses nor double-counts rows."""

import pyarrow.parquet as pq
import pytest

from compare import diff_results
from permitmap.plans import coordinates
from permitmap.streaming import jobs as S


def _split(src_dir, table, dest, parts):
    """Copy one source table as several files, in reverse order of arrival."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    n = t.num_rows
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), f"{dest}/{table}-{parts - i:03d}.parquet")


def test_station_stream_equals_batch(spark, sf001, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    _split(sf001, "stn", folder, 3)
    (folder / "ref_codes.parquet").write_bytes(open(f"{sf001}/ref_codes.parquet", "rb").read())
    paths = S.StreamPaths(str(tmp_path / "stn"))
    S.run_station_validation(spark, str(folder), paths, files_per_batch=1)
    got = [tuple(r) for r in S.station_validation_results(spark, paths)
           .select("stn_id", "route", "shape_x", "shape_y", "status_ll").collect()]
    batch = coordinates.station_coordinate_quality(spark, sf001).join(
        coordinates.coordinate_routing(spark, sf001), "stn_id")
    want = [tuple(r) for r in batch.select("stn_id", "route", "shape_x", "shape_y", "status_ll").collect()]
    assert not diff_results(got, want)


def test_quarantine_stream_routes_every_site_once(spark, sf001, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    _split(sf001, "proj_site", folder, 2)
    (folder / "ref_codes.parquet").write_bytes(open(f"{sf001}/ref_codes.parquet", "rb").read())
    paths = S.StreamPaths(str(tmp_path / "sites"))
    S.run_site_quarantine(spark, str(folder), paths, files_per_batch=1)
    S.run_site_quarantine(spark, str(folder), paths, files_per_batch=1)
    out = S.site_quarantine_results(spark, paths)
    n = spark.read.parquet(f"{sf001}/proj_site.parquet").count()
    assert out.count() == n and out.select("site_id").distinct().count() == n
    assert out.where("located AND shape_x IS NULL").count() == 0
    assert out.where("NOT located AND shape_x IS NOT NULL").count() == 0
