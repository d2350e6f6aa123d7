"""On a cluster, jobs publish in the warehouse also if its path is that of a mounted network folder."""

import pytest

from permitmap.plans import  station_fixes
from permitmap.sources.snapshot import LayerStore

# The master's address is made up for the tests; tasks still run in the tests' session.
CLUSTER = "spark://hub:7077"


def test_corrected_stations_are_published_in_a_mounted_warehouse(spark, data_root, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", CLUSTER)
    assert station_fixes.station_format_salvage(spark, f"{data_root}/sf0.001").count() > 0
    assert LayerStore(spark).read("stn").count() == spark.read.parquet(f"{data_root}/sf0.001/stn.parquet").count()
