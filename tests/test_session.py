"""Recommended session settings."""

from permitmap.session import cluster_settings, shuffle_partitions


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions(0, 8) == 24
    assert shuffle_partitions(100 * 2**40, 8000) == 819200
    conf = cluster_settings(10 * 2**30, 64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
