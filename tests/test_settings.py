"""Cluster settings helper."""

from chronodim.settings import cluster_settings


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(8), cluster_settings(8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "24000"
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
