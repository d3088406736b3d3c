"""Spark settings the jobs are designed around, sized from the cluster's core count.

The library never changes a running session; pass these to the session builder or the cluster
configuration. Adaptive execution does the runtime work: it coalesces small shuffle partitions,
splits skewed join partitions and switches joins to broadcast when a side turns out small.
"""

from __future__ import annotations


def cluster_settings(total_cores: int, advisory_partition_mb: int = 256) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    Shuffles start with about three partitions per core and adaptive execution coalesces them
    towards ``advisory_partition_mb`` each; file splits are sized the same way, so a task holds a
    few hundred megabytes whatever the data volume.
    """
    initial = max(200, 3 * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.files.maxPartitionBytes": f"{advisory_partition_mb}m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
