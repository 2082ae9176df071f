"""A SparkSession configured the way the jobs expect: UTC time, AQE on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "cohort-analytics", master: str | None = None,
                  shuffle_partitions: int | None = None, partition_mb: int = 256,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution.

    On a cluster leave ``master`` unset (the launcher decides) and size
    ``shuffle_partitions`` to the data, about one per ``partition_mb`` of the
    largest shuffle (100 TB of logs: tens of thousands); AQE coalesces small
    partitions and splits skewed joins at run time. ``partition_mb`` also bounds
    the size of a scan split.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{partition_mb}m",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
