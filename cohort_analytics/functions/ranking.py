"""Positions in a total order without funnelling the data through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. For lists that need a global position (rankings, listings), the rows
are range-partitioned on the sort key instead, sorted within each partition,
counted per partition, and each row's position is the partition's offset plus
its index inside the partition. Only the per-partition counts (one row per
partition) meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import cut_lineage


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based position column following ``order`` (which must be total).

    Make the order total by ending it with a unique key; rows are then numbered
    exactly as a sort followed by a running count would number them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                        F.min("_mid").alias("_base"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_base",
                            F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast("long"))
            .drop("_pid", "_mid", "_base", "_off"))


def with_group_position(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add each row's 0-based place among the rows with the same ``group``.

    A group with a large share of all rows is still numbered in many tasks; only its first
    position is looked up per group.
    """
    placed = with_global_position(df, [F.col(group), *order], "_place")
    first = placed.groupBy(group).agg(F.min("_place").alias("_first"))
    return placed.join(first, group).withColumn(name, F.col("_place") - F.col("_first")).drop(
        "_place", "_first")
