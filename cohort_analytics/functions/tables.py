"""Intermediate tables of jobs that work in several passes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .common import scratch_path


def storage(spark: SparkSession, path: str):
    """The file system a path lies in, as the session sees it, and the path there."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


class StepTables:
    """Tables that one job writes, reads again and drops when it no longer needs them.

    They lie in the session's shared checkpoint folder, so a lost executor costs one task and
    not the passes before it. Unlike a checkpoint a table has its true size, so joins in a loop
    are planned by what they hold. Without a shared folder the rows are persisted instead.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, str] = {}
        self._kept: dict[int, DataFrame] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, "steps")
        if path is None:
            table = df.persist(StorageLevel.MEMORY_AND_DISK)
            table.count()
        else:
            df.write.parquet(path)
            table = self._spark.read.schema(df.schema).parquet(path)
            self._paths[id(table)] = path
        self._kept[id(table)] = table
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote; nothing may read them any more."""
        for table in tables:
            self._kept.pop(id(table))
            path = self._paths.pop(id(table), None)
            if path is None:
                table.unpersist()
                continue
            files, target = storage(self._spark, path)
            files.delete(target, True)
