"""Small column helpers shared by the operators: time, rounding, lineage."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0
RECENT_DAYS = 28


def ts_lit(value) -> Column:
    """A timestamp literal (session time zone is expected to be UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def as_of_date(as_of) -> Column:
    return F.to_date(ts_lit(as_of))


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(SECONDS_PER_DAY * 1e6)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_half_up_int(col: Column) -> Column:
    """Round a non-negative double to the nearest integer, ties up, as int."""
    return F.round(col, 0).cast("int")


def monday_of(date_col: Column) -> Column:
    return F.date_trunc("week", date_col).cast("date")


def next_sunday(as_of) -> Column:
    """First Sunday strictly after the date of ``as_of``."""
    return F.next_day(as_of_date(as_of), "SUN")


def is_true(col: Column) -> Column:
    """Null-safe boolean test: null counts as false."""
    return F.coalesce(col, F.lit(False))


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d or None


def scratch_path(spark: SparkSession, kind: str) -> str | None:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage.

    With a shared checkpoint folder configured, the data is checkpointed there so
    a lost executor does not force recomputation from the sources; otherwise it is
    persisted (memory, then disk), which keeps results exact but not the lineage cut.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
