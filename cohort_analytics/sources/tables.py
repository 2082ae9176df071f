"""Declared schemas of the programme's tables and typed readers for them.

Parquet enforces none of the source database's keys, defaults or domains, so
each table is read with an explicit ``StructType``: the reader prunes columns to
the declared set and fails fast on a type mismatch instead of inferring types.
The constraints the database would enforce are checked separately
(``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DoubleType()
_DT = T.DateType()
_TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "chapters": _schema(
        ("id", _L), ("name", _S), ("city", _S), ("state", _S), ("is_active", _B),
        ("created_at", _TS)),
    "users": _schema(
        ("id", _L), ("full_name", _S), ("email", _S), ("role", _S), ("chapter_id", _L),
        ("is_active", _B), ("phone", _S), ("joined_date", _DT), ("created_at", _TS)),
    "kids": _schema(
        ("id", _L), ("name", _S), ("age", _I), ("chapter_id", _L), ("math_level", _S),
        ("english_level", _S), ("learning_style", _S), ("interests", _S),
        ("unlock_note", _S), ("is_active", _B), ("enrolled_date", _DT), ("created_at", _TS)),
    "volunteer_kid_assignments": _schema(
        ("id", _L), ("volunteer_id", _L), ("kid_id", _L), ("assigned_date", _DT),
        ("is_active", _B)),
    "session_events": _schema(
        ("id", _L), ("chapter_id", _L), ("session_date", _DT), ("start_time", _S),
        ("end_time", _S), ("notes", _S), ("created_at", _TS)),
    "session_rsvps": _schema(
        ("id", _L), ("session_id", _L), ("volunteer_id", _L), ("status", _S),
        ("responded_at", _TS), ("reminder_sent", _B), ("created_at", _TS)),
    "session_logs": _schema(
        ("id", _L), ("session_id", _L), ("volunteer_id", _L), ("kid_id", _L), ("rating", _S),
        ("subject", _S), ("chapter_covered", _I), ("level_covered", _S), ("notes", _S),
        ("detected_interest", _S), ("mood_flag", _S), ("logged_at", _TS)),
    "log_submissions": _schema(
        ("submission_id", _L), ("seq", _L), ("session_id", _L), ("volunteer_id", _L),
        ("kid_id", _L), ("rating", _S), ("subject", _S), ("level_covered", _S), ("notes", _S),
        ("chapter_covered", _I), ("submitted_at", _TS)),
    "ml_predictions": _schema(
        ("id", _L), ("kid_id", _L), ("predicted_math_level", _S), ("predicted_eng_level", _S),
        ("at_risk", _B), ("risk_level", _S), ("risk_score", _D), ("risk_reason", _S),
        ("model_version", _S), ("predicted_at", _TS)),
    "fund_drives": _schema(
        ("id", _L), ("chapter_id", _L), ("title", _S), ("goal_amount", _D),
        ("raised_amount", _D), ("start_date", _DT), ("end_date", _DT), ("is_active", _B),
        ("created_at", _TS)),
    "wishlist_items": _schema(
        ("id", _L), ("kid_id", _L), ("fund_drive_id", _L), ("item_name", _S),
        ("description", _S), ("amount_needed", _D), ("status", _S), ("ml_generated", _B),
        ("predicted_need_date", _DT), ("funded_at", _TS), ("used_in_session", _L),
        ("created_at", _TS)),
    "donations": _schema(
        ("id", _L), ("donor_id", _L), ("wishlist_item_id", _L), ("fund_drive_id", _L),
        ("amount", _D), ("donor_name", _S), ("donor_email", _S), ("payment_ref", _S),
        ("impact_card_sent", _B), ("donated_at", _TS)),
}

DOMAIN_TABLES = tuple(TABLE_SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one domain table from Parquet with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    partition_column: str = "id", num_partitions: int | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read one domain table from a relational database, split on its integer key.

    With bounds given, the read is split into ``num_partitions`` range queries on
    ``partition_column`` so a large table is pulled in parallel; the result is cast
    to the declared schema so downstream jobs see the same types as from Parquet.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("numPartitions", num_partitions)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound))
    df = reader.load()
    schema = TABLE_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy, cached access to the domain tables of one data folder.

    Jobs that read several tables take one ``Tables``; each table is read once per
    instance, so a plan that uses a table twice shares one scan definition.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]
