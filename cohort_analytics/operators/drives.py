"""The books of fund drives: recorded money against the gifts behind it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


@dataclass
class DriveBooks:
    report: DataFrame
    unplaced: DataFrame
    repeated: DataFrame


def cents(amount: str) -> Column:
    """An amount rounded half up to cents."""
    return F.round(amount, 2).cast(MONEY)


def repeated_payments(donations: DataFrame) -> DataFrame:
    """Donations whose payment reference also stands on one with a lower id, ``first_id``."""
    paid = donations.filter(F.col("payment_ref") != "")
    first = paid.groupBy("payment_ref").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return paid.join(first, "payment_ref").filter("id > first_id").select(*donations.columns, "first_id")


def unplaced_gifts(donations: DataFrame, items: DataFrame, drives: DataFrame) -> DataFrame:
    """Donations that reach no drive, with the ``reason``."""
    homes = items.select(F.col("id").alias("wishlist_item_id"), "fund_drive_id").join(
        drives.select(F.col("id").alias("fund_drive_id"), F.lit(True).alias("known")),
        "fund_drive_id", "left").select(
        "wishlist_item_id", F.when(F.col("fund_drive_id").isNull(), "item belongs to no drive")
        .when(F.col("known").isNull(), "unknown drive").otherwise("").alias("reason"))
    aimed = donations.filter("wishlist_item_id is not null").join(homes, "wishlist_item_id", "left")
    loose = donations.filter("wishlist_item_id is null").withColumn("reason", F.lit("no item"))
    return loose.unionByName(aimed.withColumn("reason", F.coalesce("reason", F.lit("unknown item")))
                             .filter("reason != ''"))


def drive_books(drives: DataFrame, items: DataFrame, donations: DataFrame, drive_id=None) -> DriveBooks:
    """Each drive's recorded money, the gifts that reach it through its items, items marked as
    paid that nobody gave to, and repeated payments.

    Gifts are summed per item before they meet the items, so an item or drive with very many
    gifts costs one row.
    """
    repeated = repeated_payments(donations)
    per_item = donations.groupBy("wishlist_item_id").agg(
        F.count("*").alias("gifts"), F.sum(cents("amount")).alias("total"))
    again = repeated.groupBy("wishlist_item_id").agg(F.count("*").alias("repeats"))
    wanted = drives if drive_id is None else drives.filter(F.col("id") == F.lit(drive_id))
    per_drive = (items.filter("fund_drive_id is not null")
                 .select(F.col("id").alias("wishlist_item_id"), "fund_drive_id", "status")
                 .join(per_item, "wishlist_item_id", "left").join(again, "wishlist_item_id", "left")
                 .groupBy(F.col("fund_drive_id").alias("id")).agg(
                     F.sum("gifts").alias("gifts"), F.sum("total").alias("total"),
                     F.sum("repeats").alias("repeats"),
                     F.count_if(F.col("status").isin("funded", "used") & F.col("gifts").isNull()).alias("bare")))

    def known(value, kind: str) -> Column:
        return F.coalesce(value, F.lit(0)).cast(kind)

    recorded, total = known(cents("raised_amount"), MONEY), known(F.col("total"), MONEY)
    report = wanted.join(per_drive, "id", "left").select(
        F.col("id").alias("drive_id"), recorded.alias("recorded"), known(F.col("gifts"), "bigint").alias("gifts"),
        total.alias("gifts_total"), (recorded - total).cast(MONEY).alias("difference"),
        known(F.col("bare"), "bigint").alias("items_without_gift"),
        known(F.col("repeats"), "bigint").alias("repeated_payments"))
    return DriveBooks(report, unplaced_gifts(donations, items, drives), repeated)


# Reference SQL (DuckDB, tables as views).
DRIVE_BOOKS_SQL = """
with g as (select d.*, i.fund_drive_id as drive, round(amount::decimal(38,10), 2)::decimal(18,2) as money,
    payment_ref <> '' and exists (select 1 from donations e where e.payment_ref = d.payment_ref and e.id < d.id)
      as again
  from donations d join wishlist_items i on i.id = d.wishlist_item_id),
b as (select f.id as drive_id, coalesce(round(raised_amount::decimal(38,10), 2), 0)::decimal(18,2) as recorded,
  (select count(*) from g where drive = f.id) as gifts,
  (select coalesce(sum(money), 0) from g where drive = f.id)::decimal(18,2) as gifts_total,
  (select count(*) from wishlist_items i where i.fund_drive_id = f.id and status in ('funded', 'used')
     and not exists (select 1 from donations d where d.wishlist_item_id = i.id)) as items_without_gift,
  (select count(*) from g where drive = f.id and again) as repeated_payments from fund_drives f)
select drive_id, recorded, gifts, gifts_total, (recorded - gifts_total)::decimal(18,2) as difference,
  items_without_gift, repeated_payments from b
"""
