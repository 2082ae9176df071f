"""Who really gave: donors joined over accounts and e-mails, and what their gifts did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components


def donor_members(donations: DataFrame) -> DataFrame:
    """(donation_id, donor_key): the donor of every gift, named by its first gift's id.

    Gifts with the same donor_id or e-mail (spaces around it and case aside) have one donor,
    also through a chain of other gifts. The chains are followed between accounts and
    e-mails, not between gifts, so a donor of very many gifts costs no more than another.
    """
    email = F.nullif(F.lower(F.trim("donor_email")), F.lit(""))
    gifts = donations.select(
        F.col("id").alias("donation_id"), F.concat(F.lit("account "), F.col("donor_id").cast("string")).alias("account"),
        F.concat(F.lit("mail "), email).alias("mail"))
    groups = connected_components(gifts.select("account", "mail").dropna().distinct())
    named = gifts.withColumn("node", F.coalesce("account", "mail")).join(groups, "node", "left").select(
        "donation_id", F.coalesce("label", "node", F.concat(
            F.lit("gift "), F.col("donation_id").cast("string"))).alias("label"))
    first = named.groupBy("label").agg(F.min("donation_id").alias("donor_key"))
    return named.join(first, "label").select("donation_id", "donor_key")


def donor_statements(donations: DataFrame, items: DataFrame, members: DataFrame) -> DataFrame:
    """Per donor: gifts, money, the items given to, those in use, and the kids they are for."""
    gifts = donations.withColumnRenamed("id", "donation_id").join(members, "donation_id")
    money = gifts.groupBy("donor_key").agg(
        F.count("*").alias("gifts"),
        F.sum(F.round("amount", 2).cast("decimal(18,2)")).cast("decimal(18,2)").alias("total"),
        F.min("donated_at").alias("first_gift_at"), F.max("donated_at").alias("last_gift_at"))
    given = gifts.select("donor_key", F.col("wishlist_item_id").alias("item_id")).dropna().distinct().join(
        items.select(F.col("id").alias("item_id"), "kid_id", "status"), "item_id")
    things = given.groupBy("donor_key").agg(
        F.count("*").alias("items"), F.count_if(F.col("status") == "used").alias("items_used"),
        F.count_distinct("kid_id").alias("kids"))
    return money.join(things, "donor_key", "left").select(
        "donor_key", "gifts", "total", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ("items", "items_used", "kids")),
        "first_gift_at", "last_gift_at")


# Reference SQL (DuckDB, tables as views).
DONOR_STATEMENTS_SQL = """
with recursive g as (select id, donor_id, nullif(lower(trim(donor_email)), '') as mail,
    wishlist_item_id, amount, donated_at from donations),
link as (select distinct a.id, b.id as other from g a join g b on a.donor_id = b.donor_id or a.mail = b.mail
         union select id, id from g),
reach as (select id, other from link union select r.id, l.other from reach r join link l on l.id = r.other),
own as (select id, min(other) as donor_key from reach group by id),
item as (select distinct o.donor_key, i.id, i.kid_id, i.status from own o join g using (id)
         join wishlist_items i on i.id = g.wishlist_item_id)
select o.donor_key, count(*) as gifts, sum(round(amount::decimal(38,10), 2))::decimal(18,2) as total,
  (select count(*) from item i where i.donor_key = o.donor_key) as items,
  (select count(*) from item i where i.donor_key = o.donor_key and status = 'used') as items_used,
  (select count(distinct kid_id) from item i where i.donor_key = o.donor_key) as kids,
  min(donated_at) as first_gift_at, max(donated_at) as last_gift_at
from own o join g using (id) group by o.donor_key
"""
