"""Change-set operators on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from cohort_analytics.operators import notifications
from cohort_analytics.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2025, 6, 1, 10, 0)


def _df(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_impact_cards_use_latest_gift_only_and_run_once(spark):
    items = _df(spark, "wishlist_items", [
        {"id": 1, "kid_id": 100, "item_name": "a", "amount_needed": 1.0, "status": "funded",
         "used_in_session": 50},
        {"id": 2, "kid_id": 100, "item_name": "b", "amount_needed": 1.0, "status": "funded",
         "used_in_session": 50}])
    # made-up donor addresses for the test
    don = _df(spark, "donations", [
        {"id": 1, "wishlist_item_id": 1, "amount": 1.0, "donor_email": "old@example.org",
         "donated_at": T0},
        {"id": 2, "wishlist_item_id": 1, "amount": 1.0, "donor_email": None,
         "donated_at": T0 + dt.timedelta(days=1)},
        {"id": 3, "wishlist_item_id": 2, "amount": 1.0, "donor_email": "new@example.org",
         "donor_name": None, "donated_at": T0}])
    kids = _df(spark, "kids", [{"id": 100, "name": "K"}])
    ses = _df(spark, "session_events", [{"id": 50, "chapter_id": 1, "session_date": T0.date()}])
    ch = _df(spark, "chapters", [{"id": 1, "name": "C"}])
    res = notifications.donor_impact_cards(items, don, kids, ses, ch)
    cards = res.cards.collect()
    assert [(c["item_id"], c["donation_id"], c["donor_name"]) for c in cards] == [(2, 3, "Friend")]
    again = notifications.donor_impact_cards(res.items, res.donations, kids, ses, ch)
    assert again.cards.count() == 0
    assert {r["id"]: r["status"] for r in res.items.collect()}[2] == "used"
    assert res.donations.filter(F.col("impact_card_sent")).count() == 1
