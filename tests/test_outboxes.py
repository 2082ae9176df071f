"""Outbox jobs, the audit log, compliance scores and the re-score stream, checked
against their stated rules."""

import datetime as dt
import tempfile

from cohort_analytics.operators import notifications, reports
from cohort_analytics.plans import jobs
from cohort_analytics.sources.tables import Tables
from table_checks import AS_OF


def test_audit_log_counts_and_preview(spark, sf01):
    t = Tables(spark, sf01)
    total = (notifications.rsvp_reminders(t.session_events, t.users, t.session_rsvps, AS_OF)
             .outbox.count()
             + jobs.unconfirmed_volunteer_alerts(spark, sf01, AS_OF).count()
             + jobs.at_risk_digest(spark, sf01, AS_OF).count()
             + jobs.donor_impact_cards(spark, sf01).count())
    for limit in (50, 10_000):
        rows = jobs.notification_audit_log(spark, sf01, AS_OF, limit=limit).collect()
        assert len(rows) == min(limit, total)
        assert all(r["status"] == "queued" and len(r["body_preview"]) <= 200 for r in rows)
        assert {r["created_at"] for r in rows} == {dt.datetime(2025, 7, 3, 20, 0)}


def test_reminder_side_effects(spark, sf01):
    t = Tables(spark, sf01)
    res = notifications.rsvp_reminders(t.session_events, t.users, t.session_rsvps, AS_OF)
    out = res.outbox.collect()
    assert all("2025-07-06" in r["body"] for r in out)  # next Sunday after 2025-07-03
    new = res.rsvps.join(t.session_rsvps.select("id"), "id", "left_anti").collect()
    assert len(new) == sum(1 for r in out if not r["had_rsvp"])
    assert all(r["status"] == "pending" and r["reminder_sent"] for r in new)
    reminded = {(r["ref_session_id"], r["volunteer_id"]) for r in out}
    after = res.rsvps.collect()
    assert all(r["reminder_sent"] for r in after if (r["session_id"], r["volunteer_id"]) in reminded)
    assert {(r["session_id"], r["volunteer_id"]) for r in after} >= reminded
    c = res.counts.first()
    assert c["sent"] == len(out)


def test_compliance_scores_on_built_checks(spark):
    # made-up hygiene checks for the test
    rows = [(1, dt.date(2024, 3, 5), "handwash", True), (2, dt.date(2024, 3, 9), "handwash", False),
            (3, dt.date(2024, 3, 1), "nails", True), (4, dt.date(2024, 4, 2), "nails", None),
            (5, dt.date(2024, 4, 3), "nails", True)]
    df = spark.createDataFrame(rows, "kid_id long, assessed_on date, category string, passed boolean")
    got = {(r["month"], r["category"]): (r["score"], r["band"])
           for r in reports.compliance_scores(df).collect()}
    assert got[(dt.date(2024, 3, 1), "handwash")] == (50.0, "low")
    assert got[(dt.date(2024, 3, 1), "nails")] == (100.0, "good")
    assert got[(dt.date(2024, 3, 1), "overall")] == (75.0, "watch")
    assert got[(dt.date(2024, 4, 1), "nails")] == (100.0, "good")
