"""Deterministic jobs against the reference SQL kept beside their code."""

import inspect

import pytest
from cohort_analytics.operators import (features, notifications, predictions,
                                        quality, reports, rules)
from cohort_analytics.plans import jobs
from table_checks import AS_OF, assert_frames_match, run_sql, spark_pdf

MF = "with mf as (" + features.ML_KID_FEATURES_SQL + ")"
WF = "with wf as (" + features.WAREHOUSE_KID_FEATURES_SQL + ")"

MART = WF + ", mart as (" + rules.AT_RISK_MART_SQL + ")"
DEMAND = ", demand as (" + rules.RESOURCE_DEMAND_MART_SQL + ")"
VR = "with vr as (" + reports.VOLUNTEER_RELIABILITY_SQL + ")"

LABELS = MF + ", lab as (" + rules.RISK_LABELS_SQL + "), " + predictions.LATEST_CTE

KEYS_ONLY = [
    (jobs.rsvp_reminder_run, notifications.RSVP_REMINDER_RECIPIENTS_SQL,
     ["volunteer_id", "ref_session_id"]),
    (jobs.dashboard_alert_feed, reports.DASHBOARD_ALERT_ORDER_SQL, ["position"]),
    (jobs.decision_alerts, VR + reports.DECISION_ALERT_VALUES_SQL, ["type", "ref_id"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,key", KEYS_ONLY, ids=[c[0].__name__ for c in KEYS_ONLY])
def test_outbox_rows_match_reference_sql(spark, request, folder, job, sql, key):
    """Who gets which message, in what order: every column but the open wording."""
    d = request.getfixturevalue(folder)
    exp = run_sql(d, sql)
    got = spark_pdf(job(spark, d, as_of=AS_OF))[list(exp.columns)]
    assert_frames_match(got, exp, key)
