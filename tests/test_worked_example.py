"""A small hand-worked programme with known feature values and risk tiers.

Kids 1-5 are active and kid 6 is not; kid 3 has no logs. Reporting time is
2024-07-04 20:00 UTC. Expected values were worked out by hand from the rules.
"""

import datetime as dt

import pytest

from cohort_analytics.operators import features, rules
from cohort_analytics.sources.tables import TABLE_SCHEMAS

AS_OF = "2024-07-04 20:00:00"


def _df(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    kids = _df(spark, "kids", [{"id": i, "name": f"kid{i}", "age": 9, "chapter_id": 1,
                                "english_level": "word", "math_level": "number_recognition",
                                "is_active": i != 6} for i in range(1, 7)])
    assignments = _df(spark, "volunteer_kid_assignments", [
        {"id": 1, "volunteer_id": 10, "kid_id": 1, "is_active": True},
        {"id": 2, "volunteer_id": 11, "kid_id": 2, "is_active": True},
        {"id": 3, "volunteer_id": 10, "kid_id": 2, "is_active": True},
        {"id": 5, "volunteer_id": 10, "kid_id": 5, "is_active": True},
        {"id": 4, "volunteer_id": 11, "kid_id": 4, "is_active": False}])
    statuses = [(10, "confirmed")] * 3 + [(10, "declined")] + [(11, "confirmed")] + \
        [(11, "declined")] * 2 + [(11, "pending")]
    rsvps = _df(spark, "session_rsvps", [{"id": i + 1, "session_id": 100 + i, "volunteer_id": v,
                                          "status": s} for i, (v, s) in enumerate(statuses)])
    raw = [
        (1, 1, "06-09 10:00", "english", "nailed_it", "word", 2),
        (2, 1, "06-16 10:00", "english", "okay", "word", 2),
        (3, 1, "06-23 10:00", "english", "struggling", "word", 2),
        (4, 1, "06-30 10:00", "english", "struggling", "word", 2),
        (5, 2, "06-09 10:00", "math", "struggling", "pre_number", 1),
        (6, 2, "06-16 10:00", "english", "struggling", "letter", 1),
        (7, 2, "06-30 10:00", "math", "nailed_it", "number_recognition", 3),
        (8, 4, "04-28 10:00", "math", "struggling", None, 0),
        (9, 4, "05-05 10:00", "math", "struggling", None, 0),
        (10, 4, "05-12 10:00", "math", "struggling", None, 0),
        (11, 5, "06-20 02:00", "english", "struggling", "story", 4),
        (12, 6, "06-30 10:00", "math", "okay", "pre_number", 1)]
    dates = sorted({r[2][:5] for r in raw})
    logs = _df(spark, "session_logs", [
        {"id": i, "session_id": dates.index(t[:5]) + 1, "volunteer_id": 10, "kid_id": k,
         "rating": rating, "subject": subj, "level_covered": lvl, "chapter_covered": cc,
         "logged_at": dt.datetime.strptime("2024-" + t, "%Y-%m-%d %H:%M")}
        for i, k, t, subj, rating, lvl, cc in raw])
    return kids, logs, rsvps, assignments


ML = {  # kid: attendance, avg_rating, trend, streak, levels/month, days, consistency, stuck, signals, label
    1: (1.0, 1.75, -0.7, 2, 0.15, 4, 0.75, 1, 3, 1),
    2: (1.0, 1.667, 1.0, 0, 0.864, 4, 0.25, 0, 1, 0),
    3: (0.0, 2.0, 0.0, 0, 0.3, 30, 1.0, 0, 2, 1),
    4: (0.0, 2.0, 0.0, 3, 0.15, 53, 1.0, 0, 3, 1),
    5: (1.0, 1.0, 0.0, 1, 0.3, 14, 0.75, 0, 1, 0),
}
WAREHOUSE = {  # kid: attendance, avg_rating, struggles, chapters/month, days, consistency, stuck, score, tier
    1: (1.0, 1.75, 2, 0.0, 4, 0.75, 1, 2, "medium"),
    2: (1.0, 5 / 3, 2, 2 / 0.7, 4, 0.5, 0, 1, "low"),
    3: (0.0, 2.0, 0, 0.5, 30, 1.0, 0, 2, "medium"),
    4: (0.0, 2.0, 0, 0.0, 30, 1.0, 1, 3, "high"),
    5: (1.0, 1.0, 1, 0.5, 15, 0.75, 0, 2, "medium"),
}


def test_ml_flavour(tables):
    kids, logs, rsvps, assignments = tables
    f = rules.with_risk_labels(features.ml_features(kids, logs, rsvps, assignments, AS_OF))
    got = {r["kid_id"]: r for r in f.collect()}
    assert set(got) == set(ML)
    cols = ["attendance_rate", "avg_rating", "rating_trend", "consecutive_struggles",
            "levels_per_month", "days_since_last_session", "volunteer_consistency", "stuck_flag",
            "signals", "label"]
    for kid, exp in ML.items():
        assert tuple(got[kid][c] for c in cols) == pytest.approx(exp), kid


def test_warehouse_flavour_and_tiers(tables):
    kids, logs, rsvps, assignments = tables
    mart = rules.at_risk_mart(features.warehouse_features(kids, logs, rsvps, assignments, AS_OF))
    got = {r["kid_id"]: r for r in mart.collect()}
    cols = ["attendance_rate", "avg_rating", "consecutive_struggles", "chapters_per_month",
            "days_since_last_session", "volunteer_consistency", "stuck_flag", "risk_score_raw"]
    for kid, exp in WAREHOUSE.items():
        assert tuple(got[kid][c] for c in cols) == pytest.approx(exp[:-1]), kid
        assert got[kid]["risk_level"] == exp[-1]


def test_whole_table_stuck_scope(tables):
    kids, logs, rsvps, assignments = tables
    wf = features.warehouse_features(kids, logs, rsvps, assignments, AS_OF, stuck_scope="global")
    tiers = {r["kid_id"]: r["risk_level"] for r in rules.at_risk_mart(wf).collect()}
    assert tiers[1] == "low" and tiers[4] == "medium"
