"""Approximate aggregates stay within their stated error of the exact answers."""

import math

import numpy as np

from cohort_analytics.plans import jobs
from table_checks import AS_OF, duck, ts_sql


def test_weekly_active_kids_within_5_percent(spark, sf01):
    got = {(r["chapter_id"], r["week_start"]): r["approx_kids"]
           for r in jobs.approx_weekly_active_kids(spark, sf01).collect()}
    exact = duck(sf01).execute("""
        select s.chapter_id, date_trunc('week', s.session_date)::date as w, count(distinct l.kid_id)
        from session_logs l join session_events s on s.id = l.session_id group by 1, 2""").fetchall()
    assert len(got) == len(exact)
    for ch, w, n in exact:
        assert abs(got[(ch, w)] - n) <= 0.05 * n


def test_weekly_active_kids_can_spill_its_sketches(spark, sf01):
    """A task may meet any number of chapters and weeks, so it must not hold a sketch for each."""
    plan = jobs.approx_weekly_active_kids(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan


def test_recency_quartiles_within_one_percent_rank(spark, sf01):
    got = {r["chapter_id"]: r for r in jobs.approx_recency_quantiles(spark, sf01, AS_OF).collect()}
    rows = duck(sf01).execute(f"""
        select k.chapter_id, (epoch_us({ts_sql()}) - epoch_us(max(l.logged_at))) / 86400e6 as d
        from kids k join session_logs l on l.kid_id = k.id
        where k.is_active and l.logged_at is not null and l.logged_at <= {ts_sql()}
        group by k.id, k.chapter_id""").fetchall()
    by_ch = {}
    for ch, d in rows:
        by_ch.setdefault(ch, []).append(d)
    assert set(got) == set(by_ch)
    for ch, vals in by_ch.items():
        v = np.sort(np.array(vals))
        n = len(v)
        allowed = max(1, math.ceil(0.01 * n))
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            lo = np.searchsorted(v, got[ch][col], side="left") + 1
            hi = np.searchsorted(v, got[ch][col], side="right")
            assert lo - allowed <= target <= hi + allowed, (ch, col)
