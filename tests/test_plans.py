"""Plan-shape and brute-force checks for the warehouse jobs."""

import datetime as dt

from pyspark.sql import functions as F
from cohort_analytics.plans import jobs, warehouse
from cohort_analytics.sources.tables import TABLE_SCHEMAS, table_path
from table_checks import AS_OF


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_are_native_and_skew_safe(spark, sf01):
    """No Python UDFs or cartesian products; per-kid work is pre-aggregated or
    partially limited before each shuffle, and filters reach the log scan."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (jobs.warehouse_kid_features(spark, sf01, AS_OF),
                   jobs.ml_kid_features(spark, sf01, AS_OF)):
            plan = _plan(df)
            assert "PythonUDF" not in plan and "EvalPython" not in plan
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
            lines = plan.splitlines()
            assert any("WindowGroupLimit" in ln and "Partial" in ln for ln in lines)
            assert any("HashAggregate" in ln and "partial_" in ln for ln in lines)
            assert "REPARTITION_BY_COL" not in plan
        wf_plan = _plan(jobs.warehouse_kid_features(spark, sf01, AS_OF))
        assert "PushedFilters: [IsNotNull(logged_at)" in wf_plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_backfill_matches_mart_at_each_sunday(spark, odd):
    bf = warehouse.risk_mart_backfill(spark, odd, "2024-09-01", "2025-06-29").cache()
    for day in ["2024-09-08", "2024-12-01", "2025-03-16", "2025-06-29"]:
        direct = {(r["kid_id"], r["risk_score_raw"]) for r in
                  jobs.at_risk_mart(spark, odd, f"{day} 23:59:59").collect()}
        got = {(r["kid_id"], r["risk_score_raw"]) for r in
               bf.filter(F.col("as_of_date") == day).collect()}
        assert got == direct, day


def test_backfill_spells_out_sundays_after_the_last_shuffle(spark, odd):
    """Sorting or grouping a row per log and Sunday takes several times the memory."""
    plan = warehouse.risk_mart_backfill(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    above, *below = plan.split("Generate explode")
    assert len(below) == 1 and not any(x in above for x in ("Aggregate", "Join", "Window", "Sort"))


def test_backfill_counts_logs_on_the_edge_of_a_window(spark, scratch_dir):
    """Made-up logs in the last second of a Sunday belong to the windows of five Sundays."""
    def write(name, rows):
        full = [tuple(r.get(c) for c in TABLE_SCHEMAS[name].names) for r in rows]
        spark.createDataFrame(full, TABLE_SCHEMAS[name]).write.parquet(table_path(scratch_dir, name))

    end = dt.datetime(2025, 1, 5, 23, 59, 59, tzinfo=dt.timezone.utc)
    at = {1: [end, end], 2: [end + dt.timedelta(milliseconds=500)] * 2,
          3: [end - dt.timedelta(days=d) for d in (0, 20, 60)], 4: []}
    write("kids", [{"id": k, "chapter_id": 1, "is_active": True} for k in at])
    write("session_logs", [{"id": 10 * k + i, "kid_id": k, "rating": "struggling", "chapter_covered": 7,
                            "logged_at": when} for k, times in at.items() for i, when in enumerate(times)])
    write("session_rsvps", [])
    write("volunteer_kid_assignments", [])
    rows = warehouse.risk_mart_backfill(spark, scratch_dir, "2024-12-29", "2025-02-16").collect()
    for week in range(8):
        day = dt.date(2024, 12, 29) + dt.timedelta(weeks=week)
        mart = jobs.at_risk_mart(spark, scratch_dir, f"{day} 23:59:59").collect()
        assert sorted((r.kid_id, r.risk_score_raw) for r in rows if r.as_of_date == day) == sorted(
            (r.kid_id, r.risk_score_raw) for r in mart), day
