"""Jobs that append or rewrite: running them again, or for one chapter, stays right."""

from __future__ import annotations

import datetime
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_analytics.ml import  training
from cohort_analytics.operators import features, quality, reports
from cohort_analytics.plans import jobs
from cohort_analytics.sources.tables import TABLE_SCHEMAS, Tables
from table_checks import AS_OF


def test_a_second_forecast_adds_nothing(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/items"
    first = jobs.resource_forecast(spark, sf001, items_path=path).count()
    assert first > 0
    assert jobs.resource_forecast(spark, sf001, items_path=path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_weekly_scoring_runs_continue_ids_and_report(spark, sf001, scratch_dir):
    paths = {k: f"{scratch_dir}/{k}" for k in ("model_dir", "history_path", "items_path",
                                               "summary_path")}
    first = jobs.scoring_run(spark, sf001, "2025-06-26 20:00:00", **paths).count()
    summary = spark.read.parquet(paths["summary_path"])
    assert summary.agg(F.sum("kids_processed")).first()[0] == first
    chapter = summary.orderBy("chapter_id").first()
    second = jobs.scoring_run(spark, sf001, AS_OF, **paths).count()
    for name in ("history_path", "items_path"):
        ids = [r.id for r in spark.read.parquet(paths[name]).select("id").collect()]
        assert len(ids) == len(set(ids))
    assert spark.read.parquet(paths["history_path"]).count() == first + second
    one = jobs.scoring_run(spark, sf001, AS_OF, model_dir=paths["model_dir"],
                           chapter_id=chapter.chapter_id)
    kids = spark.read.parquet(f"{sf001}/kids.parquet").select(F.col("id").alias("kid_id"), "chapter_id")
    assert {r.chapter_id for r in one.join(kids, "kid_id").collect()} == {chapter.chapter_id}


def test_overall_dashboard_row_without_active_kids(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in TABLE_SCHEMAS.items()}
    stats = reports.dashboard_stats(
        empty["chapters"], empty["kids"], empty["users"], empty["session_events"],
        empty["ml_predictions"], empty["fund_drives"], empty["wishlist_items"], AS_OF).collect()
    assert [(r.chapter_id, r.active_kids) for r in stats] == [(None, 0)]


def test_ranking_without_models(spark):
    assert training.feature_ranking(None, None, spark).count() == 0


@pytest.mark.parametrize("n", [200_000, 3_000])
def test_trend_of_a_kid_with_very_many_logs(spark, n):
    """Made-up recent logs whose rating rises from the first half to the second."""
    table = lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    start = datetime.datetime(2025, 6, 20)
    kids = table("kids", [(1, "K", 9, 1, "pre_number", "letter", None, None, None, True, None, start)])
    logs = spark.range(n).select(
        "id", F.lit(1).alias("session_id"), F.lit(1).alias("volunteer_id"), F.lit(1).alias("kid_id"),
        F.when(F.col("id") < n // 2, "struggling").otherwise("nailed_it").alias("rating"),
        F.lit("math").alias("subject"), F.lit(1).alias("chapter_covered"),
        F.lit("pre_number").alias("level_covered"),
        (F.lit(start).cast("timestamp") + F.make_interval(secs=F.col("id"))).alias("logged_at"))
    out = features.ml_features(kids, logs, table("session_rsvps", []),
                               table("volunteer_kid_assignments", []), AS_OF).first()
    slope = np.polyfit(np.arange(n), np.where(np.arange(n) < n // 2, 1, 3), 1)[0]
    assert out.avg_rating == 2.0 and out.rating_trend == round(slope, 4)
    assert (out.rating_trend > 0) == (n == 3_000) and out.consecutive_struggles == 0


def test_a_chapter_is_scored_with_models_of_all_chapters(spark, sf001, scratch_dir, monkeypatch):
    kids = spark.read.parquet(f"{sf001}/kids.parquet").select(F.col("id").alias("kid_id"), "chapter_id")
    fitted = []
    fit = training.fit_progress
    monkeypatch.setattr(training, "fit_progress", lambda split, *a: fitted.append(
        split.select("chapter_id").distinct().count()) or fit(split, *a))
    chapter = jobs.scoring_run(spark, sf001, AS_OF, model_dir=f"{scratch_dir}/other").join(
        kids, "kid_id").agg(F.min("chapter_id")).first()[0]
    args = {"chapter_id": chapter, "model_dir": f"{scratch_dir}/models", "out_dir": f"{scratch_dir}/out"}
    first = jobs.chapter_scoring_run(spark, sf001, AS_OF, **args).collect()
    assert fitted[0] > 1 and fitted[1] == fitted[0]
    history, items = (spark.read.parquet(f"{scratch_dir}/out/{n}") for n in ("history", "items"))
    assert [tuple(r) for r in first] == [(chapter, history.count(), history.filter("at_risk").count(), items.count())]
    assert history.join(kids, "kid_id").filter(F.col("chapter_id") != chapter).isEmpty()
    n = items.count()
    again = jobs.chapter_scoring_run(spark, sf001, AS_OF, **args).collect()
    assert len(fitted) == 2 and again[0].wishlist_items_added == 0
    assert again[0].at_risk_flagged == first[0].at_risk_flagged
    assert spark.read.parquet(f"{scratch_dir}/out/items").count() == n


def test_refused_changes_and_failing_rows_are_written(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    ids = spark.createDataFrame([(-5,), (-5,), (t.wishlist_items.first().id,)], "id long")
    left = jobs.apply_item_deletions(spark, t.wishlist_items, ids, f"{scratch_dir}/items")
    assert left.count() == t.wishlist_items.count() - 1
    assert [r.id for r in spark.read.parquet(f"{scratch_dir}/items/rejected").collect()] == [-5]
    answers = spark.createDataFrame([(-1, -1, 1, "confirmed", None)], "session_id long, volunteer_id long, "
                                    "seq long, status string, responded_at timestamp")
    jobs.apply_rsvp_answers(spark, t.session_rsvps, answers, f"{scratch_dir}/rsvps")
    assert spark.read.parquet(f"{scratch_dir}/rsvps/rejected").count() == 1
    patch = spark.createDataFrame([(-1, 1, "visual", None, None, None, None)], "kid_id long, seq long, learning_style "
                                  "string, interests string, unlock_note string, math_level string, english_level string")
    jobs.apply_kid_patches(spark, t.kids, patch, f"{scratch_dir}/kids")
    assert spark.read.parquet(f"{scratch_dir}/kids/rejected").first().reason == "unknown_kid"
    tables = {n: t[n] for n in TABLE_SCHEMAS}
    bad = t.chapters.limit(1).withColumns(  # made-up row without a city and with too long a name
        {"id": F.lit(-1).cast("bigint"), "city": F.lit(None).cast("string"), "name": F.repeat(F.lit("x"), F.lit(101))})
    tables["chapters"] = t.chapters.unionByName(bad)
    counts = {(r.table, r.column, r.check): r.failures for r in quality.check_constraints(
        tables, f"{scratch_dir}/failing").collect()}
    written = {(n, r.column, r.check): r["count"] for n in quality.REQUIRED for r in spark.read.parquet(
        f"{scratch_dir}/failing/{n}").groupBy("column", "check").count().collect()}
    assert written == counts and len({k[2] for k in counts}) == 5
