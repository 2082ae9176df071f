"""Runnable jobs: each reads the tables it needs from a data folder and returns the
result DataFrame, lazily. Every job takes ``(spark, data_dir)`` plus keyword
parameters with the programme's defaults.

``as_of`` is the reporting time (UTC); it replaces every clock read, so a job
re-run on the same data and ``as_of`` returns the same rows.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import checkpoint_root, cut_lineage, scratch_path, ts_lit
from ..ml import models as mdl
from ..ml import dropout, lessons, no_shows, splits, training

from ..operators import changes as chg
from ..operators import annotation, cover, donors, drives, outcomes, progression, repair, sheets
from ..operators import features as feat
from ..operators import listings as lst
from ..operators import notifications as ntf
from ..operators import predictions as pred
from ..operators import quality as qual
from ..operators import reports as rep
from ..operators import rules
from ..sources import sinks
from ..sources.tables import TABLE_SCHEMAS, Tables

# Reporting time of the current data snapshot (UTC).
DEFAULT_AS_OF = "2025-07-03 20:00:00"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _published(spark: SparkSession, df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """``df`` written to ``folder/name`` and read back; as it is without a folder."""
    if folder is None:
        return df
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- features

def warehouse_kid_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           stuck_scope: str = "kid") -> DataFrame:
    t = _t(spark, data_dir)
    return feat.warehouse_features(t.kids, t.session_logs, t.session_rsvps,
                                   t.volunteer_kid_assignments, as_of, stuck_scope=stuck_scope)


def ml_kid_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    chapter_id=None) -> DataFrame:
    t = _t(spark, data_dir)
    return feat.ml_features(t.kids, t.session_logs, t.session_rsvps,
                            t.volunteer_kid_assignments, as_of, chapter_id=chapter_id)


def scheduled_attendance_rate(spark: SparkSession, data_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return feat.scheduled_attendance(t.kids, t.session_logs, t.session_events, as_of)


def weekly_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return feat.weekly_progress(t.kids, t.session_logs, t.session_events, as_of)


# ---------------------------------------------------------------- rule marts

def at_risk_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rule-based at-risk mart (the warehouse refresh's main output)."""
    return rules.at_risk_mart(warehouse_kid_features(spark, data_dir, as_of))


def resource_demand_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rules.resource_demand_mart(warehouse_kid_features(spark, data_dir, as_of), as_of)


def risk_labels(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rules.risk_labels(ml_kid_features(spark, data_dir, as_of))


def rule_risk_predictions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rules.rule_risk_predictions(ml_kid_features(spark, data_dir, as_of))


def risk_reasons(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rules.risk_reasons(ml_kid_features(spark, data_dir, as_of))


def heuristic_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rules.heuristic_progress(ml_kid_features(spark, data_dir, as_of))


def resource_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      items_path: str | None = None) -> DataFrame:
    """New wishlist rows for kids forecast to advance (heuristic progress).

    With ``items_path`` the rows are appended there as wishlist_items rows with new
    ids; since open items are skipped, a rerun over the appended table adds nothing.
    """
    t = _t(spark, data_dir)
    f = ml_kid_features(spark, data_dir, as_of)
    items = _with_appended(spark, t.wishlist_items, items_path, "wishlist_items")
    new = rules.forecast_resources(rules.heuristic_progress(f), f, items, as_of)
    if items_path:
        new = cut_lineage(new)  # the sink it reads is about to change
        append_wishlist_items(items, new, as_of).write.mode("append").parquet(items_path)
    return new


def append_wishlist_items(items: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """Forecast or manual items as wishlist_items rows: new ids, status open by
    default, ml_generated false by default, created at ``as_of``."""
    rows = (new.withColumn("status", F.coalesce(F.col("status"), F.lit("open")))
            .withColumn("ml_generated", F.coalesce(F.col("ml_generated"), F.lit(False)))
            .withColumn("created_at", ts_lit(as_of)))
    shaped = sinks.as_table_rows(rows, TABLE_SCHEMAS["wishlist_items"])
    return sinks.with_new_ids(shaped.drop("id"), items, ["kid_id", "item_name"])


# ---------------------------------------------------------------- predictions

def latest_predictions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pred.latest_predictions(_t(spark, data_dir).ml_predictions, as_of)


def kids_by_risk_flag(spark: SparkSession, data_dir: str, at_risk: bool = True) -> DataFrame:
    t = _t(spark, data_dir)
    return pred.kids_by_risk_flag(t.kids, t.ml_predictions, at_risk)


def level_journey(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return pred.level_journey(t.kids, pred.latest_predictions(t.ml_predictions, as_of))


def underperforming_kids(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return pred.underperforming_kids(t.kids, t.session_logs,
                                     pred.latest_predictions(t.ml_predictions, as_of), as_of)


def at_risk_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return pred.at_risk_ranking(pred.latest_predictions(t.ml_predictions, as_of), t.kids)


def risk_distribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return pred.risk_distribution(t.kids, pred.latest_predictions(t.ml_predictions, as_of))


def advancement_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return pred.advancement_forecast(t.kids, pred.latest_predictions(t.ml_predictions, as_of))


def chapter_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    history: str = "latest") -> DataFrame:
    """Per active chapter counts. ``history="all"`` counts kids flagged by any
    prediction in the history instead of their latest one."""
    t = _t(spark, data_dir)
    preds = (pred.latest_predictions(t.ml_predictions, as_of) if history == "latest"
             else t.ml_predictions.filter(F.col("predicted_at") <= ts_lit(as_of)))
    return pred.chapter_summary(t.chapters, t.kids, t.users, preds)


# ---------------------------------------------------------------- listings

def session_log_listing(spark: SparkSession, data_dir: str, session_id=None) -> DataFrame:
    t = _t(spark, data_dir)
    return lst.session_log_listing(t.session_logs, t.users, session_id)


def rsvp_listing(spark: SparkSession, data_dir: str, session_id=None,
                 volunteer_id=None) -> DataFrame:
    return lst.rsvp_listing(_t(spark, data_dir).session_rsvps, session_id, volunteer_id)


def fund_drive_progress(spark: SparkSession, data_dir: str, chapter_id=None) -> DataFrame:
    return lst.fund_drive_progress(_t(spark, data_dir).fund_drives, chapter_id)


def wishlist_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return lst.categorize_items(_t(spark, data_dir).wishlist_items)


def visible_kids(spark: SparkSession, data_dir: str, chapter_id=None) -> DataFrame:
    t = _t(spark, data_dir)
    return lst.visible_kids(t.kids, t.users, t.volunteer_kid_assignments, chapter_id)


def recent_sessions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return lst.recent_sessions(_t(spark, data_dir).session_events, n)


def upcoming_sessions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      n: int = 3) -> DataFrame:
    return lst.upcoming_sessions(_t(spark, data_dir).session_events, as_of, n)


def kid_session_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    t = _t(spark, data_dir)
    return lst.kid_history(t.session_logs, t.session_events, n)


def wishlist_listing(spark: SparkSession, data_dir: str, status: str = "open") -> DataFrame:
    return lst.wishlist_listing(_t(spark, data_dir).wishlist_items, status)


def inactive_volunteers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return lst.inactive_volunteers(t.users, t.session_logs, as_of)


# ---------------------------------------------------------------- reports

def dashboard_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    strict_scope: bool = False, history: str = "latest") -> DataFrame:
    """Dashboard headline numbers. ``history="all"`` counts a kid as at risk when any
    prediction in the history flagged it (totals then grow with every run)."""
    t = _t(spark, data_dir)
    preds = (pred.latest_predictions(t.ml_predictions, as_of) if history == "latest"
             else t.ml_predictions.filter(F.col("predicted_at") <= ts_lit(as_of)))
    return rep.dashboard_stats(t.chapters, t.kids, t.users, t.session_events, preds,
                               t.fund_drives, t.wishlist_items, as_of, strict_scope)


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.level_distribution(_t(spark, data_dir).kids)


def wishlist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.wishlist_totals(_t(spark, data_dir).wishlist_items)


def session_rating_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.session_rating_tally(t.session_logs, t.volunteer_kid_assignments)


def volunteer_reliability(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.volunteer_reliability(t.users, t.session_rsvps, t.session_events,
                                     t.volunteer_kid_assignments, as_of)


def reliability_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.reliability_summary(volunteer_reliability(spark, data_dir, as_of))


def attendance_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     weeks: int = 8) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.attendance_trend(t.session_events, t.session_logs, t.session_rsvps, t.kids,
                                t.users, as_of, weeks)


def retention_churn(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.retention_churn(t.kids, t.session_logs, as_of)


def literacy_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.literacy_trend(_t(spark, data_dir).session_logs, as_of)


def fund_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.fund_trend(t.donations, t.wishlist_items, t.fund_drives)


def funding_gap(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.funding_gap(_t(spark, data_dir).fund_drives, as_of)


def kpi_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.kpi_scorecard(literacy_trend(spark, data_dir, as_of),
                             attendance_trend(spark, data_dir, as_of),
                             reliability_summary(spark, data_dir, as_of),
                             retention_churn(spark, data_dir, as_of), t.fund_drives)


def dataset_census(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.dataset_census(t.chapters, t.users, t.kids, t.session_events, t.session_rsvps,
                              t.session_logs, t.fund_drives, t.wishlist_items)


def dashboard_alert_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.dashboard_alert_feed(pred.latest_predictions(t.ml_predictions, as_of), t.kids,
                                    t.users, t.session_logs, t.wishlist_items, as_of)


def decision_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.decision_alerts(pred.latest_predictions(t.ml_predictions, as_of),
                               volunteer_reliability(spark, data_dir, as_of),
                               rep.funding_gap(t.fund_drives, as_of), t.fund_drives,
                               t.wishlist_items)


def approx_weekly_active_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.approx_weekly_active_kids(t.session_logs, t.session_events)


def approx_recency_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.approx_recency_quantiles(t.kids, t.session_logs, as_of)


def chapter_risk_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.chapter_risk_rollup(at_risk_mart(spark, data_dir, as_of),
                                   _t(spark, data_dir).chapters)


def at_risk_resource_cost(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wf = warehouse_kid_features(spark, data_dir, as_of)
    return rep.at_risk_resource_cost(rules.at_risk_mart(wf), rules.resource_demand_mart(wf, as_of))


# ---------------------------------------------------------------- changes

def log_submission_ingest(spark: SparkSession, data_dir: str, rejected_path: str | None = None,
                          log_sink_path: str | None = None) -> DataFrame:
    """Validate the log submission feed and return the accepted, non-duplicate rows.

    With ``rejected_path`` the rejected submissions are written there; with
    ``log_sink_path`` the accepted rows are appended there as session_logs rows
    with new ids (a replay of the same batch finds them stored and adds nothing).
    """
    t = _t(spark, data_dir)
    logs = t.session_logs
    if log_sink_path:
        logs = _with_appended(spark, logs, log_sink_path)
    res = chg.ingest_logs(t.log_submissions, t.session_events, t.users,
                          t.volunteer_kid_assignments, logs)
    if rejected_path:
        res.rejected.write.mode("overwrite").parquet(rejected_path)
    if log_sink_path:
        chg.as_log_rows(res.accepted, logs).write.mode("append").parquet(log_sink_path)
    return res.accepted


def _with_appended(spark: SparkSession, table: DataFrame, path: str | None,
                   name: str = "session_logs") -> DataFrame:
    """A table with the rows that earlier runs appended at ``path``, if any."""
    if path is None:
        return table
    try:
        extra = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    except AnalysisException:
        return table
    return table.unionByName(extra)


def donation_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the gifts in time order; with ``out_dir`` write the updated items and
    drives and the rejected gifts there."""
    t = _t(spark, data_dir)
    res = chg.apply_donations(t.donations, t.wishlist_items, t.fund_drives)
    if out_dir:
        res.items.write.mode("overwrite").parquet(f"{out_dir}/wishlist_items")
        res.drives.write.mode("overwrite").parquet(f"{out_dir}/fund_drives")
        res.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_gifts")
    return res.gifts


# ---------------------------------------------------------------- notifications

def rsvp_reminder_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    res = ntf.rsvp_reminders(t.session_events, t.users, t.session_rsvps, as_of)
    if out_dir:
        res.rsvps.write.mode("overwrite").parquet(f"{out_dir}/session_rsvps")
        res.counts.write.mode("overwrite").parquet(f"{out_dir}/reminder_counts")
    return res.outbox


def unconfirmed_volunteer_alerts(spark: SparkSession, data_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return ntf.unconfirmed_alerts(t.session_events, t.session_rsvps, t.users,
                                  t.volunteer_kid_assignments, as_of).drop("subject", "body")


def _digest(spark, data_dir, as_of):
    t = _t(spark, data_dir)
    return ntf.at_risk_digest(t.chapters, t.kids, pred.latest_predictions(t.ml_predictions, as_of),
                              t.users)


def at_risk_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _digest(spark, data_dir, as_of).drop("type", "subject", "body")


def _impact(spark, data_dir):
    t = _t(spark, data_dir)
    return ntf.donor_impact_cards(t.wishlist_items, t.donations, t.kids, t.session_events,
                                  t.chapters)


def donor_impact_cards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    res = _impact(spark, data_dir)
    if out_dir:
        res.donations.write.mode("overwrite").parquet(f"{out_dir}/donations")
        res.items.write.mode("overwrite").parquet(f"{out_dir}/wishlist_items")
    return res.cards


def notification_audit_log(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           limit: int = 50, log_path: str | None = None) -> DataFrame:
    """All queued messages of the four jobs at ``as_of``, newest first, first ``limit``.

    With ``log_path`` every message (not only the first ``limit``) is appended to
    the notification log table there.
    """
    t = _t(spark, data_dir)
    outboxes = [
        ntf.rsvp_reminders(t.session_events, t.users, t.session_rsvps, as_of).outbox,
        ntf.unconfirmed_alerts(t.session_events, t.session_rsvps, t.users,
                               t.volunteer_kid_assignments, as_of),
        _digest(spark, data_dir, as_of),
        ntf.impact_card_messages(_impact(spark, data_dir).cards),
    ]
    if log_path:
        ntf.notification_log(outboxes, as_of, None).write.mode("append").parquet(log_path)
    return ntf.notification_log(outboxes, as_of, limit)


# ---------------------------------------------------------------- quality

def constraint_checks(spark: SparkSession, data_dir: str,
                      failing_rows_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    from ..operators.quality import REQUIRED
    return qual.check_constraints({n: t[n] for n in REQUIRED}, failing_rows_dir)


def warehouse_schema_tests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    wf = warehouse_kid_features(spark, data_dir, as_of)
    return qual.warehouse_schema_tests(t.session_logs, t.kids, wf, rules.at_risk_mart(wf))


def duplicate_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.duplicate_log_report(_t(spark, data_dir).session_logs)


# ---------------------------------------------------------------- models

def _model_dir(spark: SparkSession, model_dir: str | None) -> str | None:
    return model_dir or scratch_path(spark, "models")


def _split(spark, data_dir, as_of, seed=42):
    return training.labelled_split(ml_kid_features(spark, data_dir, as_of), seed)


def holdout_split(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  seed: int = 42) -> DataFrame:
    return _split(spark, data_dir, as_of, seed).select("kid_id", "label", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     seed: int = 42) -> DataFrame:
    lab = rules.with_risk_labels(ml_kid_features(spark, data_dir, as_of))
    return splits.stratified_folds(lab, "kid_id", "label", seed).select("kid_id", "label",
                                                                         "fold", "k")


def feature_standardize(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = ml_kid_features(spark, data_dir, as_of)
    z = mdl.standardize(f, f)
    return z.select("kid_id", *training.Z_INPUTS)


def progress_model_fit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       model_dir: str | None = None) -> DataFrame:
    pm = training.fit_progress(_split(spark, data_dir, as_of))
    if pm is None:
        return spark.createDataFrame([], "subject string, term string, value double")
    d = _model_dir(spark, model_dir)
    if d:
        pm.save(spark, f"{d}/progress")
    return pm.coefficients(spark)


def progress_model_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sp = _split(spark, data_dir, as_of)
    pm = training.fit_progress(sp)
    if pm is None:
        return spark.createDataFrame(
            [], "subject string, rmse double, r2 double, n_train bigint, n_test bigint")
    return training.progress_metrics(sp, pm)


def progress_prediction(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sp = _split(spark, data_dir, as_of)
    pm = training.fit_progress(sp)
    return training.predict_progress(sp, pm) if pm else rules.heuristic_progress(sp)


def smote_oversample(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     seed: int = 42) -> DataFrame:
    sp = _split(spark, data_dir, as_of, seed)
    return mdl.smote(training.training_rows(sp), training.MODEL_INPUTS, "label", 3, 5, seed)


def class_weights(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return mdl.class_weights(training.training_rows(_split(spark, data_dir, as_of)))


def risk_model_fit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seed: int = 42,
                   model_dir: str | None = None) -> DataFrame:
    fit = training.fit_risk(_split(spark, data_dir, as_of, seed), seed)
    d = _model_dir(spark, model_dir)
    if d and fit.model is not None:
        fit.model.save(f"{d}/risk")
    return fit.report


def risk_prediction(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    seed: int = 42) -> DataFrame:
    sp = _split(spark, data_dir, as_of, seed)
    fit = training.fit_risk(sp, seed)
    if fit.model is None:
        return rules.rule_risk_predictions(sp)
    return training.predict_risk(sp, fit.model)


def feature_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sp = _split(spark, data_dir, as_of)
    return training.feature_ranking(training.fit_risk(sp).model, training.fit_progress(sp), spark)


def risk_cross_validation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          seed: int = 42) -> DataFrame:
    lab = rules.with_risk_labels(ml_kid_features(spark, data_dir, as_of))
    return training.cross_validate(cut_lineage(lab), seed)


def _current_vs_label(spark, data_dir, as_of):
    t = _t(spark, data_dir)
    latest = pred.latest_predictions(t.ml_predictions, as_of)
    labels = risk_labels(spark, data_dir, as_of)
    return labels.join(latest.select("kid_id", "at_risk", "risk_score"), "kid_id")


def prediction_auc(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    j = _current_vs_label(spark, data_dir, as_of).filter(F.col("risk_score").isNotNull())
    return mdl.roc_auc(j.withColumnRenamed("risk_score", "score"), "score", "label")


def prediction_label_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    j = _current_vs_label(spark, data_dir, as_of).filter(F.col("at_risk").isNotNull())
    return mdl.classification_report(
        j.select(F.col("label").alias("truth"), F.col("at_risk").cast("int").alias("pred")))


def _saved_models(spark: SparkSession, data_dir: str) -> str | None:
    """The folder where the scoring jobs of one data folder keep their models."""
    root = checkpoint_root(spark)
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return None if root is None else f"{root.rstrip('/')}/models/{name}"


def _score(spark: SparkSession, data_dir: str, as_of, retrain: bool, model_dir: str | None,
           history_path: str | None, items_path: str | None, chapter_id: int | None
           ) -> training.ScoringResult:
    """Score the kids in scope and append predictions and forecast items where paths are given."""
    t = _t(spark, data_dir)
    items = _with_appended(spark, t.wishlist_items, items_path, "wishlist_items")
    history = _with_appended(spark, t.ml_predictions, history_path, "ml_predictions")
    kids = t.kids if chapter_id is None else t.kids.filter(F.col("chapter_id") == chapter_id)
    res = training.scoring_run(
        kids, t.chapters, ml_kid_features(spark, data_dir, as_of, chapter_id), t.session_logs, items,
        as_of, model_dir or _saved_models(spark, data_dir), retrain,
        fit_on=None if chapter_id is None else lambda: training.covered_features(
            ml_kid_features(spark, data_dir, as_of), t.kids, t.chapters, t.session_logs, as_of))
    if items_path:  # everything is computed before the sinks it reads change
        res.items = cut_lineage(res.items)
    if history_path:
        res.predictions = cut_lineage(res.predictions)
    res.summary = cut_lineage(res.summary)
    if history_path:
        rows = sinks.as_table_rows(res.predictions, TABLE_SCHEMAS["ml_predictions"]).drop("id")
        sinks.with_new_ids(rows, history, ["kid_id"]).write.mode("append").parquet(history_path)
    if items_path:
        append_wishlist_items(items, res.items, as_of).write.mode("append").parquet(items_path)
    return res


def scoring_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, retrain: bool = False,
                model_dir: str | None = None, history_path: str | None = None,
                items_path: str | None = None, summary_path: str | None = None,
                chapter_id: int | None = None) -> DataFrame:
    """The weekly scoring run; returns the prediction rows it appends.

    Models are loaded from ``model_dir``; they are fitted on all active chapters and saved
    there if none are saved or ``retrain`` asks for it. The default folder belongs to the data
    folder, so later runs find them. With ``history_path`` / ``items_path`` the predictions and
    forecast wishlist items are appended there; ids continue after those of earlier runs, and
    items still open are not forecast again. ``summary_path`` gets kids processed, kids flagged
    and items added per chapter. ``chapter_id`` scores one chapter, as after a submission.
    """
    res = _score(spark, data_dir, as_of, retrain, model_dir, history_path, items_path, chapter_id)
    if summary_path:
        res.summary.write.mode("overwrite").parquet(summary_path)
    return res.predictions


def chapter_scoring_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        chapter_id: int | None = None, retrain: bool = False,
                        model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score one chapter (or all) on demand; returns what was done per chapter.

    Works like ``scoring_run``. ``out_dir`` gets ``history``, ``items`` and ``summary``; by
    default a new folder under the session's checkpoint folder, if it has one.
    """
    folder = out_dir or scratch_path(spark, "scoring")
    paths = [f"{folder}/{name}" if folder else None for name in ("history", "items")]
    res = _score(spark, data_dir, as_of, retrain, model_dir, *paths, chapter_id)
    return _published(spark, res.summary.select(
        "chapter_id", "kids_processed", F.col("kids_flagged").alias("at_risk_flagged"),
        F.col("items_added").cast("bigint").alias("wishlist_items_added")), folder, "summary")


# ---------------------------------------------------------------- change sets

def _apply_changes(spark: SparkSession, result: tuple[DataFrame, DataFrame], out_dir: str | None
                   ) -> DataFrame:
    """The changed table; refused changes are written to ``rejected`` in ``out_dir``."""
    changed, rejected = result
    _published(spark, rejected, out_dir or scratch_path(spark, "changes"), "rejected")
    return changed


def apply_kid_patches(spark: SparkSession, kids: DataFrame, patches: DataFrame,
                      out_dir: str | None = None) -> DataFrame:
    """Kids after partial edits; edits of unknown or inactive kids go to ``rejected``.

    Like the next two jobs it writes to ``out_dir``, by default a new folder under the
    session's checkpoint folder, if it has one.
    """
    return _apply_changes(spark, chg.patch_kids(kids, patches), out_dir)


def apply_rsvp_answers(spark: SparkSession, rsvps: DataFrame, answers: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """RSVPs after volunteers' answers; answers to no stored RSVP go to ``rejected``."""
    return _apply_changes(spark, chg.apply_rsvp_responses(rsvps, answers), out_dir)


def apply_item_deletions(spark: SparkSession, items: DataFrame, ids: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """The wishlist without the listed items; unknown ids go to ``rejected``."""
    return _apply_changes(spark, chg.delete_wishlist_items(items, ids), out_dir)


def kid_level_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.kid_level_ordinals(_t(spark, data_dir).kids)


def feature_flavor_diff(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.feature_flavor_diff(ml_kid_features(spark, data_dir, as_of),
                                    warehouse_kid_features(spark, data_dir, as_of))


def session_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.session_schedule(_t(spark, data_dir).session_events)


def email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.email_collisions(_t(spark, data_dir).users)


def volunteer_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.volunteer_load_balance(t.chapters, t.kids, t.users, t.volunteer_kid_assignments)


def chapter_engagement_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             weeks: int = 8) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.chapter_engagement_trend(t.chapters, t.kids, t.session_events, t.session_logs,
                                        as_of, weeks)


def tutor_continuity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.tutor_continuity(t.kids, t.session_logs, as_of)


def chapter_funding_need(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rep.chapter_funding_need(t.chapters, t.kids, t.wishlist_items, t.fund_drives)


# ---------------------------------------------------------------- cover and outcomes

def backup_assignment_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Proposed backups for next Sunday; the coordinators' alerts are queued in ``outbox``.

    ``out_dir`` gets ``proposals`` and ``outbox``; by default a new folder under the session's
    checkpoint folder, if it has one.
    """
    t = _t(spark, data_dir)
    plan = cover.backup_assignments(t.session_events, t.session_rsvps, t.users, t.kids,
                                    t.volunteer_kid_assignments, as_of)
    folder = out_dir or scratch_path(spark, "backups")
    proposals = _published(spark, plan.proposals, folder, "proposals")
    _published(spark, cover.backup_alerts(proposals, plan.sessions, t.users), folder, "outbox")
    return proposals


def compliance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hygiene scores from the folder's ``assessments``."""
    checks = spark.read.parquet(f"{data_dir.rstrip('/')}/assessments.parquet")
    return rep.compliance_scores(rep.monthly_checks(checks))


def volunteer_no_show_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return no_shows.no_show_forecast(t.session_events, t.session_rsvps, t.users, as_of)


def donor_impact_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per real donor; ``members`` in ``out_dir`` says whose each donation is.

    The default folder is a new one under the session's checkpoint folder, if it has one.
    """
    t = _t(spark, data_dir)
    members = _published(spark, donors.donor_members(t.donations),
                         out_dir or scratch_path(spark, "donors"), "members")
    return donors.donor_statements(t.donations, t.wishlist_items, members)


def log_history_repair(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """The repaired log table; ``out_dir`` gets ``repaired``, ``quarantined`` and ``merged``.

    The default folder is a new one under the session's checkpoint folder, if it has one.
    """
    t = _t(spark, data_dir)
    judged = scratch_path(spark, "repair-judged")
    result = repair.repair_logs(t.session_logs, t.session_events, t.kids, as_of,
                                lambda rows: _published(spark, rows, judged, "rows"))
    folder = out_dir or scratch_path(spark, "repair")
    _published(spark, result.quarantined, folder, "quarantined")
    _published(spark, result.merged, folder, "merged")
    return _published(spark, result.repaired, folder, "repaired")


def risk_outcome_backtest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return outcomes.risk_outcomes(t.ml_predictions, t.session_logs, t.session_events, as_of)


def progress_forecast_backtest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return outcomes.forecast_outcomes(t.ml_predictions, t.session_logs, t.session_events, as_of)


def level_stagnation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    t = _t(spark, data_dir)
    return outcomes.level_stagnation(t.kids, t.session_logs, t.session_events, as_of, weeks)


# ---------------------------------------------------------------- programme reports

def drive_reconciliation(spark: SparkSession, data_dir: str, drive_id=None,
                         out_dir: str | None = None) -> DataFrame:
    """The books of all fund drives; gifts that reach none go to ``unplaced`` in ``out_dir``, and
    payments made twice to ``repeated``.

    Like the job below it writes to a new folder under the session's checkpoint folder by
    default, if the session has one.
    """
    t = _t(spark, data_dir)
    books = drives.drive_books(t.fund_drives, t.wishlist_items, t.donations, drive_id)
    folder = out_dir or scratch_path(spark, "drives")
    _published(spark, books.unplaced, folder, "unplaced")
    _published(spark, books.repeated, folder, "repeated")
    return books.report


def kid_dropout_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Kids' chances of staying away for four weeks; the fitted weights go to ``model``."""
    t = _t(spark, data_dir)
    forecast, model = dropout.dropout_forecast(t.kids, t.session_logs, t.session_events, as_of)
    _published(spark, model, out_dir or scratch_path(spark, "dropout"), "model")
    return forecast


def volunteer_kid_sheets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         volunteer_id=None) -> DataFrame:
    t = _t(spark, data_dir)
    return sheets.kid_sheets(t.users, t.kids, t.volunteer_kid_assignments, t.session_logs,
                             t.ml_predictions, as_of, volunteer_id)


def annual_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return progression.annual_report(t.chapters, t.users, t.session_events, t.session_logs,
                                     t.fund_drives, t.wishlist_items, t.donations, as_of)


def level_progression_rates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            weeks: int = 52) -> DataFrame:
    t = _t(spark, data_dir)
    return progression.progression_rates(t.session_logs, t.session_events, as_of, weeks)


def note_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return annotation.annotate_notes(t.session_logs, t.kids)


def lesson_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return lessons.lesson_difficulty(_t(spark, data_dir).session_logs)
