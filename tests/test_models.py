"""Model operators against brute-force versions and their stated laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohort_analytics.ml import training
from cohort_analytics.operators import rules
from cohort_analytics.operators.features import MODEL_INPUTS
from cohort_analytics.plans import jobs
from table_checks import AS_OF


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    return rules.with_risk_labels(jobs.ml_kid_features(spark, sf01, AS_OF)).cache()


def test_a_split_computes_the_features_once(spark, labelled):
    """The features come from all logs; each further reading would compute them again."""
    feats = labelled.drop("signals", "label")
    rows, computed = feats.count(), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda kid: computed.add(1) or kid, "long")
    split = training.labelled_split(feats.withColumn("kid_id", counted("kid_id")))
    assert split.count() == rows and computed.value == rows


def test_forest_recovers_rule(spark, labelled):
    split = training.labelled_split(labelled.drop("signals", "label"))
    fit = training.fit_risk(split)
    r = fit.report.first()
    assert 0.6 <= r["f1"] <= 1.0
    preds = training.predict_risk(split, fit.model).collect()
    reasons = {r["kid_id"]: r["risk_reason"] for r in rules.risk_reasons(split).collect()}
    assert all(p["risk_reason"] == reasons[p["kid_id"]] for p in preds)
    for p in preds:
        assert 0 <= p["risk_score"] <= 1
        expect = "high" if p["risk_score"] >= 0.7005 else None
        if expect:
            assert p["risk_level"] == "high"


def test_progress_never_declines(spark, labelled):
    split = training.labelled_split(labelled.drop("signals", "label"))
    pm = training.fit_progress(split)
    pred = training.predict_progress(split, pm).join(
        split.select("kid_id", "english_level_num", "math_level_num"), "kid_id").collect()
    for r in pred:
        assert r["english_level_num"] <= r["predicted_eng_num"] <= r["english_level_num"] + 2
        assert r["math_level_num"] <= r["predicted_math_num"] <= min(4, r["math_level_num"] + 2)


def test_scoring_run_laws_and_model_reuse(spark, sf01, tmp_path):
    import datetime as dt

    model_dir = str(tmp_path / "models")
    first = jobs.scoring_run(spark, sf01, AS_OF, retrain=True, model_dir=model_dir).cache()
    rows = first.collect()
    assert rows
    reasons = {r["kid_id"]: r["risk_reason"] for r in jobs.risk_reasons(spark, sf01, AS_OF).collect()}
    cur = {r["kid_id"]: (r["english_level_num"], r["math_level_num"])
           for r in jobs.ml_kid_features(spark, sf01, AS_OF).collect()}
    eng = ["letter", "word", "sentence", "story", "advanced"]
    mth = ["pre_number", "number_recognition", "basic_operations", "advanced_operations",
           "syllabus_aligned"]
    for r in rows:
        s = r["risk_score"]
        assert 0 <= s <= 1 and round(s, 3) == s
        assert r["risk_level"] == ("high" if s >= 0.7 else "medium" if s >= 0.4 else "low") or \
            abs(s - 0.7) <= 0.0005 or abs(s - 0.4) <= 0.0005
        assert r["risk_reason"] == reasons[r["kid_id"]]
        assert r["model_version"] == "2.0"
        assert r["predicted_at"] == dt.datetime(2025, 7, 3, 20, 0)
        ce, cm = cur[r["kid_id"]]
        assert ce <= eng.index(r["predicted_eng_level"]) <= min(4, ce + 2)
        assert cm <= mth.index(r["predicted_math_level"]) <= min(4, cm + 2)
    # a second run without retraining loads the saved models and scores the same
    again = jobs.scoring_run(spark, sf01, AS_OF, retrain=False, model_dir=model_dir)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_progress_fit_and_metrics_match_numpy(spark, labelled):
    split = training.labelled_split(labelled.drop("signals", "label"))
    pm = training.fit_progress(split)
    rows = split.collect()
    cols = MODEL_INPUTS

    def mat(rs):
        return np.array([[float(r[c] or 0) for c in cols] for r in rs])
    tr = [r for r in rows if not r["is_test"]]
    te = [r for r in rows if r["is_test"]]
    Xtr, Xte = mat(tr), mat(te)
    mu, sd = Xtr.mean(axis=0), Xtr.std(axis=0)
    sd[sd == 0] = 1.0
    Ztr, Zte = (Xtr - mu) / sd, (Xte - mu) / sd
    metrics = {r["subject"]: r for r in training.progress_metrics(split, pm).collect()}
    for subj, target in (("english", "english_level_num"), ("math", "math_level_num")):
        y = np.array([r[target] for r in tr], dtype=float)
        Zc = Ztr - Ztr.mean(axis=0)
        beta = np.linalg.solve(Zc.T @ Zc + np.eye(len(cols)), Zc.T @ (y - y.mean()))
        b0 = y.mean() - Ztr.mean(axis=0) @ beta
        assert np.allclose(pm.ridge[subj].coefficients, beta, atol=1e-7)
        yt = np.array([r[target] for r in te], dtype=float)
        pred = Zte @ beta + b0
        rmse = float(np.sqrt(np.mean((yt - pred) ** 2)))
        r2 = 1 - np.sum((yt - pred) ** 2) / np.sum((yt - yt.mean()) ** 2)
        assert metrics[subj]["rmse"] == pytest.approx(np.rint(rmse * 1000) / 1000, abs=1e-9)
        assert metrics[subj]["r2"] == pytest.approx(np.rint(r2 * 1000) / 1000, abs=1e-9)
        assert metrics[subj]["n_train"] == len(tr) and metrics[subj]["n_test"] == len(te)


def test_feature_ranking_laws(spark, sf01):
    r = jobs.feature_ranking(spark, sf01, AS_OF).collect()
    by_model = {}
    for row in r:
        by_model.setdefault(row["model"], []).append(row)
    assert set(by_model) == {"risk", "progress_english", "progress_math"}
    assert math.isclose(sum(x["value"] for x in by_model["risk"]), 1.0, abs_tol=1e-9)
    assert all(x["value"] >= 0 for x in by_model["risk"])
    for rows in by_model.values():
        assert len(rows) == 8
        ordered = sorted(rows, key=lambda x: x["rank"])
        assert [x["rank"] for x in ordered] == list(range(1, 9))
        assert all(a["value"] > b["value"] or (a["value"] == b["value"] and a["feature"] < b["feature"])
                   for a, b in zip(ordered, ordered[1:]))


def test_cross_validation_laws(spark, sf01):
    rows = {r["fold"]: r for r in jobs.risk_cross_validation(spark, sf01, AS_OF).collect()}
    folds = [f for f in rows if f >= 0]
    assert folds == list(range(len(folds))) and -1 in rows
    for f in folds:
        for m in ("f1", "precision", "recall"):
            assert 0 <= rows[f][m] <= 1
    for m in ("f1", "precision", "recall"):
        assert math.isclose(rows[-1][m], sum(rows[f][m] for f in folds) / len(folds))
    aucs = [rows[f]["auc"] for f in folds if rows[f]["auc"] is not None]
    assert math.isclose(rows[-1]["auc"], sum(aucs) / len(aucs) if aucs else 0.0)
