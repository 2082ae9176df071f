"""The risk and progress models end to end: labelled features, split, fits, scores,
reports, cross-validation and the scoring run that appends predictions.

The labelled, split feature table is materialised once (``cut_lineage``) and
every fit and report reads it, so the feature job runs once per run and a lost
executor does not send the whole chain back to the raw logs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import cut_lineage, ts_lit
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_name
from ..functions.tables import storage
from ..operators import rules
from ..operators.features import MODEL_INPUTS
from . import models as M
from .splits import holdout_split, stratified_folds

MIN_PROGRESS_KIDS = 10
MIN_RISK_KIDS = 20
MODEL_VERSION = "2.0"
SUBJECTS = {"english": ("english_level_num", ENGLISH_LEVELS, "eng"),
            "math": ("math_level_num", MATH_LEVELS, "math")}
Z_INPUTS = ["z_" + c for c in MODEL_INPUTS]


def labelled_split(ml_feats: DataFrame, seed: int = 42) -> DataFrame:
    """ML features with ``signals``, ``label`` and ``is_test``, materialised.

    The split reads the features several times, so they are computed from the logs only once.
    """
    lab = cut_lineage(rules.with_risk_labels(ml_feats))
    return cut_lineage(holdout_split(lab, "kid_id", "label", 0.2, seed))


# ---------------------------------------------------------------- progress (ridge)

@dataclass
class ProgressModels:
    scaler: M.Scaler
    ridge: dict[str, M.RidgeModel]
    n_train: int

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = []
        for subj, m in self.ridge.items():
            rows += [(subj, f[2:], float(b)) for f, b in zip(m.features, m.coefficients)]
            rows.append((subj, "intercept", float(m.intercept)))
        return spark.createDataFrame(rows, "subject string, term string, value double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.coefficients(spark).write.mode("overwrite").parquet(f"{path}/coefficients")
        stats = [(c, self.scaler.means[c], self.scaler.stds[c]) for c in MODEL_INPUTS]
        spark.createDataFrame(stats, "input string, mean double, std double").write.mode(
            "overwrite").parquet(f"{path}/scaler")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ProgressModels":
        st = spark.read.parquet(f"{path}/scaler").collect()
        scaler = M.Scaler({r["input"]: r["mean"] for r in st}, {r["input"]: r["std"] for r in st})
        co = spark.read.parquet(f"{path}/coefficients").collect()
        ridge = {}
        for subj in SUBJECTS:
            terms = {r["term"]: r["value"] for r in co if r["subject"] == subj}
            ridge[subj] = M.RidgeModel(Z_INPUTS, [terms[c] for c in MODEL_INPUTS],
                                       terms["intercept"])
        return ProgressModels(scaler, ridge, -1)


def fit_progress(split: DataFrame, alpha: float = 1.0) -> ProgressModels | None:
    """One ridge per subject on the training rows' z-scores; None under 10 kids."""
    n = split.count()
    if n < MIN_PROGRESS_KIDS:
        return None
    train = split.filter(~F.col("is_test"))
    scaler = M.fit_scaler(train)
    zt = scaler.transform(train)
    ridge = {s: M.fit_ridge(zt.withColumn("_y", F.col(t).cast("double")), Z_INPUTS, "_y", alpha)
             for s, (t, _, _) in SUBJECTS.items()}
    return ProgressModels(scaler, ridge, train.count())


def progress_metrics(split: DataFrame, pm: ProgressModels) -> DataFrame:
    """Held-out RMSE and R² per subject (raw predictions), with split sizes."""
    test = pm.scaler.transform(split.filter(F.col("is_test")))
    n_train = split.filter(~F.col("is_test")).count()
    out = None
    for s, (t, _, _) in SUBJECTS.items():
        y = F.col(t).cast("double")
        sc = test.select(y.alias("y"), pm.ridge[s].predict().alias("yhat"))
        ym = sc.agg(F.avg("y")).scalar()
        r = sc.agg(F.count(F.lit(1)).alias("n"),
                   F.sum((F.col("y") - F.col("yhat")) ** 2).alias("sse"),
                   F.sum((F.col("y") - ym) ** 2).alias("sst"))
        row = r.select(
            F.lit(s).alias("subject"),
            F.rint(F.sqrt(F.col("sse") / F.col("n")) * 1000) / 1000,
            F.when(F.col("sst") > 0, F.rint((1 - F.col("sse") / F.col("sst")) * 1000) / 1000),
            F.lit(n_train).cast("bigint"), F.col("n").cast("bigint")).toDF(
            "subject", "rmse", "r2", "n_train", "n_test")
        out = row if out is None else out.unionByName(row)
    return out


def predict_progress(feats: DataFrame, pm: ProgressModels) -> DataFrame:
    """Predicted ordinal = clip(rint(current + clip(raw − current, 0, 2)), 0, 4)."""
    z = pm.scaler.transform(feats)
    cols = ["kid_id"]
    for s, (t, levels, short) in SUBJECTS.items():
        cur = F.col(t).cast("double")
        growth = F.least(F.lit(2.0), F.greatest(F.lit(0.0), pm.ridge[s].predict() - cur))
        cols.append(F.least(F.lit(4), F.greatest(F.lit(0), F.rint(cur + growth))).cast("int")
                    .alias(f"predicted_{short}_num"))
    out = z.select(*cols)
    return out.select("kid_id", "predicted_eng_num", "predicted_math_num",
                      level_name("predicted_eng_num", ENGLISH_LEVELS).alias("predicted_eng_level"),
                      level_name("predicted_math_num", MATH_LEVELS).alias("predicted_math_level"))


# ---------------------------------------------------------------- risk (forest)

@dataclass
class RiskFit:
    model: M.RiskModel | None
    report: DataFrame


def training_rows(split: DataFrame) -> DataFrame:
    return split.filter(~F.col("is_test"))


def fit_risk(split: DataFrame, seed: int = 42) -> RiskFit:
    """Forest on SMOTE-balanced training rows, with a held-out F1 report."""
    spark = split.sparkSession
    n = split.count()
    schema = ("n_train bigint, n_test bigint, positives bigint, negatives bigint, f1 double, "
              "top_feature string")
    if n < MIN_RISK_KIDS:
        return RiskFit(None, spark.createDataFrame([], schema))
    train = training_rows(split)
    balanced = cut_lineage(M.smote(train, MODEL_INPUTS, "label", 3, 5, seed))
    model = M.fit_forest(balanced, MODEL_INPUTS, "label", seed=seed)
    test = M.score_forest(model, split.filter(F.col("is_test")))
    f1 = M.binary_f1(test).select("f1").scalar()
    imp = M.forest_importances(model)
    top = max(imp, key=lambda x: (x[1], -MODEL_INPUTS.index(x[0])))[0]
    counts = split.agg(F.count_if(~F.col("is_test")).alias("n_train"),
                       F.count_if(F.col("is_test")).alias("n_test"),
                       F.count_if(F.col("label") == 1).alias("positives"),
                       F.count_if(F.col("label") == 0).alias("negatives"))
    report = counts.select(
        *[F.col(c).cast("bigint") for c in ["n_train", "n_test", "positives", "negatives"]],
        f1.alias("f1"), F.lit(top).alias("top_feature"))
    return RiskFit(model, report)


def predict_risk(feats: DataFrame, model: M.RiskModel) -> DataFrame:
    """Flag, probability (3 decimals), tier from the unrounded probability, reasons."""
    sc = M.score_forest(model, feats)
    p = F.col("p1")
    return sc.select(
        "kid_id", "english_level", "math_level", (F.col("pred") == 1).alias("at_risk"),
        (F.rint(p * 1000) / 1000).alias("risk_score"),
        F.when(p >= 0.7, "high").when(p >= 0.4, "medium").otherwise("low").alias("risk_level"),
        rules.risk_reason_expr().alias("risk_reason"))


def feature_ranking(risk: M.RiskModel | None, pm: ProgressModels | None,
                    spark: SparkSession) -> DataFrame:
    """Rank the inputs of the models that exist; with few kids one or both may not."""
    vals = {} if risk is None else {"risk": M.forest_importances(risk)}
    for s in SUBJECTS if pm is not None else ():
        vals[f"progress_{s}"] = [(c, b) for c, b in zip(MODEL_INPUTS, pm.ridge[s].coefficients)]
    return M.rank_features(vals, spark)


def cross_validate(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Per-fold and mean (fold −1) F1, precision, recall and AUC of class 1."""
    spark = labelled.sparkSession
    folds = cut_lineage(stratified_folds(labelled, "kid_id", "label", seed))
    k = folds.select("k").first()["k"]
    rows = []
    for f in range(k):
        train = folds.filter(F.col("fold") != f)
        test = folds.filter(F.col("fold") == f)
        pos = train.filter(F.col("label") == 1).count()
        data = M.smote(train, MODEL_INPUTS, "label", 5, 2, seed) if pos >= 2 else train
        model = M.fit_forest(cut_lineage(data), MODEL_INPUTS, "label", seed=seed)
        scored = M.score_forest(model, test)
        m = M.binary_f1(scored).first()
        auc = M.roc_auc(scored.withColumnRenamed("p1", "score")).first()["auc"]
        rows.append((f, float(m["f1"]), float(m["precision"]), float(m["recall"]),
                     None if auc is None else float(auc)))
    aucs = [r[4] for r in rows if r[4] is not None]
    mean = (-1, sum(r[1] for r in rows) / k, sum(r[2] for r in rows) / k,
            sum(r[3] for r in rows) / k, sum(aucs) / len(aucs) if aucs else 0.0)
    return spark.createDataFrame(rows + [mean],
                                 "fold int, f1 double, precision double, recall double, auc double")


# ---------------------------------------------------------------- scoring run

@dataclass
class ScoringResult:
    predictions: DataFrame
    items: DataFrame
    summary: DataFrame


def covered_features(ml_feats: DataFrame, kids: DataFrame, chapters: DataFrame, logs: DataFrame,
                     as_of) -> DataFrame:
    """The features of kids in active chapters that have a log by ``as_of``."""
    active = chapters.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("id").alias("chapter_id"))
    with_logs = (logs.filter(F.col("logged_at").isNotNull() & (F.col("logged_at") <= ts_lit(as_of)))
                 .select("kid_id").distinct()
                 .join(kids.select(F.col("id").alias("kid_id"), "chapter_id"), "kid_id")
                 .select("chapter_id").distinct())
    return ml_feats.join(active.join(with_logs, "chapter_id", "left_semi"), "chapter_id", "left_semi")


def load_or_fit(spark, fit_on: Callable[[], DataFrame], model_dir: str | None, retrain: bool,
                seed: int) -> tuple[ProgressModels | None, M.RiskModel | None]:
    """The saved models, or new ones where none are saved or ``retrain`` asks for them.

    ``fit_on`` gives the labelled, split features to fit on and is called only then. A model that is there but
    can't be read is an error, not a reason to fit again.
    """
    def saved(name: str) -> bool:
        if retrain or not model_dir:
            return False
        files, target = storage(spark, f"{model_dir}/{name}")
        return files.exists(target)

    progress = ProgressModels.load(spark, f"{model_dir}/progress") if saved("progress") else None
    risk = M.RiskModel.load(f"{model_dir}/risk") if saved("risk") else None
    if progress is None or risk is None:
        split = fit_on()
        n = split.count()
        if progress is None and n >= MIN_PROGRESS_KIDS:
            progress = fit_progress(split)
            if model_dir and progress is not None:
                progress.save(spark, f"{model_dir}/progress")
        if risk is None and n >= MIN_RISK_KIDS:
            risk = fit_risk(split, seed).model
            if model_dir and risk is not None:
                risk.save(f"{model_dir}/risk")
    return progress, risk


def scoring_run(kids: DataFrame, chapters: DataFrame, ml_feats: DataFrame, logs: DataFrame,
                wishlist: DataFrame, as_of, model_dir: str | None = None, retrain: bool = False,
                seed: int = 42, fit_on: Callable[[], DataFrame] | None = None) -> ScoringResult:
    """Score active kids of active chapters that have logs; train or load the models.

    ``fit_on`` gives the features of all chapters when only some are scored; by default the
    models are fitted on the scored kids. Under 10 kids the progress forecast is the heuristic, under 20 the risk output
    is the rule fallback. Returns the prediction rows to append (model_version
    2.0, stamped ``as_of``), the forecast wishlist rows and a per-chapter summary.
    """
    spark = kids.sparkSession
    split = labelled_split(covered_features(ml_feats, kids, chapters, logs, as_of), seed)
    pm, risk_model = load_or_fit(
        spark, lambda: split if fit_on is None else labelled_split(fit_on(), seed), model_dir,
        retrain, seed)
    progress = predict_progress(split, pm) if pm is not None else rules.heuristic_progress(split)
    risk = (predict_risk(split, risk_model) if risk_model is not None
            else rules.rule_risk_predictions(split))
    preds = progress.join(risk, "kid_id").select(
        "kid_id", "predicted_math_level", "predicted_eng_level", "at_risk", "risk_level",
        "risk_score", "risk_reason", F.lit(MODEL_VERSION).alias("model_version"),
        ts_lit(as_of).alias("predicted_at"))
    items = rules.forecast_resources(progress, split, wishlist, as_of)
    summary = (split.select("kid_id", "chapter_id")
               .join(preds.select("kid_id", "at_risk"), "kid_id")
               .join(items.groupBy("kid_id").agg(F.count(F.lit(1)).alias("_items")), "kid_id", "left")
               .groupBy("chapter_id")
               .agg(F.count(F.lit(1)).alias("kids_processed"),
                    F.count_if(F.col("at_risk")).alias("kids_flagged"),
                    F.coalesce(F.sum("_items"), F.lit(0)).alias("items_added")))
    return ScoringResult(preds, items, summary)
