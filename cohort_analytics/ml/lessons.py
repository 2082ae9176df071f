"""How hard each lesson is, allowing for which kids took it.

A kid struggles in a lesson with the chance 1 / (1 + exp(-(a + d + s))), where a is common to
the subject, d belongs to the lesson and s to the kid. All are pulled towards zero, so there is
one best solution. Lessons are few and kids are many: each pass over the kids settles every s
where the rows are, and only sums over lessons come back for the next step of a and d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import cut_lineage
from ..functions.levels import RATINGS
from ..operators.repair import clean_subject
from ..operators.staging import distinct_logs
from .logistic import sigmoid


def lesson_tallies(logs: DataFrame) -> DataFrame:
    """(subject, kid_id, lesson, n, hard): rated logs and those rated struggling."""
    rating = F.lower(F.trim("rating"))
    rated = distinct_logs(logs.select("id", "kid_id", "subject", "rating", "chapter_covered")).select(
        clean_subject(F.col("subject")).alias("subject"), "kid_id", F.col("chapter_covered").alias("lesson"),
        rating.alias("rating"))
    return (rated.filter(F.col("subject").isin("english", "math") & F.col("rating").isin(RATINGS) & (F.col("lesson") > 0))
            .groupBy("subject", "kid_id", "lesson").agg(
                F.count("*").alias("n"), F.count_if(F.col("rating") == "struggling").alias("hard")))


def settle_kids(owner: np.ndarray, base: np.ndarray, n: np.ndarray, hard: np.ndarray, kids: int) -> np.ndarray:
    """Each kid's best s, given the rest of the evidence (``base``) of its lessons."""
    s = np.zeros(kids)
    for _ in range(200):
        p = sigmoid(base + s[owner])
        slope = np.bincount(owner, n * p - hard, kids) + s
        step = slope / (1 + np.bincount(owner, n * p * (1 - p), kids))
        s -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-10:
            break
    return s


def lesson_sums(lesson: np.ndarray, owner: np.ndarray, n: np.ndarray, hard: np.ndarray, weights: np.ndarray
                ) -> np.ndarray:
    """What some kids add to the loss, its slope and its curvature in (a, d...), joined."""
    size, kids = len(weights), int(owner.max()) + 1
    base = weights[0] + weights[1 + lesson]
    s = settle_kids(owner, base, n, hard, kids)
    evidence = base + s[owner]
    p = sigmoid(evidence)
    loss = np.sum(n * np.logaddexp(0, evidence) - hard * evidence) + np.sum(s * s) / 2
    slope = np.concatenate(([np.sum(n * p - hard)], np.bincount(lesson, n * p - hard, size - 1)))
    spread = np.zeros((kids, size))
    spread[owner, 1 + lesson] = n * p * (1 - p)
    spread[:, 0] = spread.sum(axis=1)
    total = spread.sum(axis=0)
    bend = np.diag(total)
    bend[0, 1:] = bend[1:, 0] = total[1:]
    bend -= (spread / (1 + spread[:, :1])).T @ spread
    return np.concatenate(([loss], slope, bend.ravel()))


def _pass(per_kid: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, tuple]:
    """(loss, slope, curvature) of every subject, summed over all kids."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for subject, rows in batch.groupby("subject"):
                owner = np.repeat(np.arange(len(rows)), rows["place"].map(len))
                sums = lesson_sums(np.concatenate(rows["place"].to_list()).astype(int), owner,
                                   *(np.concatenate(rows[c].to_list()).astype(float) for c in ("n", "hard")),
                                   weights[subject])
                yield pd.DataFrame({"subject": subject, "at": np.arange(len(sums)), "value": sums})

    rows = per_kid.mapInPandas(run, "subject string, at int, value double").groupBy("subject", "at").agg(
        F.sum("value").alias("value")).toPandas().sort_values("at")
    found = {}
    for subject, w in weights.items():
        sums, own = rows.loc[rows["subject"] == subject, "value"].to_numpy(), np.eye(len(w))
        found[subject] = (sums[0] + w @ w / 2, sums[1:len(w) + 1] + w, sums[len(w) + 1:].reshape(own.shape) + own)
    return found


def fit_lessons(per_kid: DataFrame, lessons: dict[str, int], rounds: int = 40) -> dict[str, np.ndarray]:
    """The best (a, d...) of each subject, by Newton steps that are halved if they overshoot."""
    weights = {s: np.zeros(1 + n) for s, n in lessons.items()}
    best: dict[str, tuple[float, np.ndarray]] = {}
    moving = set(weights)
    for _ in range(rounds):
        if not moving:
            break
        for subject, (loss, slope, bend) in _pass(per_kid, weights).items():
            if subject in best and loss > best[subject][0] + 1e-9 * abs(loss):
                weights[subject] = (weights[subject] + best[subject][1]) / 2
                continue
            best[subject] = loss, weights[subject]
            step = np.linalg.solve(bend, slope)
            weights[subject] = weights[subject] - step
            if np.abs(step).max() < 1e-5:
                moving.discard(subject)
    return weights


def lesson_difficulty(logs: DataFrame) -> DataFrame:
    """Per subject and lesson: logs, those rated struggling, their share, and the chance that a
    typical kid struggles.

    The lessons of the curriculum and the sums over them pass through the driver; kids do not.
    """
    tallies = cut_lineage(lesson_tallies(logs))
    totals = tallies.groupBy("subject", "lesson").agg(
        F.sum("n").alias("logs"), F.sum("hard").alias("struggling")).toPandas().sort_values(["subject", "lesson"])
    totals["place"] = totals.groupby("subject").cumcount()
    spark = logs.sparkSession
    schema = "subject string, lesson int, logs long, struggling long, share double, adjusted_share double"
    if totals.empty:
        return spark.createDataFrame([], schema)
    places = spark.createDataFrame(totals[["subject", "lesson", "place"]], "subject string, lesson int, place int")
    per_kid = cut_lineage(tallies.join(F.broadcast(places), ["subject", "lesson"]).groupBy("subject", "kid_id").agg(
        F.collect_list(F.struct("place", "n", "hard")).alias("x")).select(
        "subject", *(F.col(f"x.{c}").alias(c) for c in ("place", "n", "hard"))))
    weights = fit_lessons(per_kid, totals.groupby("subject").size().to_dict())
    evidence = np.array([weights[s][0] + weights[s][1 + k] for s, k in zip(totals["subject"], totals["place"], strict=True)])
    return spark.createDataFrame(totals.assign(
        share=totals["struggling"] / totals["logs"], adjusted_share=sigmoid(evidence))[
        ["subject", "lesson", "logs", "struggling", "share", "adjusted_share"]], schema)
