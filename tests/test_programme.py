"""Drive books, kid sheets, yearly results, notes, lesson difficulty and kids about to leave."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from cohort_analytics.ml import dropout, lessons
from cohort_analytics.operators import annotation, drives, progression, sheets
from cohort_analytics.plans import jobs
from cohort_analytics.sources.tables import Tables
from table_checks import AS_OF, assert_frames_match, run_sql, spark_pdf

CASES = [
    (jobs.drive_reconciliation, drives.DRIVE_BOOKS_SQL, ["drive_id"]),
    (jobs.volunteer_kid_sheets, sheets.KID_SHEETS_SQL, ["volunteer_id", "kid_id"]),
    (jobs.level_progression_rates, progression.PROGRESSION_RATES_SQL, ["subject", "level"]),
    (jobs.annual_report, progression.ANNUAL_REPORT_SQL, ["chapter_id"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    d = request.getfixturevalue(folder)
    expected = run_sql(d, sql)
    assert len(expected)
    assert_frames_match(spark_pdf(job(spark, d)), expected, key)


def test_every_gift_is_in_a_drive_or_has_a_reason(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    report = jobs.drive_reconciliation(spark, sf01, out_dir=scratch_dir)
    unplaced, repeated = (spark.read.parquet(f"{scratch_dir}/{n}") for n in ("unplaced", "repeated"))
    placed = report.agg(F.sum("gifts")).first()[0]
    assert placed + unplaced.count() == t.donations.count()
    assert unplaced.filter("reason is null or reason = ''").isEmpty() and not unplaced.isEmpty()
    assert repeated.filter("first_id >= id").isEmpty()
    one = report.filter("gifts > 0").first()
    assert jobs.drive_reconciliation(spark, sf01, one.drive_id).collect() == [one]


def test_one_volunteer_gets_the_same_sheet_alone(spark, sf01):
    everyone = jobs.volunteer_kid_sheets(spark, sf01).collect()
    who = everyone[0].volunteer_id
    alone = jobs.volunteer_kid_sheets(spark, sf01, volunteer_id=who).collect()
    assert sorted(alone, key=str) == sorted((r for r in everyone if r.volunteer_id == who), key=str)


def first_term(note: str, terms: set[str]) -> str | None:
    """The term that stands first in a note, by trying each of them."""
    part = r"[\p{L}\p{Nd}\p{M}]"
    met = []
    for term in terms:
        m = regex.search(f"(?<!{part}){regex.escape(term)}(?!{part})", note.lower())
        if m:
            met.append((m.start(), -len(term), term))
    return min(met)[2] if met else None


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_notes_are_annotated_like_by_trying_each_term(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    found = {"interest": set(), "mood": set()}
    for r in annotation.known_terms(t.kids, t.session_logs).collect():
        found[r.kind].add(r.term)
    got = {r.log_id: r for r in jobs.note_annotation(spark, t.data_dir).collect()}
    logs = {r.id: r for r in t.session_logs.collect()}
    assert set(got) == set(logs)
    read = 0
    for i, log in logs.items():
        for column, kind in (("detected_interest", "interest"), ("mood_flag", "mood")):
            stored = log[column]
            if stored is not None and stored.strip():
                assert got[i][column] == stored
            else:
                expected = first_term(log.notes or "", found[kind])
                read += expected is not None
                assert got[i][column] == expected, (log.notes, column)
    assert read or folder == "odd"


def test_terms_end_at_word_ends(spark):
    """Made-up notes: parts of words, the longer of two terms, marks, other characters, no text."""
    kids = spark.createDataFrame([(" Art, board games,board",), ("c++,,#chess",), (None,)], "interests string")
    rows = [(1, "Artful START, art!", "art"), (2, "Loves BOARD GAMES", "board games"), (3, "a board gamesman", "board"),
            (4, "uses C++ now", "c++"), (5, "c++x", None), (6, "x#chess #chess", "#chess"), (7, "art́", None),
            (8, "", None), (9, None, None), (10, "art" * 50_000 + " art", "art"), (10, "art" * 50_000 + " art", "art")]
    logs = spark.createDataFrame([(i, 1, n, " ", "calm") for i, n, _ in rows],
                                 "id long, kid_id long, notes string, detected_interest string, mood_flag string")
    once = annotation.annotate_notes(logs, kids)
    got = {r.log_id: r.detected_interest for r in once.collect()}
    # A note without a known term leaves the blank value unset.
    assert got == {i: x for i, _, x in rows} and once.count() == 10
    shouted = annotation.annotate_notes(logs.withColumn("notes", F.upper("notes")), kids)
    assert {r.log_id: r.detected_interest for r in shouted.collect()} == got


def test_lesson_difficulty_is_the_exact_solution(spark, sf01):
    """Against gradient steps on all numbers at once, kids included."""
    t = Tables(spark, sf01)
    got = lessons.lesson_difficulty(t.session_logs).toPandas().set_index(["subject", "lesson"])
    cells = lessons.lesson_tallies(t.session_logs).toPandas()
    assert got["logs"].sum() == cells["n"].sum() and set(got.index.levels[0]) == {"english", "math"}
    for subject, rows in cells.groupby("subject"):
        lesson, names = pd.factorize(rows["lesson"], sort=True)
        kid, kids = pd.factorize(rows["kid_id"])
        x = np.zeros((len(rows), 1 + len(names) + len(kids)))
        x[:, 0] = 1
        x[np.arange(len(rows)), 1 + lesson] = 1
        x[np.arange(len(rows)), 1 + len(names) + kid] = 1
        w, n, hard = np.zeros(x.shape[1]), rows["n"].to_numpy(float), rows["hard"].to_numpy(float)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (n * p - hard) + w)
        exact = 1 / (1 + np.exp(-(w[0] + w[1:1 + len(names)])))
        assert np.allclose(got.loc[subject]["adjusted_share"].loc[names], exact, rtol=1e-4)


def test_lessons_without_logs_give_no_rows(spark, sf01):
    assert lessons.lesson_difficulty(Tables(spark, sf01).session_logs.limit(0)).isEmpty()


@pytest.mark.parametrize("as_of", ["2024-12-15 12:00:00", "2025-02-05 12:00:00", "2025-04-20 23:00:00",
                                   "2025-06-01 12:00:00"])
def test_dropouts_are_foreseen_without_later_sessions(spark, data_root, as_of, scratch_dir):
    t = Tables(spark, f"{data_root}/sf0.1")
    rows = jobs.kid_dropout_forecast(spark, t.data_dir, as_of, out_dir=scratch_dir).toPandas().set_index("kid_id")
    assert spark.read.parquet(f"{scratch_dir}/model").count() == len(dropout.FEATURES)
    day = F.to_date(F.lit(as_of))
    seen = t.session_logs.join(t.session_events.select(F.col("id").alias("session_id"), "session_date"), "session_id")
    later = seen.filter((F.col("session_date") > day) & (F.col("session_date") <= F.date_add(day, 28)))
    came = {r.kid_id for r in later.select("kid_id").distinct().collect()}
    lost = ~rows.index.isin(came)
    p = rows["dropout_probability"]
    assert p.between(0, 1).all() and lost.sum() >= 50

    def area(score: pd.Series) -> float:
        ranks, n = score.rank(), lost.sum()
        return (ranks[lost].sum() - n * (n + 1) / 2) / (n * (len(lost) - n))

    assert ((p - lost) ** 2).mean() <= 1.05 * lost.mean() * (1 - lost.mean())
    assert area(p) >= area(-rows["days_seen"]) - 0.05
    before = t.session_events.filter(F.col("session_date") <= day)
    again, _ = dropout.dropout_forecast(t.kids, t.session_logs, before, as_of)
    assert np.allclose(again.toPandas().set_index("kid_id")["dropout_probability"].reindex(p.index), p)
