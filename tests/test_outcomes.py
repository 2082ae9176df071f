"""Cover for next Sunday, donors, repaired logs, and what became of flags and forecasts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohort_analytics.ml import no_shows
from cohort_analytics.operators import cover, donors, outcomes, repair, reports
from cohort_analytics.plans import jobs
from cohort_analytics.sources.tables import Tables
from table_checks import AS_OF, assert_frames_match, run_sql, spark_pdf

CASES = [
    (jobs.compliance_scores, reports.COMPLIANCE_SCORES_SQL, ["month", "category"]),
    (jobs.donor_impact_statements, donors.DONOR_STATEMENTS_SQL, ["donor_key"]),
    (jobs.log_history_repair, repair.REPAIRED_LOGS_SQL, ["id"]),
    (jobs.risk_outcome_backtest, outcomes.RISK_OUTCOMES_SQL, ["model_version", "week_start"]),
    (jobs.progress_forecast_backtest, outcomes.FORECAST_OUTCOMES_SQL, ["model_version", "subject"]),
    (jobs.level_stagnation, outcomes.LEVEL_STAGNATION_SQL, ["kid_id", "subject"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    d = request.getfixturevalue(folder)
    expected = run_sql(d, sql)
    assert len(expected)
    assert_frames_match(spark_pdf(job(spark, d)), expected, key)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("as_of", [AS_OF, "2025-03-05 12:00:00"])
def test_backups_share_kids_out_evenly(spark, request, folder, as_of, scratch_dir):
    t = Tables(spark, request.getfixturevalue(folder))
    rows = jobs.backup_assignment_run(spark, t.data_dir, as_of, out_dir=scratch_dir).collect()
    sunday = spark.sql(f"SELECT next_day('{as_of[:10]}', 'SUN')").first()[0]
    sessions = {r.id: r.chapter_id for r in t.session_events.collect() if r.session_date == sunday}
    newest = {}
    for r in sorted(t.session_rsvps.collect(), key=lambda r: r.id):
        newest[r.session_id, r.volunteer_id] = r.status
    chapter = {r.id: r.chapter_id for r in t.users.collect() if r.role == "volunteer" and r.is_active}
    kids = {r.id: r.chapter_id for r in t.kids.collect() if r.is_active}
    linked = {(r.volunteer_id, r.kid_id) for r in t.volunteer_kid_assignments.collect() if r.is_active}
    given = defaultdict(dict)
    for r in rows:
        assert r.kid_id not in given[r.session_id]
        given[r.session_id][r.kid_id] = r
    assert rows and set(given) <= set(sessions)
    for s, c in sessions.items():
        free = {v for v, at in chapter.items() if at == c and newest.get((s, v)) == "confirmed"}
        load = Counter({v: sum(kids.get(k) == c for w, k in linked if w == v) for v in free})
        covered = {k for v, k in linked if v in free}
        assert set(given[s]) == {k for k, at in kids.items() if at == c} - covered
        backups = Counter(r.backup_volunteer_id for r in given[s].values())
        assert all(r.available_volunteers == len(free) for r in given[s].values())
        if free:
            assert set(backups) <= free
            load.update(backups)
            assert max([load[v] for v in backups], default=0) <= min(load.values()) + 1
        else:
            assert set(backups) <= {None}
    outbox = spark.read.parquet(f"{scratch_dir}/outbox").collect()
    coordinators = [r for r in t.users.collect() if r.role == "coordinator" and r.is_active]
    assert sorted((m.ref_session_id, m.coordinator_id, m.kid_count) for m in outbox) == sorted(
        (s, u.id, len(given[s])) for s in given if given[s] for u in coordinators if u.chapter_id == sessions[s])


def test_kids_go_to_the_least_loaded_first(spark):
    """Loads 0, 2 and 5 with seven kids: the first two end at five and four, the third gets none."""
    sessions = spark.createDataFrame([(1, 9, "2025-07-06")], "id long, chapter_id long, session_date string").withColumn(
        "session_date", F.to_date("session_date"))
    users = spark.createDataFrame([(v, "volunteer", True, 9, "") for v in (1, 2, 3)],
                                  "id long, role string, is_active boolean, chapter_id long, email string")
    rsvps = spark.createDataFrame([(v, 1, v, "confirmed") for v in (1, 2, 3)],
                                  "id long, session_id long, volunteer_id long, status string")
    kids = spark.createDataFrame([(k, 9, True) for k in range(14)], "id long, chapter_id long, is_active boolean")
    links = spark.createDataFrame([(2, k, True) for k in (0, 1)] + [(3, k, True) for k in range(2, 7)],
                                  "volunteer_id long, kid_id long, is_active boolean")
    plan = cover.backup_assignments(sessions, rsvps, users, kids, links, AS_OF)
    got = Counter(r.backup_volunteer_id for r in plan.proposals.collect())
    assert (got[1], got[2], got[3]) == (5, 2, 0)


def test_chains_of_gifts_end_in_one_donor(spark, scratch_dir, sf01):
    """Made-up gifts: account 1, then a shared e-mail, then another account, and loners."""
    gifts = spark.createDataFrame(
        [(5, 1, None), (6, 1, " Ann@x.org"), (7, None, "ann@X.org "), (8, 2, "ANN@x.org"), (9, 2, "b@x.org"),
         (10, None, "b@x.org"), (11, None, ""), (12, None, None), (13, 3, "")],
        "id long, donor_id long, donor_email string")
    found = {r.donation_id: r.donor_key for r in donors.donor_members(gifts).collect()}
    assert found == {5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 10: 5, 11: 11, 12: 12, 13: 13}
    rows = jobs.donor_impact_statements(spark, sf01, out_dir=scratch_dir)
    members = spark.read.parquet(f"{scratch_dir}/members")
    ids = Tables(spark, sf01).donations.select("id")
    assert sorted(members.select("donation_id").collect()) == sorted(ids.collect())
    assert rows.agg(F.sum("gifts")).first()[0] == ids.count()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_repair_accounts_for_every_log_and_settles(spark, request, folder, scratch_dir):
    t = Tables(spark, request.getfixturevalue(folder))
    jobs.log_history_repair(spark, t.data_dir, out_dir=scratch_dir)
    kept, out, merged = (spark.read.parquet(f"{scratch_dir}/{n}") for n in ("repaired", "quarantined", "merged"))
    ids = [r.id for x in (kept, out, merged) for r in x.select("id").collect()]
    assert sorted(ids) == sorted(r.id for r in t.session_logs.select("id").distinct().collect())
    assert out.filter("reason is null").isEmpty() and not out.isEmpty() and not merged.isEmpty()
    assert merged.join(kept.select(F.col("id").alias("kept_id")), "kept_id", "left_anti").isEmpty()
    again = repair.repair_logs(kept, t.session_events, t.kids, AS_OF)
    assert again.quarantined.isEmpty() and again.merged.isEmpty()
    assert again.repaired.subtract(kept).count() == 0 and kept.count() == again.repaired.count()


def test_repair_judges_the_logs_in_one_pass(spark):
    """All three tables come from the stored rows; logs without a volunteer are kept too."""
    logs = spark.createDataFrame(
        [(1, 7, None, 3, "okay", "maths", "a"), (2, 7, None, 3, "Okay", "math", "a"), (3, 7, 5, 3, "okay", "math", "a"),
         (4, 7, 5, 3, "bad", "math", "a")],
        "id long, session_id long, volunteer_id long, kid_id long, rating string, subject string, level_covered string"
    ).withColumn("logged_at", F.lit("2025-01-01").cast("timestamp"))
    sessions = spark.createDataFrame([(7, "2025-01-01")], "id long, session_date string").withColumn(
        "session_date", F.to_date("session_date"))
    stored = []

    def store(rows):
        stored.append(spark.createDataFrame(rows.collect(), rows.schema))
        return stored[-1]

    found = repair.repair_logs(logs, sessions, spark.createDataFrame([(3,)], "id long"), AS_OF, store)
    assert len(stored) == 1
    assert sorted(r.id for r in found.repaired.collect()) == [1, 3]
    assert [(r.id, r.kept_id) for r in found.merged.collect()] == [(2, 1)]
    assert [(r.id, r.reason) for r in found.quarantined.collect()] == [(4, "unknown rating")]


def test_no_show_forecast_beats_the_average_without_later_answers(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    for as_of in ("2025-02-05 09:00:00", "2025-05-14 09:00:00"):
        rows = no_shows.no_show_forecast(t.session_events, t.session_rsvps, t.users, as_of).persist()
        day = F.to_date(F.lit(as_of))
        later = t.session_events.filter(F.col("session_date") >= day).select(F.col("id").alias("session_id"))
        # Turning every later answer round must not move any probability.
        turned = t.session_rsvps.join(later.withColumn("later", F.lit(True)), "session_id", "left").withColumn(
            "status", F.when(F.col("later") & (F.col("status") == "confirmed"), "declined").when(
                F.col("later"), "confirmed").otherwise(F.col("status")))
        assert no_shows.no_show_forecast(t.session_events, turned, t.users, as_of).subtract(rows).count() == 0
        past = no_shows.answered_days(t.session_rsvps, t.session_events, as_of).agg(
            F.sum("missed") / F.sum("n")).first()[0]
        outcome = t.session_rsvps.groupBy("session_id", "volunteer_id").agg(
            (~F.max(F.coalesce(F.col("status") == "confirmed", F.lit(False)))).cast("int").alias("y"))
        error = rows.join(outcome, ["session_id", "volunteer_id"]).agg(
            F.count("*").alias("n"), F.avg((F.col("miss_probability") - F.col("y")) ** 2).alias("ours"),
            F.avg((F.lit(past) - F.col("y")) ** 2).alias("average")).first()
        assert error.n >= 100 and error.ours <= 1.1 * error.average
        known = rows.filter("past_sessions >= 10").groupBy(
            F.when(F.col("missed") > 0.5 * F.col("past_sessions"), "often").when(
                F.col("missed") < 0.2 * F.col("past_sessions"), "rarely").alias("who")).agg(F.avg("miss_probability"))
        means = dict(map(tuple, known.collect()))
        if {"often", "rarely"} <= set(means):
            assert means["often"] > means["rarely"]
        ranks = rows.collect()
        for s in {r.session_id for r in ranks}:
            listed = sorted((r for r in ranks if r.session_id == s), key=lambda r: (-r.miss_probability, r.volunteer_id))
            assert [r.rank for r in listed] == list(range(1, len(listed) + 1))
            assert all(0 <= r.miss_probability <= 1 for r in listed)


def test_training_rows_know_only_earlier_days(spark):
    days = spark.createDataFrame([(1, "2025-01-05", 1, 1), (1, "2025-01-12", 2, 0), (1, "2025-01-19", 1, 1)],
                                 "volunteer_id long, day string, n long, missed long")
    rows = {r.day: (r.n_before, r.missed_before) for r in no_shows.records_before(days).collect()}
    assert rows == {"2025-01-05": (0, 0), "2025-01-12": (1, 1), "2025-01-19": (3, 1)}
