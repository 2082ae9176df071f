"""How likely volunteers are to miss next Sunday, learned from the Sundays before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import as_of_date, is_true, next_sunday
from ..functions.ranking import with_group_position

# Candidate weights of the programme's average against a volunteer's own record, in sessions.
WEIGHTS = [0.5, 1, 2, 3, 5, 8, 12, 20, 35, 60, 150, 1000, 1e9]


def answered_days(rsvps: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """(volunteer_id, day, n, missed): past sessions with an answer of a volunteer per day, and
    those it never confirmed. Sessions on or after the day of ``as_of`` are left out."""
    past = sessions.filter(F.col("session_date") < as_of_date(as_of)).select(
        F.col("id").alias("session_id"), F.col("session_date").alias("day"))
    answers = rsvps.join(past, "session_id").groupBy("volunteer_id", "session_id", "day").agg(
        F.max(F.coalesce(F.col("status") == "confirmed", F.lit(False))).alias("came"))
    return answers.groupBy("volunteer_id", "day").agg(
        F.count("*").alias("n"), F.count_if(~F.col("came")).alias("missed"))


def records_before(days: DataFrame) -> DataFrame:
    """Training rows as they stood: each day's outcome (n, missed) with what was known of the
    volunteer before that day (n_before, missed_before)."""
    before = Window.partitionBy("volunteer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("volunteer_id", "day", "n", "missed",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                       F.coalesce(F.sum("missed").over(before), F.lit(0)).alias("missed_before"))


def fit_weight(days: DataFrame) -> tuple[float, float]:
    """(average share missed, its weight) with the least squared error on the training rows.

    A volunteer's chance of missing is (missed + weight * average) / (sessions + weight). The
    largest weight stands for giving everyone the average, so a record that says nothing about
    later Sundays is not used. Without past answers the average is one half.
    """
    totals = days.agg(F.sum("n").alias("n"), F.sum("missed").alias("missed")).first()
    if not totals.n:
        return 0.5, WEIGHTS[-1]
    average = totals.missed / totals.n
    cells = records_before(days).groupBy("n_before", "missed_before").agg(
        F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    tried = cells.withColumn("weight", F.explode(F.array(*map(F.lit, map(float, WEIGHTS)))))
    p = (F.col("missed_before") + F.col("weight") * average) / (F.col("n_before") + F.col("weight"))
    errors = tried.groupBy("weight").agg(F.sum(
        F.col("missed") * (1 - p) ** 2 + (F.col("n") - F.col("missed")) * p ** 2).alias("error"))
    return average, errors.orderBy("error", F.desc("weight")).first().weight


def no_show_forecast(sessions: DataFrame, rsvps: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Per next-Sunday session and active volunteer of its chapter: the record, the chance of
    missing, and the place in the session's list, likeliest first."""
    days = answered_days(rsvps, sessions, as_of)
    average, weight = fit_weight(days)
    record = days.groupBy("volunteer_id").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    due = sessions.filter(F.col("session_date") == next_sunday(as_of)).select(
        F.col("id").alias("session_id"), "chapter_id")
    volunteers = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"), "chapter_id")
    rows = due.join(volunteers, "chapter_id").join(record, "volunteer_id", "left").select(
        "session_id", "volunteer_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("past_sessions"),
        F.coalesce("missed", F.lit(0)).cast("bigint").alias("missed"))
    scored = rows.withColumn("miss_probability", (F.col("missed") + weight * average)
                             / (F.col("past_sessions") + weight))
    ranked = with_group_position(scored, "session_id", [F.desc("miss_probability"), F.col("volunteer_id")], "place")
    return ranked.select("session_id", "volunteer_id", "past_sessions", "missed", "miss_probability",
                         (F.col("place") + 1).cast("int").alias("rank"))
