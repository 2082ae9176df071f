"""What a volunteer reads before a session: their own kids, one line each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import is_true, ts_lit


def kid_sheets(users: DataFrame, kids: DataFrame, assignments: DataFrame, logs: DataFrame,
               preds: DataFrame, as_of, volunteer_id=None) -> DataFrame:
    """Active volunteers and their active kids, with levels, tips, last rating and lessons, and
    the latest forecast and risk known at ``as_of``.

    The newest log and forecast are found by aggregation, which keeps one candidate per kid
    and task, so a kid with a long history is not gathered anywhere.
    """
    volunteers = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"))
    if volunteer_id is not None:
        volunteers = volunteers.filter(F.col("volunteer_id") == F.lit(volunteer_id))
    active = kids.filter(is_true(F.col("is_active"))).select(
        F.col("id").alias("kid_id"), F.col("name").alias("kid_name"), "english_level", "math_level",
        "learning_style", "unlock_note")
    pairs = (assignments.filter(is_true(F.col("is_active"))).select("volunteer_id", "kid_id").distinct()
             .join(volunteers, "volunteer_id", "left_semi"))
    if volunteer_id is not None:  # the histories of other kids are not needed
        own = pairs.select("kid_id")
        logs, preds = (x.join(own, "kid_id", "left_semi") for x in (logs, preds))

    def newest(value: str, subject: str) -> Column:
        counts = (F.col("subject") == subject) & (F.col(value) > 0)
        return F.max(F.when(counts, F.struct("logged_at", "id", value)))[value]

    last = logs.filter(F.col("logged_at") <= ts_lit(as_of)).groupBy("kid_id").agg(
        F.max(F.struct("logged_at", "id", "rating"))["rating"].alias("last_rating"),
        newest("chapter_covered", "english").alias("english_lesson"),
        newest("chapter_covered", "math").alias("math_lesson"))
    told = ["predicted_eng_level", "predicted_math_level", "risk_level", "risk_reason"]
    forecast = preds.filter(F.col("predicted_at") <= ts_lit(as_of)).groupBy("kid_id").agg(
        F.max(F.struct("predicted_at", "id", *told)).alias("p")).select("kid_id", *(f"p.{c}" for c in told))
    return (pairs.join(active, "kid_id").join(last, "kid_id", "left").join(forecast, "kid_id", "left")
            .select("volunteer_id", "kid_id", "kid_name", "english_level", "math_level", "learning_style",
                    "unlock_note", "last_rating", "english_lesson", "math_lesson", *told))


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
KID_SHEETS_SQL = """
with lg as (select * from session_logs where logged_at <= AS_OF),
r as (select kid_id, rating from lg qualify row_number() over (partition by kid_id order by logged_at desc, id desc) = 1),
ls as (select kid_id, subject, chapter_covered from lg where subject in ('english', 'math') and chapter_covered > 0
       qualify row_number() over (partition by kid_id, subject order by logged_at desc, id desc) = 1),
p as (select * from ml_predictions where predicted_at <= AS_OF
      qualify row_number() over (partition by kid_id order by predicted_at desc, id desc) = 1)
select distinct a.volunteer_id, k.id as kid_id, k.name as kid_name, k.english_level, k.math_level,
  k.learning_style, k.unlock_note, r.rating as last_rating, e.chapter_covered as english_lesson,
  m.chapter_covered as math_lesson, p.predicted_eng_level, p.predicted_math_level, p.risk_level, p.risk_reason
from volunteer_kid_assignments a join users u on u.id = a.volunteer_id and u.role = 'volunteer' and u.is_active
join kids k on k.id = a.kid_id and k.is_active left join r on r.kid_id = k.id
left join ls e on e.kid_id = k.id and e.subject = 'english' left join ls m on m.kid_id = k.id and m.subject = 'math'
left join p on p.kid_id = k.id where a.is_active
"""
