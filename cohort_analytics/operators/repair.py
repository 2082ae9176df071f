"""Repair of the session log history: one clean row for each rating, and every row accounted for."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import ts_lit
from ..functions.levels import RATINGS

SUBJECTS = ["english", "math"]
ONE_RATING = ["session_id", "volunteer_id", "kid_id", "subject"]


@dataclass
class RepairedLogs:
    """``repaired``: the clean table; ``quarantined``: unusable rows with a ``reason``;
    ``merged``: double submissions with the ``kept_id``. Each log id is in exactly one."""

    repaired: DataFrame
    quarantined: DataFrame
    merged: DataFrame


def clean_subject(subject: Column) -> Column:
    """Lower case without spaces around it; "maths" is math."""
    word = F.lower(F.trim(subject))
    return F.when(word == "maths", "math").otherwise(word)


def repair_logs(logs: DataFrame, sessions: DataFrame, kids: DataFrame, as_of,
                stored: Callable[[DataFrame], DataFrame] = lambda df: df) -> RepairedLogs:
    """Standardise text, correct clocks, set unusable rows aside and merge double submissions.

    A time that is missing or after ``as_of`` becomes the start of the session's day. Of the
    usable rows for one session, volunteer, kid and subject the one with the lowest id stays.
    Repairing the result again changes nothing. ``stored`` may write the judged rows and read
    them back, so that the three tables share one pass over the logs.
    """
    held = sessions.select(F.col("id").alias("session_id"), "session_date")
    known = kids.select(F.col("id").alias("kid_id"), F.lit(True).alias("_kid"))
    rows = (logs.dropDuplicates(["id"])
            .withColumns({"rating": F.lower(F.trim("rating")), "subject": clean_subject(F.col("subject")),
                          "level_covered": F.nullif(F.lower(F.trim("level_covered")), F.lit(""))})
            .join(held, "session_id", "left").join(known, "kid_id", "left"))
    now = ts_lit(as_of)
    rows = rows.withColumn("logged_at", F.when(
        F.col("logged_at") <= now, F.col("logged_at")).otherwise(F.col("session_date").cast("timestamp")))
    reason = (F.when(~F.coalesce(F.col("rating").isin(RATINGS), F.lit(False)), "unknown rating")
              .when(~F.coalesce(F.col("subject").isin(SUBJECTS), F.lit(False)), "unknown subject")
              .when(F.col("session_date").isNull(), "unknown session")
              .when(F.col("_kid").isNull(), "unknown kid"))
    judged = rows.withColumn("reason", reason)
    kept = judged.filter("reason is null").groupBy(*[F.col(c).alias(f"_{c}") for c in ONE_RATING]).agg(
        F.min("id").alias("kept_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ONE_RATING]
    fates = stored(judged.join(kept, same, "left").select(*logs.columns, "reason", "kept_id"))
    usable = fates.filter("reason is null")
    return RepairedLogs(usable.filter("id <=> kept_id").select(*logs.columns),
                        fates.filter("reason is not null").select(*logs.columns, "reason"),
                        usable.filter("not id <=> kept_id").select(*logs.columns, "kept_id"))


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
REPAIRED_LOGS_SQL = """
with l as (select distinct on (id) * replace (lower(trim(rating)) as rating,
    case when lower(trim(subject)) = 'maths' then 'math' else lower(trim(subject)) end as subject,
    nullif(lower(trim(level_covered)), '') as level_covered) from session_logs),
u as (select l.*, s.session_date from l join session_events s on s.id = l.session_id
      where rating in ('struggling', 'okay', 'nailed_it') and subject in ('math', 'english')
        and kid_id in (select id from kids))
select id, session_id, volunteer_id, kid_id, rating, subject, chapter_covered, level_covered, notes,
  detected_interest, mood_flag, case when logged_at <= AS_OF then logged_at
    else session_date::timestamp at time zone 'UTC' end as logged_at
from u qualify row_number() over (partition by session_id, volunteer_id, kid_id, subject order by id) = 1
"""
