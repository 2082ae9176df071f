"""Staging: clean, typed views of the raw tables that every later job starts from.

The warehouse's three staging views (kids, logs, RSVPs) plus the log clean-up
both feature pipelines share: repeated deliveries of a log (same id) count once,
logs without a time or stamped after the reporting time are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import RECENT_DAYS, is_true, ts_lit
from ..functions.levels import rating_num


def stage_kids(kids: DataFrame) -> DataFrame:
    """Active kids with warehouse column names."""
    return (kids.filter(is_true(F.col("is_active")))
            .select(F.col("id").alias("kid_id"), "chapter_id",
                    F.col("name").alias("kid_name"), "age",
                    F.col("english_level").alias("current_english_level"),
                    F.col("math_level").alias("current_math_level"),
                    "learning_style", "interests", "unlock_note", "enrolled_date"))


def stage_logs(logs: DataFrame) -> DataFrame:
    """Logs with a time; ``rating_num`` 1/2/3, anything unknown counting as 2."""
    return (logs.filter(F.col("logged_at").isNotNull())
            .select(F.col("id").alias("log_id"), "kid_id", "volunteer_id", "session_id",
                    "subject", "chapter_covered", "rating",
                    rating_num("rating", unknown=2).alias("rating_num"), "notes", "logged_at"))


def stage_rsvps(rsvps: DataFrame) -> DataFrame:
    """RSVPs with ``confirmed_flag`` 1 for confirmed, else 0 (null too)."""
    return rsvps.select(
        F.col("id").alias("rsvp_id"), "session_id", "volunteer_id", "status",
        F.when(F.col("status") == "confirmed", 1).otherwise(0).alias("confirmed_flag"),
        "responded_at")


def logs_until(logs: DataFrame, as_of, columns: list[str] | None = None,
               by_kid: bool = True) -> DataFrame:
    """Logs known at ``as_of``: a time, not after ``as_of``, each id once.

    Copies share every value, so removing them per ``(kid_id, id)`` equals a
    de-duplication on ``id``; it runs with map-side combine, so even a group of
    copies holding a large share of the rows is collapsed before the shuffle.
    """
    cols = columns or ["id", "kid_id", "session_id", "volunteer_id", "rating", "subject",
                       "chapter_covered", "level_covered", "logged_at"]
    df = logs.select(*cols).filter(
        F.col("logged_at").isNotNull() & (F.col("logged_at") <= ts_lit(as_of)))
    if by_kid:
        return df.dropDuplicates(["kid_id", "id"])
    return df.dropDuplicates(["id"])


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Every stored log once (rows equal in id are copies)."""
    return logs.dropDuplicates(["id"])


def recent_flag(as_of, days: int = RECENT_DAYS):
    """True for logs at or after ``as_of`` minus ``days`` days."""
    return F.col("logged_at") >= ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
