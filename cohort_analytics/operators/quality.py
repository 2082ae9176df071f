"""Data-quality checks: the source database's declared constraints, the warehouse's
schema tests and the double-submission report.

Every check returns ``(table, column, check, failures)`` rows. Not-null, domain
and length checks of one table run as a single aggregation pass (``count_if``
per rule); uniqueness is a grouped count; references are anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.levels import (ENGLISH_LEVELS, MATH_LEVELS, RATINGS, RISK_LEVELS, ROLES,
                                RSVP_STATUSES, WISHLIST_STATUSES)
from .staging import stage_kids, stage_logs

# Declared constraints of the source tables.
REQUIRED = {
    "chapters": ["id", "name", "city"],
    "users": ["id", "full_name", "email", "role"],
    "kids": ["id", "name", "age", "chapter_id"],
    "volunteer_kid_assignments": ["id", "volunteer_id", "kid_id"],
    "session_events": ["id", "chapter_id", "session_date"],
    "session_rsvps": ["id", "session_id", "volunteer_id"],
    "session_logs": ["id", "session_id", "volunteer_id", "kid_id", "rating", "subject",
                     "chapter_covered"],
    "ml_predictions": ["id", "kid_id"],
    "fund_drives": ["id", "chapter_id", "title", "goal_amount", "start_date", "end_date"],
    "wishlist_items": ["id", "item_name", "amount_needed"],
    "donations": ["id", "amount"],
}
UNIQUE = {t: ["id"] for t in REQUIRED} | {"users": ["id", "email"]}
# (table, column) -> referenced table (by id)
FOREIGN_KEYS = {
    ("users", "chapter_id"): "chapters", ("kids", "chapter_id"): "chapters",
    ("session_events", "chapter_id"): "chapters", ("fund_drives", "chapter_id"): "chapters",
    ("volunteer_kid_assignments", "volunteer_id"): "users",
    ("volunteer_kid_assignments", "kid_id"): "kids",
    ("session_rsvps", "session_id"): "session_events", ("session_rsvps", "volunteer_id"): "users",
    ("session_logs", "session_id"): "session_events", ("session_logs", "volunteer_id"): "users",
    ("session_logs", "kid_id"): "kids", ("ml_predictions", "kid_id"): "kids",
    ("wishlist_items", "kid_id"): "kids", ("wishlist_items", "fund_drive_id"): "fund_drives",
    ("wishlist_items", "used_in_session"): "session_events",
    ("donations", "donor_id"): "users", ("donations", "wishlist_item_id"): "wishlist_items",
    ("donations", "fund_drive_id"): "fund_drives",
}
ACCEPTED = {
    ("users", "role"): ROLES, ("session_logs", "rating"): RATINGS,
    ("session_rsvps", "status"): RSVP_STATUSES, ("wishlist_items", "status"): WISHLIST_STATUSES,
    ("ml_predictions", "risk_level"): RISK_LEVELS, ("kids", "math_level"): MATH_LEVELS,
    ("kids", "english_level"): ENGLISH_LEVELS,
}
MAX_LENGTH = {
    ("chapters", "name"): 100, ("chapters", "city"): 100, ("chapters", "state"): 100,
    ("kids", "name"): 100, ("users", "full_name"): 150, ("users", "email"): 200,
    ("users", "phone"): 20, ("session_logs", "subject"): 50, ("session_logs", "level_covered"): 50,
    ("ml_predictions", "predicted_math_level"): 50, ("ml_predictions", "predicted_eng_level"): 50,
    ("ml_predictions", "risk_reason"): 255, ("ml_predictions", "model_version"): 20,
    ("wishlist_items", "item_name"): 200, ("fund_drives", "title"): 200,
    ("session_events", "start_time"): 10, ("session_events", "end_time"): 10,
}


def _rows(table: str, pairs: list[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    """One aggregation pass over ``df`` for many (column, check, failing-predicate) rules."""
    agg = df.agg(*[F.count_if(pred).alias(f"_{i}") for i, (_, _, pred) in enumerate(pairs)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.lit(k).alias("check"),
                 F.col(f"_{i}").cast("bigint").alias("failures"))
        for i, (c, k, _) in enumerate(pairs)])).alias("r")).select("r.*")


def check_unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """Rows whose non-null value occurs more than once (every copy counts)."""
    dup = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1))
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table"), F.lit(col).alias("column"), F.lit("unique").alias("check"),
        "failures")


def check_foreign_key(df: DataFrame, table: str, col: str, ref: DataFrame) -> DataFrame:
    """Non-null references whose value is absent from the referenced ids."""
    missing = (df.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull())
               .join(ref.select(F.col("id").alias("_k")), "_k", "left_anti"))
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table"), F.lit(col).alias("column"),
        F.lit("foreign_key").alias("check"), "failures")


def foreign_key_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Dangling references, one anti-join per referenced table.

    All columns that point at the same table are stacked as (table, column,
    value) rows and checked against its ids in a single join, instead of one join
    per column.
    """
    out = []
    for ref in sorted({r for r in FOREIGN_KEYS.values()}):
        if ref not in tables:
            continue
        stacked = None
        for (t, c), r in FOREIGN_KEYS.items():
            if r != ref or t not in tables:
                continue
            part = tables[t].select(F.lit(t).alias("table"), F.lit(c).alias("column"),
                                    F.col(c).alias("_k")).filter(F.col("_k").isNotNull())
            stacked = part if stacked is None else stacked.unionByName(part)
        if stacked is None:
            continue
        missing = stacked.join(tables[ref].select(F.col("id").alias("_k")), "_k", "left_anti")
        out.append(missing.groupBy("table", "column").agg(
            F.lit("foreign_key").alias("check"), F.count(F.lit(1)).cast("bigint").alias("failures")))
    return out


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, check, failing predicate) of the checks that look at one row at a time."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in REQUIRED.get(table, [])]
    rules += [(c, "accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(*vals))
              for (t, c), vals in ACCEPTED.items() if t == table]
    rules += [(c, "max_length", F.length(F.col(c)) > n)
              for (t, c), n in MAX_LENGTH.items() if t == table]
    return rules


def single_pass_checks(df: DataFrame, table: str) -> DataFrame:
    """Not-null, accepted-values and max-length checks of one table in one pass."""
    return _rows(table, row_rules(table), df)


def check_constraints(tables: dict[str, DataFrame], failing_rows_dir: str | None = None
                      ) -> DataFrame:
    """Every declared-constraint violation across the domain tables, failures > 0 only.

    With ``failing_rows_dir`` the offending rows are also written there, one Parquet folder
    per table, with the ``column`` and ``check`` each row fails (a row can fail several).
    """
    parts = []
    for t, df in tables.items():
        if t not in REQUIRED:
            continue
        parts.append(single_pass_checks(df, t))
        parts += [check_unique(df, t, c) for c in UNIQUE.get(t, [])]
    parts += foreign_key_checks(tables)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.filter(F.col("failures") > 0)
    if failing_rows_dir:
        write_failing_rows(tables, failing_rows_dir)
    return out


def write_failing_rows(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write the rows behind every check, one folder per table."""
    for t, df in tables.items():
        if t not in REQUIRED:
            continue
        fails = F.filter(F.array(*(F.when(pred, F.struct(F.lit(c).alias("column"), F.lit(k).alias("check")))
                                   for c, k, pred in row_rules(t))), lambda x: x.isNotNull())
        bad = df.withColumn("_fails", F.explode(fails)).select("_fails.*", *df.columns)
        parts = [bad]
        for c in UNIQUE.get(t, []):
            dup = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("n")).filter("n > 1")
            parts.append(df.join(dup.select(c), c, "left_semi").select(
                F.lit(c).alias("column"), F.lit("unique").alias("check"), *df.columns))
        for (owner, c), ref in FOREIGN_KEYS.items():
            if owner == t and ref in tables:
                parts.append(df.filter(F.col(c).isNotNull()).join(
                    tables[ref].select(F.col("id").alias(c)), c, "left_anti").select(
                    F.lit(c).alias("column"), F.lit("foreign_key").alias("check"), *df.columns))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        rows.write.mode("overwrite").parquet(f"{out_dir}/{t}")


def warehouse_schema_tests(logs: DataFrame, kids: DataFrame, features: DataFrame,
                           mart: DataFrame) -> DataFrame:
    """The warehouse's 16 schema tests with failure counts (zeros kept)."""
    sl = stage_logs(logs)
    sk = stage_kids(kids)
    parts = [
        check_unique(sl, "staged_logs", "log_id"),
        _rows("staged_logs", [("log_id", "not_null", F.col("log_id").isNull()),
                              ("rating_num", "not_null", F.col("rating_num").isNull()),
                              ("rating_num", "accepted_values",
                               F.col("rating_num").isNotNull() & ~F.col("rating_num").isin(1, 2, 3))],
              sl),
        check_unique(sk, "staged_kids", "kid_id"),
        _rows("staged_kids", [("kid_id", "not_null", F.col("kid_id").isNull())], sk),
        check_unique(features, "kid_features", "kid_id"),
        _rows("kid_features", [
            ("kid_id", "not_null", F.col("kid_id").isNull()),
            ("attendance_rate", "not_null", F.col("attendance_rate").isNull()),
            ("avg_rating", "not_null", F.col("avg_rating").isNull()),
            ("current_english_level", "not_null", F.col("current_english_level").isNull()),
            ("current_math_level", "not_null", F.col("current_math_level").isNull()),
            ("current_english_level", "accepted_values",
             F.col("current_english_level").isNotNull()
             & ~F.col("current_english_level").isin(*ENGLISH_LEVELS)),
            ("current_math_level", "accepted_values",
             F.col("current_math_level").isNotNull()
             & ~F.col("current_math_level").isin(*MATH_LEVELS))], features),
        check_unique(mart, "at_risk_mart", "kid_id"),
        _rows("at_risk_mart", [("kid_id", "not_null", F.col("kid_id").isNull())], mart),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("table").alias("relation"), "column",
                      F.col("check").alias("test"), "failures")


def duplicate_log_report(logs: DataFrame) -> DataFrame:
    """Stored logs sharing (session, volunteer, kid, subject) under different ids."""
    lg = logs.select("id", "session_id", "volunteer_id", "kid_id", "subject", "rating").distinct()
    g = lg.groupBy("session_id", "volunteer_id", "kid_id", "subject").agg(
        F.count_distinct("id").alias("n_logs"), F.min("id").alias("first_log_id"),
        F.count_distinct("rating").alias("_nr"))
    return g.filter(F.col("n_logs") > 1).select(
        "session_id", "volunteer_id", "kid_id", "subject", F.col("n_logs").cast("bigint"),
        (F.col("n_logs") - 1).cast("bigint").alias("surplus"), "first_log_id",
        (F.col("_nr") > 1).alias("ratings_differ"))


# Reference SQL (DuckDB, tables as views) for the double-submission report.
DUPLICATE_LOG_REPORT_SQL = """
with logs as (select distinct id, session_id, volunteer_id, kid_id, subject, rating from session_logs)
select session_id, volunteer_id, kid_id, subject, count(distinct id)::bigint as n_logs,
  (count(distinct id) - 1)::bigint as surplus, min(id) as first_log_id,
  count(distinct rating) > 1 as ratings_differ
from logs group by session_id, volunteer_id, kid_id, subject having count(distinct id) > 1
"""

# Reference SQL for the 16 schema tests, given CTEs ``wf`` (features) and ``mart``.
WAREHOUSE_SCHEMA_TESTS_SQL = """
, sl as (select id as log_id, case rating when 'struggling' then 1 when 'okay' then 2
           when 'nailed_it' then 3 else 2 end as rating_num from session_logs
         where logged_at is not null),
sk as (select id as kid_id from kids where is_active)
select 'staged_logs' as relation, 'log_id' as column, 'unique' as test,
  coalesce((select sum(n) from (select count(*) as n from sl where log_id is not null
    group by log_id having count(*) > 1)), 0)::bigint as failures
union all select 'staged_logs', 'log_id', 'not_null', count(*) filter (where log_id is null) from sl
union all select 'staged_logs', 'rating_num', 'not_null', count(*) filter (where rating_num is null) from sl
union all select 'staged_logs', 'rating_num', 'accepted_values',
  count(*) filter (where rating_num not in (1, 2, 3)) from sl
union all select 'staged_kids', 'kid_id', 'unique', coalesce((select sum(n) from (select count(*) as n
  from sk where kid_id is not null group by kid_id having count(*) > 1)), 0) from (select 1)
union all select 'staged_kids', 'kid_id', 'not_null', count(*) filter (where kid_id is null) from sk
union all select 'kid_features', 'kid_id', 'unique', coalesce((select sum(n) from (select count(*) as n
  from wf where kid_id is not null group by kid_id having count(*) > 1)), 0) from (select 1)
union all select 'kid_features', 'kid_id', 'not_null', count(*) filter (where kid_id is null) from wf
union all select 'kid_features', 'attendance_rate', 'not_null',
  count(*) filter (where attendance_rate is null) from wf
union all select 'kid_features', 'avg_rating', 'not_null', count(*) filter (where avg_rating is null) from wf
union all select 'kid_features', 'current_english_level', 'not_null',
  count(*) filter (where current_english_level is null) from wf
union all select 'kid_features', 'current_math_level', 'not_null',
  count(*) filter (where current_math_level is null) from wf
union all select 'kid_features', 'current_english_level', 'accepted_values',
  count(*) filter (where current_english_level not in ('letter','word','sentence','story','advanced')) from wf
union all select 'kid_features', 'current_math_level', 'accepted_values',
  count(*) filter (where current_math_level not in ('pre_number','number_recognition',
    'basic_operations','advanced_operations','syllabus_aligned')) from wf
union all select 'at_risk_mart', 'kid_id', 'unique', coalesce((select sum(n) from (select count(*) as n
  from mart where kid_id is not null group by kid_id having count(*) > 1)), 0) from (select 1)
union all select 'at_risk_mart', 'kid_id', 'not_null', count(*) filter (where kid_id is null) from mart
"""


def _constraint_sql() -> str:
    """Reference SQL (DuckDB) for every declared-constraint check, built from the
    same declarations the Spark job uses."""
    parts = []
    for t, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"select '{t}' as \"table\", '{c}' as \"column\", 'not_null' as \"check\", "
                         f"count(*) filter (where {c} is null) as failures from {t}")
    for t, cols in UNIQUE.items():
        for c in cols:
            parts.append(f"select '{t}', '{c}', 'unique', coalesce((select sum(n) from (select "
                         f"count(*) as n from {t} where {c} is not null group by {c} "
                         f"having count(*) > 1)), 0)")
    for (t, c), ref in FOREIGN_KEYS.items():
        parts.append(f"select '{t}', '{c}', 'foreign_key', count(*) from {t} x where x.{c} is not "
                     f"null and not exists (select 1 from {ref} r where r.id = x.{c})")
    for (t, c), vals in ACCEPTED.items():
        lst = ", ".join(f"'{v}'" for v in vals)
        parts.append(f"select '{t}', '{c}', 'accepted_values', count(*) filter (where {c} is not "
                     f"null and {c} not in ({lst})) from {t}")
    for (t, c), n in MAX_LENGTH.items():
        parts.append(f"select '{t}', '{c}', 'max_length', count(*) filter (where length({c}) > {n}) "
                     f"from {t}")
    body = "\nunion all ".join(parts)
    return ('select "table", "column", "check", failures::bigint as failures from (\n'
            + body + '\n) where failures > 0')


CONSTRAINT_CHECKS_SQL = _constraint_sql()


def _clock_minutes(col):
    """Minutes after midnight of a time written as 'H:MM', 'HH:MM' or 'H:MM AM/PM'
    (case and spaces ignored); null when the text is not a time."""
    t = F.upper(F.regexp_replace(F.trim(col), r"\s+", " "))
    m = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})(?: ?(AM|PM))?$", 0)
    h = F.regexp_extract(t, r"^(\d{1,2}):", 1).cast("int")
    mi = F.regexp_extract(t, r":(\d{2})", 1).cast("int")
    ap = F.regexp_extract(t, r"(AM|PM)$", 1)
    hour = (F.when(ap == "AM", F.when(h == 12, 0).otherwise(h))
            .when(ap == "PM", F.when(h == 12, 12).otherwise(h + 12)).otherwise(h))
    ok = (m != "") & (mi < 60) & F.when(ap == "", h < 24).otherwise((h >= 1) & (h <= 12))
    return F.when(ok, hour * 60 + mi)


def session_schedule(sessions: DataFrame) -> DataFrame:
    """Sessions with start and end times normalised to 24-hour 'HH:MM', the
    duration in minutes, and whether the chapter has another session on that date.

    Times are stored as free text ('09:00', '9:00', '10:00 AM'); unparsable or
    missing times stay null. Duplicates are counted with a grouped aggregate.
    """
    s = sessions.select("id", "chapter_id", "session_date", "start_time", "end_time")
    start = _clock_minutes(F.col("start_time"))
    end = _clock_minutes(F.col("end_time"))
    fmt = lambda m: F.when(m.isNotNull(), F.format_string("%02d:%02d", F.floor(m / 60).cast("int"),
                                                          (m % 60).cast("int")))
    per_day = s.groupBy("chapter_id", "session_date").agg(F.count(F.lit(1)).alias("_n"))
    return (s.join(per_day, ["chapter_id", "session_date"])
            .select(F.col("id").alias("session_id"), "chapter_id", "session_date",
                    fmt(start).alias("start_hhmm"), fmt(end).alias("end_hhmm"),
                    (end - start).cast("int").alias("duration_minutes"),
                    (F.col("_n") > 1).alias("duplicate_date")))


def email_collisions(users: DataFrame) -> DataFrame:
    """Users whose e-mail equals another user's after trimming spaces and
    lower-casing: exact-match uniqueness misses these hidden duplicates."""
    norm = F.lower(F.trim(F.col("email")))
    u = users.filter(F.col("email").isNotNull()).select("id", "email", norm.alias("normalized"))
    groups = u.groupBy("normalized").agg(F.count(F.lit(1)).alias("accounts"),
                                         F.min("id").alias("first_user_id"))
    return (u.join(groups.filter(F.col("accounts") > 1), "normalized")
            .select(F.col("id").alias("user_id"), "email", "normalized",
                    F.col("accounts").cast("bigint"), "first_user_id"))


SESSION_SCHEDULE_SQL = """
with s as (select id, chapter_id, session_date, start_time, end_time,
  regexp_replace(upper(trim(start_time)), '\\s+', ' ', 'g') as st,
  regexp_replace(upper(trim(end_time)), '\\s+', ' ', 'g') as et from session_events),
p as (select *,
  case when regexp_full_match(st, '\\d{1,2}:\\d{2}( ?(AM|PM))?') then
    case when st like '%AM' then (case when split_part(st, ':', 1)::int = 12 then 0
                                       else split_part(st, ':', 1)::int end)
         when st like '%PM' then (case when split_part(st, ':', 1)::int = 12 then 12
                                       else split_part(st, ':', 1)::int + 12 end)
         else split_part(st, ':', 1)::int end * 60 + substr(split_part(st, ':', 2), 1, 2)::int
  end as s_raw,
  case when regexp_full_match(et, '\\d{1,2}:\\d{2}( ?(AM|PM))?') then
    case when et like '%AM' then (case when split_part(et, ':', 1)::int = 12 then 0
                                       else split_part(et, ':', 1)::int end)
         when et like '%PM' then (case when split_part(et, ':', 1)::int = 12 then 12
                                       else split_part(et, ':', 1)::int + 12 end)
         else split_part(et, ':', 1)::int end * 60 + substr(split_part(et, ':', 2), 1, 2)::int
  end as e_raw,
  case when regexp_full_match(st, '\\d{1,2}:\\d{2}') then split_part(st, ':', 1)::int < 24
       when regexp_full_match(st, '\\d{1,2}:\\d{2} ?(AM|PM)') then split_part(st, ':', 1)::int between 1 and 12
  end and substr(split_part(st, ':', 2), 1, 2)::int < 60 as s_ok,
  case when regexp_full_match(et, '\\d{1,2}:\\d{2}') then split_part(et, ':', 1)::int < 24
       when regexp_full_match(et, '\\d{1,2}:\\d{2} ?(AM|PM)') then split_part(et, ':', 1)::int between 1 and 12
  end and substr(split_part(et, ':', 2), 1, 2)::int < 60 as e_ok
  from s),
q as (select *, case when s_ok then s_raw end as sm, case when e_ok then e_raw end as em from p)
select id as session_id, chapter_id, session_date,
  case when sm is not null then lpad((sm // 60)::varchar, 2, '0') || ':' || lpad((sm % 60)::varchar, 2, '0') end
    as start_hhmm,
  case when em is not null then lpad((em // 60)::varchar, 2, '0') || ':' || lpad((em % 60)::varchar, 2, '0') end
    as end_hhmm,
  (em - sm)::int as duration_minutes,
  count(*) over (partition by chapter_id, session_date) > 1 as duplicate_date
from q
"""

EMAIL_COLLISIONS_SQL = """
with u as (select id, email, lower(trim(email)) as normalized from users where email is not null),
g as (select normalized, count(*) as accounts, min(id) as first_user_id from u group by 1
      having count(*) > 1)
select u.id as user_id, u.email, u.normalized, g.accounts::bigint as accounts, g.first_user_id
from u join g using (normalized)
"""
