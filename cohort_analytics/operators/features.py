"""Per-kid features: the warehouse flavour (feeds the rule marts) and the ML flavour
(feeds the models), plus the scheduled-attendance and weekly-progress tables.

Both flavours de-duplicate the logs with map-side combine and compute every
per-kid measure as an aggregate (partial aggregation before the shuffle) or a
partially limited window (latest three logs), so a kid or a group of copies
holding a large share of the logs never lands in a single task. RSVPs are
aggregated per volunteer before they meet the assignments, so the assignment ×
RSVP fan-out never materialises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import (days_between, is_true, round_half_even, seconds_between,
                                ts_lit, monday_of, as_of_date)
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_ordinal, rating_num
from ..functions.ranking import with_global_position
from .staging import logs_until, recent_flag

MODEL_INPUTS = ["attendance_rate", "avg_rating", "rating_trend", "consecutive_struggles",
                "levels_per_month", "days_since_last_session", "volunteer_consistency",
                "stuck_flag"]

SECONDS_PER_MONTH = 2592000.0


def _log_order():
    return F.struct(F.col("logged_at"), F.col("id"))


def _last_three(logs: DataFrame, value: str) -> DataFrame:
    """Per kid: number of its latest three logs and min/max of ``value`` over them.

    ``row_number() <= 3`` lets Spark insert a partial group limit before the
    exchange, so even a kid with very many logs ships at most three rows per task.
    """
    w = Window.partitionBy("kid_id").orderBy(F.col("logged_at").desc(), F.col("id").desc())
    return (logs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 3)
            .groupBy("kid_id")
            .agg(F.count(F.lit(1)).alias("_n3"), F.min(value).alias("_min3"),
                 F.max(value).alias("_max3")))


def volunteer_rsvp_counts(rsvps: DataFrame) -> DataFrame:
    """Per volunteer: all RSVP rows and confirmed ones (status exactly confirmed)."""
    return (rsvps.groupBy("volunteer_id")
            .agg(F.count(F.lit(1)).alias("rsvp_total"),
                 F.count_if(F.col("status") == "confirmed").alias("rsvp_confirmed")))


def warehouse_features(kids: DataFrame, logs: DataFrame, rsvps: DataFrame,
                       assignments: DataFrame, as_of, stuck_scope: str = "kid") -> DataFrame:
    """The warehouse's per-kid feature table, one row per active kid.

    Attendance is 1 with any recent log (last 28 days); mean recent rating with
    unknown ratings as 2; recent struggling count; lesson velocity over the whole
    history; days since the last recent log rounded half up; pooled RSVP
    confirmation rate of the kid's active volunteers; stuck when the latest three
    logs share one lesson number. ``stuck_scope="global"`` reproduces the
    original SQL, which looked at the latest three logs of the whole table.
    """
    as_of_ts = ts_lit(as_of)
    kl = logs_until(logs, as_of, ["id", "kid_id", "session_id", "rating", "chapter_covered",
                                  "logged_at"])
    recent = recent_flag(as_of)
    rnum = rating_num("rating", unknown=2)
    agg = kl.groupBy("kid_id").agg(
        F.max(recent.cast("int")).alias("_any_recent"),
        F.avg(F.when(recent, rnum)).alias("_avg_recent"),
        F.count_if(recent & (F.col("rating") == "struggling")).alias("_struggles"),
        F.max(F.when(recent, F.col("logged_at"))).alias("_last_recent"),
        F.min("logged_at").alias("_first"), F.max("logged_at").alias("_last"),
        F.min("chapter_covered").alias("_min_cc"), F.max("chapter_covered").alias("_max_cc"),
    )
    if stuck_scope == "global":
        w = Window.orderBy(F.col("logged_at").desc(), F.col("id").desc())
        last3 = (kl.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 3)
                 .groupBy("kid_id").agg(F.count(F.lit(1)).alias("_n3"),
                                        F.min("chapter_covered").alias("_min3"),
                                        F.max("chapter_covered").alias("_max3")))
        stuck = last3.select("kid_id", F.when((F.col("_n3") >= 3) & (F.col("_min3") == F.col("_max3")), 1)
                             .otherwise(0).alias("_stuck"))
    else:
        last3 = _last_three(kl, "chapter_covered")
        stuck = last3.select("kid_id", F.when((F.col("_n3") == 3) & (F.col("_min3") == F.col("_max3")), 1)
                             .otherwise(0).alias("_stuck"))

    consistency = (assignments.filter(is_true(F.col("is_active")))
                   .select("kid_id", "volunteer_id")
                   .join(volunteer_rsvp_counts(rsvps), "volunteer_id", "left")
                   .groupBy("kid_id")
                   .agg(F.sum(F.coalesce("rsvp_confirmed", F.lit(0))).alias("_conf"),
                        F.sum(F.coalesce("rsvp_total", F.lit(0))).alias("_tot")))

    k = kids.filter(is_true(F.col("is_active"))).select(
        F.col("id").alias("kid_id"), "chapter_id", F.col("name").alias("kid_name"),
        F.col("english_level").alias("current_english_level"),
        F.col("math_level").alias("current_math_level"), "learning_style", "interests")

    elapsed = seconds_between(F.col("_last"), F.col("_first"))
    out = (k.join(agg, "kid_id", "left").join(stuck, "kid_id", "left")
           .join(consistency, "kid_id", "left"))
    return out.select(
        "kid_id", "chapter_id", "kid_name", "current_english_level", "current_math_level",
        level_ordinal("current_english_level", ENGLISH_LEVELS, 0).alias("english_level_num"),
        level_ordinal("current_math_level", MATH_LEVELS, 2).alias("math_level_num"),
        "learning_style", "interests",
        F.coalesce(F.col("_any_recent").cast("double"), F.lit(0.0)).alias("attendance_rate"),
        F.coalesce(F.col("_avg_recent"), F.lit(2.0)).alias("avg_rating"),
        F.coalesce(F.col("_struggles"), F.lit(0)).cast("bigint").alias("consecutive_struggles"),
        F.coalesce(
            F.when(F.col("_last") > F.col("_first"),
                   (F.col("_max_cc") - F.col("_min_cc")).cast("double")
                   / (elapsed / F.lit(SECONDS_PER_MONTH))),
            F.lit(0.5)).alias("chapters_per_month"),
        F.coalesce(F.round(days_between(as_of_ts, F.col("_last_recent")), 0).cast("int"),
                   F.lit(30)).alias("days_since_last_session"),
        F.coalesce(F.try_divide(F.col("_conf").cast("double"), F.col("_tot").cast("double")),
                   F.lit(1.0)).alias("volunteer_consistency"),
        F.coalesce(F.col("_stuck"), F.lit(0)).cast("int").alias("stuck_flag"),
    )


def _velocity(n: str, first: str, last: str, span_days: str):
    months = F.greatest(F.col(span_days) / F.lit(30.0), F.lit(0.1))
    return F.when(F.coalesce(F.col(n), F.lit(0)) < 2, F.lit(0.3)).otherwise(
        F.greatest(F.col(last) - F.col(first), F.lit(0)).cast("double") / months)


def ml_features(kids: DataFrame, logs: DataFrame, rsvps: DataFrame, assignments: DataFrame,
                as_of, chapter_id=None) -> DataFrame:
    """The model's eight inputs per active kid, rounded as the scoring job rounds them.

    attendance_rate (any recent log), avg_rating (mean recent 1/2/3, default 2),
    rating_trend (least-squares slope of recent ratings on their positions, 0 under
    three), consecutive_struggles (trailing struggling run over all history),
    levels_per_month (mean per-subject level velocity), days_since_last_session
    (whole days since the last log, 30 if none), volunteer_consistency (RSVP
    confirmation rate of the lowest-id active assignment's volunteer) and
    stuck_flag (latest three logs at one non-empty level). Rounded half to even,
    3 decimals (trend 4), before any threshold is applied.

    Every per-kid measure is an aggregate with map-side combine or a partial
    group limit, and trend positions come from a range-partitioned global order,
    so a kid holding a large share of all logs is spread over many tasks.
    """
    as_of_ts = ts_lit(as_of)
    if chapter_id is not None:
        kids = kids.filter(F.col("chapter_id") == F.lit(chapter_id))
        logs = logs.join(kids.select(F.col("id").alias("kid_id")), "kid_id", "left_semi")
    # several per-kid passes read the de-duplicated logs: this materialises them once
    kl = with_global_position(
        logs_until(logs, as_of, ["id", "kid_id", "rating", "subject", "level_covered", "logged_at"])
        .withColumn("_r", rating_num("rating", unknown=None)).drop("rating"),
        [F.col("kid_id"), F.col("logged_at"), F.col("id")], "_at")
    recent = recent_flag(as_of)
    eng = F.col("subject") == "english"
    mth = F.col("subject") == "math"
    ord_e = level_ordinal("level_covered", ENGLISH_LEVELS, 0)
    ord_m = level_ordinal("level_covered", MATH_LEVELS, 0)
    o = _log_order()
    agg = kl.groupBy("kid_id").agg(
        F.max(recent.cast("int")).alias("_any_recent"),
        F.avg(F.when(recent, F.col("_r"))).alias("_avg"),
        # trailing struggling run: from the newest log whose rating is not exactly 1 to the last
        (F.max("_at") - F.coalesce(F.max(F.when(~F.col("_r").eqNullSafe(F.lit(1)), F.col("_at"))),
                                   F.min("_at") - 1)).alias("_streak"),
        F.count_if(eng).alias("_ne"),
        F.min_by(F.when(eng, ord_e), F.when(eng, o)).alias("_fe"),
        F.max_by(F.when(eng, ord_e), F.when(eng, o)).alias("_le"),
        F.min(F.when(eng, F.col("logged_at"))).alias("_fte"),
        F.max(F.when(eng, F.col("logged_at"))).alias("_lte"),
        F.count_if(mth).alias("_nm"),
        F.min_by(F.when(mth, ord_m), F.when(mth, o)).alias("_fm"),
        F.max_by(F.when(mth, ord_m), F.when(mth, o)).alias("_lm"),
        F.min(F.when(mth, F.col("logged_at"))).alias("_ftm"),
        F.max(F.when(mth, F.col("logged_at"))).alias("_ltm"),
        F.max("logged_at").alias("_last"),
    ).withColumn("_de", days_between(F.col("_lte"), F.col("_fte"))
                 ).withColumn("_dm", days_between(F.col("_ltm"), F.col("_ftm")))

    # least-squares slope of recent ratings on their positions in log order; a shift of
    # all positions leaves it as it is, so global positions serve every kid
    rated = kl.filter(recent & F.col("_r").isNotNull()).select("kid_id", "logged_at", "id", "_r")
    placed = with_global_position(rated, [F.col("kid_id"), F.col("logged_at"), F.col("id")], "_g")
    trend = placed.groupBy("kid_id").agg(
        F.count(F.lit(1)).alias("_tn"),
        F.regr_slope(F.col("_r").cast("double"), F.col("_g").cast("double")).alias("_slope"))

    last3 = _last_three(kl.withColumn("_lvl", F.coalesce("level_covered", F.lit(""))), "_lvl")
    stuck = last3.select("kid_id", F.when((F.col("_n3") == 3) & (F.col("_min3") == F.col("_max3"))
                                          & (F.col("_min3") != ""), 1).otherwise(0).alias("_stuck"))

    first_assignment = (assignments.filter(is_true(F.col("is_active")))
                        .groupBy("kid_id").agg(F.min_by("volunteer_id", "id").alias("volunteer_id"))
                        .join(volunteer_rsvp_counts(rsvps), "volunteer_id", "left")
                        .select("kid_id", F.try_divide(F.col("rsvp_confirmed").cast("double"),
                                                       F.col("rsvp_total").cast("double"))
                                .alias("_cons")))

    k = kids.filter(is_true(F.col("is_active"))).select(
        F.col("id").alias("kid_id"), "chapter_id", "english_level", "math_level")
    slope = F.when(F.col("_tn") >= 3, F.col("_slope"))
    vel = (_velocity("_ne", "_fe", "_le", "_de") + _velocity("_nm", "_fm", "_lm", "_dm")) / 2
    out = (k.join(agg, "kid_id", "left")
           .join(trend, "kid_id", "left").join(stuck, "kid_id", "left")
           .join(first_assignment, "kid_id", "left"))
    return out.select(
        "kid_id", "chapter_id", "english_level", "math_level",
        level_ordinal("english_level", ENGLISH_LEVELS, 0).alias("english_level_num"),
        level_ordinal("math_level", MATH_LEVELS, 0).alias("math_level_num"),
        F.coalesce(F.col("_any_recent").cast("double"), F.lit(0.0)).alias("attendance_rate"),
        round_half_even(F.coalesce(F.col("_avg"), F.lit(2.0)), 3).alias("avg_rating"),
        round_half_even(F.coalesce(slope, F.lit(0.0)), 4).alias("rating_trend"),
        F.coalesce(F.col("_streak"), F.lit(0)).cast("int").alias("consecutive_struggles"),
        round_half_even(vel, 3).alias("levels_per_month"),
        F.coalesce(F.floor(days_between(as_of_ts, F.col("_last"))).cast("int"),
                   F.lit(30)).alias("days_since_last_session"),
        round_half_even(F.coalesce(F.col("_cons"), F.lit(1.0)), 3).alias("volunteer_consistency"),
        F.coalesce(F.col("_stuck"), F.lit(0)).cast("int").alias("stuck_flag"),
    )


def scheduled_attendance(kids: DataFrame, logs: DataFrame, sessions: DataFrame,
                         as_of, days: int = 28) -> DataFrame:
    """Sessions attended over sessions the kid's chapter held in the last ``days`` days.

    The window is on ``session_date`` (date of ``as_of`` minus ``days`` through the
    date of ``as_of``); a session counts as attended with any log of the kid for it.
    """
    d = as_of_date(as_of)
    held = (sessions.filter((F.col("session_date") >= F.date_sub(d, days))
                            & (F.col("session_date") <= d))
            .select(F.col("id").alias("session_id"), "chapter_id"))
    per_chapter = held.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("sessions_held"))
    k = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"),
                                                        "chapter_id")
    attended = (logs.select("kid_id", "session_id").join(held, "session_id")
                .join(k, ["kid_id", "chapter_id"], "left_semi")
                .groupBy("kid_id").agg(F.count_distinct("session_id").alias("sessions_attended")))
    out = k.join(per_chapter, "chapter_id", "left").join(attended, "kid_id", "left")
    return out.select(
        "kid_id",
        F.coalesce("sessions_held", F.lit(0)).cast("bigint").alias("sessions_held"),
        F.coalesce("sessions_attended", F.lit(0)).cast("bigint").alias("sessions_attended"),
        F.try_divide(F.coalesce("sessions_attended", F.lit(0)).cast("double"),
                     F.col("sessions_held").cast("double")).alias("attendance_rate"))


def weekly_progress(kids: DataFrame, logs: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """The declared per-kid, per-week progress table, filled from the logs.

    Weeks start Monday and come from the session date of each log. Every active
    kid gets every week from its chapter's first session on or before ``as_of``
    through the week of ``as_of``; weeks without logs carry nulls and zeros.
    """
    d = as_of_date(as_of)
    ses = sessions.filter(F.col("session_date") <= d).select(
        F.col("id").alias("session_id"), "chapter_id", "session_date")
    kl = (logs_until(logs, as_of, ["id", "kid_id", "session_id", "rating", "subject",
                                   "chapter_covered", "logged_at"], by_kid=False)
          .join(sessions.select(F.col("id").alias("session_id"), "session_date"), "session_id")
          .withColumn("week_start", monday_of(F.col("session_date"))))
    rnum = rating_num("rating", unknown=None)
    m = F.col("subject") == "math"
    e = F.col("subject") == "english"
    per_week = kl.groupBy("kid_id", "week_start").agg(
        F.max(F.when(m, F.col("chapter_covered"))).alias("math_chapter"),
        F.max(F.when(e, F.col("chapter_covered"))).alias("english_chapter"),
        F.avg(F.when(m, rnum)).alias("avg_rating_math"),
        F.avg(F.when(e, rnum)).alias("avg_rating_english"),
        F.count_distinct("session_id").alias("sessions_attended"))
    chapter_weeks = (ses.withColumn("week_start", monday_of(F.col("session_date")))
                     .groupBy("chapter_id", "week_start")
                     .agg(F.count(F.lit(1)).alias("sessions_total")))
    first_week = ses.groupBy("chapter_id").agg(F.min("session_date").alias("_first"))
    k = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"), "chapter_id")
    grid = (k.join(first_week, "chapter_id")
            .select("kid_id", "chapter_id", F.explode(F.sequence(
                monday_of(F.col("_first")), monday_of(d), F.expr("INTERVAL 7 DAYS")))
                .alias("week_start")))
    out = (grid.join(per_week, ["kid_id", "week_start"], "left")
           .join(chapter_weeks, ["chapter_id", "week_start"], "left"))
    return out.select(
        "kid_id", "week_start", F.col("math_chapter").cast("int"),
        F.col("english_chapter").cast("int"), "avg_rating_math", "avg_rating_english",
        F.coalesce("sessions_attended", F.lit(0)).cast("bigint").alias("sessions_attended"),
        F.coalesce("sessions_total", F.lit(0)).cast("bigint").alias("sessions_total"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# feature tables contain; tests compare the Spark jobs against it. AS_OF is
# replaced by a UTC timestamp literal.
WAREHOUSE_KID_FEATURES_SQL = """
with logs as (
  select distinct on (id) id, kid_id, session_id, rating, chapter_covered, logged_at,
         logged_at >= AS_OF - interval 28 day as recent
  from session_logs where logged_at is not null and logged_at <= AS_OF
), agg as (
  select kid_id,
    max(case when recent then 1 else 0 end) as any_recent,
    avg(case when recent then case rating when 'struggling' then 1 when 'okay' then 2
        when 'nailed_it' then 3 else 2 end end) as avg_recent,
    count(*) filter (where recent and rating = 'struggling') as struggles,
    max(logged_at) filter (where recent) as last_recent,
    min(logged_at) as first_ts, max(logged_at) as last_ts,
    min(chapter_covered) as min_cc, max(chapter_covered) as max_cc
  from logs group by kid_id
), last3 as (
  select kid_id, count(*) as n3, min(chapter_covered) as mn, max(chapter_covered) as mx
  from (select *, row_number() over (partition by kid_id order by logged_at desc, id desc) as rn
        from logs) where rn <= 3 group by kid_id
), vol as (
  select volunteer_id, count(*) as tot, count(*) filter (where status = 'confirmed') as conf
  from session_rsvps group by volunteer_id
), cons as (
  select a.kid_id, sum(coalesce(conf, 0)) as conf, sum(coalesce(tot, 0)) as tot
  from volunteer_kid_assignments a left join vol using (volunteer_id)
  where a.is_active group by a.kid_id
)
select k.id as kid_id, k.chapter_id, k.name as kid_name,
  k.english_level as current_english_level, k.math_level as current_math_level,
  case k.english_level when 'letter' then 0 when 'word' then 1 when 'sentence' then 2
    when 'story' then 3 when 'advanced' then 4 else 0 end as english_level_num,
  case k.math_level when 'pre_number' then 0 when 'number_recognition' then 1
    when 'basic_operations' then 2 when 'advanced_operations' then 3
    when 'syllabus_aligned' then 4 else 2 end as math_level_num,
  k.learning_style, k.interests,
  coalesce(a.any_recent, 0)::double as attendance_rate,
  coalesce(a.avg_recent, 2.0)::double as avg_rating,
  coalesce(a.struggles, 0)::bigint as consecutive_struggles,
  case when a.last_ts > a.first_ts then (a.max_cc - a.min_cc)::double
       / ((epoch_us(a.last_ts) - epoch_us(a.first_ts)) / 1e6 / 2592000.0) else 0.5 end
    as chapters_per_month,
  coalesce(floor((epoch_us(AS_OF) - epoch_us(a.last_recent)) / 86400e6 + 0.5)::int, 30)
    as days_since_last_session,
  coalesce(c.conf::double / nullif(c.tot, 0), 1.0) as volunteer_consistency,
  case when l.n3 = 3 and l.mn = l.mx then 1 else 0 end as stuck_flag
from kids k
left join agg a on a.kid_id = k.id
left join last3 l on l.kid_id = k.id
left join cons c on c.kid_id = k.id
where k.is_active
"""

ML_KID_FEATURES_SQL = """
with logs as (
  select distinct on (id) id, kid_id, session_id, rating, subject, level_covered, logged_at,
    case rating when 'struggling' then 1 when 'okay' then 2 when 'nailed_it' then 3 end as r,
    logged_at >= AS_OF - interval 28 day as recent
  from session_logs where logged_at is not null and logged_at <= AS_OF
), l2 as (
  select *, recent and r is not null as tr,
    row_number() over (partition by kid_id order by logged_at desc, id desc) as rn_desc,
    case when subject = 'english' then case level_covered when 'letter' then 0 when 'word' then 1
      when 'sentence' then 2 when 'story' then 3 when 'advanced' then 4 else 0 end
      when subject = 'math' then case level_covered when 'pre_number' then 0
      when 'number_recognition' then 1 when 'basic_operations' then 2
      when 'advanced_operations' then 3 when 'syllabus_aligned' then 4 else 0 end end as lvl
  from logs
), l3 as (
  select *, case when tr then row_number() over (partition by kid_id, tr order by logged_at, id) - 1
    end as x from l2
), agg as (
  select kid_id,
    max(case when recent then 1 else 0 end) as any_recent,
    avg(r) filter (where recent) as avg_r,
    count(*) filter (where tr) as n, sum(x) filter (where tr) as sx,
    sum(x * x) filter (where tr) as sxx, sum(r) filter (where tr) as sy,
    sum(x * r) filter (where tr) as sxy,
    coalesce(min(rn_desc) filter (where r is distinct from 1) - 1, count(*)) as streak,
    max(logged_at) as last_ts
  from l3 group by kid_id
), sub as (
  select kid_id, subject, count(*) as n,
    max(case when rn_a = 1 then lvl end) as first_lvl, max(case when rn_d = 1 then lvl end) as last_lvl,
    (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 86400e6 as span_days
  from (select *, row_number() over (partition by kid_id, subject order by logged_at, id) as rn_a,
          row_number() over (partition by kid_id, subject order by logged_at desc, id desc) as rn_d
        from l2 where subject in ('english', 'math'))
  group by kid_id, subject
), vel as (
  select k.id as kid_id,
    (coalesce(max(case when s.subject = 'english' then
        case when s.n < 2 then 0.3 else greatest(s.last_lvl - s.first_lvl, 0)
          / greatest(s.span_days / 30.0, 0.1) end end), 0.3)
     + coalesce(max(case when s.subject = 'math' then
        case when s.n < 2 then 0.3 else greatest(s.last_lvl - s.first_lvl, 0)
          / greatest(s.span_days / 30.0, 0.1) end end), 0.3)) / 2 as v
  from kids k left join sub s on s.kid_id = k.id group by k.id
), last3 as (
  select kid_id, count(*) as n3, min(coalesce(level_covered, '')) as mn,
    max(coalesce(level_covered, '')) as mx
  from l2 where rn_desc <= 3 group by kid_id
), vol as (
  select volunteer_id, count(*) as tot, count(*) filter (where status = 'confirmed') as conf
  from session_rsvps group by volunteer_id
), first_a as (
  select kid_id, volunteer_id from (
    select *, row_number() over (partition by kid_id order by id) as rn
    from volunteer_kid_assignments where is_active) where rn = 1
), cons as (
  select f.kid_id, v.conf::double / v.tot as c from first_a f left join vol v using (volunteer_id)
)
select k.id as kid_id, k.chapter_id, k.english_level, k.math_level,
  case k.english_level when 'letter' then 0 when 'word' then 1 when 'sentence' then 2
    when 'story' then 3 when 'advanced' then 4 else 0 end as english_level_num,
  case k.math_level when 'pre_number' then 0 when 'number_recognition' then 1
    when 'basic_operations' then 2 when 'advanced_operations' then 3
    when 'syllabus_aligned' then 4 else 0 end as math_level_num,
  coalesce(a.any_recent, 0)::double as attendance_rate,
  round_even(coalesce(a.avg_r, 2.0), 3) as avg_rating,
  round_even(case when a.n >= 3 and (a.n * a.sxx - a.sx * a.sx) <> 0
    then (a.n * a.sxy - a.sx * a.sy)::double / (a.n * a.sxx - a.sx * a.sx) else 0.0 end, 4)
    as rating_trend,
  coalesce(a.streak, 0)::int as consecutive_struggles,
  round_even(v.v, 3) as levels_per_month,
  coalesce(floor((epoch_us(AS_OF) - epoch_us(a.last_ts)) / 86400e6)::int, 30)
    as days_since_last_session,
  round_even(coalesce(c.c, 1.0), 3) as volunteer_consistency,
  case when l.n3 = 3 and l.mn = l.mx and l.mn <> '' then 1 else 0 end as stuck_flag
from kids k
left join agg a on a.kid_id = k.id
left join vel v on v.kid_id = k.id
left join last3 l on l.kid_id = k.id
left join cons c on c.kid_id = k.id
where k.is_active
"""


def kid_level_ordinals(kids: DataFrame) -> DataFrame:
    """Every kid's level ordinals (exact match, unknown 0) and display labels."""
    from ..functions.levels import level_label, level_name
    e = level_ordinal("english_level", ENGLISH_LEVELS, 0)
    m = level_ordinal("math_level", MATH_LEVELS, 0)
    return kids.select(F.col("id").alias("kid_id"), e.alias("english_num"), m.alias("math_num")) \
        .select("kid_id", "english_num", "math_num",
                level_label(level_name("english_num", ENGLISH_LEVELS)).alias("english_label"),
                level_label(level_name("math_num", MATH_LEVELS)).alias("math_label"))


FLAVOR_MEASURES = ["attendance_rate", "avg_rating", "consecutive_struggles",
                   "days_since_last_session", "volunteer_consistency", "stuck_flag",
                   "math_level_num"]


def feature_flavor_diff(ml: DataFrame, wh: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Per kid and shared measure, where the ML and warehouse pipelines disagree."""
    a = ml.select("kid_id", *[F.col(c).cast("double").alias(f"m_{c}") for c in FLAVOR_MEASURES])
    b = wh.select("kid_id", *[F.col(c).cast("double").alias(f"w_{c}") for c in FLAVOR_MEASURES])
    j = a.join(b, "kid_id")
    long = j.select("kid_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"m_{c}").alias("ml_value"),
                 F.col(f"w_{c}").alias("warehouse_value")) for c in FLAVOR_MEASURES])).alias("r")
    ).select("kid_id", "r.*")
    x, y = F.col("ml_value"), F.col("warehouse_value")
    differs = (F.abs(x - y) > tol) | (x.isNull() != y.isNull())
    return long.filter(F.coalesce(differs, F.lit(False)))

KID_LEVEL_ORDINALS_SQL = """
with o as (select id as kid_id,
  coalesce(list_position(['letter','word','sentence','story','advanced'], english_level) - 1, 0)::int as english_num,
  coalesce(list_position(['pre_number','number_recognition','basic_operations','advanced_operations',
    'syllabus_aligned'], math_level) - 1, 0)::int as math_num from kids)
select kid_id, english_num, math_num,
  ['Letter','Word','Sentence','Story','Advanced'][english_num + 1] as english_label,
  ['Pre number','Number recognition','Basic operations','Advanced operations',
   'Syllabus aligned'][math_num + 1] as math_label
from o
"""

SCHEDULED_ATTENDANCE_SQL = """
with held as (select id as session_id, chapter_id from session_events
              where session_date >= (AS_OF at time zone 'UTC')::date - 28
                and session_date <= (AS_OF at time zone 'UTC')::date),
per_ch as (select chapter_id, count(*) as n from held group by chapter_id),
att as (select k.id as kid_id, count(distinct l.session_id) as a
        from kids k join session_logs l on l.kid_id = k.id
        join held h on h.session_id = l.session_id and h.chapter_id = k.chapter_id
        where k.is_active group by k.id)
select k.id as kid_id, coalesce(p.n, 0)::bigint as sessions_held,
  coalesce(a.a, 0)::bigint as sessions_attended,
  coalesce(a.a, 0)::double / nullif(coalesce(p.n, 0), 0) as attendance_rate
from kids k left join per_ch p on p.chapter_id = k.chapter_id left join att a on a.kid_id = k.id
where k.is_active
"""

WEEKLY_PROGRESS_SQL = """
with logs as (select distinct on (id) * from session_logs
              where logged_at is not null and logged_at <= AS_OF),
ses as (select * from session_events where session_date <= (AS_OF at time zone 'UTC')::date),
lw as (select l.*, date_trunc('week', s.session_date)::date as week_start
       from logs l join session_events s on s.id = l.session_id),
per as (select kid_id, week_start,
  max(chapter_covered) filter (where subject = 'math') as math_chapter,
  max(chapter_covered) filter (where subject = 'english') as english_chapter,
  avg(case rating when 'struggling' then 1 when 'okay' then 2 when 'nailed_it' then 3 end)
    filter (where subject = 'math') as avg_rating_math,
  avg(case rating when 'struggling' then 1 when 'okay' then 2 when 'nailed_it' then 3 end)
    filter (where subject = 'english') as avg_rating_english,
  count(distinct session_id) as sessions_attended
  from lw group by kid_id, week_start),
cw as (select chapter_id, date_trunc('week', session_date)::date as week_start, count(*) as n
       from ses group by 1, 2),
fw as (select chapter_id, min(session_date) as f from ses group by chapter_id),
grid as (select k.id as kid_id, k.chapter_id, w::date as week_start
  from kids k join fw on fw.chapter_id = k.chapter_id,
  generate_series(date_trunc('week', fw.f), date_trunc('week', (AS_OF at time zone 'UTC')::date),
                  interval 7 day) t(w)
  where k.is_active)
select g.kid_id, g.week_start, p.math_chapter::int as math_chapter,
  p.english_chapter::int as english_chapter, p.avg_rating_math, p.avg_rating_english,
  coalesce(p.sessions_attended, 0)::bigint as sessions_attended,
  coalesce(cw.n, 0)::bigint as sessions_total
from grid g left join per p on p.kid_id = g.kid_id and p.week_start = g.week_start
left join cw on cw.chapter_id = g.chapter_id and cw.week_start = g.week_start
"""

# Reference SQL over CTEs ``mf`` (ML features) and ``wf`` (warehouse features).
FEATURE_FLAVOR_DIFF_SQL = """
, j as (select m.kid_id,
  m.attendance_rate::double as m1, w.attendance_rate::double as w1,
  m.avg_rating::double as m2, w.avg_rating::double as w2,
  m.consecutive_struggles::double as m3, w.consecutive_struggles::double as w3,
  m.days_since_last_session::double as m4, w.days_since_last_session::double as w4,
  m.volunteer_consistency::double as m5, w.volunteer_consistency::double as w5,
  m.stuck_flag::double as m6, w.stuck_flag::double as w6,
  m.math_level_num::double as m7, w.math_level_num::double as w7
  from mf m join wf w on w.kid_id = m.kid_id),
l as (select kid_id, 'attendance_rate' as measure, m1 as ml_value, w1 as warehouse_value from j
  union all select kid_id, 'avg_rating', m2, w2 from j
  union all select kid_id, 'consecutive_struggles', m3, w3 from j
  union all select kid_id, 'days_since_last_session', m4, w4 from j
  union all select kid_id, 'volunteer_consistency', m5, w5 from j
  union all select kid_id, 'stuck_flag', m6, w6 from j
  union all select kid_id, 'math_level_num', m7, w7 from j)
select * from l where abs(ml_value - warehouse_value) > 1e-9
  or ((ml_value is null) <> (warehouse_value is null))
"""
