"""What became of kids: past risk flags and level forecasts against later sessions, and levels
that no longer rise.

Session logs are first reduced to at most one row per kid and day (or week), spread over many
tasks by that key. What is then brought together for a kid is bounded by the calendar, however
many logs it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import as_of_date, is_true, monday_of
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_name, level_ordinal
from .repair import clean_subject

OUTCOME_DAYS = 28
LEVELS = {"english": ENGLISH_LEVELS, "math": MATH_LEVELS}


def _by_subject(subject: Column, of) -> Column:
    """``of(levels)`` for the subject of each row; null for other subjects."""
    return F.when(subject == "english", of(ENGLISH_LEVELS)).when(subject == "math", of(MATH_LEVELS))


def subject_days(logs: DataFrame, sessions: DataFrame, period: Column) -> DataFrame:
    """(kid_id, subject, at, level, lesson): the highest level ordinal and lesson number above 0
    of each kid and subject per day or week, by session date. Repeated rows change nothing."""
    dated = logs.join(sessions.select(F.col("id").alias("session_id"), "session_date"), "session_id")
    subject = clean_subject(F.col("subject"))
    return (dated.withColumn("subject", subject).filter(F.col("subject").isin(list(LEVELS)))
            .groupBy("kid_id", "subject", period.alias("at"))
            .agg(F.max(_by_subject(F.col("subject"), lambda x: level_ordinal("level_covered", x, None))).alias("level"),
                 F.max(F.when(F.col("chapter_covered") > 0, F.col("chapter_covered"))).alias("lesson")))


def risk_outcomes(preds: DataFrame, logs: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Per model version and week: how many flagged kids then stayed away for four weeks.

    Only predictions whose four weeks have passed by ``as_of`` are judged, one for each kid,
    version and week.
    """
    made = F.to_date("predicted_at")
    judged = (preds.filter(F.col("at_risk").isNotNull() & (F.date_add(made, OUTCOME_DAYS) <= as_of_date(as_of)))
              .groupBy("kid_id", "model_version", monday_of(made).alias("week_start"))
              .agg(F.max(F.struct("predicted_at", "id", "at_risk")).alias("last"))
              .select("kid_id", "model_version", "week_start", F.to_date("last.predicted_at").alias("made"),
                      "last.at_risk"))
    days = (logs.select("session_id", "kid_id").distinct()
            .join(sessions.select(F.col("id").alias("session_id"), "session_date"), "session_id")
            .groupBy("kid_id").agg(F.collect_set("session_date").alias("days")))
    came = F.coalesce(F.exists("days", lambda d: (d > F.col("made")) & (
        d <= F.date_add(F.col("made"), OUTCOME_DAYS))), F.lit(False))
    lost = judged.join(days, "kid_id", "left").withColumn("lost", ~came)
    counts = lost.groupBy("model_version", "week_start").agg(
        F.count("*").alias("predictions"), F.count_if("at_risk").alias("flagged"),
        F.count_if("lost").alias("lost"), F.count_if(F.col("at_risk") & F.col("lost")).alias("flagged_lost"))
    return counts.withColumns({"precision": F.try_divide("flagged_lost", "flagged"),
                               "recall": F.try_divide("flagged_lost", "lost")})


def forecast_outcomes(preds: DataFrame, logs: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Per model version and subject: level forecasts against the levels seen in the four weeks
    after, and how often nothing had changed at all."""
    made = F.to_date("predicted_at")
    due = (preds.filter(F.date_add(made, OUTCOME_DAYS) <= as_of_date(as_of))
           .groupBy("kid_id", "model_version", "predicted_at")
           .agg(F.max_by(F.struct(F.col("predicted_eng_level").alias("english"),
                                  F.col("predicted_math_level").alias("math")), "id").alias("levels")))
    forecasts = due.select("kid_id", "model_version", made.alias("made"), F.explode(F.array(*(
        F.struct(F.lit(s).alias("subject"), level_ordinal(F.col(f"levels.{s}"), LEVELS[s], None).alias("forecast"))
        for s in LEVELS))).alias("x")).select("kid_id", "model_version", "made", "x.*").dropna(subset=["forecast"])
    seen = (subject_days(logs, sessions, F.col("session_date")).filter("level is not null")
            .groupBy("kid_id", "subject").agg(F.sort_array(F.collect_list(F.struct("at", "level"))).alias("seen")))

    def last(keep) -> Column:
        return F.try_element_at(F.filter("seen", keep), F.lit(-1))["level"]

    judged = forecasts.join(seen, ["kid_id", "subject"]).withColumns({
        "before": last(lambda x: x["at"] <= F.col("made")),
        "after": last(lambda x: (x["at"] > F.col("made")) & (x["at"] <= F.date_add(F.col("made"), OUTCOME_DAYS))),
    }).filter("before is not null and after is not null")
    return judged.groupBy("model_version", "subject").agg(
        F.count("*").alias("judged"), F.count_if(F.expr("forecast = after")).alias("exact"),
        F.count_if(F.expr("forecast > after")).alias("too_high"), F.count_if(F.expr("forecast < after")).alias("too_low"),
        F.count_if(F.expr("before = after")).alias("unchanged"))


def level_stagnation(kids: DataFrame, logs: DataFrame, sessions: DataFrame, as_of, weeks: int = 12) -> DataFrame:
    """Active kids whose highest level in a subject has not risen for ``weeks`` weeks with logs."""
    past = sessions.filter(F.col("session_date") <= as_of_date(as_of))
    active = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"), "chapter_id")
    per = (subject_days(logs.join(active, "kid_id", "left_semi"), past, monday_of(F.col("session_date")))
           .groupBy("kid_id", "subject").agg(F.max("level").alias("top"), F.sort_array(
               F.collect_list(F.struct("at", "level", "lesson"))).alias("seen")))
    reached = per.withColumn("reached_week", F.array_min(F.filter(
        "seen", lambda x: x["level"] == F.col("top"))["at"]))
    flat = reached.withColumn("weeks_flat", F.size(F.filter(
        "seen", lambda x: x["level"].isNotNull() & (x["at"] > F.col("reached_week")))).cast("bigint"))
    name = _by_subject(F.col("subject"), lambda x: level_name("top", x))
    return (flat.filter((F.col("weeks_flat") >= weeks) & (
                F.col("top") < _by_subject(F.col("subject"), lambda x: F.lit(len(x) - 1))))
            .join(active, "kid_id").select(
        "kid_id", "chapter_id", "subject", name.alias("level"), "reached_week", "weeks_flat",
        F.try_element_at(F.filter("seen", lambda x: x["lesson"].isNotNull()), F.lit(-1))["lesson"]
        .cast("int").alias("last_lesson")))


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
_TODAY = "(AS_OF at time zone 'UTC')::date"
_LEVELS = """
lv(subject, name, n) as (values ('english', 'letter', 0), ('english', 'word', 1), ('english', 'sentence', 2),
  ('english', 'story', 3), ('english', 'advanced', 4), ('math', 'pre_number', 0), ('math', 'number_recognition', 1),
  ('math', 'basic_operations', 2), ('math', 'advanced_operations', 3), ('math', 'syllabus_aligned', 4)),
lg as (select l.kid_id, case when lower(trim(l.subject)) = 'maths' then 'math' else lower(trim(l.subject)) end
         as subject, l.level_covered, l.chapter_covered, s.session_date as d
       from session_logs l join session_events s on s.id = l.session_id),
seen as (select lg.kid_id, lg.subject, lg.d, lv.n from lg join lv on lv.subject = lg.subject
         and lv.name = lg.level_covered)
"""

RISK_OUTCOMES_SQL = """
with p as (select *, (predicted_at at time zone 'UTC')::date as made from ml_predictions where at_risk is not null),
j as (select *, date_trunc('week', made)::date as week_start from p where made + 28 <= """ + _TODAY + """
      qualify row_number() over (partition by kid_id, model_version, date_trunc('week', made)
                                 order by predicted_at desc, id desc) = 1),
o as (select j.*, not exists (select 1 from session_logs l join session_events s on s.id = l.session_id
        where l.kid_id = j.kid_id and s.session_date > made and s.session_date <= made + 28) as lost from j)
select model_version, week_start, count(*) as predictions, count(*) filter (at_risk) as flagged,
  count(*) filter (lost) as lost, count(*) filter (at_risk and lost) as flagged_lost,
  count(*) filter (at_risk and lost) / nullif(count(*) filter (at_risk), 0) as precision,
  count(*) filter (at_risk and lost) / nullif(count(*) filter (lost), 0) as recall
from o group by all
"""

FORECAST_OUTCOMES_SQL = "with " + _LEVELS + """,
p as (select *, (predicted_at at time zone 'UTC')::date as made from ml_predictions
      qualify row_number() over (partition by kid_id, model_version, predicted_at order by id desc) = 1),
f as (select kid_id, model_version, made, 'english' as subject, predicted_eng_level as name from p
      union all select kid_id, model_version, made, 'math', predicted_math_level from p),
j as (select f.*, lv.n as forecast,
        (select n from seen s where s.kid_id = f.kid_id and s.subject = f.subject and s.d <= made
         order by d desc, n desc limit 1) as before,
        (select n from seen s where s.kid_id = f.kid_id and s.subject = f.subject and s.d > made
         and s.d <= made + 28 order by d desc, n desc limit 1) as after
      from f join lv on lv.subject = f.subject and lv.name = f.name where made + 28 <= """ + _TODAY + """)
select model_version, subject, count(*) as judged, count(*) filter (forecast = after) as exact,
  count(*) filter (forecast > after) as too_high, count(*) filter (forecast < after) as too_low,
  count(*) filter (before = after) as unchanged
from j where before is not null and after is not null group by all
"""

LEVEL_STAGNATION_SQL = "with " + _LEVELS + """,
w as (select kid_id, subject, date_trunc('week', d)::date as week, n from seen where d <= """ + _TODAY + """),
t as (select kid_id, subject, max(n) as top from w group by all),
r as (select t.*, (select min(week) from w where w.kid_id = t.kid_id and w.subject = t.subject and w.n = top)
        as reached_week from t),
c as (select r.*, (select count(distinct week) from w where w.kid_id = r.kid_id and w.subject = r.subject
        and week > reached_week) as weeks_flat from r),
le as (select kid_id, subject, arg_max(m, week) as last_lesson from (select kid_id, subject,
         date_trunc('week', d) as week, max(chapter_covered) as m from lg where chapter_covered > 0
         and d <= """ + _TODAY + """ group by all) group by all)
select c.kid_id, k.chapter_id, c.subject, lv.name as level, c.reached_week, c.weeks_flat, le.last_lesson
from c join kids k on k.id = c.kid_id and k.is_active join lv on lv.subject = c.subject and lv.n = c.top
left join le on le.kid_id = c.kid_id and le.subject = c.subject where weeks_flat >= 12 and top < 4
"""
