"""Reads over the appended prediction history: the current prediction per kid and
everything built on it (rankings, risk flags, level journeys, dashboard counts).

Prediction history grows with every scoring run, so readers never count raw
history rows; they take each kid's newest prediction known at ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import is_true, round_half_up_int, ts_lit
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_name, level_ordinal
from ..functions.ranking import with_global_position

PREDICTION_COLUMNS = ["kid_id", "id", "predicted_math_level", "predicted_eng_level", "at_risk",
                      "risk_level", "risk_score", "risk_reason", "model_version", "predicted_at"]


def latest_predictions(preds: DataFrame, as_of) -> DataFrame:
    """Each kid's newest prediction at ``as_of`` (greatest predicted_at, then id).

    ``row_number() == 1`` is planned with a partial per-kid limit before the
    shuffle, so a kid with a long history ships one row per task.
    """
    w = Window.partitionBy("kid_id").orderBy(F.col("predicted_at").desc(), F.col("id").desc())
    return (preds.filter(F.col("predicted_at") <= ts_lit(as_of))
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*PREDICTION_COLUMNS))


def kids_by_risk_flag(kids: DataFrame, preds: DataFrame, at_risk: bool = True) -> DataFrame:
    """Kids (active or not) with any prediction carrying the given flag."""
    hits = preds.filter(F.col("at_risk") == F.lit(at_risk)).select("kid_id")
    return (kids.select(F.col("id").alias("kid_id"), "name", "chapter_id", "is_active")
            .join(hits, "kid_id", "left_semi"))


def level_journey(kids: DataFrame, latest: DataFrame) -> DataFrame:
    """Five steps per subject per kid: past, current, predicted (above current) or future."""
    k = kids.select(F.col("id").alias("kid_id"), "english_level", "math_level")
    j = k.join(latest.select("kid_id", "predicted_eng_level", "predicted_math_level"),
               "kid_id", "left")
    subjects = F.array(
        F.struct(F.lit("english").alias("subject"),
                 level_ordinal("english_level", ENGLISH_LEVELS, 0).alias("cur"),
                 level_ordinal("predicted_eng_level", ENGLISH_LEVELS, None).alias("pred")),
        F.struct(F.lit("math").alias("subject"),
                 level_ordinal("math_level", MATH_LEVELS, 0).alias("cur"),
                 level_ordinal("predicted_math_level", MATH_LEVELS, None).alias("pred")))
    s = j.select("kid_id", F.explode(subjects).alias("s")).select("kid_id", "s.*")
    steps = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("step"))
    step, cur, pred = F.col("step"), F.col("cur"), F.col("pred")
    state = (F.when(step < cur, "past").when(step == cur, "current")
             .when((step == pred) & (pred > cur), "predicted").otherwise("future"))
    name = F.when(F.col("subject") == "english", level_name(step, ENGLISH_LEVELS)).otherwise(
        level_name(step, MATH_LEVELS))
    return steps.select("kid_id", "subject", step.cast("int").alias("step"), name.alias("level"),
                        state.alias("state"), (step * 100.0 / 4).alias("pct"))


def underperforming_kids(kids: DataFrame, logs: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Kids whose last rating was struggling, or high risk without a nailed last session."""
    last = (logs.filter(F.col("logged_at").isNotNull() & (F.col("logged_at") <= ts_lit(as_of)))
            .groupBy("kid_id")
            .agg(F.max_by("rating", F.struct("logged_at", "id")).alias("last_rating")))
    j = (kids.select(F.col("id").alias("kid_id")).join(last, "kid_id", "left")
         .join(latest.select("kid_id", "risk_level"), "kid_id", "left"))
    flag = ((F.col("last_rating") == "struggling")
            | ((F.col("risk_level") == "high") & ~F.col("last_rating").eqNullSafe("nailed_it")))
    return j.select("kid_id", "last_rating", "risk_level", is_true(flag).alias("flag"))


DEFAULT_RANKING_REASON = "Pattern flagged by model"


def at_risk_ranking(latest: DataFrame, kids: DataFrame) -> DataFrame:
    """Flagged kids ranked by risk score (null as 0) descending, then kid id."""
    flagged = (latest.filter(is_true(F.col("at_risk")))
               .join(kids.select(F.col("id").alias("kid_id"), F.col("name").alias("kid_name")),
                     "kid_id", "left")
               .withColumn("_score", F.coalesce("risk_score", F.lit(0.0))))
    ranked = with_global_position(flagged, [F.col("_score").desc(), F.col("kid_id").asc()], "rank")
    return ranked.select(
        "rank", "kid_id", "kid_name", round_half_up_int(F.col("_score") * 100).alias("risk_pct"),
        F.col("risk_level").alias("tier"),
        F.coalesce("risk_reason", F.lit(DEFAULT_RANKING_REASON)).alias("reason"))


def risk_distribution(kids: DataFrame, latest: DataFrame) -> DataFrame:
    """Active kids by current tier, plus flagged, churn-risk and on-track counts."""
    j = (kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"))
         .join(latest, "kid_id", "left"))
    lvl = F.col("risk_level")
    return j.agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(lvl == "high").alias("high"),
        F.count_if(lvl == "medium").alias("medium"),
        F.count_if(~F.coalesce(lvl.isin("high", "medium"), F.lit(False))).alias("low"),
        F.count_if(is_true(F.col("at_risk"))).alias("flagged"),
        F.count_if(F.col("risk_score") > 0.5).alias("churn_risk"),
        F.count_if(lvl == "low").alias("on_track"))


def advancement_forecast(kids: DataFrame, latest: DataFrame) -> DataFrame:
    """Active kids predicted above a known current level, per subject; high+medium as no progress."""
    j = (kids.filter(is_true(F.col("is_active")))
         .select(F.col("id").alias("kid_id"), "english_level", "math_level")
         .join(latest, "kid_id"))
    ce = level_ordinal("english_level", ENGLISH_LEVELS, None)
    pe = level_ordinal("predicted_eng_level", ENGLISH_LEVELS, None)
    cm = level_ordinal("math_level", MATH_LEVELS, None)
    pm = level_ordinal("predicted_math_level", MATH_LEVELS, None)
    agg = j.agg(F.count(F.lit(1)).alias("total"),
                F.count_if(pe > ce).alias("english_advance"),
                F.count_if(pm > cm).alias("math_advance"),
                F.count_if(F.col("risk_level").isin("high", "medium")).alias("no_progress"))
    rows = agg.select("total", F.explode(F.array(
        F.struct(F.lit("english_advance").alias("measure"), F.col("english_advance").alias("count")),
        F.struct(F.lit("math_advance").alias("measure"), F.col("math_advance").alias("count")),
        F.struct(F.lit("no_progress").alias("measure"), F.col("no_progress").alias("count")),
    )).alias("m"))
    return rows.select(
        "m.measure", F.col("m.count").cast("bigint").alias("count"),
        F.col("total").cast("bigint").alias("total"),
        F.coalesce(round_half_up_int(F.try_divide(F.col("m.count") * 100.0, F.col("total"))),
                   F.lit(0)).alias("pct"))


def chapter_summary(chapters: DataFrame, kids: DataFrame, users: DataFrame,
                    latest: DataFrame) -> DataFrame:
    """Per active chapter: active kids, active volunteers, flagged kids (any activity)."""
    ak = (kids.filter(is_true(F.col("is_active"))).groupBy("chapter_id")
          .agg(F.count(F.lit(1)).alias("active_kids")))
    av = (users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active")))
          .groupBy("chapter_id").agg(F.count(F.lit(1)).alias("active_volunteers")))
    ar = (latest.filter(is_true(F.col("at_risk"))).select("kid_id")
          .join(kids.select(F.col("id").alias("kid_id"), "chapter_id"), "kid_id")
          .groupBy("chapter_id").agg(F.count_distinct("kid_id").alias("at_risk_kids")))
    c = chapters.filter(is_true(F.col("is_active"))).select(
        F.col("id").alias("chapter_id"), "name", "city")
    out = c.join(ak, "chapter_id", "left").join(av, "chapter_id", "left").join(
        ar, "chapter_id", "left")
    return out.select("chapter_id", "name", "city",
                      *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x)
                        for x in ["active_kids", "active_volunteers", "at_risk_kids"]])


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
LATEST_PREDICTIONS_SQL = """
select kid_id, id, predicted_math_level, predicted_eng_level, at_risk, risk_level, risk_score,
  risk_reason, model_version, predicted_at
from (select *, row_number() over (partition by kid_id order by predicted_at desc, id desc) as rn
      from ml_predictions where predicted_at <= AS_OF) where rn = 1
"""

LATEST_CTE = """latest as (select * from (select *, row_number() over (partition by kid_id
  order by predicted_at desc, id desc) as rn from ml_predictions where predicted_at <= AS_OF)
  where rn = 1)"""

RISK_DISTRIBUTION_SQL = "with " + LATEST_CTE + """
select count(*)::bigint as enrolled,
  count(*) filter (where l.risk_level = 'high')::bigint as high,
  count(*) filter (where l.risk_level = 'medium')::bigint as medium,
  count(*) filter (where l.risk_level is null or l.risk_level not in ('high', 'medium'))::bigint as low,
  count(*) filter (where l.at_risk)::bigint as flagged,
  count(*) filter (where l.risk_score > 0.5)::bigint as churn_risk,
  count(*) filter (where l.risk_level = 'low')::bigint as on_track
from kids k left join latest l on l.kid_id = k.id where k.is_active
"""

CHAPTER_SUMMARY_SQL = "with " + LATEST_CTE + """
select c.id as chapter_id, c.name, c.city,
  (select count(*) from kids k where k.chapter_id = c.id and k.is_active)::bigint as active_kids,
  (select count(*) from users u where u.chapter_id = c.id and u.role = 'volunteer'
     and u.is_active)::bigint as active_volunteers,
  (select count(distinct k.id) from kids k join latest l on l.kid_id = k.id
     where k.chapter_id = c.id and l.at_risk)::bigint as at_risk_kids
from chapters c where c.is_active
"""

UNDERPERFORMING_KIDS_SQL = "with " + LATEST_CTE + """, last_log as (
  select kid_id, rating as last_rating from (select *, row_number() over (partition by kid_id
    order by logged_at desc, id desc) as rn from session_logs
    where logged_at is not null and logged_at <= AS_OF) where rn = 1)
select k.id as kid_id, g.last_rating, l.risk_level,
  coalesce(g.last_rating = 'struggling'
    or (l.risk_level = 'high' and g.last_rating is distinct from 'nailed_it'), false) as flag
from kids k left join last_log g on g.kid_id = k.id left join latest l on l.kid_id = k.id
"""

KIDS_BY_RISK_FLAG_SQL = """
select id as kid_id, name, chapter_id, is_active from kids
where id in (select kid_id from ml_predictions where at_risk = true)
"""

AT_RISK_RANKING_SQL = "with " + LATEST_CTE + """
select row_number() over (order by coalesce(l.risk_score, 0) desc, l.kid_id)::int as rank,
  l.kid_id, k.name as kid_name, floor(coalesce(l.risk_score, 0) * 100 + 0.5)::int as risk_pct,
  l.risk_level as tier, coalesce(l.risk_reason, 'Pattern flagged by model') as reason
from latest l left join kids k on k.id = l.kid_id where l.at_risk
"""

ADVANCEMENT_FORECAST_SQL = "with " + LATEST_CTE + """, j as (
  select list_position(['letter','word','sentence','story','advanced'], k.english_level) as ce,
    list_position(['letter','word','sentence','story','advanced'], l.predicted_eng_level) as pe,
    list_position(['pre_number','number_recognition','basic_operations','advanced_operations',
      'syllabus_aligned'], k.math_level) as cm,
    list_position(['pre_number','number_recognition','basic_operations','advanced_operations',
      'syllabus_aligned'], l.predicted_math_level) as pm, l.risk_level
  from kids k join latest l on l.kid_id = k.id where k.is_active),
c as (select 'english_advance' as measure, count(*) filter (where pe > ce) as n from j union all
      select 'math_advance', count(*) filter (where pm > cm) from j union all
      select 'no_progress', count(*) filter (where risk_level in ('high', 'medium')) from j)
select measure, n::bigint as count, (select count(*) from j)::bigint as total,
  coalesce(floor(n * 100.0 / nullif((select count(*) from j), 0) + 0.5), 0)::int as pct from c
"""

LEVEL_JOURNEY_SQL = "with " + LATEST_CTE + """, s as (
  select k.id as kid_id, 'english' as subject,
    coalesce(list_position(['letter','word','sentence','story','advanced'], k.english_level) - 1, 0) as cur,
    list_position(['letter','word','sentence','story','advanced'], l.predicted_eng_level) - 1 as pred,
    ['letter','word','sentence','story','advanced'] as names
  from kids k left join latest l on l.kid_id = k.id
  union all
  select k.id, 'math',
    coalesce(list_position(['pre_number','number_recognition','basic_operations',
      'advanced_operations','syllabus_aligned'], k.math_level) - 1, 0),
    list_position(['pre_number','number_recognition','basic_operations','advanced_operations',
      'syllabus_aligned'], l.predicted_math_level) - 1,
    ['pre_number','number_recognition','basic_operations','advanced_operations','syllabus_aligned']
  from kids k left join latest l on l.kid_id = k.id)
select kid_id, subject, step::int as step, names[step + 1] as level,
  case when step < cur then 'past' when step = cur then 'current'
       when step = pred and pred > cur then 'predicted' else 'future' end as state,
  step * 100.0 / 4 as pct
from s, range(5) t(step)
"""
