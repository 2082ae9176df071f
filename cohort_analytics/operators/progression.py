"""How far kids get: levels climbed in time, and each chapter's programme year.

Logs are first reduced to one row per kid, subject and day. Windows over a kid's days are thus
bounded by the calendar, however many logs the kid has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import as_of_date
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_name, level_ordinal
from .drives import MONEY, cents

LADDERS = {"english": ENGLISH_LEVELS, "math": MATH_LEVELS}


def _steps(level: Column | str = "level_covered") -> Column:
    """(subject, step) of a stored level; null for any other text."""
    english, math = (level_ordinal(level, LADDERS[s], None) for s in LADDERS)
    return F.when(english.isNotNull(), F.struct(F.lit("english").alias("subject"), english.alias("step"))).when(
        math.isNotNull(), F.struct(F.lit("math").alias("subject"), math.alias("step")))


def progression_rates(logs: DataFrame, sessions: DataFrame, as_of, weeks: int = 52) -> DataFrame:
    """Per subject and level below the top: kids who entered it, those who moved up, and the
    share that moves up within ``weeks`` weeks.

    ``adjusted_rate`` allows for kids who were still at the level when last seen: each week's
    leavers are taken out of those who were at the level for that long.
    """
    dated = logs.join(sessions.filter(F.col("session_date") <= as_of_date(as_of)).select(
        F.col("id").alias("session_id"), "session_date"), "session_id")
    days = dated.select("kid_id", "session_date", _steps().alias("s")).filter("s is not null").groupBy(
        "kid_id", "s.subject", "session_date").agg(F.max("s.step").alias("step"))
    kid = Window.partitionBy("kid_id", "subject")
    before = F.max("step").over(kid.orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1))
    entered = days.withColumns({"before": before, "last": F.max("session_date").over(kid)}).filter(
        "before is null or step > before")
    left = F.lead("session_date").over(kid.orderBy("session_date"))
    waits = (entered.withColumn("left", left)
             .withColumn("wait", F.floor(F.date_diff(F.coalesce("left", "last"), "session_date") / 7))
             .groupBy("subject", "step", "wait").agg(F.count("*").alias("n"), F.count("left").alias("leavers")))
    longer = Window.partitionBy("subject", "step").orderBy(F.desc("wait"))
    stay = F.when((F.col("wait") <= weeks) & (F.col("leavers") > 0), 1 - F.col("leavers") / F.col("there"))
    rates = waits.withColumn("there", F.sum("n").over(longer)).groupBy("subject", "step").agg(
        F.sum("n").alias("kids"), F.sum("leavers").alias("moved_up"),
        F.sort_array(F.collect_list(F.when(stay.isNotNull(), F.struct("wait", stay.alias("stay"))))).alias("stays"))
    level = F.when(F.col("subject") == "english", level_name("step", ENGLISH_LEVELS)).otherwise(
        level_name("step", MATH_LEVELS))
    return rates.filter(F.col("step") < len(ENGLISH_LEVELS) - 1).select(
        "subject", level.alias("level"), "kids", "moved_up", (F.col("moved_up") / F.col("kids")).alias("rate"),
        (1 - F.aggregate("stays", F.lit(1.0), lambda p, x: p * x["stay"])).alias("adjusted_rate"))


def annual_report(chapters: DataFrame, users: DataFrame, sessions: DataFrame, logs: DataFrame,
                  drives: DataFrame, items: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """What each chapter achieved since the last 1 September, and all chapters together
    (``chapter_id`` null), where a kid or volunteer of several chapters counts once."""
    today = as_of_date(as_of)
    autumn = F.make_date(F.year(today), F.lit(9), F.lit(1))
    start = F.when(autumn <= today, autumn).otherwise(F.add_months(autumn, -12))
    known = chapters.select(F.col("id").alias("chapter_id"))
    held = sessions.filter(F.col("session_date").between(start, today)).select(
        F.col("id").alias("session_id"), "chapter_id", "session_date").join(known, "chapter_id", "left_semi")
    both = F.explode(F.array("chapter_id", F.lit(None).cast("bigint"))).alias("chapter_id")
    dated = logs.select("session_id", "kid_id", "volunteer_id", "level_covered").join(held, "session_id")

    days = dated.select("chapter_id", "session_date").distinct().select(both, "session_date").groupBy(
        "chapter_id").agg(F.count("*").alias("session_days"))
    helpers = (dated.select("chapter_id", "volunteer_id").distinct()
               .join(users.filter("role = 'volunteer'").select(F.col("id").alias("volunteer_id")), "volunteer_id",
                     "left_semi").select(both, "volunteer_id").distinct()
               .groupBy("chapter_id").agg(F.count("*").alias("volunteers")))
    steps = dated.select("chapter_id", "kid_id", "session_date", _steps().alias("s")).groupBy(
        "chapter_id", "kid_id", "session_date", "s.subject").agg(
        F.min("s.step").alias("low"), F.max("s.step").alias("high"))
    steps = steps.select(both, "kid_id", "session_date", "subject", "low", "high").groupBy(
        "chapter_id", "kid_id", "session_date", "subject").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    earlier = Window.partitionBy("chapter_id", "kid_id", "subject").orderBy("session_date").rowsBetween(
        Window.unboundedPreceding, -1)
    taught = (steps.withColumn("rose", F.col("high") > F.min("low").over(earlier))
              .groupBy("chapter_id", "kid_id").agg(F.max("rose").alias("rose"))
              .groupBy("chapter_id").agg(F.count("*").alias("kids"), F.count_if("rose").alias("kids_advanced")))
    used = (items.filter("status = 'used'").select(F.col("used_in_session").alias("session_id"))
            .join(held, "session_id").select(both).groupBy("chapter_id").agg(F.count("*").alias("items_used")))
    homes = items.select(F.col("id").alias("wishlist_item_id"), "fund_drive_id").join(
        drives.select(F.col("id").alias("fund_drive_id"), "chapter_id"), "fund_drive_id").join(
        known, "chapter_id", "left_semi")
    given = (donations.filter(F.to_date("donated_at").between(start, today))
             .groupBy("wishlist_item_id").agg(F.sum(cents("amount")).alias("money"))
             .join(homes, "wishlist_item_id").select(both, "money")
             .groupBy("chapter_id").agg(F.sum("money").alias("donated")))

    measures = ["session_days", "kids", "volunteers", "kids_advanced", "items_used"]
    report = known.union(known.sparkSession.range(1).select(F.lit(None).cast("bigint")))
    for part in (days, taught, helpers, used, given):
        part = part.withColumnRenamed("chapter_id", "of")
        report = report.join(part, F.col("chapter_id").eqNullSafe(F.col("of")), "left").drop("of")
    return report.select("chapter_id", *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures),
                         F.coalesce("donated", F.lit(0)).cast(MONEY).alias("donated"))


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
_TODAY = "(AS_OF at time zone 'UTC')::date"
_LADDER = """
lv(subject, level, n) as (values ('english', 'letter', 0), ('english', 'word', 1), ('english', 'sentence', 2),
  ('english', 'story', 3), ('english', 'advanced', 4), ('math', 'pre_number', 0), ('math', 'number_recognition', 1),
  ('math', 'basic_operations', 2), ('math', 'advanced_operations', 3), ('math', 'syllabus_aligned', 4))
"""

PROGRESSION_RATES_SQL = "with " + _LADDER + """,
seen as (select distinct kid_id, lv.subject, n, session_date as d from session_logs l
         join session_events s on s.id = l.session_id join lv on lv.level = l.level_covered
         where session_date <= """ + _TODAY + """),
e as (select kid_id, subject, n, min(d) as came from seen x
      where not exists (select 1 from seen y where y.kid_id = x.kid_id and y.subject = x.subject
                        and y.d <= x.d and (y.n > x.n or (y.n = x.n and y.d < x.d))) group by all),
w as (select e.*, (select min(d) from seen y where y.kid_id = e.kid_id and y.subject = e.subject and y.n > e.n
                   and y.d > came) as gone,
        (select max(d) from seen y where y.kid_id = e.kid_id and y.subject = e.subject) as last from e),
t as (select *, (coalesce(gone, last) - came) // 7 as wait from w),
h as (select subject, n, wait, count(gone) as leavers,
        (select count(*) from t u where u.subject = t.subject and u.n = t.n and u.wait >= t.wait) as there
      from t group by subject, n, wait)
select subject, level, count(*) as kids, count(gone) as moved_up, count(gone) / count(*) as rate,
  1 - coalesce((select product(1 - leavers / there) from h where h.subject = t.subject and h.n = t.n
                and h.wait <= 52 and leavers > 0), 1) as adjusted_rate
from t join lv using (subject, n) where n < 4 group by subject, n, level
"""

ANNUAL_REPORT_SQL = "with " + _LADDER + """,
y as (select """ + _TODAY + """ as today, make_date(year(today) - (month(today) < 9)::int, 9, 1) as start),
s as (select e.* from session_events e join chapters c on c.id = e.chapter_id, y where session_date between start and today),
lg as (select s.chapter_id, s.session_date as d, l.* from session_logs l join s on s.id = l.session_id),
c as (select id as chapter_id from chapters union all select null),
up as (select a.kid_id, a.chapter_id as c1, b.chapter_id as c2 from (select * from lg join lv on level = level_covered) a
       join (select * from lg join lv on level = level_covered) b on a.kid_id = b.kid_id and a.subject_1 = b.subject_1
         and a.d < b.d and a.n < b.n),
g as (select f.chapter_id, round(amount::decimal(38,10), 2)::decimal(18,2) as money from donations d
      join wishlist_items i on i.id = d.wishlist_item_id join fund_drives f on f.id = i.fund_drive_id
      join chapters on chapters.id = f.chapter_id, y
      where (donated_at at time zone 'UTC')::date between start and today)
select chapter_id,
  (select count(distinct (lg.chapter_id, d)) from lg where c.chapter_id is null or lg.chapter_id = c.chapter_id) as session_days,
  (select count(distinct kid_id) from lg where c.chapter_id is null or lg.chapter_id = c.chapter_id) as kids,
  (select count(distinct volunteer_id) from lg join users u on u.id = volunteer_id and u.role = 'volunteer'
   where c.chapter_id is null or lg.chapter_id = c.chapter_id) as volunteers,
  (select count(distinct kid_id) from up where c.chapter_id is null or (c1 = c.chapter_id and c2 = c.chapter_id)) as kids_advanced,
  (select count(*) from wishlist_items i join s on s.id = i.used_in_session where i.status = 'used'
   and (c.chapter_id is null or s.chapter_id = c.chapter_id)) as items_used,
  (select coalesce(sum(money), 0) from g where c.chapter_id is null or g.chapter_id = c.chapter_id)::decimal(18,2) as donated
from c
"""
