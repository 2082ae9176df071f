"""Reporting aggregations behind the coordinator dashboard, KPI page and alert lists.

Every measure is a grouped aggregate (partial aggregation before the shuffle) or
a join of such aggregates; time series are built on small calendars (weeks or
months) and joined to per-key aggregates, and running values use windows over
those per-key series, never over raw fact rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import as_of_date, is_true, monday_of, round_half_up_int, ts_lit
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_ordinal
from .listings import drive_pct, inactive_volunteers
from .staging import distinct_logs


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------- dashboard

def dashboard_stats(chapters: DataFrame, kids: DataFrame, users: DataFrame, sessions: DataFrame,
                    latest: DataFrame, drives: DataFrame, items: DataFrame, as_of,
                    strict_scope: bool = False) -> DataFrame:
    """Headline numbers per chapter plus one overall row (chapter_id null).

    Each measure is a ``rollup`` over its own table, so the per-chapter values and
    the overall value come from one aggregation; ``grouping_id`` tells the overall
    row apart from a null chapter key. By default "this week" has no end and open
    items ignore the chapter, as the dashboard has always shown them; with
    ``strict_scope`` the week ends on Sunday and open items are counted per chapter
    (the kid's chapter, else the item's drive's chapter).
    """
    def rolled(df: DataFrame, *aggs: Column) -> DataFrame:
        return df.rollup("chapter_id").agg(*aggs, F.grouping_id().alias("_g"))

    k = kids.filter(is_true(F.col("is_active")))
    ak = rolled(k, _count("active_kids"))
    av = rolled(users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))),
                _count("active_volunteers"))
    monday = monday_of(as_of_date(as_of))
    week = F.col("session_date") >= monday
    if strict_scope:
        week = week & (F.col("session_date") < F.date_add(monday, 7))
    st = rolled(sessions.filter(week), _count("sessions_this_week"))
    flagged = (latest.filter(is_true(F.col("at_risk"))).select("kid_id")
               .join(k.select(F.col("id").alias("kid_id"), "chapter_id"), "kid_id"))
    ar = rolled(flagged, F.count_distinct("kid_id").alias("at_risk_kids"))
    dp = rolled(drives.filter(is_true(F.col("is_active"))),
                F.min_by(drive_pct(F.col("raised_amount"), F.col("goal_amount")), F.col("id"))
                .alias("drive_pct"))
    open_rows = items.filter(F.col("status") == "open")
    if strict_scope:
        owner = (open_rows.select("id", "kid_id", "fund_drive_id")
                 .join(kids.select(F.col("id").alias("kid_id"), F.col("chapter_id").alias("_kc")),
                       "kid_id", "left")
                 .join(drives.select(F.col("id").alias("fund_drive_id"),
                                     F.col("chapter_id").alias("_dc")), "fund_drive_id", "left")
                 .select(F.coalesce("_kc", "_dc").alias("chapter_id")))
        oi = rolled(owner, _count("open_items"))
    open_items = open_rows.agg(_count("n")).scalar()

    keys = (chapters.select(F.col("id").alias("chapter_id"), F.lit(0).alias("_g"))
            .unionByName(chapters.sparkSession.range(1).select(
                F.lit(None).cast("bigint").alias("chapter_id"), F.lit(1).alias("_g"))))
    out = keys
    for m in (ak, av, st, ar, dp) + ((oi,) if strict_scope else ()):
        out = out.join(m.withColumnRenamed("chapter_id", "_c").withColumnRenamed("_g", "_mg"),
                       (out["chapter_id"].eqNullSafe(F.col("_c"))) & (out["_g"] == F.col("_mg")),
                       "left").drop("_c", "_mg")
    return out.select(
        "chapter_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["active_kids", "active_volunteers", "sessions_this_week", "at_risk_kids"]],
        "drive_pct",
        (F.coalesce(F.col("open_items"), F.lit(0)) if strict_scope else open_items)
        .cast("bigint").alias("open_items"))


def level_distribution(kids: DataFrame) -> DataFrame:
    """Active kids per level, all five levels of both subjects, zeros kept."""
    k = kids.filter(is_true(F.col("is_active")))
    cells = ([("english", lvl, F.col("english_level") == lvl) for lvl in ENGLISH_LEVELS]
             + [("math", lvl, F.col("math_level") == lvl) for lvl in MATH_LEVELS])
    agg = k.agg(*[F.count_if(c).alias(f"{s}:{lvl}") for s, lvl, c in cells])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.lit(lvl).alias("level"),
                 F.col(f"`{s}:{lvl}`").cast("bigint").alias("kids"))
        for s, lvl, _ in cells])).alias("r")).select("r.*")


def wishlist_totals(items: DataFrame) -> DataFrame:
    """All items, open items and their money, everything else as funded, and shares."""
    is_open = F.col("status") == "open"
    agg = items.agg(
        _count("total_items"), F.count_if(is_open).alias("open_items"),
        F.sum(F.when(is_open, F.col("amount_needed").cast("decimal(18,2)"))).alias("_amt"))
    return agg.select(
        F.col("total_items").cast("bigint"), F.col("open_items").cast("bigint"),
        (F.col("total_items") - F.col("open_items")).cast("bigint").alias("funded_items"),
        F.coalesce(F.col("_amt"), F.lit(0)).cast("decimal(18,2)").alias("open_amount"),
        F.coalesce(F.try_divide((F.col("total_items") - F.col("open_items")).cast("double"),
                                F.col("total_items").cast("double")), F.lit(0.0))
        .alias("funded_share"))


def session_rating_tally(logs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per (session, volunteer): ratings by value, kids rated vs assigned, all rated.

    ``all_rated`` asks whether every assigned kid has a log in the session, whoever wrote it.
    """
    lg = distinct_logs(logs)
    tally = lg.groupBy("session_id", "volunteer_id").agg(
        F.count_if(F.col("rating") == "struggling").alias("struggling"),
        F.count_if(F.col("rating") == "okay").alias("okay"),
        F.count_if(F.col("rating") == "nailed_it").alias("nailed_it"),
        F.count_distinct("kid_id").alias("kids_rated"))
    assigned = (assignments.filter(is_true(F.col("is_active")))
                .select("volunteer_id", "kid_id").distinct())
    n_assigned = assigned.groupBy("volunteer_id").agg(_count("kids_assigned"))
    rated_assigned = (lg.select("session_id", "kid_id").distinct().join(assigned, "kid_id")
                      .groupBy("session_id", "volunteer_id").agg(_count("_ra")))
    out = (tally.join(n_assigned, "volunteer_id", "left")
           .join(rated_assigned, ["session_id", "volunteer_id"], "left"))
    ka = F.coalesce(F.col("kids_assigned"), F.lit(0))
    return out.select(
        "session_id", "volunteer_id", *[F.col(c).cast("bigint") for c in
                                        ["struggling", "okay", "nailed_it", "kids_rated"]],
        ka.cast("bigint").alias("kids_assigned"),
        F.try_divide(F.col("kids_rated").cast("double"), F.nullif(ka, F.lit(0)).cast("double"))
        .alias("completion"),
        (F.coalesce(F.col("_ra"), F.lit(0)) == ka).alias("all_rated"))


# ---------------------------------------------------------------- volunteers

def volunteer_reliability(users: DataFrame, rsvps: DataFrame, sessions: DataFrame,
                          assignments: DataFrame, as_of) -> DataFrame:
    """Confirmed share of each active volunteer's past-session RSVPs, with a band."""
    past = sessions.filter(F.col("session_date") < as_of_date(as_of)).select(
        F.col("id").alias("session_id"))
    per_session = (rsvps.join(past, "session_id", "left_semi")
                   .groupBy("volunteer_id", "session_id")
                   .agg(F.max((F.col("status") == "confirmed").cast("int")).alias("_att")))
    per_vol = per_session.groupBy("volunteer_id").agg(
        _count("sessions"), F.sum(F.coalesce("_att", F.lit(0))).alias("attended"))
    kids = (assignments.filter(is_true(F.col("is_active"))).groupBy("volunteer_id")
            .agg(F.count_distinct("kid_id").alias("kids")))
    v = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"))
    j = v.join(per_vol, "volunteer_id", "left").join(kids, "volunteer_id", "left")
    s = F.coalesce("sessions", F.lit(0)).cast("bigint")
    a = F.coalesce("attended", F.lit(0)).cast("bigint")
    rel = round_half_up_int(F.try_divide(a * 100.0, F.nullif(s, F.lit(0)).cast("double")))
    out = j.select("volunteer_id", s.alias("sessions"), a.alias("attended"),
                   (s - a).alias("missed"), F.coalesce("kids", F.lit(0)).cast("bigint").alias("kids"),
                   rel.alias("reliability"))
    r = F.col("reliability")
    return out.withColumn("band", F.when(r >= 80, "good").when(r >= 70, "watch")
                          .when(r.isNotNull(), "low"))


def reliability_summary(reliability: DataFrame, threshold: int = 70) -> DataFrame:
    r = reliability.filter(F.col("reliability").isNotNull())
    low = F.col("reliability") < threshold
    return r.agg(round_half_up_int(F.avg("reliability")).alias("mean_reliability"),
                 F.count_if(low).cast("bigint").alias("below_threshold"),
                 F.coalesce(F.sum(F.when(low, F.col("kids"))), F.lit(0)).cast("bigint")
                 .alias("kids_affected"))


# ---------------------------------------------------------------- trends

def attendance_trend(sessions: DataFrame, logs: DataFrame, rsvps: DataFrame, kids: DataFrame,
                     users: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Weekly share of active kids logged and active volunteers confirmed, over the
    members of chapters that met that week (sessions up to ``as_of``)."""
    d = as_of_date(as_of)
    last_monday = monday_of(d)
    first_monday = F.date_sub(last_monday, 7 * (weeks - 1))
    spark = sessions.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(
        first_monday, last_monday, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    wk = (sessions.filter((F.col("session_date") >= first_monday) & (F.col("session_date") <= d))
          .select(F.col("id").alias("session_id"), "chapter_id",
                  monday_of(F.col("session_date")).alias("week_start")))
    met = wk.select("week_start", "chapter_id").distinct()
    ak = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"), "chapter_id")
    av = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"), "chapter_id")
    kid_den = met.join(ak, "chapter_id").groupBy("week_start").agg(_count("_kd"))
    vol_den = met.join(av, "chapter_id").groupBy("week_start").agg(_count("_vd"))
    kid_num = (logs.select("kid_id", "session_id").join(wk.select("session_id", "week_start"),
                                                        "session_id")
               .select("kid_id", "week_start").distinct()
               .join(ak, "kid_id").join(met, ["week_start", "chapter_id"], "left_semi")
               .groupBy("week_start").agg(_count("_kn")))
    vol_num = (rsvps.filter(F.col("status") == "confirmed").select("volunteer_id", "session_id")
               .join(wk.select("session_id", "week_start"), "session_id")
               .select("volunteer_id", "week_start").distinct()
               .join(av, "volunteer_id").join(met, ["week_start", "chapter_id"], "left_semi")
               .groupBy("week_start").agg(_count("_vn")))
    out = (calendar.join(kid_den, "week_start", "left").join(vol_den, "week_start", "left")
           .join(kid_num, "week_start", "left").join(vol_num, "week_start", "left"))

    def pct(num, den):
        return round_half_up_int(F.try_divide(F.coalesce(F.col(num), F.lit(0)) * 100.0,
                                              F.nullif(F.col(den), F.lit(0)).cast("double")))
    return out.select("week_start", pct("_kn", "_kd").alias("kids_pct"),
                      pct("_vn", "_vd").alias("volunteers_pct"))


def retention_churn(kids: DataFrame, logs: DataFrame, as_of, gap_days: int = 28) -> DataFrame:
    """Monthly retention: a kid counted at month end is active if seen in the last
    ``gap_days`` days (last log on or before month end, else enrolment)."""
    d = as_of_date(as_of)
    k = kids.filter(F.col("enrolled_date").isNotNull()).select(
        F.col("id").alias("kid_id"), "enrolled_date")
    first_month = k.agg(F.min(F.trunc("enrolled_date", "month"))).scalar()
    spark = kids.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(
        first_month, F.trunc(d, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.withColumn("month_end", F.least(F.last_day("month"), d))
    per_month_log = (logs.filter(F.col("logged_at").isNotNull())
                     .select("kid_id", F.to_date("logged_at").alias("_ld"))
                     .filter(F.col("_ld") <= d)
                     .withColumn("month", F.greatest(F.trunc("_ld", "month"), first_month))
                     .groupBy("kid_id", "month").agg(F.max("_ld").alias("_ml")))
    # one row per kid and calendar month (months are few: bounded by the time span)
    grid = k.select("kid_id", "enrolled_date", F.explode(F.sequence(
        first_month, F.trunc(d, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    grid = grid.withColumn("month_end", F.least(F.last_day("month"), d))
    w = (Window.partitionBy("kid_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (grid.join(per_month_log, ["kid_id", "month"], "left")
            .withColumn("_last", F.max("_ml").over(w))
            .filter(F.col("enrolled_date") <= F.col("month_end"))
            .withColumn("_seen", F.coalesce("_last", "enrolled_date")))
    active = F.col("_seen") >= F.date_sub(F.col("month_end"), gap_days)
    per = seen.groupBy("month").agg(_count("_counted"), F.count_if(active).alias("active"))
    per = months.select("month").join(per, "month", "left")
    wm = Window.orderBy("month")
    cohort = F.first(F.coalesce("_counted", F.lit(0))).over(
        wm.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    churned = F.coalesce(F.col("_counted"), F.lit(0)) - F.coalesce(F.col("active"), F.lit(0))
    out = per.withColumn("churned", churned).withColumn("_cohort", cohort)
    ret = round_half_up_int(F.try_divide(F.coalesce("active", F.lit(0)) * 100.0,
                                         F.nullif(F.col("_cohort"), F.lit(0)).cast("double")))
    return out.select(
        "month", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.col("churned").cast("bigint"),
        (F.col("churned") - F.coalesce(F.lag("churned").over(wm), F.lit(0))).cast("bigint")
        .alias("churn_change"),
        ret.alias("retention_pct"), (F.lit(100) - ret).cast("int").alias("churn_pct"))


def literacy_trend(logs: DataFrame, as_of) -> DataFrame:
    """Monthly mean literacy index (last known English ordinal + 1, carried forward)."""
    d = as_of_date(as_of)
    eng = (logs.filter((F.col("subject") == "english") & F.col("logged_at").isNotNull()
                       & (F.col("logged_at") <= ts_lit(as_of))
                       & F.col("level_covered").isin(*ENGLISH_LEVELS))
           .withColumn("month", F.trunc(F.to_date("logged_at"), "month")))
    per = eng.groupBy("kid_id", "month").agg(
        (F.max_by(level_ordinal("level_covered", ENGLISH_LEVELS), F.struct("logged_at", "id"))
         + 1).alias("_idx"))
    first_month = eng.agg(F.min("month")).scalar()
    spark = logs.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(
        first_month, F.trunc(d, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    starts = per.groupBy("kid_id").agg(F.min("month").alias("_start"))
    grid = starts.select("kid_id", F.explode(F.sequence(
        "_start", F.trunc(d, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = (Window.partitionBy("kid_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (grid.join(per, ["kid_id", "month"], "left")
              .withColumn("_v", F.last("_idx", ignorenulls=True).over(w)))
    avg = filled.groupBy("month").agg(F.avg("_v").alias("avg_level"))
    wm = Window.orderBy("month")
    first_avg = F.first("avg_level").over(wm.rowsBetween(Window.unboundedPreceding,
                                                         Window.currentRow))
    return avg.select("month", "avg_level",
                      (F.col("avg_level") - F.lag("avg_level").over(wm)).alias("change"),
                      (100.0 * (F.col("avg_level") / first_avg - 1)).alias("growth_pct"))


# ---------------------------------------------------------------- funding

def fund_trend(donations: DataFrame, items: DataFrame, drives: DataFrame) -> DataFrame:
    """Money per drive and month (through the gift's item), running total vs goal."""
    g = (donations.filter(F.col("donated_at").isNotNull())
         .select(F.col("wishlist_item_id").alias("item_id"),
                 F.col("amount").cast("decimal(18,2)").alias("amount"),
                 F.trunc(F.to_date("donated_at"), "month").alias("month"))
         .join(items.filter(F.col("fund_drive_id").isNotNull())
               .select(F.col("id").alias("item_id"), F.col("fund_drive_id").alias("drive_id")),
               "item_id"))
    per = g.groupBy("drive_id", "month").agg(F.sum("amount").alias("_r"))
    span = per.groupBy("drive_id").agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    grid = span.select("drive_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH")))
                       .alias("month"))
    w = (Window.partitionBy("drive_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (grid.join(per, ["drive_id", "month"], "left")
           .withColumn("raised", F.coalesce("_r", F.lit(0)).cast("decimal(18,2)"))
           .withColumn("cumulative", F.sum("raised").over(w).cast("decimal(18,2)"))
           .join(drives.select(F.col("id").alias("drive_id"), F.col("goal_amount").alias("needed")),
                 "drive_id", "left"))
    return out.select("drive_id", "month", "raised", "cumulative", "needed")


def funding_gap(drives: DataFrame, as_of) -> DataFrame:
    """Per drive: money missing, monthly burn rate over calendar months touched, pct."""
    raised = F.coalesce(F.col("raised_amount"), F.lit(0.0))
    end = F.least(F.col("end_date"), as_of_date(as_of))
    months = F.greatest(
        (F.year(end) * 12 + F.month(end)) - (F.year("start_date") * 12 + F.month("start_date")) + 1,
        F.lit(1)).cast("int")
    return drives.select(
        F.col("id").alias("drive_id"), (F.col("goal_amount") - raised).alias("gap"),
        months.alias("months"), (raised / months).alias("burn_rate"),
        F.when(F.col("goal_amount") > 0,
               round_half_up_int(raised * 100.0 / F.col("goal_amount"))).alias("pct"))


# ---------------------------------------------------------------- compliance and KPIs

def monthly_checks(assessments: DataFrame) -> DataFrame:
    """One check per kid, category and month: the latest one with a result, by date and id.

    Category names differ in case and spaces around them only; they are written alike.
    """
    name = F.lower(F.trim("category"))
    return (assessments.filter(F.col("passed").isNotNull())
            .groupBy("kid_id", F.trunc("assessed_on", "month").alias("month"),
                     F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 1000)).alias("category"))
            .agg(F.max(F.struct("assessed_on", "id", "passed")).alias("last"))
            .select("kid_id", "last.assessed_on", "category", "last.passed"))


def compliance_scores(assessments: DataFrame) -> DataFrame:
    """Monthly hygiene pass rate per category (0-100) with a band, and an overall
    row per month (category 'overall') as the unweighted mean of the categories.

    ``assessments`` has one row per check: kid_id, assessed_on (date), category,
    passed (boolean).
    """
    a = assessments.filter(F.col("passed").isNotNull()).withColumn(
        "month", F.trunc("assessed_on", "month"))
    per = a.groupBy("month", "category").agg(
        (F.avg(F.col("passed").cast("double")) * 100.0).alias("score"))
    overall = per.groupBy("month").agg(F.avg("score").alias("score")).withColumn(
        "category", F.lit("overall"))
    out = per.unionByName(overall)
    s = F.col("score")
    return out.select("month", "category", s.alias("score"),
                      F.when(s >= 80, "good").when(s >= 70, "watch").otherwise("low").alias("band"))


def kpi_scorecard(literacy: DataFrame, attendance: DataFrame, reliability_sum: DataFrame,
                  retention: DataFrame, drives: DataFrame, hygiene: DataFrame | None = None
                  ) -> DataFrame:
    """Six programme KPIs with their targets; each value is a one-row aggregate."""
    act = drives.filter(is_true(F.col("is_active")) & (F.col("goal_amount") > 0))
    funding = act.agg(round_half_up_int(F.try_divide(F.sum("raised_amount") * 100.0,
                                                     F.sum("goal_amount"))).cast("double")
                      .alias("value"))
    rows = [
        ("progress", literacy.agg(F.max_by("change", "month").alias("value")), 0.0),
        ("attendance", attendance.agg(F.max_by("kids_pct", "week_start").cast("double")
                                      .alias("value")), 80.0),
        ("reliability", reliability_sum.select(F.col("mean_reliability").cast("double")
                                               .alias("value")), 80.0),
        ("retention", retention.agg(F.max_by("retention_pct", "month").cast("double")
                                    .alias("value")), 90.0),
        ("funding", funding, 85.0),
    ]
    if hygiene is not None:
        rows.append(("hygiene", hygiene, 75.0))
    out = None
    for name, df, target in rows:
        r = df.select(F.lit(name).alias("kpi"), F.col("value").cast("double"),
                      F.lit(target).alias("target"))
        out = r if out is None else out.unionByName(r)
    if hygiene is None:
        spark = drives.sparkSession
        out = out.unionByName(spark.range(1).select(
            F.lit("hygiene").alias("kpi"), F.lit(None).cast("double").alias("value"),
            F.lit(75.0).alias("target")))
    met = F.when(F.col("kpi") == "progress", F.col("value") > F.col("target")).otherwise(
        F.col("value") >= F.col("target"))
    return out.select("kpi", "value", "target", F.when(F.col("value").isNotNull(), met)
                      .alias("met"))


def dataset_census(chapters: DataFrame, users: DataFrame, kids: DataFrame, sessions: DataFrame,
                   rsvps: DataFrame, logs: DataFrame, drives: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Row counts per table, users per role, kids and volunteers per chapter."""
    n_ch = chapters.agg(F.count(F.lit(1))).scalar()
    parts = [
        chapters.agg(F.lit("chapters").alias("entity"), _count("count")),
        users.agg(F.lit("users").alias("entity"), _count("count")),
        kids.agg(F.lit("kids").alias("entity"), _count("count")),
        sessions.agg(F.lit("sessions").alias("entity"), _count("count")),
        rsvps.agg(F.lit("rsvps").alias("entity"), _count("count")),
        logs.agg(F.lit("logs").alias("entity"), F.count_distinct("id").alias("count")),
        drives.agg(F.lit("drives").alias("entity"), _count("count")),
        items.agg(F.lit("items").alias("entity"), _count("count")),
        users.agg(F.explode(F.array(*[
            F.struct(F.lit(r).alias("entity"), F.count_if(F.col("role") == r).alias("count"))
            for r in ["coordinator", "volunteer", "donor"]])).alias("r")).select("r.*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    per = F.when(F.col("entity").isin("kids", "volunteer"),
                 F.floor(F.try_divide(F.col("count"), F.nullif(n_ch, F.lit(0)))))
    return out.select("entity", F.col("count").cast("bigint"), per.cast("bigint").alias("per_chapter"))


# ---------------------------------------------------------------- alerts

def dashboard_alert_feed(latest: DataFrame, kids: DataFrame, users: DataFrame, logs: DataFrame,
                         items: DataFrame, as_of, limit: int = 10) -> DataFrame:
    """Up to 5 high-risk kids, then quiet volunteers, then an open-items note; first 10."""
    high = (latest.filter(is_true(F.col("at_risk")) & (F.col("risk_level") == "high"))
            .join(kids.select(F.col("id").alias("kid_id"), "name"), "kid_id", "left")
            .orderBy(F.col("risk_score").desc_nulls_last(), F.col("kid_id")).limit(5)
            .select(F.lit(1).alias("_p"), F.col("risk_score").alias("_s"),
                    F.col("kid_id").alias("ref_id"), F.lit("at_risk_kid").alias("type"),
                    F.lit("high").alias("severity"),
                    F.format_string("%s is at high risk (score %.2f)",
                                    F.coalesce("name", F.col("kid_id").cast("string")),
                                    F.coalesce("risk_score", F.lit(0.0))).alias("message")))
    quiet = (inactive_volunteers(users, logs, as_of).orderBy("volunteer_id").limit(limit)
             .select(F.lit(2).alias("_p"), F.lit(None).cast("double").alias("_s"),
                     F.col("volunteer_id").alias("ref_id"), F.lit("inactive_volunteer").alias("type"),
                     F.lit("medium").alias("severity"),
                     F.format_string("%s has not logged a session in over two weeks",
                                     F.coalesce("full_name", F.col("volunteer_id").cast("string")))
                     .alias("message")))
    open_n = items.filter(F.col("status") == "open").agg(_count("n"))
    note = (open_n.filter(F.col("n") > 0)
            .select(F.lit(3).alias("_p"), F.lit(None).cast("double").alias("_s"),
                    F.lit(None).cast("bigint").alias("ref_id"), F.lit("open_items").alias("type"),
                    F.lit("low").alias("severity"),
                    F.format_string("%d wishlist items are still open", F.col("n")).alias("message")))
    allc = high.unionByName(quiet).unionByName(note)
    w = Window.orderBy(F.col("_p"), F.col("_s").desc_nulls_last(), F.col("ref_id"))
    return (allc.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= limit)
            .select("position", "type", "ref_id", "severity", "message"))


def decision_alerts(latest: DataFrame, reliability: DataFrame, gaps: DataFrame,
                    drives: DataFrame, items: DataFrame) -> DataFrame:
    """Uncapped: high-tier kids, volunteers under 70, active drives under 90% funded,
    and the open-item count."""
    kids = latest.filter(F.col("risk_level") == "high").select(
        F.lit("high_risk_kid").alias("type"), F.col("kid_id").alias("ref_id"),
        F.col("risk_score").alias("value"),
        F.format_string("Kid %d is high risk", F.col("kid_id")).alias("message"))
    vols = reliability.filter(F.col("reliability") < 70).select(
        F.lit("low_reliability").alias("type"), F.col("volunteer_id").alias("ref_id"),
        F.col("reliability").cast("double").alias("value"),
        F.format_string("Volunteer %d reliability %d%%", F.col("volunteer_id"),
                        F.col("reliability")).alias("message"))
    under = (gaps.join(drives.filter(is_true(F.col("is_active"))).select(F.col("id").alias("drive_id")),
                       "drive_id", "left_semi")
             .filter(F.col("pct") < 90)
             .select(F.lit("underfunded_drive").alias("type"), F.col("drive_id").alias("ref_id"),
                     F.col("gap").alias("value"),
                     F.format_string("Drive %d is %d%% funded, %.2f still needed",
                                     F.col("drive_id"), F.col("pct"), F.col("gap")).alias("message")))
    open_n = items.filter(F.col("status") == "open").agg(_count("n")).select(
        F.lit("open_items").alias("type"), F.lit(None).cast("bigint").alias("ref_id"),
        F.col("n").cast("double").alias("value"),
        F.format_string("%d wishlist items open", F.col("n")).alias("message"))
    return kids.unionByName(vols).unionByName(under).unionByName(open_n)


# ---------------------------------------------------------------- approximate and rollups

def approx_weekly_active_kids(logs: DataFrame, sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct kids per chapter and Monday week (HyperLogLog sketches).

    A sketch grows with the kids it has seen, so the many small groups stay small in memory
    and in the shuffle; ``rsd`` is the relative standard deviation of the large ones.
    """
    j = logs.select("kid_id", "session_id").join(
        sessions.select(F.col("id").alias("session_id"), "chapter_id", "session_date"), "session_id")
    log_size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (j.groupBy("chapter_id", monday_of(F.col("session_date")).alias("week_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("kid_id", log_size)).alias("approx_kids")))


def approx_recency_quantiles(kids: DataFrame, logs: DataFrame, as_of,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days since each active kid's last log, per chapter."""
    last = (logs.filter(F.col("logged_at").isNotNull() & (F.col("logged_at") <= ts_lit(as_of)))
            .groupBy("kid_id").agg(F.max("logged_at").alias("_last")))
    k = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"), "chapter_id")
    days = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("_last"))) / F.lit(86400e6)
    j = k.join(last, "kid_id").withColumn("_d", days)
    q = F.percentile_approx("_d", [0.25, 0.5, 0.75], accuracy)
    return (j.groupBy("chapter_id").agg(q.alias("_q"))
            .select("chapter_id", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def chapter_risk_rollup(mart: DataFrame, chapters: DataFrame) -> DataFrame:
    """At-risk mart counts by (state, city, chapter) with subtotals and a grand total."""
    j = mart.join(chapters.select(F.col("id").alias("chapter_id"), "state", "city"), "chapter_id")
    lvl = F.col("risk_level")
    g = j.rollup("state", "city", "chapter_id").agg(
        F.grouping_id().alias("_g"), _count("kids"), F.count_if(lvl == "high").alias("high"),
        F.count_if(lvl == "medium").alias("medium"), F.count_if(lvl == "low").alias("low"),
        F.count_if(is_true(F.col("at_risk"))).alias("at_risk"))
    level = (F.when(F.col("_g") == 0, "chapter").when(F.col("_g") == 1, "city")
             .when(F.col("_g") == 3, "state").otherwise("all"))
    return g.select(level.alias("level"), "state", "city", "chapter_id",
                    *[F.col(c).cast("bigint") for c in ["kids", "high", "medium", "low", "at_risk"]])


def at_risk_resource_cost(mart: DataFrame, demand: DataFrame) -> DataFrame:
    """Cost of the resources at-risk kids need, per chapter, at forecast catalogue prices."""
    from ..functions.catalogue import FORECAST_KIT, level_cost_map
    from .rules import catalogue_lookup
    at = mart.filter(is_true(F.col("at_risk"))).select(
        "kid_id", "current_english_level", "current_math_level")
    j = demand.join(at, "kid_id")
    e_cost = F.when(F.col("english_resource_needed").isNotNull(),
                    catalogue_lookup(level_cost_map("english"), F.col("current_english_level")))
    m_cost = F.when(F.col("math_resource_needed").isNotNull(),
                    catalogue_lookup(level_cost_map("math"), F.col("current_math_level")))
    k_cost = F.when(F.col("supplementary_resource").isNotNull(), F.lit(FORECAST_KIT[1]))
    n_items = sum((F.col(c).isNotNull().cast("int") for c in
                   ["math_resource_needed", "english_resource_needed", "supplementary_resource"]),
                  F.lit(0))
    cost = (F.coalesce(e_cost, F.lit(0.0)) + F.coalesce(m_cost, F.lit(0.0))
            + F.coalesce(k_cost, F.lit(0.0))).cast("decimal(18,2)")
    return (j.groupBy("chapter_id")
            .agg(F.count_distinct("kid_id").alias("kids"), F.sum(n_items).alias("items"),
                 F.sum(cost).alias("cost"))
            .select("chapter_id", F.col("kids").cast("bigint"), F.col("items").cast("bigint"),
                    F.col("cost").cast("decimal(18,2)")))


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
WISHLIST_TOTALS_SQL = """
select count(*)::bigint as total_items,
  count(*) filter (where status = 'open')::bigint as open_items,
  (count(*) - count(*) filter (where status = 'open'))::bigint as funded_items,
  coalesce(sum(amount_needed::decimal(18,2)) filter (where status = 'open'), 0)::decimal(18,2)
    as open_amount,
  coalesce((count(*) - count(*) filter (where status = 'open'))::double / nullif(count(*), 0), 0)
    as funded_share
from wishlist_items
"""

VOLUNTEER_RELIABILITY_SQL = """
with per_session as (
  select r.volunteer_id, r.session_id, max(case when r.status = 'confirmed' then 1 else 0 end) as att
  from session_rsvps r join session_events s on s.id = r.session_id
  where s.session_date < (AS_OF at time zone 'UTC')::date
  group by r.volunteer_id, r.session_id),
per_vol as (select volunteer_id, count(*) as sessions, sum(att) as attended from per_session
            group by volunteer_id),
kids as (select volunteer_id, count(distinct kid_id) as kids from volunteer_kid_assignments
         where is_active group by volunteer_id),
base as (
  select u.id as volunteer_id, coalesce(p.sessions, 0)::bigint as sessions,
    coalesce(p.attended, 0)::bigint as attended, coalesce(k.kids, 0)::bigint as kids
  from users u left join per_vol p on p.volunteer_id = u.id left join kids k on k.volunteer_id = u.id
  where u.role = 'volunteer' and u.is_active)
select volunteer_id, sessions, attended, (sessions - attended)::bigint as missed, kids,
  case when sessions > 0 then floor(attended * 100.0 / sessions + 0.5)::int end as reliability,
  case when sessions = 0 then null
       when floor(attended * 100.0 / sessions + 0.5) >= 80 then 'good'
       when floor(attended * 100.0 / sessions + 0.5) >= 70 then 'watch' else 'low' end as band
from base
"""

SESSION_RATING_TALLY_SQL = """
with logs as (select distinct on (id) * from session_logs),
assigned as (select distinct volunteer_id, kid_id from volunteer_kid_assignments where is_active),
n_assigned as (select volunteer_id, count(*) as ka from assigned group by volunteer_id),
tally as (
  select session_id, volunteer_id,
    count(*) filter (where rating = 'struggling') as struggling,
    count(*) filter (where rating = 'okay') as okay,
    count(*) filter (where rating = 'nailed_it') as nailed_it,
    count(distinct kid_id) as kids_rated
  from logs group by session_id, volunteer_id),
rated_assigned as (
  select l.session_id, a.volunteer_id, count(distinct l.kid_id) as ra
  from logs l join assigned a on a.kid_id = l.kid_id
  group by l.session_id, a.volunteer_id)
select t.session_id, t.volunteer_id, t.struggling::bigint as struggling, t.okay::bigint as okay,
  t.nailed_it::bigint as nailed_it, t.kids_rated::bigint as kids_rated,
  coalesce(n.ka, 0)::bigint as kids_assigned,
  t.kids_rated::double / nullif(coalesce(n.ka, 0), 0) as completion,
  coalesce(r.ra, 0) = coalesce(n.ka, 0) as all_rated
from tally t left join n_assigned n on n.volunteer_id = t.volunteer_id
left join rated_assigned r on r.session_id = t.session_id and r.volunteer_id = t.volunteer_id
"""

FUNDING_GAP_SQL = """
select id as drive_id, goal_amount - coalesce(raised_amount, 0) as gap,
  greatest((year(least(end_date, (AS_OF at time zone 'UTC')::date)) * 12
            + month(least(end_date, (AS_OF at time zone 'UTC')::date)))
           - (year(start_date) * 12 + month(start_date)) + 1, 1)::int as months,
  coalesce(raised_amount, 0) / greatest((year(least(end_date, (AS_OF at time zone 'UTC')::date)) * 12
            + month(least(end_date, (AS_OF at time zone 'UTC')::date)))
           - (year(start_date) * 12 + month(start_date)) + 1, 1) as burn_rate,
  case when goal_amount > 0 then floor(coalesce(raised_amount, 0) * 100.0 / goal_amount + 0.5)::int
    end as pct
from fund_drives
"""

LEVEL_DISTRIBUTION_SQL = """
with lv as (select * from (values ('english','letter'),('english','word'),('english','sentence'),
  ('english','story'),('english','advanced'),('math','pre_number'),('math','number_recognition'),
  ('math','basic_operations'),('math','advanced_operations'),('math','syllabus_aligned')) t(subject, level))
select lv.subject, lv.level, (select count(*) from kids k where k.is_active and
  ((lv.subject = 'english' and k.english_level = lv.level)
   or (lv.subject = 'math' and k.math_level = lv.level)))::bigint as kids
from lv
"""

DATASET_CENSUS_SQL = """
with c as (
  select 'chapters' as entity, (select count(*) from chapters) as count union all
  select 'users', (select count(*) from users) union all
  select 'kids', (select count(*) from kids) union all
  select 'sessions', (select count(*) from session_events) union all
  select 'rsvps', (select count(*) from session_rsvps) union all
  select 'logs', (select count(distinct id) from session_logs) union all
  select 'drives', (select count(*) from fund_drives) union all
  select 'items', (select count(*) from wishlist_items) union all
  select 'coordinator', (select count(*) from users where role = 'coordinator') union all
  select 'volunteer', (select count(*) from users where role = 'volunteer') union all
  select 'donor', (select count(*) from users where role = 'donor'))
select entity, count::bigint as count,
  case when entity in ('kids', 'volunteer') then (count // (select count(*) from chapters))::bigint
  end as per_chapter
from c
"""

# Reference SQL over the at-risk mart (CTE ``mart``) joined to chapters.
CHAPTER_RISK_ROLLUP_SQL = """
, j as (select m.*, c.state, c.city from mart m join chapters c on c.id = m.chapter_id)
select case grouping(state, city, chapter_id) when 0 then 'chapter' when 1 then 'city'
         when 3 then 'state' else 'all' end as level,
  state, city, chapter_id, count(*)::bigint as kids,
  count(*) filter (where risk_level = 'high')::bigint as high,
  count(*) filter (where risk_level = 'medium')::bigint as medium,
  count(*) filter (where risk_level = 'low')::bigint as low,
  count(*) filter (where at_risk)::bigint as at_risk
from j group by rollup (state, city, chapter_id)
"""

# Reference SQL over the at-risk mart (CTE ``mart``) and demand mart (CTE ``demand``).
AT_RISK_RESOURCE_COST_SQL = """
select d.chapter_id, count(distinct d.kid_id)::bigint as kids,
  sum((d.math_resource_needed is not null)::int + (d.english_resource_needed is not null)::int
      + (d.supplementary_resource is not null)::int)::bigint as items,
  sum((coalesce(case when d.english_resource_needed is not null then
        case m.current_english_level when 'letter' then 140 when 'word' then 160
          when 'sentence' then 200 when 'story' then 380 when 'advanced' then 240 end end, 0)
     + coalesce(case when d.math_resource_needed is not null then
        case m.current_math_level when 'pre_number' then 280 when 'number_recognition' then 160
          when 'basic_operations' then 200 when 'advanced_operations' then 240
          when 'syllabus_aligned' then 220 end end, 0)
     + case when d.supplementary_resource is not null then 280 else 0 end)::decimal(18,2))
    ::decimal(18,2) as cost
from demand d join mart m on m.kid_id = d.kid_id where m.at_risk
group by d.chapter_id
"""

DASHBOARD_STATS_SQL = """
, latest as (select * from (select *, row_number() over (partition by kid_id
    order by predicted_at desc, id desc) as rn from ml_predictions where predicted_at <= AS_OF)
    where rn = 1),
ak as (select chapter_id, count(*) as n from kids where is_active group by chapter_id),
av as (select chapter_id, count(*) as n from users where role = 'volunteer' and is_active
       group by chapter_id),
st as (select chapter_id, count(*) as n from session_events
       where session_date >= date_trunc('week', (AS_OF at time zone 'UTC')::date) group by chapter_id),
ar as (select k.chapter_id, count(distinct k.id) as n from kids k join latest l on l.kid_id = k.id
       where k.is_active and l.at_risk group by k.chapter_id),
dr as (select chapter_id, arg_min(case when goal_amount > 0 and raised_amount is not null
         then round(raised_amount * 100.0 / goal_amount, 1) end, id) as pct
       from fund_drives where is_active group by chapter_id),
oi as (select count(*) as n from wishlist_items where status = 'open')
select c.id as chapter_id, coalesce(ak.n, 0)::bigint as active_kids,
  coalesce(av.n, 0)::bigint as active_volunteers, coalesce(st.n, 0)::bigint as sessions_this_week,
  coalesce(ar.n, 0)::bigint as at_risk_kids, dr.pct as drive_pct,
  (select n from oi)::bigint as open_items
from chapters c left join ak on ak.chapter_id = c.id left join av on av.chapter_id = c.id
left join st on st.chapter_id = c.id left join ar on ar.chapter_id = c.id
left join dr on dr.chapter_id = c.id
union all
select null, (select count(*) from kids where is_active),
  (select count(*) from users where role = 'volunteer' and is_active),
  (select count(*) from session_events
     where session_date >= date_trunc('week', (AS_OF at time zone 'UTC')::date)),
  (select count(distinct k.id) from kids k join latest l on l.kid_id = k.id
     where k.is_active and l.at_risk),
  (select case when goal_amount > 0 and raised_amount is not null
     then round(raised_amount * 100.0 / goal_amount, 1) end from fund_drives
     where is_active order by id limit 1),
  (select n from oi)
"""

RELIABILITY_SUMMARY_SQL = """
select floor(avg(reliability) + 0.5)::int as mean_reliability,
  count(*) filter (where reliability < 70)::bigint as below_threshold,
  coalesce(sum(kids) filter (where reliability < 70), 0)::bigint as kids_affected
from vr where reliability is not null
"""

ATTENDANCE_TREND_SQL = """
with d as (select (AS_OF at time zone 'UTC')::date as d),
cal as (select (date_trunc('week', (select d from d)) - to_days(7 * i))::date as week_start
        from range(8) t(i)),
wk as (select id as session_id, chapter_id, date_trunc('week', session_date)::date as week_start
       from session_events where session_date >= (select min(week_start) from cal)
         and session_date <= (select d from d)),
met as (select distinct week_start, chapter_id from wk),
ak as (select id as kid_id, chapter_id from kids where is_active),
av as (select id as volunteer_id, chapter_id from users where role = 'volunteer' and is_active),
kd as (select m.week_start, count(*) as n from met m join ak using (chapter_id) group by 1),
vd as (select m.week_start, count(*) as n from met m join av using (chapter_id) group by 1),
kn as (select x.week_start, count(*) as n from
         (select distinct l.kid_id, w.week_start from session_logs l join wk w using (session_id)) x
         join ak using (kid_id) join met m on m.week_start = x.week_start and m.chapter_id = ak.chapter_id
       group by 1),
vn as (select x.week_start, count(*) as n from
         (select distinct r.volunteer_id, w.week_start from session_rsvps r join wk w using (session_id)
          where r.status = 'confirmed') x
         join av using (volunteer_id) join met m on m.week_start = x.week_start and m.chapter_id = av.chapter_id
       group by 1)
select cal.week_start,
  floor(coalesce(kn.n, 0) * 100.0 / nullif(kd.n, 0) + 0.5)::int as kids_pct,
  floor(coalesce(vn.n, 0) * 100.0 / nullif(vd.n, 0) + 0.5)::int as volunteers_pct
from cal left join kd using (week_start) left join vd using (week_start)
left join kn using (week_start) left join vn using (week_start)
"""

RETENTION_CHURN_SQL = """
with d as (select (AS_OF at time zone 'UTC')::date as d),
fm as (select date_trunc('month', min(enrolled_date))::date as f from kids where enrolled_date is not null),
months as (select m::date as month, least(last_day(m::date), (select d from d)) as month_end
           from fm, generate_series(fm.f, date_trunc('month', (select d from d)), interval 1 month) t(m)),
ld as (select kid_id, (logged_at at time zone 'UTC')::date as ldate from session_logs
       where logged_at is not null),
per as (select m.month, m.month_end, k.id,
          coalesce((select max(ld.ldate) from ld where ld.kid_id = k.id and ld.ldate <= m.month_end),
                   k.enrolled_date) as seen
        from months m join kids k on k.enrolled_date is not null and k.enrolled_date <= m.month_end),
agg as (select month, count(*) as counted, count(*) filter (where seen >= month_end - 28) as active
        from per group by month),
allm as (select m.month, coalesce(a.counted, 0) as counted, coalesce(a.active, 0) as active
         from months m left join agg a using (month)),
c as (select *, first_value(counted) over (order by month) as cohort, counted - active as churned
      from allm)
select month, active::bigint as active, churned::bigint as churned,
  (churned - coalesce(lag(churned) over (order by month), 0))::bigint as churn_change,
  floor(active * 100.0 / nullif(cohort, 0) + 0.5)::int as retention_pct,
  (100 - floor(active * 100.0 / nullif(cohort, 0) + 0.5))::int as churn_pct
from c
"""

LITERACY_TREND_SQL = """
with e as (select kid_id, id, logged_at,
             date_trunc('month', logged_at at time zone 'UTC')::date as month,
             list_position(['letter','word','sentence','story','advanced'], level_covered) as idx
           from session_logs where subject = 'english' and logged_at is not null
             and logged_at <= AS_OF
             and level_covered in ('letter','word','sentence','story','advanced')),
pm as (select kid_id, month, idx from (select *, row_number() over (partition by kid_id, month
         order by logged_at desc, id desc) as rn from e) where rn = 1),
months as (select m::date as month from generate_series((select min(month) from e),
             date_trunc('month', AS_OF at time zone 'UTC'), interval 1 month) t(m)),
starts as (select kid_id, min(month) as s from e group by kid_id),
grid as (select s.kid_id, m.month from starts s join months m on m.month >= s.s),
filled as (select g.kid_id, g.month, last_value(pm.idx ignore nulls) over (partition by g.kid_id
             order by g.month rows between unbounded preceding and current row) as v
           from grid g left join pm using (kid_id, month)),
a as (select month, avg(v) as avg_level from filled group by month)
select month, avg_level, avg_level - lag(avg_level) over (order by month) as change,
  100.0 * (avg_level / first_value(avg_level) over (order by month) - 1) as growth_pct
from a
"""

FUND_TREND_SQL = """
with g as (select i.fund_drive_id as drive_id,
             date_trunc('month', d.donated_at at time zone 'UTC')::date as month,
             d.amount::decimal(18,2) as amount
           from donations d join wishlist_items i on i.id = d.wishlist_item_id
           where i.fund_drive_id is not null and d.donated_at is not null),
per as (select drive_id, month, sum(amount) as r from g group by 1, 2),
span as (select drive_id, min(month) as a, max(month) as b from per group by 1),
grid as (select drive_id, m::date as month from span, generate_series(a, b, interval 1 month) t(m))
select grid.drive_id, grid.month, coalesce(per.r, 0)::decimal(18,2) as raised,
  sum(coalesce(per.r, 0)) over (partition by grid.drive_id order by grid.month)::decimal(18,2)
    as cumulative,
  f.goal_amount as needed
from grid left join per using (drive_id, month) left join fund_drives f on f.id = grid.drive_id
"""

# Reference SQL for the KPI scorecard over CTEs ``lit``, ``att``, ``rel`` and ``ret``
# (the literacy, attendance, reliability-summary and retention results).
KPI_SCORECARD_SQL = """
, v as (
  select 'progress' as kpi, (select change from lit order by month desc limit 1)::double as value,
    0.0 as target
  union all select 'attendance', (select kids_pct from att order by week_start desc limit 1)::double, 80.0
  union all select 'reliability', (select mean_reliability from rel)::double, 80.0
  union all select 'retention', (select retention_pct from ret order by month desc limit 1)::double, 90.0
  union all select 'funding', (select floor(sum(raised_amount) * 100.0 / sum(goal_amount) + 0.5)
      from fund_drives where is_active and goal_amount > 0)::double, 85.0
  union all select 'hygiene', null::double, 75.0)
select kpi, value, target,
  case when value is null then null when kpi = 'progress' then value > target
       else value >= target end as met
from v
"""


def volunteer_load_balance(chapters: DataFrame, kids: DataFrame, users: DataFrame,
                           assignments: DataFrame) -> DataFrame:
    """Per chapter: active kids, active volunteers, kids per volunteer, the busiest
    volunteer's load and active kids with no active volunteer, for planning
    assignments. Loads count distinct active kids per active volunteer."""
    ak = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"), "chapter_id")
    av = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"), "chapter_id")
    links = (assignments.filter(is_true(F.col("is_active"))).select("volunteer_id", "kid_id")
             .join(ak.select("kid_id"), "kid_id", "left_semi")
             .join(av.select("volunteer_id"), "volunteer_id", "left_semi").distinct())
    load = (links.groupBy("volunteer_id").agg(F.count(F.lit(1)).alias("_load"))
            .join(av, "volunteer_id").groupBy("chapter_id").agg(F.max("_load").alias("max_load")))
    uncovered = (ak.join(links.select("kid_id"), "kid_id", "left_anti").groupBy("chapter_id")
                 .agg(F.count(F.lit(1)).alias("kids_without_volunteer")))
    nk = ak.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("active_kids"))
    nv = av.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("active_volunteers"))
    c = chapters.filter(is_true(F.col("is_active"))).select(F.col("id").alias("chapter_id"))
    out = (c.join(nk, "chapter_id", "left").join(nv, "chapter_id", "left")
           .join(load, "chapter_id", "left").join(uncovered, "chapter_id", "left"))
    kids_n = F.coalesce("active_kids", F.lit(0))
    vols_n = F.coalesce("active_volunteers", F.lit(0))
    return out.select(
        "chapter_id", kids_n.cast("bigint").alias("active_kids"),
        vols_n.cast("bigint").alias("active_volunteers"),
        F.try_divide(kids_n.cast("double"), F.nullif(vols_n, F.lit(0)).cast("double"))
        .alias("kids_per_volunteer"),
        F.coalesce("max_load", F.lit(0)).cast("bigint").alias("max_load"),
        F.coalesce("kids_without_volunteer", F.lit(0)).cast("bigint").alias("kids_without_volunteer"))


VOLUNTEER_LOAD_BALANCE_SQL = """
with ak as (select id as kid_id, chapter_id from kids where is_active),
av as (select id as volunteer_id, chapter_id from users where role = 'volunteer' and is_active),
links as (select distinct a.volunteer_id, a.kid_id from volunteer_kid_assignments a
          where a.is_active and a.kid_id in (select kid_id from ak)
            and a.volunteer_id in (select volunteer_id from av)),
load as (select av.chapter_id, max(n) as max_load from (select volunteer_id, count(*) as n
         from links group by 1) l join av using (volunteer_id) group by 1),
unc as (select chapter_id, count(*) as n from ak where kid_id not in (select kid_id from links)
        group by 1),
nk as (select chapter_id, count(*) as n from ak group by 1),
nv as (select chapter_id, count(*) as n from av group by 1)
select c.id as chapter_id, coalesce(nk.n, 0)::bigint as active_kids,
  coalesce(nv.n, 0)::bigint as active_volunteers,
  coalesce(nk.n, 0)::double / nullif(coalesce(nv.n, 0), 0) as kids_per_volunteer,
  coalesce(load.max_load, 0)::bigint as max_load, coalesce(unc.n, 0)::bigint as kids_without_volunteer
from chapters c left join nk on nk.chapter_id = c.id left join nv on nv.chapter_id = c.id
left join load on load.chapter_id = c.id left join unc on unc.chapter_id = c.id
where c.is_active
"""

# Reference SQL for the alert feed's order and targets (message wording is open).
DASHBOARD_ALERT_ORDER_SQL = """
with latest as (select * from (select *, row_number() over (partition by kid_id
    order by predicted_at desc, id desc) as rn from ml_predictions where predicted_at <= AS_OF)
    where rn = 1),
k as (select 1 as p, risk_score as s, kid_id as ref_id, 'at_risk_kid' as type, 'high' as severity
      from latest where at_risk and risk_level = 'high'
      order by risk_score desc nulls last, kid_id limit 5),
last as (select volunteer_id, max(logged_at) as l from session_logs where logged_at <= AS_OF group by 1),
v as (select 2 as p, null::double as s, u.id as ref_id, 'inactive_volunteer' as type,
        'medium' as severity
      from users u left join last on last.volunteer_id = u.id
      where u.role = 'volunteer' and u.is_active
        and (last.l is null or (last.l at time zone 'UTC')::date < (AS_OF at time zone 'UTC')::date - 14)),
o as (select 3 as p, null::double as s, null::bigint as ref_id, 'open_items' as type,
        'low' as severity from wishlist_items where status = 'open' limit 1),
a as (select * from k union all select * from v union all select * from o)
select * from (select row_number() over (order by p, s desc nulls last, ref_id)::int as position,
                type, ref_id, severity from a) where position <= 10
"""

# Reference SQL for the decision list's rows and values (message wording is open).
DECISION_ALERT_VALUES_SQL = """
, latest as (select * from (select *, row_number() over (partition by kid_id
    order by predicted_at desc, id desc) as rn from ml_predictions where predicted_at <= AS_OF)
    where rn = 1),
gap as (select id as drive_id, goal_amount - coalesce(raised_amount, 0) as gap,
          case when goal_amount > 0 then floor(coalesce(raised_amount, 0) * 100.0 / goal_amount + 0.5)
          end as pct, is_active from fund_drives)
select 'high_risk_kid' as type, kid_id as ref_id, risk_score as value from latest where risk_level = 'high'
union all select 'low_reliability', volunteer_id, reliability::double from vr where reliability < 70
union all select 'underfunded_drive', drive_id, gap from gap where is_active and pct < 90
union all select 'open_items', null, count(*)::double from wishlist_items where status = 'open'
"""


def chapter_engagement_trend(chapters: DataFrame, kids: DataFrame, sessions: DataFrame,
                             logs: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Per active chapter and Monday week (the last ``weeks`` up to ``as_of``):
    sessions held, active kids, active kids logged at one of the chapter's
    sessions that week, and their share (null without active kids).

    Spots chapters losing kids before the risk scores move; weeks without a
    session are listed with zero sessions so gaps stay visible.
    """
    d = as_of_date(as_of)
    last_monday = monday_of(d)
    first_monday = F.date_sub(last_monday, 7 * (weeks - 1))
    ch = chapters.filter(is_true(F.col("is_active"))).select(F.col("id").alias("chapter_id"))
    grid = ch.select("chapter_id", F.explode(F.sequence(first_monday, last_monday,
                                                        F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    wk = (sessions.filter((F.col("session_date") >= first_monday) & (F.col("session_date") <= d))
          .select(F.col("id").alias("session_id"), "chapter_id",
                  monday_of(F.col("session_date")).alias("week_start")))
    held = wk.groupBy("chapter_id", "week_start").agg(_count("sessions_held"))
    ak = kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"), "chapter_id")
    n_kids = ak.groupBy("chapter_id").agg(_count("active_kids"))
    logged = (logs.select("kid_id", "session_id").join(wk, "session_id")
              .join(ak, ["kid_id", "chapter_id"], "left_semi")
              .groupBy("chapter_id", "week_start").agg(F.count_distinct("kid_id").alias("kids_logged")))
    out = (grid.join(held, ["chapter_id", "week_start"], "left")
           .join(n_kids, "chapter_id", "left").join(logged, ["chapter_id", "week_start"], "left"))
    k = F.coalesce("active_kids", F.lit(0))
    lg = F.coalesce("kids_logged", F.lit(0))
    return out.select("chapter_id", "week_start",
                      F.coalesce("sessions_held", F.lit(0)).cast("bigint").alias("sessions_held"),
                      k.cast("bigint").alias("active_kids"), lg.cast("bigint").alias("kids_logged"),
                      F.try_divide(lg.cast("double"), F.nullif(k, F.lit(0)).cast("double"))
                      .alias("share"))


CHAPTER_ENGAGEMENT_TREND_SQL = """
with d as (select (AS_OF at time zone 'UTC')::date as d),
cal as (select (date_trunc('week', (select d from d)) - to_days(7 * i))::date as week_start
        from range(8) t(i)),
grid as (select c.id as chapter_id, cal.week_start from chapters c, cal where c.is_active),
wk as (select id as session_id, chapter_id, date_trunc('week', session_date)::date as week_start
       from session_events where session_date >= (select min(week_start) from cal)
         and session_date <= (select d from d)),
held as (select chapter_id, week_start, count(*) as n from wk group by 1, 2),
ak as (select id as kid_id, chapter_id from kids where is_active),
nk as (select chapter_id, count(*) as n from ak group by 1),
lg as (select w.chapter_id, w.week_start, count(distinct l.kid_id) as n
       from session_logs l join wk w using (session_id)
       join ak on ak.kid_id = l.kid_id and ak.chapter_id = w.chapter_id group by 1, 2)
select g.chapter_id, g.week_start, coalesce(held.n, 0)::bigint as sessions_held,
  coalesce(nk.n, 0)::bigint as active_kids, coalesce(lg.n, 0)::bigint as kids_logged,
  coalesce(lg.n, 0)::double / nullif(coalesce(nk.n, 0), 0) as share
from grid g left join held using (chapter_id, week_start) left join nk using (chapter_id)
left join lg using (chapter_id, week_start)
"""


def tutor_continuity(kids: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """Per active kid with logs: logs, distinct rating volunteers, and how often the
    volunteer changes from one log to the next in log order (logged_at, id).

    Consecutive logs are paired by joining each log's position to the next one in
    a range-partitioned global order, so a kid with a very long history is spread
    over many tasks instead of one ``lag`` window partition.
    """
    from ..functions.ranking import with_global_position
    from .staging import logs_until
    lg = logs_until(logs, as_of, ["id", "kid_id", "volunteer_id", "logged_at"])
    lg = lg.join(kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id")),
                 "kid_id", "left_semi")
    placed = with_global_position(lg, [F.col("kid_id"), F.col("logged_at"), F.col("id")], "_p")
    nxt = placed.select("kid_id", (F.col("_p") - 1).alias("_p"), F.col("volunteer_id").alias("_nv"))
    pairs = placed.join(nxt, ["kid_id", "_p"])
    changes_ = pairs.groupBy("kid_id").agg(
        F.count_if(~F.col("volunteer_id").eqNullSafe(F.col("_nv"))).alias("volunteer_changes"))
    per = lg.groupBy("kid_id").agg(_count("logs"),
                                   F.count_distinct("volunteer_id").alias("volunteers"))
    out = per.join(changes_, "kid_id", "left")
    ch = F.coalesce("volunteer_changes", F.lit(0))
    return out.select("kid_id", F.col("logs").cast("bigint"), F.col("volunteers").cast("bigint"),
                      ch.cast("bigint").alias("volunteer_changes"),
                      F.try_divide(ch.cast("double"), (F.col("logs") - 1).cast("double"))
                      .alias("change_rate"))


TUTOR_CONTINUITY_SQL = """
with l as (select distinct on (id) id, kid_id, volunteer_id, logged_at from session_logs
           where logged_at is not null and logged_at <= AS_OF
             and kid_id in (select id from kids where is_active)),
s as (select *, lead(volunteer_id) over (partition by kid_id order by logged_at, id) as nv,
        row_number() over (partition by kid_id order by logged_at desc, id desc) as rn_last from l)
select kid_id, count(*)::bigint as logs, count(distinct volunteer_id)::bigint as volunteers,
  (count(*) filter (where rn_last > 1 and volunteer_id is distinct from nv))::bigint as volunteer_changes,
  (count(*) filter (where rn_last > 1 and volunteer_id is distinct from nv))::double
    / nullif(count(*) - 1, 0) as change_rate
from s group by kid_id
"""


def chapter_funding_need(chapters: DataFrame, kids: DataFrame, items: DataFrame,
                         drives: DataFrame) -> DataFrame:
    """Per active chapter: open wishlist items and their cost, the money its active
    drives still lack, and the open cost no drive covers, to steer donors.

    An item belongs to its kid's chapter, else to its drive's chapter. Money is
    summed as decimal(18,2) so totals do not depend on order.
    """
    it = (items.filter(F.col("status") == "open").select("id", "kid_id", "fund_drive_id",
                                                         F.col("amount_needed").cast("decimal(18,2)")
                                                         .alias("_amt"))
          .join(kids.select(F.col("id").alias("kid_id"), F.col("chapter_id").alias("_kc")),
                "kid_id", "left")
          .join(drives.select(F.col("id").alias("fund_drive_id"), F.col("chapter_id").alias("_dc")),
                "fund_drive_id", "left")
          .withColumn("chapter_id", F.coalesce("_kc", "_dc")))
    need = it.groupBy("chapter_id").agg(_count("open_items"), F.sum("_amt").alias("_cost"))
    gap = (drives.filter(is_true(F.col("is_active")))
           .withColumn("_g", F.greatest(F.col("goal_amount") - F.coalesce("raised_amount", F.lit(0.0)),
                                        F.lit(0.0)).cast("decimal(18,2)"))
           .groupBy("chapter_id").agg(F.sum("_g").alias("_gap")))
    c = chapters.filter(is_true(F.col("is_active"))).select(F.col("id").alias("chapter_id"))
    out = c.join(need, "chapter_id", "left").join(gap, "chapter_id", "left")
    cost = F.coalesce("_cost", F.lit(0)).cast("decimal(18,2)")
    g = F.coalesce("_gap", F.lit(0)).cast("decimal(18,2)")
    return out.select("chapter_id", F.coalesce("open_items", F.lit(0)).cast("bigint").alias("open_items"),
                      cost.alias("open_cost"), g.alias("drive_gap"),
                      F.greatest(cost - g, F.lit(0)).cast("decimal(18,2)").alias("uncovered"))


CHAPTER_FUNDING_NEED_SQL = """
with it as (select i.amount_needed::decimal(18,2) as amt, coalesce(k.chapter_id, d.chapter_id) as chapter_id
            from wishlist_items i left join kids k on k.id = i.kid_id
            left join fund_drives d on d.id = i.fund_drive_id where i.status = 'open'),
need as (select chapter_id, count(*) as n, sum(amt) as cost from it group by 1),
gap as (select chapter_id, sum(greatest(goal_amount - coalesce(raised_amount, 0), 0)::decimal(18,2)) as g
        from fund_drives where is_active group by 1)
select c.id as chapter_id, coalesce(need.n, 0)::bigint as open_items,
  coalesce(need.cost, 0)::decimal(18,2) as open_cost, coalesce(gap.g, 0)::decimal(18,2) as drive_gap,
  greatest(coalesce(need.cost, 0) - coalesce(gap.g, 0), 0)::decimal(18,2) as uncovered
from chapters c left join need on need.chapter_id = c.id left join gap on gap.chapter_id = c.id
where c.is_active
"""

# Reference SQL for hygiene scores (DuckDB, tables as views).
COMPLIANCE_SCORES_SQL = """
with c as (select date_trunc('month', assessed_on)::date as month, kid_id,
    upper(trim(category)[1]) || lower(trim(category)[2:]) as category, passed from assessments
  where passed is not null qualify row_number() over (partition by kid_id, date_trunc('month', assessed_on),
    lower(trim(category)) order by assessed_on desc, id desc) = 1),
p as (select month, category, 100.0::double * avg(passed::int) as score from c group by all),
a as (select * from p union all select month, 'overall', avg(score) from p group by month)
select month, category, score, case when score >= 80 then 'good' when score >= 70 then 'watch' else 'low' end as band
from a
"""
