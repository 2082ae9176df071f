"""The nightly warehouse build and its historical backfill.

``warehouse_refresh`` stages the raw tables, builds the per-kid feature table,
publishes the rule-based at-risk and resource-demand marts and runs the 16
schema tests. ``risk_mart_backfill`` rebuilds the at-risk mart as it stood at
each Sunday of a date range in one job: logs are summed per kid and week, the
four weeks before are looked up for the 28-day measures, and the Sundays are
spelled out only after the last shuffle, so no task sorts or groups more rows
than there are logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.common import RECENT_DAYS, is_true, scratch_path
from ..functions.levels import rating_num
from ..operators import features as feat
from ..operators import quality, rules, staging
from ..sources.sinks import Publication, materialize
from ..sources.tables import Tables
from .jobs import DEFAULT_AS_OF


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Stage, build features and marts, test them; returns the at-risk mart.

    Staged kids, logs and RSVPs are published as views. ``kid_features``, ``at_risk_mart``,
    ``resource_demand_mart`` and ``schema_test_results`` go to ``out_dir`` and replace their
    last versions together when all are written; read them with ``sinks.read_published``. The
    features are computed once and read back for everything built from them. The default
    folder is a new one under the session's checkpoint folder; without one nothing is written.
    """
    t = Tables(spark, data_dir)
    materialize(staging.stage_kids(t.kids), "stg_kids", "view")
    materialize(staging.stage_logs(t.session_logs), "stg_session_logs", "view")
    materialize(staging.stage_rsvps(t.session_rsvps), "stg_rsvps", "view")
    root = out_dir or scratch_path(spark, "warehouse")
    build = Publication(spark, root) if root else None

    def table(name: str, df: DataFrame) -> DataFrame:
        return build.write(name, df) if build else df

    kid_features = table("kid_features", feat.warehouse_features(
        t.kids, t.session_logs, t.session_rsvps, t.volunteer_kid_assignments, as_of))
    mart = table("at_risk_mart", rules.at_risk_mart(kid_features))
    if build:
        table("resource_demand_mart", rules.resource_demand_mart(kid_features, as_of))
        table("schema_test_results", quality.warehouse_schema_tests(
            t.session_logs, t.kids, kid_features, mart))
        build.publish()
    return mart


# ---------------------------------------------------------------- backfill

def _day_end(day: Column) -> Column:
    return F.to_timestamp(F.concat(day.cast("string"), F.lit(" 23:59:59")))


def _weekly_logs(logs: DataFrame, last_sunday: Column) -> DataFrame:
    """One row per kid and week with logs; weeks end on Sunday (``_week``) at 23:59:59.

    ``_all`` measures the week's logs: how many, sum of ratings, struggling ones, latest time.
    ``_end`` measures those at the very end of the week, which a 28-day window that starts
    there still holds. ``_stuck`` tells whether the kid's latest three logs by then share a lesson.
    """
    logs = (logs.filter(F.col("logged_at").isNotNull())
            .select("id", "kid_id", rating_num("rating", unknown=2).alias("_r"), "chapter_covered",
                    "logged_at")
            .dropDuplicates(["kid_id", "id"]))
    # first Sunday whose end-of-day is at or after the log
    sunday = F.next_day(F.date_sub(F.to_date("logged_at"), 1), "SUN")
    logs = logs.withColumn("_week", F.when(F.col("logged_at") <= _day_end(sunday), sunday)
                           .otherwise(F.date_add(sunday, 7))).filter(F.col("_week") <= last_sunday)

    at_end = F.col("logged_at") == _day_end(F.col("_week"))
    measures = {f"{name}{i}": f(F.when(among, value)) for name, among in (
        ("_all", F.lit(True)), ("_end", at_end)) for i, (f, value) in enumerate((
            (F.count, F.lit(1)), (F.sum, F.col("_r")), (F.count, F.when(F.col("_r") == 1, 1)),
            (F.max, F.col("logged_at"))))}
    per_week = logs.groupBy("kid_id", "_week").agg(*[c.alias(n) for n, c in measures.items()])

    # a week's measures follow its latest three logs, the only ones a later week can need
    latest = Window.partitionBy("kid_id", "_week").orderBy(F.col("logged_at").desc(),
                                                           F.col("id").desc())
    top3 = (logs.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= 3)
            .select("kid_id", "_week", "logged_at", "id", F.struct("chapter_covered").alias("_lesson")))
    rows = top3.unionByName(per_week, allowMissingColumns=True)
    order = "(PARTITION BY kid_id ORDER BY _week, _all0 NULLS FIRST, logged_at, id)"
    lessons = [F.expr(f"lag(_lesson, {k}) IGNORE NULLS OVER {order}")["chapter_covered"]
               for k in (1, 2, 3)]
    return (rows.withColumn("_stuck", F.coalesce(
        (lessons[0] == lessons[1]) & (lessons[1] == lessons[2]), F.lit(False)).cast("int"))
        .filter(F.col("_all0").isNotNull())
        .select("kid_id", "_week", "_stuck", *[
            F.struct(*[F.col(f"{name}{i}").alias(c) for i, c in enumerate(
                ("logs", "ratings", "struggles", "last"))]).alias(name) for name in ("_all", "_end")]))


def risk_mart_backfill(spark: SparkSession, data_dir: str, start="2024-09-01",
                       end=DEFAULT_AS_OF[:10]) -> DataFrame:
    """The at-risk mart at every Sunday 23:59:59 UTC in [start, end].

    Kid activity, RSVPs and assignments are taken as currently stored.
    """
    t = Tables(spark, data_dir)
    first_sunday = F.next_day(F.date_sub(F.to_date(F.lit(str(start))), 1), "SUN")
    last_sunday = F.date_sub(F.next_day(F.to_date(F.lit(str(end))), "SUN"), 7)

    # a week's row stands for the Sundays up to the kid's next week with logs, the first row
    # also for those before; the four weeks with logs before it reach into the 28-day windows
    weeks = Window.partitionBy("kid_id").orderBy("_week")
    spans = _weekly_logs(t.session_logs, last_sunday).select(
        "kid_id", "_week", "_stuck",
        F.coalesce(F.date_sub(F.lead("_week").over(weeks), 7), last_sunday).alias("_to"),
        F.when(F.lag("_week").over(weeks).isNotNull(), F.col("_week")).alias("_from"),
        *[F.lag(F.struct("_week", "_all", "_end"), k).over(weeks).alias(f"_w{k}") for k in range(5)])
    cons = (t.volunteer_kid_assignments.filter(is_true(F.col("is_active")))
            .select("kid_id", "volunteer_id")
            .join(feat.volunteer_rsvp_counts(t.session_rsvps), "volunteer_id", "left")
            .groupBy("kid_id").agg(F.sum(F.coalesce("rsvp_confirmed", F.lit(0))).alias("_conf"),
                                   F.sum(F.coalesce("rsvp_total", F.lit(0))).alias("_tot")))
    kids = t.kids.filter(is_true(F.col("is_active"))).select(F.col("id").alias("kid_id"))
    since = F.greatest(F.col("_from"), first_sunday)
    until = F.coalesce("_to", last_sunday)
    rows = (kids.join(cons, "kid_id", "left").join(spans, "kid_id", "left")
            .filter(since <= until)
            .withColumn("as_of_date", F.explode(F.sequence(since, until, F.expr("INTERVAL 7 DAYS")))))

    day, window_start = F.col("as_of_date"), F.date_sub("as_of_date", RECENT_DAYS)
    held = [F.when((F.col(f"_w{k}._week") > window_start) & (F.col(f"_w{k}._week") <= day),
                   F.col(f"_w{k}._all"))
            .when(F.col(f"_w{k}._week") == window_start, F.col(f"_w{k}._end")) for k in range(5)]

    def total(measure: str) -> Column:
        return sum((F.coalesce(h[measure], F.lit(0)) for h in held), F.lit(0))

    last_recent = F.greatest(*[h["last"] for h in held])
    wf = rows.select(
        "as_of_date", "kid_id", "_conf", "_tot", total("logs").alias("_logs"),
        total("ratings").alias("_ratings"), total("struggles").alias("consecutive_struggles"),
        last_recent.alias("_last_recent"),
        F.when(F.col("_week") <= day, F.col("_stuck")).alias("_stuck")).select(
        "as_of_date", "kid_id",
        F.when(F.col("_last_recent").isNotNull(), 1.0).otherwise(0.0).alias("attendance_rate"),
        F.coalesce(F.try_divide(F.col("_ratings").cast("double"), F.col("_logs").cast("double")),
                   F.lit(2.0)).alias("avg_rating"),
        "consecutive_struggles",
        F.coalesce(F.col("_stuck"), F.lit(0)).alias("stuck_flag"),
        F.coalesce(F.round((F.unix_micros(_day_end(day)) - F.unix_micros("_last_recent"))
                           / F.lit(86400e6), 0).cast("int"), F.lit(30)).alias("days_since_last_session"),
        F.coalesce(F.try_divide(F.col("_conf").cast("double"), F.col("_tot").cast("double")),
                   F.lit(1.0)).alias("volunteer_consistency"))
    s = rules.warehouse_risk_score(wf).cast("int")
    return wf.select("as_of_date", "kid_id", s.alias("risk_score_raw"),
                     F.when(s >= 3, "high").when(s == 2, "medium").otherwise("low").alias("risk_level"),
                     (s >= 2).alias("at_risk"))
