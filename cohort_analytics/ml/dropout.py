"""Which kids are about to stay away, learned from kids who did so before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import as_of_date, cut_lineage
from .logistic import fit_cells

#: Days looked back for a kid's record, and ahead for whether it came again.
SPAN = 28
#: Earlier dates to learn from, a week apart.
PAST_DATES = 12
FEATURES = ["constant", "days_seen", "log_days_seen", "weeks_away", "once"]


def kid_days(logs: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """(kid_id, days): the dates on which a kid has a log, of those the forecast looks at.

    Sessions after the date of ``as_of`` are left out. Repeated logs of a day count once before
    a kid's days are gathered, so the list is bounded by the calendar.
    """
    today, reach = as_of_date(as_of), 2 * SPAN + 7 * (PAST_DATES - 1)
    near = sessions.filter((F.col("session_date") <= today) & (F.col("session_date") > F.date_sub(today, reach))).select(
        F.col("id").alias("session_id"), F.col("session_date").alias("day"))
    return (logs.select("kid_id", "session_id").join(near, "session_id").select("kid_id", "day").distinct()
            .groupBy("kid_id").agg(F.collect_list("day").alias("days")))


def _between(after: Column, until: Column) -> Column:
    return F.filter("days", lambda d: (d > after) & (d <= until))


def _record(date: Column) -> list[Column]:
    """What is known of a kid on a date: last_seen and days_seen in the four weeks up to it."""
    recent = _between(F.date_sub(date, SPAN), date)
    return [F.array_max(recent).alias("last_seen"), F.size(recent).cast("bigint").alias("days_seen")]


def _features(days_seen, days_away) -> np.ndarray:
    seen, weeks = np.asarray(days_seen, dtype=float), np.asarray(days_away, dtype=float) / 7
    return np.column_stack([np.ones_like(seen), seen, np.log(seen), weeks, seen == 1])


def fit_dropout(days: DataFrame, as_of) -> dict[str, float]:
    """The weight of each feature, from kids' records on earlier dates and what followed.

    All outcomes lie before ``as_of``. Dates whose four weeks of records begin before the first
    log are not used. Kids with equal records are counted together, so what is fitted has at
    most one row for each number of days seen and away. Without past records all weights are
    zero and every chance is one half.
    """
    today = as_of_date(as_of)
    first = days.agg(F.min(F.array_min("days"))).first()[0]
    dates = F.transform(F.sequence(F.lit(0), F.lit(PAST_DATES - 1)), lambda i: F.date_sub(today, SPAN + 7 * i))
    past = days.withColumn("date", F.explode(dates)).filter(F.date_sub("date", SPAN) >= F.date_sub(F.lit(first), 7))
    known = past.select("date", *_record(F.col("date")),
                        (F.size(_between(F.col("date"), F.date_add("date", SPAN))) == 0).alias("lost"))
    cells = known.filter("days_seen > 0").groupBy("days_seen", F.date_diff("date", "last_seen").alias("away")).agg(
        F.count("*").alias("n"), F.count_if("lost").alias("lost")).toPandas()
    if cells.empty:
        return dict.fromkeys(FEATURES, 0.0)
    weights = fit_cells(_features(cells["days_seen"], cells["away"]), cells["n"].to_numpy(float),
                        cells["lost"].to_numpy(float))
    return dict(zip(FEATURES, map(float, weights), strict=True))


def dropout_forecast(kids: DataFrame, logs: DataFrame, sessions: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(forecast, model): per kid seen in the last four weeks the chance of not being seen in the
    next four, and the weights (feature, weight) it comes from."""
    days = cut_lineage(kid_days(logs, sessions, as_of))
    weights = fit_dropout(days, as_of)
    today = as_of_date(as_of)
    seen = F.col("days_seen").cast("double")
    values = [F.lit(1.0), seen, F.log(seen), F.date_diff(today, F.col("last_seen")) / 7, (seen == 1).cast("double")]
    evidence = sum((F.lit(weights[f]) * v for f, v in zip(FEATURES, values, strict=True)), F.lit(0.0))
    forecast = (days.select("kid_id", *_record(today)).filter("days_seen > 0")
                .join(kids.select(F.col("id").alias("kid_id"), "chapter_id"), "kid_id")
                .select("kid_id", "chapter_id", "last_seen", "days_seen",
                        (1 / (1 + F.exp(-evidence))).alias("dropout_probability")))
    model = logs.sparkSession.createDataFrame(list(weights.items()), "feature string, weight double")
    return forecast, model
