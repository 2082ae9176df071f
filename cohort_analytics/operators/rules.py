"""Rule-based scoring and demand: the warehouse marts, the risk label rule, rule and
heuristic fallbacks when no model is trained, risk reasons and resource forecasts.

Lookups into the small level catalogues are literal maps evaluated inside the
projection (no join), so every rule here is a narrow, codegen-friendly select.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.catalogue import (DEMAND_MART_KIT, FORECAST_KIT, demand_item_map,
                                   level_cost_map)
from ..functions.common import as_of_date
from ..functions.levels import ENGLISH_LEVELS, MATH_LEVELS, level_name, level_ordinal


def literal_map(d: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in d.items()))


def catalogue_lookup(d: dict, key: Column) -> Column:
    return F.try_element_at(literal_map(d), key)


def warehouse_risk_score(df: DataFrame) -> Column:
    """Six warehouse warning signals, one point each (strict thresholds)."""
    flags = [F.col("attendance_rate") < 0.5, F.col("avg_rating") < 1.5,
             F.col("consecutive_struggles") >= 2, F.col("stuck_flag") == 1,
             F.col("days_since_last_session") > 14, F.col("volunteer_consistency") < 0.5]
    return sum((F.coalesce(f, F.lit(False)).cast("int") for f in flags), F.lit(0))


def at_risk_mart(features: DataFrame) -> DataFrame:
    """The rule-based at-risk mart over warehouse features.

    ``risk_score_raw`` counts the six signals; 3 or more is high, 2 medium, else low;
    at risk from 2. Callers sort by score for display; the table itself is unordered.
    """
    scored = features.withColumn("risk_score_raw", warehouse_risk_score(features).cast("int"))
    s = F.col("risk_score_raw")
    return scored.select(
        "kid_id", "chapter_id", "kid_name", "current_math_level", "current_english_level",
        "attendance_rate", "avg_rating", "consecutive_struggles", "stuck_flag",
        "days_since_last_session", "volunteer_consistency", "chapters_per_month",
        "risk_score_raw",
        F.when(s >= 3, "high").when(s == 2, "medium").otherwise("low").alias("risk_level"),
        (s >= 2).alias("at_risk"))


def resource_demand_mart(features: DataFrame, as_of) -> DataFrame:
    """Resource each kid needs at its current levels, plus a kit if stuck.

    Levels match exactly; rows with no resource at all are dropped. Needed 28 days
    after the date of ``as_of``.
    """
    math_item = catalogue_lookup(demand_item_map("math"), F.col("current_math_level"))
    eng_item = catalogue_lookup(demand_item_map("english"), F.col("current_english_level"))
    kit = F.when(F.col("stuck_flag") == 1, F.lit(DEMAND_MART_KIT))
    out = features.select(
        "kid_id", "chapter_id", "kid_name", math_item.alias("math_resource_needed"),
        eng_item.alias("english_resource_needed"), kit.alias("supplementary_resource"),
        F.date_add(as_of_date(as_of), 28).alias("predicted_need_date"))
    return out.filter(F.col("math_resource_needed").isNotNull()
                      | F.col("english_resource_needed").isNotNull()
                      | F.col("supplementary_resource").isNotNull())


def ml_signal_flags(df: DataFrame) -> list[Column]:
    return [F.col("attendance_rate") < 0.5, F.col("avg_rating") < 1.5,
            F.col("consecutive_struggles") >= 2, F.col("stuck_flag") == 1,
            F.col("days_since_last_session") > 14, F.col("volunteer_consistency") < 0.5,
            F.col("rating_trend") < -0.3]


def risk_labels(ml_feats: DataFrame) -> DataFrame:
    """Training label: at risk when at least two of seven signals fire."""
    signals = sum((F.coalesce(f, F.lit(False)).cast("int") for f in ml_signal_flags(ml_feats)),
                  F.lit(0))
    return ml_feats.select("kid_id", signals.cast("int").alias("signals")).withColumn(
        "label", (F.col("signals") >= 2).cast("int"))


def with_risk_labels(ml_feats: DataFrame) -> DataFrame:
    """ML features with ``signals`` and ``label`` columns added (no join)."""
    signals = sum((F.coalesce(f, F.lit(False)).cast("int") for f in ml_signal_flags(ml_feats)),
                  F.lit(0))
    return ml_feats.withColumn("signals", signals.cast("int")).withColumn(
        "label", (F.col("signals") >= 2).cast("int"))


def risk_reason_expr() -> Column:
    """Comma-joined explanation phrases over ML features, in fixed order."""
    def stuck_phrase(level: str, subject: str) -> Column:
        lvl = F.col(level)
        return F.when((F.col("stuck_flag") == 1) & lvl.isNotNull() & (lvl != ""),
                      F.concat(F.lit("stuck at "), lvl, F.lit(f" level in {subject}")))
    phrases = [
        F.when(F.col("attendance_rate") < 0.5, F.lit("low attendance")),
        F.when(F.col("consecutive_struggles") >= 2,
               F.concat(F.col("consecutive_struggles").cast("bigint").cast("string"),
                        F.lit(" consecutive struggling sessions"))),
        stuck_phrase("english_level", "English"),
        stuck_phrase("math_level", "Math"),
        F.when(F.col("rating_trend") < -0.3, F.lit("declining session ratings")),
        F.when(F.col("days_since_last_session") > 14, F.lit("hasn't attended in 2+ weeks")),
        F.when(F.col("volunteer_consistency") < 0.5, F.lit("volunteer attendance irregular")),
    ]
    joined = F.concat_ws(", ", *phrases)
    return F.when(joined == "", F.lit("borderline pattern")).otherwise(joined)


def risk_reasons(ml_feats: DataFrame) -> DataFrame:
    return ml_feats.select("kid_id", risk_reason_expr().alias("risk_reason"))


RULE_FALLBACK_REASON = "rule-based fallback (model not trained yet)"


def rule_risk_predictions(ml_feats: DataFrame) -> DataFrame:
    """Risk output without a model: the label rule flags, flat 0.5 score, fixed reason."""
    lab = with_risk_labels(ml_feats)
    at_risk = F.col("label") == 1
    return lab.select(
        "kid_id", "english_level", "math_level", at_risk.alias("at_risk"),
        F.lit(0.5).alias("risk_score"),
        F.when(at_risk, "medium").otherwise("low").alias("risk_level"),
        F.lit(RULE_FALLBACK_REASON).alias("risk_reason"))


def _clip_ordinal(c: Column) -> Column:
    return F.least(F.lit(4), F.greatest(F.lit(0), F.rint(c))).cast("int")


def heuristic_progress(ml_feats: DataFrame) -> DataFrame:
    """Level forecast without a model: current ordinal plus monthly velocity.

    Rounded half to even and clipped to 0-4; a null velocity counts as 0.3.
    """
    v = F.coalesce(F.col("levels_per_month"), F.lit(0.3))
    e_cur = level_ordinal("english_level", ENGLISH_LEVELS, 0)
    m_cur = level_ordinal("math_level", MATH_LEVELS, 0)
    out = ml_feats.select("kid_id", _clip_ordinal(e_cur + v).alias("predicted_eng_num"),
                          _clip_ordinal(m_cur + v).alias("predicted_math_num"))
    return out.select("kid_id", "predicted_eng_num", "predicted_math_num",
                      level_name("predicted_eng_num", ENGLISH_LEVELS).alias("predicted_eng_level"),
                      level_name("predicted_math_num", MATH_LEVELS).alias("predicted_math_level"))


def forecast_resources(progress: DataFrame, ml_feats: DataFrame, items: DataFrame,
                       as_of) -> DataFrame:
    """New wishlist rows for kids predicted to advance.

    Per subject with predicted ordinal above the current one: the predicted
    level's item and cost; a stuck kid also gets the hands-on kit. A
    ``(kid_id, item_name)`` already open in ``items`` is skipped, so a rerun over
    the appended table adds nothing.
    """
    f = ml_feats.select("kid_id", "stuck_flag",
                        level_ordinal("english_level", ENGLISH_LEVELS, 0).alias("_ce"),
                        level_ordinal("math_level", MATH_LEVELS, 0).alias("_cm"))
    p = progress.select("kid_id", "predicted_eng_num", "predicted_math_num")
    j = f.join(p, "kid_id")
    eng_lvl = level_name("predicted_eng_num", ENGLISH_LEVELS)
    math_lvl = level_name("predicted_math_num", MATH_LEVELS)
    eng_items = {lvl: item for lvl, item in _forecast_items("english").items()}
    math_items = {lvl: item for lvl, item in _forecast_items("math").items()}
    entries = F.array(
        F.when(F.col("predicted_eng_num") > F.col("_ce"),
               F.struct(catalogue_lookup(eng_items, eng_lvl).alias("item_name"),
                        catalogue_lookup(level_cost_map("english"), eng_lvl).alias("amount_needed"))),
        F.when(F.col("predicted_math_num") > F.col("_cm"),
               F.struct(catalogue_lookup(math_items, math_lvl).alias("item_name"),
                        catalogue_lookup(level_cost_map("math"), math_lvl).alias("amount_needed"))),
        F.when(F.col("stuck_flag") == 1,
               F.struct(F.lit(FORECAST_KIT[0]).alias("item_name"),
                        F.lit(FORECAST_KIT[1]).alias("amount_needed"))))
    new = (j.select("kid_id", F.explode(entries).alias("e"))
           .filter(F.col("e").isNotNull() & F.col("e.item_name").isNotNull())
           .select("kid_id", "e.item_name", "e.amount_needed"))
    open_items = items.filter(F.col("status") == "open").select("kid_id", "item_name")
    new = new.join(open_items, ["kid_id", "item_name"], "left_anti").dropDuplicates(
        ["kid_id", "item_name"])
    return new.select(
        "kid_id", "item_name", F.col("amount_needed").cast("double"), F.lit("open").alias("status"),
        F.lit(True).alias("ml_generated"),
        F.date_add(as_of_date(as_of), 28).alias("predicted_need_date"))


def _forecast_items(subject: str) -> dict[str, str]:
    from ..functions.catalogue import FORECAST_CATALOGUE
    return {lvl: item for s, lvl, item, _ in FORECAST_CATALOGUE if s == subject}


# Reference SQL (DuckDB) for the at-risk mart over the warehouse feature table,
# which the caller provides as a CTE named ``wf``.
AT_RISK_MART_SQL = """
select kid_id, chapter_id, kid_name, current_math_level, current_english_level,
  attendance_rate, avg_rating, consecutive_struggles, stuck_flag, days_since_last_session,
  volunteer_consistency, chapters_per_month, s::int as risk_score_raw,
  case when s >= 3 then 'high' when s = 2 then 'medium' else 'low' end as risk_level,
  s >= 2 as at_risk
from (select *, (attendance_rate < 0.5)::int + (avg_rating < 1.5)::int
        + (consecutive_struggles >= 2)::int + (stuck_flag = 1)::int
        + (days_since_last_session > 14)::int + (volunteer_consistency < 0.5)::int as s
      from wf)
"""

# Reference SQL for the risk label rule over the ML feature table, given as CTE ``mf``.
RISK_LABELS_SQL = """
select kid_id, s::int as signals, (s >= 2)::int as label from (
  select kid_id, (attendance_rate < 0.5)::int + (avg_rating < 1.5)::int
    + (consecutive_struggles >= 2)::int + (stuck_flag = 1)::int
    + (days_since_last_session > 14)::int + (volunteer_consistency < 0.5)::int
    + (rating_trend < -0.3)::int as s from mf)
"""

# Reference SQL over the warehouse feature table (CTE ``wf``).
RESOURCE_DEMAND_MART_SQL = """
select * from (select kid_id, chapter_id, kid_name,
  case current_math_level when 'pre_number' then 'Pre-number activity kit (counting, sorting)'
    when 'number_recognition' then 'Number recognition workbook (1-100)'
    when 'basic_operations' then 'Basic operations workbook (add, subtract, multiply)'
    when 'advanced_operations' then 'Advanced math workbook (fractions, decimals)'
    when 'syllabus_aligned' then 'School syllabus math workbook' end as math_resource_needed,
  case current_english_level when 'letter' then 'Phonics & alphabet flashcard set'
    when 'word' then 'Word building & reading cards' when 'sentence' then 'Sentence construction workbook'
    when 'story' then 'Story books — Telugu & English (set of 5)'
    when 'advanced' then 'Advanced reading comprehension book' end as english_resource_needed,
  case when stuck_flag = 1 then 'Math activity kit' end as supplementary_resource,
  (AS_OF at time zone 'UTC')::date + 28 as predicted_need_date from wf)
where math_resource_needed is not null or english_resource_needed is not null
  or supplementary_resource is not null
"""

# Reference SQL over the ML feature table (CTE ``mf``).
RULE_RISK_PREDICTIONS_SQL = """
select kid_id, english_level, math_level, s >= 2 as at_risk, 0.5 as risk_score,
  case when s >= 2 then 'medium' else 'low' end as risk_level,
  'rule-based fallback (model not trained yet)' as risk_reason
from (select *, (attendance_rate < 0.5)::int + (avg_rating < 1.5)::int
    + (consecutive_struggles >= 2)::int + (stuck_flag = 1)::int
    + (days_since_last_session > 14)::int + (volunteer_consistency < 0.5)::int
    + (rating_trend < -0.3)::int as s from mf)
"""

RISK_REASONS_SQL = """
select kid_id, coalesce(nullif(concat_ws(', ',
  case when attendance_rate < 0.5 then 'low attendance' end,
  case when consecutive_struggles >= 2 then consecutive_struggles || ' consecutive struggling sessions' end,
  case when stuck_flag = 1 and english_level is not null and english_level <> ''
    then 'stuck at ' || english_level || ' level in English' end,
  case when stuck_flag = 1 and math_level is not null and math_level <> ''
    then 'stuck at ' || math_level || ' level in Math' end,
  case when rating_trend < -0.3 then 'declining session ratings' end,
  case when days_since_last_session > 14 then 'hasn''t attended in 2+ weeks' end,
  case when volunteer_consistency < 0.5 then 'volunteer attendance irregular' end), ''),
  'borderline pattern') as risk_reason
from mf
"""

HEURISTIC_PROGRESS_SQL = """
select kid_id, e as predicted_eng_num, m as predicted_math_num,
  ['letter','word','sentence','story','advanced'][e + 1] as predicted_eng_level,
  ['pre_number','number_recognition','basic_operations','advanced_operations',
   'syllabus_aligned'][m + 1] as predicted_math_level
from (select kid_id,
  least(4, greatest(0, round_even(coalesce(list_position(['letter','word','sentence','story',
    'advanced'], english_level) - 1, 0) + coalesce(levels_per_month, 0.3), 0)))::int as e,
  least(4, greatest(0, round_even(coalesce(list_position(['pre_number','number_recognition',
    'basic_operations','advanced_operations','syllabus_aligned'], math_level) - 1, 0)
    + coalesce(levels_per_month, 0.3), 0)))::int as m from mf)
"""
