"""Interests and moods read from volunteers' notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import distinct_logs

#: A word (letters, digits and combining marks), or one character of anything else.
TOKEN = r"[\p{L}\p{Nd}\p{M}]+|[^\p{L}\p{Nd}\p{M}]"
IS_WORD = r"^[\p{L}\p{Nd}\p{M}]"


def _tidy(text: Column) -> Column:
    """Lower case without surrounding white space."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def known_terms(kids: DataFrame, logs: DataFrame) -> DataFrame:
    """(kind, term): every interest that kids name and every mood that logs hold."""
    interests = kids.select(F.lit("interest").alias("kind"), F.explode(F.split("interests", ",", -1)).alias("term"))
    moods = logs.select(F.lit("mood"), F.col("mood_flag")).distinct()
    return interests.union(moods).select("kind", _tidy(F.col("term")).alias("term")).filter("term != ''").distinct()


def find_terms(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """(log_id, interest, mood): the known term of each kind that stands first in a note, of
    several at one place the longest.

    Notes are cut into words and single other characters, and meet the terms on the first of
    these. Only the piece a term can cover goes along, so long notes stay linear.
    """
    terms = terms.withColumn("parts", _tokens(F.col("term"))).withColumn("first", F.get("parts", F.lit(0)))
    longest = terms.agg(F.coalesce(F.max(F.size("parts")), F.lit(0))).first()[0]
    words = notes.select("log_id", _tokens(F.lower("notes")).alias("words"))
    places = words.select("log_id", F.explode(F.transform("words", lambda w, i: F.struct(
        i.alias("place"), w.alias("first"), F.get("words", i - 1).alias("before"),
        F.slice("words", i + 1, longest + 1).alias("rest")))).alias("p")).select("log_id", "p.*")
    n = F.size("parts")

    def touches_word(neighbour: Column) -> Column:
        return F.coalesce(neighbour.rlike(IS_WORD), F.lit(False))

    met = places.join(terms, "first").filter(
        (F.slice("rest", 1, n) == F.col("parts")) & ~touches_word(F.col("before"))
        & ~touches_word(F.get("rest", n)))
    best = F.struct("place", -F.length("term"), "term")
    return met.groupBy("log_id").agg(*(
        F.min(F.when(F.col("kind") == kind, best))["term"].alias(kind) for kind in ("interest", "mood")))


def annotate_notes(logs: DataFrame, kids: DataFrame) -> DataFrame:
    """Every log once, with interest and mood as stored or else as read from its note."""
    rows = distinct_logs(logs.select("id", "kid_id", "notes", "detected_interest", "mood_flag")).withColumnRenamed(
        "id", "log_id")
    blank = {c: F.coalesce(_tidy(F.col(c)) == "", F.lit(True)) for c in ("detected_interest", "mood_flag")}
    open_rows = rows.filter((blank["detected_interest"] | blank["mood_flag"]) & F.col("notes").isNotNull())
    found = find_terms(open_rows, known_terms(kids, logs))
    return rows.join(found, "log_id", "left").select(
        "log_id", "kid_id",
        F.when(blank["detected_interest"], F.col("interest")).otherwise(F.col("detected_interest"))
        .alias("detected_interest"),
        F.when(blank["mood_flag"], F.col("mood")).otherwise(F.col("mood_flag")).alias("mood_flag"))
