"""Line-first document cleaning.

Every line is judged on its own (punctuation, navigation, shouting, repetition,
boilerplate phrases). Failing lines are removed, and a document that loses too much
of its text is rejected. Word and repetition counts of the whole text reject very
short and highly repetitive documents as well.

Everything is computed inside the row, so no text is shuffled and neither a hot
source nor a group of copies can gather in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_analytics.llm.text import (UPPER, WHITE_SPACE, as_row, bind, whole_text, window_hashes, with_once,
                                       without, word_hashes, words)

SYMBOLS = "#*$%&|<>"
#: Characters from which on a line is more than a heading or a bracket.
FULL_LINE = 30
#: Phrases that mark a line as boilerplate: licences, cookie notices, page furniture, in
#: English, German, French and Spanish.
BOILERPLATE = ("all rights reserved", "licensed under", "released under the", "terms of use",
               "terms of service", "privacy policy", "accept cookies", "accept all cookies",
               "enable javascript", "subscribe to our",
               "alle rechte vorbehalten", "nutzungsbedingungen", "datenschutzerklärung",
               "cookies akzeptieren", "newsletter abonnieren",
               "tous droits réservés", "conditions d'utilisation", "politique de confidentialité",
               "accepter les cookies", "abonnez-vous à",
               "todos los derechos reservados", "términos de uso", "política de privacidad",
               "aceptar cookies", "aceptar las cookies", "suscríbete a")


def _counted(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(without(text, characters))


def _marks(text: Column) -> Column:
    """Symbols, menu separators and doubled exclamation marks."""
    return (_counted(text, SYMBOLS + "»›·")
            + F.length(text) - F.length(F.replace(text, F.lit("!!"), F.lit("!"))))


def line_passes(line: Column, max_marks: float = 0.02, boilerplate_length: int = 200,
                max_capitals: float = 0.5) -> Column:
    """Whether a line reads as prose.

    It fails when marks (symbols, menu separators, doubled exclamation marks) exceed both
    one and ``max_marks`` of its characters, when it is short and holds a boilerplate
    phrase, or when it is no mere heading and capitals exceed ``max_capitals`` of it.
    """
    capitals = F.length(line) - F.length(F.translate(line, UPPER, ""))
    phrase = bind(F.lower(line), lambda x: reduce(
        or_, (F.contains(x, F.lit(p)) for p in BOILERPLATE)))
    return ((_marks(line) <= F.greatest(F.lit(1.0), max_marks * F.length(line)))
            & ~((F.length(line) <= boilerplate_length) & phrase)
            & ((F.length(line) < FULL_LINE) | (capitals <= max_capitals * F.length(line))))


def _without_repeats(lines: Column) -> Column:
    """The lines, each full line only where it stands first.

    Short lines (blank ones, brackets, refrains) get their number while equal lines are merged.
    """
    named = F.transform(lines, lambda x, i: F.when(
        F.length(x) < FULL_LINE, F.concat(x, F.lit("\n"), i.cast("string"))).otherwise(x))
    return F.transform(F.array_distinct(named), lambda x: F.substring_index(x, "\n", 1))


def _stutters(hashes: Column, max_share: float = 0.3) -> Column:
    """Whether many words equal the one before; only texts of few different words can."""
    same = F.filter(hashes, lambda h, i: h == F.get(hashes, i - 1))
    return F.when(3 * F.size(F.array_distinct(hashes)) > F.size(hashes), F.lit(False)).otherwise(
        F.size(same) > max_share * F.size(hashes))


def _repeated_window_words(hashes: Column, size: int) -> Column:
    """Words inside windows that occur at least twice, from the window hashes in text order."""
    def covered(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda e, i: (e["h"] == F.get(ordered, i - 1)["h"])
                         | (e["h"] == F.get(ordered, i + 1)["h"]))
        at = F.sort_array(F.transform(twins, lambda e: e["i"]))
        return bind(at, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(
                F.get(p, i + 1) - x, F.lit(size)))), F.lit(0), lambda a, x: a + x))

    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        bind(F.sort_array(pairs), covered))


def measure_quality(docs: DataFrame, max_lost: float = 0.5, window: int = 8) -> DataFrame:
    """Judge every document; adds one struct column ``quality`` and keeps all rows.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines (lines with a word equal to
    an earlier one), n_repeat_words (words in ``window``-word windows found at least
    twice), stutters, clean_text (the text without failing lines), base_failed (under 20
    words, or over 30 % repeated), lost_share (of the characters) and kept. A null or
    empty text counts no words and fails. An existing ``quality`` column is replaced.
    """
    text = whole_text()
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda x: F.length(F.trim(without(x, WHITE_SPACE[1:], " "))) > 0)

    def counts(w: Column, h: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _counted(text, SYMBOLS).cast("long").alias("n_symbols"),
            bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
            .alias("n_dup_lines"),
            bind(window_hashes(h, window), lambda x: _repeated_window_words(x, window))
            .cast("long").alias("n_repeat_words"),
            _stutters(h).alias("stutters"),
            F.array_join(F.filter(_without_repeats(lines), lambda x: line_passes(x)), "\n")
            .alias("clean_text"))

    out = with_once(docs.drop("quality"), "quality", bind(
        words(text), lambda w: bind(word_hashes(w), lambda h: counts(w, h))))
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    lost = F.when(q["n_words"] > 0, 1 - F.length(q["clean_text"]) / F.length(text)).otherwise(0.0)
    return out.withColumn("quality", q.withField("base_failed", failed)
                          .withField("lost_share", lost)
                          .withField("kept", ~failed & ~q["stutters"] & (lost <= max_lost)))


def clean_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with failing lines removed from their text.

    Columns are those of the input; ``n_chars`` follows the new text where it exists.
    """
    judged = measure_quality(as_row(docs, text=F.col("text")), **options).filter("quality.kept")
    judged = judged.withColumn("row", F.col("row").withField("text", F.col("quality.clean_text")))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("row", F.col("row").withField(
            "n_chars", F.length("row.text").cast("long")))
    return judged.select("row.*")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document of a folder's tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return measure_quality(docs).select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_share")))
