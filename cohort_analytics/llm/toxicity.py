"""Toxicity from a weighted finite-state grammar over clauses.

Small two-state transducers read a clause word by word: one remembers a negation, one
reported speech, one a person addressed. Run side by side, they name the path on which an
insult or a threat is met ('insult', 'insult+negated', 'threat+target', ...), so a denied
or quoted insult is not scored like a plain one. What counts as an insult, and how much each
path says about a text, is learned from labelled documents: insults are words and word
beginnings that toxic texts use in many different places and clean ones hardly ever.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.llm.text import whole_text

#: Words that move the transducers, in English, German, French and Spanish.
NEGATION = set("not no never nobody nicht kein keine keinen nie pas jamais aucun nunca jamás".split())
REPORT = set("said says called told quoted sagte sagt nannte dit disait appelé dijo dice llamó".split())
TARGET = set("you your yours he she they them du dich dir ihr euch tu toi vous te usted ustedes tú"
             .split())
THREAT = set("kill hurt beat stab shoot burn töten umbringen verletzen tuer frapper matar golpear"
             .split())
CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)


def clause_paths(words: list[str], insults: set[str]) -> set[str]:
    """The paths on which a clause meets an insult or a threat."""
    negated = reported = target = False
    met = []
    for word in words:
        negated |= word in NEGATION
        reported |= word in REPORT
        target |= word in TARGET
        if word in insults or any(word[:n] + "*" in insults for n in STEMS):
            met.append(("insult", negated, reported))
        elif word in THREAT:
            met.append(("threat", negated, reported))
    return {kind + "+target" * target + "+negated" * n + "+reported" * r for kind, n, r in met}


class ToxicityModel:
    """An insult lexicon and the evidence of each path, small enough to go with every task."""

    def __init__(self, insults: set[str], prior: float, paths: dict[str, float] | None = None):
        self.insults, self.prior, self.paths = insults, prior, paths or {}
        self._finder = None

    def __getstate__(self):
        return self.__dict__ | {"_finder": None}

    def text_paths(self, text: str) -> set[str]:
        """All paths of a text; only clauses that can hold one are read word by word."""
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for term in self.insults | THREAT:
                self._finder.add_word(term.rstrip("*"), 0)
            self._finder.make_automaton()
        text, found, done = text.lower(), set(), 0
        for at, _ in self._finder.iter(text):
            if at < done:
                continue
            stop = CLAUSE_END.search(text, at)
            done = stop.end() if stop else len(text)
            begin = max(text.rfind(c, 0, at) for c in ".!?;:\n") + 1
            found |= clause_paths(WORD.findall(text, begin, done), self.insults)
        return found

    def score(self, text: str) -> float:
        """Probability that a text is toxic; an empty text gets that of a text without paths."""
        evidence = self.prior + sum(self.paths.get(p, 0.0) for p in self.text_paths(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, evidence))))


def _odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def fit_toxicity(labelled: DataFrame, max_terms: int = 2000) -> ToxicityModel:
    """Learn a model from (text, toxic) rows; nulls in either are left out.

    ``max_terms`` bounds the lexicon, the strongest terms first. Without toxic or without
    clean rows there are no insults and the score is the smoothed share of toxic rows.
    """
    rows = labelled.filter("text is not null and toxic is not null").select(
        F.xxhash64("text").alias("doc"), "text", F.col("toxic").cast("int").alias("toxic")).persist()
    n_all, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_clean = n_all - n_toxic
    tokens = F.split(F.lower(whole_text()), r"[^\p{L}]+", -1)
    terms = (rows.select("doc", "toxic", tokens.alias("w"))
             .select("doc", "toxic", F.explode(F.transform("w", lambda w, i: F.struct(
                 w.alias("word"), F.get("w", i - 1).alias("before")))).alias("t"))
             .filter(F.length("t.word") >= 3)
             .select("doc", "toxic", F.hash("t.before").alias("before"), F.explode(F.array_compact(
                 F.array("t.word", *(F.when(F.length("t.word") > n, F.concat(
                     F.substring("t.word", 1, n), F.lit("*"))) for n in STEMS)))).alias("term")))
    counted = (terms.groupBy("term", "doc", "toxic").agg(F.min("before").alias("first"),
                                                         F.max("before").alias("last"))
               .groupBy("term").agg(
                   F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"),
                   (F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("first")))
                    + F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("last"))))
                   .alias("places")))
    strength = (F.col("n1") + 0.5) / (n_toxic + 1) / ((F.col("n0") + 0.5) / (n_clean + 1))
    insults = {r.term for r in counted.filter(
        (F.col("n1") >= max(3, n_toxic / 100)) & (F.col("places") >= 6) & (strength >= 20)
        & (F.col("n0") <= F.col("n1") / 20))
        .orderBy(strength.desc(), "term").limit(max_terms).collect()}
    model = ToxicityModel(insults, math.log((n_toxic + 0.5) / (n_clean + 0.5)))

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([(p, t) for x, t in zip(b["text"], b["toxic"], strict=True)
                                for p in model.text_paths(x)], columns=["path", "toxic"])

    seen = (rows.select("text", "toxic").mapInPandas(paths, "path string, toxic int")
            .groupBy("path").agg(F.sum("toxic").alias("n1"), F.count("*").alias("n")).collect())
    rows.unpersist()
    return ToxicityModel(insults, model.prior, {
        r.path: _odds(r.n1, r.n - r.n1, n_toxic, n_clean) for r in seen})


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) for every row.

    Only the text is read. Null counts as empty.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            scores = pd.Series([model.score(t) for t in b["text"]], index=b.index, dtype=float)
            yield b[["doc_id"]].assign(score=scores, predicted=(scores >= threshold).astype(int))

    return docs.select("doc_id", "text").fillna("", "text").mapInPandas(
        run, "doc_id long, score double, predicted int")


def document_toxicity(spark, data_dir: str, max_labelled: int = 10_000) -> DataFrame:
    """Toxicity of every document of a folder's tables, learned from its labels.

    Documents whose crc32(doc_id) leaves 1 when divided by 3 are held out of learning. At
    most ``max_labelled`` labelled documents are learned from, picked by a hash of their id,
    so the list of them is small enough to go to every task.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    picked = (labels.filter(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_labelled))
    model = fit_toxicity(docs.join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
