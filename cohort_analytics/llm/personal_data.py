"""Sanitising personal data and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.
Removing them is not enough when a word beside them occurs nowhere else: whoever knows the
word knows the person. For every value and every term near it, counts over all documents
give the share of the value's information that the term discloses,

    PMI(value; term) / IC(value) = log(N n_vt / (n_v n_t)) / log(N / n_v).

Terms over ``remove_at`` are removed, those over ``generalise_at`` are replaced by their
kind. Everything is DataFrame work; only the spans, not the texts, are shuffled to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.common import cut_lineage
from cohort_analytics.llm.text import as_row, find_spans, whole_text

#: The quantifiers do not give back, so that long runs of digits or letters cost no more
#: than their length; \\G lets a match begin right after another.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")
TERM = r"\p{L}[\p{L}\p{M}]{2,}+"
CONTEXT = 60
ROW_KEY = ["row_key", "row_check"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return total % 10 == 0


def personal_spans(text: Column) -> Column:
    """All personal data of a text: array<struct<start, kind_no, end, kind, value>>, sorted.

    Leftmost matches of each kind; those that fail its test are dropped.
    """
    def digits_between(v: Column, low: int, high: int) -> Column:
        return F.length(_digits(v)).between(low, high)

    def dots(t: Column) -> Column:
        return F.length(t) - F.length(F.replace(t, F.lit("."), F.lit(""))) >= 3

    rules = (("email", EMAIL, lambda t: F.contains(t, F.lit("@")), lambda v: F.lit(True)),
             ("ip", IP, dots, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
             ("card", CARD, lambda t: F.lit(True),
              lambda v: digits_between(v, 14, 19) & passes_luhn(_digits(v))),
             ("phone", PHONE, lambda t: F.contains(t, F.lit("+")),
              lambda v: digits_between(v, 10, 15)))
    found = []
    for no, (kind, pattern, may, valid) in enumerate(rules):
        spans = F.transform(
            F.filter(find_spans(text, pattern), lambda s: valid(s["value"])),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(no).alias("kind_no"), s["end"].alias("end"),
                F.lit(kind).alias("kind"), s["value"].alias("value")))
        found.append(F.when(may(text), spans).otherwise(F.array().cast(
            "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>")))
    return F.array_sort(F.concat(*found))


def _mentions(found: DataFrame) -> DataFrame:
    """(row key, value, term, start, end) for each term near each value.

    One more character is read on either side, so that a word cut off there is known and left out.
    """
    wide = CONTEXT + 1
    near = F.explode("spans").alias("s")
    cut = found.filter(F.size("spans") > 0).select(*ROW_KEY, "text", near).select(
        *ROW_KEY, F.xxhash64("s.value").alias("value"),
        F.greatest(F.col("s.start") - wide, F.lit(0)).alias("from"),
        F.substring("text", F.greatest(F.col("s.start") - wide, F.lit(0)) + 1,
                    F.least(F.col("s.start"), F.lit(wide))).alias("before"),
        F.col("s.end").alias("to"),
        F.substring("text", F.col("s.end") + 1, F.lit(wide)).alias("after"))
    before = F.filter(find_spans(F.col("before"), TERM),
                      lambda t: (t["start"] > 0) | (F.col("from") == 0))
    after = F.filter(find_spans(F.col("after"), TERM), lambda t: t["end"] < wide)
    sides = F.array(*(F.struct(F.col(at).alias("offset"), terms.alias("terms"))
                      for at, terms in (("from", before), ("to", after))))
    return (cut.select(*ROW_KEY, "value", F.explode(sides).alias("side"))
            .select(*ROW_KEY, "value", "side.offset", F.explode("side.terms").alias("t"))
            .select(*ROW_KEY, "value", F.xxhash64(F.lower("t.value")).alias("term"),
                    (F.col("offset") + F.col("t.start")).alias("start"),
                    (F.col("offset") + F.col("t.end")).alias("end")))


def disclosing_terms(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """(value, term, disclosure) for every term near a value.

    Common terms stand near very many values. They are few, so they are looked up in a
    broadcast table; only terms of less than a thousandth of the documents are shuffled.
    """
    pairs = (mentions.select(*ROW_KEY, "value", "term").distinct()
             .groupBy("value", "term").agg(F.count("*").alias("n_both")))
    values = mentions.select(*ROW_KEY, "value").distinct().groupBy("value").agg(
        F.count("*").alias("n_value"))
    total = docs.agg(F.count("*").alias("n"))
    terms = cut_lineage(
        docs.select(F.explode_outer(F.array_distinct(F.split(F.lower(whole_text()),
                                                             r"[^\p{L}\p{M}]+"))).alias("term"))
        .groupBy(F.xxhash64("term").alias("term")).agg(F.count("*").alias("n_term"))
        .crossJoin(F.broadcast(total)))
    common = F.col("n_term") * 1000 >= F.col("n")
    counted = cut_lineage(pairs.join(values, "value"))
    often = F.broadcast(terms.filter(common))
    both = counted.join(often, "term").unionByName(
        counted.join(often, "term", "left_anti").join(terms.filter(~common), "term"))
    share = (F.log(F.col("n") * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
             / F.log(F.col("n") / F.col("n_value")))
    return (both.filter(F.col("n_value") < F.col("n"))
            .select("value", "term", F.least(share, F.lit(1.0)).alias("disclosure")))


def find_personal_data(docs: DataFrame, generalise_at: float = 0.8,
                       remove_at: float = 0.95) -> DataFrame:
    """One row per document row: doc_id, row_key, row_check, spans.

    ``spans`` is sorted by start and holds (start, kind_no, end, kind): the four kinds of
    personal data, then 'generalise' and 'remove' for disclosing terms near them. A null or
    empty text has none. A value of a single document counts too: there the share is
    1 - log(n_t) / log(N), so only words that are rare in all documents give it away.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                        F.hash("text").alias("row_check"), whole_text().alias("text"))
    found = keyed.withColumn("spans", personal_spans(F.col("text")))

    base = cut_lineage(found.select("doc_id", *ROW_KEY, "spans", F.when(
        F.size("spans") > 0, F.col("text")).alias("text")))
    mentions = cut_lineage(_mentions(base))
    telling = disclosing_terms(docs, mentions).filter(
        F.col("disclosure") >= generalise_at)
    removed = F.col("disclosure") >= remove_at
    extra = (mentions.join(telling, ["value", "term"]).groupBy(*ROW_KEY).agg(F.collect_set(F.struct(
        "start", F.when(removed, 5).otherwise(4).alias("kind_no"), "end",
        F.when(removed, "remove").otherwise("generalise").alias("kind"))).alias("terms")))
    plain = F.transform("spans", lambda s: s.dropFields("value"))
    free = F.filter("terms", lambda t: ~F.exists("plain", lambda s: (s["start"] < t["end"])
                                                 & (t["start"] < s["end"])))
    return (base.select("doc_id", *ROW_KEY, plain.alias("plain")).join(extra, ROW_KEY, "left")
            .select("doc_id", *ROW_KEY, F.when(F.col("terms").isNull(), F.col("plain")).otherwise(
                F.array_sort(F.concat("plain", free))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced: [EMAIL], ..., [TERM], or nothing for 'remove'.

    Where spans overlap, the first stands for both.
    """
    def step(state: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[TERM]").otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(
            state["out"], F.array(F.when(s["start"] >= state["at"], F.concat(gap, mark))
                                  .otherwise(""))).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda x: F.concat(F.array_join(x["out"], ""), F.substring(
            text, x["at"] + 1, F.length(text)))))


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """The documents without personal data and disclosing terms; columns as in the input."""
    spans = find_personal_data(docs, **options).filter(F.size("spans") > 0).select(
        *ROW_KEY, "spans").dropDuplicates(ROW_KEY)
    keyed = as_row(docs, row_key=F.xxhash64("doc_id", "text"), row_check=F.hash("text"))
    out = keyed.join(spans, ROW_KEY, "left").withColumn("row", F.when(
        F.col("spans").isNull(), F.col("row")).otherwise(F.col("row").withField(
            "text", redact(F.col("row.text"), F.col("spans")))))
    if "n_chars" in docs.columns:
        out = out.withColumn("row", F.when(F.col("spans").isNull(), F.col("row")).otherwise(
            F.col("row").withField("n_chars", F.length("row.text").cast("long"))))
    return out.select("row.*")


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Counts and places of personal data for every document of a folder's tables."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2(
        listed(F.filter("spans", lambda s: s["kind_no"] < len(KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
