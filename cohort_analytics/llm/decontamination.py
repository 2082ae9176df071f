"""Finding benchmark passages in documents by SimHash.

1. Every five-word shingle of the documents is looked up among the benchmark's. A hit at
   some place proposes the window, as long as the item, in which item and document line
   up there. A window without any hit shares nothing with an item and cannot match.
2. Each proposed window gets a 64-bit SimHash of its shingles. Two fingerprints within
   ``radius`` bits agree in at least one of ``radius + 1`` blocks, so joining windows with
   items of the same length on (block, bits) finds every pair within the radius.
3. The pairs are confirmed by exact similarity: shingles weighted by how often they occur,
   shared weight over total weight.

All of it is DataFrame work. Hits are few, so only documents with one are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.common import cut_lineage
from cohort_analytics.llm.text import (as_row, bind, lower_ascii, whole_text, window_hashes, word_hashes,
                                       words)

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Fingerprints of texts at the similarity differ in 11 of 64 bits on average, with a
#: deviation of 3; 24 bits leave out fewer than one pair in ten thousand.
RADIUS = 24
BLOCKS = RADIUS + 1
ROW_KEY = ["row_key", "row_check"]


def _shingles(text: Column) -> Column:
    return bind(word_hashes(words(lower_ascii(text))), lambda h: window_hashes(h, SHINGLE_WORDS))


def simhash(shingles: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority of that bit over the shingles."""
    powers = F.array(*(F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long")
                       for i in range(64)))

    def vote(bits: Column, power: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda x: x.bitwiseAND(power) != 0))
        return F.when(2 * ones > F.size(shingles), bits.bitwiseOR(power)).otherwise(bits)

    return F.aggregate(powers, F.lit(0).cast("long"), vote)


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into BLOCKS numbered parts."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return F.array(*(
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) + 16 * i
        for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two shingle arrays; a shingle weighs its occurrences."""
    def numbered(x: Column) -> Column:
        return F.when(F.size(F.array_distinct(x)) == F.size(x), F.transform(
            x, lambda s: F.struct(s.alias("s"), F.lit(1).alias("n")))).otherwise(F.transform(
                x, lambda s, i: F.struct(s.alias("s"), F.size(F.filter(
                    x, lambda t, j: (t == s) & (j <= i))).alias("n"))))
    return bind(numbered(a), lambda p: bind(numbered(b), lambda q: F.size(
        F.array_intersect(p, q)) / F.size(F.array_union(p, q))))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item found in it.

    Columns: doc_id, row_key, row_check, item_id, start_word (of the best window, from 0)
    and similarity (0.75 or more). Upper and lower case count alike. Items of equal text
    are one, under the smallest id. Items of fewer than five words have no shingle and
    match nothing, nor do null or empty texts. Equal document rows give one row.
    """
    items = (benchmark.select("item_id", _shingles(whole_text()).alias("shingles"))
             .filter(F.size("shingles") > 0).groupBy("shingles").agg(F.min("item_id").alias("item_id"))
             .withColumn("length", F.size("shingles"))
             .withColumn("fingerprint", simhash(F.col("shingles"))))
    items = cut_lineage(items)
    places = items.select("length", F.posexplode("shingles").alias("in_item", "shingle")).distinct()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"),
                        F.hash("text").alias("row_check"))
    hits = (keyed.select(*ROW_KEY, F.posexplode_outer(_shingles(whole_text()))
                         .alias("at", "shingle"))
            .join(places, "shingle"))
    windows = cut_lineage(hits.select(
        *ROW_KEY, F.struct(F.greatest(F.col("at") - F.col("in_item"), F.lit(0)).alias("start"),
                           "length").alias("window")).distinct()
        .groupBy(*ROW_KEY).agg(F.collect_set("window").alias("windows")))

    cut = (keyed.join(windows, ROW_KEY).dropDuplicates(ROW_KEY)
           .withColumn("shingles", _shingles(whole_text()))
           .select("doc_id", *ROW_KEY, F.explode(F.transform("windows", lambda w: F.struct(
               w["start"].alias("start"), w["length"].alias("length"),
               F.slice("shingles", w["start"] + 1, w["length"]).alias("found")))).alias("w"))
           .select("doc_id", *ROW_KEY, "w.*").withColumn("print", simhash(F.col("found"))))
    cut = cut_lineage(cut)
    near = (cut.withColumn("block", F.explode(_blocks(F.col("print"))))
            .join(items.withColumn("block", F.explode(_blocks(F.col("fingerprint")))),
                  ["length", "block"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS))
    exact = near.withColumn("similarity", weighted_similarity(F.col("found"), F.col("shingles")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return (exact.filter(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", *ROW_KEY, "item_id").agg(best)
            .select("doc_id", *ROW_KEY, "item_id", (-F.col("best.back")).alias("start_word"),
                    "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of the input."""
    found = find_passages(docs, benchmark).select(*ROW_KEY).distinct()
    keyed = as_row(docs, row_key=F.xxhash64("doc_id", "text"), row_check=F.hash("text"))
    return keyed.join(found, ROW_KEY, "left_anti").select("row.*")


def benchmark_passages(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document of a folder's tables."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_passages(docs, items).drop(*ROW_KEY)
