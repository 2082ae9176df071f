"""Near-duplicate groups by SimHash, with pivot distance tables.

A text's fingerprint has 64 bits; a bit is set when most of its three-word shingles have it
set in their hash. Texts whose fingerprints differ in at most three bits are linked, and the
connected groups are the result.

1. Texts with equal fingerprints are one node, so copies cost one row however many there are.
2. The 64 bits are cut into six blocks, and a table holds each fingerprint's distances to
   reference fingerprints within every block. Three differing bits touch three blocks at
   most, so the distances of linked fingerprints agree in at least three blocks: each choice
   of three blocks gives one bucket key.
3. Inside a bucket the distances to many references over all bits are compared. By the
   triangle inequality two fingerprints differ in at least as many bits as any two of these
   distances are apart, which discards most pairs; the survivors are counted bit by bit.
   Large buckets are cut into tiles of bounded size, each pair of which is compared in its own
   task, and only a spanning set of links leaves a tile.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.components import connected_components
from cohort_analytics.functions.tables import StepTables

SHINGLE_WORDS = 3
MOST_BITS = 3
BLOCKS = 6
BLOCK_PIVOTS = 8
PIVOTS = 16
#: Fingerprints of one bucket that are compared in one piece.
TILE = 2048

_rng = np.random.default_rng(7)
_PIVOTS = _rng.integers(0, 2**64, PIVOTS, dtype=np.uint64)
_edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
_MASKS = np.array([sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(_edges)],
                  dtype=np.uint64)
_BLOCK_PIVOTS = _rng.integers(0, 2**64, (BLOCKS, BLOCK_PIVOTS), dtype=np.uint64)
_CHOICES = list(itertools.combinations(range(BLOCKS), BLOCKS - MOST_BITS))
#: One odd factor for each distance; their weighted sum names a row of distances.
_FACTORS = _rng.integers(0, 2**64, (len(_CHOICES), BLOCKS - MOST_BITS, BLOCK_PIVOTS),
                         dtype=np.uint64) | np.uint64(1)


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text; zero without words.

    A-Z count as a-z, words are runs without ASCII white space, repeated shingles count as
    often as they occur, and fewer than three words are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1]
    ends = ends[size - 1:]
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):  # pieces bound the memory of very long texts
        part = np.array([hashed(joined[a:b], 42) for a, b in zip(
            starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist(), strict=True)],
            dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = np.array([fingerprint(t) for t in batch["text"]], dtype=np.uint64)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})


def _bucket_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each fingerprint and choice of blocks: the key of its distances there."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        apart = np.bitwise_count((prints[:, None, None] ^ _BLOCK_PIVOTS) & _MASKS[:, None])
        apart = apart.astype(np.uint64)
        keys = np.empty((len(prints), len(_CHOICES)), dtype=np.uint64)
        for i, blocks in enumerate(_CHOICES):
            keys[:, i] = (apart[:, blocks, :] * _FACTORS[i]).sum(axis=(1, 2), dtype=np.uint64)
        yield pd.DataFrame({"bucket": keys.ravel().view(np.int64),
                            "fingerprint": np.repeat(prints, len(_CHOICES)).view(np.int64)})


def spanning_links(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints (uint64) which few enough differing bits connect."""
    table = np.bitwise_count(prints[:, None] ^ _PIVOTS).astype(np.int8)
    waiting, reached = np.arange(len(prints)), []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        here = reached.pop()
        near = np.abs(table[waiting] - table[here]).max(axis=1, initial=0) <= MOST_BITS
        near[near] = np.bitwise_count(prints[waiting[near]] ^ prints[here]) <= MOST_BITS
        for there in waiting[near]:
            yield prints[here], prints[there]
        reached.extend(waiting[near])
        waiting = waiting[~near]


def _tile_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        links = [x for members in batch["members"]
                 for x in spanning_links(np.asarray(members, dtype=np.int64).view(np.uint64))]
        yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64),
                           columns=["a", "b"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within the number of bits.

    ``prints`` has one row for each distinct ``fingerprint``. Every pair within reach is
    connected, by its own link or through others.
    """
    members = prints.mapInPandas(_bucket_keys, "bucket long, fingerprint long")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"),
        F.max("fingerprint").alias("b")).filter("n > 1")
    pairs = buckets.filter("n = 2").select(F.array("a", "b").alias("members"))
    tiles = buckets.filter("n > 2").select(
        "bucket", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (members.join(tiles, "bucket").withColumn("own", own)
             .select("bucket", "fingerprint", "own",
                     F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
             .groupBy("bucket", F.least("own", "other"), F.greatest("own", "other"))
             .agg(F.collect_list("fingerprint").alias("members")).select("members"))
    return pairs.union(tiled).mapInPandas(_tile_links, "a long, b long").distinct()


def find_fingerprint_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    ``component_id`` is the smallest id of the group. Null texts count as empty; texts without
    words have fingerprint zero and are linked like any other. Rows without an id take part,
    but never name a group that has one. Other columns are not read.
    """
    tables = StepTables(docs.sparkSession)
    found = tables.write(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInPandas(_fingerprints, "doc_id long, fingerprint long"))
    prints = tables.write(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = connected_components(fingerprint_links(prints.select("fingerprint")), tables)
    named = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("label", F.coalesce("label", "fingerprint"))
    heads = named.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = named.join(heads, "label").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document of a folder's tables."""
    return find_fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
