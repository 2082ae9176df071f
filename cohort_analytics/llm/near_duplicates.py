"""Near-duplicate groups by b-bit MinHash.

A document is the set of its distinct five-word shingles; two documents are linked when
their sets reach a Jaccard similarity of 0.75, and the connected groups are the result.

1. Each text becomes a signature of 128 minima. 32 bands of four minima give the bucket
   keys; the two low bits of every minimum are packed into 32 bytes.
2. Texts with equal sets are one node from then on, so a group of exact copies costs one
   row however large it is.
3. A bucket proposes each member with its hub, the member that meets the most others, so
   proposals grow with the number of members and not with its square.
4. Equal low bits, corrected for chance, estimate the similarity of a pair. Pairs far
   below the threshold go; the rest are confirmed on their full shingle sets.
5. Members outside their hub's group may still resemble any other member. Small buckets
   propose their remaining pairs between different groups. In large ones, shingles that only
   one member has are counted first: two texts share none of them, which rules out most. The
   rest are compared in tiles of bounded size, where an index from shingles to texts gives the
   overlap with all others at once. A text enters a tile once, not once a bucket, and only
   links between different groups leave it.
6. Groups are found by passing the smallest label along links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.common import cut_lineage
from cohort_analytics.functions.components import connected_components
from cohort_analytics.functions.tables import StepTables
from cohort_analytics.llm.text import as_row

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, ROWS = 32, 4
LOW_BITS = 2
SMALL_BUCKET = 24
#: Estimates this far under the threshold are over five standard deviations away.
ESTIMATE_MARGIN = 0.25
#: Shingles that are compared in one piece.
TILE_SHINGLES = 1_000_000

ROW_KEY = ["row_key", "row_check"]

_PIECE = 1 << 20
_rng = np.random.default_rng(20240917)
_BYTES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_MULTIPLY = _rng.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_ADD = _rng.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _row_key() -> list[Column]:
    """96 bits that name a row by its id and text; equal rows share them."""
    return [F.xxhash64("doc_id", "text").alias("row_key"), F.hash("text").alias("row_check")]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from sums over the joined bytes."""
    joined = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    if len(_powers.get("up", ())) <= len(joined):
        n = 2 * len(joined) + 2
        for name, base in (("up", _BASE), ("down", _UNBASE)):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[joined] * _powers["up"][:len(joined)], out=sums[1:])
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first, last = starts[:len(words) - size + 1], ends[size - 1:]
    return _mix((sums[last] - sums[first]) * _powers["down"][first])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    A-Z count as a-z. A text of fewer words is one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return np.empty(0, dtype=np.uint64)
    parts, at = [], 0
    while at + size <= len(words):  # pieces keep the memory of very long texts bounded
        end, held = at, 0
        while end < len(words) and (held < _PIECE or end - at < size):
            held += len(words[end]) + 1
            end += 1
        parts.append(_run_hashes(words[at:end], size))
        at = end - size + 1
    return np.unique(np.concatenate(parts))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of 128 hash functions over a shingle set."""
    minima = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        block = shingles[at:at + 512, None] * _MULTIPLY + _ADD
        np.minimum(minima, block.min(axis=0), out=minima)
    return minima


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            node = (int(np.bitwise_xor.reduce(_mix(shingles + _BASE)))
                    .to_bytes(8, "little")
                    + int(np.sum(shingles, dtype=np.uint64)).to_bytes(8, "little"))
            minima = _mix(_signature(shingles))
            bands = minima.reshape(BANDS, ROWS)
            keys = _mix(bands[:, 0] + _mix(bands[:, 1] + _mix(bands[:, 2] + _mix(bands[:, 3]))))
            low = (minima[:, None] >> np.arange(LOW_BITS, dtype=np.uint64)) & np.uint64(1)
            rows.append((len(shingles), node, keys.view(np.int64),
                         np.packbits(low.astype(np.uint8).ravel()).tobytes()))
        yield pd.concat([batch.drop(columns="text"), pd.DataFrame(
            rows, columns=["n_shingles", "node", "bands", "bits"], index=batch.index)], axis=1)


def _shingles_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"],
                            "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose full sets reach the similarity."""
    for batch in batches:
        keep = []
        for a, b in zip(batch["a_shingles"], batch["b_shingles"], strict=True):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= 100 * SIMILARITY * (len(a) + len(b) - shared))
        yield batch.loc[keep, ["a", "b"]]


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from packed low bits: the share of minima whose bits agree,
    less what agrees by chance."""
    n, chance = BANDS * ROWS, 0.5 ** LOW_BITS
    words = [F.conv(F.hex(F.substring(x, 1 + 8 * k, 8)), 16, -10).cast("long")
             for k in range(n * LOW_BITS // 64) for x in (a, b)]
    same = F.lit(0)
    for x, y in zip(words[::2], words[1::2], strict=True):
        differs = x.bitwiseXOR(y)
        either = differs.bitwiseOR(F.shiftrightunsigned(differs, 1))
        same = same + 32 - F.bit_count(either.bitwiseAND(F.lit(0x5555555555555555)))
    return (same / n - chance) / (1 - chance)


def _alike(x: str, y: str) -> Column:
    """Whether the sizes of two sides and their low bits allow the similarity."""
    return (F.least(f"{x}_size", f"{y}_size") >= SIMILARITY * F.greatest(f"{x}_size", f"{y}_size")) & (
        estimated_similarity(F.col(f"{x}_bits"), F.col(f"{y}_bits"))
        >= SIMILARITY - ESTIMATE_MARGIN)


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, shingles) for the distinct nodes in ``wanted``, from one text of each."""
    rows = nodes.join(wanted, "node").select("node", *ROW_KEY)
    return (docs.select("text", *_row_key()).join(rows, ROW_KEY).dropDuplicates(ROW_KEY)
            .mapInPandas(_shingles_of, "node binary, shingles array<long>"))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, tables: StepTables) -> DataFrame:
    """The proposed pairs (a, b) that are similar on their full shingle sets."""
    pairs = tables.write(pairs.distinct())
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = tables.write(_full_sets(ends, nodes, docs))
    full = (pairs.join(sets.toDF("b", "b_shingles"), "b")
            .join(sets.toDF("a", "a_shingles"), "a"))
    links = tables.write(full.mapInPandas(_confirm, "a binary, b binary"))
    tables.drop(pairs, sets)
    return links


def similar_in_tile(sets: list[np.ndarray], waits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of similar sets where ``waits[i]``, by an index from shingles to sets."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(numbers, kind="stable")]
    stops = np.cumsum(np.bincount(numbers))
    starts, begins = np.concatenate(([0], stops[:-1])), np.cumsum(sizes) - sizes
    for i in np.flatnonzero(waits):
        own = numbers[begins[i]:begins[i] + sizes[i]]
        shared = np.bincount(np.concatenate([owners[starts[k]:stops[k]] for k in own]),
                             minlength=len(sets))
        near = 100 * shared >= 100 * SIMILARITY * (sizes + sizes[i] - shared)
        near[i] = False
        for j in np.flatnonzero(near):
            yield i, j


def _tile_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        links = []
        for members in batch["members"]:
            head = {}  # groups within the tile, so that each is joined once only

            def find(x: bytes, head: dict = head) -> bytes:
                while head.setdefault(x, x) != x:
                    x = head[x]
                return x

            for i, j in similar_in_tile([np.asarray(m["shingles"]) for m in members],
                                        np.array([m["waits"] for m in members])):
                a, b = find(members[i]["label"]), find(members[j]["label"])
                if a != b:
                    head[max(a, b)] = min(a, b)
                    links.append((members[i]["node"], members[j]["node"]))
        yield pd.DataFrame(links, columns=["a", "b"])


def _links_of_the_rest(large: DataFrame, waiting: DataFrame, labels: DataFrame, nodes: DataFrame,
                       docs: DataFrame, tables: StepTables) -> DataFrame:
    """Links of the ``waiting`` members of large buckets, (bucket, a), to any member there."""
    large = tables.write(large.join(waiting.select("bucket").distinct(), "bucket", "left_semi")
                         .select("bucket", "a", "a_size"))
    some = large.select(F.col("a").alias("node"), F.col("a_size").alias("size")).distinct()
    sets = tables.write(_full_sets(some.select("node"), nodes, docs))
    own = (sets.select(F.xxhash64("node").alias("owner"), F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("owner").alias("owner"))
           .filter("n = 1").groupBy("owner").agg(F.count("*").alias("own")))
    able = tables.write(some.withColumn("owner", F.xxhash64("node")).join(own, "owner", "left").filter(
        F.col("size") - F.coalesce("own", F.lit(0)) >= SIMILARITY * F.col("size")).select("node", "owner"))
    shared = large.join(able.withColumnRenamed("node", "a"), "a").select("bucket", "owner")
    # Buckets with a common member are one crowd; linking each to the member's first bucket says so.
    first = tables.write(shared.groupBy("owner").agg(F.min("bucket").alias("first")))
    links = shared.join(first, "owner").select("first", "bucket").distinct()
    crowds = first.join(connected_components(links, tables).toDF("first", "crowd"), "first").select(
        "owner", "crowd")
    rest = waiting.select(F.col("a").alias("node"), F.lit(True).alias("waits")).distinct()
    members = tables.write(
        able.join(crowds, "owner").join(sets, "node").join(rest, "node", "left")
        .join(labels, "node", "left").select(
            "crowd", "node", "shingles", F.coalesce("waits", F.lit(False)).alias("waits"),
            F.coalesce("label", "node").alias("label")))
    tiles = members.groupBy("crowd").agg(
        F.ceil(F.sum(F.size("shingles")) / TILE_SHINGLES).cast("int").alias("tiles"),
        F.max("waits").alias("any")).filter("any")
    own_tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (members.join(tiles, "crowd").withColumn("tile", own_tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy("crowd", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(F.collect_list(F.struct("node", "shingles", "waits", "label")).alias("members")))
    links = tables.write(dealt.select("members").mapInPandas(_tile_links, "a binary, b binary"))
    tables.drop(large, sets, able, first, members)
    return links


def _group_labels(nodes: DataFrame, docs: DataFrame, tables: StepTables) -> DataFrame:
    """(node, label) for every node that is similar to another; equal labels are a group."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "minima")).select(
        "node", F.xxhash64("band", "minima").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = tables.write(members.join(sizes, "bucket"))
    facts = nodes.select("node", F.col("n_shingles").alias("size"), "bits")

    meets = shared.groupBy("node").agg(F.sum("members").alias("meets"))
    placed = tables.write(shared.join(facts, "node").join(meets, "node").select(
        "bucket", "members", "meets", *(F.col(c).alias(n) for c, n in (
            ("node", "a"), ("size", "a_size"), ("bits", "a_bits")))))
    first = F.struct(-F.col("meets"), F.col("a"), F.col("a_size"), F.col("a_bits"))
    hubs = tables.write(placed.groupBy("bucket").agg(F.min(first).alias("hub")).select(
        "bucket", *(F.col(f"hub.a{c}").alias(f"b{c}") for c in ("", "_size", "_bits"))))
    either = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    with_hub = placed.join(hubs, "bucket").filter((F.col("a") != F.col("b")) & _alike("a", "b"))
    links = _confirmed(with_hub.select(*either), nodes, docs, tables)
    labels = connected_components(links, tables)

    group = F.coalesce("label", "node")
    settled = hubs.select("bucket", F.col("b").alias("node")).join(labels, "node", "left").select(
        "bucket", "node", group.alias("hub_label"))
    rest = tables.write(
        placed.drop("meets").join(labels.withColumnRenamed("node", "a"), "a", "left").join(settled, "bucket")
        .filter("a != node").withColumn("a_label", F.coalesce("label", "a"))
        .withColumn("waits", F.col("a_label") != F.col("hub_label")).drop("label", "node", "hub_label"))
    waiting = rest.filter("waits")
    if not waiting.isEmpty():
        near = F.col("members") <= SMALL_BUCKET
        others = rest.filter(near).select("bucket", *(
            F.col(f"a{c}").alias(f"b{c}") for c in ("", "_size", "_bits", "_label")))
        pairs = waiting.filter(near).join(others, "bucket").filter(
            (F.col("a_label") != F.col("b_label")) & _alike("a", "b")).select(*either)
        found = _confirmed(pairs, nodes, docs, tables)
        crowded = waiting.filter(~near)
        if not crowded.isEmpty():
            found = found.union(_links_of_the_rest(placed.filter(~near), crowded.select("bucket", "a"), labels,
                                                   nodes, docs, tables))
        if not found.isEmpty():
            labels = connected_components(links.union(found), tables)
    tables.drop(shared, placed, hubs, links, rest)
    return labels


def find_groups(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, row_key, row_check, n_shingles, component_id,
    survives.

    ``component_id`` is the smallest id of the group; a document without words is its own
    group. ``survives`` marks the row to keep of each group (all copies of an equal row
    carry it). Rows without an id take part and never name a group that has one.
    """
    docs = docs.select("doc_id", "text")
    sketch = cut_lineage(docs.select("doc_id", "text", *_row_key()).mapInPandas(
        _sketch, "doc_id long, row_key long, row_check int, n_shingles long, node binary, "
                 "bands array<long>, bits binary"))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    nodes = cut_lineage(sketch.filter("node is not null").groupBy("node").agg(
        F.min(first).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("bits").alias("bits"))
        .select("node", "first", "first.row_key", "first.row_check", "n_shingles", "bands", "bits"))
    labels = _group_labels(nodes, docs, StepTables(docs.sparkSession))
    named = nodes.select("node", "first").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    heads = named.groupBy("label").agg(F.min("first").alias("head"))
    groups = named.join(heads, "label").select("node", "head")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    return (sketch.drop("bands", "bits").join(groups, "node", "left")
            .withColumn("head", F.coalesce("head", own))
            .select("doc_id", *ROW_KEY, "n_shingles", F.col("head.doc_id").alias("component_id"),
                    (own == F.col("head")).alias("survives")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of the input.

    Rows equal in id and text count once, also those without words.
    """
    stay = find_groups(docs).filter("survives").select(*ROW_KEY).distinct()
    return (as_row(docs, **dict(zip(ROW_KEY, _row_key(), strict=True)))
            .join(stay, ROW_KEY).dropDuplicates(ROW_KEY).select("row.*"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of a folder's tables."""
    groups = find_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(
        F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
