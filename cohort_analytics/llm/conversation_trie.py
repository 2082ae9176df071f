"""The prefix trie of conversations: which beginnings are shared, and how much they save.

A node stands for one distinct sequence of first turns. Serving or training systems that
compute a shared beginning once save its tokens for all conversations but one.

1. Every conversation becomes its sequence of turn hashes; equal conversations become one
   entry with a count.
2. The entries are sorted over all partitions, so that the longest common prefix (LCP) of any
   two is the smallest one between the neighbours in between.
3. In each partition union-find joins neighbours in descending order of their LCP. Each join
   at a new depth is a branching node; a run of turns without branches is one edge, spelled out
   at the end.
4. Only nodes above the first or last entry of a partition can go on in another one. These two
   paths are what is left when a partition's finished subtrees are contracted; one last
   task merges them. Their number grows with partitions and depth, not with conversations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.ranking import with_global_position
from cohort_analytics.functions.tables import StepTables

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Turns that only the longest conversation has are dealt out in runs of this length.
BLOCK = 10_000
_NODE_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved_tokens long, ends_sha256 string")
#: Open nodes also have the hash of their prefix, their parent's, and their last turn's length.
_PART_DDL = _NODE_DDL + ", is_open boolean, prefix binary, parent_prefix binary, chars long"


def _ends_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(ids), lambda c: c.cast("string")), ","), 256)


def conversation_entries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conversation: its turn hashes and lengths, and who has it.

    ``turns`` (two hashes a turn) and ``chars`` (code points a turn) stop one turn after the
    length of the second longest conversation, as no other can share more; ``length`` is the
    whole number of turns. So a single conversation with a large share of all rows is never
    brought together in one place.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.coalesce("role", F.lit("")), text).alias("a"),
        F.xxhash64(F.lit("second"), text, F.coalesce("role", F.lit(""))).alias("b"),
        F.length(text).cast("long").alias("n"))
    placed = with_global_position(hashed, [F.col("conv_id"), F.asc_nulls_first("turn"),
                                           F.col("a"), F.col("b")])
    sizes = placed.groupBy("conv_id").agg(F.count("*").alias("length"),
                                          F.min("position").alias("start"))
    longest = sizes.orderBy(F.desc("length"), "conv_id").limit(2).collect()
    if longest:
        reach = longest[1].length + 1 if len(longest) > 1 else 1
        placed = placed.filter((F.col("conv_id") != longest[0].conv_id)
                               | (F.col("position") < longest[0].start + reach))
    heads = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "a", "b", "n"))).alias("all"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna()
    whole = (ids.union(sizes.select("conv_id")).distinct().join(heads, "conv_id", "left")
             .join(sizes.select("conv_id", "length"), "conv_id", "left"))
    none = F.array().cast("array<bigint>")
    return whole.groupBy(
        F.coalesce(F.flatten(F.transform("all", lambda t: F.array(t["a"], t["b"]))), none).alias("turns"),
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        F.coalesce(F.col("all")["n"], none).alias("chars"),
    ).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
          _ends_digest(F.collect_list("conv_id")).alias("ends"))


def _common_turns(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two sequences of hash pairs share from the start."""
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[:n] != b[:n])
    return int(apart[0] if len(apart) else n) // 2


class _Forest:
    """The branching nodes over sorted entries, joined by union-find in descending LCP order."""

    def __init__(self, depths: list[int], shared: list[int], firsts: list[int], counts: list[int]):
        self.depth, self.first, self.count = list(depths), list(firsts), list(counts)
        self.entry = list(range(len(depths)))
        self.parent, self.children = [-1] * len(depths), [0] * len(depths)
        group, top = list(range(len(depths))), list(range(len(depths)))

        def find(x: int) -> int:
            while group[x] != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for right in np.argsort(-np.array(shared[1:], dtype=np.int64), kind="stable") + 1:
            left, other = find(int(right) - 1), find(int(right))
            node = top[left]
            if self.depth[node] != shared[right]:
                node = self._over(node, shared[right])
            self._hang(top[other], node)
            group[other], top[left] = left, node
        self.root = top[find(0)]
        if self.depth[self.root]:
            self.root = self._over(self.root, 0)

    def _over(self, child: int, depth: int) -> int:
        """A new node above ``child``."""
        node = len(self.depth)
        for values, value in ((self.depth, depth), (self.first, self.first[child]), (self.count, 0),
                              (self.entry, self.entry[child]), (self.parent, -1), (self.children, 0)):
            values.append(value)
        self._hang(child, node)
        return node

    def _hang(self, child: int, node: int) -> None:
        self.parent[child] = node
        self.children[node] += 1
        self.count[node] += self.count[child]
        self.first[node] = min(self.first[node], self.first[child])

    def path(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self.parent[node]


def _partition_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes over one partition's sorted entries, those on its two border paths marked open."""
    rows = [x for x in batches if len(x)]
    if not rows:
        return
    data = pd.concat(rows, ignore_index=True)
    turns, m = data["turns"].tolist(), len(data)
    shared = [0] + [_common_turns(a, b) for a, b in zip(turns, turns[1:], strict=False)]
    forest = _Forest([len(t) // 2 for t in turns], shared, data["conv_id"].tolist(),
                     data["n_convs"].tolist())
    lengths, ends = data["length"].to_numpy(), data["ends"].tolist()
    depth, parent = np.array(forest.depth), np.array(forest.parent)
    count, first = np.array(forest.count), np.array(forest.first)
    kids, entry = np.array(forest.children), np.array(forest.entry)
    kids[:m] += lengths > depth[:m]  # the longest conversation goes on beyond its entry
    upper = np.where(parent >= 0, depth[parent], -1)
    sums = np.concatenate(([0], np.cumsum(np.concatenate(data["chars"].tolist()).astype(np.int64))))
    starts = np.cumsum([0] + [len(c) for c in data["chars"]])[entry]

    closed = np.ones(len(depth), dtype=bool)
    for border in (0, m - 1):
        closed[list(forest.path(border))] = False
    leaves, saved = np.zeros(len(depth), dtype=np.int64), np.zeros(len(depth), dtype=np.int64)
    below = np.zeros(len(depth), dtype=np.int64)
    open_kids = np.zeros(len(depth), dtype=np.int64)
    leaves[:m] += lengths > depth[:m]
    for x in np.argsort(-depth, kind="stable"):
        below[x] = saved[x]
        if closed[x] and not kids[x]:
            leaves[x] = 1
        up = parent[x]
        if up >= 0 and closed[x]:
            edge = sums[starts[x] + depth[x]] - sums[starts[x] + upper[x]]
            saved[up] += below[x] + (count[x] - 1) * edge
            leaves[up] += leaves[x]
        elif up >= 0:
            open_kids[up] += 1

    steps = depth - upper
    node = np.repeat(np.arange(len(depth)), steps)
    level = upper[node] + 1 + np.arange(len(node)) - np.repeat(np.cumsum(steps) - steps, steps)
    last = level == depth[node]
    is_open = ~closed[node]
    digest = np.full(len(node), NO_ENDS, dtype=object)
    stops = last & (node < m)
    stops[stops] = lengths[node[stops]] == level[stops]
    digest[stops] = [ends[i] for i in node[stops]]
    up = parent[node]
    above = np.where(level == upper[node] + 1, np.where(up >= 0, first[up], -1), first[node])
    edge = sums[starts[node] + depth[node]] - sums[starts[node] + np.maximum(level - 1, 0)]
    out = pd.DataFrame({
        "conv_id": first[node], "depth": level, "parent_conv_id": above, "n_convs": count[node],
        "n_children": np.where(last, kids[node] - open_kids[node], ~is_open),
        "n_leaves": np.where(is_open & ~last, 0, leaves[node]),
        "saved_tokens": np.where(is_open, np.where(last, below[node], 0),
                                 below[node] + (count[node] - 1) * edge),
        "ends_sha256": digest, "is_open": is_open})

    prefixes: dict[tuple[int, int], bytes] = {}

    def prefix(which: int, at: int) -> bytes:
        """The hash of an entry's first turns."""
        if (which, at) not in prefixes:
            running = hashlib.blake2b(digest_size=16)
            prefixes[which, 0] = running.digest()
            for k in range(len(turns[which]) // 2):
                running.update(turns[which][2 * k:2 * k + 2].tobytes())
                prefixes[which, k + 1] = running.digest()
        return prefixes[which, at]

    names, parents = np.full(len(node), None, dtype=object), np.full(len(node), None, dtype=object)
    # One entry below each open node is a border; its prefixes name the node in every partition.
    border = {x: which for which in (0, m - 1) for x in forest.path(which)}
    for i in np.flatnonzero(is_open):
        names[i] = prefix(border[node[i]], level[i])
    hangs = (level == upper[node] + 1) & (up >= 0)
    for i in np.flatnonzero(is_open | (hangs & ~closed[up])):
        if level[i]:
            which = border[node[i]] if is_open[i] else border[up[i]]
            parents[i] = prefix(which, level[i] - 1)
    out["prefix"], out["parent_prefix"] = names, parents
    here = np.maximum(level - 1, 0)
    out["chars"] = np.where(level > 0, sums[starts[node] + level] - sums[starts[node] + here], 0)
    for at in range(0, len(out), 50_000):
        yield out[at:at + 50_000]


def _merge_open(paths: pd.DataFrame) -> pd.DataFrame:
    """The nodes that several partitions share, from what each of them has of them."""
    merged, ends = {}, {}
    for x in paths.itertuples(index=False):
        old = merged.get(x.prefix)
        merged[x.prefix] = [x.conv_id, x.depth, x.parent_prefix, x.n_convs, x.n_children, x.n_leaves,
                            x.saved_tokens, x.chars] if old is None else [
            min(old[0], x.conv_id), *old[1:3], *(a + b for a, b in zip(
                old[3:7], (x.n_convs, x.n_children, x.n_leaves, x.saved_tokens), strict=True)), old[7]]
        if x.ends_sha256 != NO_ENDS:
            ends[x.prefix] = x.ends_sha256
    for name, node in sorted(merged.items(), key=lambda x: -x[1][1]):
        node[6] += (node[3] - 1) * node[7]
        node[5] = node[5] if node[4] else 1
        if node[2] is not None:
            up = merged[node[2]]
            up[4], up[5], up[6] = up[4] + 1, up[5] + node[5], up[6] + node[6]
    return pd.DataFrame([
        (n[0], n[1], None if n[2] is None else merged[n[2]][0], *n[3:7], ends.get(name, NO_ENDS),
         True, name, n[2], n[7]) for name, n in merged.items()],
        columns=paths.columns).astype({"parent_conv_id": "Int64"})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest id among the conversations that begin with the node's turns; depth:
    its number of turns; parent_conv_id: the parent's conv_id, null for the root; n_convs: how
    many begin so; n_children; n_leaves: childless nodes in its subtree; saved_tokens: over its
    subtree, a node's last text in code points, times n_convs less one; ends_sha256: digest of
    the comma-joined ids of the conversations that end here.

    Null roles and texts count as empty. A conversation's turns follow by number, null first,
    and every row counts; rows with equal numbers follow by a hash of role and text. Rows
    without a conv_id are left out. ``conversations`` may name conversations without turns,
    which end in the root. Without any conversation there are no nodes.
    """
    spark = turns.sparkSession
    tables = StepTables(spark)
    ids = turns.select("conv_id") if conversations is None else conversations
    entries = tables.write(conversation_entries(turns, ids))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = tables.write(entries.repartitionByRange(n, "turns").sortWithinPartitions("turns")
                         .mapInPandas(_partition_nodes, _PART_DDL))
    merged = tables.write(parts.filter("is_open").groupBy("is_open").applyInPandas(_merge_open, _PART_DDL))
    names = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("named"))
    hanging = parts.filter("not is_open and parent_prefix is not null").join(names, "parent_prefix")
    inner = parts.filter("not is_open and parent_prefix is null")
    beyond = entries.filter(F.size("chars") < F.col("length")).select(
        "conv_id", "length", "ends", F.size("chars").cast("long").alias("held"),
        F.explode(F.expr(f"sequence((size(chars) + 1) div {BLOCK}, length div {BLOCK})")).alias("block"))
    beyond = beyond.repartition("block").withColumn("depth", F.explode(F.sequence(
        F.greatest(F.col("held") + 1, F.col("block") * BLOCK),
        F.least(F.col("length"), F.col("block") * BLOCK + BLOCK - 1)))).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(F.col("depth") == F.col("length"), F.col("ends")).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"))
    return (inner.select(*COLUMNS).union(merged.select(*COLUMNS))
            .union(hanging.withColumn("parent_conv_id", F.col("named")).select(*COLUMNS))
            .union(beyond.select(*(F.col(c).cast("string" if c == "ends_sha256" else "long") for c in COLUMNS))))


#: The same nodes from every prefix of every conversation, for small tables: ``convs`` is
#: (conv_id, turns), the turns a list of {'role', 'text'} in order.
CONVERSATION_TRIE_SQL = """
, prefixes AS (
  SELECT conv_id, unnest(range(0, len(turns) + 1)) AS depth, turns FROM convs
), nodes AS (
  SELECT turns[:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
         string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (len(turns) = depth) AS ends
  FROM prefixes GROUP BY ALL
), linked AS (
  SELECT n.*, p.conv_id AS parent_conv_id, (SELECT count(*) FROM nodes c
         WHERE c.depth = n.depth + 1 AND c.path[:n.depth] = n.path) AS n_children
  FROM nodes n LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.path = n.path[:n.depth - 1]
), above AS (
  SELECT path[:d] AS path, n_children, CASE WHEN depth = 0 THEN 0
         ELSE (n_convs - 1) * length(path[depth].text) END AS saved
  FROM (SELECT *, unnest(range(0, depth + 1)) AS d FROM linked)
), totals AS (
  SELECT path, count(*) FILTER (n_children = 0) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
  FROM above GROUP BY path
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(ends, '')) AS ends_sha256
FROM linked JOIN totals USING (path)
"""
