"""Vector codes, fingerprint groups and the conversation trie against brute force."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohort_analytics.llm import conversation_trie, fingerprint_groups, vector_codes

# ---- fingerprints -------------------------------------------------------------------------


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").encode().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict):
    """Smallest reachable id for each id, by comparing all pairs."""
    head = {i: i for i in prints}

    def find(x):
        while head[x] != x:
            x = head[x]
        return x

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            x, y = sorted((find(a), find(b)))
            head[y] = x
    return {i: find(i) for i in prints}


def test_fingerprints_and_groups_match_brute_force(spark):
    # Made-up texts: one long text with single words changed, copies, and odd rows.
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 500, 400)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "One", 4: "one", 5: "two words", 6: "É é\x0bÀ b"}
    for i in range(7, 90):
        words = list(base)
        for at in rng.integers(0, 400, i % 5):
            words[at] = "other"
        texts[i] = " ".join(words)
    texts[90] = "same again " * 20_000
    rows = [(i, t, "kept out") for i, t in texts.items()] + [(7, texts[7], "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = fingerprint_groups.find_fingerprint_groups(docs).collect()
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(expected)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{expected[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(texts) - 10  # the example does link texts


def test_tiles_lose_no_link(spark, monkeypatch):
    """Fingerprints that crowd into the same buckets, compared in tiles of eight."""
    monkeypatch.setattr(fingerprint_groups, "TILE", 8)
    rng = np.random.default_rng(5)
    crowd = {77 ^ sum(1 << int(b) for b in set(rng.integers(0, 30, k % 9))) for k in range(300)}
    prints = spark.createDataFrame([(int(np.uint64(x).view(np.int64)),) for x in crowd], "fingerprint long")
    links = fingerprint_groups.fingerprint_links(prints).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 3 for r in links)
    head = {x: x for x in crowd}

    def find(x):
        while head[x] != x:
            x = head[x]
        return x

    for r in links:
        x, y = sorted((find(r.a % 2**64), find(r.b % 2**64)))
        head[y] = x
    assert {x: find(x) for x in crowd} == plain_groups({x: x for x in crowd})


def test_no_documents_no_groups(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_groups.find_fingerprint_groups(empty).collect() == []


# ---- vector codes -------------------------------------------------------------------------


def plain_codes(x: np.ndarray, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry each round."""
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign():
        apart = ((x[:, :, None, :] - books[None]) ** 2).sum(-1)
        return apart.argmin(-1), apart.min(-1).sum(-1)

    for _ in range(rounds):
        code, _ = assign()
        for p, k in itertools.product(range(x.shape[1]), range(books.shape[1])):
            if (code[:, p] == k).any():
                books[p, k] = x[code[:, p] == k, p].sum(0) // (code[:, p] == k).sum()
    return *assign(), books


@pytest.mark.parametrize("spread", [1.0, 0.003])  # the small spread makes many ties
def test_codes_match_brute_force(spark, spread):
    rng = np.random.default_rng(11)
    vectors = (rng.normal(0, spread, (600, 8)) + rng.integers(0, 3, (600, 1))).astype(np.float32)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist(), "extra", i % 3 or None) for i, v in enumerate(vectors)]
    # Made-up odd rows, none of which may count.
    rows += [(900, None, "", 1), (901, [], "", 1), (902, [1.0] * 7 + [None], "", 1),
             (903, [float("nan")] * 8, "", 1), (904, [float("inf")] * 8, "", 1), (905, [1.0], "", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, label int")
    codes, books = vector_codes.compress_vectors(table, entries=16)
    found = {r.vec_id: r for r in vector_codes.with_group_total(codes, "label", "error", "sum").collect()}
    x = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64).reshape(600, 4, 2)
    code, error, expected_books = plain_codes(x, 16, 4)
    assert sorted(found) == list(range(600))
    assert [found[i].code for i in range(600)] == code.tolist()
    assert [found[i].error for i in range(600)] == error.tolist()
    assert (books == expected_books).all()
    sums = Counter()
    for i, e in enumerate(error.tolist()):
        sums[i % 3] += e
    assert all(found[i]["sum"] == sums[i % 3] for i in range(600))


def test_bounds_spare_most_comparisons():
    """After the first rounds few parts need a new look at all entries, and none goes wrong."""
    rng = np.random.default_rng(2)
    x = np.floor((rng.normal(0, .05, (4000, 4)) + rng.integers(0, 20, (4000, 1))) * 1024)
    books, state = [x[:20]], None
    for _ in range(4):
        code, others, stamp, _, looked = vector_codes.nearest_entries(x, books, *(state or (None,) * 3))
        apart = ((x[:, None] - books[-1]) ** 2).sum(-1)
        assert (code == apart.argmin(1)).all()
        state = code, others, stamp
        books.append(np.array([np.floor(x[code == k].mean(0)) if (code == k).any() else books[-1][k]
                               for k in range(20)]))
    assert looked < len(x) / 2


def test_codes_of_few_or_no_vectors(spark):
    ddl = "vec_id long, embedding array<double>, label string"
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], ddl))
    assert codes.collect() == [] and books.size == 0
    # Five components fill four parts of two; a component beyond the range counts as its limit.
    codes, books = vector_codes.compress_vectors(
        spark.createDataFrame([(1, [0.5, 1e30, 0.0, 0.0, -1e-9], None)], ddl))
    row = codes.first()
    assert (row.code, row.error) == ([0, 0, 0, 0], 0)
    assert books.ravel().tolist() == [512, vector_codes.LARGEST, 0, 0, -1, 0, 0, 0]


# ---- conversation trie --------------------------------------------------------------------


def plain_trie(convs: dict):
    """All nodes as tuples, from every prefix of every conversation."""
    members, ends, kids = defaultdict(list), defaultdict(list), Counter()
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    kids.update(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += not kids[p]
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), kids[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                  for p, m in members.items())


def trie_rows(nodes):
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie_matches_brute_force(spark, partitions, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 16)
    # Made-up chats over a few phrases, so that beginnings, whole chats and ends are shared.
    rng = np.random.default_rng(partitions)
    convs = {c: [(("user", "bot")[t % 2], ["", "a", "bé", "a😀c"][rng.integers(0, 4)])
                 for t in range(rng.integers(0, 7))] for c in range(300)}
    convs[300] = convs[299] + [("user", f"more {i}") for i in range(70)]  # goes on alone
    rows = [(c, t, role, text or None, "x") for c, turns in convs.items()
            for t, (role, text) in enumerate(turns)] + [(None, 0, "user", "nobody's", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert trie_rows(conversation_trie.conversation_trie(turns, ids)) == plain_trie(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_trie_matches_reference_sql(spark, odd):
    """Nulls in any column and repeated rows, on generated chats."""
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    order = [F.asc_nulls_first("turn"), F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))]
    convs = turns.orderBy("conv_id", *order).select(
        "conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).toPandas()
    with duckdb.connect() as db:
        db.register("ordered", convs.reset_index())
        expected = db.execute("WITH convs AS (SELECT conv_id, list({'role': role, 'text': text} ORDER BY index)"
                              " AS turns FROM ordered GROUP BY conv_id)"
                              + conversation_trie.CONVERSATION_TRIE_SQL).fetchall()
    assert trie_rows(conversation_trie.conversation_trie(turns)) == sorted(
        tuple(-1 if v is None else v for v in r) for r in expected)


def test_no_conversations_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.conversation_trie(empty).collect() == []
