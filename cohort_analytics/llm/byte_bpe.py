"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark deals the documents out; inside a task the words not met before go to DuckDB as rows
of (word, position, token). A recursive query joins neighbouring tokens with the merge
table, contracts the leftmost pair of smallest rank in every word, and repeats until no
pair is left. An ordered aggregation over the same rows spells the bytes again. A text is
then the sequence of its words' ids.

The query keeps each token's latest row only, so memory grows with the letters and not with
the passes. Two things save passes in words longer than any token, without a change to the
result:

* A word is cut into parts longer than any token. The smallest pair of a part is contracted
  when both neighbouring parts hold no smaller one: no token can grow across a whole part to
  reach it first.
* All pairs of a word's smallest rank are contracted in one pass (every second one where they
  overlap), if no contraction can bring up a pair that ranks before it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts where white space meets white space are split as a whole.
_WIDE_GAP = regex.compile(r"\s\s|^\s|\s$")
#: What a codec remembers, and what goes into one query, in letters.
_KEPT_LETTERS = 4_000_000
_QUERY_LETTERS = 500_000

#: Every row knows its follower, so a contraction changes two rows and retires one (tok -1).
ENCODE_SQL = """
WITH RECURSIVE step(word, pos, tok, next_pos, next_tok) USING KEY (pos) AS (
  SELECT word, pos, tok, next_pos, next_tok FROM letters
  UNION ALL
  SELECT s.word, s.pos,
         CASE WHEN s.pos = c.pos THEN c.rank WHEN s.pos = c.gone THEN -1 ELSE s.tok END,
         CASE WHEN s.pos = c.pos THEN c.next_pos ELSE s.next_pos END,
         CASE WHEN s.pos = c.pos THEN c.next_tok WHEN s.next_pos = c.pos THEN c.rank
              ELSE s.next_tok END
  FROM step s JOIN (
    SELECT best.word, best.pair.rank AS rank, best.pair.pos AS pos, best.pair.gone AS gone,
           d.next_pos, d.next_tok
    FROM (SELECT p.word, min({'rank': m.rank, 'pos': p.pos, 'gone': p.next_pos}) AS pair
          FROM step p JOIN merges m ON m.left_id = p.tok AND m.right_id = p.next_tok
          GROUP BY p.word) best
    JOIN step d ON d.pos = best.pair.gone
  ) c ON s.word = c.word
  WHERE s.tok >= 0
)
SELECT word, pos, tok FROM step WHERE tok >= 0
"""
#: The same for words longer than any token, with many contractions a pass.
ENCODE_LONG_SQL = """
WITH RECURSIVE step(word, part, pos, tok, next_pos, next_tok) USING KEY (pos) AS (
  SELECT word, part, pos, tok, next_pos, next_tok FROM letters
  UNION ALL
  (WITH pairs AS (
    SELECT s.word, s.part, s.pos, s.next_pos, m.rank, m.is_settled
    FROM step s JOIN merges m ON m.left_id = s.tok AND m.right_id = s.next_tok
  ), best AS (
    SELECT word, part, min({'rank': rank, 'pos': pos, 'gone': next_pos, 'is_settled': is_settled}) AS pair
    FROM pairs GROUP BY word, part
  ), ranked AS (
    SELECT word, pair, lag(pair.rank) OVER parts AS before, lead(pair.rank) OVER parts AS after,
           min(pair.rank) OVER (PARTITION BY word) AS lowest
    FROM best WINDOW parts AS (PARTITION BY word ORDER BY part)
  ), everywhere AS (
    SELECT p.word, p.rank, p.pos, p.next_pos AS gone,
           lag(p.next_pos) OVER (PARTITION BY p.word ORDER BY p.pos) IS DISTINCT FROM p.pos AS starts
    FROM pairs p SEMI JOIN ranked r
      ON p.word = r.word AND p.rank = r.lowest AND r.pair.rank = r.lowest AND r.pair.is_settled
  ), chains AS (
    SELECT *, row_number() OVER so_far AS place,
           max(CASE WHEN starts THEN pos END) OVER so_far AS chain
    FROM everywhere WINDOW so_far AS (PARTITION BY word ORDER BY pos)
  ), chosen AS (
    SELECT c.rank, c.pos, c.gone, d.next_pos, d.next_tok FROM (
      SELECT pair.rank AS rank, pair.pos AS pos, pair.gone AS gone FROM ranked
      WHERE pair.rank < coalesce(before, 2147483647) AND pair.rank <= coalesce(after, 2147483647)
        AND NOT (pair.is_settled AND pair.rank = lowest)
      UNION ALL
      SELECT rank, pos, gone FROM (SELECT *, min(place) OVER (PARTITION BY word, chain) AS first FROM chains)
      WHERE (place - first) % 2 = 0
    ) c JOIN step d ON d.pos = c.gone
  )
  SELECT s.word, s.part, s.pos,
         CASE WHEN a.pos IS NOT NULL THEN a.rank WHEN b.gone IS NOT NULL THEN -1 ELSE s.tok END,
         coalesce(a.next_pos, s.next_pos), coalesce(c.rank, a.next_tok, s.next_tok)
  FROM step s SEMI JOIN best ON best.word = s.word
  LEFT JOIN chosen a ON a.pos = s.pos LEFT JOIN chosen b ON b.gone = s.pos
  LEFT JOIN chosen c ON c.pos = coalesce(a.next_pos, s.next_pos)
  WHERE s.tok >= 0)
)
SELECT word, pos, tok FROM step WHERE tok >= 0
"""
DECODE_SQL = """
SELECT string_agg(spelling, '' ORDER BY pos) AS spelled
FROM encoded JOIN vocabulary ON id = tok GROUP BY word ORDER BY word
"""


def _unsettled(ranks: dict[bytes, int], merges: pd.DataFrame) -> set[int]:
    """Tokens after whose contraction a pair of smaller rank may come up.

    Take a new token m = u + v beside x. The pair (x, m) can only matter if (x, u) had not been
    contracted before, so tokens where every such (x, u) ranks before m are settled.
    """
    spelled, none = {r: t for t, r in ranks.items()}, len(ranks)
    found = set()
    for left, right, rank in merges.to_numpy().tolist():
        for token, other, before in ((right, left, True), (left, right, False)):
            if rank < token and token not in found:
                m, x = spelled[token], spelled[other]
                halves = [(m[:i], m[i:]) for i in range(1, len(m)) if m[:i] in ranks and m[i:] in ranks]
                if any(ranks.get(x + u if before else v + x, none) >= token for u, v in halves):
                    found.add(token)
    return found


class BytePairCodec:
    """Encodes and decodes texts by a file of ranked tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        merges = pd.DataFrame(
            [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
             if t[:i] in ranks and t[i:] in ranks], columns=["left_id", "right_id", "rank"], dtype="int32")
        merges["is_settled"] = ~merges["rank"].isin(_unsettled(ranks, merges))
        vocabulary = pd.DataFrame({"id": list(ranks.values()), "spelling": [t.hex() for t in ranks]})
        self._part = max(map(len, ranks)) + 1
        self._letters = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._ids: dict[str, bytes] = {}  # as little-endian uint32
        self._spelled: dict[str, bytes] = {}
        self._held = 0
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB",
                                          "temp_directory": ""})
        self._db.register("merge_rows", merges)
        self._db.register("vocabulary_rows", vocabulary)
        self._db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        self._db.execute("CREATE TABLE vocabulary AS SELECT id::INT AS id, spelling "
                         "FROM vocabulary_rows")
        self._db.unregister("merge_rows")
        self._db.unregister("vocabulary_rows")

    def close(self) -> None:
        """Give the memory of the tables and the known words back."""
        self._db.close()
        self._ids.clear()
        self._spelled.clear()

    def _learn(self, words: list[str]) -> None:
        """Encode and decode new words."""
        long = [w for w in words if 4 * len(w) >= self._part and len(w.encode("utf-8", "replace")) >= self._part]
        self._query(list(set(words).difference(long)), ENCODE_SQL)
        self._query(long, ENCODE_LONG_SQL)

    def _query(self, words: list[str], encode_sql: str) -> None:
        for part in _slices(words, _QUERY_LETTERS):
            raw = [w.encode("utf-8", "replace") for w in part]
            lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
            starts = np.cumsum(lengths) - lengths
            last = starts + lengths - 1
            tokens = self._letters[np.frombuffer(b"".join(raw), dtype=np.uint8)]
            place = np.arange(len(tokens), dtype=np.int32)
            next_pos, next_tok = place + 1, np.append(tokens[1:], -1).astype(np.int32)
            next_pos[last] = next_tok[last] = -1
            letters = pd.DataFrame({
                "word": np.repeat(np.arange(len(raw), dtype=np.int32), lengths),
                "part": ((place - np.repeat(starts, lengths)) // self._part).astype(np.int32),
                "pos": place, "tok": tokens, "next_pos": next_pos, "next_tok": next_tok})
            self._db.register("letters", letters)
            self._db.execute("CREATE OR REPLACE TEMP TABLE encoded AS " + encode_sql)
            found = self._db.execute("SELECT word, tok FROM encoded ORDER BY pos").fetchnumpy()
            spelled = self._db.execute(DECODE_SQL).fetchnumpy()["spelled"]
            self._db.unregister("letters")
            ids = found["tok"].astype("<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(found["word"], minlength=len(part)))).tolist()
            for word, begin, end, text in zip(part, [0, *ends], ends, spelled, strict=False):
                self._ids[word], self._spelled[word] = ids[begin:end], bytes.fromhex(text)
            self._held += len(tokens)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its ids as little-endian uint32 and the bytes these decode to."""
        units = []
        for text in texts:
            if _WIDE_GAP.search(text):
                units.append(SPLIT.findall(text))
            elif text:
                first, *rest = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [
                    x if not i else " " + x for i, x in enumerate(text.split(" "))]
                units.append([first, *rest] if first else rest)
            else:
                units.append([])
        if self._held > _KEPT_LETTERS:
            self._ids.clear()
            self._spelled.clear()
            self._held = 0
        new = set().union(*units) - self._ids.keys()
        parts = {u: SPLIT.findall(u) for u in new}
        self._learn(list({p for x in parts.values() for p in x} - self._ids.keys()))
        for unit, pieces in parts.items():
            if len(pieces) > 1:
                for known in (self._ids, self._spelled):
                    known[unit] = b"".join([known[p] for p in pieces])
        return [(b"".join(map(self._ids.__getitem__, x)), b"".join(map(self._spelled.__getitem__, x)))
                for x in units]


def _slices(texts: list[str], size: int = 4_000_000) -> Iterator[list[str]]:
    """Runs of texts with about ``size`` characters, so that memory stays bounded."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


def encode_documents(docs: DataFrame, ranks_path: str, keep: str = "digests") -> DataFrame:
    """Encode the text of every row and decode it again.

    ``keep='digests'`` gives doc_id, n_tokens, ids_sha256 and decoded_sha256;
    ``keep='tokens'`` gives doc_id, n_tokens, ids (array<int>) and decoded (the text). A null
    text counts as empty and has no tokens. No special tokens, no truncation.
    """
    digests = keep == "digests"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(ranks_path)
        try:
            for batch in batches:
                rows = []
                for texts in _slices(batch["text"].tolist()):
                    for ids, decoded in codec.encode(texts):
                        n = len(ids) // 4
                        rows.append((n, hashlib.sha256(ids).hexdigest(),
                                     hashlib.sha256(decoded).hexdigest()) if digests else
                                    (n, np.frombuffer(ids, dtype="<i4"), decoded.decode("utf-8")))
                yield pd.DataFrame({"doc_id": batch["doc_id"].reset_index(drop=True),
                                    **dict(zip(names, zip(*rows), strict=False))}
                                   if rows else {"doc_id": batch["doc_id"]}, columns=["doc_id", *names])
        finally:  # workers are used again by later jobs
            codec.close()

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids", "decoded"]
    kinds = ["long", "string", "string"] if digests else ["long", "array<int>", "string"]
    return (docs.select("doc_id", "text").fillna("", "text")
            .mapInPandas(run, "doc_id long, " + ", ".join(map(" ".join, zip(names, kinds, strict=True)))))


def document_tokens(spark, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token digests of every document of a folder's tables.

    ``ranks_path`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
