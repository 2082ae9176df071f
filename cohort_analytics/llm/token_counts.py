"""Token counts at every word end, for budgets and truncation without re-encoding.

The pieces of the tokenizer never run past the end of a word: none has a word mark after
another character. So the count of a prefix that ends with a word is the count of the
shorter prefix plus the tokens of its last word, and one pass over a text fills the table
of all its prefixes. Words are encoded by the tokenizer's own library, each once as long as
the process remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

_MARK = "▁"
_KEPT_WORDS = 1_000_000


class PrefixCounter:
    """Counts tokens of word prefixes with one sentencepiece model."""

    _open: dict[str, PrefixCounter] = {}

    @classmethod
    def of(cls, path: str) -> PrefixCounter:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self._known: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        """The text cut before each space that follows a non-space, without that space."""
        text = text.replace(_MARK, " ")
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ") if text else []
        return [w[1:] for w in re.findall(r" +[^ ]*|[^ ]+", " " + text)]

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the token counts of its prefixes, one for each word end."""
        cut = [self._words(t) for t in texts]
        if len(self._known) > _KEPT_WORDS:
            self._known.clear()
        new = list({w for x in cut for w in x} - self._known.keys())
        self._known.update(zip(new, map(len, self._model.encode(new, num_threads=1)), strict=True))
        if "" in self._known:
            self._known[""] = 1  # a lone space is a token of its own inside a text
        return [np.cumsum(np.fromiter(map(self._known.__getitem__, x), np.int64, len(x)))
                for x in cut]

    def longest_prefix(self, text: str, budget: int) -> str:
        """The longest prefix that ends with a word and has at most ``budget`` tokens."""
        words, counts = self._words(text), self.prefix_counts([text])[0]
        n = int(np.searchsorted(counts, budget, side="right"))
        return text[:sum(map(len, words[:n])) + max(0, n - 1)]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 keep_prefixes: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row.

    With ``keep_prefixes`` also ``prefix_tokens``, the count at every word end. A null text
    counts as empty. No begin, end or added special tokens, no truncation.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter.of(model_path)
        for batch in batches:
            texts = batch["text"].tolist()
            tables = [x for at in range(0, len(texts), 500)
                      for x in counter.prefix_counts(texts[at:at + 500])]
            totals = np.array([x[-1] if len(x) else 0 for x in tables], dtype=np.int64)
            out = batch[["doc_id"]].assign(
                n_bytes=[len(t.encode("utf-8", "replace")) for t in texts],
                n_tokens=totals, over_limit=totals > limit)
            yield out.assign(prefix_tokens=tables) if keep_prefixes else out

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select("doc_id", "text").fillna("", "text").mapInPandas(
        run, schema + ", prefix_tokens array<long>" * keep_prefixes)


def document_token_counts(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document of a folder's tables.

    ``model_path`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
