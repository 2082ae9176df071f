"""Tokenizers against their libraries, pages, urls, chats and toxicity.

All texts, pages, chats and insults are made up for the tests.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from cohort_analytics.llm import (byte_bpe, conversations, html_text, token_counts, toxicity,
                                  url_filter)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = ["", " ", "a  b ", " x", "It's 123's\n\n\tfoo  bar", "日本語 テキスト 🎉🎉", "x" * 300, "=" * 90,
         "▁a▁ b <s> </s>", "one two\nthree four", "ab" * 200 + " end"]


def rows(spark, texts):
    return spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")


def byte_pair_library(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks,
                             special_tokens={})


def test_very_long_words_and_many_new_ones_match_the_library():
    """Words far beyond any token's length, runs of one letter, and text without spaces."""
    path, rng = f"{TOKENIZERS}/byte_bpe_50k.tiktoken", np.random.default_rng(4)
    letters = ["".join(rng.choice(list(kinds), n)) for kinds, n in (
        ("abcdefghijklmnopqrstuvwxyz", 50_000), ("ab", 3000), ("the", 3000), ("=-", 3000))]
    runs = ["x" * 50_000, "=" * 20_001, " " * 20_000, "ab" * 9000 + "a" * 999, "tha" * 5000]
    clauses = "，".join("".join(map(chr, rng.integers(0x4e00, 0x9000, 20))) for _ in range(40_000))
    texts = [*letters, *runs, clauses]
    library, codec = byte_pair_library(path), byte_bpe.BytePairCodec(path)
    for text, (ids, decoded) in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert decoded == text.encode()
    codec.close()


def test_byte_pairs_match_the_library_and_decode(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    library = byte_pair_library(path)
    docs = rows(spark, TEXTS)
    for r in byte_bpe.encode_documents(docs, path, keep="tokens").collect():
        text = TEXTS[r.doc_id] if r.doc_id is not None else ""
        assert (list(r.ids), r.decoded) == (library.encode_ordinary(text), text)
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0


def test_prefix_counts_match_the_library(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(rows(spark, TEXTS), path, 40, keep_prefixes=True).collect():
        text = TEXTS[r.doc_id] if r.doc_id is not None else ""
        assert (r.n_tokens, r.n_bytes) == (len(model.encode(text)), len(text.encode()))
        assert r.over_limit == (r.n_tokens > 40)
    counter = token_counts.PrefixCounter.of(path)
    text = "count the tokens of every single prefix"
    parts = text.split(" ")
    assert np.array_equal(counter.prefix_counts([text])[0], [
        len(model.encode(" ".join(parts[:i + 1]))) for i in range(len(parts))])
    cut = counter.longest_prefix(text, 5)
    assert text.startswith(cut) and len(model.encode(cut)) <= 5


def test_main_text_without_furniture():
    story = "A long enough paragraph of the story that the page is about, with several words."
    page = (f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article>"
            f"<h1>Title &amp; more</h1><p>{story}<p>Short.<br>Line</p><script>x='<p>'</script>"
            f"<div class='ad'>Buy now</div><p><b>{story}</article><div id='comments'><p>{story}</p>"
            f"</div><footer>&copy; us</footer>")
    assert html_text.main_text(page) == f"Title & more\n{story}\nShort. Line\n{story}"
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    leanings, ties = [2.0, -0.5, 1.0, -3.0, 0.4], [(0, 1, 0.4), (1, 2, 0.4), (2, 3, 0.4), (3, 4, 0.8)]

    def cost(keep) -> float:
        return (sum(abs(x) for x, k in zip(leanings, keep, strict=True) if (x > 0) != k)
                + sum(w for a, b, w in ties if keep[a] != keep[b]))

    best = min(cost([bool(n >> i & 1) for i in range(5)]) for n in range(32))
    assert abs(cost(html_text.minimum_cut(leanings, ties)) - best) < 1e-9


def test_urls(spark):
    urls = [("http://A.example.COM/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
            ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            ("http://x.net/fr/2", "x.net", "/fr/2", "net/fr/", "block"),
            ("http://b.com", "b.com", "", None, "allow"), (None, "", "", None, "allow"),
            ("no url", "", "", None, "allow"),
            ("http://casino-bets.org/win", "casino-bets.org", "/win", None, "block")]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    model = url_filter.fit_url_model(url_filter.seed_table(spark))
    got = url_filter.judge_urls(pages, model).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [u[1:] for u in urls]


def test_urls_of_hosts_outside_the_labelled_table(spark):
    """Made-up hosts, none of them labelled: most of each kind get the right verdict."""
    unwanted = ["mega-casino.org", "casino-palace.info", "bets-online.org", "pills-shop.info", "adult-club.org",
                "cheap-pharma.org", "free-casino.biz", "ads-network.org", "farm-of-links.org", "live-poker.org"]
    wanted = ["village-school.org", "ocean-research.org", "www.poetry.info", "train-museum.org/en", "m.kitchen.org",
              "blog.teacher.org/notes", "climate.info/data", "linguistics.org", "oak-forest.info", "bakery.org/bread"]
    known = {site.partition("/")[0] for site in url_filter.UNWANTED + url_filter.WANTED}
    assert not known & {u.partition("/")[0] for u in unwanted + wanted}
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(unwanted + wanted)],
                                  "page_id long, url string")
    model = url_filter.fit_url_model(url_filter.seed_table(spark))
    blocked = {r.page_id for r in url_filter.judge_urls(pages, model).collect() if r.verdict == "block"}
    assert len(blocked & set(range(10))) >= 8 and len(blocked - set(range(10))) <= 1
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0
    long = spark.createDataFrame([(1, "https://a.org/" + "x/" * 50_000)], "page_id long, url string")
    assert url_filter.judge_urls(long, model).count() == 1


def test_only_maximal_conversations_stay(spark):
    chats = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "a"}
    turns = [(i, n, "user" if n % 2 == 0 else "assistant", t) for i, x in chats.items()
             for n, t in enumerate(x)]
    table = spark.createDataFrame([*turns, turns[0], (7, 0, None, None), (None, 0, "user", "a")],
                                  "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(0))
    out = {r.conv_id: r for r in conversations.render_conversations(table).collect()}
    assert {i: r.n_logs for i, r in out.items()} == {2: 2, 4: 1, 5: 1, 7: 1}
    assert out[5].chat == "<|user|>\nb<|end|>" and out[2].n_turns == 3
    assert conversations.render_conversations(table.limit(0)).count() == 0


def test_clause_paths():
    insults = {"dolt", "grub*"}
    assert toxicity.clause_paths("he is not a dolt".split(), insults) == {"insult+target+negated"}
    assert toxicity.clause_paths("a grubling".split(), insults) == {"insult"}
    assert toxicity.clause_paths("a fine day".split(), insults) == set()


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows_ = scored.filter("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows_ if r.toxic == 1]
    clean = [r.predicted for r in rows_ if r.toxic == 0]
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.03 * len(clean)
