"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. A small classifier looks at where a block stands in
the document and how much of it is links; its costs tie the block to 'content' or to
'boilerplate'. Blocks that follow each other or share a parent are tied together. The
cheapest cut of these ties, found by maximum flow, labels all blocks at once, so a short
paragraph in the middle of an article stays with it.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript title textarea select option button svg "
             "iframe object".split())
FURNITURE = re.compile(
    r"\b(nav|menu|header|footer|aside|sidebar|ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|"
    r"consent|notice|popup|modal|form|comments?|respond|replies|share|social|related|recommended|"
    r"breadcrumbs?|pagination|widget|newsletter|subscribe|login|search|copyright|toolbar)\b")
ARTICLE = re.compile(r"\b(article|main|content|post|entry|story|body-text)\b")
ADJACENT, SIBLING = 0.4, 0.8


class _Blocks(HTMLParser):
    """Collects [text, link characters, furniture depth, in article, parent] of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, bool, bool, int]] = []
        self.text: list[str] = []
        self.linked = self.count = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            outer = [x for x in self.open if x[0] not in INLINE]
            self.blocks.append([text, self.linked, any(x[1] for x in outer),
                                any(x[2] for x in outer), outer[-2][3] if len(outer) > 1 else 0])
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li") and self.open:  # these end where the next one begins
                while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] == tag):
                    self.open.pop()
        if tag not in VOID:
            names = " ".join([tag, *(v or "" for k, v in attrs if k in ("class", "id", "role"))])
            names = re.sub(r"[_-]", " ", names.lower())
            self.count += 1
            self.open.append((tag, tag not in ("html", "body", "article", "main") and bool(
                FURNITURE.search(names)), bool(ARTICLE.search(names)), self.count))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if any(x[0] == tag for x in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        tags = [x[0] for x in self.open]
        if not UNSEEN.intersection(tags):
            self.text.append(data)
            self.linked += len(data) * ("a" in tags)


def content_leaning(text: str, linked: int, furniture: bool, article: bool) -> float:
    """Classifier score of one block: above zero for content, below for boilerplate."""
    return (2.5 * article - 6.0 * furniture - 2.0 * min(1.0, linked / len(text))
            + min(1.5, len(text) / 150) - 0.7)


def minimum_cut(leanings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Label blocks so that the cost of wrong leanings and of cut ties is least.

    Augments shortest paths from blocks that lean to content to those that do not.
    """
    near: list[dict[int, float]] = [{} for _ in leanings]
    for a, b, weight in ties:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    supply, drain = ([max(0.0, sign * x) for x in leanings] for sign in (1, -1))
    while True:
        came = {i: i for i, x in enumerate(supply) if x > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    if drain[j] > 1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [i in came for i in range(len(leanings))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        flow = min(supply[path[-1]], drain[end], *(near[a][b] for a, b in steps))
        supply[path[-1]] -= flow
        drain[end] -= flow
        for a, b in steps:
            near[a][b] -= flow
            near[b][a] = near[b].get(a, 0.0) + flow


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one line each; '' without any."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    ties, last = [], {}
    for i, block in enumerate(page.blocks):
        if i:
            ties.append((i - 1, i, ADJACENT))
        if block[4] in last:
            ties.append((last[block[4]], i, SIBLING))
        last[block[4]] = i
    keep = minimum_cut([content_leaning(*b[:4]) for b in page.blocks], ties)
    return "\n".join(b[0] for b, k in zip(page.blocks, keep, strict=True) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row; a null page has an empty text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(x) for x in b["html"]]
            yield b[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").fillna("", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page of a folder's tables."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
