"""The main text of web pages, by minimum cut.

A page is cut into blocks: headings, paragraphs, list items and the like. Each
is either content or boilerplate. What the markup says about a block, and what
a classifier makes of its length, links and punctuation, is the cost of either
label. Blocks that follow each other are tied together, and so are blocks and
the elements they stand in. The cheapest labelling of the whole page is a
minimum cut of that graph, so a short line between paragraphs stays with them.

The classifier learns from blocks whose markup leaves no doubt, in a bounded
number of pages. It decides where markup says nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text for readers.
SILENT = frozenset("button canvas head iframe math noscript object script select style svg template textarea title".split())
#: An open element that the same or a sister element ends.
ENDED_BY = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
ASIDE = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|aside|footer|cookies?|consent|notice|popup|modal|"
                   r"comments?|replies|disqus|share|social|related|recommended|newsletter|subscribe|pagination|pager|widget|copyright|login|search)(?![a-z])")
TOP = re.compile(r"(?:^|[^a-z])(?:header|masthead|topbar)(?![a-z])")
CENTRE = re.compile(r"(?:^|[^a-z])(?:article|main|post|entry|story)(?![a-z])")
#: A tag that the end of the page cuts off.
UNFINISHED = re.compile(r"<[A-Za-z/!][^>]*\Z")
#: Costs of going against the markup, and of parting neighbours and a block from its element, in hundredths.
ARTICLE, BOILERPLATE, NEIGHBOURS, NESTED = 600, 1500, 60, 80
#: A form is boilerplate, unless it is wrapped around the page and the article stands in it.
FORM = -700
#: Blocks that each kind counts before any page is read; long ones lean to content, those full of links to boilerplate.
PRIOR = 2.0
#: Pages that the classifier learns from, about; its 24 kinds of block need no more.
FIT_PAGES = 20_000


class Block(NamedTuple):
    """A block's text, the element it stands in, what the markup says of it, and its kind for the classifier."""

    text: str
    element: int
    markup: int
    kind: int


class Blocks(HTMLParser):
    """Collects the blocks of a page. Elements are numbered; `parents` has each one's parent."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.parents = [0]
        self.open = [("", 0, 0, False)]
        self.tags: Counter[str] = Counter()
        self.words: list[str] = []
        self.linked, self.in_link = 0, False
        at = html.rfind("<")
        self.feed(html[:at] if at >= 0 and UNFINISHED.match(html, at) else html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections that are not HTML, such as `<![if ...]>`."""
        return self.parse_bogus_comment(i, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            _, element, markup, _ = self.open[-1]
            share, count = self.linked / len(text), text.count(" ") + 1
            self.blocks.append(Block(text, element, markup, (share > 0.1) + (share > 0.5) + 3 * ((count > 4) + (count > 14) + (count > 39)) + 12 * (text[-1] in ".!?:;\"")))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if tag in INLINE:
            return
        if tag == "br":
            self.words.append(" ")
            return
        self.end_block()
        if tag in EMPTY:
            return
        last = self.open[-1][0]
        if last in ENDED_BY and ENDED_BY[last] == ENDED_BY.get(tag):
            self.leave()
        _, parent, markup, silent = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        if tag in ("nav", "aside", "footer") or ASIDE.search(names) or markup <= 0 and (tag == "header" or TOP.search(names)):
            markup = -BOILERPLATE
        elif tag == "form" and markup != -BOILERPLATE:
            markup = FORM
        elif markup in (0, FORM) and (tag in ("article", "main") or CENTRE.search(names)):
            markup = ARTICLE
        self.parents.append(parent)
        self.tags[tag] += 1
        self.open.append((tag, len(self.parents) - 1, markup, silent or tag in SILENT))

    def leave(self) -> str:
        tag = self.open.pop()[0]
        self.tags[tag] -= 1
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE or tag in EMPTY:
            return
        self.end_block()
        while self.tags[tag] > 0 and self.leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.words.append(data)
            self.linked += len(data) * self.in_link


def source_side(costs: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """The nodes on the source's side of a minimum cut, by Dinic's maximum flow.

    A positive cost ties its node to the source, a negative one to the sink;
    `links` are (node, node, capacity) and hold in both directions.
    """
    source, sink = len(costs), len(costs) + 1
    edges: list[list[int]] = [[] for _ in range(len(costs) + 2)]
    ends, room = [], []
    for a, b, there, back in [(source, i, c, 0) if c > 0 else (i, sink, -c, 0) for i, c in enumerate(costs) if c] + [(a, b, c, c) for a, b, c in links]:
        edges[a].append(len(ends))
        edges[b].append(len(ends) + 1)
        ends += [b, a]
        room += [there, back]
    while True:
        depth = [-1] * len(edges)
        depth[source], queue = 0, [source]
        for node in queue:
            for e in edges[node]:
                if room[e] and depth[ends[e]] < 0:
                    depth[ends[e]] = depth[node] + 1
                    queue.append(ends[e])
        if depth[sink] < 0:
            return [x >= 0 for x in depth[:source]]
        left, path, node = [list(x) for x in edges], [], source
        while left[source] or node != source:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                node, path = ends[path[full] ^ 1], path[:full]
            elif left[node]:
                e = left[node][-1]
                if room[e] and depth[ends[e]] == depth[node] + 1:
                    path.append(e)
                    node = ends[e]
                else:
                    left[node].pop()
            else:
                node = ends[path.pop() ^ 1]
                left[node].pop()


def content(html: str | None, odds: list[int]) -> str:
    """The text of the blocks labelled as content, in page order. `odds` is the classifier's cost for each kind of block."""
    page = Blocks(html or "")
    costs = [b.markup + odds[b.kind] for b in page.blocks]
    if costs and min(costs) < 0 < max(costs):
        used, links = {}, [(i, i + 1, NEIGHBOURS) for i in range(len(costs) - 1)]
        for i, block in enumerate(page.blocks):
            node, element = i, block.element
            while element:
                met = element in used
                above = used.setdefault(element, len(page.blocks) + len(used))
                links.append((node, above, NESTED))
                if met:
                    break
                node, element = above, page.parents[element]
        costs = source_side(costs + [0] * len(used), links)
    return " ".join(b.text for b, c in zip(page.blocks, costs) if c > 0)


def learnt_odds(pages: DataFrame, fit_pages: int = FIT_PAGES) -> list[int]:
    """For each kind of block how much likelier it is content, from about `fit_pages` pages' blocks whose markup tells."""
    share = min(1.0, fit_pages / max(1, pages.count()))
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((b.kind, b.markup > 0) for html in batch.column("html").to_pylist() for b in Blocks(html or "").blocks if b.markup)
            yield pa.RecordBatch.from_pylist([{"kind": k, "good": g, "n": n} for (k, g), n in counts.items()], pa.schema([("kind", pa.int32()), ("good", pa.bool_()), ("n", pa.int64())]))
    found = {(r.kind, r.good): r.n for r in pages.select("html").sample(share, seed=1).mapInArrow(run, "kind int, good boolean, n long").groupBy("kind", "good").agg(F.sum("n").alias("n")).collect()}
    odds = []
    for kind in range(24):
        links, length = kind % 3, kind // 3 % 4
        good, bad = (found.get((kind, x), 0) + PRIOR * math.exp(y) for x, y in ((True, length - 1.5), (False, 2 * links)))
        odds.append(round(100 * max(-3.0, min(3.0, math.log(good / bad)))))
    return odds


def with_main_text(pages: DataFrame, fit_pages: int = FIT_PAGES) -> DataFrame:
    """Add `text` to pages: the content of `html` without menus, headers, footers, notices, adverts, forms and comments.

    Character references are decoded. White space within a block becomes one
    space, and blocks are joined by one. A null or empty page, and one without
    content, has an empty text. A column of the name `text` is replaced, all
    others stay as they are.
    """
    odds = learnt_odds(pages, fit_pages)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [content(x, odds) for x in batch.column("html").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
    pages = pages.withColumn("text", F.lit(None).cast("string"))
    return pages.mapInArrow(run, pages.schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page of a folder, and its length."""
    return with_main_text(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
