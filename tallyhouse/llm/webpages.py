"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A linear classifier scores each block from
its elements, their classes, its length and its links. The score is the cost of
labelling the block against it. Blocks that are neighbours, or that lie in the
same element, pay a further cost for different labels. The cheapest labelling of
the whole page is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, table

#: Elements whose text is never shown as text.
HIDDEN = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video select textarea button datalist".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a head may hold. Anything else ends it, since its end tag can be left out.
HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: Starting one of these ends an open element of its group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = frozenset("ul ol dl table article section div main aside nav footer header form body".split())

ELEMENT_SCORE = {"nav": -8, "footer": -8, "aside": -8, "form": -8, "menu": -8, "dialog": -8, "header": -5,
                 "article": 5, "main": 4}
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu"
    " breadcrumb breadcrumbs sidebar footer header masthead comment comments commentlist respond reply replies discussion cookie"
    " cookies consent gdpr notice notices alert popup modal overlay share sharing social related recommended newsletter subscribe"
    " subscription signup login search form widget toolbar pagination pager copyright disclaimer contentinfo complementary".split()
)
CONTENT_WORDS = frozenset("article content post entry story main text".split())
WORD_SCORE, CONTENT_WORD_SCORE = -8, 1
OUTSIDE_SCORE = -5
LINK_SCORE = -4
NEIGHBOUR_COST, ELEMENT_COST = 0.5, 1.0
LEAST_FLOW = 1e-9
#: Inside an article, these words of a name like ``related-work`` say nothing against a single paragraph or heading.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
MILD_WORDS = frozenset("header related share sharing discussion search form".split())


def _mild(name: str) -> bool:
    """Whether a class or id joins one of ``MILD_WORDS`` with other words, none of which is boilerplate."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & MILD_WORDS and words - BOILERPLATE_WORDS) and words & BOILERPLATE_WORDS <= MILD_WORDS


@dataclass
class _Element:
    tag: str
    score: float
    hidden: bool
    main: bool
    number: int
    words: float = 0.0
    wrapper: float = 0.0


@dataclass
class Block:
    """A stretch of text between block-level tags.

    ``wrapper`` is the part of ``score`` that comes from boilerplate words on
    elements around the block's article.
    """

    score: float
    main: bool
    element: int
    wrapper: float
    text: list[str] = field(default_factory=list)
    linked: int = 0


class PageParser(HTMLParser):
    """Collects the text blocks of a page, however badly its tags are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Element("", 0.0, False, False, 0)]
        self.count = 0
        self.links = 0
        self.block: Block | None = None

    def parse_html_declaration(self, i: int) -> int:
        """Skip ``<![`` up to the next ``>``, as browsers do; the parser raises on what it doesn't know."""
        if self.rawdata.startswith("<![", i):
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head(anywhere=tag == "body")
        if tag not in INLINE:
            self.block = None
        if tag in VOID:
            return
        if tag in CLOSES:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in CLOSES[tag]:
                    self._close(i)
                    break
                if self.open[i].tag in BARRIERS:
                    break
        if tag == "a":
            self.links += 1
        self.count += 1
        parent = self.open[-1]
        score = parent.score
        main = parent.main
        words_score, wrapper = parent.words, parent.wrapper
        if tag in ("article", "main"):
            wrapper = words_score
        if tag in ("article", "main"):
            score += 0 if main else ELEMENT_SCORE[tag]
            main = True
        elif not (tag == "header" and main):
            score += ELEMENT_SCORE.get(tag, 0)
        if attrs and tag not in ("html", "body"):
            names = [n for k, v in attrs if v and k in ("class", "id", "role") for n in v.lower().split()]
            if main and tag in TEXT_TAGS:
                names = [n for n in names if not _mild(n)]
            words = {w for n in names for w in re.split(r"[^a-z]+", n)}
            if words & BOILERPLATE_WORDS and tag != "main":
                score += WORD_SCORE
                words_score += WORD_SCORE
            elif words & CONTENT_WORDS:
                score += CONTENT_WORD_SCORE
        number = parent.number if tag in INLINE or tag in CLOSES else self.count
        self.open.append(_Element(tag, score, parent.hidden or tag in HIDDEN, main, number, words_score, wrapper))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                break
            if tag in INLINE and self.open[i].tag in BARRIERS:
                break

    def _end_head(self, anywhere: bool = False) -> None:
        """Close the head if it is the innermost open element, or ``anywhere`` among the open ones."""
        for i in range(1, len(self.open)) if anywhere else [len(self.open) - 1]:
            if self.open[i].tag == "head":
                self._close(i)
                break

    def _close(self, at: int) -> None:
        self.links -= sum(e.tag == "a" for e in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._end_head()
        inside = self.open[-1]
        if inside.hidden:
            return
        if self.block is None:
            self.block = Block(inside.score, inside.main, inside.number, inside.wrapper)
            self.blocks.append(self.block)
        self.block.text.append(data)
        if self.links:
            self.block.linked += len(data)


def content_side(toward: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    ``toward[i]`` is what labelling node ``i`` boilerplate costs, or less than
    zero for what labelling it content costs. ``edges`` hold the cost of
    labelling two nodes differently.
    """
    source, sink = len(toward), len(toward) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(toward) + 2)]

    def add(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    for i, t in enumerate(toward):
        add(source, i, max(t, 0.0), 0.0)
        add(i, sink, max(-t, 0.0), 0.0)
    for a, b, cost in edges:
        add(a, b, cost, cost)
    while True:
        # Distances from the source; all shortest paths are then filled in one go.
        depth = {source: 0}
        queue = deque([source])
        while queue:
            at = queue.popleft()
            for to, left in room[at].items():
                if left > LEAST_FLOW and to not in depth:
                    depth[to] = depth[at] + 1
                    queue.append(to)
        if sink not in depth:
            return [i in depth for i in range(len(toward))]
        onward = [iter(list(r)) for r in room]
        path = [source]
        while path:
            at = path[-1]
            if at == sink:
                flow = min(room[a][b] for a, b in pairwise(path))
                for a, b in pairwise(path):
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(i for i, (a, b) in enumerate(pairwise(path)) if room[a][b] <= LEAST_FLOW)
                del path[full + 1 :]
                continue
            for to in onward[at]:
                if room[at][to] > LEAST_FLOW and depth.get(to) == depth[at] + 1:
                    path.append(to)
                    break
            else:
                path.pop()


def _shared_wrapper(blocks: list[tuple[Block, str]]) -> float:
    """The score that boilerplate words around all articles of a page take from them, if they hold its main text.

    Such words describe the layout, as in ``class="content no-sidebar"``. Where
    more text stands outside, the articles may be a list of related ones.
    """
    articles = [(b, t) for b, t in blocks if b.main and b.score - b.wrapper > 0]
    shared = max((b.wrapper for b, _ in articles), default=0.0)
    inside = sum(len(t) for b, t in articles if b.wrapper == shared)
    outside = sum(len(t) - b.linked for b, t in blocks if not b.main and b.score >= 0)
    return shared if inside > outside else 0.0


def main_text(html: str | None) -> str:
    """The text of the page's article, its blocks joined by single spaces; empty if there is none."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, t) for b in parser.blocks if (t := " ".join("".join(b.text).split()))]
    shared = _shared_wrapper(blocks)
    for b, _ in blocks:
        if b.main:
            b.score -= shared
    has_main = any(b.main and b.score > 0 for b, _ in blocks)
    toward: list[float] = []
    groups: list[list[str]] = []
    elements: list[int] = []
    for b, text in blocks:
        score = b.score + min(text.count(" ") + 1, 40) / 10 - 1 + LINK_SCORE * min(b.linked / len(text), 1)
        if has_main and not b.main:
            score += OUTSIDE_SCORE
        if elements and elements[-1] == b.element and (toward[-1] > 0) == (score > 0):
            toward[-1] += score
            groups[-1].append(text)
        else:
            toward.append(score)
            groups.append([text])
            elements.append(b.element)
    edges = [(i, i + 1, NEIGHBOUR_COST) for i in range(len(toward) - 1)]
    last: dict[int, int] = {}
    for i, element in enumerate(elements):
        if element in last:
            edges.append((last[element], i, ELEMENT_COST))
        last[element] = i
    kept = content_side(toward, edges)
    return " ".join(text for keep, group in zip(kept, groups, strict=True) if keep for text in group)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, for every row of ``pages``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null
    or empty page has an empty text. Repeated rows are kept.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = [main_text(h.as_py()) for h in batch.column(2)]
        yield {"page_id": batch.column(0), "url": batch.column(1), "text": texts}

    return map_batches(pages.select("page_id", "url", "html"), rows, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_pages(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
