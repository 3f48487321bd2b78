"""The main text of web pages by minimum-cut labelling.

A page is a list of text blocks. Every block has a cost for being called content
and one for being called boilerplate; neighbours in the page and in the
document tree pay for being labelled apart. The cheapest labelling is a minimum
cut between a source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   # A formula is part of its sentence.
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
                   "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr mlabeledtr munder munderover "
                   "none semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOTES = frozenset(("annotation", "annotation-xml"))  # other forms of a formula, inside it
SILENT = NOTES | frozenset("head script style noscript template svg object iframe canvas audio video title".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button select textarea dialog menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
# Words in class and id names that hint at what is around an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social "
    "cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "search pagination pager toolbar comment comments reply replies disqus".split())
# Those of them that name what does not belong to an article at all, however long it is.
READER_NAMES = frozenset("comment comments reply replies disqus".split())
FOREIGN_NAMES = READER_NAMES | frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion sidebar related recommended share sharing social "
    "cookie cookies consent notice notices popup modal overlay newsletter subscribe subscription signup".split())
# With one of these, a name tells what a page has, as in has-sidebar, and not what an element is.
LAYOUT_NAMES = frozenset("has with no without free layout".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A new one of these ends an open one, as pages often leave out the end tags.
SELF_ENDING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class LabelCosts(NamedTuple):
    """What labels cost; a block's own evidence is in units of about one sentence.

    ``marked`` outweighs everything else, so what the page's own markup and foreign names say stands.
    ``named`` is a hint only, from a word in a class or id: about 40 words outweigh it.
    """

    marked: float = 100.0
    named: float = 2.5
    sentence_words: float = 12.0
    most_sentences: float = 4.0
    link_share: float = 6.0
    unproven: float = 1.0
    adjacent: float = 1.0
    same_parent: float = 0.5


class Element(NamedTuple):
    tag: str
    number: int
    depth: int
    marked: int  # 1 inside an article, -1 inside boilerplate, 0 elsewhere
    named: int = 0  # the number of the innermost element around it that is named like boilerplate
    foreign: tuple[int, ...] = ()  # the numbers of all elements around it that are named as foreign to an article


class Block(NamedTuple):
    text: str
    linked: int
    parent: Element


class PageReader(HTMLParser):
    """Reads a page into blocks; white space is already joined, character references decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", 0, 0, 0)]
        self._count = 0
        self._parts: list[str] = []
        self._linked = self._links = self._silent = self._noted = 0
        self.by_readers: set[int] = set()  # foreign elements that hold comments
        self.around_articles: set[int] = set()  # foreign elements that an article or main element stands in

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(text, self._linked, self._open[-1]))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        self._noted += tag in NOTES
        if tag in SILENT:
            self._silent += 1
        elif self._silent and tag == "body":
            self._silent = 0  # the head was never closed
        if tag == "br":
            self._parts.append(" ")
        if tag == "a":
            self._links += 1
        if tag in INLINE or tag == "br" or self._noted:
            return
        self.end_block()
        if tag in VOID or tag in SILENT:
            return
        parent = self._open[-1]
        if parent.tag in SELF_ENDING.get(tag, ()):
            self._open.pop()
            parent = self._open[-1]
        self._count += 1
        self._open.append(Element(tag, self._count, parent.depth + 1, *self._mark(tag, dict(attrs), parent)))

    def _mark(self, tag, attrs, parent):
        """``marked``, ``named`` and ``foreign`` of a new element."""
        if parent.marked < 0 or tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES or "hidden" in attrs:
            return -1, 0, ()
        names = [{word.lower() for word in NAME_WORDS.findall(name)}
                 for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()]
        if tag in ("html", "body"):
            names = []
        named = any(name & BOILERPLATE_NAMES for name in names)
        foreign = parent.foreign
        if any(name & FOREIGN_NAMES and not name & LAYOUT_NAMES for name in names):
            foreign = (*foreign, self._count)
            if any(name & READER_NAMES for name in names):
                self.by_readers.add(self._count)
        # Comments and teasers are often articles too, named like the list that they stand in.
        if tag == "main" or tag == "article" and not (named and parent.named):
            self.around_articles.update(foreign)
            return 1, 0, foreign
        if tag == "header" and not parent.marked:
            return -1, 0, ()
        return parent.marked, self._count if named else parent.named, foreign

    def handle_endtag(self, tag):
        if tag in NOTES:
            self._noted = max(0, self._noted - 1)
        if tag in SILENT:
            self._silent = max(0, self._silent - 1)
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and tag not in VOID and not self._noted:
            self.end_block()
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k].tag == tag:
                    del self._open[k:]
                    break

    def handle_data(self, data):
        if not self._silent:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)


def layout_shares(blocks: list[Block]) -> dict[int, float]:
    """The share of the page's text by the element whose name it goes by.

    A name around most of the text, such as ``has-sidebar``, tells of the page's
    layout. Where the page marks its article, no name needs to be read that way.
    """
    if any(block.parent.marked > 0 for block in blocks):
        return {}
    sizes = Counter()
    for block in blocks:
        sizes[block.parent.named] += len(block.text)
    return {named: size / sizes.total() for named, size in sizes.items()}


def foreign_elements(reader: PageReader) -> set[int]:
    """The elements whose names say that nothing in them belongs to the article.

    A name is not believed if the element holds the page's only article or, where no article is
    marked, most of the page's text. What readers wrote is always foreign.
    """
    sizes = Counter()
    for block in reader.blocks:
        sizes.update(dict.fromkeys(block.parent.foreign, len(block.text)))
    marked = [block.parent for block in reader.blocks if block.parent.marked > 0]
    if not marked:
        total = sum(len(block.text) for block in reader.blocks)
        doubted = {element for element, size in sizes.items() if 2 * size > total}
    else:
        doubted = set() if any(not parent.foreign for parent in marked) else reader.around_articles
    return set(sizes) - (doubted - reader.by_readers)


def evidence(block: Block, costs: LabelCosts, layout: float = 0.0, foreign: set[int] = frozenset()) -> float:
    """Cost of calling the block boilerplate minus that of calling it content; ``layout`` is its layout share."""
    if not foreign.isdisjoint(block.parent.foreign):
        return -costs.marked
    if block.parent.marked and not block.parent.named:
        return costs.marked * block.parent.marked
    sentences = min(len(block.text.split()) / costs.sentence_words, costs.most_sentences)
    named = costs.named * (1 - layout) if block.parent.named else 0.0
    return sentences - costs.link_share * min(1.0, block.linked / len(block.text)) - costs.unproven - named


def smoothness(blocks: list[Block], costs: LabelCosts) -> list[tuple[int, int, float]]:
    """Edges between neighbours in the page, weaker the deeper they part, and between children of one element."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, costs.adjacent / (1 + abs(block.parent.depth - blocks[k - 1].parent.depth))))
        before = last.get(block.parent.number)
        if before is not None:
            edges.append((before, k, costs.same_parent))
        last[block.parent.number] = k
    return edges


def source_side(leaning: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive ``leaning`` is a capacity from the source, a negative one to the
    sink; edges have their capacity both ways. Flow is pushed along shortest paths,
    level by level, until the sink is out of reach.
    """
    source, sink = len(leaning), len(leaning) + 1
    graph: list[list[int]] = [[] for _ in range(len(leaning) + 2)]
    to, room = [], []

    def connect(a, b, there, back):
        for start, end, capacity in ((a, b, there), (b, a, back)):
            graph[start].append(len(to))
            to.append(end)
            room.append(capacity)

    for node, lean in enumerate(leaning):
        if lean > 0:
            connect(source, node, lean, 0.0)
        elif lean < 0:
            connect(node, sink, -lean, 0.0)
    for a, b, capacity in edges:
        connect(a, b, capacity, capacity)

    while True:
        level = [-1] * len(graph)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in graph[node]:
                if room[edge] > 1e-9 and level[to[edge]] < 0:
                    level[to[edge]] = level[node] + 1
                    queue.append(to[edge])
        if level[sink] < 0:
            return [reached >= 0 for reached in level[:len(leaning)]]
        tried = [0] * len(graph)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                node, path = source, []
            while tried[node] < len(graph[node]):
                edge = graph[node][tried[node]]
                if room[edge] > 1e-9 and level[to[edge]] == level[node] + 1:
                    path.append(edge)
                    node = to[edge]
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1


def main_text(html: str | None, costs: LabelCosts = LabelCosts()) -> str:
    """The blocks of ``html`` that are labelled content, in page order; empty for a null or empty page.

    A header is the article's own, and kept, if it stands in an ``article`` or ``main`` element. If a page
    has nothing but elements with foreign names, their names are taken as hints only.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    blocks = reader.blocks
    layout = layout_shares(blocks)
    foreign = foreign_elements(reader)
    for names in (foreign, set()) if foreign else (foreign,):
        leaning = [evidence(b, costs, layout.get(b.parent.named, 0.0), names) for b in blocks]
        content = source_side(leaning, smoothness(blocks, costs))
        if any(content):
            break
    return " ".join(block.text for block, kept in zip(blocks, content) if kept)


def extract_main_text(pages: DataFrame, costs: LabelCosts = LabelCosts()) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in its place; other columns but an earlier ``text`` stay.

    Null and empty pages give an empty text. Every row is read by itself, so repeated rows give equal texts.
    """
    pages = pages.drop("text")

    def extract(batches):
        for batch in batches:
            batch["html"] = [main_text(html, costs) for html in batch["html"]]
            yield batch

    return pages.mapInPandas(extract, pages.schema).withColumnRenamed("html", "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
