"""Month labels and file links from listing pages.

A listing page has, per year Y, a ``<div id="faqY">`` whose ``<p>`` elements
are month labels; each label's links are the ``<a href>`` elements of the
next ``<ul>`` after it in document order (which may lie outside the section).
Spark has no HTML parser that survives real pages, so parsing is the one step
that runs Python on executors: ``mapInPandas`` over Arrow batches of pages,
with the standard library's ``html.parser`` building a light element index per
page. Everything around it (filtering, classification, grouping, the
manifest's anti-join) is plain DataFrame work.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import columns as C

# Elements that never have children in the tree an HTML parser builds.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image",
    "isindex", "keygen", "menuitem", "nextid", "spacer",
})
RAW_TEXT = frozenset({"script", "style", "template"})
SECTION_ID = re.compile(r"^faq(\d{4})$")

TASKS_PER_CORE = 2

LINK_SCHEMA = "page_id long, year int, label string, label_pos int, link_pos int, href string"


class _ElementIndex(HTMLParser):
    """Elements as ``[tag, attrs, start, end]`` and text runs as ``(pos, text)``.

    Positions number elements and text runs in document order; an element's
    descendants are the items with ``start < pos < end``. An end tag closes the
    most recent open element of its name and everything opened after it; an
    end tag with no open element of its name is ignored.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[list] = []
        self.texts: list[tuple[int, str]] = []
        self._open: list[list] = []
        self._pos = 0
        self._text_open = False

    def _element(self, tag: str, attrs, closed: bool) -> None:
        values = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        node = [tag, values, self._pos, None]
        self._pos += 1
        self._text_open = False
        self.elements.append(node)
        if closed or tag in VOID_ELEMENTS:
            node[3] = self._pos
        else:
            self._open.append(node)

    def handle_starttag(self, tag, attrs):
        self._element(tag, attrs, closed=False)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs, closed=True)

    def handle_endtag(self, tag):
        self._text_open = False
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                for node in self._open[i:]:
                    node[3] = self._pos
                del self._open[i:]
                return

    def handle_data(self, data):
        if self._open and self._open[-1][0] in RAW_TEXT:
            return
        if self._text_open:
            pos, text = self.texts[-1]
            self.texts[-1] = (pos, text + data)
            return
        self.texts.append((self._pos, data))
        self._pos += 1
        self._text_open = True

    def handle_comment(self, data):
        self._text_open = False

    def finish(self) -> "_ElementIndex":
        self.close()
        for node in self._open:
            node[3] = self._pos
        self._open = []
        return self


def section_links(html: str, years: set[int] | None) -> tuple[list[int], list[tuple]]:
    """Sections found and ``(year, label, label_pos, link_pos, href)`` rows of one page.

    ``years=None`` takes every ``faqYYYY`` section. Per year only the first
    such ``div`` counts. A label is its text pieces, each stripped (no-break
    space included), joined with nothing; a repeated label keeps its first
    position and its last list; a label with no later list is skipped.
    """
    tree = _ElementIndex()
    tree.feed(html)
    tree.finish()
    elems = tree.elements
    sections: dict[int, list] = {}
    for node in elems:
        if node[0] == "div":
            m = SECTION_ID.match(node[1].get("id", ""))
            if m:
                y = int(m.group(1))
                if (years is None or y in years) and y not in sections:
                    sections[y] = node
    if not sections:
        return [], []
    starts = [n[2] for n in elems]
    lists = [n for n in elems if n[0] == "ul"]
    list_starts = [n[2] for n in lists]
    text_pos = [p for p, _ in tree.texts]
    rows: list[tuple] = []
    for year, div in sections.items():
        labels: dict[str, list[str]] = {}
        lo, hi = bisect_right(starts, div[2]), bisect_left(starts, div[3])
        for p in elems[lo:hi]:
            if p[0] != "p":
                continue
            j = bisect_right(list_starts, p[2])
            if j == len(lists):
                continue
            ul = lists[j]
            t0, t1 = bisect_right(text_pos, p[2]), bisect_left(text_pos, p[3])
            label = "".join(s.strip() for _, s in tree.texts[t0:t1] if s.strip())
            a0, a1 = bisect_right(starts, ul[2]), bisect_left(starts, ul[3])
            hrefs = [a[1]["href"] for a in elems[a0:a1] if a[0] == "a" and "href" in a[1]]
            labels[label] = hrefs
        for label_pos, (label, hrefs) in enumerate(labels.items()):
            rows.extend((year, label, label_pos, link_pos, h) for link_pos, h in enumerate(hrefs))
    return sorted(sections), rows


def _links_batches(batches, years, markers: bool = False):
    """Link rows per page; with ``markers`` also one row per section found (label NULL)."""
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            found, rows = section_links(html, years)
            out.extend((page_id, *r) for r in rows)
            if markers:
                out.extend((page_id, y, None, None, None, None) for y in found)
        frame = pd.DataFrame(out, columns=["page_id", "year", "label", "label_pos", "link_pos", "href"])
        yield frame.astype({"page_id": "int64", "year": "int32", "label_pos": "Int32", "link_pos": "Int32"})


def _candidates(pages: DataFrame, year: int | None) -> DataFrame:
    # A cheap JVM-side text test drops pages that cannot hold the section.
    marker = f"faq{year}" if year is not None else "faq"
    # Pages take long to parse for their size, so they are spread over all cores, not read in blocks of bytes.
    tasks = TASKS_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
    return pages.where(F.col("html").contains(marker)).select("page_id", "html").repartition(tasks, "page_id")


def extract_links(pages: DataFrame, year: int | None = None) -> DataFrame:
    """``(page_id, year, label, label_pos, link_pos, href)`` for one year or all years."""
    years = None if year is None else {year}
    return _candidates(pages, year).mapInPandas(lambda it: _links_batches(it, years), LINK_SCHEMA)


def links_and_sections(pages: DataFrame, year: int | None = None) -> DataFrame:
    """Link rows plus one row per section a page carries (label NULL), from one parse."""
    years = None if year is None else {year}
    return _candidates(pages, year).mapInPandas(lambda it: _links_batches(it, years, True), LINK_SCHEMA)


def classified_links(links: DataFrame) -> DataFrame:
    """Links tagged with their feed folder; links of no feed are dropped."""
    tagged = links.withColumn("feed", C.classify_url("href"))
    return tagged.where(F.col("feed").isNotNull()).withColumns({
        "file_name": C.file_name("href"),
    }).withColumn("dest_key", C.storage_key("feed", "file_name"))


def link_order() -> "F.Column":
    """Document order of a link across pages: (page_id, label_pos, link_pos)."""
    return F.struct("page_id", "label_pos", "link_pos")
