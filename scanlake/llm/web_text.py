"""Main text of web pages from parser events and the text-to-tag ratio of their lines.

The standard library's HTML parser streams a page once.  Block elements cut
it into lines; each line remembers its text, how many tags it holds and the
containers it lies in.  Menus, headers and footers of the page, sidebars,
notices, adverts, forms and reader comments are left out as the events pass,
by element, role and class.  A class such as ``no-sidebar`` can also name the
layout around the main text: where an element named so holds an article or most
of the page's text, the page is read again with it.

For the rest, the ratio of text to tags of each line is smoothed with a
Gaussian over neighbouring lines, and a threshold between the low and the
high cluster of ratios marks the lines of running text (Weninger, Hsu and Han
2010, "CETR"), to which a heading shortly before them belongs.  The content
region is every outermost article with marked text or, where articles hold
less than half of it, the innermost container that holds all of it.  Every
line of the region is kept, short ones included.

White space within a line becomes one space, and lines are joined by a
newline.  A null or empty page, or one without text, has an empty text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.common import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("nav footer aside form script style noscript template iframe svg canvas button select "
                     "textarea dialog head title object audio video menu".split())
CONTAINERS = frozenset("article main section div body td".split())
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: So many lines, such as a date or an author, may stand from a heading to its text.
HEADING_REACH = 3
#: Parts of class, id and role names that mark elements without main text.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu\w*|breadcrumb\w*|"
    r"sidebar|side-bar|widget\w*|footer|cookie\w*|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"subscription|share|sharing|social|comment|comments|commentlist|respond|disqus\w*|related|recommend\w*|"
    r"complementary|contentinfo|search|login|signup|hidden|sr-only)(?:$|[\s_-])", re.I)
#: Elements that an opening element of the same kind, or of those named, ends.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class NamedElement:
    """What an element holds that its class, id or role would leave out."""

    articles_around: int
    size: int = 0
    has_article: bool = False


class PageLines(HTMLParser):
    """Collects ``lines``: (text, tags, containers) of all parts that may hold main text.

    Elements with a name of ``LEFT_OUT_NAMES`` are numbered in their order, and
    those in ``layout`` are not left out.
    """

    def __init__(self, layout: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.layout = layout
        self.named: list[NamedElement] = []
        self.open_named: list[int] = []
        self.articles: list[int] = []  # the innermost named element around each, or -1
        self.unseen = 0  # open elements left out for another reason than their name
        self.size = 0
        # element, left out, container number, named element or -1
        self.open: list[tuple[str, bool, int, int]] = []
        self.hidden = 0
        self.containers: list[int] = [0]
        self.kinds = ["page"]
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.headings: list[int] = []
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self, heading: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if heading:
                self.headings.append(len(self.lines))
            self.lines.append((text, self.tags, tuple(self.containers)))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
            if tag in ENDS and self.open and self.open[-1][0] in ENDS[tag]:
                self._close(len(self.open) - 1)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        named = bool(names) and bool(LEFT_OUT_NAMES.search(names))
        left_out = tag in LEFT_OUT
        if tag == "header" and not any(self.kinds[c] in ARTICLES for c in self.containers):
            left_out = True
        if any(k in ("hidden", "aria-hidden") and v != "false" for k, v in attrs):
            left_out = True
        self.unseen += left_out
        number = element = -1
        if tag in ARTICLES:
            if not named and not self.unseen:
                self._note_article()
        elif named and not left_out and tag not in ("body", "html"):
            element = len(self.named)
            self.named.append(NamedElement(sum(t in ARTICLES for t, *_ in self.open)))
            self.open_named.append(element)
            left_out = element not in self.layout
        if tag in CONTAINERS:
            number = len(self.kinds)
            self.kinds.append(tag)
            self.containers.append(number)
        self.hidden += left_out
        self.open.append((tag, left_out, number, element))

    def _note_article(self) -> None:
        """Tell the named elements up to the next article around that they hold this one."""
        self.articles.append(self.open_named[-1] if self.open_named else -1)
        for tag, _, _, element in reversed(self.open):
            if tag == "article":
                break
            if element >= 0:
                self.named[element].has_article = True

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line(tag in HEADINGS)
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close(at)
            # An inline or stray end tag doesn't close the containers around it.
            if self.open[at][2] >= 0 and tag not in CONTAINERS and tag not in LEFT_OUT:
                return None
        return None

    def _close(self, at: int) -> None:
        for _, left_out, number, element in self.open[at:]:
            self.hidden -= left_out
            if element >= 0:
                self.open_named.remove(element)
            else:
                self.unseen -= left_out
            if number >= 0:
                self.containers.remove(number)
        del self.open[at:]

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
        if not self.unseen:
            size = len(data.strip())
            self.size += size
            for element in self.open_named:
                self.named[element].size += size

    def layout_elements(self) -> frozenset[int]:
        """Named elements that hold an article, or most text of a page without another article beside."""
        layout = {i for i, e in enumerate(self.named) if e.has_article}
        articles = sum(around < 0 or around in layout for around in self.articles)
        return frozenset(layout | {i for i, e in enumerate(self.named)
                                   if 2 * e.size > self.size and articles <= e.articles_around})


def running_text(lines: list[tuple[str, int, tuple[int, ...]]], spread: float = 1.0) -> np.ndarray:
    """Which lines belong to the cluster of high text-to-tag ratios."""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines], float)
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * spread ** 2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), weights / weights.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two clusters: move the threshold midway between their means
        cut = (low + high) / 2
        above = smooth >= cut
        if above.all():
            break
        means = smooth[~above].mean(), smooth[above].mean()
        if math.isclose(low, means[0]) and math.isclose(high, means[1]):
            break
        low, high = means
    return smooth >= (low + high) / 2


def read_page(html: str, layout: frozenset[int] = frozenset()) -> PageLines:
    parser = PageLines(layout)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def main_text(html: str) -> str:
    """The main text of one page."""
    parser = read_page(html)
    layout = parser.layout_elements()
    if layout:
        parser = read_page(html, layout)
    lines = parser.lines
    if not lines:
        return ""
    marked, mass, region, in_articles = running_text(lines), {}, set(), 0
    for at in reversed(parser.headings):
        marked[at] = marked[at:at + HEADING_REACH + 1].any()
    for (text, _, containers), above in zip(lines, marked):
        if above:
            for c in containers:
                mass[c] = mass.get(c, 0) + len(text)
            outermost = next((c for c in containers if parser.kinds[c] in ARTICLES), None)
            if outermost is not None:
                region.add(outermost)
                in_articles += len(text)
    if 2 * in_articles < mass[0]:
        region = {max(c for c in mass if mass[c] == mass[0])}
    return "\n".join(text for text, _, containers in lines if not region.isdisjoint(containers))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row."""
    def extract(batches):
        for batch in slices(batches):
            texts = [main_text(h) if h else "" for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html")) \
        .mapInArrow(extract, "page_id long, url string, text string")
