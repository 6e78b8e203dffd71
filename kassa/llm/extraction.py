"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of tags from the
root to it.  Text length and punctuation are summed for each path: paragraphs of
an article share a path rich in both, while menus and notices have paths of many
short, linked pieces.  The ratios are smoothed over neighbouring blocks, fused
and compared with a threshold, which selects the content nodes.  The element
that holds nearly all of their text is the article; its short paragraphs and
headings belong to it too.  Where no article or main element declares it, the
content nodes outside that element and the short pieces among them belong to it.  Parts that their tag or class declares to be
something else (navigation, adverts, comments and so on) are never content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import text_slices

# Tags inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose text is never part of an article.
NEVER = frozenset("head title script style noscript template nav footer aside dialog menu select textarea button svg math iframe object canvas audio video".split())
# Words in a class, id or role that mark such parts.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
cookies dialog discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion
recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words beside a mark that still name a part of a page, as in "related-posts" or "comment-list".
FURNITURE = frozenset("""a and area articles bar block box buttons by container content count for form have header icons inner items links list main more
on page pages posts section stories the thread title to top widgets wrap wrapper you your""".split())
# Elements inside a page's head; any other ends it.
HEAD = frozenset("title script style noscript template base link meta".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element of the given tags.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
SCOPES = frozenset("ul ol dl table html body article section div main".split())
# Elements that are parts of a text rather than of a page.
PARTS = HEADINGS | frozenset("p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr td th".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SMOOTHING = np.array([1, 2, 4, 2, 1]) / 10
THRESHOLD = 0.3  # of the mean score, each block weighted by its length
SHARE = 0.8  # of the selected text that the article's element holds


class Block(NamedTuple):
    text: str
    element: int
    linked: int  # characters inside links


class Page(HTMLParser):
    """Blocks of text and the tree of elements around them; elements are numbered in page order, the root is 0."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea")  # a tag or comment opens nothing in them

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.never, self.marked, self.paths = [""], [-1], [False], [False], [0]
        self.declared = [False]  # inside an article or main element, or one itself
        self.path_numbers: dict[tuple[int, str], int] = {}
        self.open, self.blocks = [0], []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.parts).split())
        if text and not self.never[self.open[-1]]:
            self.blocks.append(Block(text, self.open[-1], self.linked))
        self.parts, self.linked = [], 0

    def end_head(self, tag: str = "") -> None:
        """Leave the head, whose end tag can be left out, before text or an element that can't stand in it."""
        if tag == "body":
            at = next((i for i, x in enumerate(self.open[:4]) if self.tags[x] == "head"), len(self.open))
            del self.open[at:]
        elif self.tags[self.open[-1]] == "head" and tag not in HEAD:
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.flush()
            self.parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag in INLINE and not _marked(tag, attrs):
            self.links += tag == "a"
            return
        self.flush()
        self.links = 0
        self.end_head(tag)
        if self.tags[self.open[-1]] == "p" or self.tags[self.open[-1]] in HEADINGS and tag in HEADINGS:
            self.open.pop()
        for at in range(len(self.open) - 1, 0, -1) if tag in ENDS else ():
            if self.tags[self.open[at]] in ENDS[tag]:
                del self.open[at:]
            elif self.tags[self.open[at]] in SCOPES:
                break
        above = self.open[-1]
        inside = self.declared[above]
        self.declared.append(inside or tag in ("article", "main"))
        self.tags.append(tag)
        self.parents.append(above)
        self.never.append(self.never[above] or tag in NEVER or tag == "header" and not inside or _hidden(attrs))
        self.marked.append(tag == "form" or _marked(tag, attrs) and not (inside and _names_a_section(tag, attrs)))
        self.paths.append(self.path_numbers.setdefault((self.paths[above], tag), len(self.path_numbers) + 1))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in VOID:
            return
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag), 0)
        if at:
            self.flush()
            del self.open[at:]
        elif tag not in INLINE:
            self.flush()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        self.parts.append(data)
        self.linked += len(data) * (self.links > 0)


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role declare an element to be no part of an article."""
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return False
    if _hidden(attrs):
        return True
    for name, value in attrs:
        if name in ("class", "id", "role") and value and not MARKS.isdisjoint(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())):
            return True
    return False


def _names_a_section(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether only the id of a section holds a marked word, among words that stand for a subject, as in "related-work" or "notice-period"."""
    if tag != "section" or _marked(tag, [x for x in attrs if x[0] != "id"]):
        return False
    words = set(re.findall("[a-z]+", (dict(attrs).get("id") or "").lower()))
    return bool(words - MARKS - FURNITURE)


def _content(page: Page) -> list[Block]:
    """The blocks outside marked elements.

    A mark does not count where it can only be the name of a wrapper, as in
    "has-sidebar": on an element with most of the text of the page's articles, or
    with most of all text while no article stands beside it.  Text in marked
    parts of such an element speaks for those parts alone.
    """
    if not any(page.marked):
        return page.blocks
    size = len(page.tags)
    own = np.bincount([b.element for b in page.blocks], [max(0, len(b.text) - b.linked) for b in page.blocks], size).tolist()
    declared = [tag in ("article", "main") and not never and not marked for tag, never, marked in zip(page.tags, page.never, page.marked)]
    every, kept, articles = own[:], own[:], [0.0] * size  # text below an element: all, outside marked parts, and in articles
    for e in range(size - 1, 0, -1):
        every[page.parents[e]] += every[e]
    within = [False] * size
    for e in range(1, size):
        within[e] = within[page.parents[e]] or declared[e]
    beside = sum(every[e] for e in range(1, size) if declared[e] and not within[page.parents[e]])
    out = [False] * size
    for e in range(size - 1, 0, -1):  # children come before their parents
        articles[e] = kept[e] if declared[e] else articles[e]
        if page.marked[e]:
            rest = beside - (every[e] if within[e] else articles[e])
            alone = within[e] or beside <= articles[e]
            out[e] = not (articles[e] > rest or alone and 2 * kept[e] > every[0])
        if not out[e]:
            kept[page.parents[e]] += kept[e]
            articles[page.parents[e]] += articles[e]
    for e in range(1, size):
        out[e] = out[e] or out[page.parents[e]]
    return [b for b in page.blocks if not out[b.element]]


def _among(page: Page, element: int, inside: np.ndarray) -> bool:
    """Whether a paragraph, list or table without content of its own stands beside content; cells beside it only lay out the page."""
    while not inside[element] and page.tags[element] in PARTS:
        element = page.parents[element]
    return inside[element] > 0 and page.tags[element] not in ("table", "thead", "tbody", "tfoot", "tr")


def main_text(html: str | None) -> str:
    """The text of a page's article: its blocks in page order, one on each line; empty if there is none."""
    page = Page()
    page.feed(html or "")
    if page.cdata_elem is None and page.rawdata.startswith("<!--"):  # a comment that never ends hides the rest
        page.rawdata = ""
    page.close()
    page.flush()
    blocks = _content(page)
    if not blocks:
        return ""
    lengths = np.array([len(b.text) for b in blocks], dtype=float)
    signs = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], dtype=float)
    free = lengths - np.array([min(b.linked, len(b.text)) for b in blocks])
    paths = np.array([page.paths[b.element] for b in blocks])
    nodes = np.maximum(np.bincount(paths), 1)
    ratios = [np.convolve((np.bincount(paths, x) / nodes)[paths], SMOOTHING)[2:-2] for x in (free, signs + 1)]
    fused = np.sqrt(ratios[0] * ratios[1])
    chosen = (fused >= THRESHOLD * np.average(fused, weights=lengths)) & (2 * free > lengths)
    chosen = chosen if chosen.any() else free > 0
    if not chosen.any():
        return ""

    inside = np.bincount([b.element for b in blocks], lengths * chosen, len(page.tags))
    for element in range(len(page.tags) - 1, 0, -1):
        inside[page.parents[element]] += inside[element]
    article = max(e for e in range(len(page.tags)) if inside[e] >= SHARE * inside[0])  # in page order the innermost comes last
    while page.tags[article] in ("p", *HEADINGS):
        article = page.parents[article]
    above, at = article, article
    while at > 0:
        if page.tags[at] in ("article", "main"):
            above = at
            break
        at = page.parents[at]
    belongs = np.zeros(len(page.tags), dtype=bool)
    belongs[above] = True
    for element in range(above + 1, len(page.tags)):
        belongs[element] = belongs[page.parents[element]]
    kept = np.array([belongs[b.element] or page.tags[b.element] == "h1" and b.element < above for b in blocks])
    if page.tags[above] not in ("article", "main"):  # no element declares the article: all content counts, and what stands among it
        whole = above
        while inside[whole] < inside[0] - 0.5:
            whole = page.parents[whole]
        for element in range(len(page.tags)):
            belongs[element] = element == whole or element > whole and belongs[page.parents[element]]
        kept |= chosen | np.array([belongs[b.element] and _among(page, b.element, inside) for b in blocks]) & (2 * free > lengths)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``: the main text of the whole ``html`` and its length.

    White space inside a block is one space.  Null and empty pages, and pages
    without an article, give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_text(spark.read.parquet(table_path(tables, "pages")))
