"""Main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one per block element, each with
its text and the number of tags in it, and notes which lines each block spans.
Menus, adverts and the like are left out by what their elements say they are,
unless that would leave next to nothing: a name that most of the page's text
goes by tells nothing about it. The ratio of text to tags of each line is
smoothed along the page with a Gaussian window; lines above a threshold form
the content clusters. If most of their text stands in article or main
elements, the outermost of these that hold clusters are the content. Otherwise
it is the innermost block that holds nearly all of their text and, if the page
has one, the heading. All lines of the content are returned, short ones too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsignal.llm.common import column, free_name, text_or_empty, with_computed

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
# Elements that never hold an article's text, and those that do only if they are put around the whole page.
LEFT_OUT = frozenset("""audio button canvas datalist dialog footer head iframe input menu nav noscript object
script select style svg template textarea title video""".split())
MOSTLY_LEFT_OUT = frozenset("aside form header".split())
# Words of a class, id or role that name a part beside the article.
BESIDE = frozenset("""ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr header login menu modal nav navbar navigation newsletter notice
notification pagination popup promo promoted promotion related replies reply respond search share sharing sidebar signup social
sponsor sponsored subscribe subscription toolbar widget""".split())
# After one of these, such a word tells what a part holds or lacks ("has-sidebar"), not what it is.
HOLDS = frozenset("has have hide no not with without".split())
MOSTLY, LEAST_TEXT = 5, 150  # how much more text than is left, and how much at all, a name must have to be given up
LONG_LINE = 500  # characters that count towards a line's ratio, so that one huge paragraph does not raise the threshold
_WORD = re.compile(r"[a-z]+|[0-9]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


def _beside(tag: str, attributes: list) -> str | None:
    """What names an element as a part beside the article: its tag, a class or an id."""
    if tag in MOSTLY_LEFT_OUT:
        return tag
    for name, value in attributes:
        if name in ("class", "id", "role"):
            for token in (value or "").split():
                words = _WORD.findall(_CAMEL.sub(" ", token).lower())
                if any(word in BESIDE and before not in HOLDS for before, word in zip(["", *words], words)):
                    return token
    return None


def _hidden(attributes: list) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true"
               or name == "style" and "display:none" in (value or "").replace(" ", "").lower() for name, value in attributes)


class PageLines(HTMLParser):
    """Collects (text, tags, block) for each line of a page, and [parent, first line, end line] for each block.

    ``names`` has, for each line, the names by which it may lie beside the article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.names: list[tuple[str, ...]] = []
        self.headings: list[int] = []  # lines that are the page's title
        self.blocks: list[list[int]] = [[-1, 0, -1]]  # the page itself; an end of -1 is that of the page
        self.regions: list[int] = []  # outermost article and main elements
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, bool, int, bool, tuple[str, ...]]] = []  # tag, left out, block, within a region, names
        self.opened: dict[str, int] = {}

    def _state(self) -> tuple[bool, int, bool, tuple[str, ...]]:
        return self.open[-1][1:] if self.open else (False, 0, False, ())

    def _end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                if self.opened.get("h1"):
                    self.headings.append(len(self.lines))
                self.lines.append((text, self.tags, self._state()[1]))
                self.names.append(self._state()[3])
            self.parts = []
        self.tags = 0

    def _close(self, name: str) -> None:
        while self.open:
            last, _, block, *_ = self.open.pop()
            self.opened[last] -= 1
            if block != self._state()[1]:
                self.blocks[block][2] = len(self.lines)
            if last == name:
                return

    def leave_out_named(self) -> None:
        """Remove the lines beside the article, and give up names that most of the text goes by."""
        mass = Counter()
        for (text, *_), names in zip(self.lines, self.names):
            mass[names] += len(text)
        plain: set[str] = set()
        while True:
            kept = sum(n for names, n in mass.items() if plain.issuperset(names))
            n, names = max(((n, names) for names, n in mass.items() if not plain.issuperset(names)), default=(0, ()))
            if n < LEAST_TEXT or n <= MOSTLY * kept:
                break
            plain.update(names)
        stays = [plain.issuperset(names) for names in self.names]
        place = [0, *accumulate(stays)]
        self.lines = [line for line, kept in zip(self.lines, stays) if kept]
        self.headings = [place[i] for i in self.headings if stays[i]]
        self.blocks = [[parent, place[start], place[end if end >= 0 else -1]] for parent, start, end in self.blocks]

    def innermost_block(self, mass: list[int]) -> tuple[int, int]:
        """The lines of the innermost block of several lines with nearly all of the text that ``mass`` sums up, and the heading."""
        _, start, end = self.blocks[0]
        for _, first, last in self.blocks:  # outer blocks come before inner ones
            if start <= first and last <= end and last - first > 1 and 3 * (mass[last] - mass[first]) >= 2 * (mass[end] - mass[start]) \
                    and not any(start <= i < end and not first <= i < last for i in self.headings):
                start, end = first, last
        return start, end

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end_line()
            if self.open and self.open[-1][0] == "p" or tag in ("li", "td", "th", "tr", "dd", "dt") and self.open and self.open[-1][0] == tag:
                self._close(self.open[-1][0])
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body" and self.opened.get("head"):
            self._close("head")
        out, block, inside, names = self._state()
        if not out:
            name = None if tag in ("html", "body", "main") else _beside(tag, attrs)
            out = tag in LEFT_OUT or _hidden(attrs) or name is not None and tag not in BLOCKS
            names = (*names, name) if name is not None else names
            if not out and tag in BLOCKS:
                self.blocks.append([block, len(self.lines), -1])
                block = len(self.blocks) - 1
                if tag in ("article", "main") and not inside:
                    self.regions.append(block)
                    inside = True
        self.open.append((tag, out, block, inside, names))
        self.opened[tag] = self.opened.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        if self.opened.get(tag):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Read odd declarations as comments, as browsers do, where the base class may stop."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


def smooth(values: list[float], sigma: float = 1.0) -> list[float]:
    reach = math.ceil(3 * sigma)
    window = [math.exp(-(d / sigma) ** 2 / 2) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        low = max(0, i - reach)
        near = values[low:i + reach + 1]
        weights = window[low - i + reach:][:len(near)]
        out.append(sum(v * w for v, w in zip(near, weights)) / sum(weights))
    return out


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none."""
    page = PageLines()
    page.feed(_CUT_TAG.sub("", html))  # a page that breaks off inside a tag ends before it
    page.close()
    page._end_line()
    page.leave_out_named()
    if not page.lines:
        return ""
    ratios = smooth([min(len(text), LONG_LINE) / max(1, tags) for text, tags, _ in page.lines])
    threshold = sum(ratios) / len(ratios) / 2
    mass = [0, *accumulate(len(text) if ratio >= threshold else 0 for (text, _, _), ratio in zip(page.lines, ratios))]
    spans = [(start, end) for _, start, end in map(page.blocks.__getitem__, page.regions)]
    held = [(start, end) for start, end in spans if mass[end] > mass[start]]
    if 2 * sum(mass[end] - mass[start] for start, end in held) < mass[-1]:
        held = [page.innermost_block(mass)]
    return " ".join(text for start, end in held for text, _, _ in page.lines[start:end])


def extract_main_text(pages: DataFrame, html_col="html", name="text") -> DataFrame:
    """``pages`` plus the main text of each page, in a column ``name``, lengthened if there is one of that name.

    NULL and empty pages, and pages without an article, give empty text.
    Every row is kept, repeated ones too; an empty table stays empty.
    """
    return with_computed(pages, html_col, free_name(pages, name), T.StringType(),
                         lambda pages: pa.array([main_text(p.as_py() or "") for p in pages], pa.string()))


def page_texts(pages: DataFrame, id_col="page_id", url_col="url", html_col="html") -> DataFrame:
    """One row per page: page_id, url, text and its length in code points."""
    plain = pages.select(column(id_col).alias("page_id"), column(url_col).alias("url"), text_or_empty(html_col).alias("html"))
    return extract_main_text(plain).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
