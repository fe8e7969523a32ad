"""Main text of web pages, from their markup and their neighbours.

Markup that names its purpose decides first: text in menus, footers or adverts
goes, text in an ``<article>`` or ``<main>`` stays.  Template text there often
varies from page to page, and articles can share whole paragraphs, so comparing
texts would be wrong in both.

All other lines are aligned with those of a page with a neighbouring URL, which
mostly comes from the same template, by longest common subsequence.  Lines that
both have are template text and go; the page's own lines stay, whether or not
it has an article as well.  A copy of the page, such as its print version, can't
tell the two apart, so the nearest page with another text is taken.
"""

from __future__ import annotations

import itertools
import pickle
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, class names and roles of what surrounds an article.
FRAME_TAGS = frozenset(
    "title nav footer aside script style noscript template iframe svg button select textarea dialog menu object canvas".split()
)
FRAME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu modal nav navbar "
    "navigation newsletter notice popup promo related search share sidebar social sponsored subscribe toolbar widget complementary contentinfo".split()
)
# These also start the names of an article's parts, such as "related-work".
WHOLE_NAMES = frozenset("header notice related search share social".split())
# Two pages are copies if one has less than this share of text that the other lacks.
OWN_TEXT = 0.02
# Bytes of waiting pages that a task keeps in memory; more go to its temporary folder.
WAITING = 1 << 26
# Whatever their names, these hold a page's text.
BODY_TAGS = frozenset("html body main article".split())


def names_frame(names: str) -> bool:
    """Whether a class, id or role names a frame, itself ("ad") or by its first word ("ad-slot")."""
    return any(name in FRAME_NAMES or re.split("[-_]", name)[0] in FRAME_NAMES - WHOLE_NAMES for name in names.lower().split())


class Line(NamedTuple):
    text: str
    frame: bool  # inside an element that surrounds articles
    article: bool


class _Element:
    """An open element; whether it is a frame is settled at the end of the page."""

    def __init__(self, tag: str, parent: _Element | None, frame: bool = False, named: bool = False):
        self.tag, self.parent = tag, parent
        self.frame = frame  # by its tag
        self.named = named  # by its class, id or role, which counts unless it holds an article
        self.article = tag in ("article", "main") or parent is not None and parent.article
        self.holds_article = False


class _Lines(HTMLParser):
    """Collects a page's blocks of text with the element that each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None)]
        self.elements = self.open[:]
        self.parts: list[str] = []
        self.found: list[tuple[str, _Element]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.found.append((text, self.open[-1]))

    def lines(self) -> list[Line]:
        has_article = self.elements[0].holds_article
        for element in self.elements[1:]:  # parents come before their children
            # A form can wrap a whole page; beside or inside an article it is only a form.
            element.named |= element.tag == "form" and has_article
            element.frame |= element.parent.frame or element.named and not element.holds_article
        return [Line(text, e.frame, e.article and not e.frame) for text, e in self.found]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            self._close("p")
        if tag in VOID:
            return
        parent = self.open[-1]
        named = tag not in BODY_TAGS and names_frame(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if tag in INLINE and not named:
            return
        self.flush()
        if tag in ("article", "main"):
            for element in reversed(self.open):
                if element.holds_article:
                    break
                element.holds_article = True
        self.open.append(_Element(tag, parent, tag in FRAME_TAGS or tag == "header" and not parent.article, named))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.flush()
                del self.open[depth:]
                return
            if tag == "p" and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.parts.append(data)


def page_lines(html: str | None) -> list[Line]:
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines()


def shared(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Takes matches instead of a full table: for each line of ``a`` its places
    in ``b``, from the last to the first, extend the best chains so far.
    """
    places: dict[str, list[int]] = {}
    for j, key in enumerate(b):
        places.setdefault(key, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, key in enumerate(a):
        for j in reversed(places.get(key, ())):
            at = bisect_left(ends, j)
            chain = (i, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[at], chains[at] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The page's own lines, joined by an empty line."""
    compared = [i for i, line in enumerate(page) if not (line.frame or line.article)]
    common = shared([page[i].text for i in compared], [x.text for x in neighbour or () if not (x.frame or x.article)])
    template = {compared[i] for i in common}
    return "\n\n".join(line.text for i, line in enumerate(page) if not (line.frame or i in template))


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]


def copies(a: Page, b: Page) -> bool:
    """Whether one page's text, without its frames, is all or nearly all in the other."""
    x, y = (Counter(line.text for line in page.lines if not line.frame) for page in (a, b))
    size, other, both = (sum(len(text) * n for text, n in texts.items()) for texts in (x, y, x & y))
    return both >= (1 - OWN_TEXT) * min(size, other)


def nearness(a: Page, b: Page) -> tuple[int, int]:
    """Length of the paths' common start, then the number of texts that both pages have."""
    start = next((i for i, (x, y) in enumerate(zip(a.path, b.path)) if x != y), min(len(a.path), len(b.path)))
    return start, len({line.text for line in a.lines} & {line.text for line in b.lines})


def with_neighbours(pages: Iterator[Page]) -> Iterator[tuple[Page, Page | None]]:
    """Each page with the nearer of the closest pages before and after it that aren't copies of it.

    Pages come in order of host and path.  Only copies at the start of a host
    have to wait for another text.
    """
    before = current = None
    with SpooledTemporaryFile(WAITING) as waiting:
        n_waiting = 0
        for after in itertools.chain(pages, [None]):
            if current:
                same_host = after is not None and after.host == current.host
                follows = after if same_host and not copies(current, after) else None
                if before or follows or not same_host:
                    near = [p for p in (before, follows) if p]
                    yield current, max(near, key=lambda p: nearness(p, current), default=None)
                else:
                    pickle.dump(current, waiting)
                    n_waiting += 1
                if n_waiting and (follows or not same_host):
                    waiting.seek(0)
                    for _ in range(n_waiting):
                        page = pickle.load(waiting)
                        yield page, follows if follows and not copies(page, follows) else None
                    waiting.seek(0)
                    waiting.truncate()
                    n_waiting = 0
                if not same_host:
                    before = None
                elif follows:
                    before = current
                elif before and copies(before, after):
                    before = None
            current = after


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pages = (Page(row.page_id, row.url, row.host, row.path, page_lines(row.html)) for batch in batches for row in batch.itertuples(index=False))
    rows = ((page.page_id, page.url, text := main_text(page.lines, near and near.lines), len(text)) for page, near in with_neighbours(pages))
    while block := list(itertools.islice(rows, 500)):
        yield pd.DataFrame(block, columns=["page_id", "url", "text", "n_chars"]).astype({"page_id": "Int64"})


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; text is empty for null html.

    Pages are range-partitioned by host and path, so a host with a third of
    all pages is spread over many tasks.  A page without a neighbour, or with
    none but copies, is judged by its markup alone.
    """
    url = r"^[^:/?#]*://([^/?#]*)([^?#]*)"
    located = pages.select(
        "page_id", "url", "html",
        *(F.coalesce(F.regexp_extract("url", url, i), F.lit("")).alias(name) for i, name in ((1, "host"), (2, "path"))),
    )
    ordered = located.repartitionByRange("host", "path").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInPandas(_extract, "page_id long, url string, text string, n_chars long")
