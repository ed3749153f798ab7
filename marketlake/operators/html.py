"""HTML extraction for saved news pages.

Parsing runs in Arrow UDFs, a few pages at a time, on the standard library's
``html.parser`` (tolerant of broken markup; entities decoded).  The UDFs only
turn a page into plain values - link and date lists, body text - and every
rule about pairing, filtering and choosing runs as Spark expressions.

Listing items sit in ``div.box > ... > ul.news > li``: the ``a`` children of
such ``li`` elements are links, their ``b`` children are date texts.  Classes
must match exactly, so ``class="box sidebar"`` does not qualify.  The article
body is the text of the first ``div`` whose id is exactly ``zoomthis``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from marketlake.functions.urls import absolute
from marketlake.operators.pieces import pieces

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TEXT_TAGS = frozenset(["script", "style"])


class _TreeWalker(HTMLParser):
    """Keeps a stack of open elements, closing unclosed ones the way a browser
    would for the common cases (end tags pop to the matching element; a new
    ``li`` closes the open ``li`` of the same list)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, dict]] = []

    def _push(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t in ("ul", "ol"):
                    break
                if t == "li":
                    self._pop_to(i)
                    break
        entry = (tag, dict(attrs))
        self.stack.append(entry)
        self.opened(entry)

    def _pop_to(self, index):
        while len(self.stack) > index:
            self.closed(self.stack.pop())

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        self._push(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        return

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                return

    def in_skipped_text(self):
        return any(t in SKIPPED_TEXT_TAGS for t, _ in self.stack)

    def opened(self, entry):
        pass

    def closed(self, entry):
        pass

    def finish(self):
        self.close()
        self._pop_to(0)


class _ListingParser(_TreeWalker):
    def __init__(self):
        super().__init__()
        self.links: list[dict] = []
        self.dates: list[str] = []
        self._capture: list[tuple[tuple, list, str]] = []

    def _is_news_item(self):
        # stack[-1] is the new a/b element; its parent must be li, whose parent
        # is ul.news, with a div.box somewhere above.
        if len(self.stack) < 4:
            return False
        li, ul = self.stack[-2], self.stack[-3]
        if li[0] != "li" or ul[0] != "ul" or ul[1].get("class") != "news":
            return False
        return any(t == "div" and a.get("class") == "box" for t, a in self.stack[:-3])

    def opened(self, entry):
        tag = entry[0]
        if tag in ("a", "b") and self._is_news_item():
            self._capture.append((entry, [], tag))

    def closed(self, entry):
        for i, (e, parts, tag) in enumerate(self._capture):
            if e is entry:
                text = "".join(parts).strip()
                if tag == "a":
                    self.links.append({"title": text, "href": entry[1].get("href")})
                else:
                    self.dates.append(text)
                del self._capture[i]
                return

    def handle_data(self, data):
        if self._capture and not self.in_skipped_text():
            for _, parts, _ in self._capture:
                parts.append(data)


class _BodyParser(_TreeWalker):
    def __init__(self, element_id: str):
        super().__init__()
        self.element_id = element_id
        self.target = None
        self.done = False
        self.parts: list[str] = []

    def opened(self, entry):
        if self.target is None and not self.done and entry[0] == "div" and entry[1].get("id") == self.element_id:
            self.target = entry

    def closed(self, entry):
        if entry is self.target:
            self.target = None
            self.done = True

    def handle_data(self, data):
        if self.target is not None and not self.in_skipped_text():
            self.parts.append(data)


class _LinkParser(HTMLParser):
    """Collects the ``href`` of every ``a`` element, and of the first ``base`` element that has one."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []
        self.base: str | None = None

    def handle_starttag(self, tag, attrs):
        href = next(((value or "").strip() for name, value in attrs if name == "href"), None)
        if href is not None and tag == "a":
            self.hrefs.append(href)
        elif href is not None and tag == "base" and self.base is None:
            self.base = href


def parse_links(html: str | None, url: str | None) -> list[dict]:
    """The links of the page at ``url`` in document order, as written and as absolute URLs."""
    if html is None:
        return []
    p = _LinkParser()
    p.feed(html)
    p.close()
    base = url if p.base is None else absolute(p.base, url)
    return [{"href": href, "url": absolute(href, base)} for href in p.hrefs]


def parse_listing(html: str | None) -> dict:
    """Links (title, href) and date texts of the news items of one page."""
    if html is None:
        return {"links": [], "dates": []}
    p = _ListingParser()
    p.feed(html)
    p.finish()
    return {"links": p.links, "dates": p.dates}


def parse_body(html: str | None, element_id: str = "zoomthis") -> str | None:
    """Text of the first ``div#element_id``, whitespace runs collapsed; None without it."""
    if html is None:
        return None
    p = _BodyParser(element_id)
    p.feed(html)
    p.finish()
    if p.target is None and not p.done:
        return None
    return " ".join("".join(p.parts).split())


LISTING_TYPE = T.StructType([
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("href", T.StringType()),
    ]))),
    T.StructField("dates", T.ArrayType(T.StringType())),
])
_LISTING = pa.struct([("links", pa.list_(pa.struct([("title", pa.string()), ("href", pa.string())]))),
                      ("dates", pa.list_(pa.string()))])


LINKS_TYPE = T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("url", T.StringType())]))
_LINKS = pa.list_(pa.struct([("href", pa.string()), ("url", pa.string())]))


def _listing_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for (html,) in pieces(batch):
            yield pa.array([parse_listing(h) for h in html], _LISTING)


def _body_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for (html,) in pieces(batch):
            yield pa.array([parse_body(h) for h in html], pa.string())


def _page_links(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in batches:
        for html, url in pieces(*batch):
            yield pa.array([parse_links(h, u) for h, u in zip(html, url)], _LINKS)


# The parsers are pure, but marking the UDFs non-deterministic keeps Catalyst
# from copying them into pushed-down filters, so each page is parsed once.
listing_parts = F.arrow_udf(_listing_parts, LISTING_TYPE).asNondeterministic()
body_text = F.arrow_udf(_body_text, T.StringType()).asNondeterministic()
page_links = F.arrow_udf(_page_links, LINKS_TYPE).asNondeterministic()


def absolute_url(href: Column, base: str) -> Column:
    """``href`` when it starts with ``http``, else ``base + href``."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base), href))
