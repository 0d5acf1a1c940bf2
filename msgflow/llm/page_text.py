"""Main text of web pages, by differencing each page with its nearest pages by URL.

Pages of one site share their template, and pages with near URL paths share most of it.  In
the order of host and path, a page's text lines are aligned with those of the nearest pages by
longest common subsequence, and shared lines are deleted.  Markup settles what differencing
can't see: text in navigation, asides, forms and the like is no content unless most of the page
stands there, and the lines of a marked article are deleted only when all near pages have them,
two at least.  A near page that shares most of the article is another copy of it and tells nothing
about the template; the next one takes its place.

Only the keys of the pages are sorted.  Their order is cut into blocks of like size, whose bounds, a
few keys each, tell where a page's lines go; so the lines are shuffled once, and parsed once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.session import materialize

#: Elements whose text is never content.
UNSEEN = frozenset("button canvas datalist head iframe input noscript object script select style svg template textarea title".split())
#: Elements beside the content, and those that may also stand around a whole page.
ASIDE = frozenset("aside dialog footer menu nav".split())
AROUND = frozenset("fieldset form".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line; all others begin a line and end it.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Words of class, id or role that mark a part of the page as no content.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                        "consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar "
                        "navigation newsletter notice pagination popup promo promotion related replies search share sharing "
                        "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that stand beside these in names; on their own they say nothing.
PLAIN_NAMES = frozenset("area bar block bottom box container global inner left list main page panel posts primary right secondary "
                        "section site slot top user wrapper".split())
#: Names of parts that may be longer than the content.
LONG_NAMES = frozenset("comment comments disqus related replies".split())
_NAMES = ASIDE_NAMES | PLAIN_NAMES
#: Open elements that a start tag closes.
CLOSED = {"li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"td", "th", "tr"}} | dict.fromkeys(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split(), {"p"})
#: Pages compared with each page, and how many pages beyond either end of a block it is compared with.
NEAR, REACH = 4, 16
#: Bytes of pages in a task's block.
BLOCK_BYTES = 1 << 24
ARTICLE_NAMES = frozenset("articlebody main".split())


class Line(NamedTuple):
    """A block's text and whether it stands in a marked article."""

    text: str
    article: bool


class _Open(NamedTuple):
    """An open element: whether its text is seen, whether it is in an article, and the numbers of the asides around it."""

    tag: str
    seen: bool
    article: bool
    asides: tuple[int, ...]


class _Lines(HTMLParser):
    """Collects a page's text lines, each piece with the asides that it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list, bool]] = []
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.open = [_Open("", True, False, ())]
        #: For each aside, whether it may stand around the content, is a form, and is a form around an article.
        self.around: list[bool] = []
        self.forms: list[bool] = []
        self.holds: list[bool] = []

    def end_line(self) -> None:
        if self.parts:
            self.found.append((self.parts, self.open[-1].article))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append((" ", self.open[-1].asides))
        elif tag not in INLINE:
            self.end_line()
        while self.open[-1].tag in CLOSED.get(tag, ()):
            self.open.pop()
        if tag in VOID:
            return
        _, seen, article, asides = self.open[-1]
        names: set[str] = set()
        hidden = False
        for key, value in attrs:
            if value and key in ("class", "id", "role", "itemprop"):
                names.update(value.lower().split())
            elif key == "hidden" or key == "aria-hidden" and value == "true" or (
                    key == "style" and value and re.search(r"display\s*:\s*none", value)):
                hidden = True
        # A name like user-comments is made of such names and plain ones; has-sidebar is not.
        named = {part for name in names if _NAMES.issuperset(parts := re.split("[-_]+", name)) for part in parts} - PLAIN_NAMES
        if article:
            named -= {"header"}
        if tag in ("html", "body", "main", "article"):
            # A comment may be an article of its own.
            named = named & LONG_NAMES if tag == "article" else set()
        if tag in ("article", "main") and not named:
            for i in asides:
                self.holds[i] = self.forms[i]
        if hidden or named or tag in ASIDE or tag in AROUND or tag == "header" and not article:
            asides = (*asides, len(self.around))
            self.around.append(tag not in ASIDE and not named & LONG_NAMES)
            self.forms.append(tag in AROUND)
            self.holds.append(False)
        article = article or tag in ("article", "main") and not named or bool(names & ARTICLE_NAMES)
        self.open.append(_Open(tag, seen and tag not in UNSEEN, article, asides))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            # An end tag without a start does not close what stands around it.
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].seen:
            self.parts.append((data, self.open[-1].asides))

    def lines(self) -> list[Line]:
        """The lines outside asides; one that holds most of the page's text, or a form around an article, is none."""
        sizes, total = [0] * len(self.around), 0
        for parts, _ in self.found:
            for text, asides in parts:
                if all(self.around[i] for i in asides):
                    total += len(text.strip())
                    for i in asides:
                        sizes[i] += len(text.strip())
        kept = {i for i, size in enumerate(sizes) if self.around[i] and (2 * size > total or self.holds[i])}
        lines = [Line(" ".join("".join(text for text, asides in parts if kept.issuperset(asides)).split()), article)
                 for parts, article in self.found]
        return [line for line in lines if line.text]


def page_lines(html: str | None) -> list[Line]:
    """The text lines of a page that markup does not rule out."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines()


def shared_lines(lines: list[Line], others: list[Line]) -> set[int]:
    """Indices of the lines in a longest common subsequence with another page's."""
    known = {line.text for line in others}
    at = [i for i, line in enumerate(lines) if line.text in known]
    if not at:
        return set()
    known = {lines[i].text for i in at}
    a, b = [lines[i].text for i in at], [line.text for line in others if line.text in known]
    if a == b:
        return set(at)
    return {at[i] for i in _aligned(a, b)}


def _aligned(a: list[str], b: list[str]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    A row has a bit per line of ``b``; a 0 says that the subsequence with the lines of ``a`` so far
    grows there.  Every so many rows one is kept, and those between are worked out again on the
    way back, so memory grows with the square root of the table.
    """
    full = (1 << len(b)) - 1
    places: dict[str, int] = {}
    for j, text in enumerate(b):
        places[text] = places.get(text, 0) | 1 << j

    def rows(row: int, some: list[str]) -> Iterator[int]:
        yield row
        for text in some:
            same = row & places.get(text, 0)
            row = (row + same | row - same) & full
            yield row

    step = isqrt(len(a)) + 1
    kept = [row for i, row in enumerate(rows(full, a)) if i % step == 0]
    found, j = [], len(b)
    for start in reversed(range(0, len(a), step)):
        part = list(rows(kept[start // step], a[start:start + step]))
        for i in reversed(range(len(part) - 1)):
            # The last line of b, before those taken, at which this row grows.
            j = ((full ^ part[i + 1]) & ((1 << j) - 1)).bit_length()
            if j and part[i] >> j - 1 & 1:
                found.append(start + i)
                j -= 1
    return found[::-1]


def main_text(lines: list[Line], near: Iterable[list[Line]]) -> str:
    """The page's lines without those shared with its near pages, nearest first, joined by a space."""
    marked = any(line.article for line in lines)
    lines = [line for line in lines if line.article or not marked]
    # An unmarked page holds its template too, which may outweigh a short text.
    most = sum(len(line.text) for line in lines) * (0.5 if marked else 0.9)
    shared: list[set[int]] = []
    for others in near if lines else ():
        found = shared_lines(lines, others)
        if sum(len(lines[i].text) for i in found) <= most:
            shared.append(found)
            if len(shared) == (NEAR if marked else 2):
                break
    if marked:
        template = set.intersection(*shared) if len(shared) > 1 else set()
    else:
        template = set().union(*shared)
    return " ".join(line.text for i, line in enumerate(lines) if i not in template)


class _Bounds(NamedTuple):
    """Keys at the blocks' first pages, and at the pages up to which a block is compared on either side."""

    first: list[tuple]
    early: list[tuple]
    late: list[tuple]

    def blocks(self, key: tuple) -> list[int]:
        """The blocks that need a page, its own first."""
        own = max(bisect_right(self.first, key) - 1, 0)
        before = own > 0 and (own > len(self.late) or key <= self.late[own - 1])
        after = own < len(self.early) and key >= self.early[own]
        return [own, *[own - 1] * before, *[own + 1] * after]


_KEY = ("host", "path", "url", "page_id")


def _bounds(keys: DataFrame) -> _Bounds:
    """Bounds of blocks of about ``BLOCK_BYTES``; the driver holds three keys for each."""
    n, n_bytes = keys.agg(F.count("*"), F.sum("bytes")).first()
    size = max(2 * REACH + 1, n * BLOCK_BYTES // max(n_bytes or 0, 1))
    rows = materialize(keys.select(*_KEY).repartitionByRange(*_KEY).sortWithinPartitions(*_KEY).withColumn(
        "place", F.monotonically_increasing_id()), "page-keys")
    part = F.shiftright("place", 33)
    counts = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).count().collect())
    before = list(accumulate((n for _, n in counts), initial=0))
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before, strict=False)], "part long, before long")
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    rows = rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("number", number)
    bounds = rows.where((F.col("number") % size).isin(0, REACH - 1, size - REACH)).select("number", *_KEY).collect()
    by_number = {row[0]: tuple(row)[1:] for row in bounds}
    return _Bounds(*([by_number[i] for i in range(start, n, size)] for start in (0, size - REACH, size + REACH - 1)))


def _differ(table: pa.Table) -> pa.Table:
    """Texts of a block's own pages; the pages next to the block are there to compare with."""
    table = table.sort_by([(c, "ascending") for c in (*_KEY, "lines")])
    hosts, texts = table["host"].to_pylist(), table["lines"].to_pylist()
    pages = [[Line(line[1:], line[0] == "+") for line in text.split("\n") if line] for text in texts]
    # Pages with the lines of the one before them add nothing; each page knows its place among the others.
    new = [i for i in range(len(texts)) if not i or (hosts[i], texts[i]) != (hosts[i - 1], texts[i - 1])]

    def near(i: int) -> Iterator[list[Line]]:
        at = bisect_right(new, i) - 1
        below, above = at - 1, at + 1
        while hosts[i]:
            sides = [j for j in (below, above) if 0 <= j < len(new) and hosts[new[j]] == hosts[i]]
            if not sides:
                break
            for j in sides:
                if texts[new[j]] != texts[i]:
                    yield pages[new[j]]
            below, above = below - 1, above + 1

    own = table["own"].to_pylist()
    known: dict[tuple[int, str], str] = {}
    found = []
    for i in range(len(pages)):
        if own[i]:
            key = (bisect_right(new, i), texts[i])
            if key not in known:
                known = {key: main_text(pages[i], near(i))}
            found.append(known[key])
    table = table.filter(table["own"])
    return table.select(["given_id", "given_url"]).rename_columns(["page_id", "url"]).append_column("text", pa.array(found, pa.string()))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; empty for null or textless pages.

    Pages are ordered by host and path over the cluster and compared in blocks, each with the
    pages next to it.  Pages of a host that has no other, or without a URL, are judged by their
    markup, and so is a page whose whole block holds only copies of it.  Repeated rows get equal
    texts; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1))
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    key = [F.coalesce(c, F.lit("")).alias(name) for c, name in ((host, "host"), (path, "path"), (F.col("url"), "url"))]
    key.append(F.coalesce(F.col("page_id").cast("long"), F.lit(-1 << 63)).alias("page_id"))
    bounds = _bounds(pages.select(*key, F.octet_length("html").alias("bytes")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pages with their lines in place of their markup: one a row, those of an article after a ``+``, others after a ``-``."""
        for batch in batches:
            lines = ["\n".join("-+"[line.article] + line.text for line in page_lines(html.as_py())) for html in batch["html"]]
            keys = zip(*(batch[c].to_pylist() for c in _KEY), strict=True)
            dealt = [(i, block, not copy) for i, key in enumerate(keys) for copy, block in enumerate(bounds.blocks(key))]
            at, block, own = zip(*dealt, strict=True) if dealt else ((), (), ())
            rows = batch.select([*_KEY, "given_id", "given_url"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(lines, pa.string()).take(pa.array(at, pa.int64())), pa.array(block, pa.int64()), pa.array(own, pa.bool_())],
                names=[*rows.schema.names, "lines", "block", "own"])

    rows = pages.select("html", F.col("page_id").cast("long").alias("given_id"), F.col("url").alias("given_url"), *key)
    rows = rows.mapInArrow(parse, "host string, path string, url string, page_id long, given_id long, given_url string, "
                                  "lines string, block long, own boolean")
    return rows.groupBy("block").applyInArrow(_differ, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
