"""The main text of web pages, by what the pages of a site have in common.

All pages of a host are merged into one tree of styles: a node is a place in the
page's structure, and it keeps count of how its branches look (the tags in them)
and what they say (their text outside links) from page to page. A branch that
looks and reads the same everywhere has an entropy near 0 and carries no content
of its own page. Such branches go, as do elements whose name says that they are
no part of the article. Hosts with few pages are judged by the tree of all hosts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import written

#: Branches of less importance go; it runs from 0 (the same on every page) to 1 (another on each).
LEAST_IMPORTANCE = 0.3
#: A place must occur on so many pages before its entropy counts.
MIN_PAGES = 8

#: Elements that hold no text of the article.
ASIDE_TAGS = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "nav", "footer", "aside", "form",
              "button", "select", "textarea", "dialog", "menu"}
#: Words in a class, id or role that say the same.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "pagination", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
               "widget"}
#: An article may have a header of its own, with its title.
HEADER = "header"
MAIN_TAGS = {"article", "main"}
PROSE_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption",
              "address", "summary", "caption", "hr", "dl", "fieldset", "details", "thead", "tbody", "tfoot"}
#: Elements that are nodes of the style tree; within an article, lists and tables belong to its prose.
BRANCH_TAGS = {"div", "section", "ul", "ol", "table"} | MAIN_TAGS
BLOCK_TAGS = PROSE_TAGS | BRANCH_TAGS | {"html", "body", "header", "nav", "footer", "aside", "form", "dialog", "menu", "head"}
VOID_TAGS = {"hr", "br", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
#: Open elements that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@lru_cache(maxsize=100_000)
def _place(parent: int, tag: str, style: str) -> int:
    """A place in the structure; long numbers in class names differ from page to page and don't count."""
    text = f"{parent} {tag} {re.sub('[0-9]{3,}', '', style)}"
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=100_000)
def _names(names: str) -> frozenset[str]:
    """The words of a class, id or role, but for those of a layout such as ``has-sidebar``."""
    names = re.sub(r"(?i)\b(?:has|with|without|no)[-_]\w+", " ", names)
    return frozenset(re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))


class _Element:
    __slots__ = ("tag", "place", "aside", "main", "branch", "looks", "says", "minor")

    def __init__(self, tag: str, place: int, aside: bool, main: bool, branch: bool, minor: bool) -> None:
        self.tag, self.place, self.aside, self.main, self.branch, self.minor = tag, place, aside, main, branch, minor
        self.looks = self.says = 0


class Page(HTMLParser):
    """The branches of a page and its text, block by block."""

    def __init__(self, html: str, minor: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.minor_places = minor
        self.open = [_Element("", 0, False, False, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.has_main = self.in_link = False
        self.parts: list[str] = []
        #: Text, whether it is in the article element, and whether a branch without importance holds it.
        self.blocks: list[tuple[str, bool, bool]] = []
        #: How each place looks and what it says on this page.
        self.branches: dict[int, tuple[int, int]] = {}
        last = html.rfind("<")
        unfinished = last > html.rfind(">") and re.match("[a-zA-Z/!?]", html[last + 1:last + 2])
        self.feed(html[:last] if unfinished else html)
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self._end_element()

    def text(self) -> str:
        """The main text: that of the article element if the page has one, without branches that carry no content."""
        blocks = [b for b in self.blocks if b[1] or not self.has_main]
        # A page that is the same as all others keeps its text.
        return "\n".join(text for text, _, minor in blocks if not minor) or "\n".join(text for text, _, _ in blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self.open[-1]
        block = tag in BLOCK_TAGS
        if block:
            self._end_block()
            if tag == "body":
                while len(self.open) > 1 and self.open[-1].tag != "html":
                    self._end_element()
            while self.open[-1].tag == "p" or self.open[-1].tag in ENDED_BY.get(tag, ()):
                self._end_element()
            top = self.open[-1]
            top.looks = zlib.crc32(tag.encode(), top.looks)
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        named = {name: value or "" for name, value in attrs if name in ("class", "id", "role")}
        aside = tag in ASIDE_TAGS or bool(named and tag not in MAIN_TAGS and not ASIDE_NAMES.isdisjoint(_names(" ".join(named.values()))))
        main = top.main or tag in MAIN_TAGS or named.get("role") == "main"
        if not main and (tag == HEADER or HEADER in _names(" ".join(named.values()))):
            aside = True
        if not (block or aside or top.aside) or tag in ("html", "body"):
            return
        branch = tag in BRANCH_TAGS and not (top.main and tag in ("ul", "ol", "table"))
        place = _place(top.place, tag, named.get("class", "")) if branch else top.place
        self.has_main |= main and not (aside or top.aside)
        self.open_tags[tag] += 1
        self.open.append(_Element(tag, place, aside or top.aside, main, branch and not (aside or top.aside),
                                  top.minor or branch and place in self.minor_places))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                while len(self.open) > at:
                    self._end_element()
            # The end of a phrase leaves the block around it open.
            elif tag in BLOCK_TAGS or self.open[at].tag not in BLOCK_TAGS:
                continue
            break

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.aside:
            self.parts.append(data)
            if not self.in_link:
                top.says = zlib.crc32(data.strip().encode("utf-8", "replace"), top.says)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append((text, self.open[-1].main, self.open[-1].minor))

    def _end_element(self) -> None:
        done, outer = self.open.pop(), self.open[-1]
        self.open_tags[done.tag] -= 1
        if done.branch:
            looks, says = self.branches.get(done.place, (0, 0))
            self.branches[done.place] = zlib.crc32(b"%d" % done.looks, looks), zlib.crc32(b"%d" % done.says, says)
        if not done.aside:
            outer.looks, outer.says = zlib.crc32(b"%d" % done.looks, outer.looks), zlib.crc32(b"%d" % done.says, outer.says)


def _read_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, place, *seen) for row, html in enumerate(batch["html"].to_pylist()) for place, seen in Page(html).branches.items()]
        row, place, looks, says = zip(*found) if found else ((),) * 4
        yield pa.RecordBatch.from_pydict({"host": batch["host"].take(pa.array(row, pa.int64())), "place": pa.array(place, pa.int64()),
                                          "looks": pa.array(looks, pa.int64()), "says": pa.array(says, pa.int64())})


def style_tree(pages: DataFrame) -> DataFrame:
    """``(host, place, pages, importance)`` of every branch of ``pages (host, html)``, merged over each host.

    The importance is the mean entropy of the branch's look and text over the
    pages that have it, as a share of the greatest possible. Places on fewer than
    ``MIN_PAGES`` pages of a host have that of the place over all hosts, and 1 if
    those are too few as well.
    """
    seen = pages.where("html is not null").select("host", "html").mapInArrow(_read_branches, "host string, place long, looks long, says long")
    values = seen.select("host", "place", F.posexplode(F.array("looks", "says")).alias("kind", "value"))
    counts = written(values.groupBy("host", "place", "kind", "value").agg(F.count(F.lit(1)).alias("n")), "branches")
    everywhere = _entropy(counts.groupBy("place", "kind", "value").agg(F.sum("n").alias("n")), "place")
    own = _entropy(counts, "host", "place")
    joined = own.join(written(everywhere, "places").select("place", F.col("pages").alias("_all"), F.col("entropy").alias("_mean")), "place")
    importance = F.when(F.col("pages") >= MIN_PAGES, F.col("entropy")).when(F.col("_all") >= MIN_PAGES, F.col("_mean")).otherwise(1.0)
    return joined.select("host", "place", "pages", importance.alias("importance"))


def _entropy(counts: DataFrame, *keys: str) -> DataFrame:
    """Pages with each key, and the mean of both entropies divided by the logarithm of the pages."""
    sums = counts.groupBy(*keys).agg((F.sum("n") / 2).alias("pages"), F.sum(F.col("n") * F.log("n")).alias("_s"))
    return sums.select(*keys, "pages", (1 - F.try_divide("_s", 2 * F.col("pages") * F.log("pages"))).alias("entropy"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages (url, html, ...)`` with their main ``text``, one block a line.

    All rows and other columns stay; a column called ``text`` is replaced. White
    space within a block becomes one space, and character references are decoded.
    Broken markup is read as far as it goes. A null or empty page has an empty
    text. Pages without a host count as those of one host, and repeated rows as
    pages of their own.
    """
    columns = [c for c in pages.columns if c != "text"]
    kept = pages.select(*columns, host_of(F.col("url")).alias("_host"))
    tree = style_tree(kept.select(F.col("_host").alias("host"), "html"))
    minor = tree.where(F.col("importance") < LEAST_IMPORTANCE).groupBy(F.col("host").alias("_host")).agg(F.collect_list("place").alias("_minor"))

    @F.pandas_udf("string")
    def main_text(html: pd.Series, minor: pd.Series) -> pd.Series:
        return pd.Series([Page(page, frozenset(() if places is None else places)).text() if page else "" for page, places in zip(html, minor)],
                         dtype=object)

    return kept.join(written(minor, "minor"), "_host", "left").select(*columns, main_text("html", "_minor").alias("text"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))
