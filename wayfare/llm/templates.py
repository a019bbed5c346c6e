"""The main text of web pages, without the template of their site.

A page's elements form a tree. Every subtree outside the article is hashed with its
text, and the hashes are counted per host: what recurs on many different pages of a
host belongs to its template and is deleted. Menus, adverts and the like that differ
from page to page are known by their tags, classes and roles. What an ``article`` or
``main`` element holds is taken for the text where a page has one, and nothing in it
counts as template, however often it recurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.sources.store import new_folder

# Element names by what they mean for the text.
HIDDEN = {"head", "script", "style", "noscript", "template", "nav", "aside", "footer", "form", "iframe", "svg", "button", "select",
          "textarea", "object", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "tr", "figcaption"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "header", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot",
              "figure", "address", "details", "summary", "fieldset", "hr"} | (HIDDEN - {"button", "select", "textarea", "svg"})
BLOCKS = PROSE | CONTAINERS
#: Open elements that end where the named one starts, as their end tags may be left out.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in classes, ids and roles that mark what is not part of the text.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
         "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
         "sidebar", "social", "sponsor", "sponsored", "subscribe"}
_NAMES = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Text blocks of a page in order, each with whether it is hidden, inside a main element and in which marked elements; and its subtrees."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool, tuple[int, ...]]] = []
        #: Each article and main element: its name, the marked elements around it, and the blocks it spans.
        self.mains: list[tuple[str, tuple[int, ...], int, int]] = []
        #: Hash of each subtree outside the articles, and the blocks it spans.
        self.subtrees: list[tuple[int, int, int]] = []
        self._text: list[str] = []
        #: Open elements, each with a running hash of its texts and the hashes of the blocks in it.
        self._open: list[tuple[str, bool, bool, tuple[int, ...], int, xxhash.xxh64]] = [("", False, False, (), 0, xxhash.xxh64())]
        self._marked = 0
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end()
        self._flush()

    def _flush(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((text, *self._open[-1][1:4]))
            self._open[-1][5].update(b"\0" + text.encode(errors="replace"))
        self._text = []

    def _end(self) -> None:
        tag, hidden, main, marks, first, inside = self._open[-1]
        if tag in BLOCKS:
            self._flush()
        self._open.pop()
        if tag in ("article", "main") and not hidden:
            self.mains.append((tag, marks, first, len(self.blocks)))
        if len(self.blocks) > first and tag in BLOCKS:
            self._open[-1][5].update(b"\1" + tag.encode() + inside.digest())
            if not main and (tag in CONTAINERS or tag == "p") and tag not in ("html", "body"):
                self.subtrees.append((xxhash.xxh64_intdigest(tag.encode() + inside.digest()) - (1 << 63), first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            ends = ENDS_BEFORE.get(tag, set()) | {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] in CONTAINERS:
                    break
                if self._open[i][0] in ends:
                    while len(self._open) > i:
                        self._end()
            self._flush()
        elif tag == "br":
            self._text.append(" ")
        if tag not in VOID:
            _, hidden, main, marks, _, inside = self._open[-1]
            named = _NAMES.findall(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower())
            if tag != "body" and tag != "html" and not MARKS.isdisjoint(named):
                self._marked += 1
                marks = (*marks, self._marked)
            hidden |= tag in HIDDEN or tag == "header" and not main or any(k == "hidden" for k, _ in attrs)
            self._open.append((tag, hidden, main or tag in ("article", "main") and not hidden, marks, len(self.blocks),
                               xxhash.xxh64() if tag in BLOCKS else inside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                while len(self._open) > i:
                    self._end()
                return
            if tag not in CONTAINERS and self._open[i][0] in CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def content(self) -> int:
        """A hash of the main text, equal for copies of a page."""
        return xxhash.xxh64_intdigest("\n".join(self.text(())).encode(errors="replace")) - (1 << 63)

    def shown(self) -> list[bool]:
        """For each block, whether it belongs to the main text.

        Marked elements are hidden, but not those around the page's own main element or
        article, which may be named after what stands beside it. If all articles are in
        marked elements, the longest is the page's own if it is longer than the text
        outside; otherwise they are comments or teasers.
        """
        def visible(around: set[int]) -> list[bool]:
            return [not hidden and around.issuperset(marks) for _, hidden, _, marks in self.blocks]

        def length(first: int, last: int, around: set[int]) -> int:
            return sum(len(text) for text, hidden, _, marks in self.blocks[first:last] if not hidden and around.issuperset(marks))

        around = {mark for tag, marks, *_ in self.mains if tag == "main" for mark in marks}
        shown = visible(around)
        articles = [x for x in self.mains if x[0] == "article"]
        if articles and not any(any(shown[first:last]) for _, _, first, last in articles):
            most, marks = max((length(first, last, {*marks}), marks) for _, marks, first, last in articles)
            if most > length(0, len(shown), around):
                shown = visible(around | {*marks})
        has_main = any(seen and block[2] for block, seen in zip(self.blocks, shown))
        return [seen and (block[2] or not has_main) for block, seen in zip(self.blocks, shown)]

    def text(self, template: tuple[int, ...] | np.ndarray) -> list[str]:
        """The blocks of the main text, without subtrees outside the article whose hash is in ``template``."""
        known = {int(x) for x in template}
        gone = np.zeros(len(self.blocks), bool)
        for value, first, last in self.subtrees:
            if value in known:
                gone[first:last] = True
        return [text for (text, _, main, _), shown, out in zip(self.blocks, self.shown(), gone) if shown and (main or not out)]


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def main_text(pages: DataFrame, least_pages: int = 5, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``text``: the blocks of the main text, parted by empty lines.

    A subtree belongs to the template of a host if it stands outside the article on at
    least ``least_pages`` pages with different texts, however many pages the host has.
    Copies of a page count as one. Pages without a host share no template. Null and
    empty pages give an empty text.
    """
    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, at, source in zip(batch["host"], batch["page"], batch["html"]):
                page = Page(source)
                content, found = page.content(), {}
                # Shown blocks outside the article before each block.
                before = np.cumsum([0, *(seen and not main for seen, (_, _, main, _) in zip(page.shown(), page.blocks))])
                for value, first, last in page.subtrees:
                    found[value] = found.get(value, False) or bool(before[last] > before[first])
                rows += [(host, content, at, value, seen) for value, seen in found.items()]
            yield pd.DataFrame(rows, columns=["host", "content", "page", "subtree", "shown"])

    def texts(sources: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(Page(s).text(() if t is None else t)) if s else "" for s, t in zip(sources, templates)])

    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "templates")
    pages.select(host_of(F.col(url)).alias("host"), F.xxhash64(html).alias("page"), F.col(html).alias("html")) \
        .where("host != '' and html != ''") \
        .mapInPandas(subtrees, "host string, content long, page long, subtree long, shown boolean").write.parquet(f"{folder}/subtrees")
    found = spark.read.parquet(f"{folder}/subtrees")
    template = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count() \
        .where(F.col("count") >= least_pages).select("host", "subtree")
    # A page only needs the part of its host's template that it would show, so no list grows with the host.
    found.where("shown").join(template, ["host", "subtree"]).groupBy(F.col("host").alias("_host"), F.col("page").alias("_page")) \
        .agg(F.collect_set("subtree").alias("_template")).write.parquet(f"{folder}/pages")
    # Read back as a plain table, so that Spark knows its size when it plans the join.
    templates = spark.read.parquet(f"{folder}/pages")
    rows = pages.select(F.struct("*").alias("row"))
    return rows.join(templates, (host_of(F.col("row")[url]) == F.col("_host")) & (F.xxhash64(F.col("row")[html]) == F.col("_page")), "left") \
        .select(*(F.col("row")[c].alias(c) for c in pages.columns if c != "text"),
                F.pandas_udf(texts, "string")(F.col("row")[html], F.col("_template")).alias("text"))
