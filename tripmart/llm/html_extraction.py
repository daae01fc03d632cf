"""The main text of web pages, told from a site's template by a style tree.

The pages of one host are merged into a tree of their elements; a branch is named
by the tags and classes that lead to it. Text that a branch repeats on nearly all
pages of a site has low entropy and is template; text that differs from page to
page is content. Branches of low importance are removed from each page, and so
are those whose tag or class names say that they are a menu, header, footer,
sidebar, notice, advert, form or reader comment.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import let_workers_import, saved

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never running text of the article.
DROPPED = frozenset("nav footer aside form script style noscript template head title button select textarea iframe svg object dialog menu option".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in class, id or role that name a part of a page beside its article.
BESIDE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|footer|copyright|sidebar|aside|widget|related|recommended|share|sharing|social|"
    r"cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|signup|login|search|comments?|replies|disqus|pagination|pager|toolbar|contentinfo|complementary", re.I)
#: The same for a page's header; inside the article such an element holds its title.
HEADER = re.compile("header|masthead|topbar", re.I)
#: Words that leave the meaning of such a name as it is, as in "comment-list" but not in "share-price" or "no-comments".
COMPANIONS = frozenset("area articles bar block bottom box button buttons container content form global inner item items link links list main page posts primary secondary section site slot text top unit wrap wrapper".split())
_name_parts = re.compile("[-_]+")
#: Elements that hold one block of a branch rather than a branch of their own.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr tbody thead table ul ol dl figure figcaption caption address hr".split())
#: These end an open paragraph, whose end tag may be left out.
CLOSE_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_white = re.compile(r"\s+")
#: Pages of middling importance that are added to those of a branch, so that a few pages say less than many: one, and
#: one more for this many words. A menu that two pages share is template; an article must be on far more of them.
PRIOR_WORDS, PRIOR_IMPORTANCE = 10, 0.5


def _names(value: str) -> tuple[bool, bool, bool]:
    """Whether class, id or role ``value`` has a name that is wholly beside the article, one that holds such a word, and one of a header."""
    names = [[part for part in _name_parts.split(name) if part] for name in value.split()]
    beside = [[bool(BESIDE.fullmatch(part)) for part in parts] for parts in names]
    whole = any(any(found) and all(f or p.lower() in COMPANIONS for f, p in zip(found, parts, strict=True)) for found, parts in zip(beside, names, strict=True))
    return whole, any(map(any, beside)), any(HEADER.fullmatch(part) for parts in names for part in parts)


class Element:
    """An open element: ``dropped`` if none of its text counts, ``doubts`` for the enclosing elements whose names suggest that."""

    def __init__(self, tag: str, style: str, dropped: bool, doubts: tuple[Element, ...]) -> None:
        self.tag, self.style, self.dropped = tag, style, dropped
        self.doubts = doubts
        self.holds_article = False


class Blocks(HTMLParser):
    """Splits a page into blocks of text, each with the path of its enclosing elements.

    A name such as "has-sidebar" may be that of a sidebar or of what surrounds the
    whole page. Its element is kept if the page's first article turns up inside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[Element] = []
        self.found: list[tuple[str, str, tuple[Element, ...]]] = []
        self.parts: list[str] = []
        self.article_found = False

    def dropping(self) -> bool:
        return bool(self.stack) and self.stack[-1].dropped

    def flush(self) -> None:
        text = _white.sub(" ", "".join(self.parts)).strip()
        self.parts = []
        if text and not self.dropping():
            branch = "/".join(x.style for x in self.stack if x.tag not in INLINE and x.tag not in LEAVES)
            self.found.append((branch, text, self.stack[-1].doubts if self.stack else ()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.flush()
        if tag in CLOSE_P and any(x.tag == "p" for x in self.stack):
            self._close("p")
        if tag == "li" and self.stack and self.stack[-1].tag == "li":
            self._close("li")
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        inside = any(x.tag in ("article", "main") for x in self.stack)
        whole, partly, header = (any(x) for x in zip((False,) * 3, *(_names(v) for v in named.values() if v), strict=True))
        dropped = self.dropping() or tag in DROPPED or any(k == "hidden" for k, _ in attrs) or tag == "header" and not inside
        dropped = dropped or whole and tag not in ("html", "body", "main")
        doubts = self.stack[-1].doubts if self.stack else ()
        element = Element(tag, re.sub(r"\d+", "#", ".".join([tag, *named.get("class", "").split()])), dropped, doubts)
        if (partly or header) and not dropped and not inside and tag not in ("html", "body", "article", "main"):
            element.doubts = (*doubts, element)
        if tag in ("article", "main") and not dropped and not self.article_found:
            self.article_found = True
            for x in doubts:
                x.holds_article = True
        if tag in INLINE and not self.dropping() and (dropped or element.doubts != doubts):
            self.flush()
        self.stack.append(element)

    def _close(self, tag: str) -> None:
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k].tag == tag:
                if tag not in INLINE or self.stack[k].dropped or self.stack[k] in self.stack[k].doubts:
                    self.flush()
                del self.stack[k:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            if tag not in INLINE:
                self.flush()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.dropping():
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """(branch, text) of every block outside the dropped elements, in page order."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return [(branch, text) for branch, text, doubts in parser.found if all(x.holds_article for x in doubts)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(html) for html in batch.column("html").to_pylist()]
        kind = pa.list_(pa.struct([("branch", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), pa.array([[{"branch": p, "text": t} for p, t in f] for f in found], kind)],
                                         ["page_id", "url", "host", "blocks"])


def unimportant_branches(parsed: DataFrame, importance: float) -> DataFrame:
    """(host, branches): those whose text hardly differs between the pages of a host.

    A branch's importance is the entropy of its texts over the different pages
    that have it, as a share of the most it could be: 0 if all agree, 1 if no two do.
    The fewer these pages are and the longer their texts, the closer the estimate
    stays to ``PRIOR_IMPORTANCE``. One page alone tells nothing.
    """
    # Hashes stand for the texts, so that no text is shuffled.
    hashed = F.transform("blocks", lambda b: F.struct(b["branch"].alias("branch"), F.xxhash64(b["text"]).alias("text"), F.size(F.split(b["text"], " ")).alias("words")))
    pages = parsed.select("host", hashed.alias("blocks")).withColumn("page", F.xxhash64("blocks")).dropDuplicates(["host", "page"])
    branches = pages.select("host", "page", F.explode("blocks").alias("b")).groupBy("host", "page", "b.branch").agg(
        F.xxhash64(F.sort_array(F.collect_list("b.text"))).alias("text"), F.sum("b.words").alias("words"))
    texts = branches.groupBy("host", "branch", "text").agg(F.count("*").alias("n"), F.sum("words").alias("words"))
    sums = texts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"), F.sum("words").alias("words"))
    entropy = (F.log("pages") - F.col("s") / F.col("pages")) / F.log("pages")
    prior = 1 + F.col("words") / F.col("pages") / PRIOR_WORDS
    smoothed = (F.col("pages") * entropy + prior * PRIOR_IMPORTANCE) / (F.col("pages") + prior)
    low = sums.where("pages > 1").where(smoothed < importance)
    return saved(low.groupBy("host").agg(F.collect_list("branch").alias("branches")), "template-branches")


def extract_text(pages: DataFrame, importance: float = 0.3) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    White space within a block of text becomes one space, and blocks are joined by one space in page order.
    Branches with less than ``importance`` are removed; a page that has nothing else
    has empty text. A branch found on only one of the different pages of its host
    cannot be compared; there only the names of elements count.

    A missing or empty page has empty text. Pages without an address form a host
    of their own. Equal pages count once for their host and are all returned.
    Other columns are ignored.
    """
    let_workers_import(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    parsed = saved(rows.mapInArrow(_blocks, "page_id long, url string, host string, blocks array<struct<branch: string, text: string>>"), "page-blocks")
    # The branches are read from a table, so Spark knows their size and broadcasts them only if they are small.
    joined = parsed.join(unimportant_branches(parsed, importance), "host", "left")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("branches", b["branch"]), F.lit(False)))
    return joined.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
