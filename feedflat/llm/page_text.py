"""Main text of web pages by a site style tree.

The pages of a host share their layout. Their element trees are merged branch
by branch, and a branch is as important as its contents are varied: the entropy
of its texts over the host's pages, from 0 (the same on all) to 1 (never the
same). A single text at either end of a branch is judged alike, by the share of
pages that repeat it. What has low importance is removed from every page.

Markup that states its role is a prior: in an article only branches that stand
apart from its story can be unimportant, on more pages than others. The story
itself stays whole, whatever sentences a host repeats in it. Only
what markup calls an aside is never text: advertisements vary as stories do, so
that the tree can't tell them apart.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from feedflat.llm.tables import read_table, stored

#: A branch is judged on this many pages at least, as one page has nothing to compare, and removed below this importance.
LEAST_PAGES = 2
LEAST_IMPORTANCE = 0.3
#: Importance of marked main text and of other text before any page is seen; it counts as one page.
PRIOR_MAIN, PRIOR_OTHER = 1.0, 0.5

#: Elements whose content is no markup, and is never shown as text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that don't end a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: An open element that a start tag of the same group closes, up to the elements that hold the group.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
PAGE = {"html", "body"}
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words in a class, id or role that name something beside the article.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "promotion", "related", "reply", "replies",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Elements that make up a story, in whatever holds the story.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tr", "td", "th",
         "blockquote", "pre", "figure", "figcaption"}
#: What is an aside on a page, but part of the text within an article.
PAGE_HEADER = {"header", "masthead"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Part:
    """What an element marked as an aside holds, or the whole page."""

    __slots__ = ("articles", "firm", "mains", "size", "titles")

    def __init__(self, firm: bool) -> None:
        self.firm = firm
        self.articles = self.mains = self.size = self.titles = 0

    def wraps(self, page: _Part) -> bool:
        """Whether this holds the page's main part, so that its mark can't mean all of its content."""
        return self.mains > 0 or (not self.firm and self.articles == page.articles and 2 * self.size > page.size
                                  and (self.titles > 0 or not page.titles))


class _Element:
    """An open element: its branch of the style tree, and what its markup says of it."""

    __slots__ = ("asides", "branch", "link", "main", "tag")

    def __init__(self, tag: str, attributes: str, parent: _Element | None) -> None:
        # Names on the whole page tell its layout, such as "no-sidebar".
        names = [x for found in _NAMES.findall(attributes) for x in found if x] if attributes and tag not in PAGE else []
        words = {w.lower() for n in names for w in _WORDS.findall(n)}
        self.tag = tag
        self.branch = f"{parent.branch if parent else ''}/{tag}{'.'.join(['', *sorted(words)])}"
        self.link = tag == "a" or bool(parent and parent.link)
        within = bool(parent and parent.main)
        self.asides: tuple[_Part, ...] = parent.asides if parent else ()
        if tag in ASIDE or words & ASIDE_NAMES or (not within and (tag in PAGE_HEADER or words & PAGE_HEADER)):
            self.asides += (_Part(tag in ASIDE and tag != "form"),)
        self.main = within or tag in MAIN or ("main" in words and not words & ASIDE_NAMES and tag not in ASIDE)


def page_blocks(page: str) -> list[tuple[str, bool, str]]:
    """The blocks of text that no markup calls an aside, in page order: branch,
    whether it is marked as the main text, and text.

    A mark on an element around the page's main part is ignored, as on a form
    around the whole page. Text in links doesn't count for what is the main part.
    """
    whole = _Part(True)
    open_, at = [_Element("", "", None)], 0
    text: list[tuple[_Element, str]] = []
    blocks: list[tuple[_Element, list[tuple[_Element, str]]]] = []

    def block() -> None:
        if text:
            blocks.append((next(e for e in reversed(open_) if e.tag not in INLINE), text.copy()))
            text.clear()

    def shown() -> Iterator[tuple[str, bool, str]]:
        for holder, pieces in blocks:
            words = " ".join("".join(piece for e, piece in pieces if all(part.wraps(whole) for part in e.asides)).split())
            if words:
                yield holder.branch, holder.main, words

    while True:
        found = _TAG.search(page, at)
        plain = page[at:found.start() if found else len(page)]
        if plain:
            text.append((open_[-1], html.unescape(plain)))
            if not open_[-1].link:
                for part in (whole, *open_[-1].asides):
                    part.size += len(plain)
        if not found:
            block()
            return list(shown())
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            text.append((open_[-1], " "))
        elif tag not in INLINE:
            block()
        if found[1]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    del open_[k:]
                    break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY and not found[3].endswith("/"):
            closes, within = SIBLINGS.get(tag, ({"p"}, {"article", "body", "div", "li", "section", "table", "td"}) if tag not in INLINE else ((), ()))
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag in within:
                    break
                if open_[k].tag in closes:
                    del open_[k:]
                    break
            open_.append(_Element(tag, found[3], open_[-1]))
            if tag in MAIN or tag == "h1":
                for part in (whole, *open_[-1].asides):
                    part.articles += tag in MAIN
                    part.mains += tag == "main"
                    part.titles += tag == "h1"


def _key(*parts: str) -> int:
    return xxh64_intdigest("\0".join(parts)) - (1 << 63)


def _holder(branch: str) -> str:
    """The branch that holds the prose a branch belongs to."""
    while branch and branch.rpartition("/")[2].partition(".")[0] in PROSE:
        branch = branch.rpartition("/")[0]
    return branch


def _story(blocks: list[tuple[str, bool, str]]) -> set[str]:
    """Branches of a marked article that belong to its story: its titles, and those beside its longest text."""
    marked = [(len(text), branch) for branch, main, text in blocks if main]
    if not marked:
        return set()
    holder = _holder(max(marked)[1])
    return {b for b in {b for _, b in marked} if _holder(b) == holder or b.rpartition("/")[2].partition(".")[0] == "h1"}


def main_text(page: str | None, unimportant: set[int] | None) -> str:
    """The blocks that are important by branch and by text; None stands for a host without a tree.

    Without a tree, main text that outweighs the rest of the page is taken alone.
    """
    blocks = list(page_blocks(page or ""))
    marked = [text for _, main, text in blocks if main]
    if unimportant is None:
        alone = 2 * sum(map(len, marked)) > sum(len(text) for _, _, text in blocks)
        return "\n".join(marked if alone else [text for _, _, text in blocks])
    if marked and all(_key(branch) in unimportant for branch, main, _ in blocks if main):
        # The host repeats the article as a whole.
        return "\n".join(marked)
    story = _story(blocks)
    left = [(branch, main, text) for branch, main, text in blocks if (main and branch in story) or _key(branch) not in unimportant]
    # Repeated texts are left out at the ends of a branch only; between others they are sentences of the story.
    own: dict[str, list[int]] = {}
    for n, (branch, main, text) in enumerate(left):
        if main or _key(branch, text) not in unimportant:
            own.setdefault(branch, []).append(n)
    return "\n".join(text for n, (branch, _, text) in enumerate(left) if branch in own and own[branch][0] <= n <= own[branch][-1])


_UNIT = pa.struct([("branch", pa.int64()), ("content", pa.int64()), ("main", pa.bool_()), ("whole", pa.bool_())])


def _units(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key of each page's blocks, and its branches: their whole content, and the single texts if there are several."""
    for batch in rows:
        hosts, pages, units = [], [], []
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            branches: dict[tuple[str, bool], list[str]] = {}
            blocks = page_blocks(page or "")
            for branch, main, text in blocks:
                branches.setdefault((branch, main), []).append(text)
            own = []
            for (branch, main), texts in branches.items():
                key = _key(branch)
                own.append((key, _key(branch, *texts), main, True))
                if len(texts) > 1 and not main:
                    own += [(key, _key(branch, text), main, False) for text in dict.fromkeys(texts)]
            if own:
                hosts.append(host)
                pages.append(_key(*(text for _, _, text in blocks)))
                units.append([dict(zip(("branch", "content", "main", "whole"), unit)) for unit in own])
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(units, pa.list_(_UNIT))],
                                         ["host", "page", "units"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(``host``, ``branches``) from rows of (``host``, ``html``): keys of the merged trees' branches and texts of low importance.

    Copies of a page count once. Hosts without a branch on enough pages have no row.
    """
    units = (pages.select("host", "html").mapInArrow(
        _units, "host string, page long, units array<struct<branch:long,content:long,main:boolean,whole:boolean>>")
        .dropDuplicates(["host", "page"]).select("host", F.inline("units")))
    contents = stored(units.groupBy("host", "branch", "main", "content").agg(
        F.count("*").alias("count"), F.count_if("whole").alias("whole")), "page-contents")
    spread = F.sum(F.when(F.col("whole") > 0, F.col("whole") * F.log("whole")).otherwise(0.0))
    trees = contents.groupBy("host", "branch", "main").agg(F.sum("whole").alias("pages"), spread.alias("spread")).where(
        F.col("pages") >= LEAST_PAGES)

    def unimportant(repeated: Column) -> Column:
        prior = F.when(F.col("main"), PRIOR_MAIN).otherwise(PRIOR_OTHER)
        return (F.col("pages") * (1 - repeated) + prior) / (F.col("pages") + 1) < LEAST_IMPORTANCE

    branches = trees.select("host", F.when(unimportant(F.col("spread") / (F.col("pages") * F.log("pages"))), F.col("branch")).alias("key"))
    texts = contents.where("count > 1").join(trees, ["host", "branch", "main"]).where(
        unimportant(F.log("count") / F.log("pages"))).select("host", F.col("content").alias("key"))
    return branches.unionByName(texts).groupBy("host").agg(F.collect_set("key").alias("branches"))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All rows and columns with ``main_text`` added.

    Blocks are joined by line breaks, and white space within one is a single
    space. Null and empty pages have an empty text; pages without a URL count
    as one host. A column of that name is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    trees = stored(unimportant_branches(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "style-trees")

    @F.pandas_udf(StringType())
    def extract(page: pd.Series, branches: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set(b) if b is not None else None) for p, b in zip(page, branches)], dtype=object)

    own = pages.withColumn("_host", host)
    return own.join(trees.withColumnsRenamed({"host": "_host", "branches": "_branches"}), "_host", "left").withColumn(
        "main_text", extract(F.col(html_col), F.col("_branches"))).drop("_host", "_branches")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = with_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
