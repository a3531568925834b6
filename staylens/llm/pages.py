"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block of the page becomes a line. A line weighs as much as it has text
outside links; headings count in full. Weights are summed over windows of ``WINDOW_LINES`` lines. Where the
sum surges above ``SURGE_CHARS`` a region of text begins, and it reaches back to the start of its text and on
to the dive, where a whole window is empty. The text of all regions is the article.

Tags and names are hints. Menus, adverts, forms and other parts beside the text have no weight. Those that
divide a page leave a gap, so that text on either side must surge by itself; inserts such as adverts leave
none. An element that holds an article or most of the text is kept whatever its name, except for menus and
reader comments. If a page marks its article as such, that is the region and all its lines count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import text_or_empty

WINDOW_LINES = 3
SURGE_CHARS = 40

# Elements beside the text: by tag, and by the names in their class, id or role.
HIDDEN_TAGS = {
    *("head", "script", "style", "noscript", "template", "button", "select", "textarea", "iframe", "svg", "canvas"),
    *("object", "dialog"),
}
DIVIDING_TAGS = {"nav", "footer", "aside", "form", "menu"}
DIVIDING_NAMES = {
    *("sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "login", "signup"),
    *("complementary", "contentinfo", "search", "related", "recommended", *("comment", "comments", "disqus", "respond")),
}
INSERTED_NAMES = {
    *("ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo", "banner", "cookie", "cookies"),
    *("consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "sharing", "social", "alert", "gdpr"),
}
#: Never kept, whatever they hold.
MENUS_AND_COMMENTS = {"nav", "navigation", "menu", "comment", "comments", "disqus"}
#: A name such as ``comments-list`` or ``site-footer`` may also have these words, but no others.
NEUTRAL_WORDS = {
    *("area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "global", "inner", "item"),
    *("items", "left", "links", "list", "main", "page", "posts", "primary", "right", "secondary", "section", "site", "slot"),
    *("thread", "top", "unit", "widget", "wrap", "wrapper"),
}
BLOCKS = {
    *("address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset"),
    *("figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li"),
    *("main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul"),
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out: the next block ends them.
ENDED_BY_BLOCK = {"p", "li", "dd", "dt"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _kinds(name: str, attributes: str) -> set[str]:
    """The words that say what an element is for, if it is something beside the text."""
    kinds = {name} & (HIDDEN_TAGS | DIVIDING_TAGS | {"header"})
    if name in ("body", "html") or not attributes:
        return kinds
    for found in _NAMES.findall(attributes):
        for each in "".join(found).split():
            words = set(_WORD.findall(_CAPITAL.sub("-", each).lower()))
            beside = words & (DIVIDING_NAMES | INSERTED_NAMES)
            if beside and words <= beside | NEUTRAL_WORDS:
                kinds |= beside
    return kinds


def _is_dropped(name: str, kinds: set[str], in_article: bool, is_frame: bool) -> bool:
    """Whether an element's text is left out; an article's own header is part of it."""
    if kinds & MENUS_AND_COMMENTS:
        return True
    return not is_frame and name not in ARTICLES and bool(kinds - {"header"} if in_article else kinds)


def _frames(page: str) -> set[int]:
    """Where the elements begin that hold most of the page's text, or an article.

    Menus, comments and what they hold do not count. Articles inside others, and those less than half as long as the longest, such as teasers, do not count.
    """
    stack: list[tuple[str, int, int, tuple[int, ...] | None]] = []
    opened: Counter[str] = Counter()
    sizes: dict[int, int] = {}
    articles: list[tuple[str, int, tuple[int, ...]]] = []
    longest: Counter[str] = Counter()
    beside: set[int] = set()
    total = at = 0
    ignored = 0  # open menus and comments

    def close(upto: int) -> None:
        nonlocal ignored
        while len(stack) > upto:
            name, start, before, around = stack.pop()
            opened[name] -= 1
            if start in beside:
                ignored -= 1
                continue
            sizes[start] = total - before
            if around is not None and total > before:
                articles.append((name, total - before, around))
                longest[name] = max(longest[name], total - before)

    for found in _MARKUP.finditer(page):
        total += 0 if ignored else len(page[at : found.start()].strip())
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in VOID or name in ENDED_BY_BLOCK:
            continue
        if not found[2]:
            if _kinds(name, found[4]) & MENUS_AND_COMMENTS:
                beside.add(found.start())
                ignored += 1
            around = tuple(s[1] for s in stack) if name in ARTICLES and not opened[name] and not ignored else None
            stack.append((name, found.start(), total, around))
            opened[name] += 1
        elif opened[name]:
            close(max(i for i, s in enumerate(stack) if s[0] == name))
    total += 0 if ignored else len(page[at:].strip())
    close(0)
    frames = {start for start, size in sizes.items() if 2 * size > total}
    return frames.union(*(around for name, size, around in articles if 2 * size >= longest[name]))


class Line(NamedTuple):
    """A block's text, its weight in the search for regions, and whether it lies in an article."""

    text: str
    weight: int
    in_article: bool


def page_lines(page: str) -> list[Line]:
    """The page's blocks as lines; parts that divide the page are gaps of a whole window outside articles."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = article = depth = 0
    in_link = in_heading = False
    dropped = ""
    frames = _frames(page)

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) if in_link and not in_heading else 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, max(len(text) - linked, 0), article > 0))
        parts.clear()
        linked = 0

    at = 0
    for found in _MARKUP.finditer(page):
        if not dropped:
            add(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        closing = bool(found[2])
        if dropped:
            if name == dropped and name not in ENDED_BY_BLOCK:
                depth += -1 if closing else 1
                dropped = dropped if depth else ""
                continue
            if dropped not in ENDED_BY_BLOCK or name not in BLOCKS:
                continue
            dropped = ""
            if closing and name in ENDED_BY_BLOCK:
                continue
        if name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_line()
        if name == "a":
            in_link = not closing
        elif name in HEADINGS:
            in_heading = not closing
        kinds = set() if closing or name in VOID else _kinds(name, found[4])
        if kinds and _is_dropped(name, kinds, article > 0, found.start() in frames):
            end_line()
            if not article and kinds & (DIVIDING_TAGS | DIVIDING_NAMES):
                lines += [Line("", 0, False)] * WINDOW_LINES
            dropped, depth = name, 1
        elif name in ARTICLES:
            article = max(article - 1, 0) if closing else article + 1
    if not dropped:
        add(page[at:])
    end_line()
    return lines


def main_regions(weights: list[int]) -> list[tuple[int, int]]:
    """First line and end of each region of text, by surge and dive points.

    Regions without a surge count only when no region has one.
    """
    sums = [sum(weights[i : i + WINDOW_LINES]) for i in range(len(weights))] + [0]
    regions, start = [], None
    for i, total in enumerate(sums):
        if total and start is None:
            start = next(k for k in range(i, len(weights)) if weights[k])
        elif not total and start is not None:
            regions.append((max(sums[start:i]) >= SURGE_CHARS, start, i))
            start = None
    any_surge = any(surges for surges, _, _ in regions)
    return [(start, end) for surges, start, end in regions if surges or not any_surge]


def main_text(page: str) -> str:
    """The article of an HTML page, one block a line; empty if the page has no text."""
    lines = page_lines(page)
    marked = [line.text for line in lines if line.in_article]
    if marked:
        return "\n".join(marked)
    regions = main_regions([line.weight for line in lines])
    return "\n".join(line.text for start, end in regions for line in lines[start:end] if line.text)


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of the column ``source``, and its length ``n_chars``.

    Columns of those two names are replaced. A null page has an empty text.
    """

    @F.arrow_udf("string")
    def extract(found: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in found], pa.string())

    extracted = pages.withColumn("text", extract(text_or_empty(source)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
