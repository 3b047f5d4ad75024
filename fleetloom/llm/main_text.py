"""Main text of web pages, by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.session import read_table

#: Lines that are summed, and the characters outside links at which their sum surges (and below which it
#: dives). On pages with little text, a quarter of the largest sum is enough.
WINDOW_LINES, SURGE = 3, 80
#: The share of a page's text, less doubtful elements, from which on an article or main element is taken for the article.
ARTICLE_SHARE = 1 / 3
#: A doubtful element with more than this share of the text is a wrapper around the page.
WRAPPER_SHARE = 3 / 4

#: Elements whose content is plain characters up to their end tag, and those that hold no text of the page.
RAW = {"script", "style", "textarea", "title"}
EMBEDDED = {"noscript", "iframe", "template", "svg", "object", "canvas", "annotation", "annotation-xml"}
#: Elements whose text is not of the article, and those that end a line.
ASIDE = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select", "label", "head"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are often left open: the next one of their kind ends them.
OFTEN_OPEN = {"p", "li", "dd", "dt", "tr", "td", "th"}
#: Elements whose paragraphs, lists and headings belong together.
CONTAINERS = {"div", "section", "article", "main", "form", "center", "details"}
#: Words in an element's class, id or role that speak against it, unless another word takes them back.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist", "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
    "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
LISTS = {"ul", "ol", "dl"}
NOT_ASIDE = {"has", "no", "with", "without", "free"}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?][^>]*|(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*))>|<[a-zA-Z/!?][^>]*\Z""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Line(NamedTuple):
    text: str
    weight: int  # characters outside links
    container: int
    within: frozenset[str]  # of article, main and lists, those that the line is in


class Doubt(NamedTuple):
    """An element that may be no part of the article: its lines, and whether an article is among them."""

    start: int
    end: int
    holds_article: bool


def _speaks_against(rest: str) -> bool:
    names = (set(re.split(r"[^a-z]+", name)) for m in _NAMES.findall(rest) for name in "".join(m).lower().split())
    return any(words & ASIDE_NAMES and not words & NOT_ASIDE for words in names)


def _element_ends(page: str, name: str) -> dict[int, int]:
    """Where the elements of a name end, by the end of their start tags; those left open are missing."""
    opened, ends = [], {}
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", page, re.I):
        if not tag[1]:
            if not tag[0].endswith("/>"):
                opened.append(tag.end())
        elif opened:
            ends[opened.pop()] = tag.end()
    return ends


def read_lines(page: str) -> tuple[list[Line], list[Doubt]]:
    """Lines of a page without markup, less those that are surely not of the article, and doubtful elements."""
    lines: list[Line] = []
    doubts: list[Doubt] = []
    stack: list[tuple[str, bool, int, int]] = []  # name, whether it is aside, first line if it is in doubt or -1, container
    embedded: dict[str, dict[int, int]] = {}
    articles: list[int] = []  # first lines of article and main elements
    parts: list[str] = []
    aside = at = linked = containers = 0
    in_link = False

    def end_line() -> None:
        nonlocal linked, in_link
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and not aside:
                within = frozenset(n for n, *_ in stack if n in ("article", "main") or n in LISTS)
                lines.append(Line(text, max(0, len(text) - linked), stack[-1][3] if stack else 0, within))
            parts.clear()
        linked, in_link = 0, False

    def close() -> str:
        nonlocal aside
        name, was_aside, start, _ = stack.pop()
        aside -= was_aside
        if start >= 0 and len(lines) > start:
            doubts.append(Doubt(start, len(lines), any(a >= start for a in articles)))
        return name

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0

    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        name, rest = (found["name"] or "").lower(), found["rest"] or ""
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not found["close"] and "href" in rest.lower()
        elif name in RAW and not found["close"]:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in EMBEDDED:
            if not found["close"]:
                if name not in embedded:
                    embedded[name] = _element_ends(page, name)
                at = embedded[name].get(at, at)
        elif found["close"]:
            if name in BLOCKS:
                end_line()
            if any(name == n for n, *_ in stack):
                while close() != name:
                    pass
        elif name:
            if name in BLOCKS:
                end_line()
                while stack and (stack[-1][0] in ("p", "head") or stack[-1][0] == name and name in OFTEN_OPEN):
                    close()
            top = name in ("html", "body", "article", "main")
            # An article's own header holds its title.
            is_aside = name in ASIDE and not (name == "header" and any(n == "article" for n, *_ in stack))
            doubtful = not top and not is_aside and (name == "form" or _speaks_against(rest))
            if name in ("article", "main") and not _speaks_against(rest):
                articles.append(len(lines))
            # Of the elements that are often left open, only doubtful ones are followed.
            if name not in VOID and (is_aside or doubtful or name in BLOCKS - OFTEN_OPEN - {"html", "body"}):
                containers += name in CONTAINERS
                container = containers if name in CONTAINERS else stack[-1][3] if stack else 0
                stack.append((name, is_aside, len(lines) if doubtful else -1, container))
                aside += is_aside
    add(page[at:])
    end_line()
    while stack:
        close()
    return lines, doubts


def without_doubtful(lines: list[Line], doubts: list[Doubt]) -> list[Line]:
    """The lines less doubtful elements, however long their text is, but for those that hold the article or are a wrapper."""
    total = np.concatenate([[0], np.cumsum([line.weight for line in lines])])
    gone = np.zeros(len(lines), bool)
    for d in doubts:
        if not d.holds_article and total[d.end] - total[d.start] <= WRAPPER_SHARE * total[-1]:
            gone[d.start : d.end] = True
    return [line for line, g in zip(lines, gone) if not g]


def article_bounds(lines: list[Line]) -> tuple[int, int]:
    """First line of the article and the one after its last, by the sums of neighbouring lines."""
    weights = np.array([line.weight for line in lines])
    if not weights.any():
        weights = np.array([len(line.text) for line in lines])
    sums = np.convolve(weights, np.ones(WINDOW_LINES, int))[WINDOW_LINES // 2 :][: len(lines)]
    high = np.flatnonzero(sums >= min(SURGE, sums.max() / 4))
    # Each stretch from a surge to a dive, by the lines that make them.
    stretches = []
    for s in np.split(high, np.flatnonzero(np.diff(high) > 1) + 1):
        first, last = max(0, s[0] - 1), max(0, s[-1] - 1)
        stretches.append((first + int(weights[first : s[0] + 2].argmax()), last + int(weights[last : s[-1] + 2].argmax()) + 1))
    main = max(stretches, key=lambda s: weights[s[0] : s[1]].sum())
    # Parts of the article may stand apart; notices and comments are less dense.
    dense = weights[main[0] : main[1]].mean() / 2
    own = {line.container for line in lines[main[0] : main[1]]}
    parts = [s for s in stretches if weights[s[0] : s[1]].mean() >= dense or lines[s[0]].container in own]
    start, end = min(s[0] for s in parts), max(s[1] for s in parts)
    # Titles and short paragraphs beside the bounds are of the article if they are in the same container.
    while start and lines[start - 1].container == lines[start].container:
        start -= 1
    # So are lists that follow, unless they are links.
    while end < len(lines) and (lines[end].container == lines[end - 1].container or lines[end].within & LISTS and 2 * lines[end].weight > len(lines[end].text)):
        end += 1
    return start, end


def main_text(page: str) -> str:
    """Text between the surge and the dive of a page's lines, one line per block."""
    lines, doubts = read_lines(page)
    weighed = np.array([line.weight for line in lines])
    for d in doubts:
        if not d.holds_article:
            weighed[d.start : d.end] = 0
    for name in ("article", "main"):
        inside = [name in line.within for line in lines]
        if any(inside) and sum(line.weight for line, i in zip(lines, inside) if i) >= ARTICLE_SHARE * weighed.sum():
            before = np.concatenate([[0], np.cumsum(inside)])
            lines = [line for line, i in zip(lines, inside) if i]
            doubts = [Doubt(int(before[d.start]), int(before[d.end]), d.holds_article) for d in doubts if before[d.start] < before[d.end]]
            break
    lines = without_doubtful(lines, doubts)
    if not lines:
        return ""
    start, end = article_bounds(lines)
    return "\n".join(line.text for line in lines[start:end])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page, without menus, adverts, forms, comments and the like.

    Returns one row per input row: ``page_id`` and ``url`` (as given; null and repeated ones too) and
    ``text``: one line per block, character references decoded, white space as single spaces.
    A null or empty page, and one without an article, has an empty text. Elements left open
    and markup cut off at the end of a page are allowed. Other columns are not read.
    """
    given = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return given.mapInArrow(_extract, f"page_id {given.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages, and its length in characters."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
