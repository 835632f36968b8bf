"""Main text of web pages as the maximum-scoring stretch of their tokens.

Words that a page marks as its article score 1. Other words score by how often words in the same kinds of elements belong
to the content of labelled pages, each tag among them costs a little, and one linear scan finds the stretch with the
highest sum: the content region. Scores choose the region only. Within it, nothing but known boilerplate elements, such
as menus and adverts, is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import byte_slices
from ledgerflow.llm.corpus import bounded_sample, fit_in_task, read_table

TRAIN_PAGES = 2_000
TAG_COST = 0.05  # so low that a word of which nothing is known outweighs the tags of its own list item or cell
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD_ENDS = re.compile("[-_]+")
CONTENT = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "nobr", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# A paragraph that was left open ends where one of these begins.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main",
          "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
# What may stand between an open list item and the next one of the same list.
IN_ITEM = INLINE | {"address", "div", "p"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements and classes, ids or roles that hold menus, notices, adverts, forms or comments, unless they wrap the content.
BOILERPLATE = {"head", "title", "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
BOILERPLATE_NAMES = {
    "ad", "alert", "alerts", "ad-banner", "ad-container", "ad-slot", "ads", "adsbygoogle", "advert", "advertisement", "adverts", "banner",
    "breadcrumb", "breadcrumbs", "comment", "comment-list", "comments", "comments-area", "consent", "contentinfo",
    "cookie", "cookie-banner", "cookie-consent", "cookie-notice", "cookies", "disqus", "disqus_thread", "footer",
    "main-menu", "main-navigation", "menu", "nav", "nav-menu", "navbar", "navigation", "newsletter", "newsletter-signup",
    "notice", "page-footer", "popup", "promo", "promotion", "related", "related-articles", "related-posts", "share",
    "share-buttons", "sharing", "sidebar", "signup", "site-footer", "site-header", "site-nav", "site-navigation",
    "social", "social-links", "social-share", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widget-area"}
# Compound names count by their first or last word, like cookie-bar and user-comments, but not has-sidebar.
BOILERPLATE_FIRST = {"ad", "ads", "advert", "comment", "comments", "consent", "cookie", "cookies", "newsletter", "sponsored"}
BOILERPLATE_LAST = {"ad", "ads", "advert", "adverts", "alert", "banner", "breadcrumbs", "comments", "menu", "nav", "navbar",
                    "navigation", "newsletter", "popup", "sidebar"}
ABOUT_LAYOUT = {"has", "hide", "no", "show", "with", "without"}
# Elements whose names say nothing about the text in them.
UNNAMED = {"html", "body"} | CONTENT | HEADINGS


class Element:
    """An element of a page, with what decides on the words in it."""

    __slots__ = ("name", "names", "parent", "words", "titled", "wraps", "content", "boilerplate", "kinds", "paragraph", "item")

    def __init__(self, name: str, names: frozenset[str] = frozenset(), parent: Element | None = None):
        self.name, self.names, self.parent = name, names, parent
        self.words = 0            # in it and in the elements inside, without menus and the like
        self.titled = name == "h1"  # is or holds the page's title
        self.wraps = self.content = self.boilerplate = False

        # Tag name and, after a dot, classes, ids and roles that no element around it has. Links and other inline elements
        # have none: their words belong to the line they stand in.
        self.kinds: list[str] = []
        # The paragraph and the list item that a new one would end.
        self.paragraph = self if name == "p" else parent.paragraph if parent and name in INLINE else None
        self.item = self if name == "li" else parent.item if parent and name in IN_ITEM else None


def names_boilerplate(names: frozenset[str]) -> bool:
    """Whether a class, id or role is one that menus, notices, adverts and the like have."""
    for name in names:
        first, *_, last = WORD_ENDS.split(name) * 2
        if name in BOILERPLATE_NAMES or first != last and first not in ABOUT_LAYOUT and (
                first in BOILERPLATE_FIRST or last in BOILERPLATE_LAST):
            return True
    return False


def read_page(html: str) -> list[tuple[str, str | None, Element]]:
    """(tag or "", text or None, innermost open element) in page order.

    Comments, scripts and styles are skipped; a closing tag also closes what was left open inside; a tag that the
    page's end cuts off is dropped. Time is linear in the length of the page, however many tags stay open.
    """
    elements = [Element("")]
    opened, counts, listed, at = elements[:], Counter(), [("", "", elements[0])], 0

    def add_text(text: str) -> None:
        opened[-1].words += len(text.split())
        listed.append(("", text, opened[-1]))

    def close(last: str | Element) -> None:
        while True:
            element = opened.pop()
            counts[element.name] -= 1
            if last in (element, element.name):
                break

    for match in MARKUP.finditer(html):
        if match.start() > at:
            add_text(html[at:match.start()])
        at, name = match.end(), (match[3] or "").lower()
        if not name:
            continue
        if match[2]:
            if counts[name]:
                close(name)
        elif name not in VOID and not match[4].endswith("/"):
            ended = opened[-1].item if name == "li" else opened[-1].paragraph if name in BLOCKS else None
            if ended:
                close(ended)
            names = frozenset(w for m in NAMED.findall(match[4]) for w in "".join(m).lower().split()) if match[4] else frozenset()
            opened.append(Element(name, names, opened[-1]))
            elements.append(opened[-1])
            counts[name] += 1
        listed.append((name, None, opened[-1]))
    if at < len(html):
        add_text(html[at:])
    settle(elements)
    return listed


def settle(elements: list[Element]) -> None:
    """Tell content and boilerplate apart where marks and names do; outer elements come first.

    An element around the main content is no boilerplate, whatever its name. The main content is what the largest
    article or main element holds, with others at least half as large. In pages without one, a form or named element
    wraps it that holds more than half of the words and is a form or has the title.
    """
    for element in reversed(elements[1:]):
        if element.name not in BOILERPLATE or element.name == "form":
            element.parent.words += element.words
        element.parent.titled |= element.titled
    marked = [element for element in elements if element.name in CONTENT]
    least = max((element.words for element in marked), default=0) / 2
    for element in [e for e in marked if e.words >= least] + [e for e in elements if e.name == "body"]:
        while element and not element.wraps:
            element.wraps, element = True, element.parent
    for element in elements[1:]:
        around, name = element.parent, element.name
        element.content = around.content or name in CONTENT
        named = name == "form" or name not in UNNAMED and names_boilerplate(element.names)
        if not marked and named and (name == "form" or element.titled and name not in BOILERPLATE):
            element.wraps |= 2 * element.words > elements[0].words
        element.boilerplate = around.boilerplate or not element.wraps and (
            named or name in BOILERPLATE or name == "header" and not element.content)
    path, around = elements[:1], Counter()
    for element in elements[1:]:
        while path[-1] is not element.parent:
            around.subtract(path.pop().kinds)
        if element.name not in INLINE:
            own = {element.name, *(f".{name}" for name in element.names)}
            element.kinds = sorted(kind for kind in own if not around[kind])
        around.update(element.kinds)
        path.append(element)


def fit_weights(pages: list[str]) -> dict[str, float]:
    """How much more likely than elsewhere a word belongs to the content, by kind of element around it, as log-odds.

    Pages that mark their content with an article or main element are the labels; others teach nothing. Nor do menus,
    adverts and other known boilerplate: links and lists that occur in them are no worse for it elsewhere.
    """
    inside, outside, total = Counter(), Counter(), Counter()
    for html in pages:
        words: dict[Element, Counter] = {}  # of the content and of the rest, by element in page order
        for _, text, element in read_page(html):
            own = words.setdefault(element, Counter())
            if text and not element.boilerplate:
                own[element.content] += len(text.split())
        if any(element.content for element in words):
            for element in reversed(list(words)):  # inner elements first: their words are also those of the outer ones
                own = words[element]
                for kind in set(element.kinds) - UNNAMED:
                    inside[kind] += own[True]
                    outside[kind] += own[False]
                if element.parent:
                    words.setdefault(element.parent, Counter()).update(own)
                else:
                    total.update(own)
    share = (total[True] + 1) / (total[True] + total[False] + 2)
    usual = log(share / (1 - share))
    return {k: max(-4.0, min(4.0, log((inside[k] + share) / (outside[k] + 1 - share)) - usual)) for k in inside | outside}


def word_scores(elements: Iterable[Element], weights: dict[str, float]) -> dict[Element, float]:
    """Score of one word by its element: 0 in boilerplate, 1 in marked content, else by all kinds around it together.

    Elements come in page order, outer ones first.
    """
    sums, scores = {None: 0.5}, {}
    for element in elements:
        if element not in sums:
            sums[element] = sums[element.parent] + sum(weights.get(kind, 0.0) for kind in element.kinds)
            scores[element] = 0.0 if element.boilerplate else 1.0 if element.content else max(-1.0, min(1.0, sums[element]))
    return scores


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text of the content region, or of the whole page if no word scores above zero; boilerplate is left out."""
    page, listed = read_page(html), []
    scores = word_scores((element for _, _, element in page), weights)
    best, best_span, total, start = 0.0, (0, None), 0.0, 0
    for n, (tag, text, element) in enumerate(page):
        listed.append((tag, None if element.boilerplate else text))
        if total <= 0:
            total, start = 0.0, n
        if text:
            total += scores[element] * len(text.split())
        elif not (element.boilerplate or element.content or tag in INLINE):
            total -= TAG_COST
        if total > best:
            best, best_span = total, (start, n + 1)
    parts = [text if text is not None else "" if tag in INLINE else " " for tag, text in listed[slice(*best_span)]]
    return " ".join(unescape("".join(parts)).split())


def _fit_pages(rows: pa.Table) -> dict[str, float]:
    return fit_weights([html or "" for html in rows["html"].to_pylist()])


def fit_content_weights(pages: DataFrame, max_pages: int = TRAIN_PAGES) -> dict[str, float]:
    """Fit on at most about ``max_pages`` pages."""
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    return fit_in_task(sample.select("html"), _fit_pages) or {}


def extractor(spark: SparkSession, weights: dict[str, float]):
    """A column function: the main text of an html page. Null pages count as empty."""
    shared = spark.sparkContext.broadcast(weights)

    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(html, shared.value) for part in byte_slices(batch) for html in part.to_pylist()],
                           pa.string())

    return F.arrow_udf(extract, T.StringType()).asNondeterministic()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars. Repeated rows are extracted each."""
    pages = read_table(spark, data_dir, "pages")
    extract = extractor(spark, fit_content_weights(pages))
    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
