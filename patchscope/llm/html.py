"""Main text of web pages: the stretch of words and tags with the highest sum of scores."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a tag costs, in words, if it never stands in main text.
TAG_COST = 6.0
#: Before any sighting, half of a tag's uses are taken to be in main text; this counts as so many sightings.
PRIOR = 5.0

#: What follows a tag's name. An open quote or tag runs to the end of the page, so nothing is ever read twice.
_REST = r"""(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|iframe|svg|title)\b{_REST}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_REST})(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Elements that hold running text, whose tags cost nothing until pages tell otherwise.
TEXTUAL = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 br hr ul ol li dl dt dd blockquote pre figure figcaption "
                             "table caption thead tbody tfoot tr td th".split())
#: Elements that are no part of an article.
ASIDE = frozenset("head nav footer aside form button select dialog menu header".split())
#: Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
ASIDE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer contentinfo sidebar complementary notice notices "
    "banner cookie cookies consent alert ad ads advert adverts advertisement advertising sponsor sponsored promo promotion form "
    "newsletter subscribe signup login search comment comments reply replies respond disqus share sharing social related "
    "recommended pagination pager popup modal toolbar".split())
#: Words behind the one that says what a thing is: a "comment-list" holds comments, but a "form-factor" is no form.
HOLDERS = frozenset("area bar block bottom box center container content group inner item items left link links list main outer "
                    "panel right section text title top widget wrap wrapper".split())
#: Words before the last one that turn it round: "no-sidebar" is no sidebar.
NEGATIONS = frozenset("no has with without".split())
ARTICLE = frozenset("article main".split())
#: Start tags that end an open paragraph, list item, table cell or option.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}


class Piece(NamedTuple):
    """A run of text, or a tag (with its name and a slash before it at the end of an element)."""

    tag: str
    text: str


class Span(NamedTuple):
    start: int
    stop: int
    tag: str


def _is_aside(name: str, attributes: str) -> bool:
    if name in ("html", "body"):
        return False
    for value in NAMES.findall(attributes):
        for label in "".join(value).lower().split():
            words = [w for w in re.split(r"[^a-z]+", label) if w]
            while len(words) > 1 and words[-1] in HOLDERS:
                words.pop()
            if words and words[-1] in ASIDE_WORDS and not NEGATIONS & set(words[:-1]):
                return True
    return name in ASIDE


def parse(page: str) -> tuple[list[Piece], list[Span], list[Span]]:
    """A page's pieces, and the spans of its articles and of what is no part of them.

    An element without an end tag ends with the one that holds it. An aside that
    holds an article is none, nor is a ``header`` inside of one.
    """
    pieces: list[Piece] = []
    open_: list[tuple[str, int, bool]] = []
    names: Counter = Counter()  # of open elements
    articles: list[Span] = []
    asides: list[Span] = []

    def close(count: int) -> None:
        while len(open_) > count:
            name, start, aside = open_.pop()
            names[name] -= 1
            if aside:
                asides.append(Span(start, len(pieces), name))
            elif name in ARTICLE:
                articles.append(Span(start, len(pieces), name))

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(Piece("", page[at : found.start()]))
        at = found.end()
        slash, name, attributes = found.group(2), found.group(3), found.group(4)
        if not name:
            continue
        name = name.lower()
        if slash:
            pieces.append(Piece("/" + name, ""))
            if names[name]:
                start = len(open_) - 1
                while open_[start][0] != name:
                    start -= 1
                close(start)
            continue
        if open_ and open_[-1][0] in CLOSES.get(name, ()):
            close(len(open_) - 1)
        aside = _is_aside(name, attributes)
        pieces.append(Piece(name, ""))
        if name not in VOID and not attributes.endswith("/") if name != "p" else aside:
            open_.append((name, len(pieces) - 1, aside))
            names[name] += 1
    if at < len(page):
        pieces.append(Piece("", page[at:]))
    close(0)
    # Elements nest, so one lies inside another if it starts there.
    within = _covered(articles, len(pieces))
    first = sorted(a.start for a in articles)
    holds = lambda s: bisect_left(first, s.stop) > bisect_left(first, s.start)
    asides = [s for s in asides if not holds(s) and not (s.tag == "header" and within[s.start])]
    hidden = _covered(asides, len(pieces))
    return pieces, [a for a in articles if not hidden[a.start]], asides


def _covered(spans: list[Span], size: int) -> list[bool]:
    """Which of so many pieces lie in one of the spans."""
    steps = [0] * (size + 1)
    for span in spans:
        steps[span.start] += 1
        steps[span.stop] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


def _kept(pieces: list[Piece], asides: list[Span]) -> list[bool]:
    return [not hidden for hidden in _covered(asides, len(pieces))]


def tag_weight(tag: str, weights: dict[str, float]) -> float:
    return weights.get(tag, 0.0 if tag.lstrip("/") in TEXTUAL else -TAG_COST / 2)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The main text of a page: blocks joined by a space, white space inside them as one space.

    Words score 1 each and tags their weight (0 or less); the stretch with the
    highest sum is found in one scan. If it meets article elements, the text is
    theirs, each from its start to its end.
    """
    pieces, articles, asides = parse(page or "")
    kept = _kept(pieces, asides)
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    for i, piece in enumerate(pieces):
        if kept[i]:
            total += tag_weight(piece.tag, weights) if piece.tag else len(piece.text.split())
            if total > best[0]:
                best = (total, start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    _, start, stop = best
    met = [a for a in articles if a.start < stop and start < a.stop]
    inside = _covered(met or [Span(start, stop, "")], len(pieces))
    parts = [html.unescape(p.text) if not p.tag else "" if p.tag.lstrip("/") in INLINE else " "
             for p, k, i in zip(pieces, kept, inside) if k and i]
    return " ".join("".join(parts).split())


def tag_weights(pages: DataFrame) -> dict[str, float]:
    """What each tag scores, learned from pages whose author marked the main text.

    These are all pages with an ``article`` or ``main`` element. A tag scores 0 if it stands only
    inside of such elements, and ``-TAG_COST`` if it never does; asides don't
    count. Only tags that five pages have are learned, so that the result is
    bounded by the vocabulary of HTML.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, everywhere, seen = Counter(), Counter(), Counter()
            for page in batch.column(0).to_pylist():
                pieces, articles, asides = parse(page)
                if not articles:
                    continue
                tags = [p.tag if k else "" for p, k in zip(pieces, _kept(pieces, asides))]
                everywhere.update(tags)
                seen.update(set(tags))
                inside.update(t for t, i in zip(tags, _covered(articles, len(tags))) if i)
            names = [t for t in everywhere if t]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[t] for t in names], pa.int64()) for c in (inside, everywhere, seen))],
                ["tag", "inside", "everywhere", "seen"])

    counts = (pages.where("html is not null").select("html").mapInArrow(rows, "tag string, inside long, everywhere long, seen long").groupBy("tag")
              .agg(*(F.sum(c).alias(c) for c in ("inside", "everywhere", "seen"))).where("seen >= 5").collect())
    prior = {r.tag: tag_weight(r.tag, {}) / -TAG_COST * PRIOR for r in counts}  # sightings outside of main text
    return {r.tag: -TAG_COST * (r.everywhere - r.inside + prior[r.tag]) / (r.everywhere + PRIOR) for r in counts}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``, to ``page_id`` and ``url``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, and character references are decoded. A
    null html, or one without words, gives an empty text; so do pages that hold
    nothing else. An empty table gives an empty result; other columns are
    ignored.
    """
    weights = tag_weights(pages)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string")
