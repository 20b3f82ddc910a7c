"""Main text of web pages, without the templates of their sites.

A site repeats its menus, footers, notices and boxes on many pages. Every
container element is hashed with all it holds, the hashes are counted per
host over different pages and articles, and what recurs is deleted. Page parts
that say by tag, class or role that they aren't the article go too, which
covers hosts with few pages. If an ``article`` or ``main`` remains, the text is taken from there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stage

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*>?|[^<]+|<", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose text is a block of its own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
          "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul"}
#: Elements that a template can consist of. Paragraphs and headings that recur are an article's own.
CONTAINERS = {"aside", "div", "dl", "footer", "form", "header", "nav", "ol", "section", "table", "ul"}
#: Elements that never belong to the article.
OUTSIDE = {"aside", "button", "footer", "form", "head", "nav", "select"}
#: Whole names in a class, id or role that mark menus, notices, adverts and reader comments. Names like ``content-sidebar-wrap`` or ``tag-search`` aren't among them.
MARKS = re.compile(r"(?:(?:article|blog|bottom|email|entry|global|main|mobile|page|post|primary|reader|secondary|site|top|user|widget)[_-]+)*"
                   r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|menu|modal|nav|navbar|"
                   r"navigation|newsletter|notice|popup|promo|promotion|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe)"
                   r"(?:[_-]+(?:area|articles?|banner|bar|block|box|buttons?|consent|container|form|icons?|inner|items?|links?|list|menu|modal|notice|popup|posts?|"
                   r"section|signup|stories|thread|widget|wrap|wrapper|[0-9]+))*", re.I)
#: Marked names whose elements hold articles that aren't the page's own.
OF_OTHERS = re.compile("comment|disqus|related|replies", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


@dataclass(eq=False)
class Element:
    tag: str
    first: int
    outside: bool
    marks: list[str] = field(default_factory=list)
    parent: Element | None = None
    parts: list[bytes] = field(default_factory=list)
    last: int = 0
    digest: int = 0


def parse(html: str | None) -> tuple[list[tuple[int, str]], list[Element]]:
    """Text pieces with the number of their block, and the elements with the range of pieces they hold."""
    pieces: list[tuple[int, str]] = []
    done: list[Element] = []
    open_: list[Element] = []
    tags: Counter[str] = Counter()
    block = 0

    def close() -> None:
        e = open_.pop()
        tags[e.tag] -= 1
        e.last = len(pieces)
        e.digest = xxhash.xxh64_intdigest(b"\x00".join([e.tag.encode(), *e.parts])) - (1 << 63)
        done.append(e)
        if open_:
            open_[-1].parts.append(e.digest.to_bytes(8, "big", signed=True))

    for m in TOKEN.finditer(html or ""):
        raw, ending, tag, attributes = m.groups()
        if tag is None:
            text = m.group()
            if raw is None and (not text.startswith("<") or text == "<"):
                pieces.append((block, text))
                if open_:
                    open_[-1].parts.append(text.encode("utf-8", "replace"))
            continue
        tag = tag.lower()
        block += tag in BLOCKS
        if ending:
            if tags[tag]:
                while open_[-1].tag != tag:
                    close()
                close()
        elif tag == "br":
            pieces.append((block, " "))
        elif tag not in VOID:
            if tag in BLOCKS and tags["p"]:
                while open_[-1].tag != "p":
                    close()
                close()
            if tag in {"li", "td", "th", "tr", "dt", "dd"} and open_ and open_[-1].tag == tag:
                close()
            found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
            names = " ".join(found.get(k, "") for k in ("class", "id", "role")).split() if tag not in {"html", "body", "main", "article"} else []
            inside = tags["article"] or tags["main"]
            hidden = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower()
            open_.append(Element(tag, len(pieces), hidden or tag in OUTSIDE or (tag == "header" and not inside), [n for n in names if MARKS.fullmatch(n)],
                                 open_[-1] if open_ else None))
            tags[tag] += 1
    while open_:
        close()
    _leave_out_marked(pieces, done)
    return pieces, done


def _within(elements: list[Element], test: Callable[[Element], object]) -> set[Element]:
    """Elements that lie in one that passes the test. ``elements`` has every element after those in it."""
    found: set[Element] = set()
    for e in reversed(elements):
        if e.parent and (e.parent in found or test(e.parent)):
            found.add(e)
    return found


def _covered(size: int, elements: Iterable[Element]) -> list[bool]:
    """Which pieces lie in any of the elements."""
    depth = [0] * (size + 1)
    for e in elements:
        depth[e.first] += 1
        depth[e.last] -= 1
    return [d > 0 for d in accumulate(depth[:size])]


def _leave_out_marked(pieces: list[tuple[int, str]], elements: list[Element]) -> None:
    """Put marked elements outside the article, but none that holds the page's ``main`` or its article.

    If every article lies in a marked element, they are the page's own if they hold more text than the unmarked rest.
    """
    marked = [e for e in elements if e.marks]
    if not marked:
        return
    hidden = _within(elements, lambda a: a.outside)
    own = [e for e in elements if e.tag in {"article", "main"} and e.last > e.first and not e.outside and e not in hidden]
    mains = {e for e in own if e.tag == "main"}
    in_main, of_others = _within(elements, mains.__contains__), _within(elements, lambda a: any(OF_OTHERS.search(n) for n in a.marks))
    articles = [e for e in own if e.tag == "article" and (not mains or e in in_main) and e not in of_others]
    holders: set[Element] = set()

    def hold(inner: Iterable[Element]) -> None:
        for e in inner:
            while (e := e.parent) and e not in holders:
                holders.add(e)

    hold(mains)
    in_marked = _within(elements, lambda a: a.marks and a not in holders)
    if articles and all(e in in_marked for e in articles):
        size = [len(text.strip()) for _, text in pieces]
        upto = list(accumulate(size, initial=0))
        gone = _covered(len(pieces), (e for e in elements if e.outside or (e.marks and e not in holders)))
        if sum(upto[e.last] - upto[e.first] for e in articles) > sum(n for n, g in zip(size, gone, strict=True) if not g):
            hold(articles)
    for e in marked:
        e.outside |= e not in holders


def main_text(html: str | None, templates: set[int]) -> str:
    """Article text without the subtrees in ``templates``: a line for each block, white space in it as one space."""
    pieces, elements = parse(html)
    left_out = {e for e in elements if e.outside or (e.digest in templates and e.tag in CONTAINERS)}
    keep = [not out for out in _covered(len(pieces), left_out)]
    inside = _covered(len(pieces), (e for e in elements if e.tag in {"article", "main"} and e not in left_out))
    if any(k and i for k, i in zip(keep, inside, strict=True)):
        keep = [k and i for k, i in zip(keep, inside, strict=True)]
    blocks: dict[int, list[str]] = {}
    for (block, text), kept in zip(pieces, keep, strict=True):
        if kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def evidence(html: str | None) -> tuple[int, set[tuple[int, int]]]:
    """A hash of the page's text, and for each container that may be a template its digest and what it was seen in.

    That is the page, or for containers inside an article the article, known
    by its longest block outside the container: an article republished with
    another date or advert stays the same one. A container with most of the
    page's article text is no template. On pages without an article, the
    paragraphs count as its text and the containers with paragraphs as inside.
    """
    pieces, elements = parse(html)
    page = _hash("".join(t for _, t in pieces))
    containers = [e for e in elements if e.tag in CONTAINERS and e.last > e.first]
    articles: list[Element] = []
    hidden = _within(elements, lambda a: a.outside)
    for e in reversed(elements):
        if e.tag in {"article", "main"} and e.last > e.first and not e.outside and e not in hidden and (not articles or e.last <= articles[-1].first):
            articles.append(e)
    body = [0] * len(pieces)
    for e in articles or [e for e in elements if e.tag == "p" and not e.outside]:
        body[e.first:e.last] = [len(t.strip()) for _, t in pieces[e.first:e.last]]
    upto = list(accumulate(body, initial=0))
    containers = [e for e in containers if 2 * (upto[e.last] - upto[e.first]) <= upto[-1]]
    seen_in = dict.fromkeys(containers, page)
    places = sorted((a.first, a.last) for a in articles) or [(0, len(pieces))]
    held: dict[tuple[int, int], list[Element]] = {}
    for e in containers:
        place = places[max(bisect_right(places, (e.first, len(pieces))) - 1, 0)]
        if place[0] <= e.first and e.last <= place[1] and (articles or upto[e.last] > upto[e.first]):
            held.setdefault(place, []).append(e)
    for first, last in places:
        inner = held.get((first, last))
        if inner:
            blocks: dict[int, list[str]] = {}
            for block, text in pieces[first:last]:
                blocks.setdefault(block, []).append(text)
            lines = {block: " ".join("".join(texts).split()) for block, texts in blocks.items()}
            longest = [(len(lines[block]), lines[block]) if size else (0, "") for (block, _), size in zip(pieces[first:last], body[first:last], strict=True)]
            before, after = list(accumulate(longest, max, initial=(0, ""))), list(accumulate(reversed(longest), max, initial=(0, "")))
            for e in inner:
                known_by = max(before[e.first - first], after[last - e.last])[1]
                seen_in[e] = _hash(known_by) if known_by else page
    return page, {(e.digest, where) for e, where in seen_in.items()}


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``key, host, subtree, page`` for each possible template on each page, see ``evidence``; and one row with ``whole`` set for the page itself."""
    for batch in batches:
        rows = []
        for key, host, html in zip(batch["key"], batch["host"], batch["html"], strict=True):
            page, found = evidence(html)
            rows += [(key, host, page, page, True), *((key, host, subtree, where, False) for subtree, where in found)]
        yield pd.DataFrame(rows, columns=["key", "host", "subtree", "page", "whole"])


def extract_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.01) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per row of ``page_id, url, html``.

    A subtree is a template of its host if at least ``min_pages`` different
    pages or articles have it, and ``min_share`` of the host's pages. Pages without a host share one. Null and empty
    pages, and pages without an article's text, give an empty text.
    """
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("key"))
    seen = stage(pages.select("key", F.coalesce(F.regexp_extract("url", HOST, 1), F.lit("")).alias("host"), "html")
                 .mapInPandas(_subtrees, "key long, host string, subtree long, page long, whole boolean"), "subtrees")
    counts = seen.select("whole", "host", "subtree", "page").distinct().groupBy("whole", "host", "subtree").agg(F.count("*").alias("pages"))
    often = stage(counts.where(~F.col("whole") & (F.col("pages") >= min_pages)).select("host", "subtree", "pages"), "recurring")
    hosts = counts.where("whole").groupBy("host").agg((F.count("*") * min_share).alias("enough")).where(F.col("enough") > min_pages)
    templates = stage(often.join(hosts, "host", "left").where(F.col("pages") >= F.coalesce("enough", F.lit(0))).select("host", "subtree"), "templates")
    of_page = stage(seen.where("not whole").select("key", "host", "subtree").join(templates, ["host", "subtree"]).groupBy("key").agg(F.collect_set("subtree").alias("templates")), "page-templates")

    @F.pandas_udf("string")
    def extracted(html: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set(t) if t is not None else set()) for h, t in zip(html, templates, strict=True)], dtype=object)

    return (pages.join(of_page, "key", "left").select("page_id", "url", extracted("html", "templates").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
