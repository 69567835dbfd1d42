"""Main text of web pages, found by removing what a site repeats on its pages.

1. Every block outside the article is hashed with all it holds, and the hashes are counted
   per host.
2. A block that recurs on other pages of the host is part of the site's template and is
   deleted. On a page with a marked article nothing else is kept anyway.
3. Elements whose tag or class says that they hold menus, adverts, forms and the like go
   as well, as a host with few pages shows too little of its template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import materialize

# A subtree recurs if at least this many different pages of a host have it.
RECURRING_PAGES = 5

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text: their tags don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold main text.
ASIDE = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
# Classes, ids and roles of such elements, as whole names.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus "
    "footer legal masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets "
    "ad-banner ad-container ad-slot adsbygoogle comment-list comments-area cookie-banner cookie-consent cookie-notice left-sidebar "
    "main-menu main-nav main-navigation nav-bar nav-links nav-menu page-footer post-navigation related-posts right-sidebar search-form "
    "share-buttons side-bar sidebar-left sidebar-right site-footer site-header site-navigation social-links social-share widget-area".split()
)
# Parts of such names that tell as much, unless the name says that something has or lacks them.
ASIDE_PARTS = frozenset("ad ads advert adverts advertisement comment comments cookie cookies disqus newsletter promo sponsor sponsored subscribe".split())
ABOUT_OTHERS = ("has-", "with-", "no-", "without-")
MAIN = frozenset(["article", "main"])
MAIN_NAMES = frozenset("main main-content maincontent content-main".split())


@dataclass
class Element:
    """An element of a page with its texts and elements in order, the names that its classes,
    id and role give it, and whether it is main text or aside from it."""

    name: str
    parent: Element | None = None
    names: frozenset[str] = frozenset()
    main: bool = False
    aside: bool = False
    parts: list = field(default_factory=list)


def parse(page: str | None) -> Element:
    """The tree of a page; elements left open end with their parent, or with the page."""
    page = page or ""
    root = Element("")
    stack, at = [root], 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            stack[-1].parts.append(page[at : m.start()])
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
            elif name not in INLINE:
                stack[-1].parts.append(None)
        elif name in VOID:
            stack[-1].parts.append("" if name in INLINE else None)
        else:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1].name == name:
                stack.pop()
            names = " ".join("".join(x) for x in NAMED.findall(m["attributes"])).lower().replace("_", "-").split() if m["attributes"] else []
            element = Element(name, stack[-1], frozenset(names))
            stack[-1].parts.append(element)
            stack.append(element)
    rest = page[at:]
    stack[-1].parts.append(rest)
    _mark(root)
    return root


def _named_aside(names: frozenset[str]) -> bool:
    return any(n in ASIDE_NAMES or not (n.startswith(ABOUT_OTHERS) or ASIDE_PARTS.isdisjoint(n.split("-"))) for n in names)


def _mark(root: Element) -> None:
    """Tell main elements and those aside by their tags and names.

    Names don't put the page, its body or an article aside, nor what holds the article: the
    `main` element or the page's only `article`. Several articles may be teasers or comments,
    which the names of the element around them tell.
    """
    elements = list(_walk(root))[1:]
    articles, inside = [], set()
    for e in elements:
        if id(e.parent) in inside or e.name == "article":
            if id(e.parent) not in inside:
                articles.append(e)
            inside.add(id(e))
    holders = set()
    for e in [e for e in elements if e.name == "main"] or (articles if len(articles) == 1 else []):
        while e.parent and id(e.parent) not in holders:
            e = e.parent
            holders.add(id(e))
    for e in elements:
        named = not (e.name in MAIN or e.name in ("html", "body") or id(e) in holders) and _named_aside(e.names)
        e.aside = e.parent.aside or e.name in ASIDE or named or (e.name == "header" and not e.parent.main)
        e.main = not e.aside and (e.name in MAIN or not MAIN_NAMES.isdisjoint(e.names) or e.parent.main)


def _walk(element: Element) -> Iterator[Element]:
    waiting = [element]
    while waiting:
        element = waiting.pop()
        yield element
        waiting += [p for p in reversed(element.parts) if isinstance(p, Element)]


def _hashes_of(elements: list[Element]) -> dict[int, int]:
    """Hash of each element's name and all it holds, by the element's `id()`."""
    hashes: dict[int, int] = {}
    for e in reversed(elements):  # children come after their parents
        inside = [hashes[id(p)] if isinstance(p, Element) else " ".join((p or "").split()) for p in e.parts]
        hashes[id(e)] = xxhash.xxh3_64_intdigest(f"{e.name}{inside}".encode("utf-8", "surrogatepass")) >> 1
    return hashes


def subtree_hashes(root: Element) -> tuple[int, bool, set[int]]:
    """Hash of the page, whether it has a marked article, and the hashes of the blocks that
    may belong to a template: all that neither are, hold nor are inside the article.

    An element inside a line of text stays or goes with its block.
    """
    elements = list(_walk(root))
    hashes = _hashes_of(elements)
    holds_main = set()
    for e in reversed(elements):
        if e.main or id(e) in holds_main:
            holds_main |= {id(e), id(e.parent)}
    blocks = {hashes[id(e)] for e in elements[1:] if not (e.aside or id(e) in holds_main or e.name in INLINE or e.name in ("html", "body"))}
    return hashes[id(root)], bool(holds_main), blocks


def main_text(root: Element, repeated: frozenset[int] = frozenset()) -> str:
    """Text of the article, or of the whole page if no element is marked as one, without
    elements that are aside and blocks whose hash is in `repeated`.

    Character references are decoded, white space becomes single spaces, and blocks are
    joined in page order by one space.
    """
    elements = list(_walk(root))
    has_main = any(e.main for e in elements)
    hashes = _hashes_of(elements) if repeated and not has_main else {}
    out: list[str] = []
    waiting: list = [root]
    while waiting:
        part = waiting.pop()
        if part is None:
            out.append(" ")
        elif isinstance(part, str):
            out.append(html.unescape(part))
        elif not part.aside and (part.name in INLINE or hashes.get(id(part)) not in repeated):
            inside = [p for p in part.parts if isinstance(p, Element) or part.main or not has_main]
            end = [] if part.name in INLINE else [None]
            waiting += [*end, *reversed(inside), *end]
        elif part.name not in INLINE:
            out.append(" ")  # the text before a deleted block ends there
    return " ".join("".join(out).split())


def _hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page, text in zip(batch["host"], batch["page"], batch["html"], strict=True):
            content, marked, blocks = subtree_hashes(parse(text))
            rows += [(host, page, content, marked, block) for block in blocks]
        yield pd.DataFrame(rows, columns=["host", "page", "content", "marked", "subtree"])


def repeated_subtrees(pages: DataFrame, min_pages: int = RECURRING_PAGES) -> DataFrame:
    """What each page without a marked article shares with others of its host → host, page,
    repeated (hashes of blocks).

    `pages` holds host, html and `page`, a hash of html. A block is repeated if at least
    `min_pages` pages of different content have it; copies of a whole page count once.
    """
    schema = "host string, page bigint, content bigint, marked boolean, subtree bigint"
    found = materialize(pages.mapInPandas(_hashes, schema), "page-blocks")
    counted = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count()
    template = counted.filter(F.col("count") >= min_pages).select("host", "subtree")
    own = found.filter("NOT marked").select("host", "page", "subtree").join(template, ["host", "subtree"])
    return own.groupBy("host", "page").agg(F.collect_set("subtree").alias("repeated"))


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(parse(page), frozenset(() if hashes is None else hashes)) for page, hashes in zip(batch["html"], batch["repeated"], strict=True)]
        yield batch.drop(columns=["html", "repeated"]).assign(text=texts)


def extract_main_text(
    pages: DataFrame, min_pages: int = RECURRING_PAGES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page → id, url, `text`, `n_chars`, one row per input row.

    A null page is empty and has the text ''. Pages without a host in their url share one
    nameless host. Other columns are not read or returned.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][^:/]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    rows = rows.withColumn("page", F.xxhash64("html"))
    repeated = materialize(repeated_subtrees(rows.select("host", "page", "html"), min_pages), "repeated-blocks")
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(repeated, ["host", "page"], "left").select("id", "url", "html", "repeated").mapInPandas(_texts, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
