"""Main text of web pages by the container paths that the pages of a host agree on.

Each page scores its containers by the text outside links that they hold; if its article and
main elements hold most of that text, only theirs counts. The paths of the best containers,
written as tags with their classes and without numbers, are counted per host in Spark. Every
page of a host then gives the text in its winning path, unless its own container is an article
or holds text that this path lacks.

Menus, notices, adverts and the like are left out by element and by class name. A class name
never removes the part that holds most of the page's text. Elements within a line are text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.shared import free_name, stored, table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*\Z""",
    re.DOTALL,
)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr br".split()
)
RAW = frozenset("script style textarea title noscript iframe template svg math select object canvas audio video".split())
#: Elements that don't belong to an article; a header does if it is within one.
ASIDE = frozenset("head header nav footer aside menu dialog button".split())
COMMENTS = frozenset("comment comments disqus replies respond".split())
HEADERS = frozenset("header banner masthead".split())
#: Words that name such a part in class, id or role.
ASIDE_WORDS = COMMENTS | HEADERS | frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs complementary consent contentinfo cookie cookies"
    " footer menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion"
    " related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may follow them, as in "sidebar-left", and words before them that only tell a state or name an article's own header.
PARTS = frozenset(
    "area articles bar body block bottom box buttons column container content form icons inner item items left links list"
    " message outer panel posts region right section signup slot stories text top unit wrap wrapper".split()
)
STATES = frozenset("has with without no is".split())
OWN = frozenset("article content entry page post story".split())
#: An element of the key closes an open one of the value.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
LISTS = frozenset("ul ol dl table article section div main body".split())
CONTAINERS = frozenset("html body main article section form div td".split())
NAMES = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")


@dataclass
class Block:
    """Text between two block borders: the path of its containers, the text, its letters within links, and the asides around it."""

    path: tuple[str, ...]
    text: str
    linked: int
    asides: tuple[int, ...] = ()

    @property
    def unlinked(self) -> int:
        return max(len(self.text) - self.linked, 0)

    def within(self, *tags: str) -> bool:
        return any(step.split(".")[0] in tags for step in self.path)


@lru_cache(maxsize=4096)
def named(attributes: str) -> tuple[frozenset[str], tuple[str, ...]]:
    """What an element's class, id and role name: the parts beside an article, and all words in order."""
    names = [one for group in CLASSES.findall(attributes) for one in "".join(group).split()]
    words = {word for one in names for word in re.findall("[a-z]+", one.lower())}
    return frozenset(filter(None, map(aside_word, names))), tuple(sorted(words))


def aside_word(name: str) -> str | None:
    """The word by which a class name, id or role names a part beside the article, if it does."""
    words = [word.lower() for word in NAMES.findall(name)]
    while len(words) > 1 and words[-1] in PARTS:
        words.pop()
    if not words or words[-1] not in ASIDE_WORDS or words[0] in STATES or (words[0] in OWN and words[-1] in HEADERS):
        return None
    return words[-1]


def without_asides(found: list[Block], asides: list[str]) -> list[Block]:
    """``found`` without the blocks in ``asides``, each given as "comments", "element" or "name".

    A part that only its name (or a form element) marks stays if it holds most of the page's
    text outside links, and all of its articles or titles; without those, at least three blocks.
    The same holds for a part named after comments, if it holds a title.
    """
    titled = {at for block in found if block.within("h1") for at in block.asides if asides[at] == "comments"}
    page = [block for block in found if all(asides[at] == "name" or at in titled for at in block.asides)]
    landmarks = [block for block in page if block.within("article", "main")] or [block for block in page if block.within("h1")]
    total, kept = unlinked(page), set()
    for aside in {at for block in page for at in block.asides}:
        inside = [block for block in page if aside in block.asides]
        whole = all(aside in block.asides for block in landmarks) if landmarks else sum(b.unlinked > b.linked for b in inside) >= 3
        if whole and 2 * unlinked(inside) > total:
            kept.add(aside)
    return [block for block in page if kept.issuperset(block.asides)]


def blocks(html: str) -> list[Block]:
    """The blocks of a page's body that aren't part of a menu, notice, advert and the like."""
    found: list[Block] = []
    asides: list[str] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # tag, step of the path, the asides it lies in
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(step for _, step, _ in stack), text, linked, stack[-1][2] if stack else ()))
        parts.clear()
        linked = 0

    while at < len(html):
        tag = MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        parts.append(text)
        linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        if name == "a":
            links = 0 if tag[1] else 1
        if not name or name in INLINE:
            continue
        if tag[1]:
            end_block()
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            continue
        end_block()
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == "p" or stack[depth][0] in CLOSES.get(name, ()):
                del stack[depth:]
            elif stack[depth][0] in LISTS:
                break
        marks, words = named(tag[3]) if tag[3] else (frozenset(), ())
        if name in ("html", "body", "article", "main"):
            marks = frozenset()
        headed = any(open_tag in ("article", "main") for open_tag, _, _ in stack)
        around = stack[-1][2] if stack else ()
        element = name in ASIDE and not (name == "header" and headed)
        if element or name == "form" or (marks - HEADERS if headed else marks):
            around = (*around, len(asides))
            asides.append("element" if element else "comments" if marks & COMMENTS else "name")
        stack.append((name, ".".join([name, *words]), around))
    end_block()
    return without_asides(found, asides)


def unlinked(page: list[Block], path: tuple[str, ...] = ()) -> int:
    """How many letters outside links the blocks within ``path`` have."""
    return sum(block.unlinked for block in page if block.path[: len(path)] == path)


def best_container(page: list[Block]) -> tuple[str, ...]:
    """The path of the container with the highest score: it holds the page's titles, leads and all sections.

    The score is the text outside links. Among equals an article or main element comes first,
    then the container with the least text in links, then the innermost one. If no container
    holds all the text that counts, the page itself is the container: an empty path.
    """
    articles = [block.within("article", "main") for block in page]
    only = 2 * sum(block.unlinked for block, inside in zip(page, articles, strict=True) if inside) > unlinked(page)
    scores: dict[tuple[str, ...], tuple[int, bool, int]] = {}
    whole = 0
    for block, inside in zip(page, articles, strict=True):
        counted = block.unlinked if inside or not only else 0
        whole += counted
        for depth, step in enumerate(block.path, 1):
            tag = step.split(".")[0]
            if tag in CONTAINERS:
                text, _, links = scores.get(block.path[:depth], (0, False, 0))
                scores[block.path[:depth]] = (text + counted, tag in ("article", "main"), links - block.linked)
    best = max(scores, key=lambda path: (*scores[path], len(path), path), default=())
    return best if best and scores[best][0] == whole else ()


def main_text(page: list[Block], path: tuple[str, ...]) -> str:
    """The blocks within ``path``, one per line.

    The page's own best container replaces it if that is an article or main element, or holds a block that ``path`` lacks.
    """
    own = best_container(page)
    marked = own and own[-1].split(".")[0] in ("article", "main")
    if marked or not any(path) or any(b.path[: len(own)] == own and b.path[: len(path)] != path for b in page):
        path = own
    return "\n".join(block.text for block in page if block.path[: len(path)] == path)


def host(url: Column) -> Column:
    """The host that a URL names, in lower case; an empty text if it names none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


@F.arrow_udf(T.StringType())
def container(htmls: pa.Array) -> pa.Array:
    return pa.array([">".join(best_container(blocks(html.as_py() or ""))) or None for html in htmls], pa.string())


@F.arrow_udf(T.StringType())
def text_in(htmls: pa.Array, paths: pa.Array) -> pa.Array:
    pairs = zip(htmls, paths, strict=True)
    return pa.array([main_text(blocks(h.as_py() or ""), tuple((p.as_py() or "").split(">"))) for h, p in pairs], pa.string())


def extract(pages: DataFrame, name: str = "main_text") -> DataFrame:
    """Add the main text of pages with ``url`` and ``html`` as ``name``, in place of a column of that name if there is one.

    A page without any text, or without html, gets an empty one; pages without a host in their
    URL vote together. The votes of a host are counted before they meet, so a host may own any
    share of the pages.
    """
    site, path = free_name(pages, "site"), free_name(pages, "path")
    votes = pages.select(host(F.col("url")).alias("host"), container("html").alias("path"))
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    # A filter on the path would run the extraction twice, so the largest one skips pages without a container.
    winner = F.max(F.when(F.col("path").isNotNull(), F.struct("votes", "path")))
    winners = stored(counted.groupBy("host").agg(winner.alias("winner")), "host-paths")
    winning = winners.select(F.col("host").alias(site), F.col("winner.path").alias(path))
    joined = pages.join(winning, host(pages["url"]) == F.col(site), "left")
    return joined.withColumn(name, text_in("html", path)).drop(site, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
