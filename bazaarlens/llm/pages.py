"""The article text of web pages, without what belongs to the site.

Pages of one host come from templates.  Blocks of text that occur equally often
on the same pages form an equivalence class, told by a fingerprint of their
occurrences.  The class on all pages is the host's frame; those on some of its
pages, such as a section's own parts, nest in what the wider ones leave.  What no
class holds, the slots, is the page's own content.  Menus, adverts and the like
also differ from page to page, so slots are left out if their elements are named
as such.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.plans.storage import new_run_folder, write_table

#: Different pages that must share a block for it to come from a template.
LEAST_PAGES = 3

#: Elements without end tags, elements whose content is not markup, and elements
#: that stand within a line of text.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)

#: Elements, roles, and words in class names and ids, of parts that are not the article.
OTHER_PARTS = frozenset("nav footer aside form button select dialog menu".split())
OTHER_ROLES = frozenset("navigation banner complementary contentinfo search alert dialog form".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb"
    " breadcrumbs masthead footer sidebar aside widget notice notices cookie cookies consent alert popup modal"
    " newsletter subscribe signup login search share social related recommended pagination copyright".split()
)
HEADERS = frozenset(["header"])
COMMENTS = frozenset("comment comments disqus opinions reactions replies respond responses talkback".split())

#: Words that class names of such parts are made up with, as in "share-buttons".
PART_WORDS = frozenset(
    "area bar block box button buttons container content form icons inner item items link links list posts"
    " reader readers section thread user users widget wrap wrapper".split()
)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_other_part(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the article.

    In an article, ids are often made from headings, and class names may speak of
    its subject.  There a class name counts if it has no other words than those of
    site parts, and an id only if it names the comments.
    """
    if tag in OTHER_PARTS or (tag == "header" and not in_article):
        return True
    words: set[str] = set()
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values)
        if name.lower() == "role" and value.lower() in OTHER_ROLES and tag not in ("html", "body", "main", "article"):
            return True
        for part in value.split():
            found = {word.lower() for word in _WORD.findall(part)}
            if in_article and tag != "article":
                if name.lower() == "id":
                    found = found if tag == "div" and part.lower() in COMMENTS else set()
                elif not found <= OTHER_WORDS | COMMENTS | PART_WORDS:
                    found = set()
            words |= found
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return not COMMENTS.isdisjoint(words)
    return not words.isdisjoint(OTHER_WORDS | COMMENTS | (frozenset() if in_article else HEADERS))


class Place(NamedTuple):
    """Where a block of text stands."""

    path: int  # a hash of the elements around it
    headline: bool
    article: int  # the article or main element that holds it, counted from 1; 0 for none
    element: bool  # whether it has an element of its own there


class Open(NamedTuple):
    """An element whose end is still to come."""

    tag: str
    left_out: bool
    place: Place


def read_blocks(html: str | None) -> list[tuple[Place, str, bool]]:
    """The page's blocks of text in order: where each stands, its text, and whether an article holds it.

    Parts that are named as something else than the article are left out.
    """
    blocks: list[tuple[Place, str, bool]] = []
    top = Open("", False, Place(0, False, 0, True))
    stack: list[Open] = [top]
    waiting: Counter[str] = Counter()  # open elements by tag
    line: list[str] = []
    html = html or ""
    at = articles = 0

    def finish() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            place = stack[-1].place
            blocks.append((place, text, place.article > 0))
        line.clear()

    while at < len(html):
        found = _TAG.search(html, at)
        if not stack[-1].left_out:
            line.append(html[at : found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        elif tag == "br":
            line.append(" ")
        if end:
            closed = None
            while waiting[tag] and closed != tag:
                closed = stack.pop().tag
                waiting[closed] -= 1
        elif tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in EMPTY and not attributes.endswith("/"):
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1].tag == tag:
                waiting[stack.pop().tag] -= 1
            _, out, place = stack[-1]
            if tag not in INLINE:
                begins = tag in ("article", "main")
                articles += begins and not place.article
                place = Place(
                    crc32(f"/{tag}".encode(), place.path),
                    place.headline or tag == "h1",
                    place.article or articles * begins,
                    not begins,
                )
            stack.append(Open(tag, out or _is_other_part(tag, attributes, place.article > 0), place))
            waiting[tag] += 1
    finish()
    return blocks


class Block(NamedTuple):
    """A block of text: hashes of its place on the host, without and with its text, the text, and its :class:`Place`."""

    frame: int
    token: int
    text: str
    headline: bool
    article: int
    element: bool


#: The columns that hold the fields of a page's blocks.
PARTS = {"frames": "long", "tokens": "long", "texts": "string", "headlines": "boolean", "articles": "int", "elements": "boolean"}


def _read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every page with the fields of its blocks, see :class:`Block`."""
    for batch in batches:
        pages = [read_blocks(html) for html in batch.pop("html")]
        frames = [f"{host}\n{place.path}" for host, blocks in zip(batch["host"], pages) for place, *_ in blocks]
        texts = [text for blocks in pages for _, text, _ in blocks]
        ends = np.cumsum([len(blocks) for blocks in pages])

        def hashed(keys: list[str]) -> list[np.ndarray]:
            hashes = hash_array(np.array(keys, object), categorize=False).view(np.int64)
            return [hashes[end - len(blocks) : end] for end, blocks in zip(ends, pages)]

        yield batch.assign(
            frames=hashed(frames),
            tokens=hashed([f"{frame}={text}" for frame, text in zip(frames, texts)]),
            texts=[[text for _, text, _ in blocks] for blocks in pages],
            headlines=[[place.headline for place, *_ in blocks] for blocks in pages],
            articles=[[place.article for place, *_ in blocks] for blocks in pages],
            elements=[[place.element for place, *_ in blocks] for blocks in pages],
        )


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def own_blocks(blocks: list[Block], shared: list[tuple[int, int, int]], host_pages: int) -> list[Block]:
    """The blocks that hold the page's article.

    ``shared`` has the page's tokens and frames that other pages have too, each with
    its number of pages and the fingerprint of its occurrences.  A class on fewer
    than half of the host's pages is a template's only if it has several texts, no
    headline, and less of the page than what it surrounds; otherwise it is a phrase
    that recurs, or an article with more than one address.  In article elements, text
    belongs to the template only if at least half of the pages with text in that place
    have it.
    """
    pages = {token: on_pages for token, on_pages, _ in shared}
    classes: dict[tuple[int, int], set[int]] = {}
    for token, on_pages, vector in shared:
        classes.setdefault((on_pages, vector), set()).add(token)
    for (on_pages, _), tokens in sorted(classes.items(), reverse=True):
        held, rest = [], []
        for block in blocks:
            recurs = block.token in tokens and (not block.article or 2 * on_pages >= pages.get(block.frame, 0))
            (held if recurs else rest).append(block)
        if on_pages == host_pages:
            nested = True
        elif 2 * on_pages >= host_pages:
            nested = bool(rest)
        else:
            several = len({block.text for block in held}) > 1
            nested = several and not any(block.headline for block in held) and _size(held) < _size(rest)
        if nested:
            blocks = rest
    # Several article elements that hold less than what is around them are teasers, and
    # one whose text has no element of its own is a quote.  Otherwise the article is there.
    inside = [block for block in blocks if block.article]
    real = len({block.article for block in inside}) == 1 and any(block.element for block in inside)
    return inside if real or 2 * _size(inside) >= _size(blocks) else blocks


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for *fields, shared, host_pages in zip(*(batch[c] for c in [*PARTS, "shared", "host_pages"])):
            known = [] if shared is None else [(s["token"], s["on_pages"], s["vector"]) for s in shared]
            own = own_blocks([Block(*f) for f in zip(*fields)], known, 0 if pd.isna(host_pages) else int(host_pages))
            texts.append("\n".join(block.text for block in own))
        yield batch[["page_id", "url"]].assign(text=texts)


def extract_articles(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every whole page.

    Returns one row per input row: ``page_id``, ``url`` and ``text``, the
    article's blocks in page order with a line break between them.  White space
    within a block is one space, and character references are decoded.  Text
    that templates of the host repeat is left out, in articles too, and so are
    parts that are named as something else.  If the page has one ``article`` or
    ``main`` element with paragraphs, or several with most of the text, only their
    text counts.  Pages that are null
    or empty, or hold no article text, get an empty text, and say nothing about
    templates.  Pages without a usable URL share no template.
    """
    folder = new_run_folder(pages.sparkSession, "articles")
    host = F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.col(html_col).cast("string").alias("html"),
    )
    # Copies of a page on one host are the same page.
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    ids = f"page_id {types['page_id']}, url {types['url']}"
    blocks = ", ".join(["host string, page long", *(f"{name} array<{kind}>" for name, kind in PARTS.items())])
    tokens = (
        pages.where("host <> ''")
        .select("host", "page", "html")
        .mapInPandas(_read_pages, blocks)
        .where(F.size("tokens") > 0)
        # The host itself stands for the page body, which all its pages have.
        .withColumn("host", F.xxhash64("host"))
        .select("host", "page", F.explode(F.concat("tokens", F.array_distinct("frames"), F.array("host"))).alias("token"))
        .groupBy("host", "page", "token")
        .agg(F.count("*").alias("n"))
    )
    tokens = write_table(tokens, f"{folder}/tokens")
    # Tokens with one fingerprint occur equally often on the same pages.
    vectors = tokens.groupBy("token").agg(
        F.count("*").alias("on_pages"),
        F.sum(F.xxhash64("page", "n") % (1 << 40)).alias("vector"),
    )
    repeated = write_table(vectors.where(F.col("on_pages") >= LEAST_PAGES), f"{folder}/repeated")
    shared = (
        tokens.join(repeated, "token")
        .groupBy("page")
        .agg(
            F.collect_list(F.struct("token", "on_pages", "vector")).alias("shared"),
            F.max(F.when(F.col("token") == F.col("host"), F.col("on_pages"))).alias("host_pages"),
        )
    )
    return (
        pages.mapInPandas(_read_pages, f"{ids}, {blocks}")
        .join(write_table(shared, f"{folder}/shared"), "page", "left")
        .select("page_id", "url", *PARTS, "shared", "host_pages")
        .mapInPandas(_extract, f"{ids}, text string")
    )
