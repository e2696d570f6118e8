"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text at block-level tags. The first pass decides
blocks by their place (menus, notices and the like), link density, length and
stop-word density. Short or unclear blocks then inherit the label of the
nearest decided blocks around them.

Class names are evidence, not a verdict: if all running text of a page lies in
elements named like a menu or notice, the names of those that hold a headline
do not count.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import map_slices, read

#: Common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to in is that it for was on are as with be at by this from or an
der die und das den von zu ist mit ein eine nicht auf für im des dem auch als
le la les de des et un une est que qui dans pour pas sur du au en par avec
el los las del y que en una por con para es no se su al lo como""".split())
#: Tags that end a block.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead title tr ul""".split())
#: Tags whose blocks are never main text.
OUTSIDE_TAGS = frozenset("head title nav header footer aside form menu dialog button select option fieldset".split())
#: Words in a class, id or role that mark such a place.
OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies copyright disclaimer discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice
notices popup promo related replies reply respond share sidebar signup social sponsored subscribe toolbar widget""".split())
#: Beside one of these in a compound name, such a word tells of a layout ("no-sidebar"), not of the place itself.
LAYOUT_WORDS = frozenset("no not has with without hide".split())
#: A header named with one of these is the headline of the text.
TEXT_NAMES = frozenset("article content entry post story".split())
MAIN_TAGS = frozenset({"article", "main"})
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

MAX_LINK_SHARE = 0.5
LONG_CHARS = 70
MIN_STOP_SHARE = 0.1

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<svg\b(?>[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?>[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[a-zA-Z/!?][^>]*(?:>|\Z)"""
    r"""|(?P<text>[^<]+|<)""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_HREF = re.compile(r"""\bhref\s*=""", re.I)
_SENTENCE_END = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f\u0964\u061f]["'\u201d\u00bb)]*\Z""")
_WORD = re.compile(r"[^\W\d_]+")


class Mark:
    """An element named like a menu, notice or the like, and whether it holds a headline or main element."""

    def __init__(self, around: Mark | None):
        self.around = around
        self.titled = False

    def add_title(self) -> None:
        mark = self
        while mark and not mark.titled:
            mark.titled = True
            mark = mark.around


class Block(NamedTuple):
    text: str
    linked: int
    outside: bool
    mark: Mark | None
    main: int


def _named_outside(attrs: str) -> bool:
    """Whether a class, id or role names a place outside the text."""
    for found in _NAMED.finditer(attrs):
        for name in "".join(found.groups("")).lower().split():
            words = set(_NAME.findall(name))
            places = words & OUTSIDE_NAMES
            if words & TEXT_NAMES:
                places.discard("header")
            if places and not words & LAYOUT_WORDS:
                return True
    return False


def blocks(html: str) -> list[Block]:
    """Blocks of text with the characters that are links, and their place: outside the text by tag or name, and in which main element."""
    found, texts, linked = [], [], 0
    stack: list[tuple[str, bool, Mark | None, int]] = []
    unclosed: Counter[str] = Counter()  # tags in the stack by name
    outside, mark, main, mains = False, None, 0, 0
    link: int | None = None  # elements open around the current link

    def end():
        nonlocal texts, linked
        if texts and (text := " ".join("".join(texts).split())):
            found.append(Block(text, linked, outside, mark, main))
        texts, linked = [], 0

    for token in _TOKEN.finditer(html):
        if (text := token["text"]) is not None:
            text = unescape(text)
            texts.append(text)
            linked += len(text.strip()) if link is not None else 0
        elif (tag := token["tag"]) is not None:
            tag = tag.lower()
            if tag == "br":
                texts.append(" ")
            elif tag == "a":
                link = None if token["close"] or not _HREF.search(token["attrs"]) else len(stack)
            if tag in BLOCK_TAGS:
                end()
            if tag in VOID_TAGS or tag in ("a", "p", "li") and not (token["attrs"] or token["close"]):
                continue
            if not token["close"]:
                stack.append((tag, outside, mark, main))
                unclosed[tag] += 1
                if tag in MAIN_TAGS:
                    mains += 1
                    main = mains
                if mark and (tag == "h1" or tag in MAIN_TAGS):
                    mark.add_title()
                outside = outside or tag in OUTSIDE_TAGS and not (tag == "header" and main)
                if token["attrs"] and tag not in ("html", "body", *MAIN_TAGS) and _named_outside(token["attrs"]):
                    mark = Mark(mark)
            elif unclosed[tag]:
                if tag not in BLOCK_TAGS and (outside or mark):
                    end()
                while True:
                    opened, outside, mark, main = stack.pop()
                    unclosed[opened] -= 1
                    if opened == tag:
                        break
                if link is not None and len(stack) < link:  # a link never closed ends with the element around it
                    link = None
    end()
    return found


def running_text(found: list[Block]) -> list[bool]:
    """Which blocks are long, with few links and the density of stop words that sentences have.

    If no block of the page has it, its language is none of the known ones; then the end of a sentence stands in.
    """
    candidates = [len(b.text) >= LONG_CHARS and b.linked <= MAX_LINK_SHARE * len(b.text) for b in found]
    dense = []
    for block, candidate in zip(found, candidates, strict=True):
        words = _WORD.findall(block.text.lower()) if candidate else []
        dense.append(bool(words) and sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words))
    if any(dense):
        return dense
    return [candidate and bool(_SENTENCE_END.search(b.text)) for b, candidate in zip(found, candidates, strict=True)]


def first_labels(found: list[Block]) -> list[bool | None]:
    """Whether each block is main text; None if that cannot be told from its place, links, length and stop words."""
    running = running_text(found)
    names_count = any(text and not b.outside and not b.mark for b, text in zip(found, running, strict=True))
    result = []
    for block, text in zip(found, running, strict=True):
        named = block.mark and (names_count or not block.mark.titled)
        if block.outside or named or block.linked > MAX_LINK_SHARE * len(block.text):
            result.append(False)
        elif text:
            result.append(True)
        else:
            result.append(None if len(block.text) < LONG_CHARS or block.main else False)
    return result


def labels(found: list[Block]) -> list[bool]:
    """Main text or not: undecided blocks follow the nearest decided one, in a main element only those there.

    Of two at one distance, text wins in a main element and loses elsewhere.
    """
    first = first_labels(found)
    before, after = [None] * len(found), [None] * len(found)
    for near, order in ((before, range(len(found))), (after, reversed(range(len(found))))):
        last = None
        for i in order:
            if first[i] is not None and not ((found[i].outside or found[i].mark) and found[i].main):
                last = i
            near[i] = last
    result = []
    for i, block in enumerate(found):
        label = first[i]
        if label is None:
            around = [j for j in (before[i], after[i]) if j is not None and (not block.main or found[j].main == block.main)]
            around.sort(key=lambda j: (abs(i - j), first[j] != bool(block.main)))
            label = first[around[0]] if around else True
        result.append(label)
    return result


def main_text(html: str) -> str:
    found = blocks(html)
    return "\n".join(b.text for b, keep in zip(found, labels(found), strict=True) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages``; null html gives an empty text."""
    return map_slices(
        pages.select(F.col("page_id").cast("long"), "url", "html"),
        lambda: lambda ids, urls, html: (ids, urls, [main_text(h) if h else "" for h in html]),
        "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
