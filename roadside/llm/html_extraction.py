"""Main text of web pages, by rules over their text blocks.

A first pass decides blocks by where they stand, how many of their words are
stop words, how long they are and how much of them is links.  A second pass
gives short undecided blocks the label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words of running text in English, French, German and Spanish.  They
# tell running text from lists only on pages in these languages.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it for was on with as be by this are at from or an not have you they
    de la le et les des en un du une que est pour qui dans au par sur ne se pas plus
    der die und den von zu das mit sich auf für ist im dem nicht ein eine auch es
    el y los del las por con no su para al lo como más pero sus
    """.split()
)

# Elements that never hold main text, with all they contain.
SKIPPED = "script|style|noscript|template|svg|annotation|annotation-xml|iframe|object|canvas|select|textarea|button|title"

# Elements around main text that hold something else.
BOILERPLATE_TAGS = frozenset(["nav", "footer", "aside", "form", "menu", "dialog", "fieldset"])

# Names in class, id and role attributes that mark such parts.  All words of a
# name must fit: "site-header" is a header, "has-sidebar" is no sidebar.
_PART = (
    r"(?:nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|widgets?|"
    r"ads?|advert(?:isement|s)?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|comments?|disqus|"
    r"reply|replies|respond|complementary|contentinfo|search|pagination|pager)"
)
# Names that mark such parts only outside the main text, which may have a legal
# section of its own.
_OUTER_PART = r"(?:tags?(?![_-]+\d)|copyright|legal|disclaimer)"
_NEUTRAL = (
    r"(?:site|page|main|top|bottom|primary|secondary|global|area|list|items?|box|bar|block|section|container|wrapper|"
    r"wrap|inner|outer|group|slot|unit|form|links?|buttons?|icons?|media|posts?|articles?|stories|text|title|\d+)"
)
_WORD_END = r"(?![^\s_-])"


def _names(part: str) -> re.Pattern:
    return re.compile(
        rf"(?<!\S)(?:{_NEUTRAL}[_-]+)*+{part}{_WORD_END}"
        rf"(?:[_-]+(?:{part}|{_NEUTRAL}){_WORD_END})*+(?!\S)", re.IGNORECASE
    )


BOILERPLATE_NAMES = _names(_PART)
OUTER_BOILERPLATE_NAMES = _names(f"(?:{_PART}|{_OUTER_PART})")

MAIN_TAGS = frozenset(["article", "main"])

# Elements within a line of text; all others begin a new block.
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr
    math semantics mi mn mo ms mtext mspace mrow mstyle mfrac msqrt mroot msup msub msubsup mover munder munderover
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Open elements that an opening block element closes.
IMPLIED_END = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"])

LONG_BLOCK = 12
MANY_STOP_WORDS = 0.2
FEW_STOP_WORDS = 0.05
MANY_LINKS = 0.4

# Letters of other scripts than Latin, and those written without spaces, of
# which about two make a word.
_OTHER_LETTERS = re.compile(r"[^\W\d_\u0000-\u024f\u1e00-\u1eff]")
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")

# A tag ends before the next "<", so that unclosed quotes cost no second look
# at the rest of the page.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^<\"]*\"|'[^<']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?:svg|math)(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<({SKIPPED})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-z][^\s/<>]*)({_ATTRIBUTES})>|<(/?)([a-z][^\s/<>]*)([^<>]*)>|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# What is around a block.  Main text may begin again within WRAPPED, not within
# BOILERPLATE.
BOILERPLATE, WRAPPED, UNKNOWN, MAIN = -2, -1, 0, 1


class Block(NamedTuple):
    text: str
    link_share: float
    place: int
    region: int


def _place(tag: str, attributes: str, around: int, main_before: bool) -> int:
    """Whether an element holds main text, given what is around it and whether
    the page had an article or main element before.

    A part that is named like boilerplate, or a form, may be wrapped around
    the whole page: an article or main element in it is main text, unless the
    part follows main text, as comments do.
    """
    if around == BOILERPLATE:
        return BOILERPLATE
    given = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    if given.get("hidden", "false").lower() != "false" or _NOT_SHOWN.search(given.get("style", "")):
        return BOILERPLATE
    wrapped = BOILERPLATE if main_before else WRAPPED
    if tag in BOILERPLATE_TAGS:
        return wrapped if tag in ("form", "fieldset") else BOILERPLATE
    if tag == "header" and around != MAIN:
        return wrapped
    if tag not in ("html", "head", "body"):
        names = BOILERPLATE_NAMES if around == MAIN else OUTER_BOILERPLATE_NAMES
        if any(names.search(given.get(name, "")) for name in ("class", "id", "role")):
            return wrapped
    return MAIN if tag in MAIN_TAGS else around


def blocks(page: str) -> list[Block]:
    """The page's text blocks, in order, with character references decoded and
    white space collapsed."""
    found: list[Block] = []
    open_: list[tuple[str, int, int]] = [("", UNKNOWN, 0)]
    pieces: list[str] = []
    linked: list[str] = []
    in_link, main_before, regions, at = False, False, 0, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            links = " ".join(html.unescape("".join(linked)).split())
            found.append(Block(text, len(links) / len(text), *open_[-1][1:]))
        pieces.clear()
        linked.clear()

    def take(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text)

    for token in _TOKEN.finditer(page):
        take(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing = bool(token[2] or token[5])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                take(" ")
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if open_[-1][0] in IMPLIED_END or (tag == "li" and open_[-1][0] == "li"):
            open_.pop()
        if tag in VOID:
            continue
        _, around, region = open_[-1]
        place = _place(tag, token[4] or token[7] or "", around, main_before)
        main_before = main_before or place == MAIN
        if place != around:
            regions += 1
            region = regions
        open_.append((tag, place, region))
    take(page[at:])
    flush()
    return found


def _decide(found: list[Block]) -> list[int]:
    """First pass: MAIN, BOILERPLATE, or UNKNOWN for a short block.

    Stop words decide long blocks outside main elements.  Where most of their
    words are in blocks with few of them, or a block is in another script, the
    language is not one of theirs, and long blocks with few links are main text.
    """
    labels, shares = [], {}
    known = other = 0
    for i, block in enumerate(found):
        labels.append(UNKNOWN)
        if block.place in (BOILERPLATE, WRAPPED) or (block.place != MAIN and block.link_share > MANY_LINKS):
            labels[i] = BOILERPLATE
            continue
        words = block.text.lower().split()
        length = len(words)
        if not block.text.isascii():
            length += len(_UNSPACED.findall(block.text)) // 2
        if length < LONG_BLOCK:
            continue
        share = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
        if block.place == MAIN or share >= MANY_STOP_WORDS:
            labels[i] = MAIN
        elif 2 * len(_OTHER_LETTERS.findall(block.text)) > sum(map(str.isalpha, block.text)):
            labels[i] = MAIN
            continue
        else:
            shares[i] = share
        if share >= MANY_STOP_WORDS:
            known += length
        else:
            other += length
    for i, share in shares.items():
        if other > known:
            labels[i] = MAIN
        elif share < FEW_STOP_WORDS:
            labels[i] = BOILERPLATE
    return labels


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks, joined by line breaks.

    Undecided blocks take the label of the nearest decided block in the same
    part of the page, main text on a tie.  Where a part has no decided block,
    they are main text only inside an article or main element.  A null or
    empty page, or one without main text, gives ''.
    """
    found = blocks(page or "")
    first = _decide(found)
    labels = list(first)
    distance = [len(found) + 1] * len(found)
    for order in (range(len(found)), reversed(range(len(found)))):
        near: dict[int, int] = {}
        for i in order:
            region = found[i].region
            if first[i] != UNKNOWN:
                near[region] = i
            elif region in near:
                away = abs(i - near[region])
                if away < distance[i] or (away == distance[i] and first[near[region]] == MAIN):
                    distance[i], labels[i] = away, first[near[region]]
    return "\n".join(
        block.text
        for block, label in zip(found, labels)
        if label == MAIN or (label == UNKNOWN and block.place == MAIN)
    )


def extract(page: Column) -> Column:
    """:func:`main_text` of an HTML column."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(page)
