"""Main text of web pages by two passes over their blocks.

The first pass labels what is clear: blocks in menus, notices or other page
furniture and long blocks made of links are out; long ones with the stop words of
running text are in. In languages whose stop words aren't listed every long block
without many links is in. The second pass gives each short, undecided block the label
of the nearest decided one. Where a page marks its article, both look at the article's blocks only.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from tessera.llm.rows import with_result

#: A tag with its attributes; ``>`` in a quoted value doesn't end it. A comment or an unclosed one.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>(?:[^>"']+|"[^"]*"|'[^']*')*)>|[^>]*(?:>|$))""",
    re.S,
)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "textarea", "title"}
#: Elements that are page furniture, with all they hold.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "head", "menu", "datalist", "fieldset"}
MAIN = {"article", "main"}
#: Elements that start and end a block of text.
BLOCKS = set(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
#: Elements that never have an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end at the next of their kind when not closed.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = set(
    """ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo
    related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    contentinfo complementary dialog alert""".split()
)

#: Class names that start so tell what a page has beside the element, as in ``no-sidebar``.
ABOUT_OTHERS = ("no-", "has-", "with-", "without-")
#: Class names of whole layouts, which hold the content together with a sidebar.
LAYOUTS = set(
    """content-sidebar content-sidebar-wrap sidebar-content sidebar-content-wrap content-sidebar-sidebar
    sidebar-content-sidebar sidebar-sidebar-content""".split()
)
#: Class names of what is itself made of articles beside the main one: comments and related pages.
BESIDE = re.compile(r"(?:div-)?(?:comments?|disqus|related|repl(?:y|ies)|respond)(?![a-z]|-(?:open|closed|on|off)\b)")

#: The language that a page declares, and those whose stop words are listed.
LANGUAGE = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", re.I)
LISTED = {"en", "fr", "de", "es"}
#: Frequent words of running text in English, French, German and Spanish.
STOP_WORDS = set(
    """a all also an and are as at be been but by can for from had has have he her his if in is it its more not of on or
    she that the their there they this to was we were which who will with would you
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui
    sa se ses son sont sur un une vous
    als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist mit
    nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur
    al como con del el ella ellos era esta este fue ha han las lo los más mi muy no o para pero por sin sobre su sus también
    una y ya""".split()
)
#: Characters from which a block can be decided by itself.
LONG = 140
MIN_STOP_WORDS = 0.2
MAX_LINKS = 0.5


@dataclass
class Mark:
    """An element that is page furniture by its class, id or role, unless it turns out to hold the main text.

    What it holds has its mark or an inner one. An element around the main text is around all that lies
    outside of it too, so the innermost mark decides.
    """

    beside: bool  # in comments or related pages, which may be articles
    outer: Mark | None
    holds: bool = True

    def release(self) -> None:
        """The main text is in here: neither this nor what lies around it is furniture."""
        mark: Mark | None = self
        while mark and mark.holds:  # outside a released mark all are
            mark.holds = False
            mark = mark.outer


@dataclass
class Block:
    """A run of text between block tags."""

    main: bool
    fixed: bool
    mark: Mark | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links
    text: str = ""

    @property
    def furniture(self) -> bool:
        return self.fixed or self.mark is not None and self.mark.holds

    @property
    def many_links(self) -> bool:
        return self.linked > MAX_LINKS * len(self.text)


class Element(NamedTuple):
    """An open block element and what it passes on to the text it holds."""

    name: str
    main: bool
    fixed: bool  # page furniture by the name of an element
    mark: Mark | None


def furniture_mark(name: str, attributes: str, outer: Mark | None) -> Mark | None:
    """A new mark when an element's class, id or role has a word for page furniture, else the one around it."""
    if name in ("html", "body"):
        return outer
    names = [n for m in HINTS.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    own = [n for n in names if not n.startswith(ABOUT_OTHERS) and n not in LAYOUTS]
    if FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", " ".join(own))):
        return outer
    inside = outer is not None and outer.holds and outer.beside
    return Mark(inside or any(BESIDE.match(n) for n in own), outer)


def opened(name: str, attributes: str, above: Element, in_article: bool) -> Element:
    """The new element inside ``above``.

    Class words alone don't discard ``main`` or an article, nor what holds them. Articles
    in an article, and those among comments or related pages, are not the page's own.
    """
    main = above.main or name in MAIN
    fixed = above.fixed or name in FURNITURE or name == "header" and not main
    mark = furniture_mark(name, attributes, above.mark)
    if mark and not fixed:
        own_article = name == "article" and not in_article and not (mark.beside and mark.holds)
        if name == "main" or own_article:
            mark.release()
    return Element(name, main, fixed, mark)


def split_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, character references decoded, white space squeezed; none empty.

    Only block elements part blocks and can be furniture; what is marked up within a sentence stays in it.
    """
    blocks = [Block(False, False, None)]
    open_ = [Element("", False, False, None)]
    names: Counter[str] = Counter()  # open elements by name
    links = breaks = at = 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text) if links else 0

    def fresh() -> None:
        blocks.append(Block(*open_[-1][1:]))

    while m := MARKUP.search(html, at):
        add(html[at : m.start()])
        at, name = m.end(), (m[2] or "").lower()
        breaks = breaks + 1 if name == "br" else 0 if name or html[at : at + 1].strip() else breaks
        if not name:
            continue
        if name == "br":
            add(" ")
            if breaks == 2:
                fresh()
        elif name == "a":
            links = 0 if m[1] else 1
        elif name in UNSEEN and not m[1]:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in BLOCKS:
            continue
        elif m[1]:
            while names[name]:
                closed = open_.pop().name
                names[closed] -= 1
                if closed == name:
                    break
            fresh()
        elif name in VOID:
            fresh()
        else:
            if open_[-1].name in CLOSES.get(name, ()):
                names[open_.pop().name] -= 1
            open_.append(opened(name, m[3], open_[-1], names["article"] > 0))
            names[name] += 1
            fresh()
    add(html[at:])
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in blocks if b.text]


def stop_share(text: str) -> float:
    """The share of stop words among the words of ``text``."""
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def in_listed_language(html: str, blocks: list[Block]) -> bool:
    """Whether stop words can tell running text on this page.

    Its text decides, since many pages declare the language of their template; but a
    page that declares another language may share some stop words with the listed ones.
    """
    declared = LANGUAGE.search(html)
    if declared and declared[1].lower() not in LISTED:
        return False
    texts = [b.text for b in blocks if not b.furniture and not b.many_links]
    if any(len(t) >= LONG and stop_share(t) >= MIN_STOP_WORDS for t in texts):
        return True
    return stop_share(" ".join(texts)) >= (MIN_STOP_WORDS / 2 if declared else MIN_STOP_WORDS)


def first_pass(block: Block, listed: bool) -> bool | None:
    """True for main text, False for the rest, None when undecided. ``listed``: the page's stop words are known.

    Long blocks decide: running text has stop words, lists of links have many links. In an
    article only lists without running text are out; other long blocks follow their neighbours.
    """
    if block.furniture:
        return False
    if len(block.text) < LONG:
        return False if block.many_links and not block.main else None
    running = stop_share(block.text) >= MIN_STOP_WORDS if listed else not block.many_links
    if block.many_links:
        return None if block.main and running else False
    return True if running else None if block.main else False


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Each undecided label becomes that of the nearest decided one; between two as near, or without any, it is True."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    out, at = [], 0
    for i, label in enumerate(labels):
        while at < len(decided) and decided[at] < i:
            at += 1
        near = [(abs(i - j), not labels[j]) for j in decided[max(0, at - 1) : at + 1]]
        out.append(label if label is not None else not min(near)[1] if near else True)
    return out


def main_text(html: str) -> str:
    """The main text of a page, blocks parted by an empty line; empty when there is none.

    With an article or ``main`` on the page only its blocks count, and decide about each other.
    """
    blocks = split_blocks(html)
    listed = in_listed_language(html, blocks)
    own = [b for b in blocks if b.main and not b.furniture]
    labels = second_pass([first_pass(b, listed) for b in own or blocks])
    return "\n\n".join(b.text for b, good in zip(own or blocks, labels) if good)


def extract_text(df: DataFrame, html: str = "html", result: str = "main", keep_html: bool = True) -> DataFrame:
    """``df`` with a struct column ``result``: ``text``, the main text of each page, and its length ``n_chars``.

    A null or empty page has empty text.
    """

    def compute(pages: list[str]) -> list[list]:
        texts = [main_text(p) for p in pages]
        return [texts, [len(t) for t in texts]]

    return with_result(df, html, result, "text string, n_chars long", compute, keep_html)
