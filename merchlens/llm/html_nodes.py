"""Block-level nodes of an HTML page and the features they are judged by."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import log1p

#: Elements whose whole content is never text of the page.
SKIPPED = "script|style|noscript|template|title|textarea|select|button|iframe|svg"
#: Everything up to the end of a tag.  A quote opens a value only after "="; no part is tried twice, so long tags take linear time.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>|<({SKIPPED})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>|([^<]+|<)",
    re.S | re.I,
)
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset form nav header footer aside menu dialog center hr".split()
)
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: An opening tag on the left ends an open element on the right.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"},
}
SPACE = re.compile(r"\s+")

#: Page furniture and main text by tag, and by words that class, id and role attributes start with.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
TEXT_TAGS = frozenset("article main".split())
FURNITURE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?(?![a-z])|advert|banner|bread|byline|comment|consent|contentinfo|cookie|copyright|disqus|foot|gdpr|head(?:er|ing-bar)"
    r"|login|masthead|menu|modal|nav|newsletter|notice|notif|pagination|pager|popup|promo|recommend|related|repl(?:y|ies)|search|share|side"
    r"|sign|skip|social|sponsor|subscri|tags?(?![a-z])|toolbar|widget)"
)
TEXT_WORDS = re.compile(r"(?<![a-z])(?:article|body|content|entry|main|post|prose|story|text)(?![a-z])")
#: Words by which an element within a block is an advert, and so a node of its own.
ADVERT_WORDS = re.compile(r"(?<![a-z])(?:ads?(?![a-z])|advert|promo|sponsor)")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

FEATURES = (
    "furniture", "text", "furniture_above", "text_above", "depth", "size", "link_share", "density",
    "siblings", "alike", "place", "neighbours", "kind", "stops", "offset",
)
KINDS = {"p": 1, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "li": 3, "td": 4, "tr": 4, "table": 4, "ul": 5, "ol": 5}


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "size", "links", "tags", "stops", "at", "end", "inline")

    def __init__(self, tag: str, attrs: str, parent: Node | None, at: int):
        self.tag, self.attrs, self.parent, self.at, self.end = tag, attrs, parent, at, at
        self.children: list[Node] = []
        self.size = self.links = self.stops = 0
        self.tags = 1
        self.inline = 0  # open tags of its name, if it is an element within a block


def _names(attrs: str) -> str:
    return " ".join(NAMES.findall(attrs)).lower() if attrs else ""


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Nodes in page order (parents first), and text runs as (number of their node, raw text).

    A new run with an empty text marks where a block ends inside its node.
    Text that lies directly in the body, up to the next block, is a node without a tag.
    So is an advert within a block, with its tag.  A tag that never ends, and all behind it, is no text.
    """
    end = html.rfind(">") + 1
    html = html[:end] + re.split(r"<(?=[a-zA-Z/!?])", html[end:], maxsplit=1)[0]
    nodes = [Node("html", "", None, 0)]
    numbers = {id(nodes[0]): 0}
    runs: list[tuple[int, str]] = []
    here, links, at = nodes[0], 0, 0
    for match in TOKEN.finditer(html):
        closing, tag, attrs, text = match.group(2, 3, 4, 5)
        if text is not None:
            if here is nodes[0] and not text.isspace():
                here = Node("", "", here, at)
                here.parent.children.append(here)
                numbers[id(here)] = len(nodes)
                nodes.append(here)
            runs.append((numbers[id(here)], text))
            size = len(text) if not text.isspace() else 0
            at += size
            here.size += size
            here.links += size if links else 0
            here.stops += text.count(".") + text.count(",")
        elif tag is not None:
            tag = tag.lower()
            if tag not in BLOCKS:
                here.tags += 1
                if tag == "a":
                    links = 0 if closing else 1
                elif tag == "br":
                    runs.append((numbers[id(here)], " "))
                if here.inline and here.tag == tag:
                    here.inline += -1 if closing else 1
                    here = here if here.inline else here.parent
                elif not closing and tag not in VOID and ADVERT_WORDS.search(_names(attrs)):
                    here = Node(tag, attrs, here, at)
                    here.inline = 1
                    here.parent.children.append(here)
                    numbers[id(here)] = len(nodes)
                    nodes.append(here)
                continue
            runs.append((-1, ""))
            links = 0
            block = here
            while block.inline:
                block = block.parent
            if not block.tag:
                here = block.parent
            if closing:
                open_ = here
                while open_ is not None and open_.tag != tag:
                    open_ = open_.parent
                if open_ is not None and open_.parent is not None:
                    here = open_.parent
                continue
            if tag in ("html", "body"):
                continue
            if block.tag == "p":  # no block can lie in a paragraph
                here = block.parent
            elif block.tag in ENDS.get(tag, ()):
                here = block
            while here.tag in ENDS.get(tag, ()):
                here = here.parent
            node = Node(tag, attrs, here, at)
            here.children.append(node)
            numbers[id(node)] = len(nodes)
            nodes.append(node)
            if tag not in VOID:
                here = node
    for node in reversed(nodes):
        node.end = max(node.end, node.at + node.size)
        if node.parent is not None:
            up = node.parent
            up.size += node.size
            up.links += node.links
            up.tags += node.tags
            up.stops += node.stops
    return nodes, runs


def node_features(nodes: list[Node]) -> list[tuple[float, ...]]:
    """A row of FEATURES for every node but the root."""
    above = {id(nodes[0]): (0, 0, 0)}
    total = max(nodes[0].size, 1)
    ranks: dict[int, int] = {}
    tags = {id(node): Counter(child.tag for child in node.children) for node in nodes if node.children}
    for node in nodes:
        for rank, child in enumerate(node.children):
            ranks[id(child)] = rank
    rows = []
    for node in nodes[1:]:
        names = _names(node.attrs)
        furniture = 2 * (node.tag in FURNITURE_TAGS) + bool(names and FURNITURE_WORDS.search(names))
        text = 2 * (node.tag in TEXT_TAGS) + bool(names and TEXT_WORDS.search(names))
        up_furniture, up_text, depth = above[id(node.parent)]
        above[id(node)] = (max(up_furniture, furniture), max(up_text, text), depth + 1)
        family, rank = node.parent.children, ranks[id(node)]
        near = [family[k].size for k in (rank - 1, rank + 1) if 0 <= k < len(family)]
        rows.append((
            furniture, text, up_furniture, up_text, depth, log1p(node.size), node.links / max(node.size, 1),
            log1p(node.size / node.tags), len(family), tags[id(node.parent)][node.tag] / len(family),
            rank / len(family), log1p(sum(near)), KINDS.get(node.tag, 0), 100 * node.stops / max(node.size, 1), node.at / total,
        ))
    return rows


def block_texts(runs: list[tuple[int, str]], kept: list[bool]) -> str:
    """The kept nodes' text: white space in a block is one space, blocks stand on lines of their own."""
    blocks, parts = [], []
    for number, text in [*runs, (-1, "")]:
        if number < 0 and parts:
            block = SPACE.sub(" ", unescape("".join(parts))).strip()
            if block:
                blocks.append(block)
            parts = []
        if number >= 0 and kept[number]:
            parts.append(text)
    return "\n".join(blocks)
