"""HTML pages as element trees with blocks of text.

The parser is forgiving: elements may be unclosed, crossed or unfinished. It takes time in
proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

#: Elements whose content is never text to read.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas video audio select textarea button".split())
#: Elements that are never part of the article.
ASIDE = frozenset("nav header footer aside menu dialog".split())
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like. Forms are marked as well.
#: A mark counts only if the element doesn't hold the page's content (see ``article_blocks``).
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split()
)
#: An element of the article kind is left out only for these words.
COMMENT_WORDS = frozenset("comment comments replies reply".split())
#: Elements nested deeper count as children of the one at this depth.
DEPTH = 100
#: Elements that flow within a line; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements whose content is not markup.
RAW = frozenset(("script", "style", "textarea", "title"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of these kinds, if no element of the second kind is between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: Blocks that end an open paragraph.
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
    "p pre section table ul".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>", re.S
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[a-z]+")
#: Names of an element's parts, as in "has-sidebar".
_PARTS = re.compile(r"\b(?:has|with|without|no)[-_][\w-]*")
_HEADING = re.compile("h[1-6]")


@dataclass(slots=True, eq=False)
class Node:
    """An element and what holds for everything in it: hidden, outside the article's text, the innermost marked
    element and the innermost article element around it. Both can be the element itself."""

    tag: str
    label: str
    hidden: bool = False
    aside: bool = False
    marked: Node | None = None
    article: Node | None = None
    parent: Node | None = None
    comments: bool = False
    children: list[Node] = field(default_factory=list)
    #: The element's place among the different children on each level, once the tree is outlined.
    place: tuple[int, ...] = ()


def _element(tag: str, attributes: str, parent: Node) -> Node:
    named = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    if _HEADING.fullmatch(tag):  # its id is made from its text
        named.pop("id", None)
    words = {w for name in named.values() for w in _WORD.findall(_PARTS.sub("", name))}
    if tag == "article":
        words &= COMMENT_WORDS
    elif tag in ("html", "body", "main"):
        words = set()
    elif parent.article:
        words.discard("header")
    aside = tag in ASIDE and not (tag == "header" and parent.article)
    # Numbers in class names tell elements of one page apart, not templates.
    label = ".".join([tag, *_WORD.findall(named.get("class", ""))])
    node = Node(tag, label, parent.hidden or tag in HIDDEN, parent.aside or aside, parent.marked, parent.article, parent)
    if tag == "form" or not ASIDE_WORDS.isdisjoint(words):
        node.marked, node.comments = node, not COMMENT_WORDS.isdisjoint(words)
    if tag == "article":
        node.article = node
    return node


def parse(source: str) -> tuple[Node, list[tuple[str, Node]]]:
    """The tree of a page, and its blocks of text in page order, each with the element around it.

    White space in a block is one space; character references are decoded. Text in
    hidden elements is left out.
    """
    root = Node("", "")
    path, blocks, parts, around = [root], [], [], root

    def close_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, around))
            parts.clear()

    def leave(depth: int) -> None:
        if any(node.tag not in INLINE for node in path[depth:]):
            close_block()
        del path[depth:]

    at, size = 0, len(source)
    while at < size:
        token = _TOKEN.search(source, at)
        stop = token.start() if token else size
        if stop > at and not path[-1].hidden:
            if not parts:
                around = path[-1]
            parts.append(source[at:stop])
        if not token:
            break
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            depth = next((k for k in range(len(path) - 1, 0, -1) if path[k].tag == tag), 0)
            if depth:
                leave(depth)
            continue
        if tag in _ENDS_P or tag in CLOSES:
            kinds, limits = CLOSES.get(tag, ({"p"}, {"table", "td", "th", "li", "button"}))
            for k in range(len(path) - 1, 0, -1):
                if path[k].tag in kinds:
                    leave(k)
                    break
                if path[k].tag in limits:
                    break
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close_block()
        if tag in VOID:
            continue
        node = _element(tag, token["attributes"], path[-1])
        path[min(len(path), DEPTH) - 1].children.append(node)
        path.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.start() if end else size
    close_block()
    return root, blocks


def _content_holders(blocks: list[tuple[str, Node]]) -> set[Node]:
    """Marked elements that hold the page's content: around its only article, or with more text than all unmarked ones.

    Comments can be longer than the article, so only the first rule holds for them.
    """
    holders: set[Node] = set()
    articles = {node.article for _, node in blocks if node.article and node.article.marked is not node.article}
    if len(articles) == 1:
        around = articles.pop().marked
        while around:
            holders.add(around)
            around = around.parent.marked
    sizes: Counter[Node | None] = Counter()
    for text, node in blocks:
        sizes[_mark(node, holders)] += len(text)
    largest = [(-size, k, mark) for k, (mark, size) in enumerate(sizes.items()) if mark and not mark.comments]
    heapify(largest)
    while largest and -largest[0][0] > sizes[None]:
        size, k, mark = heappop(largest)
        if -size != sizes[mark] or mark in holders:
            continue  # it has grown since
        holders.add(mark)
        outer = _mark(mark, holders)
        sizes[outer] -= size
        if outer and not outer.comments:
            heappush(largest, (-sizes[outer], len(blocks) + len(holders), outer))
    return holders


def _mark(node: Node, holders: set[Node]) -> Node | None:
    """The innermost marked element around a node that holds no content of the page."""
    mark = node.marked
    while mark in holders:
        mark = mark.parent.marked
    return mark


def article_blocks(blocks: list[tuple[str, Node]]) -> Iterator[tuple[str, Node]]:
    """The blocks that belong to the article: those in article elements, if there are any with text."""
    free = [(text, node) for text, node in blocks if not node.aside]
    holders = _content_holders(free)
    kept = [(text, node) for text, node in free if _mark(node, holders) is None]
    inside = [(text, node) for text, node in kept if node.article]
    yield from inside or kept
