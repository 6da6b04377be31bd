"""Parse possibly malformed HTML into a tree of containers and a list of text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Elements that end a text block. Text tags count as containers only if they have a class or an id.
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset figure footer form header hgroup main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _CONTAINER_TAGS

# Void elements and document-level wrappers.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Elements whose text is not prose.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas label object option select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to a paragraph.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(("head", "header"))

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Modifier classes such as ``has-sidebar`` and ``tag-cookies`` do not indicate an element's purpose.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")

# Semantic role of a container, inferred from its markup.
UNSTATED, ARTICLE, MAIN, HEADER, ASIDE = range(5)


class _Tag(NamedTuple):
    name: str
    signature: str
    role: int
    is_silent: bool


@dataclass(slots=True)
class Node:
    """A container element. Containers at the same DOM path share a ``key`` across all pages of a host."""

    key: int
    parent: int
    role: int = UNSTATED
    is_named: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    children: list[str] = field(default_factory=list)

    @property
    def style(self) -> int:
        """A hash of the sequence of child elements, which identifies the container's layout."""
        return hash_text(" ".join(self.children))


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with its container, innermost block element and text-handling flags."""

    name: str
    node: int
    block: str
    is_silent: bool
    is_link: bool


def hash_text(text: str, seed: int = 0) -> int:
    """Hash text to an integer that fits a signed 64-bit column."""
    return xxh64_intdigest(text.encode(), seed) >> 1


def _unescape_html(text: str) -> str:
    """Decode character references. Overlong ones are replaced first, as Python limits the digits it parses as int."""
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> _Tag:
    attr_values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _MODIFIER.sub(
        "", " ".join(attr_values.get(key, "") for key in ("id", "class", "role"))
    )
    # Skip keywords for headings, whose ids are generated from their text.
    keywords = (
        []
        if re.fullmatch("h[1-6]", name)
        else sorted({word.lower() for word in _NAME_WORD.findall(names)})
    )
    if name in _ASIDE_TAGS or not _ASIDE_WORDS.isdisjoint(keywords):
        role = ASIDE
    elif name == "header" or not _HEADER_WORDS.isdisjoint(keywords):
        role = HEADER
    else:
        role = {"article": ARTICLE, "main": MAIN}.get(
            attr_values.get("role") or name, UNSTATED
        )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    skip_text = (
        is_hidden
        or name in _NON_CONTENT_TAGS
        or (role == ASIDE and name not in _BLOCK_TAGS)
    )
    return _Tag(name, ".".join([name, *keywords]), role, skip_text)


class Page:
    """A parsed page: ``nodes`` lists parents before children, and ``blocks`` holds (node, text) in document order."""

    def __init__(self, host: str, source: str) -> None:
        self.nodes = [Node(hash_text(host), -1)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0, "", False, False)]
        self._open: dict[str, int] = defaultdict(int)
        self._siblings: dict[tuple[int, str], int] = defaultdict(int)
        self._text: list[str] = []

        parts = _MARKUP.split(source)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for closing, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.is_silent:
            self._text.append(_unescape_html(text))
            if top.is_link:
                self.nodes[top.node].link_chars += len(self._text[-1].strip())

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            node_index = self._stack[-1].node
            self._text.clear()
            if text:
                self.blocks.append((node_index, text))
                self.nodes[node_index].chars += len(text)

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._start_block(_parse_tag(name, attributes))
        elif name == "br":
            self._add_text(" ")
        elif name == "hr":
            self._end_block()
        elif (
            name not in _IGNORED_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            top = self._stack[-1]
            is_link = name == "a" and "href" in attributes.lower()
            # Classes inside <pre> are for syntax highlighting. A link with a single attribute has no class.
            skip_parsing = top.block == "pre" or (
                is_link and attributes.count(" ") == 1
            )
            skip_text = top.is_silent or (
                not skip_parsing and _parse_tag(name, attributes).is_silent
            )
            self._push(
                _OpenElement(
                    name, top.node, top.block, skip_text, top.is_link or is_link
                )
            )

    def _start_block(self, tag: _Tag) -> None:
        self._end_block()
        while (block := self._stack[-1].block) == "p" or block in _CLOSED_BY.get(
            tag.name, ()
        ):
            self._end(block)
        top = self._stack[-1]
        node_index = top.node
        parent = self.nodes[top.node]
        is_named = tag.signature != tag.name
        parent.children.append(tag.signature)
        if is_named or tag.name in _CONTAINER_TAGS:
            # Key named containers by signature, and unnamed ones by position among siblings with the same tag.
            self._siblings[node_index, tag.signature] += not is_named
            key = hash_text(
                f"{tag.signature} {self._siblings[node_index, tag.signature]}",
                parent.key,
            )
            node_index = len(self.nodes)
            self.nodes.append(Node(key, top.node, tag.role, is_named))
        if tag.name == "h1":
            self.nodes[node_index].has_title = True
        self._push(
            _OpenElement(
                tag.name,
                node_index,
                tag.name,
                top.is_silent or tag.is_silent,
                top.is_link,
            )
        )

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open[element.name] += 1

    def _end(self, name: str) -> None:
        """Close an element and its open descendants. The end tag of an inline element does not close a block."""
        is_block = name in _BLOCK_TAGS
        if is_block:
            self._end_block()
        while self._open[name] and (
            is_block or self._stack[-1].name not in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            if closed_tag == name:
                break
