"""Parse an HTML page into a sequence of leaf text blocks, each with its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and int() raises on strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_HIDDEN_HINT = re.compile("hidden|none", re.I)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in NON_RENDERED_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """An open HTML element. ``names`` holds its ``class``, ``id``, ``role`` and ``itemprop`` values."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None
    hidden: bool

    def path(self, max_length: int) -> list[Element]:
        """Return this element and its nearest ancestors, innermost first."""
        path = [self]
        while path[-1].parent and len(path) < max_length:
            path.append(path[-1].parent)
        return path


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags, in page order, decoding HTML entities and collapsing whitespace.

    Any input is accepted. Unclosed tags end with their parent, and unmatched end tags are ignored.
    """
    builder = _BlockBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in NON_RENDERED_TAGS:
            builder.open(tag, attributes)
        elif tag not in unclosed_tags and not (
            tag == "svg" and attributes.endswith("/")
        ):
            if end_tag := _END_TAGS[tag].search(html, position):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks


class _BlockBuilder:
    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("", (), None, False)
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._current.hidden:
            self._parts.append(
                decoded := unescape(
                    _LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            if self._in_link:
                self._linked += len(decoded.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._current)
                )
            self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        should_parse = attributes and (
            tag in BLOCK_TAGS or _HIDDEN_HINT.search(attributes)
        )
        names, hidden = _parse_attributes(attributes) if should_parse else ((), False)
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = True
        if (hidden or self._open[tag] or tag in BLOCK_TAGS) and tag not in VOID_TAGS:
            hidden = self._current.hidden or (hidden and tag not in ("html", "body"))
            self._current = Element(tag, names, self._current, hidden)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS and (self._open[tag] or tag == "p"):
            self.end_block()
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        while self._open[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's ``class``, ``id``, ``role`` and ``itemprop`` values, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    return tuple(names), "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
