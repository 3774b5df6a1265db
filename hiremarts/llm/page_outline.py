"""Classify a page's blocks from its markup, which provides weak training labels for well-structured pages."""

import re
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from functools import lru_cache

import numpy as np

from hiremarts.llm.html_blocks import Block, Element

# Tags, and keywords in class names, ids and roles, that identify the sections of a page.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr legal login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("content main".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
# Names containing these words, such as "has-sidebar", describe the surrounding layout rather than the element itself.
LAYOUT_WORDS = frozenset("and category has layout no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Zone(IntEnum):
    """A block's page region according to its enclosing markup. A content area may contain more than the article."""

    FURNITURE = 0
    UNMARKED = 1
    CONTENT = 2
    ARTICLE = 3


class Outline:
    """The elements that contain a page's blocks, with the length of non-link text in each element's subtree."""

    def __init__(self, blocks: Sequence[Block]):
        self.blocks = blocks
        self.prose: dict[Element, float] = {}
        scores = Counter()
        for block in blocks:
            element, unvisited = block.element, []
            while element and element not in self.prose:
                unvisited.append(element)
                element = element.parent
            self.prose.update(dict.fromkeys(reversed(unvisited), 0.0))
            self.prose[block.element] += (
                non_link_chars := len(block.text) * (1 - block.link_share)
            )
            # A paragraph contributes most to its parent's score, and less to its grandparent's.
            for level, container in enumerate(block.element.path(3)):
                scores[container] += non_link_chars * (0.6, 1.0, 0.5)[level]

        h1_elements, h2_elements = (
            [block.element for block in blocks if block.element.tag == tag]
            for tag in ("h1", "h2")
        )
        self._titled = set(h1_elements or h2_elements[:1])
        for element in reversed(self.prose):
            if element.parent:
                self.prose[element.parent] += self.prose[element]
                if element in self._titled:
                    self._titled.add(element.parent)
        self.total = max([1.0, *self.prose.values()])
        self.densest = max(scores, key=scores.get, default=None)
        self.densest_titled = max(
            filter(self._titled.__contains__, scores), key=scores.get, default=None
        )

    def under(self, container: Element | None) -> np.ndarray:
        """Return a boolean mask of the blocks inside ``container``."""
        is_inside = {None: False}
        for element in self.prose:
            is_inside[element] = element is container or is_inside[element.parent]
        return np.array([is_inside[block.element] for block in self.blocks], bool)

    def zones(self) -> np.ndarray:
        """Return each block's zone. Descendants of boilerplate, such as a comment's article element, are boilerplate.

        An element containing the title and most of the text is not treated as boilerplate, regardless of its names.
        If it is an article element, the page's other articles are treated as teasers.
        """
        dominant = {
            element for element in self._titled if 2 * self.prose[element] > self.total
        }
        has_main_article = any(element.tag == "article" for element in dominant)
        zones = {None: Zone.UNMARKED}
        for element in self.prose:
            is_teaser = (
                has_main_article
                and element.tag == "article"
                and element not in dominant
            )
            markup_zone = _classify_zone(
                element.tag, element.names, zones[element.parent], element in dominant
            )
            zones[element] = Zone.FURNITURE if is_teaser else markup_zone
        return np.array([zones[block.element] for block in self.blocks], np.int64)


def name_words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


@lru_cache(maxsize=4096)
def _classify_zone(
    tag: str, names: tuple[str, ...], outer: Zone, is_dominant: bool
) -> Zone:
    if tag in ("html", "body"):
        return outer
    if tag == "main":
        return max(outer, Zone.CONTENT)
    words = {
        word
        for name in map(name_words, names)
        if LAYOUT_WORDS.isdisjoint(name)
        for word in name
    }
    is_page_header = (tag == "header" or "header" in words) and outer < Zone.CONTENT
    is_boilerplate = (
        outer == Zone.FURNITURE
        or tag in BOILERPLATE_TAGS
        or words & BOILERPLATE_WORDS
        or is_page_header
    )
    if is_boilerplate and not is_dominant:
        return Zone.FURNITURE
    if tag == "article" or words & ARTICLE_WORDS:
        return Zone.ARTICLE
    return max(outer, Zone.CONTENT) if words & CONTENT_WORDS else outer
