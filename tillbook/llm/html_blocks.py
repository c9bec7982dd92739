"""Parse HTML into text blocks annotated with structural metadata from the markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# HTML tags grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = (
    TEXT_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        """html body main article section div center hgroup address figure details summary fieldset legend
    ul ol dl table thead tbody tfoot tr hr""".split()
    )
)
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea label".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in class, id and role attributes that identify boilerplate, headers and main content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner
    nav navbar navigation menu menubar topbar breadcrumb breadcrumbs pagination pager search
    footer foot contentinfo copyright legal disclaimer sidebar complementary related recommended teaser
    share sharing social byline cookie cookies consent gdpr notice alert alertdialog dialog popup modal
    newsletter subscribe signup login form comment comments reply replies disqus""".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))
CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_PREFIX = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ContentMarker(IntEnum):
    """Signals that an element contains the main content, from weakest to strongest."""

    NONE = 0
    HOLDS_TITLE = 1
    NAMED_CONTENT = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the range of text blocks it spans.

    `block` is the depth of the nearest block-level element, which may be this element itself.
    """

    tag: str
    parent: "Element | None"
    block: int
    first: int
    end: int = 0
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    header: bool = False
    marker: ContentMarker = ContentMarker.NONE


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


def _extract_attribute_words(attributes: dict[str, str | None], tag: str) -> set[str]:
    # Skip heading ids: they are generated from the heading text and carry no structural information.
    names = " ".join(
        attributes.get(name) or ""
        for name in ("class", "role", "id")[: 2 if tag in HEADINGS else 3]
    )
    structural_names = (name for name in names.split() if not _STATE_PREFIX.match(name))
    return {
        part.lower() for name in structural_names for part in _NAME_PART.findall(name)
    }


class Page(HTMLParser):
    """A parsed page, with text `blocks` in document order and `regions` marked as boilerplate or main content."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Element] = []
        self._open = [Element("html", None, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False
        self.feed(html)
        # Flush the remaining input as text unless it is a truncated tag or comment.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_from(1)
        self._end_block()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._link_chars, self._open[self._open[-1].block])
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()

    def _describe(self, element: Element, attributes: dict[str, str | None]) -> None:
        tag = element.tag
        in_code = self._depths["pre"] or self._depths["code"]
        words = (
            _extract_attribute_words(attributes, tag)
            if attributes and not in_code and tag not in ("html", "body")
            else set()
        )
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        has_boilerplate_word = tag != "main" and not words.isdisjoint(BOILERPLATE_WORDS)
        element.unseen |= is_hidden or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if tag not in BLOCK_TAGS:
            element.unseen |= has_boilerplate_word
            element.linked |= tag == "a" and "href" in attributes
            return
        element.header = (
            tag == "header"
            or tag not in HEADINGS
            and not words.isdisjoint(HEADER_WORDS)
        )
        element.furniture = (
            tag in BOILERPLATE_TAGS or has_boilerplate_word or element.header
        )
        if (
            "article" in (tag, attributes.get("role"))
            or attributes.get("itemprop") == "articleBody"
        ):
            element.marker = ContentMarker.ARTICLE
        elif "main" in (tag, attributes.get("role")):
            element.marker = ContentMarker.MAIN
        elif tag not in TEXT_TAGS and not words.isdisjoint(CONTENT_WORDS):
            element.marker = ContentMarker.NAMED_CONTENT
        if element.furniture or element.marker:
            self.regions.append(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            block_depth = self._open[-1].block
            if self._open[block_depth].tag in (
                "p",
                *HEADINGS,
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(block_depth)
        elif tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        if tag in VOID_TAGS:
            return
        parent, depth = self._open[-1], len(self._open)
        element = Element(
            tag, parent, depth if tag in BLOCK_TAGS else parent.block, len(self.blocks)
        )
        element.unseen, element.linked = (
            parent.unseen or tag in IGNORED_TAGS,
            parent.linked,
        )
        if attrs or tag in BLOCK_TAGS and tag not in TEXT_TAGS:
            self._describe(element, dict(attrs))
        if (
            tag == "h1"
            and not (parent.marker or parent.furniture)
            and parent.tag not in ("html", "body")
        ):
            parent.marker = ContentMarker.HOLDS_TITLE
            self.regions.append(parent)
        self._depths[tag].append(depth)
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        block_depth = self._open[-1].block
        if (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or depth > block_depth
            or self._open[depth].linked
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.linked else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` sections as browsers do, because the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)
