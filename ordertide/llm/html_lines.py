"""Parses an HTML page into lines of text, each with its enclosing block element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for article content rather than page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption thead tbody tr th".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside address center details dialog div fieldset footer form header hgroup main menu nav section"
    " summary table td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea video".split()
)
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, PROSE_TAGS),
}
# Maps a tag name, ARIA role or itemprop value to an element role.
_ROLES = {
    **dict.fromkeys(["article", "articlebody"], "article"),
    "main": "main",
    **dict.fromkeys(["header", "banner"], "header"),
    **dict.fromkeys(["aside", "dialog", "footer", "form", "menu", "nav"], "chrome"),
    **dict.fromkeys(
        ["alert", "complementary", "contentinfo", "navigation", "search"], "chrome"
    ),
}
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset(["header", "masthead"])
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+[0-9a-z]*|[0-9A-Z]+[0-9a-z]*")
# Modifier classes such as "has-sidebar" describe an element's features, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``parent`` indexes ``Outline.elements``; its subtree spans ``number`` through ``last``."""

    tag: str
    number: int
    parent: int | None = None
    style: str = ""
    role: str | None = None
    last: int = 0

    @property
    def look(self) -> tuple[str, str]:
        return self.tag, self.style

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass(frozen=True, eq=False)
class Line:
    text: str
    element: Element
    is_link: bool


@dataclass
class Outline:
    title: str = ""
    lines: list[Line] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("body", 0)])


def outline(html: str) -> Outline:
    """Extract visible text blocks, decoding HTML entities and collapsing whitespace. Tolerates malformed markup."""
    parser = _OutlineParser()
    # The standard parser raises on unknown marked sections, which browsers skip like comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.page


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Outline()
        self._open = [self.page.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._blocks = [self.page.elements[0]]
        self._hidden = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ())
            and self._open[-1].tag not in _IGNORED_TAGS
        ):
            self.handle_endtag(self._blocks[-1].tag)
        attributes = {name: value or "" for name, value in attrs}
        role = _infer_role(tag, attributes)
        element = Element(
            tag,
            len(self.page.elements),
            self._blocks[-1].number,
            attributes.get("class", ""),
            role,
        )
        if tag in _BLOCK_TAGS:
            self._end_line()
            self.page.elements.append(element)
            self._blocks.append(element)
        elif role == "chrome" and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            element.role = "hidden"
        self._open.append(element)
        self._open_tags[tag] += 1
        self._hidden += element.role == "hidden"

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        if self._open[-1].tag == "title":
            self.page.title += data
            return
        self._pieces.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._open_tags["a"]:
            self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element is self._blocks[-1]:
            self._end_line()
            self._blocks.pop().last = len(self.page.elements) - 1
        self._open_tags[element.tag] -= 1
        self._hidden -= element.role == "hidden"
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.lines.append(
                Line(text, self._blocks[-1], 2 * self._link_chars > len(text))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _infer_role(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in _IGNORED_TAGS:
        return "hidden"
    if not attributes:
        return _ROLES.get(tag)
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return "hidden"
    declared_role = _ROLES.get(
        attributes.get("role", attributes.get("itemprop", "")).lower()
    ) or _ROLES.get(tag)
    # A heading's id is usually a slug of its text, so it does not indicate a role.
    class_and_id = " ".join(
        [
            attributes.get("class", ""),
            "" if tag in HEADING_TAGS else attributes.get("id", ""),
        ]
    )
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", class_and_id)
        )
    }
    if declared_role != "main" and not words.isdisjoint(_BOILERPLATE_NAMES):
        return "chrome"
    return declared_role or (None if words.isdisjoint(_HEADER_NAMES) else "header")
