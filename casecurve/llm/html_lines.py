"""Parse a web page into its visible lines of text, each linked to its enclosing HTML element."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from casecurve.llm.html_tokens import tokenize_html

# HTML tags grouped by layout behaviour.
_CONTAINER_TAGS = set(
    "article aside body center details dialog div footer form header html main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li menu ol "
    "p pre summary table th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines ``first`` to ``end`` (exclusive), with references to its enclosing elements.

    ``style`` is a hash of the containers and classes on the element's path, so elements in structurally equivalent
    positions share it. ``furniture`` is the nearest enclosing element marked as boilerplate.
    """

    tag: str
    first: int = 0
    end: int = 0
    style: int = 0
    hidden: bool = False
    linked: bool = False
    has_class: bool = False
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None


class Line(NamedTuple):
    """A block's text, the innermost element that contains all of it, and its length excluding link text."""

    text: str
    element: Element
    plain_length: int


def page_lines(html: str) -> list[Line]:
    """Return a page's non-blank lines in order, with HTML entities decoded and whitespace collapsed."""
    parser = _LineParser()
    for token in tokenize_html(html):
        if isinstance(token, str):
            parser.text(token)
        elif token.attributes is None:
            parser.end_tag(token.name)
        else:
            parser.start_tag(*token)
    parser.close()
    return parser.lines


@lru_cache(4096)
def _has_boilerplate_name(names: str) -> bool:
    return any(
        word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD_PATTERN.findall(names)
    )


class _LineParser:
    """Stack-based parser that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root.container = root
        self.lines: list[Line] = []
        self._open, self._open_tags = [root], Counter()
        self._pieces: list[tuple[int, Element, str]] = []

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(block_tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def text(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append((len(self._open), self._open[-1], data))

    def close(self) -> None:
        while self._open:
            self._close_innermost()

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        element = Element(
            tag, first=len(self.lines), parent=parent, has_class="class" in attributes
        )
        element.linked = parent.linked or tag == "a" and "href" in attributes
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element.hidden = (
            parent.hidden
            or tag in _NON_TEXT_TAGS
            or bool(is_hidden)
            and tag not in ("html", "body")
        )
        css_class = attributes.get("class", "")
        has_own_style = tag in _CONTAINER_TAGS or css_class and tag in _BLOCK_TAGS
        element.style = (
            hash((parent.style, tag, css_class)) if has_own_style else parent.style
        )
        names = f"{css_class} {attributes.get('id', '')} {attributes.get('role', '')}"
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag not in ("html", "body", "main")
            and _has_boilerplate_name(names)
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = parent.article or (element if tag == "article" else None)
        element.furniture = element if is_boilerplate else parent.furniture
        return element

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element.block is element:
            self._end_line()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for _, _, data in fragments).split()):
            non_blank = [
                fragment for fragment in fragments if not fragment[2].isspace()
            ]
            _, outermost, _ = min(non_blank, key=lambda fragment: fragment[0])
            self.lines.append(
                Line(
                    text,
                    outermost,
                    sum(
                        len(data)
                        for _, element, data in non_blank
                        if not element.linked
                    ),
                )
            )
