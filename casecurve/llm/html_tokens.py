"""HTML tokenizer that splits markup into tags and text in linear time, even for malformed input.

As in a browser, an unclosed tag, quote or comment extends to the end of the page, so no part of the input is scanned
twice.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""
      < (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
    | <!-- (?: -?> | .*?(?:--!?>|\Z) )
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++|/\Z)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)

# End-tag patterns for raw-text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}

# Used to truncate long numeric references: eight digits already exceed the Unicode range, and Python raises an error
# when parsing an integer with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class Tag(NamedTuple):
    """A start tag with decoded ``attributes``, or an end tag if they are ``None``. Names are lowercased."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield a page's tags and decoded text, skipping comments, declarations and the content of raw-text elements.

    A self-closing tag is emitted as a start tag followed by an end tag.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if position < match.start():
            yield _decode_entities(html[position : match.start()])
        position = match.end()
        if not match["tag"]:
            continue
        name = match["tag"].lower()
        if match["slash"]:
            yield Tag(name, None)
            continue
        attributes = _parse_attributes(match["attributes"])
        is_self_closing = attributes.pop("/", None) is not None
        yield Tag(name, attributes)
        if is_self_closing:
            yield Tag(name, None)
        elif name in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_match.start() if end_match else len(html)
    if position < len(html):
        yield _decode_entities(html[position:])


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes, keeping the first of any duplicates. A trailing slash outside a value gets the key ``/``."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
