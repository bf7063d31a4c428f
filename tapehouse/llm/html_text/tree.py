"""A lenient HTML tree builder that infers omitted tags and runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from tapehouse.llm.html_text.elements import (
    BLOCKS,
    CELLS,
    END_TAG_SCOPES,
    FOREIGN_ELEMENTS,
    HEADINGS,
    IMPLIED_END_TAGS,
    INLINE_SCOPES,
    RAW_TEXT,
    SCOPES,
    DOCUMENT_STRUCTURE,
    TABLE_PARTS,
    VOID,
)

# Matches a tag, comment or declaration, including one truncated by the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT
}
# Python rejects very long integer strings. Truncating to eight significant digits is safe because
# any code point that long is already out of range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    name: str
    attributes: dict[str, str]
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse HTML into an element tree. Accepts any string, including malformed markup."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, name, raw_attributes = match.groups()
        if closing_slash:
            builder.end(name.lower())
        elif name:
            name = name.lower()
            if builder.start(name, raw_attributes) and name in RAW_TEXT:
                end = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
                builder.add_text(html[position:end])
                position = end
    builder.add_text(html[position:])
    return builder.root


def decode_entities(text: str) -> str:
    """Decode the HTML character references in `text`."""
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("body", {})]
        self.root = Element("html", {}, [*self._open])
        # Stack depths of the open elements by tag name, to avoid scanning the stack for every tag.
        self._depths: dict[str, list[int]] = {}

    def add_text(self, text: str) -> None:
        if text := decode_entities(text):
            self._open[-1].children.append(text)

    def start(self, name: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether the element remains open."""
        if name in ("html", "body"):
            implied = self.root if name == "html" else self._open[0]
            implied.attributes = _parse_attributes(raw_attributes) | implied.attributes
        if name in DOCUMENT_STRUCTURE or (
            name in TABLE_PARTS and "table" not in self._depths
        ):
            return False
        if name in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[name]):
                pass
        if name in BLOCKS and "p" in self._depths:
            self._close(("p",), SCOPES)
        if name in CELLS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr")
        element = Element(
            name, _parse_attributes(raw_attributes) if raw_attributes else {}
        )
        self._open[-1].children.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            name in FOREIGN_ELEMENTS or self._innermost(FOREIGN_ELEMENTS)
        )
        if name in VOID or is_self_closing:
            return False
        self._depths.setdefault(name, []).append(len(self._open))
        self._open.append(element)
        return True

    def end(self, name: str) -> None:
        """Handle an end tag. Unmatched ones are ignored, except that `</br>` and `</p>` render."""
        if name in DOCUMENT_STRUCTURE:
            return
        if self._open[-1].name == name:
            self._pop()
            return
        names = HEADINGS if name in HEADINGS else (name,)
        if not self._close(names, END_TAG_SCOPES.get(name, INLINE_SCOPES)) and name in (
            "br",
            "p",
        ):
            self._open[-1].children.append(Element(name, {}))

    def _close(self, names: Collection[str], scopes: Collection[str]) -> bool:
        """Close the innermost of `names` and its descendants, unless one of `scopes` is open in it."""
        depth = self._innermost(names)
        if not depth or depth < self._innermost(scopes):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _pop(self) -> None:
        name = self._open.pop().name
        self._depths[name].pop()
        if not self._depths[name]:
            del self._depths[name]

    def _innermost(self, names: Collection[str]) -> int:
        return max(
            [self._depths[name][-1] for name in names if name in self._depths],
            default=0,
        )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): "".join(values) for name, *values in matches}
