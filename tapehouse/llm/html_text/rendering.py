"""Render an HTML tree as plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tapehouse.llm.html_text.elements import (
    BLOCKS,
    CELLS,
    LISTS,
    NON_RENDERED,
    PREFORMATTED,
    SPACED_BLOCKS,
    NON_TEXT_INPUT_TYPES,
)
from tapehouse.llm.html_text.numerals import format_numeral
from tapehouse.llm.html_text.tables import Cell, format_table
from tapehouse.llm.html_text.tree import Element, decode_entities, parse

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_NUMBER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_INDENT = "  "
# Maximum colspan allowed by the HTML standard.
_MAX_COLUMN_SPAN = 1_000


@dataclass(frozen=True)
class PageLayout:
    """Layout limits that keep the output size proportional to the input. None disables a limit.

    Table cells are wrapped at `cell_width`, except in the last column. List and blockquote
    indentation is capped at `max_indent`; the default allows 100 nesting levels.
    """

    cell_width: int | None = 80
    max_indent: int | None = 200


def render(html: str, layout: PageLayout = PageLayout()) -> str:
    """Return the text a browser would display for a page, based on its tags and inline styles."""
    buffer = _LineBuffer()
    root = parse(html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))
    # Each generator renders one element and yields its children, so deep nesting needs no recursion.
    stack = [_render_element(root, _RenderContext(buffer, layout))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    return "\n".join(buffer.finish())


class _LineBuffer:
    """Accumulates text into lines. Line breaks and spaces are deferred until more text is written."""

    def __init__(self) -> None:
        self.indent = ""
        self.marker = ""
        self.is_prose = True
        self._pieces: list[str] = []
        self._breaks = 0
        self._space = False

    def start_block(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write_collapsed(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def write_verbatim(self, lines: list[str]) -> None:
        self.is_prose = False
        for index, line in enumerate(lines):
            self._breaks += index > 0
            if line:
                self._write(line)

    def finish(self) -> list[str]:
        return "".join(self._pieces).split("\n") if self._pieces else []

    def _write(self, text: str) -> None:
        if self._breaks or not self._pieces:
            newlines = "\n" * self._breaks if self._pieces else ""
            self._pieces.append(newlines + self.marker.ljust(len(self.indent)))
        elif self._space:
            self._pieces.append(" ")
        self._pieces.append(text)
        self._breaks, self._space, self.marker = 0, False, ""


@dataclass(slots=True)
class _ListCounter:
    """List numbering state. `number` is the next item's number, or None for an unordered list."""

    number: int | None
    step: int = 1
    style: str = "1"


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    out: _LineBuffer
    layout: PageLayout
    visible: bool = True
    preformatted: bool = False
    counter: _ListCounter | None = None
    table: list[list[Cell]] | None = None


_RenderIterator = Iterator[tuple[Element, _RenderContext]]


def _render_contents(element: Element, context: _RenderContext) -> _RenderIterator:
    for index, child in enumerate(element.children):
        if not isinstance(child, str):
            yield child, context
        elif context.visible and context.preformatted:
            follows_start_tag = index == 0 and element.name in PREFORMATTED
            context.out.write_verbatim(
                child.removeprefix("\n" * follows_start_tag).split("\n")
            )
        elif context.visible:
            context.out.write_collapsed(child)


def _render_element(element: Element, context: _RenderContext) -> _RenderIterator:
    """Apply the visibility rules and dispatch the element to the appropriate renderer."""
    name = element.name
    is_block = element.name in BLOCKS
    if name in NON_RENDERED or (name == "dialog" and "open" not in element.attributes):
        return iter(())
    if name in PREFORMATTED:
        context = context._replace(preformatted=True)
    if "hidden" in element.attributes or "style" in element.attributes:
        style = dict(
            _CSS_DECLARATION_PATTERN.findall(
                element.attributes.get("style", "").lower()
            )
        )
        display = style.get("display", "none" if "hidden" in element.attributes else "")
        if display == "none":
            return iter(())
        is_block = (
            display in ("block", "flex", "grid") or is_block and "inline" not in display
        )
        context = _apply_style(context, style)
    if name == "details" and "open" not in element.attributes:
        element = Element(
            name, element.attributes, _find_children(element, "summary")[:1]
        )
    if (
        name == "input"
        and element.attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
    ):
        label = element.attributes.get("value") or element.attributes.get(
            "placeholder", ""
        )
        element = Element(name, element.attributes, [f" {decode_entities(label)} "])
    if name == "br":
        context.out.break_line()
    elif context.table is not None and name == "tr":
        context.table.append([])
    elif context.table and name in CELLS:
        return _render_cell(element, context)
    elif is_block:
        return _render_block(element, context)
    return (
        _render_table(element, context)
        if name == "table"
        else _render_contents(element, context)
    )


def _apply_style(context: _RenderContext, style: dict[str, str]) -> _RenderContext:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(
            preformatted=style["white-space"].startswith(("pre", "break"))
        )
    return context


def _render_block(element: Element, context: _RenderContext) -> _RenderIterator:
    name = element.name
    out = context.out
    indent = context.out.indent
    max_indent = context.layout.max_indent
    is_nested_list = name in LISTS and context.counter is not None
    num_breaks = 2 if name in SPACED_BLOCKS and not is_nested_list else 1
    # The first block in a list item starts on the same line as the item's marker.
    out.start_block(1 if out.marker else num_breaks)
    if name in LISTS:
        context = context._replace(counter=_create_list_counter(element))
    elif name == "li":
        out.marker = out.marker.ljust(len(indent))[:max_indent] + _format_list_marker(
            element, context.counter
        )
        out.indent = " " * len(out.marker)
    elif name in ("blockquote", "dd"):
        out.indent = indent[:max_indent] + _INDENT
    yield from (
        _render_table(element, context)
        if name == "table"
        else _render_contents(element, context)
    )
    out.indent = indent
    if name == "li":
        out.marker = ""
    out.start_block(num_breaks)


def _create_list_counter(element: Element) -> _ListCounter:
    if element.name != "ol":
        return _ListCounter(None)
    style = element.attributes.get("type", "1")
    if "reversed" not in element.attributes:
        return _ListCounter(_get_int_attribute(element, "start", 1), 1, style)
    return _ListCounter(
        _get_int_attribute(element, "start", len(_find_children(element, "li"))),
        -1,
        style,
    )


def _find_children(element: Element, name: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.name == name
    ]


def _format_list_marker(item: Element, counter: _ListCounter | None) -> str:
    if counter is None or counter.number is None:
        return "- "
    number = _get_int_attribute(item, "value", counter.number)
    counter.number = number + counter.step
    return format_numeral(number, item.attributes.get("type", counter.style)) + ". "


def _render_table(element: Element, context: _RenderContext) -> _RenderIterator:
    """Render a table, with captions and other non-cell content above the rows, as in a browser."""
    rows: list[list[Cell]] = []
    yield from _render_contents(element, context._replace(table=rows))
    context.out.start_block(1)
    context.out.write_verbatim(format_table(rows, context.layout.cell_width))


def _render_cell(element: Element, context: _RenderContext) -> _RenderIterator:
    cell_context = _RenderContext(
        _LineBuffer(), context.layout, context.visible, context.preformatted
    )
    yield from _render_contents(element, cell_context)
    colspan = min(max(_get_int_attribute(element, "colspan", 1), 1), _MAX_COLUMN_SPAN)
    rowspan = _get_int_attribute(element, "rowspan", 1)
    context.table[-1].append(
        Cell(cell_context.out.finish(), colspan, rowspan, cell_context.out.is_prose)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
