"""Format rendered table cells as aligned text columns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

_SEPARATOR = " | "
# Longer runs of non-space characters are treated as data rather than words, and may be split.
_MAX_WORD_LENGTH = 1_000
_WORD_PATTERN = re.compile(rf" *[^ ]{{1,{_MAX_WORD_LENGTH}}}")


@dataclass(slots=True)
class Cell:
    lines: list[str]
    columns: int = 1
    rows: int = 1
    is_prose: bool = True


def format_table(rows: Sequence[Sequence[Cell]], cell_width: int | None) -> list[str]:
    """Format a table as lines of text with left-aligned columns.

    Prose is wrapped at `cell_width`, except in the last column, whose width affects no other cell.
    """
    positioned_rows = list(_assign_columns(rows))
    non_empty_cells = [
        (column, cell) for row in positioned_rows for column, cell in row if cell.lines
    ]
    last_column = max((column for column, _ in non_empty_cells), default=0)
    for column, cell in non_empty_cells:
        if cell_width and cell.is_prose and column + cell.columns <= last_column:
            cell.lines = [
                part for line in cell.lines for part in _wrap_line(line, cell_width)
            ]
    offsets = _compute_column_offsets(non_empty_cells)
    lines = []
    for row in positioned_rows:
        line_index = 0
        while row := [
            (column, cell) for column, cell in row if line_index < len(cell.lines)
        ]:
            segments, width = [], 0
            for column, cell in row:
                padding = " " * (offsets[column] - len(_SEPARATOR) - width)
                segments.append(
                    (padding + _SEPARATOR if offsets[column] else "")
                    + cell.lines[line_index]
                )
                width += display_width(segments[-1])
            lines.append("".join(segments).rstrip(" "))
            line_index += 1
    return lines


def display_width(text: str) -> int:
    """Return the number of columns that `text` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        2 if unicodedata.east_asian_width(character) in "WF" else 1
        for character in base_chars
    )


def _wrap_line(line: str, width: int) -> list[str]:
    if display_width(line) <= width:
        return [line]
    parts = [""]
    for word in _WORD_PATTERN.findall(line):
        if parts[-1] and display_width(parts[-1] + word) > width:
            parts.append(word.lstrip(" "))
        else:
            parts[-1] += word
    return parts


def _assign_columns(rows: Sequence[Sequence[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Yield each row as (start column, cell) pairs, skipping columns occupied by a rowspan."""
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        positioned_cells, column = [], 0
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            positioned_cells.append((column, cell))
            if cell.rows > 1:
                spanned_columns = range(column, column + cell.columns)
                occupied_until |= dict.fromkeys(spanned_columns, row_index + cell.rows)
            column += cell.columns
        yield positioned_cells


def _compute_column_offsets(cells: list[tuple[int, Cell]]) -> dict[int, int]:
    """Return each column's offset, past all cells that end before it. Empty columns get no width."""
    spans_by_end: dict[int, list[tuple[int, int]]] = {}
    for column, cell in cells:
        width = max(map(display_width, cell.lines))
        spans_by_end.setdefault(column, [])
        spans_by_end.setdefault(column + cell.columns, []).append(
            (column, width + len(_SEPARATOR))
        )
    offsets, position = {}, 0
    for column in sorted(spans_by_end):
        position = max(
            [
                position,
                *(offsets[start] + width for start, width in spans_by_end[column]),
            ]
        )
        offsets[column] = position
    return offsets
