"""Detect the layout of a chat record from its field paths and extract its turns.

Paths use dots for nested fields and brackets for lists, e.g. `messages[].content`. Layouts are
declarative: each lists the paths of its turns, so adding one requires no new parsing code.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tapehouse.functions.names import unique_column_name
from tapehouse.llm.frames import limit_arrow_batches, sanitize_text, expand_struct

_PARSED_RECORD_TYPE = """struct<
    schema_fingerprint: string, layout: string, turns: array<struct<role: string, text: string>>
>"""
_PATH_STEP_PATTERN = re.compile(r"\[\]|[^.\[\]]+")
_FINGERPRINT_CACHE_SIZE = 10_000
_CONTAINER_MARKERS = {list: "[]", dict: "{}"}


@dataclass(frozen=True)
class TurnSource:
    """A rule that extracts one turn per value at the path `each`, or one from the record itself.

    `text`, `role_at` and `data` are paths relative to that value. Strings at the `text` paths are
    joined with blank lines. The role is the string at `role_at`, falling back to cycling through
    `roles`. Values at the `data` paths, such as tool calls, are appended as JSON. Without
    `role_at`, a turn is skipped if none of its text fields is set.
    """

    text: tuple[str, ...]
    roles: tuple[str, ...] = ("",)
    role_at: str | None = None
    each: str = ""
    data: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """A chat record format. Matches records with a scalar or null at every path in `requires`."""

    name: str
    requires: tuple[str, ...]
    sources: tuple[TurnSource, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)


def _fixed_role_source(role: str, *text_paths: str) -> TurnSource:
    return TurnSource(text_paths, (role,))


_SYSTEM_SOURCE = _fixed_role_source("system", "system", "system_prompt")
_HISTORY_SOURCE = TurnSource(("",), ("user", "assistant"), each="history[][]")
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_MESSAGE_SOURCE = TurnSource(
    ("content", "content[]", "content[].text", "text"),
    role_at="role",
    data=(
        "tool_calls",
        "function_call",
        "content[].name",
        "content[].input",
        "content[].content",
    ),
)
_PARTS_SOURCE = TurnSource(
    ("parts[].text",),
    role_at="role",
    data=("parts[].functionCall", "parts[].functionResponse"),
)


def _message_list_layout(source: TurnSource, *list_fields: str) -> Layout:
    sources = (
        _SYSTEM_SOURCE,
        *(replace(source, each=f"{name}[]") for name in list_fields),
    )
    required_paths = tuple(f"{name}[].{source.role_at}" for name in list_fields)
    return Layout("_and_".join(list_fields), required_paths, sources, _ROLE_ALIASES)


def _prompt_response_layout(prompt: str, response: str, *context: str) -> Layout:
    sources = (
        _SYSTEM_SOURCE,
        _HISTORY_SOURCE,
        _fixed_role_source("user", prompt, *context),
        _fixed_role_source("assistant", response),
    )
    return Layout(f"{prompt}_{response}", (prompt, response), sources)


# The first match is used. `single_turn` comes first so it takes precedence over any other fields.
LAYOUTS = (
    Layout("single_turn", ("role", "text"), (TurnSource(("text",), role_at="role"),)),
    _message_list_layout(_MESSAGE_SOURCE, "messages"),
    _message_list_layout(TurnSource(("value",), role_at="from"), "conversations"),
    _message_list_layout(_MESSAGE_SOURCE, "conversations"),
    _message_list_layout(_PARTS_SOURCE, "contents"),
    _message_list_layout(_MESSAGE_SOURCE, "prompt", "completion"),
    _prompt_response_layout("instruction", "output", "input"),
    _prompt_response_layout("instruction", "response", "context"),
    _prompt_response_layout("prompt", "completion"),
    _prompt_response_layout("prompt", "response"),
    _prompt_response_layout("question", "answer", "context"),
    Layout("single_message", ("role", "content"), (_MESSAGE_SOURCE,)),
)


def parse_records(
    df: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add the `schema_fingerprint`, `layout` and `turns` (`role`, `text`) of each JSON record.

    The fingerprint is a hash of the record's set of field paths, each tagged as a list, object or
    scalar. It is independent of values, field order and list lengths, and each task caches the
    matching layout per fingerprint. Records that are null, invalid JSON or match no layout are kept
    with a null `layout` and no turns; group them by fingerprint to find missing layouts. The same
    applies when the layout cannot find a message's text, so that text is not silently dropped.
    A null role or text becomes an empty string.
    Other columns pass through, except that those named like an output column are replaced.
    """
    limit_arrow_batches(df.sparkSession)
    parser = _RecordParser(layouts)
    arrow_type = to_arrow_type(DataType.fromDDL(_PARSED_RECORD_TYPE))

    @F.arrow_udf(_PARSED_RECORD_TYPE)
    def parse_batch(records: pa.Array) -> pa.Array:
        return pa.array(map(parser.read, records.to_pylist()), arrow_type)

    return expand_struct(df, parse_batch(sanitize_text(record_col)))


def to_canonical_turns(
    parsed_df: DataFrame, conversation_col: str, order_col: str | None = None
) -> DataFrame:
    """Explode `parse_records` output to one row per turn: `conv_id`, `turn`, `part`, `role`, `text`.

    If a conversation spans several records, `order_col` names the integer column that orders them.
    It becomes `turn`, and `part` is the position within a record. Without `order_col`, `turn` is
    the position within the record.
    """
    exploded_df = parsed_df.select(
        F.col(conversation_col).alias("conv_id"),
        (F.col(order_col) if order_col else F.lit(None)).cast("long").alias("record"),
        F.posexplode("turns").alias("part", "said"),
    )
    turn = F.col("record" if order_col else "part").cast("long")
    return exploded_df.select(
        "conv_id", turn.alias("turn"), "part", "said.role", "said.text"
    )


def extract_table_turns(
    df: DataFrame,
    conversation_col: str,
    order_col: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return the canonical turns of a table whose flat or nested columns match a known layout."""
    record_col = unique_column_name(df, "record")
    record_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    parsed_df = parse_records(
        df.withColumn(record_col, record_json), record_col, layouts
    )
    return to_canonical_turns(parsed_df, conversation_col, order_col)


class _RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


class _RecordParser:
    def __init__(self, layouts: Sequence[Layout]) -> None:
        self._layouts = layouts
        self._chosen: dict[str, Layout | None] = {}

    def read(self, text: str) -> tuple[str | None, str | None, list[tuple[str, str]]]:
        try:
            return self._mapped(
                json.loads(text, parse_int=_RawJsonNumber, parse_float=_RawJsonNumber)
            )
        except (json.JSONDecodeError, RecursionError):
            return None, None, []

    def _mapped(self, record: Any) -> tuple[str, str | None, list[tuple[str, str]]]:
        paths = set(_paths(record))
        fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._chosen:
            if len(self._chosen) == _FINGERPRINT_CACHE_SIZE:
                self._chosen.clear()
            matches = (
                layout for layout in self._layouts if paths.issuperset(layout.requires)
            )
            self._chosen[fingerprint] = next(matches, None)
        layout = self._chosen[fingerprint]
        turns = layout and _extract_turns(record, layout)
        return (
            (fingerprint, None, [])
            if turns is None
            else (fingerprint, layout.name, turns)
        )


def _paths(value: Any, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path + _CONTAINER_MARKERS.get(type(child), "")
            yield from _paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _paths(child, f"{path}[]")


def _extract_turns(record: Any, layout: Layout) -> list[tuple[str, str]] | None:
    """Return a record's turns, or None if a message lacks every text field (null counts as present)."""
    turns = []
    for source in layout.sources:
        for index, value in enumerate(_get_values_at_path(record, source.each)):
            texts = [
                text
                for path in source.text
                for text in _get_strings_at_path(value, path)
            ]
            payloads = (
                payload
                for path in source.data
                for payload in _get_values_at_path(value, path)
                if payload
            )
            texts += [
                _replace_lone_surrogates(
                    item if isinstance(item, str) else _to_json(item)
                )
                for item in payloads
            ]
            if (
                source.role_at
                and not texts
                and set(_paths(value)).isdisjoint(source.text)
            ):
                return None
            explicit_roles = (
                _get_strings_at_path(value, source.role_at) if source.role_at else []
            )
            if texts or source.role_at:
                role = (
                    explicit_roles[0]
                    if explicit_roles
                    else source.roles[index % len(source.roles)]
                )
                turns.append(
                    (
                        layout.role_names.get(role, role),
                        "\n\n".join(filter(None, texts)),
                    )
                )
    return turns


def _to_json(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{_to_json(key)}: {_to_json(child)}" for key, child in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(_to_json, value)) + "]"
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _get_values_at_path(value: Any, path: str) -> list[Any]:
    values = [value]
    for step in _PATH_STEP_PATTERN.findall(path):
        if step == "[]":
            values = [
                child
                for parent in values
                if isinstance(parent, list)
                for child in parent
            ]
        else:
            values = [parent.get(step) for parent in values if isinstance(parent, dict)]
    return values


def _get_strings_at_path(value: Any, path: str) -> list[str]:
    return [
        _replace_lone_surrogates(text)
        for text in _get_values_at_path(value, path)
        if isinstance(text, str)
    ]


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with `?`."""
    return text.encode(errors="replace").decode()
