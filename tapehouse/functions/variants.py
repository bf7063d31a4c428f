"""Typed access to loosely typed JSON through Spark's VARIANT type.

Providers send a number in one response and "n/a" in the next. A variant preserves each value's JSON
type, so a mistyped field becomes null without invalidating the record. A variant is limited to
128 MiB, so unbounded arrays are parsed with `document`, as one variant per record.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import let, evaluate_once

_NO_LIMIT = str(2**31 - 1)
# By default, Spark's JSON readers treat long strings, long numbers and deep nesting as malformed.
UNLIMITED_JSON_OPTIONS = {
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}
# Variants are copied recursively, which overflows an executor's stack at about twice this depth.
MAX_DEPTH = 500
# Spark's parser rejects field names over 50,000 UTF-16 code units; the limit is not configurable.
MAX_FIELD_NAME_LENGTH = 25_000

_STRICT_JSON_OPTIONS = UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# JSON up to this size cannot exceed the variant size limit.
_SAFE_SIZE_BYTES = 2**23
# Spark's parser stops after the first value and ignores trailing content. To detect it, the input
# is wrapped between two sentinel keys, which are random so that the input cannot forge them.
_BEFORE, _AFTER = (f"k{secrets.token_hex(8)}" for _ in range(2))
_WRAPPER_DEPTH = 2
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALID_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\u\p{XDigit}{4}|\\["\\/bfnrt])'


def with_parsed_json(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a parsed JSON column that is evaluated once per row.

    For duplicate keys, the last value is kept. Spark only supports this through a session config
    that is read at execution time, so this function enables it and leaves it enabled.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.withColumn(name, evaluate_once(parsed))


def document(body: Column | str, sql_type: str) -> Column:
    """Parse JSON as `sql_type`, returning null if it is invalid or does not match that type.

    Valid JSON never becomes null because of its size. Values nested deeper than `MAX_DEPTH` are
    read as JSON strings, field names too long for the parser are truncated to
    `MAX_FIELD_NAME_LENGTH`, and a record too large for a variant raises an error.
    These fallbacks only run when the first parse fails.
    """

    def retry_parse(truncated: Column) -> Column:
        size = F.octet_length(truncated)
        is_too_deep = (
            (size > 2 * MAX_DEPTH)
            & ~_is_single_json_value(truncated, MAX_DEPTH)
            & _is_single_json_value(truncated)
        )
        is_retryable = (size > _SAFE_SIZE_BYTES) | (size < F.octet_length(body))
        return let(
            F.when(is_too_deep, _stringify_deep_values(truncated)).when(
                is_retryable, truncated
            ),
            parse_or_raise,
        )

    def parse_or_raise(json_text: Column) -> Column:
        matches_schema = F.isnotnull(
            _parse_json_as(json_text, sql_type.replace("variant", "string"))
        )
        size_error = F.raise_error(
            "A valid JSON record is too large for Spark's VARIANT type"
        )
        return F.coalesce(
            _parse_json_as(json_text, sql_type), F.when(matches_schema, size_error)
        )

    return F.coalesce(
        _parse_json_as(body, sql_type), let(_truncate_field_names(body), retry_parse)
    )


def is_valid(body: Column | str) -> Column:
    """Check whether the text is exactly one JSON value. It is only scanned, so any size works."""
    return let(_truncate_field_names(body), _is_single_json_value)


def records(body: Column | str, field: str | None = None) -> Column:
    """Parse the JSON array at the top level, or under `field`, into one variant per element."""
    if field is None:
        return document(body, "array<variant>")
    return document(body, f"struct<{field}: array<variant>>")[field]


def record(body: Column) -> Column:
    """Parse JSON as a single variant, or null if invalid. Oversized input raises an error."""
    return document(body, "variant")


def without_nan(body: Column | str) -> Column:
    """Replace the non-standard NaN literals in DataFrame exports with null, except in strings."""
    return F.regexp_replace(
        body, rf'\G((?:[^"N]++|{_JSON_STRING_PATTERN})*+)NaN', "$1null"
    )


def _parse_json_as(body: Column | str, sql_type: str) -> Column:
    """Parse the text as exactly one JSON value of `sql_type`, returning null on failure."""
    wrapped = F.concat(
        F.lit(f'{{"all":{{"{_BEFORE}":'), body, F.lit(f',"{_AFTER}":null}}}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_single_value = F.map_keys(parsed["all"]) == F.lit([_BEFORE, _AFTER])
        return F.when(
            is_single_value & parsed["broken"].isNull(), parsed["all"][_BEFORE]
        )

    schema = f"all map<string, {sql_type}>, broken string"
    return let(
        F.from_json(wrapped, schema, _strict_json_options(MAX_DEPTH)), unwrap_if_valid
    )


def _is_single_json_value(body: Column, max_depth: int | None = None) -> Column:
    """Check whether Spark's parser accepts the text as exactly one JSON value.

    The text must parse both as array content and as a field value. Trailing content that is valid
    in one position is invalid in the other.
    """
    wrapped = F.concat(
        F.lit('{"a":['), body, F.lit('],"b":'), body, F.lit(f',"{_AFTER}":true}}')
    )
    return let(
        F.from_json(
            wrapped, f"{_AFTER} boolean, broken string", _strict_json_options(max_depth)
        ),
        lambda parsed: parsed[_AFTER].isNotNull() & parsed["broken"].isNull(),
    )


def _truncate_field_names(body: Column | str) -> Column:
    """Truncate overlong field names. Malformed names are left as is, so they remain invalid."""
    name_prefix = rf'"{_VALID_CHARACTER_PATTERN}{{{MAX_FIELD_NAME_LENGTH}}}+'
    # Consume every other string whole, even an unterminated one, to keep matching linear-time.
    pattern = rf'({name_prefix}){_VALID_CHARACTER_PATTERN}++("\s*+:)|({_JSON_STRING_PATTERN}?)'
    may_have_long_name = F.octet_length(body) > 2 * MAX_FIELD_NAME_LENGTH
    return F.when(
        may_have_long_name, F.regexp_replace(body, pattern, "$1$2$3")
    ).otherwise(F.concat(body))


def _stringify_deep_values(body: Column) -> Column:
    """Convert arrays and objects nested deeper than `MAX_DEPTH` to strings. Expects valid JSON."""
    token_pattern = rf'\G(?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN})*+[\[\]{{}}]'

    def make_state(depth: Column, offset: Column, split_offsets: Column) -> Column:
        return F.struct(
            depth.alias("depth"), offset.alias("offset"), split_offsets.alias("cuts")
        )

    def update_state(acc: Column, token: Column) -> Column:
        is_opening = F.right(token, F.lit(1)).isin("[", "{").cast("int")
        end = acc["offset"] + F.octet_length(token)
        split_offsets = acc["cuts"]
        is_boundary = acc["depth"] + is_opening == MAX_DEPTH + 1
        split_offsets = F.when(
            is_boundary, F.array_append(split_offsets, end - is_opening)
        ).otherwise(split_offsets)
        return make_state(acc["depth"] + 2 * is_opening - 1, end, split_offsets)

    def join_segments(final_state: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = F.coalesce(
                F.get(final_state["cuts"], index + 1), final_state["offset"]
            )
            segment = F.substr(body.cast("binary"), start + 1, end - start).cast(
                "string"
            )
            quoted = F.btrim(F.to_json(F.array(segment)), F.lit("[]"))
            return F.when(index % 2 == 0, segment).otherwise(quoted)

        return F.array_join(F.transform(final_state["cuts"], render_segment), "")

    tokens = F.regexp_extract_all(body, F.lit(token_pattern), 0)
    return F.aggregate(
        tokens, make_state(F.lit(0), F.lit(0), F.lit([0])), update_state, join_segments
    )


def _strict_json_options(max_depth: int | None) -> dict[str, str]:
    if max_depth is None:
        return _STRICT_JSON_OPTIONS
    return _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(max_depth + _WRAPPER_DEPTH)}


def get_variant(node: Column | str, path: str) -> Column:
    """Return the variant at `path`, or null if the path does not exist."""
    return F.try_variant_get(node, path, "variant")


def items(node: Column | str, path: str = "$") -> Column:
    """Return the elements of the JSON array at `path`, or null if it is not an array."""
    return F.try_variant_get(node, path, "array<variant>")


def fields(node: Column | str, path: str = "$") -> Column:
    """Return the JSON object at `path` as a map, or null if it is not an object."""
    return F.try_variant_get(node, path, "map<string,variant>")


def text(node: Column | str, path: str = "$") -> Column:
    """Return the value at `path` cast to a string, including numeric values."""
    return F.try_variant_get(node, path, "string")


def get_variant_type(node: Column | str, path: str = "$") -> Column:
    """Return the SQL type of the value at `path`, e.g. STRING, BIGINT, or VOID for a JSON null."""
    return F.schema_of_variant(get_variant(node, path))


def string(node: Column | str, path: str = "$") -> Column:
    """Return the value at `path` if it is a JSON string, otherwise null."""
    return F.when(get_variant_type(node, path) == "STRING", text(node, path))


def number(node: Column | str, path: str = "$", sql_type: str = "double") -> Column:
    """Return the value at `path` if it is a JSON number; numeric strings and booleans give null."""
    is_number = ~get_variant_type(node, path).isin("STRING", "BOOLEAN")
    return F.when(is_number, F.try_variant_get(node, path, sql_type))


def get_integer(node: Column | str, path: str = "$") -> Column:
    """Return the value at `path` if it is a JSON number with no fraction or exponent, else null."""
    return F.when(
        get_variant_type(node, path) == "BIGINT",
        F.try_variant_get(node, path, "bigint"),
    )
