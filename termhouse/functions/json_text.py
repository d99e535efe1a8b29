"""Column expressions to validate JSON strings and extract their members.

Spark's parsers do not strictly follow RFC 8259: ``try_parse_json`` ignores content after the first
value and rejects duplicate keys, ``from_json`` accepts single quotes, and both fail on deep nesting
and long numbers. This module parses with regular expressions instead, which have no such limits.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    translate,
    when,
)

from termhouse.functions.columns import ColumnOrName, as_column, let, matches_fully

# RFC 8259 tokens. Possessive quantifiers keep matching linear in the payload length.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_WHITESPACE = r"[ \t\r\n]"
_TOKENS = rf"(?:{_STRING}|{_LITERAL}|[\[\]{{}}:,]|{_WHITESPACE})++"

# Fast path for typical payloads: a flat object of non-negative integers and escape-free strings.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}: ?+(?:{_PLAIN_STRING}|0|[1-9][0-9]*+)"
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}"

# Reduce a document to a structural skeleton with 0 for each leaf value. An object's first key
# becomes an opening parenthesis, and each subsequent key becomes a semicolon.
_SKELETON_REPLACEMENTS = (
    (_STRING, '"'),
    (_LITERAL, "0"),
    (f"{_WHITESPACE}++", ""),
    (r'\{":', "("),
    (',":', ";"),
    (r'\[\]|\{\}|"', "0"),
)
_NESTED_VALUE = r"[\[(]*+0[\]}]*+"
_SKELETON_PATTERN = f"{_NESTED_VALUE}(?:[,;]{_NESTED_VALUE})*+"


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a single well-formed JSON value, returning null for null input.

    Typical payloads take a single-regex fast path. Anything else must consist of JSON tokens in a
    valid order (checked on the skeleton) and have balanced brackets.
    """
    skeleton = text = as_column(text)
    for pattern, replacement in _SKELETON_REPLACEMENTS:
        skeleton = regexp_replace(skeleton, pattern, replacement)
    is_well_formed = matches_fully(text, _TOKENS) & let(skeleton, _is_well_nested)
    return when(matches_fully(text, _PLAIN_OBJECT), True).otherwise(is_well_formed)


def _is_well_nested(skeleton: Column) -> Column:
    def update_stack(stack: Column, bracket: Column) -> Column:
        closing = translate(bracket, "[(", "]}")
        pushed = concat(closing, stack)
        popped = substr(stack, lit(2))
        return when(closing != bracket, pushed).when(stack.startswith(bracket), popped)

    # Treat each separator as closing and reopening its container, so it must match the container type.
    expanded = regexp_replace(regexp_replace(skeleton, ",", "]["), ";", "}(")
    brackets = regexp_extract_all(expanded, lit("[^0]"), 0)
    return matches_fully(skeleton, _SKELETON_PATTERN) & aggregate(
        brackets, lit(""), update_stack
    ).eqNullSafe("")


def json_or_null(text: ColumnOrName) -> Column:
    """Return ``text`` unchanged if it is well-formed JSON, otherwise null."""
    return when(is_json(text), as_column(text))


def extract_string_member(document: ColumnOrName, name: str) -> Column:
    """Return the decoded member ``name`` of well-formed JSON, or null if missing or not a string.

    Only top-level members are considered. For duplicate keys, the last occurrence is used.
    """
    fast_pattern = rf'(?s)\A.*[{{,] ?"{re.escape(name)}": ?("[^"]*+")?'
    fast_match = regexp_extract(document, fast_pattern, 1)
    raw_value = when(matches_fully(document, _PLAIN_OBJECT), fast_match).otherwise(
        _extract_raw_member(document, name)
    )
    return let(raw_value, _decode_string)


def _extract_raw_member(document: ColumnOrName, name: str) -> Column:
    """Return the member's raw string literal, including quotes, or an empty string if it has none."""
    name_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name
    )
    key_pattern = rf'\A"{name_pattern}"{_WHITESPACE}*+:{_WHITESPACE}*+'
    token_pattern = (
        rf"{_STRING}(?:{_WHITESPACE}*+:{_WHITESPACE}*+(?:{_STRING})?)?|[\[\]{{}}]"
    )

    def make_state(depth: Column, raw_value: Column) -> Column:
        return struct(depth.alias("depth"), raw_value.alias("found"))

    def update_state(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        raw_value = when(
            (acc.depth == 1) & token.rlike(key_pattern),
            regexp_replace(token, key_pattern, ""),
        )
        return make_state(acc.depth + depth_delta, raw_value.otherwise(acc.found))

    tokens = regexp_extract_all(document, lit(token_pattern), 0)
    return aggregate(tokens, make_state(lit(0), lit("")), update_state).found


def _decode_string(written: Column) -> Column:
    unescaped = from_json(concat(lit("["), written, lit("]")), "array<string>")[0]
    unquoted = substring(written, 2, length(written) - 2)
    return when(written.contains("\\"), unescaped).when(written != "", unquoted)
