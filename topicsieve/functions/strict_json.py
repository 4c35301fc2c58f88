"""Strict, type-aware JSON parsing built on ``from_json``.

Two behaviors of ``from_json`` would let invalid data through.

First, it stops after the first value and ignores trailing text. To detect this, the text is parsed
in an array between two random sentinels that the input cannot predict. The sentinels end up first
and third only if the text is exactly one value.

Second, it coerces any value to a string when the schema asks for one, so the string ``"[1]"`` and
the array ``[1]`` are indistinguishable, and it reformats numbers in the process. To prevent this,
the text is first *marked* with type prefixes: every JSON string gets a leading space, and every
number becomes a string of ``#`` followed by its original literal. The first character of a marked
value then identifies its type, and ``plain_text`` removes the prefixes.
"""

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from topicsieve.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL = secrets.token_hex(8)
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
# Matches the next number outside a string. A number used as a key stays unquoted, and so invalid.
_NEXT_NUMBER_PATTERN = rf'\G((?:"[^"]*+"|[^-"0-9]++)*+)({NUMBER_PATTERN})(?!\s*+:)'
_MARKED_STRING_PATTERN = r'(") ((?:[^"\\]++|\\.)*+")|"#([^"]*+)"'


def _parse_with_sentinels(
    text: Column,
    value_type: str,
    sentinel_template: str,
    extract_sentinel: Callable[[Column], Column],
) -> Column:
    """Return ``[sentinel, value, sentinel]``, or null unless ``text`` is one ``value_type`` value."""
    sentinel_json = sentinel_template % _SENTINEL
    wrapped = concat(
        lit(f'{{"sealed":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )

    def validate_sentinels(parsed: Column) -> Column:
        values = parsed["sealed"]
        first = extract_sentinel(get(values, 0))
        third = extract_sentinel(get(values, 2))
        return when(
            parsed["corrupt"].isNull() & (first == _SENTINEL) & (third == _SENTINEL),
            values,
        )

    schema = f"sealed array<{value_type}>, corrupt string"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), validate_sentinels)


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return _parse_with_sentinels(
        text, "string", '"%s"', lambda sentinel: sentinel
    ).isNotNull()


def parse_list(text: Column) -> Column:
    """Parse a JSON array into strings (compact JSON for nested values); null for other input."""

    def parse_items(json: Column) -> Column:
        return get(
            _parse_with_sentinels(
                json, "array<string>", '["%s"]', lambda sentinel: get(sentinel, 0)
            ),
            1,
        )

    may_contain_numbers = text.rlike(r"[\[,:]\s*+-?[0-9]")
    unmarked = transform(parse_items(_mark_numbers(text)), plain_text)
    return when(may_contain_numbers, unmarked).otherwise(parse_items(text))


def parse_field(text: Column, name: str, field_type: str) -> Column:
    """Extract one typed field from a JSON object; null for other input or a type mismatch."""
    value_type = f"struct<`{name}`: {field_type}, seal: string>"
    values = _parse_with_sentinels(
        text, value_type, '{"seal":"%s"}', lambda sentinel: sentinel["seal"]
    )
    return get(values, 1)[name]


def _mark_numbers(text: Column) -> Column:
    # Once escaped backslashes and quotes are rewritten as Unicode escapes, every remaining quote
    # opens or closes a string. The space added after a closing quote is insignificant whitespace.
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        text = replace(text, lit(old), lit(new))
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"#$2"')


def parse_object(text: Column) -> Column:
    """Parse a JSON object into its ``members``; null for other input."""
    parse_args = (
        "map<string,string>",
        '{"seal":"%s"}',
        lambda sentinel: sentinel["seal"],
    )
    return _deduplicate_members(
        get(_parse_with_sentinels(_mark_numbers(text), *parse_args), 1)
    )


def members(marked_object: Column) -> Column:
    """Return each distinct key's ``name``, last marked ``value`` and ``repeated`` flag."""
    return _deduplicate_members(
        from_json(marked_object, "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def _deduplicate_members(parsed: Column) -> Column:
    indexed_entries = transform(
        map_entries(parsed),
        lambda entry, index: struct(
            entry["key"].alias("key"), index.alias("at"), entry["value"].alias("value")
        ),
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def build_member_if_last(entry: Column, index: Column) -> Column:
            key = entry["key"]
            member = struct(
                substr(key, lit(2)).alias("name"),
                entry["value"].alias("value"),
                key.eqNullSafe(get(sorted_entries, index - 1)["key"]).alias("repeated"),
            )
            return when(~key.eqNullSafe(get(sorted_entries, index + 1)["key"]), member)

        return array_compact(transform(sorted_entries, build_member_if_last))

    return let(sort_array(indexed_entries), keep_last_per_key)


def fields(marked_object: Column, field_mapping: Mapping[str, str]) -> Column:
    """Extract a struct of marked values. ``field_mapping`` maps struct fields to JSON fields."""
    source_schema = ", ".join(
        f"` {json_name}` string" for json_name in field_mapping.values()
    )
    target_schema = ", ".join(f"{name}: string" for name in field_mapping)
    return from_json(marked_object, source_schema, _STRICT_JSON_OPTIONS).cast(
        f"struct<{target_schema}>"
    )


def json_type(marked: Column) -> Column:
    """Return a marked value's type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def plain_text(marked: Column) -> Column:
    """Remove type prefixes, returning a string's content or any other value's compact JSON."""
    is_string_or_number = marked.startswith(" ") | marked.startswith("#")
    unmarked = regexp_replace(marked, _MARKED_STRING_PATTERN, "$1$2$3")
    return when(is_string_or_number, substr(marked, lit(2))).otherwise(unmarked)


def scalar_text(marked: Column) -> Column:
    """Return the ``plain_text`` of a string, number or boolean; null for other values."""
    return when(~marked.startswith("[") & ~marked.startswith("{"), plain_text(marked))


def list_texts(marked: Column) -> Column:
    """Return the ``plain_text`` of each item in an array; null for other values."""
    items = from_json(marked, "array<string>", _STRICT_JSON_OPTIONS)
    return when(marked.startswith("["), transform(items, plain_text))


def quote(text: Column) -> Column:
    """Serialize a string as JSON without escaping non-ASCII characters. Null becomes ``null``."""
    return let(to_json(array(text)), lambda json: json.substr(lit(2), length(json) - 2))


def format_list(items: Column | str) -> Column:
    """Serialize a string array as JSON in the style ``["a", "b"]``, with lowercase hex escapes."""

    def lowercase_hex_escapes(json: Column) -> Column:
        lowercased = json
        for digit in "ABCDEF":
            escape_pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
            lowercased = regexp_replace(
                lowercased, escape_pattern, f"$1{digit.lower()}"
            )
        return when(json.contains("\\u00"), lowercased).otherwise(json)

    json_array = concat(lit("["), array_join(transform(items, quote), ", "), lit("]"))
    return let(json_array, lowercase_hex_escapes)
