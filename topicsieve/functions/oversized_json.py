"""Fallback parser for JSON that Spark rejects only because of its nesting depth or key length.

The result matches ``strict_json.parse_object`` in every part that jobs read. To let Spark parse
the records, array items that are arrays or objects are serialized as marked text (see
``strict_json``), and object-valued fields are emptied. Each record also lists the full name and
JSON type of all its ``fields``. Names that may be too long for Spark's parser appear only there.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, nullif, octet_length, replace
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topicsieve.functions.strict_json import NUMBER_PATTERN

# Limits of Spark's JSON parser.
MAX_DEPTH, MAX_NAME_LENGTH = 1000, 50_000

FIELDS_TYPE = "array<struct<field_name: string, json_type: string>>"

_MEMBER_TYPE = (
    f"struct<name: string, value: string, repeated: boolean, fields: {FIELDS_TYPE}>"
)
_RESULT_SCHEMA = f"is_valid boolean, members array<{_MEMBER_TYPE}>"
_JSON_TYPES = {type(None): "null", bool: "boolean", list: "array", tuple: "object"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_RE = re.compile(
    rf'({_STRING_PATTERN})|({NUMBER_PATTERN})(?!\s*+:)|".*|.', re.DOTALL
)
# Nesting depths of a record's field and of an item in an array-valued field.
_FIELD, _ITEM = 3, 4


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _load_json(text: str):
    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=tuple)


def _flatten_nested_json(text: str) -> str:
    """Mark the text and flatten it bottom-up, validating each array or object as it closes."""
    stack: list[tuple[int, list[str]]] = [(0, [])]
    for token in _TOKEN_RE.finditer(text):
        if token[0] in "[{":
            stack.append((token.start(), []))
        string, number = token.groups()
        marked = f'" {string[1:]}' if string else f'"#{number}"' if number else token[0]
        stack[-1][1].append(marked)
        if token[0] in "]}" and len(stack) > 1:
            start, parts = stack.pop()
            parsed = _load_json(fragment := "".join(parts))
            if len(stack) == _ITEM:
                compact = re.sub(
                    rf"({_STRING_PATTERN})|\s+", r"\1", text[start : token.end()]
                )
                fragment = f"[{json.dumps(f'#{compact}')}]"
            elif len(stack) > _ITEM or len(stack) == _FIELD and token[0] == "}":
                fragment = "{}"
            elif len(stack) == _FIELD:
                fragment = json.dumps(
                    [item[0] if type(item) is list else item for item in parsed]
                )
            stack[-1][1].append(fragment)
    if len(stack) > 1:
        raise ValueError("a bracket is not closed")
    return "".join(stack[0][1])


def _as_marked_value(value) -> str | None:
    if type(value) is tuple:
        parsable_fields = (
            field for field in value if len(field[0]) <= MAX_NAME_LENGTH // 4
        )
        value = {
            name: {} if field_value == () else field_value
            for name, field_value in parsable_fields
        }
    return value if value is None or type(value) is str else json.dumps(value)


def _get_json_type(value) -> str:
    return _JSON_TYPES.get(type(value)) or (
        "number" if value.startswith("#") else "string"
    )


def _get_field_types(value) -> list[tuple] | None:
    """Return a record's distinct field names, each with the JSON type of its last value."""
    if type(value) is not tuple:
        return None
    return list(
        {
            name[1:].encode(errors="replace"): _get_json_type(field_value)
            for name, field_value in value
        }.items()
    )


def _read(raw_json: bytes) -> dict:
    try:
        parsed = _load_json(_flatten_nested_json(raw_json.decode(errors="replace")))
    except ValueError:
        return {"is_valid": False}
    if type(parsed) is not tuple:
        return {"is_valid": True}
    members: dict[str, tuple] = {}
    for name, value in parsed:
        # An unpaired surrogate is valid JSON but not valid UTF-8. Replace it with "?" as Spark does.
        name_and_value = name[1:], _as_marked_value(value)
        encoded = (text and text.encode(errors="replace") for text in name_and_value)
        members[name] = (*encoded, name in members, _get_field_types(value))
    return {"is_valid": True, "members": list(members.values())}


def may_exceed_limits(text: Column) -> Column:
    """Cheaply check whether the text could be near a parser limit, with no false negatives."""
    size = octet_length(text)
    size_without_open_brackets = octet_length(
        replace(replace(text, lit("[")), lit("{"))
    )
    return (size > 0.9 * MAX_NAME_LENGTH) | (
        size - size_without_open_brackets > 0.9 * MAX_DEPTH
    )


def read_again(refused: Column) -> Column:
    """Reparse JSON that Spark rejected into ``is_valid`` and, for an object, its ``members``.

    Returns null for null or empty input.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)

    @arrow_udf(result_schema)
    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _read(text) for text in texts.to_pylist()],
            to_arrow_type(result_schema),
        )

    return parse_batch.asNondeterministic()(nullif(refused, lit("")).cast("binary"))
