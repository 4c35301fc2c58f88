"""Convert QA records to and from the flat, string-only metadata that vector stores accept."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    split,
    struct,
    transform,
    when,
)

from topicsieve.functions import strict_json
from topicsieve.functions.text import strip
from topicsieve.schemas import METADATA_KEYS, QA_LIST_COLUMNS, QA_METADATA_KEYS

# Legacy entries store these two lists as delimited strings instead of JSON.
LEGACY_SEPARATORS = {"contexts": "\n", "meshes": ","}


def build_metadata(**values: Column) -> Column:
    """Build a stored entry's ``meta`` struct. Omitted keys are null."""
    null_string = lit(None).cast("string")
    return struct(*[values.get(key, null_string).alias(key) for key in METADATA_KEYS])


def encode_record(*, strip_text: bool) -> dict[str, Column]:
    """Serialize ``doc_id`` and the QA columns into ten non-null metadata values."""
    values = {"id": col("doc_id")}
    for column, key in QA_METADATA_KEYS.items():
        if column in QA_LIST_COLUMNS:
            value = strict_json.format_list(column)
        else:
            value = strip(column) if strip_text else col(column)
        values[key] = coalesce(value, lit(""))
    return values


def decode_list(text: Column, legacy_separator: str | None = None) -> Column:
    """Parse a JSON array, a delimited string or a single value into an array of stripped items."""
    json_items = when(
        text.contains("["), transform(strict_json.parse_list(text), strip)
    )
    fallback = when(text.isNull(), array())
    if legacy_separator:
        split_items = array_remove(transform(split(text, legacy_separator), strip), "")
        fallback = fallback.when(text.contains(legacy_separator), split_items)
    return coalesce(json_items, fallback.otherwise(array(strip(text))))


def restore_column(column: str) -> Column:
    """Deserialize one typed QA column from the ``meta`` column."""
    key = QA_METADATA_KEYS[column]
    value = col("meta")[key]
    if column in QA_LIST_COLUMNS:
        return decode_list(value, LEGACY_SEPARATORS.get(key))
    return coalesce(value, lit(""))


def restore_record() -> list[Column]:
    """Deserialize all nine typed QA columns from the ``meta`` column."""
    return [restore_column(column).alias(column) for column in QA_METADATA_KEYS]


def normalize_mesh_terms() -> Column:
    """Return an entry's distinct, lowercased MeSH terms (subject headings)."""
    return array_distinct(transform(array_compact(restore_column("meshes")), lower))


def headings() -> Column:
    """Return an entry's lowercased MeSH terms without nulls, empty strings or duplicates."""
    return array_remove(normalize_mesh_terms(), "")


def preferred_export_id(position: Column) -> Column:
    """Return an entry's preferred export key: its metadata id, falling back to its position."""
    ids = [nullif(col("meta")[key], lit("")) for key in ("id", "doc_id")]
    return coalesce(*ids, position.cast("string"))
