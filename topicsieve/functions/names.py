"""Expressions that build output directory and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    lower,
    md5,
    octet_length,
    regexp_count,
    regexp_replace,
    substring,
    translate,
    when,
)

from topicsieve.functions.arrays import let
from topicsieve.functions.text import ASCII_WHITESPACE, first_word

UNKNOWN_CATEGORY = "unknown"
# Topic file labels: the fallback for blank text, the maximum length and the characters to remove.
DEFAULT_LABEL = "default_query"
MAX_LABEL_CHARS = 100
UNSAFE_LABEL_CHARS = '\\/*?:"<>|'

# File systems allow 255 bytes per name; this leaves room for a prefix such as ``column=``.
MAX_NAME_BYTES = 200


def category_partition(subjects: Column | str) -> Column:
    """The category that an article is filed under, such as ``case_report_series``."""
    joined = translate(array_join(subjects, ", "), "[]", "")
    slug = lower(regexp_replace(joined, f"[{ASCII_WHITESPACE}/]+", "_"))
    return let(slug, lambda name: when(name != "", name).otherwise(UNKNOWN_CATEGORY))


def file_label(topic_text: Column | str) -> Column:
    """Return the first word of a topic's text, sanitized for use in a file name."""
    word = first_word(topic_text)
    sanitized = substring(translate(word, UNSAFE_LABEL_CHARS, ""), 1, MAX_LABEL_CHARS)
    return when(word != "", sanitized).otherwise(DEFAULT_LABEL)


def to_folder_name(value: Column) -> Column:
    """Return the value if it fits a directory name once escaped, else a prefix plus its hash."""
    escaped_char_count = regexp_count(value, lit(r"[\p{ASCII}&&[^\w,.&() -]]"))
    within_limit = octet_length(value) + 2 * escaped_char_count <= MAX_NAME_BYTES
    return when(within_limit, value).otherwise(
        concat_ws("~", substring(value, 1, 40), md5(value))
    )
