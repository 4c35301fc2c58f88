"""Whitespace handling, tokenization and the minimum-length check applied before embedding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
)

ASCII_WHITESPACE = "\t\n\v\f\r "
# Unicode's White_Space characters and the separators U+001C to U+001F.
_OTHER_WHITESPACE_CODE_POINTS = (
    *range(0x1C, 0x20),
    *(0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
UNICODE_WHITESPACE = ASCII_WHITESPACE + "".join(map(chr, _OTHER_WHITESPACE_CODE_POINTS))
# The same set as a regex character class, where listing every character would be slow.
_WHITESPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

MIN_EMBEDDABLE_CHARS = 5


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def is_embeddable(text: Column | str) -> Column:
    """Check whether the stripped text meets the minimum length for embedding."""
    return coalesce(length(strip(text)) >= MIN_EMBEDDABLE_CHARS, lit(False))


def first_word(text: Column | str) -> Column:
    """Return the first run of non-whitespace characters, or '' for blank text."""
    return regexp_extract(text, f"[^{_WHITESPACE_CHAR_CLASS}]+", 0)


def words_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text.

    Joins that only compare texts for equality shuffle this digest instead of the full text.
    """
    return unhex(
        sha2(regexp_replace(strip(text), f"[{_WHITESPACE_CHAR_CLASS}]+", " "), 256)
    )


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
