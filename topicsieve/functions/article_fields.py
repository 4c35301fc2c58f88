"""Field extraction rules that flatten an article's outline into a record.

There are two rule sets. The *legacy* rules select by position and read only an element's direct
text, which loses ids, dates, inline markup and every paragraph inside a section. They are kept so
that earlier exports can be reproduced. The *corrected* rules preserve all of these.

The input columns are the outline parts produced by ``operators.article_outline``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat_ws,
    format_string,
    get,
    regexp_extract,
    transform,
    when,
)

from topicsieve.functions.arrays import null_if_empty

ARTICLE_FIELDS = [
    "pmc_id",
    "category",
    "title",
    "authors",
    "publication_date",
    "body_text",
]
PARAGRAPH_SEPARATOR = "\n\n"

TextExtractor = Callable[[Column], Column]


def own_text(element: Column) -> Column:
    """Join an element's direct text nodes with spaces, excluding the text of child elements."""
    return array_join(element["runs"], " ")


def full_text(element: Column) -> Column:
    """Return all text in an element, including the text of its descendants."""
    return element["text"]


def extract_article_id(id_type: str) -> Column:
    """Return the article's first identifier of the given type, such as 'pmc' or 'pmid'."""
    matches = F.filter("ids", lambda article_id: article_id["id_type"] == id_type)
    return full_text(get(matches, 0)["value"])


def _format_person_name(contributor: Column, extract_text: TextExtractor) -> Column:
    return concat_ws(
        ", ",
        extract_text(contributor["surname"]),
        extract_text(contributor["given_names"]),
    )


def _format_contributor_name(contributor: Column) -> Column:
    is_person = (
        contributor["surname"].isNotNull() | contributor["given_names"].isNotNull()
    )
    return when(is_person, _format_person_name(contributor, full_text)).otherwise(
        contributor["group_name"]
    )


def _parse_valid_date(date: Column, extract_text: TextExtractor) -> Column:
    """Parse a date, returning null unless year, month and day are numeric and form a valid date."""
    year, month, day = (
        regexp_extract(extract_text(date[part]), r"\A[0-9]+\z", 0).try_cast("int")
        for part in ("year", "month", "day")
    )
    iso_date = format_string("%04d-%02d-%02d", year, month, day)
    return when(year.between(1, 9999), iso_date.try_cast("date"))


def legacy_fields() -> dict[str, Column]:
    """Return the legacy field expressions.

    These use the second id, the title as text runs, only the first date, and only the paragraphs
    outside sections.
    """
    paragraphs = null_if_empty(transform("lead_paragraphs", own_text))
    return {
        "pmc_id": own_text(get("ids", 1)["value"]),
        "category": null_if_empty(transform("subjects", own_text)),
        "title": col("article_title")["runs"],
        "authors": null_if_empty(
            transform(
                "contributors", lambda author: _format_person_name(author, own_text)
            )
        ),
        "publication_date": _parse_valid_date(get("dates", 0), own_text),
        "body_text": array_join(paragraphs, PARAGRAPH_SEPARATOR),
    }


def corrected_fields() -> dict[str, Column]:
    """Return the corrected field expressions.

    These select the id by type and include the full title, group authors, the first valid date
    and every body paragraph.
    """
    dates = transform("dates", lambda date: _parse_valid_date(date, full_text))
    paragraphs = null_if_empty(col("paragraphs.paragraph_text"))
    return {
        "pmc_id": extract_article_id("pmc"),
        "category": null_if_empty(transform("subjects", full_text)),
        "title": full_text(col("article_title")),
        "authors": null_if_empty(
            array_compact(transform("contributors", _format_contributor_name))
        ),
        "publication_date": get(array_compact(dates), 0),
        "body_text": array_join(paragraphs, PARAGRAPH_SEPARATOR),
    }


@dataclass(frozen=True)
class ArticleRules:
    """A set of field extraction rules, with its required outline parts and output schema."""

    fields: Callable[[], dict[str, Column]]
    body_part: str
    title_type: str

    @property
    def parts(self) -> list[str]:
        return [
            "ids",
            "subjects",
            "article_title",
            "contributors",
            "dates",
            self.body_part,
        ]

    @property
    def schema(self) -> str:
        return (
            f"file_id bigint, pmc_id string, category array<string>, title {self.title_type}, "
            "authors array<string>, publication_date date, body_text string"
        )


LEGACY_RULES = ArticleRules(legacy_fields, "lead_paragraphs", "array<string>")
CORRECTED_RULES = ArticleRules(corrected_fields, "paragraphs", "string")
