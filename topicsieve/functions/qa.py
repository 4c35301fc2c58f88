"""Expressions over the QA columns of a record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    substring,
    when,
)

from topicsieve.functions.arrays import empty_if_null
from topicsieve.functions.text import strip
from topicsieve.schemas import QA_COLUMNS, QA_FILE_FIELDS, QA_LIST_COLUMNS

ANSWERS = ("yes", "no", "maybe")


def coalesce_with_default(name: str) -> Column:
    """Return a QA column with nulls replaced by '' or []."""
    return empty_if_null(name) if name in QA_LIST_COLUMNS else coalesce(name, lit(""))


def columns_with_defaults() -> dict[str, Column]:
    """Return all nine QA columns with defaults applied, for ``DataFrame.withColumns``."""
    return {name: coalesce_with_default(name) for name in QA_COLUMNS}


def passage_text() -> Column:
    """Build the passage a question should retrieve: contexts and long answer, one per line."""
    return concat_ws("\n", "contexts", coalesce_with_default("long_answer"))


def retrieval_text() -> Column:
    """Join the question, contexts and long answer with newlines, and strip the result."""
    return strip(concat_ws("\n", coalesce_with_default("question"), passage_text()))


def unstripped_retrieval_text() -> Column:
    """Build the unstripped text used by file ingestion. Missing contexts leave an empty line."""
    contexts = concat_ws("\n", "contexts")
    return concat_ws(
        "\n",
        coalesce_with_default("question"),
        contexts,
        coalesce_with_default("long_answer"),
    )


def file_fields() -> list[Column]:
    """Return the QA columns with the field names and order used in keyed QA files."""
    return [col(column).alias(field) for column, field in QA_FILE_FIELDS.items()]


def answer(decision: Column | str) -> Column:
    """Normalize case and padding to give 'yes', 'no' or 'maybe'. Other values become null."""
    normalized = lower(strip(decision))
    return when(normalized.isin(*ANSWERS), normalized)


def year_number(year: Column) -> Column:
    """Cast the year to an integer if it is exactly four ASCII digits, otherwise return null."""
    return when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int"))


def is_held_out(doc_id: Column | str) -> Column:
    """Check whether an id is in the deterministic 25% holdout set reserved for evaluation."""
    return substring(md5(doc_id), 1, 1) < "4"
