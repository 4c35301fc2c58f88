"""Build flat article records and the indexes and reports derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from topicsieve.functions.article_fields import (
    ARTICLE_FIELDS,
    CORRECTED_RULES,
    LEGACY_RULES,
    ArticleRules,
    full_text,
    extract_article_id,
)
from topicsieve.functions.names import category_partition
from topicsieve.operators.article_outline import extract_article_outlines
from topicsieve.operators.grouping import last_per_key, with_key_total
from topicsieve.schemas import DOCUMENT_KEY, UPLOAD_ORDER
from topicsieve.sources.scratch import materialize

ARTICLE_COLUMNS = ["file_id", *ARTICLE_FIELDS, "category_partition"]


def parse_articles(
    files_df: DataFrame,
    rules: ArticleRules = CORRECTED_RULES,
    keep_parts: Sequence[str] = (),
    *,
    row_tag: str | None = None,
    with_body: bool = True,
) -> DataFrame:
    """Parse each file into a row with its ``status`` and, if 'ok', the article fields and category.

    With ``row_tag``, a file produces one row per article. The body accounts for most of an
    article's size, so pass ``with_body=False`` when it isn't needed.
    """
    parts = list(dict.fromkeys([*rules.parts, *keep_parts]))
    fields = rules.fields()
    if not with_body:
        parts.remove(rules.body_part)
        del fields["body_text"]
    category = when(col("status") == "ok", category_partition("category"))
    return (
        extract_article_outlines(files_df, parts, row_tag)
        .withColumns(fields)
        .withColumn("category_partition", category)
        .drop(*[part for part in parts if part not in keep_parts])
    )


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") == "ok")


def get_latest_versions(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest upload for each non-null ``pmc_id``, including ``columns``."""
    with_id_df = parsed_df.filter(col("pmc_id").isNotNull())
    versions_df = with_id_df.select(*dict.fromkeys(["pmc_id", *UPLOAD_ORDER, *columns]))
    return last_per_key(versions_df, ["pmc_id"], UPLOAD_ORDER)


def validate_files(files_df: DataFrame) -> DataFrame:
    """Report each file's status and size, plus the missing fields of readable files."""
    with_size_df = files_df.withColumn(
        "n_bytes", coalesce(octet_length("xml_text"), lit(0))
    )
    missing_fields = array(*[when(col(name).isNull(), name) for name in ARTICLE_FIELDS])
    return parse_articles(with_size_df).select(
        "file_id",
        "file_path",
        "status",
        when(col("status") == "ok", array_compact(missing_fields)).alias(
            "missing_fields"
        ),
        col("n_bytes").cast("long"),
        "unreadable_text",
    )


def explode_paragraphs(articles_df: DataFrame, key: str) -> DataFrame:
    """Explode the ``paragraphs`` column into one row per paragraph, numbered from 1."""
    exploded_df = articles_df.select(
        key, posexplode("paragraphs").alias("at", "paragraph")
    )
    return exploded_df.select(key, (col("at") + 1).alias("paragraph_no"), "paragraph.*")


def paragraphs(files_df: DataFrame) -> DataFrame:
    """Return each file's body paragraphs with their position and section."""
    outlines_df = extract_article_outlines(
        files_df.select("file_id", "xml_text"), ["paragraphs"]
    )
    return explode_paragraphs(outlines_df, "file_id")


def identifiers(files_df: DataFrame) -> DataFrame:
    """Return each file's identifiers with the number of files that share each one."""
    id_structs = transform(
        "ids",
        lambda article_id: struct(
            article_id["id_type"].alias("id_type"),
            full_text(article_id["value"]).alias("id_value"),
        ),
    )
    position = col("at") + 1
    ids_df = (
        extract_article_outlines(files_df.select("file_id", "xml_text"), ["ids"])
        .select("file_id", id_structs.alias("ids"))
        .select("*", posexplode("ids").alias("at", "id"))
        .select(
            "file_id",
            position.alias("id_position"),
            "id.*",
            (array_position("ids", col("id")) == position).alias("first_in_file"),
        )
    )
    with_counts_df = with_key_total(
        materialize(ids_df, "identifiers"),
        ["id_type", "id_value"],
        col("first_in_file").cast("int"),
        spread_by="file_id",
    )
    return with_counts_df.withColumnRenamed("key_total", "n_files").drop(
        "first_in_file"
    )


def profile_schema(files_df: DataFrame) -> DataFrame:
    """Report occurrence, repetition and mixed-content counts for each XML element path."""
    counts_df = extract_article_outlines(
        files_df.select("xml_text"), ["elements"]
    ).select(inline("elements"))
    attributes_df = counts_df.select(
        "*", posexplode_outer("attributes").alias("at", "attribute")
    )
    attribute = when(~col("attribute").rlike("^xmlns(:|$)"), col("attribute"))

    def sum_once_per_file(value: Column) -> Column:
        return F.sum(when(col("at") > 0, 0).otherwise(value))

    return attributes_df.groupBy("element_path").agg(
        sum_once_per_file(lit(1)).alias("n_files"),
        sum_once_per_file(col("n_elements")).alias("n_elements"),
        F.max("max_repeats").alias("max_repeats"),
        sum_once_per_file(col("n_mixed")).alias("n_mixed"),
        sort_array(collect_set(attribute)).alias("attribute_names"),
    )


def _total_chars(text: Column | str) -> Column:
    return coalesce(F.sum(length(text)), lit(0))


def count_by_category(articles_df: DataFrame) -> DataFrame:
    """Aggregate record, distinct id and body text counts by category and publication year."""
    return articles_df.groupBy(
        "category_partition", year("publication_date").alias("pub_year")
    ).agg(
        count("*").alias("n_files"),
        count_distinct("pmc_id").alias("n_ids"),
        count_if(col("body_text") != "").alias("n_with_body"),
        _total_chars("body_text").alias("body_chars"),
    )


def contributors(files_df: DataFrame) -> DataFrame:
    """Build an author index from the latest version of each article."""
    parsed_df = parse_articles(files_df, with_body=False)
    latest_df = get_latest_versions(
        parsed_df, "authors", "category_partition", "publication_date"
    )
    authors_df = latest_df.select(
        "*", posexplode(array_distinct("authors")).alias("at", "author")
    )
    return authors_df.groupBy("author").agg(
        count("*").alias("n_articles"),
        count_if(col("at") == 0).alias("n_first"),
        sort_array(collect_set("category_partition")).alias("categories"),
        F.min("publication_date").alias("first_date"),
        F.max("publication_date").alias("last_date"),
    )


def audit_extraction(files_df: DataFrame) -> DataFrame:
    """Compare legacy and corrected extraction results per category, parsing each file once."""
    legacy_struct = struct(
        *[field.alias(name) for name, field in LEGACY_RULES.fields().items()]
    )
    parsed_df = filter_readable(
        parse_articles(
            files_df.select("xml_text"), CORRECTED_RULES, keep_parts=LEGACY_RULES.parts
        )
    )
    legacy = col("old")

    def count_mismatches(legacy_value: Column, name: str) -> Column:
        return count_if(~legacy_value.eqNullSafe(col(name)))

    def count_missing(legacy_value: Column, name: str) -> Column:
        return count_if(legacy_value.isNull() & col(name).isNotNull())

    return (
        parsed_df.withColumn("old", legacy_struct)
        .groupBy("category_partition")
        .agg(
            count("*").alias("n_files"),
            count_mismatches(legacy["pmc_id"], "pmc_id").alias("n_other_id"),
            count_mismatches(array_join(legacy["title"], " "), "title").alias(
                "n_other_title"
            ),
            count_mismatches(legacy["authors"], "authors").alias("n_other_authors"),
            count_missing(legacy["publication_date"], "publication_date").alias(
                "n_lost_date"
            ),
            count_missing(nullif(legacy["body_text"], lit("")), "body_text").alias(
                "n_lost_body"
            ),
            _total_chars(legacy["body_text"]).alias("old_body_chars"),
            _total_chars("body_text").alias("new_body_chars"),
        )
    )


def link_documents(documents_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Left join each QA document to the latest article file whose pmid matches its ``doc_id``."""
    detail_cols = ["pmc_id", "title", "category_partition", "publication_date"]
    articles_df = parse_articles(files_df, keep_parts=["ids"], with_body=False).select(
        extract_article_id("pmid").alias("doc_id"), *UPLOAD_ORDER, *detail_cols
    )
    latest_df = last_per_key(
        articles_df.filter(col("doc_id") != ""),
        ["doc_id"],
        UPLOAD_ORDER,
        n_files=count("*"),
    )
    joined_df = (
        documents_df.select(*DOCUMENT_KEY).distinct().join(latest_df, "doc_id", "left")
    )
    return joined_df.fillna({"n_files": 0}).select(
        *DOCUMENT_KEY, "n_files", "file_id", *detail_cols
    )
