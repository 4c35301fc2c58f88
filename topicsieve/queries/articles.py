"""Queries over the table of journal XML files."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.article_fields import CORRECTED_RULES, LEGACY_RULES
from topicsieve.operators import articles, search
from topicsieve.operators.embedding import Embedder
from topicsieve.plans.articles import (
    ArticleTable,
    convert_articles,
    ingest_articles,
    validate_articles,
)
from topicsieve.sources.replay import as_loads
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import read_table


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "article_files")


def article_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten articles with the legacy rules, write JSON by category and read it back."""
    return convert_articles(
        _files(spark, sf_dir), new_scratch_path(spark, "articles"), LEGACY_RULES
    )


def article_etl_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the article ETL with the corrected rules, which avoid the legacy rules' data loss."""
    return convert_articles(
        _files(spark, sf_dir), new_scratch_path(spark, "articles"), CORRECTED_RULES
    )


def article_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the article ETL's output records by category and year."""
    return articles.count_by_category(article_etl(spark, sf_dir))


def article_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's status and missing fields, and quarantine unreadable files."""
    return validate_articles(
        _files(spark, sf_dir), new_scratch_path(spark, "validation")
    )


def article_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the XML schema: element paths, cardinality, mixed content and attributes."""
    return articles.profile_schema(_files(spark, sf_dir))


def article_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every article identifier with its type, position and the number of files sharing it."""
    return articles.identifiers(_files(spark, sf_dir))


def article_contributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize article count, first authorships, categories and active period per author name."""
    return articles.contributors(_files(spark, sf_dir))


def article_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract body paragraphs, with position and section title, as passages for retrieval."""
    return articles.paragraphs(_files(spark, sf_dir))


def article_extraction_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data lost by the legacy rules per category, to identify what needs reprocessing."""
    return articles.audit_extraction(_files(spark, sf_dir))


def article_latest_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all files into the article table in two batches and return the latest articles."""
    table = ArticleTable(spark, new_scratch_path(spark, "current-articles"))
    for batch in as_loads(spark, sf_dir, "article_files", loads=2):
        table.merge(batch)
    return table.read()


def article_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed the latest version of each article and store it in a searchable collection."""
    output = new_scratch_path(spark, "article-ingest")
    store = CollectionStore(spark, f"{output}/store")
    return ingest_articles(_files(spark, sf_dir), store, "articles", Embedder(), output)


def article_passage_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each topic's top five articles by nearest paragraph, along with that paragraph."""
    topics = read_table(spark, sf_dir, "topics")
    return search.search_passages(topics, _files(spark, sf_dir), Embedder())


def qa_article_link(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each QA document to its source journal article."""
    return articles.link_documents(
        read_table(spark, sf_dir, "qa_records"), _files(spark, sf_dir)
    )
