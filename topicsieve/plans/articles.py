"""Jobs that convert, validate and ingest journal XML files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from topicsieve.functions.article_fields import (
    ARTICLE_FIELDS,
    CORRECTED_RULES,
    ArticleRules,
)
from topicsieve.functions.metadata import build_metadata
from topicsieve.functions.text import strip
from topicsieve.operators import articles
from topicsieve.operators.articles import ARTICLE_COLUMNS
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.grouping import first_per_key, semi_join
from topicsieve.schemas import ENTRY_ORDER, UPLOAD_ORDER
from topicsieve.sources.files import get_quarantined_files
from topicsieve.sources.json_lines import (
    read_partitioned_articles,
    encode_category_partition,
    decode_category_partition,
    write_partitioned_articles,
)
from topicsieve.sources.scratch import materialize
from topicsieve.sources.store import CollectionStore, create_collection_name_df
from topicsieve.sources.table_set import TableSet
from topicsieve.sources.tables import write_table


def convert_articles(
    files: DataFrame,
    output: str,
    rules: ArticleRules = CORRECTED_RULES,
    row_tag: str | None = None,
) -> DataFrame:
    """Convert XML files to flat records and return the records read back from the output.

    Writes JSON Lines to ``<output>/converted``: articles partitioned by category under
    ``area=articles``, and unreadable files under ``area=quarantine``. A rerun overwrites both.
    For files with multiple articles, ``row_tag`` is the name of the article element.
    """
    path = f"{output}/converted"
    write_partitioned_articles(
        articles.parse_articles(files, rules, row_tag=row_tag), path
    )
    written_df = read_partitioned_articles(files.sparkSession, path, rules.schema)
    return written_df.filter(col("area") == "articles").drop("area")


def validate_articles(files: DataFrame, output: str) -> DataFrame:
    """Return a per-file validation report and copy unreadable files to ``<output>/quarantine``."""
    validated_df = materialize(articles.validate_files(files), "checked-files")
    write_table(get_quarantined_files(validated_df), f"{output}/quarantine")
    return validated_df.drop("unreadable_text")


def ingest_articles(
    files: DataFrame,
    store: CollectionStore,
    collection: str,
    embedder: Embedder,
    output: str,
) -> DataFrame:
    """Embed and add the latest version of each article that is missing from the collection.

    Returns the outcome for every article. An article already in the collection is 'added' if it
    came from the same file and 'duplicate' otherwise. Unreadable files are written to
    ``<output>/quarantine``.
    """
    store.require_model(
        embedder.model_name, create_collection_name_df(store.spark, collection)
    )
    parsed_df = materialize(articles.parse_articles(files), "articles")
    write_table(get_quarantined_files(parsed_df), f"{output}/quarantine")
    payload_cols = ["category_partition", "publication_date", "doc_text"]
    texts_df = parsed_df.withColumn(
        "doc_text", strip(concat_ws("\n", "title", "body_text"))
    )
    documents_df = articles.get_latest_versions(texts_df, *payload_cols).withColumns(
        {"collection_name": lit(collection), "doc_id": col("pmc_id")}
    )
    stored_df = store.matching(documents_df).select(
        "doc_id", *ENTRY_ORDER, "source_id", "embedding"
    )
    existing_df = documents_df.join(
        first_per_key(stored_df, ["doc_id"], ENTRY_ORDER), "doc_id"
    ).withColumn(
        "outcome",
        when(col("source_id") == col("file_id"), "added").otherwise("duplicate"),
    )
    embedded_df = materialize(
        embedder.documents(store.lacking(documents_df), "doc_text"), "embedded"
    )
    has_vector = col("status") == "embedded"
    entry_columns = {
        "meta": build_metadata(
            id=col("pmc_id"),
            category=col("category_partition"),
            publication_date=col("publication_date").cast("string"),
        ),
        "added_at": col("uploaded_at"),
        "source_id": col("file_id"),
        "model_name": lit(embedder.model_name),
    }
    store.add(embedded_df.filter(has_vector).withColumns(entry_columns))
    outcome = when(has_vector, "added").otherwise(col("status"))
    output_cols = ["pmc_id", "file_id", *payload_cols, "embedding", "outcome"]
    return (
        embedded_df.withColumn("outcome", outcome)
        .select(*output_cols)
        .union(existing_df.select(*output_cols))
    )


class ArticleTable:
    """The latest version of every article, partitioned by category and upserted incrementally.

    Each load writes its new and updated articles and rewrites the files that contain superseded
    versions, removing those versions from their old partition. A load is committed atomically.
    """

    _STORED = (
        f"{CORRECTED_RULES.schema}, uploaded_at timestamp, long_category string, "
        "category_partition string"
    )
    _SET_ASIDE = (
        "file_id bigint, file_path string, status string, unreadable_text string"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, root)

    def read(self) -> DataFrame:
        stored_df = self.tables.read("articles", self._STORED, partitioned=True)
        return decode_category_partition(stored_df).select(
            "pmc_id",
            "file_id",
            "uploaded_at",
            *ARTICLE_FIELDS[1:],
            "category_partition",
        )

    def set_aside(self) -> DataFrame:
        """Return the files quarantined by any load for being unreadable or having no article id."""
        return self.tables.read("set_aside", self._SET_ASIDE).dropDuplicates(
            ["file_id"]
        )

    def merge(self, files: DataFrame) -> None:
        """Parse only the given files and upsert their articles, keeping the latest upload."""
        parsed_df = materialize(articles.parse_articles(files), "articles")
        stored_df = semi_join(self.read(), parsed_df, ["pmc_id"])
        version = struct(*UPLOAD_ORDER)
        upserts_df = (
            articles.get_latest_versions(parsed_df, *ARTICLE_COLUMNS)
            .join(stored_df.select("pmc_id", version.alias("stored")), "pmc_id", "left")
            .filter(col("stored").isNull() | (version > col("stored")))
        )
        upserts_df = materialize(upserts_df, "winners")
        updated_ids_df = upserts_df.filter(col("stored").isNotNull()).select("pmc_id")
        unchanged_paths, retained_df = self.tables.without(
            "articles", self._STORED, updated_ids_df, partitioned=True
        )
        staged_path = self._stage_articles(
            upserts_df.drop("stored").unionByName(
                decode_category_partition(retained_df)
            )
        )
        is_missing_id = (col("status") == "ok") & col("pmc_id").isNull()
        validated_df = parsed_df.withColumn(
            "status", when(is_missing_id, "no_id").otherwise(col("status"))
        )
        self.tables.commit(
            replace={"articles": [*unchanged_paths, staged_path]},
            append={
                "set_aside": self.tables.stage(
                    "set_aside", get_quarantined_files(validated_df)
                )
            },
        )

    def compact(self) -> None:
        """Rewrite all articles to compact the small files left by incremental loads."""
        self.tables.commit(replace={"articles": [self._stage_articles(self.read())]})

    def _stage_articles(self, articles_df: DataFrame) -> str:
        rebalanced_df = encode_category_partition(articles_df).hint(
            "rebalance", "category_partition"
        )
        return self.tables.stage(
            "articles", rebalanced_df, partition_by="category_partition"
        )
