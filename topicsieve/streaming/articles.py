"""Streaming conversion of journal XML files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from topicsieve.functions.article_fields import ARTICLE_FIELDS, CORRECTED_RULES
from topicsieve.operators import articles
from topicsieve.sources.json_lines import (
    ARTICLE_PARTITION_COLUMNS,
    build_article_output_records,
    read_partitioned_articles,
)


def convert_articles(files_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append articles by category under ``<output_dir>/converted``, quarantining unreadable files.

    A single file sink writes both, so each file is parsed once and recorded exactly once.
    """
    writer = build_article_output_records(
        articles.parse_articles(files_df)
    ).writeStream.partitionBy(ARTICLE_PARTITION_COLUMNS)
    return writer.format("json").option("path", f"{output_dir}/converted")


def read_conversion_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per file processed by ``convert_articles``, with a ``converted`` flag."""
    is_converted = col("area") == "articles"
    return read_partitioned_articles(
        spark, f"{output_dir}/converted", CORRECTED_RULES.schema
    ).select(
        "file_id",
        is_converted.alias("converted"),
        *ARTICLE_FIELDS,
        when(is_converted, col("category_partition")).alias("category_partition"),
    )
