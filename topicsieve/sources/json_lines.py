"""JSON Lines outputs: articles partitioned by category, and files with a capped record count.

A conversion writes articles and unreadable files to sibling partitions in a single pass::

    area=articles/category_partition=<category>/part-*.json
    area=quarantine/category_partition=unknown/part-*.json
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from topicsieve.functions.article_fields import ARTICLE_FIELDS
from topicsieve.functions.names import UNKNOWN_CATEGORY, to_folder_name
from topicsieve.sources.paths import literal

ARTICLE_PARTITION_COLUMNS = ["area", "category_partition"]
RECORDS_PER_FILE = 1000


def encode_category_partition(articles_df: DataFrame) -> DataFrame:
    """Fit ``category_partition`` to a directory name; keep overlong values in ``long_category``."""
    category = col("category_partition")
    folder_name = to_folder_name(category)
    return articles_df.withColumns(
        {
            "category_partition": folder_name,
            "long_category": when(folder_name != category, category),
        }
    )


def decode_category_partition(encoded_df: DataFrame) -> DataFrame:
    """Restore the original category, reversing ``encode_category_partition``."""
    category = coalesce("long_category", "category_partition")
    return encoded_df.withColumn("category_partition", category).drop("long_category")


def build_article_output_records(parsed_df: DataFrame) -> DataFrame:
    """Build one record per file: its article fields, or its path, status and text if unreadable."""
    is_unreadable = col("status") != "ok"
    records_df = parsed_df.select(
        "file_id",
        *ARTICLE_FIELDS,
        *[
            when(is_unreadable, col(name)).alias(name)
            for name in ("file_path", "status")
        ],
        "unreadable_text",
        when(is_unreadable, "quarantine").otherwise("articles").alias("area"),
        coalesce("category_partition", lit(UNKNOWN_CATEGORY)).alias(
            "category_partition"
        ),
    )
    return encode_category_partition(records_df)


def write_partitioned_articles(parsed_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the conversion output, omitting null fields.

    Each task writes its own rows, which avoids shuffling the text and keeps the largest category
    spread across all tasks.
    """
    writer = build_article_output_records(parsed_df).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(ARTICLE_PARTITION_COLUMNS).json(
        path, mode="overwrite", ignoreNullFields=True
    )


def read_partitioned_articles(
    spark: SparkSession, path: str, record_schema: str
) -> DataFrame:
    """Read conversion output, taking ``area`` and the category from the partition directories."""
    schema = (
        f"{record_schema}, long_category string, area string, category_partition string"
    )
    return decode_category_partition(
        spark.read.schema(schema).json(literal(path), mode="FAILFAST")
    )


def write_json_lines(
    df: DataFrame, path: str, max_records: int = RECORDS_PER_FILE
) -> None:
    """Overwrite ``path`` with JSON Lines files of at most ``max_records`` records each."""
    df.write.option("maxRecordsPerFile", max_records).json(path, mode="overwrite")
