"""Readers that load raw uploads into DataFrames with one row per file.

A path ending in ``.parquet`` is assumed to be such a table already. Any other path is a file or a
directory of files, each read whole. XML documents and keyed JSON objects are not splittable, so
parallelism depends on the number of files. As usual in Spark, names starting with ``_`` or ``.``
are treated as hidden.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    shiftrightunsigned,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from topicsieve.functions.text import strip
from topicsieve.schemas import TABLE_SCHEMAS
from topicsieve.sources import paths
from topicsieve.sources.scratch import materialize

Reader = DataFrameReader | DataStreamReader


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _add_file_metadata(
    text_df: DataFrame, text_column: str, *extra_columns: Column
) -> DataFrame:
    file_path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return text_df.select(
        xxhash64(file_path, modified_at).alias("file_id"),
        file_path.alias("file_path"),
        modified_at.alias("uploaded_at"),
        col("value").alias(text_column),
        *extra_columns,
    )


def _read_whole_text_files(reader: Reader, path: str, text_column: str) -> DataFrame:
    text_df = reader.text(path, wholetext=True, recursiveFileLookup=True)
    files_df = _add_file_metadata(text_df, text_column)
    if text_df.isStreaming:
        return files_df
    # Spark lists zero-byte files but returns no rows for them. Finding them only reads file paths.
    spark = text_df.sparkSession
    non_empty_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    empty_files_df = paths.get_input_files_df(text_df).join(
        non_empty_df.select("_metadata.file_path"), "file_path", "anti"
    )
    if (empty_files_df := materialize(empty_files_df, "empty-files")).isEmpty():
        return files_df
    metadata_columns = {
        "file_id": xxhash64("file_path"),
        "uploaded_at": timestamp_seconds(lit(0)),
    }
    return files_df.unionByName(
        empty_files_df.withColumns(metadata_columns | {text_column: lit("")})
    )


def read_article_files(reader: Reader, path: str) -> DataFrame:
    """Read journal XML files using ``spark.read`` or ``spark.readStream``."""
    if is_parquet_path(path):
        return reader.schema(TABLE_SCHEMAS["article_files"]).parquet(path)
    return _read_whole_text_files(reader, path, "xml_text")


def read_qa_files(
    reader: Reader, path: str, collection: Column | str | None = None
) -> DataFrame:
    """Read keyed QA files using ``spark.read`` or ``spark.readStream``.

    ``collection`` is the target collection's name, or an expression that derives it from
    ``file_path``. It is optional for Parquet input, which already has a ``collection_name`` column.
    """
    if is_parquet_path(path):
        files_df = reader.schema(TABLE_SCHEMAS["qa_files"]).parquet(path)
    elif collection is None:
        raise ValueError(f"name the collection that the files in {path} are meant for")
    else:
        files_df = _read_whole_text_files(reader, path, "json_text")
    return (
        files_df
        if collection is None
        else files_df.withColumn("collection_name", lit(collection))
    )


def read_collection_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump's keyed QA files, taking each file's collection from its partition directory."""
    if not any(
        name.startswith("collection_name=") for name in paths.list_names(spark, path)
    ):
        # An empty dump has no partition directories, but it has no non-empty files either.
        missing_collection_error = raise_error(
            f"name the collection that the files in {path} are meant for"
        )
        files_df = _read_whole_text_files(
            spark.read, paths.literal(path), "json_text"
        ).filter("json_text != ''")
        return files_df.withColumn(
            "collection_name", missing_collection_error.cast("string")
        )
    reader = spark.read.schema("value string, collection_name string, part string")
    collection = coalesce("collection_name", lit("")).alias("collection_name")
    return _add_file_metadata(
        reader.text(paths.literal(path), wholetext=True), "json_text", collection
    )


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """Read topics from a Parquet table or a text file with one description per line.

    For text input, ``topic_id`` is a hash of the line, so ids are stable when the list is edited.
    """
    if is_parquet_path(path):
        return spark.read.schema(TABLE_SCHEMAS["topics"]).parquet(path)
    lines_df = spark.read.text(path).filter(strip("value") != "").distinct()
    topic_id = shiftrightunsigned(xxhash64("value"), 1)
    return lines_df.select(topic_id.alias("topic_id"), col("value").alias("topic_text"))


def get_quarantined_files(validated_df: DataFrame) -> DataFrame:
    """Return the unreadable files with their path, failure status and original text."""
    unreadable_df = validated_df.filter(col("status") != "ok")
    return unreadable_df.select("file_id", "file_path", "status", "unreadable_text")
