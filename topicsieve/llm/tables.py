"""Shared DataFrame utilities: staging to disk, document keys and salted joins for skewed keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from topicsieve.llm.batches import temp_column_name, to_utf8_bytes
from topicsieve.operators.grouping import salt
from topicsieve.sources.scratch import new_scratch_path, scratch_scope
from topicsieve.sources.tables import read_parquet

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at job end instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back, so it survives executor loss."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return read_parquet(rows.sparkSession, rows.schema, path)


def stage(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """``store`` an intermediate table under ``spark.checkpoint.dir``.

    Spark then knows its true size: a join broadcasts it only if it is small, and otherwise can
    split skewed partitions.
    """
    return store(rows, new_scratch_path(rows.sparkSession, purpose), partition_by)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Stage the result of ``build_fn`` and delete any intermediate tables that it staged."""
    path = new_scratch_path(spark, purpose)
    with scratch_scope(spark):
        return store(build_fn(), path)


def document_key(text_hash: Column | None = None) -> Column:
    """Build a composite key that handles duplicate and null ids. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        (xxhash64(to_utf8_bytes("text")) if text_hash is None else text_hash).alias(
            "text_hash"
        ),
    )
    # Match the stored key type so that joins need no cast, which would add a second shuffle.
    return key.cast(KEY_TYPE)


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``document_key`` in the single-column ``keys``."""
    key = temp_column_name()
    deduped_df = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduped_df.join(keys.toDF(key), key, "left_semi").drop(key)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join ``rows``, which may be heavily skewed on ``key``, to a table with unique keys.

    ``rows`` is salted, and each row of ``lookup_df`` is replicated only for the salt values that
    occur for its key. ``rows`` is scanned twice.
    """
    salted_df = rows.withColumn("salt", salt(rows, salt_by))
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")
