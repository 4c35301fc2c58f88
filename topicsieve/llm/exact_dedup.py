"""Exact deduplication against a persistent digest index.

Texts are duplicates if they are identical after removing ASCII whitespace, so all null and blank
texts are duplicates of each other. A document that is already indexed takes precedence. Among new
documents, the longest original text is kept, with ties broken by lowest ``doc_id`` (nulls last).
Exactly one copy of a repeated row is kept. Only ``doc_id`` and ``text`` are read, and an empty
batch is a no-op.
"""

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from topicsieve.llm.tables import (
    KEY_TYPE,
    document_key,
    salted_join,
    filter_documents_by_key,
    stage,
)
from topicsieve.llm.words import WHITE_SPACE_PATTERN
from topicsieve.operators.partitioning import spread
from topicsieve.sources import paths

# A full table is added in this many chunks, each deduplicated against the index built so far.
TABLE_PARTS = 2


class DigestIndex:
    """A Parquet table with one row per distinct text, bucketed and sorted by SHA-256 digest.

    Only the incoming batch's digests are shuffled, never the texts or the index. Concurrent writers
    are not supported. ``buckets`` applies only when the index is created and defaults to the
    session's shuffle partition count; aim for a few million digests per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        metadata_path = f"{path}/digests/_buckets"
        if not paths.exists(spark, metadata_path):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            tmp_path = f"{metadata_path}-{uuid.uuid4().hex}"
            paths.write_text(spark, tmp_path, str(num_buckets))
            paths.rename(spark, tmp_path, metadata_path)
        location = paths.get_qualified_path(spark, f"{path}/digests")
        self.spark = spark
        self.buckets = int(paths.read_text(spark, metadata_path))
        # Spark reads bucketing metadata only from its catalog, so each session registers the table.
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keeper {KEY_TYPE})
                USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION '{escaped_location}'"""
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with its ``keeper``, the key of the retained document."""
        return _deduplicate_stored_digests(self._stored())

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, using a bucketed sort-merge anti-join."""
        return self._merge_join(digests_df, "left_anti")

    def add(self, docs: DataFrame, num_chunks: int = 1) -> DataFrame:
        """Index the new texts in a batch and return the deduplication result for each row.

        The output columns are ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the
        batch with that text), ``kept``, ``text_sha256`` and the document's ``key``. The operation
        is idempotent: retrying a batch, even after a partial failure, gives the same index entries
        and results.

        The batch is appended in up to ``num_chunks`` chunks, by descending text length. The
        retained document is always in the first chunk that contains its digest, so the results do
        not depend on ``num_chunks``.
        """
        digests_df = stage(_compute_digests(docs), "digests")
        best_row = F.min(struct((-col("length")).alias("shortness"), "key", "row_no"))
        staged_chunks = []
        for chunk_df in _split_by_length_desc(digests_df, num_chunks):
            distinct_df = chunk_df.groupBy("digest").agg(
                best_row.alias("best"), count("*").alias("group_size")
            )
            staged_chunks.append(stage(distinct_df, "distinct-texts"))
            self.unseen(staged_chunks[-1]).select(
                "digest", "best.key"
            ).write.insertInto(self.table)

        agg_exprs = F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        distinct_df = (
            reduce(DataFrame.union, staged_chunks).groupBy("digest").agg(*agg_exprs)
        )
        retained_df = _deduplicate_stored_digests(
            self._merge_join(distinct_df, "inner")
        )
        joined_df = salted_join(digests_df, retained_df, "digest", "row_no")
        is_kept = (col("row_no") == col("best.row_no")) & (col("key") == col("keeper"))
        return joined_df.select(
            "key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "key",
        )

    def keep_new(self, docs: DataFrame, num_chunks: int = 1) -> DataFrame:
        """Add a batch to the index and return the retained rows with all their columns."""
        return filter_documents_by_key(
            docs, self.add(docs, num_chunks).filter("kept").select("key")
        )

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the entries missing from the index at ``path`` into it, as one file per bucket.

        Every batch adds a file to each bucket, and buckets only grow. Copying to a new directory
        compacts those files and allows increasing ``buckets``. The source index is not modified.
        """
        target_index = DigestIndex(self.spark, path, buckets or self.buckets)
        target_index.unseen(self.entries()).write.insertInto(target_index.table)
        return target_index

    def _stored(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def _merge_join(self, digests_df: DataFrame, how: str) -> DataFrame:
        bucketed_df = digests_df.repartition(self.buckets, "digest")
        return bucketed_df.join(self._stored().hint("merge"), "digest", how)


def _deduplicate_stored_digests(stored_df: DataFrame) -> DataFrame:
    """Keep the lowest ``keeper`` per digest.

    A digest can be stored twice, because an append also commits files left by a killed append.
    """
    group_cols = [name for name in stored_df.columns if name != "keeper"]
    return stored_df.groupBy(*group_cols).agg(F.min("keeper").alias("keeper"))


def _split_by_length_desc(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split into similarly sized chunks, longest texts first. Equal lengths share a chunk."""
    quantiles = [n / num_chunks for n in range(1, num_chunks)]
    cutoffs = set(df.approxQuantile("length", quantiles, 0.01)) if quantiles else set()
    chunk_id = sum(
        ((col("length") <= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    return [df.filter(chunk_id == n) for n in range(len(cutoffs) + 1)]


def _compute_digests(docs: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    return spread(docs.select("doc_id", "text")).select(
        document_key().alias("key"),
        unhex(sha2(regexp_replace(text, WHITE_SPACE_PATTERN, ""), 256)).alias("digest"),
        length(text).alias("length"),
        monotonically_increasing_id().alias("row_no"),
    )
