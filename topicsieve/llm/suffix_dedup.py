"""Substring deduplication using a logarithmic number of suffix array levels.

Each batch of documents gets a sparse suffix array, which is merge-scanned against the stored
levels for long matches. Levels of equal size are then merged using the logarithmic method
(Bentley and Saxe, 1980), so n batches produce O(log n) levels. Arrays are range-partitioned, which
avoids skew even when most documents share a passage. Matching compares raw bytes, not hashes.

A byte is removed if it lies in a window of ``length`` UTF-8 bytes that also occurs earlier: in an
earlier batch, in a document with a lower ``doc_id`` (nulls last), or earlier in the same text.
Null text is treated as empty. Rows with the same id and text count as one document and get the same
result; different texts with the same id are ordered by hash. Output columns overwrite existing
columns of the same name, and empty input produces empty output.
"""

import uuid
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topicsieve.llm import suffix_blocks
from topicsieve.llm.batches import limit_arrow_batches, temp_column_name, to_utf8_bytes
from topicsieve.llm.suffix_blocks import PRECEDENCE_COLUMNS, MERGING, NEW, RESTING
from topicsieve.llm.tables import document_key, stage, store
from topicsieve.operators.partitioning import spread
from topicsieve.sources import paths
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.tables import read_parquet

_ROW_SCHEMA = from_arrow_schema(suffix_blocks.ROW_SCHEMA)
_SUFFIX_COLUMNS = ("suffix", "before", "doc_id", "text_hash", "start")
_SPAN_COLUMNS = ("doc_id", "text_hash", "start", "end")


class SuffixIndex:
    """Persistent, incremental suffix array index. Concurrent writers are not supported.

    A batch is committed once its one-line commit file exists, and its spans are written before
    that. A job can therefore be safely rerun after failing at any point, even after the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = 100,
        block_rows: int = suffix_blocks.BLOCK_ROWS,
    ):
        self.spark = spark
        self.length = length
        self.block_rows = block_rows
        self.path = f"{path}/length-{length}"
        limit_arrow_batches(spark)

    def levels(self) -> dict[int, str]:
        """Return each active level's path, keyed by batch count. Other levels are obsolete."""
        levels, batch_number = {}, self._n_batches()
        while batch_number:
            size = batch_number & -batch_number
            levels[size] = f"{self.path}/{self._folder_of(batch_number)}"
            batch_number -= size
        return levels

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return it with ``spans`` and ``kept``, as ``remove_repeats`` does.

        Idempotent: a batch with the same documents as an earlier one reuses the stored result.
        """
        attempts_path = f"{self.path}/spans/{_compute_fingerprint(docs)}"
        for attempt in paths.list_names(self.spark, attempts_path):
            batch_number, _, level_dir = attempt.partition("-")
            if (
                int(batch_number) <= self._n_batches()
                and self._folder_of(int(batch_number)) == level_dir
            ):
                stored_spans = read_parquet(
                    self.spark, _ROW_SCHEMA, f"{attempts_path}/{attempt}"
                )
                return _remove_spans(docs, stored_spans.select(*_SPAN_COLUMNS))
        sampled_df = stage(
            _sample_suffixes(_select_distinct_texts(docs), self.length),
            "suffixes",
            "kind",
        )
        batch_number, level_dir, spans = self._write_level(sampled_df)
        spans = store(
            _select_spans(sampled_df).union(spans),
            f"{attempts_path}/{batch_number}-{level_dir}",
        )
        self._commit(batch_number, level_dir)
        return _remove_spans(docs, spans)

    def insert(self, sampled_df: DataFrame) -> DataFrame:
        """Commit sampled suffixes as a new level and return their duplicate spans."""
        batch_number, level_dir, spans = self._write_level(sampled_df)
        self._commit(batch_number, level_dir)
        return spans

    def _n_batches(self) -> int:
        return len(paths.list_names(self.spark, f"{self.path}/commits"))

    def _folder_of(self, batch_number: int) -> str:
        return paths.read_text(self.spark, f"{self.path}/commits/{batch_number}")

    def _commit(self, batch_number: int, level_dir: str) -> None:
        paths.write_text(self.spark, f"{self.path}/commits/_{level_dir}", level_dir)
        paths.rename(
            self.spark,
            f"{self.path}/commits/_{level_dir}",
            f"{self.path}/commits/{batch_number}",
        )

    def _write_level(self, sampled_df: DataFrame) -> tuple[int, str, DataFrame]:
        """Write the next level and return its batch number, directory name and duplicate spans."""
        levels = self.levels()
        batch_number = sum(levels) + 1
        batch_df = _select_suffixes(sampled_df, NEW)
        prefix_hash = xxhash64(
            substring("suffix", 1, suffix_blocks.head_length(self.length))
        )
        suffix_dfs = [batch_df]
        for size, level_dir in levels.items():
            level_df = read_parquet(self.spark, _ROW_SCHEMA, level_dir)
            if size < batch_number & -batch_number:
                suffix_dfs.append(_select_suffixes(level_df, MERGING))
            else:
                # For larger levels, scan only the suffixes that share a prefix with a new suffix.
                unmerged_df = _select_suffixes(level_df, RESTING).withColumn(
                    "head", prefix_hash
                )
                new_prefixes = batch_df.select(prefix_hash.alias("head")).distinct()
                suffix_dfs.append(
                    unmerged_df.join(
                        stage(new_prefixes, "heads"), "head", "left_semi"
                    ).drop("head")
                )
        merged_df = reduce(DataFrame.unionByName, suffix_dfs).repartitionByRange(
            *_SUFFIX_COLUMNS
        )
        scan_fn = partial(suffix_blocks.merge_scan, self.length, self.block_rows)
        scanned_df = merged_df.sortWithinPartitions("suffix").mapInArrow(
            scan_fn, _ROW_SCHEMA
        )
        level_dir = f"level-{uuid.uuid4().hex}"
        scanned_df = store(scanned_df, f"{self.path}/{level_dir}", "kind")
        spans = _select_spans(scanned_df).union(
            stage(self._settle_open_windows(scanned_df), "late-spans")
        )
        return batch_number, level_dir, spans

    def _settle_open_windows(self, scanned_df: DataFrame) -> DataFrame:
        """Find duplicate windows across blocks. A block emits each distinct window only once."""
        suffix_window = Window.partitionBy("suffix").orderBy(
            *map(asc_nulls_last, PRECEDENCE_COLUMNS)
        )
        return (
            scanned_df.where("kind = 'open'")
            .withColumn("place", row_number().over(suffix_window))
            .where((col("place") > 1) & (col("origin") == NEW))
            .withColumn("end", col("start") + self.length)
            .select(*_SPAN_COLUMNS)
        )


def remove_repeats(docs: DataFrame, length: int = 100, batches: int = 4) -> DataFrame:
    """Add ``spans``, the maximal removed byte ranges, and ``kept``, the remaining bytes.

    The corpus is loaded into a new index in ``batches`` id ranges. Since no further batches will
    be added, suffixes with a unique prefix can never match and are not indexed.
    """
    spark = docs.sparkSession
    index = SuffixIndex(spark, new_scratch_path(spark, "suffix-index"), length)
    quantiles = [n / batches for n in range(1, batches + 1)]
    upper_bounds = docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or []
    batch_id = lit(0)
    for upper_bound in upper_bounds[:-1]:
        batch_id += when(col("doc_id") <= upper_bound, 0).otherwise(1)

    candidates_df = _select_distinct_texts(docs).join(
        stage(_find_shared_anchors(docs, length), "shared-anchors"), "key"
    )
    sampled_df = stage(
        _sample_suffixes(candidates_df, length).withColumn("batch", batch_id),
        "suffixes",
        "batch",
    )
    span_dfs = [
        index.insert(sampled_df.where(col("batch") == n)) for n in range(batches)
    ]
    return _remove_spans(
        docs, reduce(DataFrame.union, span_dfs, _select_spans(sampled_df))
    )


def _compute_fingerprint(docs: DataFrame) -> str:
    """Return a fingerprint of the documents that ignores row order and duplicates."""
    keys = docs.select(document_key().alias("key")).distinct()
    count, checksum = keys.agg(F.count("*"), F.hex(bit_xor(xxhash64("key")))).first()
    return f"{count}-{checksum or 0}"


def _select_distinct_texts(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    return keyed_df.dropDuplicates(["key"])


def _sort_texts(texts: DataFrame) -> DataFrame:
    """Sort partitions by document key, which also keeps batching deterministic on task retries."""
    return (
        texts.sortWithinPartitions("key")
        .select("key.doc_id", "key.text_hash", "*")
        .drop("key")
    )


def _sample_suffixes(texts: DataFrame, length: int) -> DataFrame:
    return _sort_texts(texts).mapInArrow(
        partial(suffix_blocks.sample_suffixes, length), _ROW_SCHEMA
    )


def _select_suffixes(df: DataFrame, origin: int) -> DataFrame:
    return df.where("kind = 'suffix'").select(
        *_SUFFIX_COLUMNS, lit(origin).alias("origin")
    )


def _select_spans(df: DataFrame) -> DataFrame:
    return df.where("kind = 'span'").select(*_SPAN_COLUMNS)


def _row_document_key() -> Column:
    return document_key(col("text_hash"))


def _find_shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Return, per document ``key``, the ``starts`` of suffixes whose prefix is not unique."""
    texts = spread(
        docs.select(document_key().alias("key"), to_utf8_bytes("text").alias("text"))
    )
    anchors = _sort_texts(texts).mapInArrow(
        partial(suffix_blocks.head_routes, length),
        "doc_id long, text_hash long, start long, route long",
    )
    shared_anchors = anchors.withColumn(
        "n", F.count("*").over(Window.partitionBy("route"))
    ).where("n > 1")
    by_document = shared_anchors.repartition("doc_id", "text_hash").groupBy(
        "doc_id", "text_hash"
    )
    starts_df = by_document.agg(sort_array(collect_set("start")).alias("starts"))
    return starts_df.select(_row_document_key().alias("key"), "starts")


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    merged_spans = (
        spans.withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(doc_window))
        .groupBy("doc_id", "text_hash", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    merged_spans = stage(
        merged_spans.select(
            _row_document_key().alias(key_col), col("spans").alias(spans_col)
        ),
        "removed-runs",
    )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def strip_spans(text: bytes, text_spans: list[dict]) -> bytes:
            offsets = [
                0,
                *(offset for span in text_spans for offset in span.values()),
                len(text),
            ]
            return b"".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )

        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text_spans and strip_spans(text, text_spans)
                for text, text_spans in pairs
            ],
            pa.binary(),
        )

    # Pass null for texts without duplicate spans to avoid serializing them to the Python worker.
    deduped_text = strip_spans_udf(
        when(col(spans_col).isNotNull(), to_utf8_bytes("text")), spans_col
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(merged_spans, key_col, "left")
        .withColumns(
            {
                "spans": coalesce(spans_col, array()),
                "kept": coalesce(deduped_text, to_utf8_bytes("text")),
            }
        )
        .drop(key_col, spans_col)
    )
