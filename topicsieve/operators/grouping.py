"""Per-key deduplication, ranking and aggregation that stay parallel under key skew."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from topicsieve.sources.scratch import materialize

# Up to this k, a single task can merge the per-key top k rows from every upstream task.
DIRECT_MERGE_MAX_K = 16


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(num_partitions))


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears at least once in ``keys_df``.

    Use this to filter a large table by a batch: a small batch is broadcast, so the table is not
    shuffled.
    """
    return df.join(keys_df.select(*key).distinct(), list(key), "left_semi")


def filter_to_id_range(df: DataFrame, batch_df: DataFrame, id_column: str) -> DataFrame:
    """Filter to the batch's id range, which enables data skipping when ids increase over time."""
    min_id, max_id = batch_df.agg(F.min(id_column), F.max(id_column)).first()
    return df.filter(col(id_column).between(min_id, max_id))


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    extra_aggs: dict,
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in key])
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(payload, struct(*order)).alias("picked"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return deduplicated_df.select(*key, "picked.*", *extra_aggs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any extra per-key aggregates.

    This is implemented as an aggregation, so each task shuffles only one row per key.
    """
    return _deduplicate_by_key(df, key, order, min_by, extra_aggs)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``; see ``first_per_key``."""
    return _deduplicate_by_key(df, key, order, max_by, extra_aggs)


def top_k(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "hit_rank",
) -> DataFrame:
    """Return the first ``k`` rows per key by ascending ``order``, ranked from 1.

    For small k, Spark limits each task's output to k rows per key before the shuffle. Larger k
    uses a salted two-stage merge, so that no task receives k rows from every other task.
    """
    if k > DIRECT_MERGE_MAX_K:
        salt_window = Window.partitionBy(*key, salt(df, *order)).orderBy(*order)
        df = df.withColumn(rank_col, row_number().over(salt_window)).filter(
            col(rank_col) <= k
        )
    key_window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(key_window)).filter(
        col(rank_col) <= k
    )


def _with_chunk_totals(
    df: DataFrame, key: Sequence[str], chunk: Column, weight: Column
) -> DataFrame:
    """Add the total weight of each row's key and of the key's preceding chunks."""
    # Wrapping the join key in a struct makes the join null-safe.
    chunked_df = df.withColumn(
        "chunk", struct(struct(*key).alias("key"), chunk.alias("no"))
    )
    key_window = Window.partitionBy("chunk.key")
    cumulative_weight = F.sum("weight").over(key_window.orderBy("chunk.no"))
    totals_df = chunked_df.groupBy("chunk").agg(F.sum(weight).alias("weight"))
    totals_df = totals_df.select(
        "chunk",
        F.sum("weight").over(key_window).alias("key_total"),
        (cumulative_weight - col("weight")).alias("before_chunk"),
    )
    return chunked_df.join(totals_df, "chunk")


def with_key_total(
    df: DataFrame, key: Sequence[str], weight: Column, spread_by: str
) -> DataFrame:
    """Add ``key_total``, the sum of ``weight`` per key, using a salted join.

    ``df`` is scanned twice.
    """
    with_totals_df = _with_chunk_totals(df, key, salt(df, spread_by), weight)
    return with_totals_df.drop("chunk", "before_chunk")


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` by ``order``, and ``key_total``.

    ``chunk`` must be non-decreasing in ``order``. A key's chunks are summed in parallel, and each
    is offset by the total of the preceding chunks. ``df`` is scanned twice.
    """
    window = Window.partitionBy("chunk").orderBy(*order)
    cumsum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_chunk_totals(df, key, chunk, weight)
        .withColumn("running_total", col("before_chunk") + cumsum)
        .drop("chunk", "before_chunk")
    )


def number_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Assign 1-based row numbers per key by ``order``, even for heavily skewed keys.

    The rows are range-partitioned and sorted once. A small offset table then converts each row's
    position within its partition to its row number.
    """
    sorted_df = df.repartitionByRange(*key, *order).sortWithinPartitions(*key, *order)
    position_cols = {
        "range_no": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    # Range bounds are resampled on every evaluation, so materialize to keep the partitions stable.
    sorted_df = materialize(sorted_df.withColumns(position_cols), "ranges")
    join_key = struct(*key, "range_no").alias("run")
    last_row_number = F.sum("n_rows").over(Window.partitionBy(*key).orderBy("range_no"))
    offsets_df = (
        sorted_df.groupBy(*key, "range_no")
        .agg(count("*").alias("n_rows"), F.max("place").alias("last_place"))
        .select(join_key, (last_row_number - col("last_place")).alias("offset"))
    )
    joined_df = sorted_df.select("*", join_key).join(
        materialize(offsets_df, "range-offsets"), "run"
    )
    return joined_df.select(*df.columns, (col("place") + col("offset")).alias(name))


def sum_arrays_by_key(
    partials_df: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Sum arrays element-wise per key. The input should already be aggregated per block."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            row_keys = zip(*(batch[name].to_pylist() for name in key))
            for row_key, values in zip(
                row_keys, batch[column].to_numpy(zero_copy_only=False)
            ):
                totals[row_key] = totals.get(row_key, 0) + values
        if totals:
            yield pa.record_batch([*zip(*totals), list(totals.values())], batch.schema)

    partitioned_df = partials_df.select(*key, column).repartition(*key)
    return partitioned_df.mapInArrow(sum_partition, partitioned_df.schema)
