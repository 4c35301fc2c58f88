"""Helpers for running NumPy code on size-bounded Arrow batches and broadcasting models to tasks."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topicsieve.llm.words import counts_to_offsets, run_start_mask, mix64
from topicsieve.operators.partitioning import spread

# Intermediate arrays are tens of times larger than a slice's text and should roughly fit in CPU cache.
SLICE_BYTES = 2**19
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * 2**20)
# Number of elements per chunk when dense arrays are shuffled for aggregation.
CHUNK_CELLS = 2**15
MAX_PARTIAL_SUM_KEYS = 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    if spark.conf.get(ARROW_BATCH_BYTES[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES)


def to_utf8_bytes(text_col: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return coalesce(column.cast("string"), lit("")).cast("binary")


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(offsets // SLICE_BYTES)), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    return (texts[row_slice].to_pylist() for row_slice in iter_row_slices(texts))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple]:
    """Rebatch sorted input so that no key spans two batches, yielding (batch, group offsets).

    For many small groups of bounded size this is much cheaper than a Python call per group.
    """
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = np.flatnonzero(
            np.any([run_start_mask(combined[name].to_numpy()) for name in key], axis=0)
        )
        if len(offsets) > 1:
            yield combined[: offsets[-1]], offsets
        pending = combined[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(lengths), pa.int32()), values
    )


def pack_runs(values: np.ndarray, run_starts: np.ndarray) -> pa.BinaryArray:
    """Pack the rows of ``values`` into one binary value per run, splitting at ``run_starts``."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = pa.array(np.append(run_starts, len(values)) * row_bytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)


def unpack_runs(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by ``pack_runs`` into one flat array, skipping nulls."""
    return np.frombuffer(b"".join(run.as_buffer() for run in packed.drop_null()), dtype)


def with_text_fields(
    df: DataFrame,
    text_col: Column | str,
    compute_fn: Callable[[list[bytes]], dict],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each slice of texts.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    limit_arrow_batches(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_slice(texts: list[bytes]) -> pa.StructArray:
        results = compute_fn(texts)
        columns = [pa.array(results[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_slice(text_slice) for text_slice in iter_text_slices(texts)]
        )

    # Marked nondeterministic so the optimizer does not duplicate the UDF in every filter on its result.
    compute_udf = arrow_udf(process_batch, output_schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        spread(df)
        .withColumn(result_col, compute_udf(to_utf8_bytes(text_col)))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sum_by_key(chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """Sum ``values[column, row]`` by key over (keys, values) chunks, using bounded memory.

    A key may be yielded more than once, so the partial sums need a final aggregation in Spark.
    """

    def merge_chunks(buffered: list) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (np.concatenate(arrays, axis=-1) for arrays in zip(*buffered))
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        return keys[order[run_starts]], np.add.reduceat(
            values.take(order, axis=1), run_starts, axis=1
        )

    buffered, n_buffered_keys = [], 0
    for chunk in chunks:
        buffered.append(merge_chunks([chunk]))
        n_buffered_keys += len(buffered[-1][0])
        if n_buffered_keys >= MAX_PARTIAL_SUM_KEYS:
            yield merge_chunks(buffered)
            buffered, n_buffered_keys = [], 0
    if n_buffered_keys:
        yield merge_chunks(buffered)


def sum_by_key_across_tasks(
    df: DataFrame, map_fn: Callable, key: str, columns: Sequence[str]
) -> DataFrame:
    """Apply ``sum_by_key`` to the chunks that ``map_fn`` produces from each task's batches.

    Intended for keys that occur in most tasks. Each task shuffles one packed row per partition
    instead of one row per key. The result still needs a final aggregation in Spark.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sums in sum_by_key(map_fn(batches)):
            partition_ids = (mix64(keys.view(np.uint64)) % n_partitions).astype(
                np.int32
            )
            order = np.argsort(partition_ids, kind="stable")
            run_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
            packed = (pack_runs(values[order], run_starts) for values in (keys, sums.T))
            yield pa.record_batch(
                [partition_ids[order[run_starts]], *packed], ["target", "keys", "sums"]
            )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unpacked = (
            (unpack_runs(b["keys"], np.int64), unpack_runs(b["sums"], np.float64))
            for b in batches
        )
        for keys, sums in sum_by_key(
            (keys, s.reshape(-1, len(columns)).T) for keys, s in unpacked
        ):
            yield pa.record_batch([keys, *sums], [key, *columns])

    shuffled_df = df.mapInArrow(
        pack_partial_sums, "target int, keys binary, sums binary"
    ).repartition("target")
    return shuffled_df.mapInArrow(
        merge_partial_sums,
        ", ".join([f"{key} long", *(f"{c} double" for c in columns)]),
    )


def sum_dense_array(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Sum a fixed-shape array over all rows.

    ``accumulate_fn`` adds one batch to the task's accumulator in place. Tasks shuffle only nonzero
    chunks, which are summed in parallel, so the driver receives one array regardless of the number
    of tasks. 32-bit arrays are summed in 64 bits and returned as float32.
    """
    return np.concatenate(
        sum_dense_array_in_chunks(df, accumulate_fn, shape, dtype)
    ).reshape(shape)


def sum_dense_array_in_chunks(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
    dtype: type,
) -> list[np.ndarray]:
    """Return the result of ``sum_dense_array`` as consecutive flat chunks, avoiding a copy."""
    chunks = dict(
        iter_chunks(
            aggregate_chunks(df, accumulate_fn, shape, dtype).collect(), shape, dtype
        )
    )
    return [chunks[offset] for offset in sorted(chunks)]


def iter_chunks(
    chunk_rows: Iterable[Row], shape: tuple, dtype: type
) -> Iterator[tuple]:
    """Yield (offset, values) for each ``aggregate_chunks`` row, then zeros for missing chunks."""
    size, (_, transfer_dtype) = math.prod(shape), _get_sum_and_transfer_dtypes(dtype)
    missing_offsets = set(range(0, size, CHUNK_CELLS))
    zeros = np.zeros(CHUNK_CELLS, transfer_dtype)
    for offset, chunk_bytes in chunk_rows:
        missing_offsets.remove(offset)
        yield offset, np.frombuffer(chunk_bytes, transfer_dtype)
    for offset in missing_offsets:
        yield offset, zeros[: size - offset]


def _get_sum_and_transfer_dtypes(dtype: type) -> tuple[type, type]:
    sum_dtype = np.float64 if np.issubdtype(dtype, np.floating) else np.int64
    return sum_dtype, np.float32 if np.dtype(dtype).itemsize == 4 else sum_dtype


def aggregate_chunks(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
    dtype: type,
) -> DataFrame:
    """Return the result of ``sum_dense_array`` as one row per chunk that is nonzero in any task."""
    limit_arrow_batches(df.sparkSession)
    sum_dtype, transfer_dtype = _get_sum_and_transfer_dtypes(dtype)
    schema = "piece long, numbers binary"

    def accumulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = np.zeros(shape, dtype)
        for batch in batches:
            accumulate_fn(accumulator, batch)
        for offset in range(0, accumulator.size, CHUNK_CELLS):
            if (chunk := accumulator.ravel()[offset : offset + CHUNK_CELLS]).any():
                yield pa.record_batch({"piece": [offset], "numbers": [chunk.tobytes()]})

    def merge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, chunk_bytes in zip(*batch.to_pydict().values()):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    chunk_bytes, dtype
                ).astype(sum_dtype)
        for offset, chunk in sums.items():
            yield pa.record_batch(
                {"piece": [offset], "numbers": [chunk.astype(transfer_dtype).tobytes()]}
            )

    return (
        df.mapInArrow(accumulate_partition, schema)
        .repartition("piece")
        .mapInArrow(merge_chunks, schema)
    )
