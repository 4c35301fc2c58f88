"""Executor-side helpers for converting between Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target block size. A kernel allocates several times this much, and one kernel runs per core.
BLOCK_BYTES = 8 * 2**20
# Approximate minimum memory footprint of a batch, regardless of its row count.
MIN_BATCH_BYTES = 8 * 2**10
# Size of merged results that a task may buffer before flushing.
HELD_BYTES = 48 * 2**20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix, one per row. Requires at least one vector, all of equal length."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, or to null where ``missing`` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def take_columns(table: pa.Table, names: Sequence[str], indices: np.ndarray) -> dict:
    """Return the named columns at the given row indices, as a dict that ``pa.table`` accepts."""
    return {name: table[name].take(indices) for name in names}


def repeat_group_key(table: pa.Table, key: Sequence[str], n_rows: int = 1) -> dict:
    """Return the key shared by all rows of the table, repeated for ``n_rows`` result rows."""
    return take_columns(table, key, np.zeros(n_rows, dtype=np.int64))


def explode_structs(table: pa.Table, list_col: str) -> pa.Table:
    """Explode ``list_col`` into one row per struct. Other list columns are shared, not copied."""

    def to_list_view(column: pa.ChunkedArray) -> pa.Array:
        array = column.combine_chunks()
        if not pa.types.is_list(array.type):
            return array
        starts = array.offsets[:-1]
        sizes = array.value_lengths().fill_null(0)
        return pa.ListViewArray.from_arrays(
            starts, sizes, array.values, mask=array.is_null()
        )

    lists = table[list_col].combine_chunks()
    parents = table.drop_columns(list_col)
    parent_indices = pc.list_parent_indices(lists)
    structs = lists.flatten()
    repeated = {
        name: to_list_view(parents[name]).take(parent_indices)
        for name in parents.column_names
    }
    return pa.table(repeated | dict(zip(structs.type.names, structs.flatten())))


def iter_row_slices(rows: pa.Table | pa.RecordBatch, max_rows: int) -> Iterator:
    """Yield consecutive slices of up to ``max_rows`` rows. Values below 1 are treated as 1."""
    step = max(1, max_rows)
    return (rows.slice(start, step) for start in range(0, len(rows), step))


def iter_record_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    return (batch for table in tables for batch in table.to_batches())


def rebatch_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a task's input into blocks large enough for matrix operations but bounded in size."""
    buffer, buffered_bytes = [], 0

    def flush_buffer() -> pa.Table:
        block = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        # Arrow would otherwise retain the memory of earlier blocks for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return block

    for batch in batches:
        for chunk in iter_row_slices(
            batch, len(batch) * BLOCK_BYTES // max(batch.nbytes, BLOCK_BYTES) + 1
        ):
            buffer.append(chunk)
            buffered_bytes += max(chunk.nbytes, MIN_BATCH_BYTES)
            if buffered_bytes >= BLOCK_BYTES:
                yield flush_buffer()
                buffered_bytes = 0
    if buffer:
        yield flush_buffer()


def running_totals(
    results: Iterable[pa.Table],
    key: Sequence[str],
    merge: Callable[[pa.Table], pa.Table],
) -> Iterator[pa.Table]:
    """Incrementally aggregate results by key with ``merge``. Each result must have a single key.

    Totals are flushed and reset when they reach ``HELD_BYTES``, so a key may be emitted repeatedly.
    """
    totals, buffered_bytes = {}, 0
    for result in results:
        key_value = tuple(result[name][0].as_py() for name in key)
        if key_value in totals:
            buffered_bytes -= totals[key_value].nbytes
            result = pa.concat_tables([totals[key_value], result])
        totals[key_value] = merge(result)
        buffered_bytes += totals[key_value].nbytes
        if buffered_bytes >= HELD_BYTES:
            yield from totals.values()
            totals, buffered_bytes = {}, 0
    yield from totals.values()


def _group_row_indices(table: pa.Table, key: Sequence[str]) -> pa.Table:
    indexed = table.select(key).append_column("row", pa.array(np.arange(len(table))))
    return indexed.group_by(key, use_threads=False).aggregate([("row", "list")])


def take_first_k_per_key(table: pa.Table, key: Sequence[str], k: int) -> pa.Table:
    """Return the first ``k`` rows for each key."""
    indices = pc.list_slice(
        _group_row_indices(table, key)["row_list"], 0, min(k, len(table) + 1)
    )
    return table.take(pc.list_flatten(indices))


def row_indices_by_key(table: pa.Table, key: Sequence[str]) -> dict[tuple, np.ndarray]:
    """Map each key to its row indices, in ascending order."""
    groups = _group_row_indices(table, key)
    indices = groups["row_list"].combine_chunks()
    key_values = zip(*(groups[name].to_pylist() for name in key))
    return dict(
        zip(
            key_values,
            np.split(indices.values.to_numpy(), indices.offsets.to_numpy()[1:-1]),
        )
    )


class _LazyPartitions(Mapping):
    """Key-to-slice mapping. Lazy because each slice costs kilobytes and there may be many keys."""

    def __init__(self, table: pa.Table, slices: dict[tuple, slice]):
        self.table, self.places = table, slices

    def __getitem__(self, value: tuple) -> pa.Table:
        return self.table[self.places[value]]

    def __iter__(self) -> Iterator[tuple]:
        return iter(self.places)

    def __len__(self) -> int:
        return len(self.places)


def partition_by_key(table: pa.Table, key: Sequence[str]) -> Mapping[tuple, pa.Table]:
    """Partition the table into one slice per key, copying it at most once."""
    groups = row_indices_by_key(table, key)
    if len(groups) > 1:
        table = table.take(np.concatenate(list(groups.values())))
    offsets = np.cumsum([0, *map(len, groups.values())]).tolist()
    return _LazyPartitions(table, dict(zip(groups, map(slice, offsets, offsets[1:]))))


def sum_by_label(
    labels: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels and each label's summed matrix rows, with its count appended."""
    unique_labels, inverse, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return unique_labels, np.column_stack(
        [*(np.bincount(inverse, column) for column in matrix.T), counts]
    )


def deduplicate_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct vector, and the inverse index from rows to those vectors."""
    as_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    return np.unique(as_bytes, return_index=True, return_inverse=True)[1:]
