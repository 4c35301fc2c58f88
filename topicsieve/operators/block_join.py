"""Join two tables block by block, for computations that are matrix products.

A relational join would emit a row for every pair of vectors. Instead, a NumPy *kernel* receives
one block from each table and emits only the pairs it selects, such as the nearest neighbours.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from topicsieve.operators.arrow_blocks import (
    iter_record_batches,
    explode_structs,
    rebatch_into_blocks,
    iter_row_slices,
    partition_by_key,
)
from topicsieve.sources.scratch import materialize, scoped_broadcast

# Spark session configs, as (key, default) pairs.
BROADCAST_BYTES_CONF = ("spark.topicsieve.broadcastBytes", str(32 * 2**20))
TILE_ROWS_CONF = ("spark.topicsieve.tileRows", "16384")

MAX_PUSHDOWN_NUMBERS = 20_000
MAX_PUSHDOWN_STRINGS = 256
# Input pairs per dense kernel call. Tiles are larger because side rows are replicated to each one.
DENSE_SCAN_PAIRS, DENSE_TILE_PAIRS = 2**17, 2**21
# Maximum output pairs per kernel call in a broadcast scan.
FILTERED_SCAN_PAIRS = 2**18

Kernel = Callable[[pa.Table, pa.Table], pa.Table]
# Map-side combiner: consumes a task's results incrementally and reduces them to fewer rows.
Combiner = Callable[[Iterable[pa.Table]], Iterator[pa.Table]]


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return coalesce(array_size(field.name).cast("long") * 8, lit(0)) + 8
    if isinstance(field.dataType, StringType):
        return coalesce(octet_length(field.name).cast("long"), lit(0)) + 8
    return lit(8)


def _estimate_row_bytes(fields: Iterable[StructField]) -> Column:
    return sum(map(_estimate_value_bytes, fields), lit(0).cast("long"))


def _fits_broadcast(df: DataFrame, n_bytes: int | None) -> bool:
    return (n_bytes or 0) <= int(df.sparkSession.conf.get(*BROADCAST_BYTES_CONF))


def _materialize_and_collect_if_small(
    df: DataFrame, row_bytes: Column, label: str
) -> tuple[DataFrame, pa.Table | None]:
    """Materialize ``df``, and collect it if its observed size is within the broadcast threshold."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(row_bytes).alias("bytes")), label
    )
    can_broadcast = _fits_broadcast(df, observation.get["bytes"])
    return materialized_df, (
        materialized_df.toArrow().combine_chunks() if can_broadcast else None
    )


@dataclass(frozen=True)
class Side:
    """The smaller table of a block join, with a driver-side copy if it is small enough to broadcast.

    Supported column types are numbers, strings and numeric arrays.
    """

    rows: DataFrame
    local: pa.Table | None

    @classmethod
    def measure(cls, df: DataFrame) -> "Side":
        """Estimate the size of ``df`` on the cluster, and collect it only if it can be broadcast."""
        ((total_bytes,),) = df.agg(F.sum(_estimate_row_bytes(df.schema))).collect()
        return cls(
            df,
            df.toArrow().combine_chunks() if _fits_broadcast(df, total_bytes) else None,
        )

    @classmethod
    def written(cls, df: DataFrame, label: str) -> "Side":
        """Like ``measure``, but materialize and size an expensive ``df`` in a single pass."""
        return cls(
            *_materialize_and_collect_if_small(
                df, _estimate_row_bytes(df.schema), label
            )
        )

    @classmethod
    def fanned_out(cls, df: DataFrame, list_col: str) -> "Side":
        """Explode ``list_col``, an array of numeric structs, into rows with the struct's fields.

        Each row's vector is written, sized and broadcast once, regardless of the number of structs.
        """
        parent_schema = df.drop(list_col).schema
        array_fields = [
            field for field in parent_schema if isinstance(field.dataType, ArrayType)
        ]
        scalar_bytes = _estimate_row_bytes(
            field for field in parent_schema if field not in array_fields
        )
        item_bytes = scalar_bytes + 8 * (
            len(array_fields) + len(df.schema[list_col].dataType.elementType)
        )
        row_bytes = _estimate_row_bytes(array_fields) + item_bytes * array_size(
            list_col
        )
        materialized_df, local = _materialize_and_collect_if_small(
            df.filter(array_size(list_col) > 0), row_bytes, list_col
        )
        exploded_df = materialized_df.select(*parent_schema.names, inline(list_col))
        return cls(
            exploded_df, None if local is None else explode_structs(local, list_col)
        )

    @classmethod
    def of_size(cls, df: DataFrame, max_bytes: int) -> "Side":
        """Evaluate ``df`` once, given an upper bound on its size in this and later iterations."""
        if not _fits_broadcast(df, max_bytes):
            return cls(materialize(df, "side"), None)
        local = df.toArrow().combine_chunks()
        return cls(df.sparkSession.createDataFrame(local, df.schema), local)

    def stays_whole(self, on: Sequence[str]) -> bool:
        """Return whether a kernel sees all side rows for a key at once, making its result final."""
        if self.local is not None:
            return True
        tile_rows = int(self.rows.sparkSession.conf.get(*TILE_ROWS_CONF))
        return self.rows.groupBy(*on).count().filter(col("count") > tile_rows).isEmpty()

    def successor(self, df: DataFrame) -> "Side":
        """Return the next iteration's side with truncated lineage. Assumes ``df`` is no larger."""
        if self.local is None:
            return Side(materialize(df, "iteration"), None)
        return Side.of_size(df, 0)


def block_join(
    df: DataFrame,
    side: Side,
    on: Sequence[str],
    kernel: Kernel,
    schema: str,
    *,
    dense: bool = False,
    keeps: float | None = None,
    row_counts: DataFrame | None = None,
    condense: Combiner | None = None,
) -> DataFrame:
    """Call ``kernel(block, side_block)`` so that each row pair matching ``on`` is processed once.

    Blocks are never empty, and all their rows share one join key, which must not be null. A small
    side is broadcast and ``df`` is scanned without a shuffle; the kernel then sees all side rows
    for the key at once. Otherwise both tables are split into tiles of bounded size. A large key
    spans many tiles, so the caller must merge each row's partial results.

    A ``dense`` kernel may emit most of its input pairs, so its blocks shrink as the number of side
    rows grows. For a kernel that handles each side row independently, ``keeps`` is the maximum
    number of output pairs per side row; a broadcast scan then passes the side rows in chunks.

    ``row_counts`` optionally provides ``n_rows`` per key, which saves the tiled join an extra scan.
    In a broadcast scan, each task combines the results of all its blocks with ``condense``.
    """
    if side.local is None:
        if row_counts is None:
            row_counts = df.groupBy(*on).agg(count("*").alias("n_rows"))
        return _join_tiles(df, row_counts, side.rows, list(on), kernel, schema, dense)
    broadcast_side = scoped_broadcast(df.sparkSession, side.local)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        side_by_key = partition_by_key(broadcast_side.value, on)

        def process_block(block: pa.Table) -> Iterator[pa.Table]:
            for key, group in partition_by_key(block, on).items():
                if (side_group := side_by_key.get(key)) is not None:
                    for chunk in (
                        iter_row_slices(group, DENSE_SCAN_PAIRS // len(side_group))
                        if dense
                        else [group]
                    ):
                        max_side_rows = (
                            int(FILTERED_SCAN_PAIRS / min(keeps, len(chunk)))
                            if keeps
                            else len(side_group)
                        )
                        yield from (
                            kernel(chunk, side_chunk)
                            for side_chunk in iter_row_slices(side_group, max_side_rows)
                        )

        return _process_blocks(batches, process_block, condense)

    return _push_down_key_filter(df, side.local, on).mapInArrow(
        process_partition, schema
    )


def map_blocks(
    df: DataFrame,
    on: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    *,
    condense: Combiner | None = None,
) -> DataFrame:
    """Apply ``kernel`` to blocks of rows that share the same ``on`` key, without a shuffle."""

    def process_block(block: pa.Table) -> Iterator[pa.Table]:
        return map(kernel, partition_by_key(block, on).values())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _process_blocks(batches, process_block, condense)

    return df.mapInArrow(process_partition, schema)


def _process_blocks(
    batches: Iterator[pa.RecordBatch],
    process_block: Callable,
    condense: Combiner | None,
) -> Iterator[pa.RecordBatch]:
    block_results = map(process_block, rebatch_into_blocks(batches))
    if condense:
        block_results = [condense(chain.from_iterable(block_results))]
    # Flush after each block, since a result may be a slice that keeps its whole block in memory.
    for results in block_results:
        yield from iter_record_batches(
            rebatch_into_blocks(iter_record_batches(results))
        )


def _push_down_key_filter(
    df: DataFrame, side: pa.Table, on: Sequence[str]
) -> DataFrame:
    """Filter on the join keys in ``side`` so that the scan can prune partitions and row groups."""
    for name in on:
        values = side[name].unique().to_pylist()
        if (
            pa.types.is_integer(side[name].type)
            and 0 < len(values) <= MAX_PUSHDOWN_NUMBERS
        ):
            df = df.filter(f"{name} IN ({', '.join(map(str, values))})")
        elif len(values) <= MAX_PUSHDOWN_STRINGS:
            df = df.filter(col(name).isin(values))
    return df


def _join_tiles(
    df: DataFrame,
    row_counts: DataFrame,
    side: DataFrame,
    on: list[str],
    kernel: Kernel,
    schema: str,
    dense: bool,
) -> DataFrame:
    tile_rows = strip_rows = lit(int(df.sparkSession.conf.get(*TILE_ROWS_CONF)))
    if dense:
        strip_rows = least(
            tile_rows, DENSE_TILE_PAIRS / least("n_side_rows", tile_rows)
        )
    side_counts_df = side.groupBy(*on).agg(count("*").alias("n_side_rows"))
    sizes_df = row_counts.select(*on, "n_rows").join(side_counts_df, on)
    n_row_strips = ceil(col("n_rows") / strip_rows).alias("row_strip")
    n_side_strips = ceil(col("n_side_rows") / tile_rows).alias("side_strip")
    grid = Side.written(sizes_df.select(*on, n_row_strips, n_side_strips), "grid")
    if grid.local is not None:
        df = _push_down_key_filter(df, grid.local, on)

    def group_by_tile(input_df: DataFrame, strip_col: str, other_strip_col: str):
        """Hash each row to one strip of its table and replicate it across the other's strips."""
        tiled_df = (
            input_df.join(grid.rows, on)
            .withColumn(strip_col, pmod(xxhash64(*input_df.columns), col(strip_col)))
            .withColumn(
                other_strip_col, explode(sequence(lit(0), col(other_strip_col) - 1))
            )
        )
        # Re-alias the columns to avoid ambiguous references in a self-join.
        return tiled_df.toDF(*tiled_df.columns).groupBy(*on, "row_strip", "side_strip")

    row_columns = df.columns
    side_columns = side.columns

    def process_tile(block: pa.Table, side_block: pa.Table) -> pa.Table:
        if not len(block) or not len(side_block):
            return pa.table({})
        block = block.select(row_columns)
        side_block = side_block.select(side_columns)
        return kernel(block.combine_chunks(), side_block.combine_chunks())

    row_tiles = group_by_tile(df, "row_strip", "side_strip")
    return row_tiles.cogroup(
        group_by_tile(side, "side_strip", "row_strip")
    ).applyInArrow(process_tile, schema)


def schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a DDL string for the given columns, for declaring a kernel's output schema."""
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in columns
    )
