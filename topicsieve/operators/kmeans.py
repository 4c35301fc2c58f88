"""k-means clustering for many groups of vectors at once.

MLlib fits one model per job and holds it in a single process. Here the centroids are stored in a
table, so the same few jobs fit separate centroids for every collection or model. ``group`` must
include ``vector_length``, and ``vectors`` must contain only valid vectors.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
)

from topicsieve.operators.arrow_blocks import (
    rebatch_into_blocks,
    repeat_group_key,
    running_totals,
    partition_by_key,
    sum_by_label,
    to_lists,
    to_matrix,
)
from topicsieve.operators.block_join import (
    Combiner,
    Side,
    block_join,
    schema_ddl,
    map_blocks,
)
from topicsieve.operators.grouping import first_per_key, sum_arrays_by_key
from topicsieve.operators.scoring import nearest_by_pivots, squared_norms

# Fraction of a group's target cell count at initialization and after each scan.
FIRST_SHARE = 0.5
LATER_SHARES = (0.7, 0.9, 1.0, 1.0)
# A new centroid starts this fraction of the way from its cell's mean to a sampled vector. In high
# dimensions, a centroid placed on the vector itself would be assigned no other vectors.
SPLIT_STEP = 0.25


def fit_cells(
    vectors: DataFrame, group: Sequence[str], n_cells: Callable[[Column], Column] = sqrt
) -> Side:
    """Fit ``n_cells(n_rows)`` centroids (``cell_id``, ``embedding``) per group, data permitting.

    Half of the centroids are initialized from random vectors. Each scan then moves every centroid
    to the mean of its vectors, and the highest-error cells each add a centroid towards a vector
    sampled by squared distance, as in k-means|| (Bahmani et al., VLDB 2012). Sampling uses hashes
    of the vectors, so it does not depend on the partitioning.
    """
    cell_count = (
        greatest(F.round(n_cells(F.count("*"))), lit(1)).cast("long").alias("n_cells")
    )
    metrics = Observation()
    centroid_bytes = expr("n_cells * (8 * vector_length + 128)")
    counts = (
        vectors.groupBy(*group)
        .agg(cell_count)
        .observe(metrics, F.sum(centroid_bytes).alias("bytes"))
    )
    counts = Side.written(counts, "cell-counts")
    hashed_df = vectors.select(
        *group, "embedding", xxhash64("embedding").alias("ticket")
    )

    def assign_random(
        block: pa.Table, group_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        n_initial_cells = int(np.ceil(FIRST_SHARE * group_counts["n_cells"][0].as_py()))
        return block["ticket"].to_numpy() % n_initial_cells, np.ones(len(block))

    def assign_nearest(
        block: pa.Table, group_centroids: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        return _assign_to_centroids(block, group_centroids, "cell_id")

    def read_assignments(block: pa.Table, _: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return block["cell_id"].to_numpy(), block["distance"].to_numpy()

    columns = [*group, "n_cells", "cell_id", "embedding"]
    seeds_df = _summarize_cells(
        hashed_df, counts, group, assign_random
    ).withColumnRenamed("drawn", "embedding")
    centroids = Side.of_size(seeds_df.select(*columns), metrics.get["bytes"] or 0)
    for share in LATER_SHARES:
        if centroids.stays_whole(group):
            cells = _summarize_cells(hashed_df, centroids, group, assign_nearest)
        else:
            distinct_df = hashed_df.groupBy(*hashed_df.columns).agg(
                F.count("*").alias("copies")
            )
            assigned_df = with_nearest_centroid(
                distinct_df, centroids, group=group, row_key=hashed_df.columns
            )
            cells = _summarize_cells(assigned_df, counts, group, read_assignments)
        centroids = centroids.successor(
            _split_highest_error_cells(cells, group, share).select(*columns)
        )
    return centroids


def _summarize_cells(
    vectors: DataFrame, side: Side, group: Sequence[str], place: Callable
) -> DataFrame:
    """Assign cells with ``place``; return each cell's ``sums``, ``error`` and ``drawn`` sample."""
    key = [*group, "n_cells"]

    def aggregate_by_cell(
        table: pa.Table, cells, sums, errors, priorities, samples
    ) -> pa.Table:
        cell_ids, totals = sum_by_label(cells, sums)
        sample_idx = np.lexsort((priorities, cells))[
            np.cumsum(totals[:, -1]).astype(np.int64) - 1
        ]
        return pa.table(
            repeat_group_key(table, key, len(cell_ids))
            | {
                "cell_id": cell_ids.astype(np.int32),
                "sums": to_lists(totals[:, :-1]),
                "error": np.bincount(np.searchsorted(cell_ids, cells), errors),
                "chance": priorities[sample_idx],
                "drawn": to_lists(samples[sample_idx].astype(np.float64)),
            }
        )

    def summarize_block(block: pa.Table, side_table: pa.Table) -> pa.Table:
        (cells, distances), matrix = place(block, side_table), to_matrix(
            block["embedding"]
        )
        # Weighted sampling: maximizing weight / exponential variate selects in proportion to weight.
        uniform = ((block["ticket"].to_numpy().view(np.uint64) >> 12) + 0.5) / 2**52
        priorities = distances / -np.log(uniform)
        counts = (
            block["copies"].to_numpy() if "copies" in block.column_names else np.ones(1)
        )
        augmented = np.column_stack([matrix, np.ones(len(block))])
        augmented *= counts[:, None]
        return aggregate_by_cell(
            side_table, cells, augmented, distances * counts, priorities, matrix
        )

    def merge_summaries(table: pa.Table) -> pa.Table:
        cells, errors, priorities = (
            table[n].to_numpy() for n in ("cell_id", "error", "chance")
        )
        sums = to_matrix(table["sums"])
        samples = to_matrix(table["drawn"])
        return aggregate_by_cell(table, cells, sums, errors, priorities, samples)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block in rebatch_into_blocks(batches):
            for group_key, table in partition_by_key(block, group).items():
                parts = [merge_summaries(table), *totals.get(group_key, [])]
                totals[group_key] = (
                    [merge_summaries(pa.concat_tables(parts))]
                    if len(parts) > 1
                    else parts
                )
        for (total,) in totals.values():
            yield from total.to_batches()

    schema = (
        f"{schema_ddl(side.rows, key)}, cell_id int, sums array<double>, error double, "
        "chance double, drawn array<double>"
    )
    combiner = partial(running_totals, key=group, merge=merge_summaries)
    partials_df = block_join(
        vectors, side, group, summarize_block, schema, condense=combiner
    )
    return partials_df.repartition(*group, "cell_id").mapInArrow(
        merge_partition, schema
    )


def _split_highest_error_cells(
    cells: DataFrame, group: Sequence[str], share: float
) -> DataFrame:
    """Update centroids to cell means, splitting the highest-error cells up to the target count."""
    error_window = Window.partitionBy(*group).orderBy(desc("error"), "cell_id")
    group_window = error_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = cells.withColumns(
        {
            "rank": row_number().over(error_window) - 1,
            "n_filled": F.count("*").over(group_window).cast("int"),
            "n_rows": element_at("sums", -1),
            "total": F.slice("sums", 1, size("drawn")),
        }
    )
    leave_one_out_mean = "(x - one) / (n_rows - 1)"
    split_centroid = f"{1 - SPLIT_STEP} * {leave_one_out_mean} + {SPLIT_STEP} * one"
    centroids_sql = f"""IF(n_filled + rank < ceil(n_cells * {share}) AND n_rows > 1 AND error > 0,
                     array(zip_with(total, drawn, (x, one) -> {leave_one_out_mean}),
                           zip_with(total, drawn, (x, one) -> {split_centroid})),
                     array(transform(total, x -> x / n_rows)))"""
    split_df = ranked_df.select(
        "*", posexplode(expr(centroids_sql)).alias("is_new", "embedding")
    )
    return split_df.withColumn("cell_id", expr("rank + is_new * n_filled"))


def _assign_to_centroids(
    block: pa.Table, centroids: pa.Table, centre_id: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid id and distance, breaking ties by lowest id."""
    ids = centroids[centre_id].to_numpy()
    order = np.argsort(ids)
    vectors = to_matrix(block["embedding"])
    pairs = nearest_by_pivots(vectors, to_matrix(centroids["embedding"])[order])
    return ids[order][pairs.target], pairs.distance


def with_nearest_centroid(
    vectors: DataFrame,
    centroids: Side,
    *,
    group: Sequence[str],
    row_key: Sequence[str],
    centre_id: str = "cell_id",
) -> DataFrame:
    """Add each vector's nearest centroid and ``distance``, dropping groups without centroids."""

    def assign_block(block: pa.Table, group_centroids: pa.Table) -> pa.Table:
        ids, distances = _assign_to_centroids(block, group_centroids, centre_id)
        return block.append_column(centre_id, [ids]).append_column(
            "distance", [distances]
        )

    ddl_parts = schema_ddl(vectors, vectors.columns), schema_ddl(
        centroids.rows, [centre_id]
    )
    assigned_df = block_join(
        vectors,
        centroids,
        group,
        assign_block,
        ", ".join([*ddl_parts, "distance double"]),
    )
    if centroids.stays_whole(group):
        return assigned_df
    return first_per_key(assigned_df, row_key, ["distance", centre_id])


def _block_sums(
    block: pa.Table, group: Sequence[str], label: str, labels: np.ndarray
) -> pa.Table:
    matrix = to_matrix(block["embedding"])
    label_ids, sums = sum_by_label(
        labels, np.column_stack([matrix, squared_norms(matrix)])
    )
    return pa.table(
        repeat_group_key(block, group, len(label_ids))
        | {label: label_ids, "sums": to_lists(sums)}
    )


def _make_sum_combiner(group: Sequence[str], label: str) -> Combiner:
    def merge_sums(table: pa.Table) -> pa.Table:
        label_ids, sums = sum_by_label(
            table[label].to_numpy(), to_matrix(table["sums"])
        )
        totals = {label: label_ids, "sums": to_lists(sums[:, :-1])}
        return pa.table(repeat_group_key(table, group, len(label_ids)) | totals)

    return partial(running_totals, key=group, merge=merge_sums)


def partial_sums(vectors: DataFrame, group: Sequence[str], label: str) -> DataFrame:
    """Compute ``sums`` per task and label: the vector sum, sum of squared norms, then row count."""
    return map_blocks(
        vectors.select(*group, label, "embedding"),
        group,
        lambda block: _block_sums(block, group, label, block[label].to_numpy()),
        f"{schema_ddl(vectors, [*group, label])}, sums array<double>",
        condense=_make_sum_combiner(group, label),
    )


def combine_sums(partials_df: DataFrame, group: Sequence[str], label: str) -> DataFrame:
    """Merge partial sums into each label's total ``sums``, ``n_rows`` and ``mean`` vector."""
    count = element_at("sums", -1)
    mean = transform(
        F.slice("sums", 1, col("vector_length")), lambda total: total / count
    )
    totals_df = sum_arrays_by_key(partials_df, [*group, label], "sums")
    return totals_df.withColumns({"n_rows": count.cast("long"), "mean": mean})


def mean_vectors(vectors: DataFrame, group: Sequence[str], label: str) -> DataFrame:
    """Compute the mean vector per label, shuffling only partial sums."""
    return combine_sums(partial_sums(vectors, group, label), group, label)


def refine_centroids(
    vectors: DataFrame,
    centroids: Side,
    iterations: int,
    *,
    group: Sequence[str],
    row_key: Sequence[str],
    centre_id: str = "cell_id",
) -> Side:
    """Run Lloyd's algorithm with one full scan per iteration. Empty cells keep their centroid."""
    key = [*group, centre_id]
    sort_keys = [(name, "ascending") for name in key]
    schema = f"{schema_ddl(centroids.rows, key)}, sums array<double>"

    def assign_and_sum(block: pa.Table, group_centroids: pa.Table) -> pa.Table:
        return _block_sums(
            block,
            group,
            centre_id,
            _assign_to_centroids(block, group_centroids, centre_id)[0],
        )

    combiner = _make_sum_combiner(group, centre_id)
    is_single_stage = iterations > 0 and centroids.stays_whole(group)
    for _ in range(iterations):
        if is_single_stage:
            partials_df = block_join(
                vectors, centroids, group, assign_and_sum, schema, condense=combiner
            )
        else:
            assigned_df = with_nearest_centroid(
                vectors, centroids, group=group, row_key=row_key, centre_id=centre_id
            )
            partials_df = partial_sums(assigned_df, group, centre_id)
        updated_df = centroids.rows.join(
            combine_sums(partials_df, group, centre_id), key, "left"
        )
        updated_df = updated_df.withColumn("embedding", coalesce("mean", "embedding"))
        previous = centroids
        centroids = centroids.successor(updated_df.select(*centroids.rows.columns))
        if centroids.local and centroids.local.sort_by(
            sort_keys
        ) == previous.local.sort_by(sort_keys):
            break
    return centroids
