"""Approximate nearest neighbour search over vectors partitioned into cells (an IVF index).

A query probes the nearest cells until they contain enough vectors, plus every other cell within a
distance margin. Search within the probed cells is exact. See Jégou et al., TPAMI 2011.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    xxhash64,
)

from topicsieve.functions.vectors import squared_norm
from topicsieve.operators.arrow_blocks import to_matrix
from topicsieve.operators.block_join import Side, block_join, schema_ddl
from topicsieve.operators.grouping import top_k
from topicsieve.operators.kmeans import fit_cells, mean_vectors, with_nearest_centroid
from topicsieve.operators.neighbours import SimilarityJoin, filter_valid_vectors
from topicsieve.operators.scoring import estimate
from topicsieve.sources.scratch import materialize

DEFAULT_EFFORT = 0.7
CANDIDATES_PER_EFFORT = 90

_PROBES_SCHEMA = "array<struct<cell_id int, n_rows long, spread double, least_effort double, gap double>>"


def compute_cell_stats(cell_sums: DataFrame) -> DataFrame:
    """Rename each cell's mean to ``embedding`` and add ``spread``, the mean squared distance to it."""
    variance = element_at("sums", -2) / col("n_rows") - squared_norm("mean")
    cell_stats = cell_sums.withColumn("spread", greatest(variance, lit(0.0)))
    return cell_stats.withColumnRenamed("mean", "embedding")


def _distance_to_cover(
    distances: np.ndarray, cell_sizes: np.ndarray, min_vectors: float
) -> np.ndarray:
    """Return each query's smallest radius whose cells contain at least ``min_vectors`` vectors."""
    min_vectors = min(min_vectors, cell_sizes.sum())
    last_cell = distances.argmin(axis=1)
    underfilled = np.flatnonzero(cell_sizes[last_cell] < min_vectors)
    order = np.argsort(distances[underfilled], axis=1)
    cutoff = (np.cumsum(cell_sizes[order], axis=1) >= min_vectors).argmax(axis=1)
    last_cell[underfilled] = order[np.arange(len(underfilled)), cutoff]
    return distances[np.arange(len(distances)), last_cell]


def _probe_radius(
    distances: np.ndarray,
    cell_sizes: np.ndarray,
    variance: float,
    k: int,
    effort: float,
) -> np.ndarray:
    """Return each query's maximum centroid distance for a cell to be probed."""
    min_radius = _distance_to_cover(distances, cell_sizes, k)
    margin = effort * np.sqrt(np.maximum(min_radius, variance) * variance)
    # Centroids of very small cells are unreliable, so also require a minimum candidate count.
    count_radius = _distance_to_cover(
        distances, cell_sizes, effort * CANDIDATES_PER_EFFORT
    )
    return np.maximum(min_radius + margin, count_radius)


def select_probe_cells(
    queries: DataFrame,
    cells: DataFrame,
    group: Sequence[str],
    k: int,
    efforts: Sequence[float],
) -> DataFrame:
    """Add ``visits``, the list of cells that each query probes at any of the ``efforts``.

    Each element has the cell's ``cell_id`` and ``n_rows``, and the ``least_effort`` that probes it.

    At effort 0 a query probes just enough cells to get k candidates. Higher effort adds a margin
    scaled by the within-cell variance, so it needs no tuning to the data's scale. Queries in dense
    regions then probe many cells, and isolated queries few. Infinite effort probes all cells.
    """
    if min(efforts) < 0:
        raise ValueError("effort cannot be negative")
    effort_levels = np.sort(np.array(efforts, float))
    group_window = Window.partitionBy(*group)
    pooled_variance = F.sum(expr("spread * n_rows")).over(group_window) / F.sum(
        "n_rows"
    ).over(group_window)
    centroids = Side.measure(
        cells.withColumn("spread", greatest(pooled_variance, lit(1e-100)))
    )

    def find_probes(
        distances: np.ndarray, cell_sizes: np.ndarray, variance: float
    ) -> tuple:
        radii = np.column_stack(
            [
                _probe_radius(distances, cell_sizes, variance, k, e)
                for e in effort_levels
            ]
        )
        query_idx, cell_idx = np.nonzero(distances <= radii[:, -1:])
        return (
            query_idx,
            cell_idx,
            effort_levels[
                (distances[query_idx, cell_idx, None] > radii[query_idx]).sum(axis=1)
            ],
        )

    def select_block_probes(block: pa.Table, cell_block: pa.Table) -> pa.Table:
        cell_sizes = cell_block["n_rows"].to_numpy()
        variance = cell_block["spread"][0].as_py()
        vectors = to_matrix(block["embedding"])
        means = to_matrix(cell_block["embedding"])
        probes = []
        for start, distances, _ in estimate(vectors, means, precision=np.float64):
            query_idx, cell_idx, min_effort = find_probes(
                distances, cell_sizes, variance
            )
            probes.append(
                (
                    query_idx + start,
                    cell_idx,
                    min_effort,
                    distances[query_idx, cell_idx],
                )
            )
        query_idx, cell_idx, min_effort, distance = map(np.concatenate, zip(*probes))
        probe_table = cell_block.select(["cell_id", "n_rows", "spread"]).take(cell_idx)
        probe_table = probe_table.append_column(
            "least_effort", [min_effort]
        ).append_column("gap", [distance])
        offsets = pa.array(
            np.searchsorted(query_idx, np.arange(len(block) + 1)), pa.int32()
        )
        probe_lists = pa.ListArray.from_arrays(
            offsets, probe_table.to_struct_array().combine_chunks()
        )
        return block.append_column("visits", probe_lists)

    @arrow_udf(_PROBES_SCHEMA)
    def merge_tile_probes(probe_lists: pa.Array) -> pa.Array:
        def prune_probes(cells: list[dict]) -> list[dict]:
            distances, cell_sizes = (
                np.array([cell[name] for cell in cells]) for name in ("gap", "n_rows")
            )
            _, cell_idx, min_efforts = find_probes(
                distances[None], cell_sizes, cells[0]["spread"]
            )
            return [
                cells[i] | {"least_effort": effort}
                for i, effort in zip(cell_idx, min_efforts)
            ]

        return pa.array(map(prune_probes, probe_lists.to_pylist()), probe_lists.type)

    schema = f"{schema_ddl(queries, queries.columns)}, visits {_PROBES_SCHEMA}"
    with_probes = block_join(
        queries, centroids, group, select_block_probes, schema, dense=True
    )
    if not centroids.stays_whole(group):
        # A tile's probe radius is at least the global one, so the tiles' probes are a superset.
        tile_probes = with_probes.groupBy(*queries.columns).agg(
            collect_list("visits").alias("visits")
        )
        with_probes = tile_probes.withColumn(
            "visits", merge_tile_probes(flatten("visits"))
        )
    probes = transform("visits", lambda probe: probe.dropFields("spread", "gap"))
    return with_probes.withColumn("visits", probes)


def find_related_entries(
    entries: DataFrame, k: int = 5, effort: float = 0.5, min_cell_rows: int = 256
) -> DataFrame:
    """Return each entry's approximate k nearest neighbours in its collection, excluding itself.

    Every entry is a query here, and shuffling one to a cell costs as much as hundreds of
    comparisons. Cells are therefore sized to at least ``min_cell_rows``, and so need less effort.
    """
    group = ["collection_name", "vector_length"]
    vectors = filter_valid_vectors(entries, "entry_id", "collection_name")
    centroids = fit_cells(
        vectors, group, lambda n_rows: least(sqrt(n_rows), n_rows / min_cell_rows)
    )
    # Only the first k + 1 duplicates of a vector can be returned as neighbours.
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    targets = top_k(hashed, ["hash", *group, "embedding"], ["entry_id"], k + 1)
    targets = targets.select(*vectors.columns)
    targets = with_nearest_centroid(
        targets, centroids, group=group, row_key=["entry_id"]
    )
    targets = targets.drop("distance").withColumnRenamed("entry_id", "neighbour_id")
    targets = materialize(targets, "cells")
    cells = compute_cell_stats(mean_vectors(targets, group, "cell_id")).drop("sums")
    cells = materialize(cells, "centres")
    probes = Side.fanned_out(
        select_probe_cells(vectors, cells, group, k + 1, [effort]), "visits"
    )
    search = SimilarityJoin(
        probes, targets, ["entry_id"], ["neighbour_id"], [*group, "cell_id"]
    )
    candidates = search.candidates(k + 1).filter(col("entry_id") != col("neighbour_id"))
    return search.rank(candidates, k).select(
        "entry_id", "hit_rank", "neighbour_id", "distance"
    )
