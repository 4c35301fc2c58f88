"""Check that peak memory per task stays bounded regardless of input size."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from topicsieve.operators import (
    arrow_blocks,
    cell_search,
    compression,
    distance_quantiles,
    kmeans,
    neighbours,
    scoring,
    topic_selection,
)
from topicsieve.operators.block_join import BROADCAST_BYTES_CONF, Side

from .helpers import assert_same_rows, collect_column_by_key, settings

MB = 2**20


def make_random_vectors(n_rows: int, dim: int) -> np.ndarray:
    return np.random.default_rng(n_rows).normal(size=(n_rows, dim)).astype(np.float32)


@pytest.mark.parametrize("batch_rows", [500, 10_000])
def test_block_size_is_bounded_for_any_batch_size(batch_rows):
    table = pa.table(
        {"embedding": arrow_blocks.to_lists(make_random_vectors(10_000, 1024))}
    )
    blocks = list(arrow_blocks.rebatch_into_blocks(table.to_batches(batch_rows)))
    assert max(block.nbytes for block in blocks) <= 16 * MB
    assert pa.concat_tables(blocks) == table


def test_running_totals_flush_without_loss_at_memory_limit(monkeypatch):
    def sum_counts(table: pa.Table) -> pa.Table:
        return pa.table({"key": table["key"][:1], "n": [table["n"].to_numpy().sum()]})

    def compute_totals() -> list[tuple]:
        partials = [pa.table({"key": [key], "n": [1]}) for key in (1, 1, 2, 1, 3, 1, 1)]
        totals = pa.concat_tables(
            arrow_blocks.running_totals(partials, ["key"], sum_counts)
        )
        return list(zip(*totals.to_pydict().values()))

    assert compute_totals() == [(1, 5), (2, 1), (3, 1)]
    monkeypatch.setattr(arrow_blocks, "HELD_BYTES", 48)
    assert compute_totals() == [(1, 3), (2, 1), (3, 1), (1, 2)]


def test_peak_memory_is_bounded_when_all_targets_tie():
    targets = make_random_vectors(1000, 8)
    targets /= np.linalg.norm(targets, axis=1, keepdims=True)
    tracemalloc.start()
    try:
        pairs = scoring.nearest(np.zeros((3000, 8), np.float32), targets, 1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(pairs.target) == [scoring.squared_norms(targets).argmin()] * 3000
    assert peak < 32 * MB


@pytest.mark.parametrize(
    "broadcast_bytes, most_pairs", [(BROADCAST_BYTES_CONF[1], 2e5), ("0", 2.2e6)]
)
def test_probe_cell_selection_batches_queries(
    spark, monkeypatch, broadcast_bytes, most_pairs
):
    def guarded_estimate(queries: np.ndarray, centroids: np.ndarray, **kwargs):
        if len(queries) * len(centroids) > most_pairs:
            raise MemoryError(
                f"{len(queries)} queries meet {len(centroids)} cells at once"
            )
        return scoring.estimate(queries, centroids, **kwargs)

    monkeypatch.setattr(cell_search, "estimate", guarded_estimate)
    vectors = spark.range(3000, numPartitions=1).selectExpr(
        "id", "1 AS vector_length", "CAST(array(id) AS array<double>) AS embedding"
    )
    cells = vectors.filter("id < 1000").selectExpr(
        "vector_length",
        "int(id) AS cell_id",
        "10L AS n_rows",
        "1D AS spread",
        "embedding",
    )
    with settings(spark, {BROADCAST_BYTES_CONF[0]: broadcast_bytes}):
        probes_df = cell_search.select_probe_cells(
            vectors, cells, ["vector_length"], 5, [float("inf")]
        )
        counts_df = probes_df.selectExpr(
            "id", "size(array_distinct(visits.cell_id)) AS n_cells"
        )
        assert_same_rows(counts_df, [{"id": n, "n_cells": 1000} for n in range(3000)])


@pytest.fixture
def wide_vectors(spark, monkeypatch):
    """Return 20 MB of vectors in one partition, with kernels patched to fail on inputs over 10 MB."""

    def guarded_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        if (matrix := arrow_blocks.to_matrix(vectors)).nbytes > 10 * MB:
            raise MemoryError(f"a kernel got {matrix.nbytes} bytes of vectors")
        return matrix

    for module in (compression, distance_quantiles, kmeans, neighbours):
        monkeypatch.setattr(module, "to_matrix", guarded_to_matrix)
    return spark.range(5000, numPartitions=1).selectExpr(
        "id AS entry_id",
        "1024 AS vector_length",
        "array_repeat(float(id), 1024) AS embedding",
    )


@pytest.fixture
def last_as_topic(wide_vectors):
    return wide_vectors.filter("entry_id = 4999").withColumnRenamed(
        "entry_id", "topic_id"
    )


def test_nearest_owners_runs_blockwise(wide_vectors, last_as_topic):
    passages = wide_vectors.selectExpr("*", "entry_id % 3 AS article")
    hits = neighbours.SimilarityJoin.between(
        last_as_topic,
        passages,
        query_key=["topic_id"],
        target_key=["article", "entry_id"],
    ).nearest_owners(5)
    assert collect_column_by_key(hits, "hit_rank", "entry_id") == {
        1: 4999,
        2: 4998,
        3: 4997,
    }


def test_task_emits_one_partial_sum_per_cell_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(arrow_blocks, "BLOCK_BYTES", 1)
    vectors = spark.range(60, numPartitions=1).selectExpr(
        "id % 2 AS model", "id % 3 AS cell_id", "array(1F, 2F) AS embedding"
    )
    expected = [
        {"model": model, "cell_id": cell_id, "sums": [10.0, 20.0, 50.0, 10.0]}
        for model in range(2)
        for cell_id in range(3)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_same_rows(kmeans.partial_sums(vectors, ["model"], "cell_id"), expected)


@pytest.fixture
def ends_as_centres(wide_vectors):
    endpoints = wide_vectors.filter("entry_id IN (0, 4999)")
    centroid_expr = "CAST(embedding AS array<double>) AS embedding"
    return Side.measure(
        endpoints.selectExpr(
            "vector_length", "int(entry_id > 0) AS cell_id", centroid_expr
        )
    )


def test_cell_assignment_runs_blockwise(wide_vectors, ends_as_centres):
    keys = {"group": ["vector_length"], "row_key": ["entry_id"]}
    assigned_df = kmeans.with_nearest_centroid(wide_vectors, ends_as_centres, **keys)
    assert collect_column_by_key(assigned_df, "entry_id", "cell_id") == {
        n: n // 2500 for n in range(5000)
    }


def test_partition_by_key_does_not_retain_per_key_tables():
    probes = pa.table({"cell_id": np.arange(10_000) % 5000, "query": np.arange(10_000)})
    partitions = arrow_blocks.partition_by_key(probes, ["cell_id"])
    partition_ref = weakref.ref(partitions[(0,)])
    assert partition_ref() is None
    actual = {
        cell_id: partition["query"].to_pylist()
        for (cell_id,), partition in partitions.items()
    }
    assert actual == {cell_id: [cell_id, cell_id + 5000] for cell_id in range(5000)}


def test_top_k_is_exact_when_k_exceeds_block_size(wide_vectors, last_as_topic):
    hits = topic_selection.nearest_entries(last_as_topic, wide_vectors)
    assert collect_column_by_key(hits, "hit_rank", "entry_id") == {
        n: 5000 - n for n in range(1, 3001)
    }


def test_vector_compression_runs_blockwise(spark, wide_vectors):
    codewords_expr = "transform(sequence(0, 1023), n -> float(20 * (n div 4)))"
    codebook_expr = f"flatten(array_repeat({codewords_expr}, 256)) AS codebook"
    codebooks = spark.range(1).selectExpr("1024 AS vector_length", codebook_expr)
    codes = compression.compress(wide_vectors, codebooks, ["vector_length"])
    expected = {n: 1024 * min(n % 20, -n % 20) ** 2 for n in range(5000)}
    assert collect_column_by_key(codes, "entry_id", "squared_error") == expected


def test_centroid_update_averages_across_blocks(wide_vectors, ends_as_centres):
    keys = {"group": ["vector_length"], "row_key": ["entry_id"]}
    centroids = kmeans.refine_centroids(wide_vectors, ends_as_centres, 1, **keys)
    assert collect_column_by_key(centroids.rows, "cell_id", "embedding") == {
        0: [1249.5] * 1024,
        1: [3749.5] * 1024,
    }


def test_quantiles_respect_rank_error_across_blocks(wide_vectors, last_as_topic):
    quantiles = distance_quantiles.distance_quantiles(
        last_as_topic, wide_vectors
    ).collect()
    assert sorted(row.per_mille for row in quantiles) == list(
        distance_quantiles.QUANTILES_PER_MILLE
    )
    for row in quantiles:
        rank = (row.distance / 1024) ** 0.5 + 1
        assert (
            row.n_compared == 5000 and abs(rank - 5 * row.per_mille) <= 1 + 0.001 * 5000
        )


def test_fit_cells_uses_vectors_from_all_blocks(wide_vectors):
    centroids = kmeans.fit_cells(
        wide_vectors, ["vector_length"], lambda n_rows: n_rows / 5000
    )
    assert collect_column_by_key(centroids.rows, "cell_id", "embedding") == {
        0: [2499.5] * 1024
    }


@pytest.fixture
def points_on_a_line(spark):
    return spark.range(2000, numPartitions=1).selectExpr(
        "id AS entry_id", "array(float(id)) AS embedding"
    )


@pytest.fixture
def many_topics(spark):
    return spark.range(300).selectExpr(
        "id AS topic_id", "array(float(-id)) AS embedding"
    )


def test_nearest_entries_processes_topics_in_batches(
    points_on_a_line, many_topics, monkeypatch
):
    def guarded_nearest(*args) -> scoring.Pairs:
        if len((pairs := scoring.nearest(*args)).query) > 300_000:
            raise MemoryError(f"a kernel kept {len(pairs.query)} pairs at once")
        return pairs

    monkeypatch.setattr(neighbours, "nearest", guarded_nearest)
    hits = topic_selection.nearest_entries(many_topics, points_on_a_line)
    is_correct_expr = (
        "hit_rank = entry_id + 1 AND distance = pow(entry_id + topic_id, 2) AS is_right"
    )
    counts_df = hits.selectExpr(is_correct_expr).groupBy("is_right").count()
    assert collect_column_by_key(counts_df, "is_right", "count") == {True: 300 * 2000}


def test_distance_quantiles_processes_topics_in_batches(
    points_on_a_line, many_topics, monkeypatch
):
    def guarded_to_lists(matrix: np.ndarray) -> pa.ListArray:
        if matrix.size >= 300_000:
            raise MemoryError(f"a kernel kept {matrix.size} distances at once")
        return arrow_blocks.to_lists(matrix)

    monkeypatch.setattr(distance_quantiles, "to_lists", guarded_to_lists)
    expected = [
        {
            "topic_id": n,
            "per_mille": q,
            "n_compared": 2000,
            "distance": (2.0 * q - 1 + n) ** 2,
        }
        for n in range(300)
        for q in distance_quantiles.QUANTILES_PER_MILLE
    ]
    assert_same_rows(
        distance_quantiles.distance_quantiles(many_topics, points_on_a_line), expected
    )
