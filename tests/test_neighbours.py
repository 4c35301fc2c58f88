import math
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from topicsieve.operators import arrow_blocks, scoring, search, topic_selection
from topicsieve.operators.block_join import BROADCAST_BYTES_CONF, TILE_ROWS_CONF, Side
from topicsieve.operators.distance_quantiles import distance_quantiles
from topicsieve.operators.neighbours import SimilarityJoin, filter_valid_vectors
from topicsieve.operators.scoring import Distance
from topicsieve.queries import topics as queries
from topicsieve.sources.tables import read_table

from . import made_up
from .brute_force import BruteForceIndex, group_records, usable
from .helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
    settings,
    read_parquet_rows,
)

ENTRIES = made_up.make_tied_entries()
TOPICS = made_up.make_edge_case_topics()


@pytest.fixture
def tables(spark, either_strategy):
    entries = make_df(spark, "collection_entries", ENTRIES)
    return make_df(spark, "topics", TOPICS), entries.repartition(3)


def make_topic_hits(topic: dict, ranked: list) -> list[dict]:
    return [
        {
            "topic_id": topic["topic_id"],
            "hit_rank": rank,
            "entry_id": e["entry_id"],
            "distance": d,
        }
        for rank, (d, e) in enumerate(ranked, 1)
    ]


def compute_all_hits() -> list[dict]:
    index = BruteForceIndex(ENTRIES, "entry_id")
    return [
        hit
        for topic in TOPICS
        for hit in make_topic_hits(topic, index.ranked(topic["embedding"]))
    ]


@pytest.mark.parametrize("scale", [1e-30, 1e-3, 1.0, 1e30])
@pytest.mark.parametrize("offset", [0, 1000])
@pytest.mark.parametrize("k", [1, 5, 5000])
def test_knn_kernel_is_exact_across_scales_with_duplicates(scale, offset, k):
    rng = np.random.default_rng(0)
    points = ((rng.normal(size=(1100, 6)) + offset) * scale).astype(np.float32)
    points[::3] = points[0]
    query_vectors = points[::-1] if k < 10 else points[:7]
    pairs = scoring.nearest(query_vectors, points, k)
    distances = ((query_vectors[:, None].astype(float) - points) ** 2).sum(axis=2)
    assert (
        pairs.target == np.argsort(distances, axis=1, kind="stable")[:, :k].ravel()
    ).all()
    np.testing.assert_allclose(
        pairs.distance, distances[pairs.query, pairs.target], rtol=1e-12
    )


def test_distance_rounds_half_away_from_zero():
    left = np.ones((2, 1))
    right = np.array([[0.875], [1.125]])
    assert list(scoring.measure(left, right, Distance("inner_product", 2))) == [
        0.13,
        -0.13,
    ]


def test_join_side_is_collected_only_below_broadcast_threshold(tables, either_strategy):
    assert (Side.measure(tables[0]).local is None) == (either_strategy == "tiles")


@pytest.mark.parametrize("k", [5, 40, 3000])
def test_nearest_entries(tables, k):
    expected = [hit for hit in compute_all_hits() if hit["hit_rank"] <= k]
    assert_same_rows(topic_selection.nearest_entries(*tables, k), expected)


def test_radius_bound_is_inclusive(tables):
    expected = [hit for hit in compute_all_hits() if hit["distance"] <= 1]
    assert any(hit["distance"] == 1 for hit in expected)
    assert_same_rows(topic_selection.within_radius(*tables, 1.0), expected)


def test_cosine_is_scale_invariant_and_skips_zero_vectors(tables):
    topics, entries = tables
    scaled_df = entries.withColumn("embedding", transform("embedding", lambda x: x * 2))
    cosine = Distance("cosine", 9)
    baseline = rows(topic_selection.nearest_entries(topics, entries, distance=cosine))
    assert_same_rows(
        topic_selection.nearest_entries(topics, scaled_df, distance=cosine), baseline
    )
    assert {hit["topic_id"] for hit in baseline} == {0, 1, 2, 4}
    assert all(any(ENTRIES[hit["entry_id"]]["embedding"]) for hit in baseline)


def test_nearest_owners_keeps_closest_target_per_owner(tables):
    key = ["collection_name", "entry_id"]
    join = SimilarityJoin.between(*tables, query_key=["topic_id"], target_key=key)
    expected = []
    for topic in TOPICS:
        nearest_by_owner = {}
        for distance, entry in BruteForceIndex(ENTRIES, *key).ranked(
            topic["embedding"]
        ):
            nearest_by_owner.setdefault(entry["collection_name"], (distance, entry))
        expected += make_topic_hits(topic, list(nearest_by_owner.values())[:2])
    assert_same_rows(join.nearest_owners(2).drop("collection_name"), expected)


def test_search_is_scoped_to_requested_collection(spark, tables):
    cases = [
        (name, topic["embedding"]) for topic in TOPICS for name in ("a", "c", "unknown")
    ]
    requests, expected = [], []
    for request_id, (name, vector) in enumerate(cases):
        requests.append(
            {"request_id": request_id, "collection_name": name, "embedding": vector}
        )
        hits = BruteForceIndex(
            group_records(ENTRIES, "collection_name")[name], "entry_id"
        ).ranked(vector, 5)
        expected.append(
            {
                "request_id": request_id,
                "status": (
                    "answered" if hits else "no_hits" if usable(vector) else "no_vector"
                ),
                "doc_ids": [entry["doc_id"] for _, entry in hits],
                "doc_texts": [entry["doc_text"] for _, entry in hits],
                "distances": [distance for distance, _ in hits],
            }
        )
    responses = search.build_search_responses(
        make_df(spark, "search_requests", requests), tables[1]
    )
    assert_same_rows(responses, expected)


def test_topic_assignment_preserves_all_entries(tables):
    expected = []
    for entry in ENTRIES:
        ranked = BruteForceIndex(TOPICS, "topic_id").ranked(entry["embedding"])
        first, second = [
            *[(t["topic_id"], d) for d, t in ranked],
            (None, None),
            (None, None),
        ][:2]
        columns = [
            "entry_id",
            "topic_id",
            "distance",
            "second_topic_id",
            "second_distance",
        ]
        expected.append(dict(zip(columns, [entry["entry_id"], *first, *second])))
    assert_same_rows(
        topic_selection.assign_to_topics(*tables).select(*expected[0]), expected
    )


def run_reference_kmeans(
    topics: list[dict], entries: list[dict], iterations: int
) -> list[dict]:
    centroids = [dict(topic) for topic in topics]

    def assign_clusters() -> list[dict]:
        index = BruteForceIndex(centroids, "topic_id")
        return [
            entry | {"topic_id": centroid["topic_id"], "distance": distance}
            for entry in entries
            for distance, centroid in index.ranked(entry["embedding"], 1)
        ]

    initial_assignments = assignments = assign_clusters()
    for _ in range(iterations):
        clusters = group_records(assignments, "topic_id")
        for centroid in centroids:
            if members := clusters[centroid["topic_id"]]:
                centroid["embedding"] = list(
                    np.mean([e["embedding"] for e in members], axis=0)
                )
        assignments = assign_clusters()
    return [
        {name: final[name] for name in ("entry_id", "topic_id", "distance")}
        | {"first_topic_id": initial["topic_id"]}
        for initial, final in zip(initial_assignments, assignments)
    ]


def test_seeded_kmeans_handles_edge_cases(tables):
    assert_same_rows(
        topic_selection.run_seeded_kmeans(*tables, 2),
        run_reference_kmeans(TOPICS, ENTRIES, 2),
    )


def test_seeded_kmeans_matches_reference(spark, sf_dir):
    expected = run_reference_kmeans(
        read_parquet_rows(sf_dir, "topics"),
        read_parquet_rows(sf_dir, "collection_entries"),
        10,
    )
    assert_same_rows(queries.topic_seeded_clusters(spark, sf_dir), expected)


def compute_expected_refined_hits(
    topics, entries, k: int, feedback_k: int, iterations: int
) -> list[dict]:
    index = BruteForceIndex(entries, "entry_id")
    expected = []
    for topic in topics:
        vector = topic["embedding"]
        initial_ranks = {
            e["entry_id"]: rank
            for rank, (_, e) in enumerate(index.ranked(vector, k), 1)
        }
        for _ in range(iterations if initial_ranks else 0):
            mean = np.mean(
                [e["embedding"] for _, e in index.ranked(vector, feedback_k)], axis=0
            )
            vector = list((np.array(topic["embedding"]) + mean) / 2)
        hits = make_topic_hits(topic, index.ranked(vector, k))
        expected += [
            hit | {"first_rank": initial_ranks.get(hit["entry_id"])} for hit in hits
        ]
    return expected


def test_query_refinement_handles_edge_cases(tables):
    result = topic_selection.select_with_feedback(
        *tables, 10, feedback=16, iterations=2
    )
    assert_same_rows(result, compute_expected_refined_hits(TOPICS, ENTRIES, 10, 16, 2))


def test_query_refinement_matches_reference(spark, sf_dir):
    inputs = read_parquet_rows(sf_dir, "topics"), read_parquet_rows(
        sf_dir, "collection_entries"
    )
    assert_same_rows(
        queries.topic_query_refinement(spark, sf_dir),
        compute_expected_refined_hits(*inputs, 3000, 128, 3),
    )


def assert_quantiles(result, topics, entries, rank_error: float) -> None:
    index = BruteForceIndex(entries, "entry_id")
    rows_by_topic = group_records(rows(result), "topic_id")
    for topic in topics:
        distances = np.array(
            [distance for distance, _ in index.ranked(topic["embedding"])]
        )
        quantiles = sorted(
            rows_by_topic[topic["topic_id"]], key=lambda row: row["per_mille"]
        )
        assert len(quantiles) == (6 if len(distances) else 0)
        assert quantiles == sorted(quantiles, key=lambda row: row["distance"])
        for row in quantiles:
            ranks = np.flatnonzero(distances == row["distance"]) + 1
            target_rank = row["per_mille"] / 1000 * len(distances)
            deviation = np.abs(ranks - target_rank).min(initial=math.inf)
            assert row["n_compared"] == len(
                distances
            ) and deviation <= 1 + rank_error * len(distances)


def test_quantiles_handle_edge_cases(tables):
    assert_quantiles(distance_quantiles(*tables), TOPICS, ENTRIES, 0.001)


def test_quantiles_respect_coarse_rank_error_across_partitions(spark, sf_dir):
    table_names = "topics", "collection_entries"
    topics, entries = (read_table(spark, sf_dir, name) for name in table_names)
    result = distance_quantiles(topics, entries.repartition(13), rank_error=0.03)
    assert_quantiles(
        result, *[read_parquet_rows(sf_dir, name) for name in table_names], 0.03
    )


def test_quantiles_match_reference(spark, sf_dir):
    inputs = read_parquet_rows(sf_dir, "topics"), read_parquet_rows(
        sf_dir, "collection_entries"
    )
    assert_quantiles(queries.topic_distance_quantiles(spark, sf_dir), *inputs, 0.001)


def test_topic_search_prunes_columns_and_avoids_corpus_shuffle_and_join(spark, sf_dir):
    inputs = read_table(spark, sf_dir, "topics"), read_table(
        spark, sf_dir, "collection_entries"
    )
    plan = get_physical_plan(topic_selection.nearest_entries(*inputs))
    scan = plan.partition("MapInArrow")[2]
    assert "ReadSchema: struct<entry_id:bigint,embedding:array<float>>" in scan
    assert "Exchange" not in scan and "Join" not in plan


@pytest.mark.parametrize("noise", [0.0, 0.05, 5.0])
def test_pivot_search_matches_exhaustive_search(noise):
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (3000, 3)) + noise * rng.normal(size=(3000, 3))
    query_vectors = points[:1000] + 0.5
    targets = points[1000:]
    pairs = scoring.nearest_by_pivots(query_vectors, targets)
    assert all(map(np.array_equal, pairs, scoring.nearest(query_vectors, targets, 1)))


def test_task_keeps_only_top_k_pairs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(arrow_blocks, "BLOCK_BYTES", 1)
    entries = make_df(spark, "collection_entries", ENTRIES).coalesce(1)
    join = topic_selection.build_topic_join(
        make_df(spark, "topics", TOPICS[:2]), entries
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual = rows(join.candidates(7))
    ranked = [
        make_topic_hits(
            t, BruteForceIndex(ENTRIES, "entry_id").ranked(t["embedding"], 7)
        )
        for t in TOPICS[:2]
    ]
    assert_same_rows(
        actual, [{k: hit[k] for k in actual[0]} for hits in ranked for hit in hits]
    )


@pytest.mark.parametrize(
    "length, noise, broadcast_bytes",
    [
        (8, 0.1, BROADCAST_BYTES_CONF[1]),
        (64, 0.75, BROADCAST_BYTES_CONF[1]),
        (64, 0.75, "0"),
    ],
    ids=["tight", "wide", "wide-in-tiles"],
)
def test_exact_cell_search_prunes_most_pairs(spark, length, noise, broadcast_bytes):
    """The wide clusters are too close together to prune cells by radius alone."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, length))[
        np.arange(5000) % (60 if noise < 0.5 else 24)
    ]
    with settings(spark, {BROADCAST_BYTES_CONF[0]: broadcast_bytes}):
        assert_pruning_preserves_hits(
            spark, centroids + rng.normal(0, noise, centroids.shape)
        )


def assert_pruning_preserves_hits(spark, points: np.ndarray) -> None:
    entries = [
        made_up.entry(n, point) for n, point in enumerate(points.round(1).astype("f"))
    ]
    entries_df = make_df(spark, "collection_entries", entries)
    with settings(spark, {TILE_ROWS_CONF[0]: "64"}):
        corpus = search.partition_entries(entries_df.filter("entry_id >= 500"))
    queries_df = entries_df.filter("entry_id < 500").withColumnRenamed(
        "entry_id", "vector_id"
    )
    probes, _ = corpus.search(
        filter_valid_vectors(queries_df, "vector_id", "collection_name"), 5, Distance()
    )
    assert (
        probes.join(corpus.cells, "cell_id").agg(F.sum("n_rows")).first()[0]
        < 0.1 * 500 * 4500
    )
    requests = queries_df.withColumnRenamed("vector_id", "request_id")
    exhaustive_df, pruned_df = (
        search.search_vectors(
            requests, entries_df.filter("entry_id >= 500"), divided=partitioned
        )
        for partitioned in (None, corpus)
    )
    assert_same_rows(pruned_df, rows(exhaustive_df))


def test_fan_out_does_not_copy_query_vector_per_probe(spark):
    probes = [{"cell_id": n} for n in range(100)]
    query_rows = [
        {"id": n, "embedding": [n] * 500, "visits": probes[: 50 * n]} for n in range(3)
    ]
    schema = "id long, embedding array<float>, visits array<struct<cell_id int>>"
    df = make_df(spark, schema, query_rows)
    with settings(spark, {BROADCAST_BYTES_CONF[0]: "12000"}):
        side = Side.fanned_out(df, "visits")
        assert Side.fanned_out(df.union(df), "visits").local is None
        assert len(Side.fanned_out(df.limit(0), "visits").local) == 0
    assert len(side.local) == 150 and len(pickle.dumps(side.local)) < 12_000
    assert_same_rows(side.rows, side.local.to_pylist())
