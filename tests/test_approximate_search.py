import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from topicsieve.operators import cell_search, kmeans, topic_selection
from topicsieve.operators.block_join import BROADCAST_BYTES_CONF, TILE_ROWS_CONF
from topicsieve.operators.neighbours import filter_valid_vectors
from topicsieve.plans.vector_index import VectorIndex
from topicsieve.queries import search as queries
from topicsieve.queries.collections_sql import COLLECTION_APPEND_SQL
from topicsieve.sources.tables import read_table

from . import made_up
from .brute_force import BruteForceIndex, distance, group_records, load_vectors_by_model
from .helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
    run_sql,
    settings,
    read_parquet_rows,
)


def judge(
    hits: list[dict],
    query_vector,
    exact_hits: list,
    entries_by_id: dict,
    id_column: str,
) -> list[bool]:
    """Validate one query's hits and return whether each is within the exact top-k distance."""
    hits = sorted(hits, key=lambda hit: (hit["distance"], hit[id_column]))
    assert [hit["hit_rank"] for hit in hits] == list(range(1, len(exact_hits) + 1))
    assert len({hit[id_column] for hit in hits}) == len(hits)
    for hit in hits:
        assert math.isclose(
            hit["distance"],
            distance(query_vector, entries_by_id[hit[id_column]]["embedding"]),
        )
    return [hit["distance"] <= exact_hits[-1][0] for hit in hits]


def iter_collection_indexes(entries: list[dict], key: str):
    for name, members in group_records(entries, "collection_name").items():
        yield name, BruteForceIndex(members, key), {
            entry[key]: entry for entry in members
        }


def evaluate_request_hits(hits: list[dict], sf_dir: str, entries: list[dict], key: str):
    """Return a correctness flag per hit, and the exact hits as (request_id, entry) pairs."""
    requests = {
        r["request_id"]: r for r in read_parquet_rows(sf_dir, "search_requests")
    }.values()
    requests_by_collection = group_records(requests, "collection_name")
    hits_by_request = group_records(hits, "request_id")
    is_correct, exact_pairs = [], []
    for name, exact_index, entries_by_id in iter_collection_indexes(entries, key):
        for request in requests_by_collection[name]:
            exact_hits = exact_index.ranked(request["embedding"], 5)
            is_correct += judge(
                hits_by_request[request["request_id"]],
                request["embedding"],
                exact_hits,
                entries_by_id,
                key,
            )
            exact_pairs += [(request["request_id"], entry) for _, entry in exact_hits]
    assert len(is_correct) == len(hits)
    return is_correct, exact_pairs


def test_search_recall(spark, sf_dir):
    hits = rows(queries.ann_search(spark, sf_dir))
    entries = read_parquet_rows(sf_dir, "collection_entries")
    is_correct, _ = evaluate_request_hits(hits, sf_dir, entries, "entry_id")
    assert np.mean(is_correct) >= 0.9


def test_search_finds_appended_entries(spark, sf_dir):
    added_ids = {
        a["add_id"]
        for a in run_sql(COLLECTION_APPEND_SQL, sf_dir)
        if a["outcome"] == "added"
    }
    new_entries = {
        a["add_id"]: a
        for a in read_parquet_rows(sf_dir, "entry_adds")
        if a["add_id"] in added_ids
    }
    entries = read_parquet_rows(sf_dir, "collection_entries") + list(
        new_entries.values()
    )
    hits = rows(queries.ann_search_after_append(spark, sf_dir))
    is_correct, exact_pairs = evaluate_request_hits(hits, sf_dir, entries, "doc_id")
    expected = {
        (request_id, entry["doc_id"])
        for request_id, entry in exact_pairs
        if "add_id" in entry
    }
    actual = {(hit["request_id"], hit["doc_id"]) for hit in hits if hit["is_new"]}
    assert np.mean(is_correct) >= 0.9
    assert len(expected & actual) >= 0.8 * len(expected) > 0


def test_topic_selection_recall(spark, sf_dir):
    entries = read_parquet_rows(sf_dir, "collection_entries")
    exact_index = BruteForceIndex(entries, "entry_id")
    entries_by_id = {entry["entry_id"]: entry for entry in entries}
    hits_by_topic = group_records(
        rows(queries.ann_topic_selection(spark, sf_dir)), "topic_id"
    )
    is_correct = []
    for topic in read_parquet_rows(sf_dir, "topics"):
        exact_hits = exact_index.ranked(topic["embedding"], 3000)
        topic_correct = judge(
            hits_by_topic[topic["topic_id"]],
            topic["embedding"],
            exact_hits,
            entries_by_id,
            "entry_id",
        )
        assert sum(topic_correct) >= 0.8 * len(topic_correct)
        is_correct += topic_correct
    assert np.mean(is_correct) >= 0.9


def compute_related_fraction(result_df, entries: list[dict]) -> float:
    hits = rows(result_df)
    hits_by_entry = group_records(hits, "entry_id")
    is_correct = []
    for _, exact_index, entries_by_id in iter_collection_indexes(entries, "entry_id"):
        for entry_id, entry in entries_by_id.items():
            exact_hits = [
                hit
                for hit in exact_index.ranked(entry["embedding"], 6)
                if hit[1] is not entry
            ]
            is_correct += judge(
                hits_by_entry[entry_id],
                entry["embedding"],
                exact_hits[:5],
                entries_by_id,
                "neighbour_id",
            )
    assert len(is_correct) == len(hits) and all(
        hit["entry_id"] != hit["neighbour_id"] for hit in hits
    )
    return np.mean(is_correct)


def test_related_entries_recall(spark, sf_dir):
    entries = read_parquet_rows(sf_dir, "collection_entries")
    assert (
        compute_related_fraction(queries.related_entries(spark, sf_dir), entries) >= 0.9
    )


def test_related_entries_with_duplicate_and_invalid_vectors(spark, either_strategy):
    entries = made_up.make_tied_entries()
    entries_df = make_df(spark, "collection_entries", entries)
    assert (
        compute_related_fraction(
            cell_search.find_related_entries(entries_df, min_cell_rows=4), entries
        )
        == 1
    )


def test_recall_and_scan_cost_increase_with_effort(spark, sf_dir):
    report = rows(queries.ann_recall_report(spark, sf_dir).orderBy("effort"))
    for metric in ("recall", "scanned_share", "mean_cells_visited"):
        values = [row[metric] for row in report]
        assert values == sorted(values) and values[0] < values[-1]
    assert report[0]["scanned_share"] < 0.3 and report[-1]["recall"] > 0.99


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T
    )


def converged_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    centroids = []
    min_sq_distances = np.full(len(points), 1e9)
    for _ in range(k):
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
    costs = [math.inf]
    while len(costs) < 2 or costs[-1] < costs[-2] * (1 - 1e-5):
        distances = squared_distances(points, np.array(centroids))
        labels = distances.argmin(axis=1)
        costs.append(distances.min(axis=1).sum())
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return costs[-1]


def test_index_clustering_cost_is_close_to_converged_kmeans(spark, sf_dir):
    assignments = {
        row["entry_id"]: row for row in rows(queries.ann_index_build(spark, sf_dir))
    }
    vectors_by_model = load_vectors_by_model(sf_dir)
    assert len(assignments) == sum(len(ids) for ids, _ in vectors_by_model.values())
    for model_key, (ids, points) in vectors_by_model.items():
        assert {
            (assignments[n]["model_name"], assignments[n]["vector_length"]) for n in ids
        } == {model_key}
        _, labels = np.unique(
            [assignments[n]["cell_id"] for n in ids], return_inverse=True
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
        )
        sq_errors = ((points - centroids[labels]) ** 2).sum(axis=1)
        assert 0.5 <= len(centroids) / math.sqrt(len(ids)) <= 2
        np.testing.assert_allclose(
            [assignments[n]["centre_distance"] for n in ids], sq_errors, atol=1e-12
        )
        if len(ids) >= 1000:
            assert (
                np.mean(squared_distances(points, centroids).argmin(axis=1) == labels)
                >= 0.9
            )
            assert sq_errors.sum() <= 1.15 * converged_kmeans_cost(
                points, len(centroids)
            )


def test_fit_cells_is_consistent_across_join_strategies_and_has_low_cost(spark, sf_dir):
    vectors_df = filter_valid_vectors(read_table(spark, sf_dir, "collection_entries"))
    vectors_df = vectors_df.filter(col("vector_length") == 64)
    cells = rows(kmeans.fit_cells(vectors_df, ["vector_length"]).rows)
    with settings(spark, {BROADCAST_BYTES_CONF[0]: "0", TILE_ROWS_CONF[0]: "24"}):
        assert_same_rows(
            kmeans.fit_cells(vectors_df.repartition(3), ["vector_length"]).rows, cells
        )
    points, centroids = (
        np.array([r["embedding"] for r in records])
        for records in (rows(vectors_df), cells)
    )
    assert sorted(row["cell_id"] for row in cells) == list(range(len(cells)))
    assert 0.5 <= len(centroids) / math.sqrt(len(points)) <= 2
    cost = squared_distances(points, centroids).min(axis=1).sum()
    assert cost <= 1.15 * converged_kmeans_cost(points, len(centroids))


def test_outliers_get_their_own_centroids(spark):
    points = np.random.default_rng(0).normal(size=(20_000, 16)).astype(np.float32)
    points[:10] *= 1000
    vectors_df = make_df(
        spark, "embedding array<float>", [{"embedding": point} for point in points]
    )
    cells = rows(
        kmeans.fit_cells(filter_valid_vectors(vectors_df), ["vector_length"]).rows
    )
    centroids = np.array([row["embedding"] for row in cells])
    assert (
        squared_distances(points[:10].astype(float), centroids).min(axis=1).max() < 1e-3
    )


def test_extended_index_matches_exact_search_at_max_effort(
    spark, tmp_path, either_strategy
):
    entries_df = make_df(spark, "collection_entries", made_up.make_tied_entries())
    topics_df = make_df(spark, "topics", made_up.make_edge_case_topics())
    initial_index = VectorIndex.build(entries_df.filter("entry_id < 50"), str(tmp_path))
    initial_files = set(initial_index.entries().inputFiles())
    for _ in range(2):
        VectorIndex.open(spark, str(tmp_path)).add(entries_df)
    index = VectorIndex.open(spark, str(tmp_path))
    assert index.tables.version == 2 and initial_files < set(
        index.entries().inputFiles()
    )
    assert index.cells().agg(F.sum("n_rows")).first()[0] == index.entries().count()
    hits_df = index.search(topics_df, "topic_id", 40, effort=math.inf).drop("load_no")
    assert_same_rows(
        hits_df, rows(topic_selection.nearest_entries(topics_df, entries_df, 40))
    )


def test_read_cell_uses_partition_pruning(spark, sf_dir, tmp_path):
    index = VectorIndex.build(
        read_table(spark, sf_dir, "collection_entries"), str(tmp_path)
    )
    cell_df = index.read_cell(40, vector_length=64)
    plan = get_physical_plan(cell_df)
    assert "cell_folder" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert (
        cell_df.count()
        == index.cells().filter("cell_id = 40 AND vector_length = 64").first().n_rows
    )


def test_tiled_and_broadcast_joins_return_same_probes_and_hits(spark, sf_dir, tmp_path):
    index = VectorIndex.build(
        read_table(spark, sf_dir, "collection_entries"), str(tmp_path)
    )
    topics_df = filter_valid_vectors(read_table(spark, sf_dir, "topics"), "topic_id")

    def collect_probes_and_hits() -> tuple[list[dict], list[dict]]:
        selected_df = cell_search.select_probe_cells(
            topics_df, index.cells(), index.group, 5, [0.2, 0.7]
        )
        probes_df = selected_df.select("topic_id", inline("visits"))
        return rows(probes_df), rows(index.search(topics_df, "topic_id", 5))

    expected = collect_probes_and_hits()
    with settings(spark, {BROADCAST_BYTES_CONF[0]: "0", TILE_ROWS_CONF[0]: "16"}):
        for tiled_rows, broadcast_rows in zip(collect_probes_and_hits(), expected):
            assert_same_rows(tiled_rows, broadcast_rows)
