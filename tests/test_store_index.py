import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from topicsieve.operators.embedding import Embedder
from topicsieve.plans.collections import (
    adds_to_entries,
    reembed_collections,
    upsert_entries,
)
from topicsieve.plans.search import search_text
from topicsieve.plans.store_index import StoreIndex
from topicsieve.queries import search, topics
from topicsieve.sources.store import CollectionStore, ModelMismatchError

from .brute_force import (
    BruteForceIndex,
    group_records,
    hash_embedding,
    restore_record,
    load_vectors_by_model,
    usable,
)
from .helpers import collect_column_by_key, make_df, rows, read_parquet_rows
from .made_up import add
from .test_approximate_search import judge, squared_distances


def test_synced_index_matches_store_and_is_well_clustered(spark, sf_dir):
    catalog = read_parquet_rows(sf_dir, "collection_catalog")
    model_specs = {
        c["collection_name"]: (c["model_name"], c["vector_length"]) for c in catalog
    }
    del model_specs[search.DROPPED_COLLECTION]
    ordered_adds = sorted(
        read_parquet_rows(sf_dir, "entry_adds"),
        key=lambda a: (a["sent_at"], a["add_id"]),
    )
    latest_adds = {
        (a["collection_name"], a["doc_id"]): a
        for a in ordered_adds
        if a["doc_id"] is not None
        and a["model_name"] is not None
        and usable(a["embedding"])
        if model_specs.get(a["collection_name"])
        == (a["model_name"], len(a["embedding"]))
    }
    valid_ids = {
        entry_id
        for ids, _ in load_vectors_by_model(sf_dir).values()
        for entry_id in ids
    }
    expected = {("add", a["add_id"]): a["embedding"] for a in latest_adds.values()} | {
        ("entry", e["entry_id"]): e["embedding"]
        for e in read_parquet_rows(sf_dir, "collection_entries")
        if e["entry_id"] in valid_ids and e["collection_name"] in model_specs
        if (e["collection_name"], e["doc_id"]) not in latest_adds
    }
    actual = rows(search.index_sync(spark, sf_dir))
    assert len(actual) == len(expected)
    assert {
        (row["origin"], row["origin_id"]): row["embedding"] for row in actual
    } == expected
    largest_group = max(group_records(actual, "model_name").values(), key=len)
    points = np.array([row["embedding"] for row in largest_group])
    _, cells = np.unique([row["cell_id"] for row in largest_group], return_inverse=True)
    centroids = np.array(
        [points[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)]
    )
    in_nearest_cell = squared_distances(points, centroids).argmin(axis=1) == cells
    is_add = np.array([row["origin"] == "add" for row in largest_group])
    assert min(in_nearest_cell[is_add].mean(), in_nearest_cell[~is_add].mean()) >= 0.8
    assert 1 / 3 <= len(centroids) / math.sqrt(len(points)) <= 3


def test_indexed_text_search_meets_recall_target(spark, sf_dir):
    reembedded = [
        entry | {"embedding": hash_embedding(entry["doc_text"])}
        for entry in read_parquet_rows(sf_dir, "collection_entries")
        if len((entry["doc_text"] or "").strip()) >= 5
    ]
    corpora = {
        name: BruteForceIndex(group, "entry_id")
        for name, group in group_records(reembedded, "collection_name").items()
    }
    hits_by_request = group_records(
        rows(search.indexed_text_search(spark, sf_dir)), "request_id"
    )
    recall_flags = []
    for request in {
        r["request_id"]: r for r in read_parquet_rows(sf_dir, "search_requests")
    }.values():
        corpus = corpora.get(request["collection_name"])
        text = request["query_text"]
        is_searchable = corpus and text is not None
        exact_hits = (
            corpus.ranked(hash_embedding(text), decimals=6) if is_searchable else []
        )
        ground_truth = {
            entry["entry_id"]: entry | {"distance": distance}
            for distance, entry in exact_hits
        }
        hits = sorted(
            hits_by_request[request["request_id"]],
            key=lambda h: (h["distance"], h["entry_id"]),
        )
        assert [hit["hit_rank"] for hit in hits] == list(
            range(1, len(exact_hits[:5]) + 1)
        )
        for hit in hits:
            entry = ground_truth[hit["entry_id"]]
            assert hit["distance"] == pytest.approx(entry["distance"], abs=1.1e-6)
            assert hit == hit | restore_record(entry["meta"]) | {
                "doc_text": entry["doc_text"]
            }
            recall_flags.append(entry["distance"] <= exact_hits[:5][-1][0])
    assert np.mean(recall_flags) >= 0.9


def test_indexed_topic_export_meets_recall_target(spark, sf_dir):
    ids, _ = max(
        load_vectors_by_model(sf_dir).values(), key=lambda group: len(group[0])
    )
    entries_by_id = {
        entry["entry_id"]: entry
        for entry in read_parquet_rows(sf_dir, "collection_entries")
    }
    entries_by_id = {entry_id: entries_by_id[entry_id] for entry_id in ids}
    hits_by_topic = group_records(
        rows(topics.indexed_topic_export(spark, sf_dir)), "topic_id"
    )
    recall_flags = []
    for topic in read_parquet_rows(sf_dir, "topics"):
        exact_hits = BruteForceIndex(entries_by_id.values(), "entry_id").ranked(
            topic["embedding"], 3000
        )
        topic_flags = judge(
            hits_by_topic[topic["topic_id"]],
            topic["embedding"],
            exact_hits,
            entries_by_id,
            "entry_id",
        )
        assert sum(topic_flags) >= 0.8 * len(topic_flags)
        recall_flags += topic_flags
    assert np.mean(recall_flags) >= 0.9


def make_collinear_adds_df(spark, x_coords, collection: str = "c", height: float = 0.0):
    adds = [
        add(x + int(height), str(x), collection, embedding=[float(x), height])
        for x in x_coords
    ]
    return make_df(spark, "entry_adds", adds)


@pytest.fixture
def store(spark, tmp_path) -> CollectionStore:
    store = CollectionStore(spark, f"{tmp_path}/store")
    store.add(
        adds_to_entries(
            make_collinear_adds_df(spark, range(6)).union(
                make_collinear_adds_df(spark, [-1], "gone")
            )
        )
    )
    return store


def test_search_excludes_dropped_and_replaced_entries_before_and_after_sync(
    spark, store, tmp_path
):
    index = StoreIndex.build(store, f"{tmp_path}/index", per_collection=False)
    store.drop("gone")
    updates_df = make_collinear_adds_df(spark, [0], height=100)
    assert [upsert_entries(updates_df, store, str(tmp_path)) for _ in range(2)] == [
        1,
        0,
    ]
    query_df = make_df(
        spark, "id int, embedding array<float>", [{"id": 0, "embedding": [0.0, 0.0]}]
    )

    def get_hit_distances() -> list[float]:
        return sorted(
            collect_column_by_key(
                index.search(query_df, "id", 9, "m"), "hit_rank", "distance"
            ).values()
        )

    assert get_hit_distances() == [1, 4, 9, 16, 25]
    index.sync()
    assert get_hit_distances() == [1, 4, 9, 16, 25, 10_000] and index.is_current()
    assert index.vectors.cells().agg(F.sum("n_rows")).first()[0] == 6


def test_sync_reclusters_group_with_oversized_cells(spark, store, tmp_path):
    index = StoreIndex.build(store, f"{tmp_path}/index", per_collection=True)
    store.add(adds_to_entries(make_collinear_adds_df(spark, range(6, 400))))
    index.sync()
    sizes = (
        index.vectors.cells()
        .groupBy("collection_name")
        .agg(count("*"), F.sum("n_rows"))
    )
    assert sorted(sizes.collect()) == [("c", 20, 400), ("gone", 1, 1)]
    assert index.vectors.entries().count() == 401


def test_search_rejects_index_built_with_previous_model(store, tmp_path):
    index = StoreIndex.build(store, f"{tmp_path}/index", per_collection=True)
    reembed_collections(store, Embedder())
    with pytest.raises(ModelMismatchError):
        search_text(store, "c", "text of add 3", Embedder(), index=index)
    index.sync()
    assert (
        search_text(store, "c", "text of add 3", Embedder(), index=index).first().doc_id
        == "3"
    )
