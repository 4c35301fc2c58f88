"""Semantic search over a collection store using text queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from topicsieve.operators.embedding import Embedder
from topicsieve.operators.neighbours import SimilarityJoin, with_payload
from topicsieve.operators.pruned_search import exact_nearest
from topicsieve.operators.search import DEFAULT_TOP_K, TEXT_DISTANCE
from topicsieve.plans.store_index import StoreIndex
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources.scratch import materialize
from topicsieve.sources.store import CollectionStore, create_collection_name_df


def search_texts(
    store: CollectionStore,
    requests: DataFrame,
    embedder: Embedder,
    k: int = DEFAULT_TOP_K,
    index: StoreIndex | None = None,
) -> DataFrame:
    """Embed each request's ``query_text`` and find the k nearest documents in its collection.

    Hits include ``doc_text`` and ``meta``. An unknown collection returns no hits, and one tagged
    with another model raises an error. With an ``index``, the search is approximate and hits also
    include ``entry_id``.
    """
    distinct_requests_df = requests.select(
        "request_id", "collection_name", "query_text"
    ).distinct()
    store.require_model(embedder.model_name, requests)
    queries_df = materialize(
        embedder.queries(distinct_requests_df, "query_text"), "queries"
    )
    entries_df = store.entries()
    if index:
        hits_df = index.search(
            queries_df, "request_id", k, embedder.model_name, TEXT_DISTANCE
        )
        return with_payload(
            hits_df, entries_df, ["entry_id"], "doc_id", "doc_text", "meta"
        ).select(
            "request_id",
            "hit_rank",
            "entry_id",
            "doc_id",
            "distance",
            "doc_text",
            "meta",
        )
    similarity_join = SimilarityJoin.between(
        queries_df,
        entries_df,
        query_key=["request_id", "collection_name"],
        target_key=["doc_id"],
        within=["collection_name"],
        distance=TEXT_DISTANCE,
    )
    return with_payload(
        exact_nearest(similarity_join, k), entries_df, DOCUMENT_KEY, "doc_text", "meta"
    ).select("request_id", "hit_rank", "doc_id", "distance", "doc_text", "meta")


def search_text(
    store: CollectionStore,
    collection: str,
    text: str,
    embedder: Embedder,
    k: int = DEFAULT_TOP_K,
    index: StoreIndex | None = None,
) -> DataFrame:
    """Return the k nearest documents in a collection for a single query, nearest first."""
    request_df = create_collection_name_df(store.spark, collection).withColumns(
        {"request_id": lit(0).cast("long"), "query_text": lit(text)}
    )
    hits_df = search_texts(store, request_df, embedder, k, index)
    return hits_df.drop("request_id").orderBy("hit_rank").limit(k)
