"""Exact and approximate nearest neighbour (ANN) search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, when

from topicsieve.functions.metadata import restore_column, restore_record
from topicsieve.functions.vectors import is_usable
from topicsieve.operators import cell_search
from topicsieve.operators.collections import classify_adds, get_compatible_entries
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.search import DEFAULT_TOP_K, nearest_to_vector, search_vectors
from topicsieve.operators.topic_selection import DATASET_SIZE
from topicsieve.plans.collections import reembed_collections, upsert_entries
from topicsieve.plans.ingest_files import ingest_missing_records
from topicsieve.plans.search import search_texts
from topicsieve.plans.store_index import StoreIndex
from topicsieve.plans.vector_index import VectorIndex
from topicsieve.queries.inputs import create_scratch_store
from topicsieve.schemas import DOCUMENT_KEY, MODEL_KEY
from topicsieve.sources.scratch import materialize, new_scratch_path
from topicsieve.sources.store import CollectionStore, create_collection_name_df
from topicsieve.sources.tables import read_table

# Extra passes over the data for indexes whose cell quality should match converged k-means.
REFINEMENT_ITERATIONS = 4
DROPPED_COLLECTION = "qa_main"


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "search_requests").dropDuplicates(["request_id"])


def _build_collection_index(spark: SparkSession, sf_dir: str, *key: str) -> VectorIndex:
    entries = read_table(spark, sf_dir, "collection_entries")
    index_dir = new_scratch_path(spark, "index")
    return VectorIndex.build(entries, index_dir, within=["collection_name"], key=key)


def nearest_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five documents nearest to the first valid vector in the embeddings table."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumnRenamed(
        "vec_id", "doc_id"
    )
    documents = read_table(spark, sf_dir, "documents")
    query = vectors.filter(is_usable("embedding")).orderBy("doc_id").first()
    candidates = vectors.join(documents, "doc_id", "left_semi")
    hits = nearest_to_vector(
        candidates, query.embedding if query else [], "doc_id", DEFAULT_TOP_K
    )
    # Safe to broadcast: there are at most DEFAULT_TOP_K hits.
    matched_documents = documents.join(broadcast(hits), "doc_id")
    return matched_documents.select(
        "hit_rank", "doc_id", "distance", "text", "lang", "source"
    )


def semantic_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top five documents per search request, with their text and metadata."""
    entries = read_table(spark, sf_dir, "collection_entries")
    hits = search_vectors(
        _read_requests(spark, sf_dir), entries, payload=("doc_id", "doc_text", "meta")
    )
    return hits.select(
        "request_id",
        "hit_rank",
        "entry_id",
        "doc_id",
        "distance",
        "doc_text",
        *restore_record(),
    )


def files_to_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw QA files and return the five nearest documents for each text query."""
    output_dir = new_scratch_path(spark, "search")
    embedder = Embedder()
    store = CollectionStore(spark, f"{output_dir}/store")
    ingest_missing_records(
        read_table(spark, sf_dir, "qa_files"), store, embedder, output_dir
    )
    hits = search_texts(store, read_table(spark, sf_dir, "search_requests"), embedder)
    fields = ("question", "long_answer", "final_decision")
    decoded_hits = hits.withColumns({name: restore_column(name) for name in fields})
    return decoded_hits.drop("meta").withColumnRenamed("doc_text", "rag_text")


def ann_index_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and persist an index per model, returning each entry's cell and centroid distance."""
    entries = read_table(spark, sf_dir, "collection_entries")
    compatible_entries = get_compatible_entries(
        entries, read_table(spark, sf_dir, "collection_catalog")
    )
    index_dir = new_scratch_path(spark, "index")
    index = VectorIndex.build(
        compatible_entries,
        index_dir,
        within=MODEL_KEY,
        refinements=REFINEMENT_ITERATIONS,
    )
    return index.centre_distances()


def ann_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top five entries per search request from a persisted index."""
    index = _build_collection_index(spark, sf_dir, "entry_id", "doc_id")
    hits = index.search(_read_requests(spark, sf_dir), "request_id", DEFAULT_TOP_K)
    return hits.select("request_id", "hit_rank", "entry_id", "doc_id", "distance")


def ann_search_after_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the accepted adds to the index, then run ANN search over existing and new entries."""
    index = _build_collection_index(spark, sf_dir, "doc_id")
    table_names = ("entry_adds", "collection_entries", "collection_catalog")
    classified_adds = classify_adds(
        *[read_table(spark, sf_dir, name) for name in table_names]
    )
    index.add(materialize(classified_adds.filter(col("outcome") == "added"), "adds"))
    hits = index.search(_read_requests(spark, sf_dir), "request_id", DEFAULT_TOP_K)
    is_new = (col("load_no") > 0).alias("is_new")
    return hits.select("request_id", "hit_rank", "doc_id", is_new, "distance")


def ann_topic_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 3,000 entries per topic from a persisted cross-collection index."""
    entries = read_table(spark, sf_dir, "collection_entries")
    index = VectorIndex.build(entries, new_scratch_path(spark, "index"))
    hits = index.search(read_table(spark, sf_dir, "topics"), "topic_id", DATASET_SIZE)
    return hits.select("topic_id", "hit_rank", "entry_id", "distance")


def ann_recall_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report recall and fraction of entries scanned over all requests as search effort increases."""
    index = _build_collection_index(spark, sf_dir, "entry_id")
    return index.recall_report(
        _read_requests(spark, sf_dir), "request_id", DEFAULT_TOP_K
    )


def index_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop a collection, upsert the pending adds, then sync the index and return its entries."""
    store = create_scratch_store(spark, sf_dir)
    index_dir = new_scratch_path(spark, "index")
    index = StoreIndex.build(
        store, index_dir, per_collection=False, refinements=REFINEMENT_ITERATIONS
    )
    store.drop_all(create_collection_name_df(spark, DROPPED_COLLECTION))
    upsert_entries(
        read_table(spark, sf_dir, "entry_adds"), store, new_scratch_path(spark, "adds")
    )
    index.sync()
    lineage = store.entries().select(
        "entry_id",
        when(col("source_id").isNull(), "entry").otherwise("add").alias("origin"),
        coalesce("source_id", "entry_id").alias("origin_id"),
    )
    indexed_entries = index.vectors.entries().join(lineage, "entry_id")
    return indexed_entries.select(
        "origin", "origin_id", *DOCUMENT_KEY, *MODEL_KEY, "embedding", "cell_id"
    )


def indexed_text_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top five QA records per text query from a persisted index."""
    store = create_scratch_store(spark, sf_dir)
    embedder = Embedder()
    reembed_collections(store, embedder)
    index = StoreIndex.build(
        store, new_scratch_path(spark, "index"), per_collection=True
    )
    hits = search_texts(
        store, read_table(spark, sf_dir, "search_requests"), embedder, index=index
    )
    return hits.select(*hits.drop("meta").columns, *restore_record())


def related_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each entry's five approximate nearest neighbours in its collection, excluding itself."""
    return cell_search.find_related_entries(
        read_table(spark, sf_dir, "collection_entries")
    )
