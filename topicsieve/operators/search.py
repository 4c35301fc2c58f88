"""Top-k searches that return a small number of documents per query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topicsieve.functions.arrays import empty_if_null
from topicsieve.functions.qa import passage_text
from topicsieve.functions.text import is_embeddable
from topicsieve.functions.vectors import is_usable, squared_distance
from topicsieve.operators import articles
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.neighbours import (
    SimilarityJoin,
    filter_valid_vectors,
    with_payload,
)
from topicsieve.operators.pruned_search import CellCorpus, exact_nearest
from topicsieve.operators.qa_records import last_versions
from topicsieve.operators.scoring import Distance
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources.scratch import materialize

DEFAULT_TOP_K = 5
# Newly computed float embeddings are accurate to about six decimals; treat smaller gaps as ties.
TEXT_DISTANCE = Distance(decimals=6)

INITIAL_POOL_ROWS = 16_000
POOL_GROWTH_FACTOR = 16


def nearest_to_vector(
    df: DataFrame, vector: Sequence[float], key: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the k rows nearest to ``vector``, as ``hit_rank``, ``key`` and ``distance``."""
    candidates = df.filter(is_usable("embedding") & (size("embedding") == len(vector)))
    query = lit(list(vector)).cast("array<double>")
    scored = candidates.select(
        squared_distance("embedding", query).alias("distance"), key
    )
    top_hits = scored.orderBy("distance", key).limit(k)
    sorted_hits = top_hits.agg(
        sort_array(collect_list(struct("distance", key))).alias("hits")
    )
    return sorted_hits.select(posexplode("hits")).select(
        (col("pos") + 1).alias("hit_rank"), f"col.{key}", "col.distance"
    )


def partition_entries(entries: DataFrame) -> CellCorpus:
    """Partition entries into cells for reuse across ``search_vectors`` calls."""
    vectors = filter_valid_vectors(entries, "entry_id", "collection_name")
    return CellCorpus.divide(
        vectors, ["entry_id"], ["collection_name", "vector_length"]
    )


def search_vectors(
    requests: DataFrame,
    entries: DataFrame,
    k: int = DEFAULT_TOP_K,
    payload: Sequence[str] = ("doc_id", "doc_text"),
    divided: CellCorpus | None = None,
) -> DataFrame:
    """Return the exact k nearest entries for each embedded request, within its collection."""
    if divided:
        vectors = filter_valid_vectors(requests, "request_id", "collection_name")
        hits = divided.nearest(vectors, ["request_id"], k)
    else:
        keys = {"query_key": ["request_id"], "target_key": ["entry_id"]}
        join = SimilarityJoin.between(
            requests, entries, **keys, within=["collection_name"]
        )
        hits = exact_nearest(join, k)
    return with_payload(hits, entries, ["entry_id"], *payload)


def build_search_responses(
    requests: DataFrame,
    entries: DataFrame,
    k: int = DEFAULT_TOP_K,
    divided: CellCorpus | None = None,
) -> DataFrame:
    """Build one response per request, with its status and parallel arrays of hit fields."""
    hit = struct("hit_rank", "doc_id", "doc_text", "distance")
    hits_by_request = (
        search_vectors(requests, entries, k, divided=divided)
        .groupBy("request_id")
        .agg(sort_array(collect_list(hit)).alias("hits"))
    )
    status = (
        when(~col("has_vector"), "no_vector")
        .when(col("hits").isNull(), "no_hits")
        .otherwise("answered")
    )
    request_flags = requests.select(
        "request_id", is_usable("embedding").alias("has_vector")
    )
    return request_flags.join(hits_by_request, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        empty_if_null("hits.doc_id").alias("doc_ids"),
        empty_if_null("hits.doc_text").alias("doc_texts"),
        empty_if_null("hits.distance").alias("distances"),
    )


def search_passages(
    topics: DataFrame,
    article_files: DataFrame,
    embedder: Embedder,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each topic's top k articles (latest versions only) with their nearest paragraph."""
    parsed_articles = articles.parse_articles(article_files, keep_parts=["paragraphs"])
    latest_articles = articles.get_latest_versions(parsed_articles, "paragraphs")
    passages = embedder.documents(
        articles.explode_paragraphs(latest_articles, "pmc_id"), "paragraph_text"
    )
    key = ["pmc_id", "paragraph_no"]
    passages = materialize(
        passages.select(*key, "paragraph_text", "embedding"), "passages"
    )
    queries = materialize(embedder.queries(topics, "topic_text"), "topics")
    hits = SimilarityJoin.between(
        queries,
        passages,
        query_key=["topic_id"],
        target_key=key,
        distance=TEXT_DISTANCE,
    ).nearest_owners(k)
    return with_payload(hits, passages, key, "paragraph_text").select(
        "topic_id", "hit_rank", *key, "paragraph_text", "distance"
    )


def _rank_own_passages(documents: DataFrame, first_pool_rows: int) -> DataFrame:
    """Return ``hit_rank`` for each question (``asked``) whose own passage is in its top five.

    A question can be pruned as soon as any five closer passages are found. Each question is first
    compared with a small pool from its collection that includes its own passage, and moves on to a
    larger pool only if that passage is still in the top five. The final pool is the whole
    collection, so the ranks are exact.
    """
    size_observation = Observation()
    sizes = documents.groupBy("collection_name").agg(count("*").alias("n_documents"))
    sizes = materialize(
        sizes.observe(size_observation, F.max("n_documents").alias("rows")), "sizes"
    )
    passages = documents.join(sizes, "collection_name")
    questions = passages.drop("embedding").withColumnsRenamed({"asked": "embedding"})
    pool_rows = first_pool_rows
    while True:
        pool_id = pmod(xxhash64("doc_id"), ceil(col("n_documents") / pool_rows))
        join = SimilarityJoin.between(
            questions.withColumns({"pool": pool_id, "own_id": col("doc_id")}),
            passages.withColumn("pool", pool_id),
            query_key=["own_id", "collection_name"],
            target_key=["doc_id"],
            within=["collection_name", "pool"],
            distance=TEXT_DISTANCE,
        )
        self_hits = exact_nearest(join, DEFAULT_TOP_K).filter(
            col("own_id") == col("doc_id")
        )
        if pool_rows >= (size_observation.get["rows"] or 0):
            return self_hits.select("collection_name", "hit_rank")
        questions = materialize(
            questions.join(self_hits, DOCUMENT_KEY, "left_semi"), "questions"
        )
        pool_rows *= POOL_GROWTH_FACTOR


def evaluate_self_retrieval(
    records: DataFrame, embedder: Embedder, first_pool_rows: int = INITIAL_POOL_ROWS
) -> DataFrame:
    """Compute top-1 hits, top-5 hits and MRR per collection for retrieving a question's passage."""
    documents = last_versions(records, "question", passage_text().alias("passage"))
    documents = documents.filter(is_embeddable("question") & is_embeddable("passage"))
    embedded_questions = embedder.documents(documents, "question").withColumnRenamed(
        "embedding", "asked"
    )
    embedded = embedder.documents(embedded_questions, "passage")
    embedded = materialize(
        embedded.select(*DOCUMENT_KEY, "asked", "embedding"), "documents"
    )
    n_questions = count_if(col("hit_rank").isNull())
    return (
        _rank_own_passages(embedded, first_pool_rows)
        .unionByName(embedded.select("collection_name"), allowMissingColumns=True)
        .groupBy("collection_name")
        .agg(
            n_questions.alias("n_questions"),
            count_if(col("hit_rank") == 1).alias("n_first"),
            count("hit_rank").alias("n_top5"),
            (coalesce(F.sum(1 / col("hit_rank")), lit(0.0)) / n_questions).alias("mrr"),
        )
    )
