"""DuckDB SQL equivalents of the exact search queries in ``queries.search``."""

from topicsieve.queries.common_sql import (
    INGESTED_CTE,
    DECODED_RECORD,
    hashed_vector,
    squared_distance,
    usable,
)

NEAREST_DOCUMENTS = f"""WITH vectors AS (SELECT * FROM embeddings WHERE {usable("embedding")}),
scored AS (
    SELECT doc_id, {squared_distance("q.embedding", "v.embedding")} AS distance, text, lang, source
    FROM (FROM vectors ORDER BY vec_id LIMIT 1) q
    JOIN vectors v ON len(q.embedding) = len(v.embedding) JOIN documents ON doc_id = v.vec_id)
SELECT (row_number() OVER (ORDER BY distance, doc_id))::INT AS hit_rank, * FROM scored
QUALIFY hit_rank <= 5"""

SEMANTIC_SEARCH = f"""WITH requests AS (
    SELECT DISTINCT request_id, collection_name, embedding AS asked FROM search_requests),
scored AS (
    SELECT *, {squared_distance("asked", "embedding")} AS distance
    FROM requests JOIN collection_entries USING (collection_name)
    WHERE len(asked) = len(embedding) AND {usable("asked")} AND {usable("embedding")})
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY distance, entry_id))::INT AS hit_rank,
    entry_id, doc_id, distance, doc_text, {DECODED_RECORD}
FROM scored QUALIFY hit_rank <= 5"""

FILES_TO_SEARCH = f"""WITH {INGESTED_CTE},
stored AS MATERIALIZED (FROM ingested WHERE outcome = 'added'),
questions AS MATERIALIZED (
    SELECT DISTINCT request_id, collection_name, {hashed_vector("query_text")} AS asked
    FROM search_requests WHERE query_text IS NOT NULL),
scored AS (
    SELECT *, round({squared_distance("asked", "embedding")}, 6) AS distance
    FROM questions JOIN stored USING (collection_name))
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY distance, doc_id))::INT AS hit_rank,
    doc_id, distance, rag_text, question, long_answer, final_decision
FROM scored QUALIFY hit_rank <= 5"""
