"""DuckDB reference SQL for ``queries.embedding``."""

from topicsieve.queries.common_sql import (
    DELIVERIES_CTE,
    CLASSIFIED_REPLIES_CTE,
    PASSAGE,
    embeddable,
    hashed_vector,
    squared_distance,
)

EMBED_DOCUMENTS_SQL = f"""WITH {DELIVERIES_CTE}
SELECT record_id, if(length(rag_text) < 5, 'too_short', 'embedded') AS status,
    if(length(rag_text) < 5, NULL, {hashed_vector("rag_text")}) AS embedding
FROM deliveries"""

EMBED_QUERIES_SQL = f"""WITH texts(query_kind, query_id, text) AS (
    SELECT 'search', request_id, query_text FROM search_requests
    UNION SELECT 'topic', topic_id, topic_text FROM topics)
SELECT query_kind, query_id, if(text IS NULL, 'failed', 'embedded') AS status,
    if(text IS NULL, NULL, {hashed_vector("text")}) AS embedding
FROM texts"""

EMBED_REPLY_OUTCOMES_SQL = f"""WITH {DELIVERIES_CTE}, {CLASSIFIED_REPLIES_CTE},
calls AS (
    SELECT record_id, count(*) FILTER (NOT good) AS n_bad FROM judged_replies
    WHERE attempt BETWEEN 1 AND 3 GROUP BY record_id)
SELECT record_id, CASE WHEN embedding IS NOT NULL THEN 'embedded'
        WHEN n_bad IS NULL THEN 'not_called' ELSE 'failed' END AS status,
    attempt, coalesce(n_bad, 0) AS n_bad_replies, embedding
FROM deliveries LEFT JOIN calls USING (record_id) LEFT JOIN reply_vectors USING (record_id)"""

QUESTION_SELF_RETRIEVAL_SQL = f"""WITH {DELIVERIES_CTE},
counted AS MATERIALIZED (
    SELECT collection_name, doc_id, {hashed_vector("question")} AS asked,
        {hashed_vector(PASSAGE)} AS passage
    FROM last_versions WHERE {embeddable("question")} AND {embeddable(PASSAGE)}),
ranked AS (
    SELECT collection_name, q.doc_id = p.doc_id AS own, row_number() OVER (
        PARTITION BY collection_name, q.doc_id
        ORDER BY round({squared_distance("q.asked", "p.passage")}, 6), p.doc_id) AS place
    FROM counted q JOIN counted p USING (collection_name))
SELECT collection_name, count(*) AS n_questions, count(*) FILTER (place = 1) AS n_first,
    count(*) FILTER (place <= 5) AS n_top5, avg(if(place <= 5, 1 / place, 0)) AS mrr
FROM ranked WHERE own GROUP BY collection_name"""
