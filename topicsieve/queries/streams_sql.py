"""DuckDB SQL that computes the final output of the queries in ``queries.streams``."""

from topicsieve.queries.common_sql import (
    FILE_RECORDS_CTE,
    CLASSIFIED_REPLIES_CTE,
    RETRIEVAL_TEXT,
    hashed_vector,
    squared_distance,
    usable,
)
from topicsieve.queries.topics_sql import RANKED_HITS_CTES

STREAM_QA_INGEST = f"""WITH {FILE_RECORDS_CTE}
SELECT collection_name, doc_id, file_id, rag_text, final_decision,
    {hashed_vector("rag_text")} AS embedding
FROM (SELECT *, {RETRIEVAL_TEXT} AS rag_text FROM file_records) WHERE length(rag_text) >= 5
QUALIFY row_number() OVER (
    PARTITION BY collection_name, doc_id ORDER BY uploaded_at DESC, file_id DESC) = 1"""

STREAM_SEARCH = f"""WITH requests AS (
    SELECT DISTINCT request_id, collection_name, embedding AS asked FROM search_requests),
scored AS (
    SELECT request_id, entry_id, doc_id, doc_text,
        {squared_distance("asked", "embedding")} AS distance
    FROM requests JOIN collection_entries USING (collection_name)
    WHERE len(asked) = len(embedding) AND {usable("asked")} AND {usable("embedding")}),
hits AS (
    SELECT request_id, list(doc_id ORDER BY distance, entry_id)[:5] AS ids,
        list(doc_text ORDER BY distance, entry_id)[:5] AS texts,
        list(distance ORDER BY distance)[:5] AS nearest
    FROM scored GROUP BY request_id)
SELECT request_id, CASE WHEN NOT {usable("asked")} THEN 'no_vector'
        WHEN ids IS NULL THEN 'no_hits' ELSE 'answered' END AS status,
    coalesce(ids, []) AS doc_ids, coalesce(texts, []) AS doc_texts,
    coalesce(nearest, []) AS distances
FROM requests LEFT JOIN hits USING (request_id)"""

STREAM_TOPIC_SELECTION = f"""WITH {RANKED_HITS_CTES}
SELECT topic_id, hit_rank, entry_id, distance, doc_id
FROM ranked JOIN collection_entries USING (entry_id) WHERE hit_rank <= 3000"""

STREAM_EMBEDDING_HEALTH = f"""WITH {CLASSIFIED_REPLIES_CTE}
SELECT to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start, count(*) AS n_calls,
    count(*) FILTER (attempt > 1) AS n_retries,
    count(*) FILTER (http_status IS NULL OR latency_ms > 30000) AS n_timeouts,
    count(*) FILTER (good) AS n_good, avg(latency_ms) AS mean_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM judged_replies GROUP BY hour_start"""
