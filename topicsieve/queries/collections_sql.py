"""DuckDB reference SQL for ``queries.collections``."""

from topicsieve.queries.common_sql import (
    DELIVERIES_CTE,
    ENTRY_HEADINGS_CTE,
    CLASSIFIED_ADDS_CTE,
    DECODED_RECORD,
    answer,
    embeddable,
    hashed_vector,
    usable,
    words,
    year,
)

COLLECTION_INVENTORY_SQL = f"""WITH kinds AS (
    SELECT collection_name, created_at IS NOT NULL AS in_catalog, model_name, vector_length,
        added_at, CASE WHEN entry_id IS NULL THEN NULL
            WHEN coalesce(len(embedding), 0) = 0 THEN 'no_vector'
            WHEN NOT {usable("embedding")} THEN 'not_finite'
            WHEN len(embedding) <> vector_length THEN 'wrong_length' ELSE 'searchable' END AS kind
    FROM collection_catalog FULL JOIN collection_entries USING (collection_name))
SELECT collection_name, in_catalog, model_name, vector_length, count(kind) AS n_entries,
    count(*) FILTER (kind = 'no_vector') AS n_no_vector,
    count(*) FILTER (kind = 'not_finite') AS n_not_finite,
    count(*) FILTER (kind = 'wrong_length') AS n_wrong_length,
    count(*) FILTER (kind = 'searchable') AS n_searchable, max(added_at) AS last_added_at
FROM kinds GROUP BY ALL"""

COLLECTION_APPEND_SQL = f"""WITH {CLASSIFIED_ADDS_CTE}
SELECT add_id, collection_name, doc_id, outcome,
    count(*) FILTER (outcome = 'added') OVER (PARTITION BY collection_name)
    + (SELECT count(*) FROM collection_entries e WHERE e.collection_name = a.collection_name)
        AS n_entries_after
FROM judged_adds a"""

COLLECTION_DROP_SQL = """WITH commonest AS (
    SELECT model_name FROM collection_catalog GROUP BY model_name
    ORDER BY count(model_name) DESC, model_name LIMIT 1),
listed AS (
    SELECT collection_name, model_name, coalesce(model_name <> (FROM commonest), false) AS dropped,
        count(entry_id) AS n_entries_before
    FROM collection_catalog LEFT JOIN collection_entries USING (collection_name)
    GROUP BY collection_name, model_name)
SELECT *, if(dropped, 0, n_entries_before) AS n_entries_after FROM listed"""

COLLECTION_MERGE_SQL = f"""SELECT model_name, vector_length, doc_id,
    first(entry_id ORDER BY added_at, entry_id) AS entry_id,
    first(collection_name ORDER BY added_at, entry_id) AS source_collection,
    list_sort(list(DISTINCT collection_name)) AS all_collections,
    count(DISTINCT doc_text) > 1 AS texts_differ,
    first(doc_text ORDER BY added_at, entry_id) AS doc_text,
    first(embedding ORDER BY added_at, entry_id) AS embedding
FROM collection_entries JOIN collection_catalog USING (collection_name)
WHERE model_name IS NOT NULL AND len(embedding) = vector_length AND {usable("embedding")}
GROUP BY model_name, vector_length, doc_id"""

COLLECTION_RECONCILE_SQL = f"""WITH {DELIVERIES_CTE}
SELECT collection_name, doc_id, record_id, entry_id, CASE
    WHEN record_id IS NULL THEN 'no_source'
    WHEN entry_id IS NULL THEN if(length(rag_text) < 5, 'too_short', 'missing')
    WHEN {words("rag_text")} = {words("doc_text")} THEN 'same' ELSE 'outdated' END AS state
FROM last_versions FULL JOIN collection_entries USING (collection_name, doc_id)"""

COLLECTION_REEMBED_SQL = f"""SELECT entry_id, collection_name, doc_id, model_name AS old_model,
    if({embeddable("doc_text")}, 'moved', 'dropped') AS outcome,
    if({embeddable("doc_text")}, {hashed_vector("doc_text")}, NULL) AS embedding
FROM collection_entries LEFT JOIN collection_catalog USING (collection_name)"""

METADATA_RESTORE_SQL = f"SELECT entry_id, {DECODED_RECORD} FROM collection_entries"

MESH_PROFILE_SQL = f"""WITH {ENTRY_HEADINGS_CTE}
SELECT heading, count(*) AS n_entries, count(DISTINCT doc_id) AS n_documents,
    count(DISTINCT collection_name) AS n_collections,
    count({answer("meta.final_decision")}) AS n_answered,
    min({year("meta.year")}) AS first_year, max({year("meta.year")}) AS last_year
FROM entry_headings JOIN collection_entries USING (entry_id) GROUP BY heading"""
