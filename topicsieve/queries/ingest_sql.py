"""DuckDB SQL equivalents of the queries in ``queries.ingest``."""

from topicsieve.queries.common_sql import (
    DELIVERIES_CTE,
    FILE_RECORDS_CTE,
    INGESTED_CTE,
    CLASSIFIED_REPLIES_CTE,
    QA_SELECT_LIST,
    UNSTRIPPED_TEXT,
    strip,
)

QA_FILE_RECORDS_SQL = f"""WITH {FILE_RECORDS_CTE}
SELECT file_id, collection_name, doc_id, {QA_SELECT_LIST} FROM file_records"""

QA_FILE_VALIDATION_SQL = rf"""WITH {FILE_RECORDS_CTE},
files AS (
    SELECT file_id, file_path, CASE
        WHEN json_text IS NULL OR regexp_full_match(json_text, '[\t-\r ]*') THEN 'empty'
        WHEN NOT json_valid(json_text) THEN 'malformed'
        WHEN json_type(json_text) <> 'OBJECT' THEN 'not_object'
        ELSE 'ok' END AS status
    FROM qa_files)
SELECT file_id, file_path, status,
    if(status = 'ok', count(doc_id), NULL) AS n_keys,
    if(status = 'ok', count(*) FILTER (n_written > 1), NULL) AS n_repeated_keys,
    if(status = 'ok', count(*) FILTER (value_type = 'OBJECT'), NULL) AS n_records,
    if(status = 'ok', count(*) FILTER (value_type = 'NULL'), NULL) AS n_null_records,
    if(status = 'ok', count(*) FILTER (value_type NOT IN ('OBJECT', 'NULL')), NULL)
        AS n_other_values
FROM files LEFT JOIN file_members USING (file_id) GROUP BY file_id, file_path, status"""

QA_SCHEMA_PROFILE_SQL = f"""WITH {FILE_RECORDS_CTE},
records AS (
    SELECT file_id, doc_id, record,
        ['QUESTION', 'CONTEXTS', 'LONG_ANSWER', 'LABELS', 'MESHES', 'YEAR',
         'reasoning_required_pred', 'reasoning_free_pred', 'final_decision'] AS known
    FROM file_members WHERE value_type = 'OBJECT'),
fields AS (
    SELECT file_id, known, field.key AS field_name, CASE WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type
    FROM records, json_each(record) AS field
    QUALIFY row_number() OVER (PARTITION BY file_id, doc_id, field.key ORDER BY field.id DESC) = 1
    UNION ALL
    SELECT file_id, known, name, 'absent' FROM (SELECT *, unnest(known) AS name FROM records)
    WHERE NOT list_contains(json_keys(record), name))
SELECT field_name, json_type, list_contains(known, field_name) AS is_known,
    count(*) AS n_records, count(DISTINCT file_id) AS n_files
FROM fields GROUP BY ALL"""

QA_INGEST_SQL = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

QA_INGEST_KEYED_SQL = f"""WITH {DELIVERIES_CTE}, {CLASSIFIED_REPLIES_CTE}
SELECT collection_name, doc_id, record_id,
    coalesce(question, '') AS question, coalesce(contexts, []) AS contexts,
    coalesce(long_answer, '') AS long_answer, coalesce(context_labels, []) AS context_labels,
    coalesce(meshes, []) AS meshes, coalesce(pub_year, '') AS pub_year,
    coalesce(reasoning_required_pred, '') AS reasoning_required_pred,
    coalesce(reasoning_free_pred, '') AS reasoning_free_pred,
    coalesce(final_decision, '') AS final_decision, rag_text, embedding
FROM last_versions JOIN reply_vectors USING (record_id) WHERE length(rag_text) >= 5"""

QA_INGEST_RELOAD_SQL = f"""SELECT collection_name, doc_id, rag_text AS doc_text, embedding
FROM ({QA_INGEST_SQL}) WHERE outcome = 'added'"""

QA_INGEST_KEYED_RELOAD_SQL = f"""SELECT collection_name, doc_id, rag_text AS doc_text, embedding
FROM ({QA_INGEST_KEYED_SQL})"""

QA_INGEST_RESUME_SQL = f"""WITH {DELIVERIES_CTE}, {CLASSIFIED_REPLIES_CTE}
SELECT collection_name, doc_id, record_id,
    CASE WHEN entry_id IS NOT NULL THEN 'stored' WHEN length(rag_text) < 5 THEN 'too_short'
        WHEN reply.embedding IS NULL THEN 'failed' ELSE 'added' END AS outcome,
    if(outcome = 'added', rag_text, entry.doc_text) AS doc_text,
    if(outcome = 'added', reply.embedding, entry.embedding) AS embedding
FROM last_versions LEFT JOIN reply_vectors reply USING (record_id)
LEFT JOIN collection_entries entry USING (collection_name, doc_id)"""

INGEST_RUN_COUNTS_SQL = f"""WITH {DELIVERIES_CTE}, {CLASSIFIED_REPLIES_CTE},
fates AS (
    SELECT sent.collection_name, CASE
        WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeated'
        WHEN rag_text IS NULL THEN 'replaced' WHEN length(rag_text) < 5 THEN 'too_short'
        WHEN embedding IS NULL THEN 'failed' ELSE 'written' END AS fate
    FROM qa_records sent LEFT JOIN last_versions USING (record_id)
    LEFT JOIN reply_vectors USING (record_id))
SELECT collection_name, count(*) AS n_read,
    count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'replaced') AS n_replaced,
    count(*) FILTER (fate = 'too_short') AS n_too_short,
    count(*) FILTER (fate = 'failed') AS n_failed,
    count(*) FILTER (fate = 'written') AS n_written
FROM fates GROUP BY ROLLUP (collection_name)"""

QA_RETRIEVAL_TEXT_SQL = f"""WITH {DELIVERIES_CTE}
SELECT record_id, doc_id, rag_text, {UNSTRIPPED_TEXT} AS unstripped_text,
    length(rag_text)::INT AS n_chars, length(rag_text) >= 5 AS embeddable
FROM deliveries"""


def _text(column: str) -> str:
    return f"coalesce({strip(column)}, '')"


def _json_list(column: str) -> str:
    items = f"list_transform({column}, lambda item: coalesce(to_json(item)::VARCHAR, 'null'))"
    return f"if({column} IS NULL, '', concat('[', array_to_string({items}, ', '), ']'))"


METADATA_ENCODE_SQL = f"""SELECT DISTINCT record_id, doc_id AS id, {_text("question")} AS question,
    {_json_list("context_labels")} AS labels, {_json_list("meshes")} AS meshes,
    {_text("pub_year")} AS year, {_text("reasoning_required_pred")} AS reasoning_required_pred,
    {_text("reasoning_free_pred")} AS reasoning_free_pred,
    {_text("final_decision")} AS final_decision, {_json_list("contexts")} AS contexts,
    {_text("long_answer")} AS long_answer
FROM qa_records"""
