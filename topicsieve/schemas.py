"""Explicit schemas and field names. The library's readers never use schema inference."""

# Maps the nine QA columns to their field names in keyed QA files, in file field order.
QA_FILE_FIELDS = {
    "question": "QUESTION",
    "contexts": "CONTEXTS",
    "context_labels": "LABELS",
    "meshes": "MESHES",
    "pub_year": "YEAR",
    "reasoning_required_pred": "reasoning_required_pred",
    "reasoning_free_pred": "reasoning_free_pred",
    "final_decision": "final_decision",
    "long_answer": "LONG_ANSWER",
}

# Maps the same columns to their flat metadata keys, in table column order.
QA_METADATA_KEYS = {
    "question": "question",
    "contexts": "contexts",
    "long_answer": "long_answer",
    "context_labels": "labels",
    "meshes": "meshes",
    "pub_year": "year",
    "reasoning_required_pred": "reasoning_required_pred",
    "reasoning_free_pred": "reasoning_free_pred",
    "final_decision": "final_decision",
}

QA_COLUMNS = list(QA_METADATA_KEYS)
QA_LIST_COLUMNS = ["contexts", "context_labels", "meshes"]

# Composite key of a document: its collection and its ID within that collection.
DOCUMENT_KEY = ["collection_name", "doc_id"]
# Vectors are only compatible if they have the same model and dimension.
MODEL_KEY = ["model_name", "vector_length"]

# Sort keys that determine the latest version of a document or article in each table type.
UPLOAD_ORDER = ["uploaded_at", "file_id"]
DELIVERY_ORDER = ["sent_at", "record_id"]
ADD_ORDER = ["sent_at", "add_id"]
ENTRY_ORDER = ["added_at", "entry_id"]

# ``doc_id`` is a legacy alias for ``id``; the last two keys are article metadata.
METADATA_KEYS = [
    "id",
    "doc_id",
    *QA_METADATA_KEYS.values(),
    "category",
    "publication_date",
]
METADATA_SCHEMA = "struct<" + ", ".join(f"{key}: string" for key in METADATA_KEYS) + ">"

TABLE_SCHEMAS = {
    "article_files": "file_id bigint, file_path string, uploaded_at timestamp, xml_text string",
    "qa_files": (
        "file_id bigint, file_path string, collection_name string, uploaded_at timestamp, "
        "json_text string"
    ),
    "qa_records": (
        "record_id bigint, collection_name string, doc_id string, question string, "
        "contexts array<string>, long_answer string, context_labels array<string>, "
        "meshes array<string>, pub_year string, reasoning_required_pred string, "
        "reasoning_free_pred string, final_decision string, sent_at timestamp"
    ),
    "embedding_replies": (
        "reply_id bigint, record_id bigint, attempt int, called_at timestamp, latency_ms int, "
        "http_status int, reply_body string"
    ),
    "collection_catalog": (
        "collection_name string, model_name string, vector_length int, created_at timestamp"
    ),
    "collection_entries": (
        "entry_id bigint, collection_name string, doc_id string, doc_text string, "
        f"embedding array<float>, meta {METADATA_SCHEMA}, added_at timestamp"
    ),
    "entry_adds": (
        "add_id bigint, collection_name string, doc_id string, model_name string, "
        f"doc_text string, embedding array<float>, meta {METADATA_SCHEMA}, sent_at timestamp"
    ),
    "topics": "topic_id bigint, topic_text string, embedding array<float>, mesh_heading string",
    "search_requests": (
        "request_id bigint, collection_name string, query_text string, embedding array<float>, "
        "requested_at timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
    "documents": "doc_id bigint, text string, lang string, source string",
}
