"""Jobs that ingest keyed QA files into collections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, struct, when

from topicsieve.functions.metadata import encode_record, build_metadata
from topicsieve.functions.qa import (
    file_fields,
    retrieval_text,
    unstripped_retrieval_text,
)
from topicsieve.functions.text import is_embeddable
from topicsieve.functions.vectors import is_usable
from topicsieve.operators import qa_files
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.grouping import first_per_key, last_per_key
from topicsieve.schemas import DOCUMENT_KEY, QA_COLUMNS, UPLOAD_ORDER
from topicsieve.sources.files import get_quarantined_files
from topicsieve.sources.json_lines import write_json_lines
from topicsieve.sources.scratch import materialize
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import write_table

RECORD_COLUMNS = ["file_id", *DOCUMENT_KEY, *QA_COLUMNS]


def validate_qa_files(files: DataFrame, output: str) -> DataFrame:
    """Return a per-file validation report and copy unreadable files to ``<output>/quarantine``."""
    validated_df = materialize(qa_files.validate_files(files), "checked-files")
    write_table(get_quarantined_files(validated_df), f"{output}/quarantine")
    return validated_df.drop("unreadable_text")


def extract_records(files: DataFrame, output: str) -> DataFrame:
    """Write the records of all readable files as the typed table ``<output>/records``."""
    records_df = qa_files.select_records(qa_files.parse_qa_files(files)).select(
        *RECORD_COLUMNS
    )
    return write_table(records_df, f"{output}/records")


def records_to_entries(embedded_df: DataFrame, model_name: str) -> DataFrame:
    """Convert records that have an embedding to the schema expected by ``CollectionStore.add``."""
    return embedded_df.filter(col("embedding").isNotNull()).withColumns(
        {
            "doc_text": col("rag_text"),
            "meta": build_metadata(**encode_record(strip_text=False)),
            "added_at": col("uploaded_at"),
            "source_id": col("file_id"),
            "model_name": lit(model_name),
        }
    )


def _embed_or_reuse_vectors(
    texts_df: DataFrame, store: CollectionStore, embedder: Embedder
) -> DataFrame:
    """Like ``embedder.documents``, but reuse the stored vector when the key and text match."""
    if not store.tables.has("entries"):
        return embedder.documents(texts_df, "rag_text")
    texts_df = materialize(texts_df, "records")
    join_key = [*DOCUMENT_KEY, "rag_text"]
    stored_df = store.matching(texts_df).withColumnRenamed("doc_text", "rag_text")
    is_reusable = is_usable("embedding") & (
        size("embedding") == embedder.model.vector_length
    )
    stored_df = (
        stored_df.filter(is_reusable)
        .select(*join_key, "embedding")
        .dropDuplicates(join_key)
    )
    reused_df = texts_df.join(stored_df, join_key).withColumn("status", lit("embedded"))
    return embedder.documents(
        texts_df.join(stored_df, join_key, "left_anti"), "rag_text"
    ).unionByName(reused_df)


def ingest_qa_files(
    files: DataFrame, store: CollectionStore, embedder: Embedder, output: str
) -> DataFrame:
    """Embed all records, add the first upload per id to its collection, and save all as JSON.

    Writes ``<output>/records`` as JSON Lines and ``<output>/quarantine``. A rerun overwrites both
    without re-embedding or re-adding stored records. A record's ``outcome`` is 'added' if its
    collection contains that exact record, 'duplicate' if it contains another with the same id,
    and otherwise 'too_short' or 'failed'.
    """
    store.require_model(embedder.model_name, files)
    parsed_df = qa_files.parse_qa_files(files).withColumnRenamed(
        "status", "file_status"
    )
    texts_df = parsed_df.withColumn("rag_text", unstripped_retrieval_text())
    embedded_df = materialize(
        _embed_or_reuse_vectors(texts_df, store, embedder), "embedded"
    )
    file_status_df = embedded_df.withColumn("status", col("file_status"))
    write_table(get_quarantined_files(file_status_df), f"{output}/quarantine")

    records_df = embedded_df.filter(col("doc_id").isNotNull())
    has_vector = col("status") == "embedded"
    upload_keys_df = records_df.filter(has_vector).select(*DOCUMENT_KEY, *UPLOAD_ORDER)
    # Deduplicate on the key columns only, to avoid sorting texts and vectors.
    first_keys_df = first_per_key(upload_keys_df, DOCUMENT_KEY, UPLOAD_ORDER)
    duplicate_keys_df = upload_keys_df.join(
        first_keys_df, upload_keys_df.columns, "left_anti"
    )
    deduplicated_df = records_df.join(
        materialize(duplicate_keys_df, "later-uploads"),
        upload_keys_df.columns,
        "left_anti",
    )
    missing_df = deduplicated_df.join(
        store.matching(records_df), DOCUMENT_KEY, "left_anti"
    )
    store.add(records_to_entries(missing_df, embedder.model_name))

    stored_df = store.matching(records_df).select(
        col("source_id").alias("file_id"), *DOCUMENT_KEY, lit(True).alias("is_held")
    )
    outcome = when(col("is_held"), "added").when(has_vector, "duplicate")
    result_df = records_df.join(stored_df, ["file_id", *DOCUMENT_KEY], "left").select(
        *RECORD_COLUMNS,
        "rag_text",
        coalesce("embedding", array()).alias("embedding"),
        outcome.otherwise(col("status")).alias("outcome"),
    )
    output_cols = [
        "file_id",
        *DOCUMENT_KEY,
        *file_fields(),
        "rag_text",
        "embedding",
        "outcome",
    ]
    write_json_lines(result_df.select(*output_cols), f"{output}/records")
    return result_df


def _write_quarantine(parsed_df: DataFrame, embedded_df: DataFrame, path: str) -> None:
    """Write unreadable files and records that failed to embed to the quarantine table."""
    failed_df = embedded_df.filter(col("status") == "failed")
    failed_df = failed_df.select("file_id", "file_path", "status", *DOCUMENT_KEY)
    write_table(
        get_quarantined_files(parsed_df).unionByName(
            failed_df, allowMissingColumns=True
        ),
        path,
    )


def ingest_missing_records(
    files: DataFrame, store: CollectionStore, embedder: Embedder, output: str
) -> int:
    """Produce the same collections as ``ingest_qa_files``, embedding only the missing records.

    Returns the number of entries added. Rejects are written to ``<output>/quarantine``.
    """
    store.require_model(embedder.model_name, files)
    parsed_df = materialize(qa_files.parse_qa_files(files), "records")
    texts_df = qa_files.select_records(parsed_df).withColumn(
        "rag_text", unstripped_retrieval_text()
    )
    deduplicated_df = first_per_key(
        texts_df.filter(is_embeddable("rag_text")), DOCUMENT_KEY, UPLOAD_ORDER
    )
    missing_df = deduplicated_df.join(
        store.matching(parsed_df), DOCUMENT_KEY, "left_anti"
    )
    embedded_df = materialize(embedder.documents(missing_df, "rag_text"), "embedded")
    _write_quarantine(parsed_df, embedded_df, f"{output}/quarantine")
    return store.add(records_to_entries(embedded_df, embedder.model_name))


def upsert_collections(
    files: DataFrame,
    store: CollectionStore,
    embedder: Embedder,
    output: str,
    load_id: int = 0,
) -> int:
    """Upsert records from the files into their collections, keeping the latest upload per id.

    Only new or updated records are embedded. The upsert is idempotent and independent of load
    order. Rejects are written to ``<output>/quarantine/load=<load_id>``.
    """
    store.require_model(embedder.model_name, files)
    parsed_df = materialize(qa_files.parse_qa_files(files), "records")
    texts_df = qa_files.select_records(parsed_df).withColumn(
        "rag_text", retrieval_text()
    )
    latest_df = last_per_key(
        texts_df.filter(is_embeddable("rag_text")), DOCUMENT_KEY, UPLOAD_ORDER
    )
    version = struct(
        col("added_at").alias("uploaded_at"), col("source_id").alias("file_id")
    )
    stored_df = store.matching(parsed_df).select(
        *DOCUMENT_KEY, "entry_id", version.alias("stored")
    )
    upserts_df = latest_df.join(stored_df, DOCUMENT_KEY, "left").filter(
        col("stored").isNull() | (struct(*UPLOAD_ORDER) > col("stored"))
    )
    embedded_df = materialize(embedder.documents(upserts_df, "rag_text"), "embedded")
    _write_quarantine(parsed_df, embedded_df, f"{output}/quarantine/load={load_id}")
    entries_df = records_to_entries(embedded_df, embedder.model_name)
    return store.add(
        entries_df, replacing=entries_df.filter(col("entry_id").isNotNull())
    )
