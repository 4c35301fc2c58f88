"""Jobs that ingest row-level QA records into collections.

Vectors come from a live model (an ``Embedder``) or from the embedding service responses logged
by an earlier run (a ``ReplyLog``).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct, when, xxhash64

from topicsieve.functions.metadata import encode_record, build_metadata
from topicsieve.functions.qa import file_fields, retrieval_text, columns_with_defaults
from topicsieve.operators import qa_records
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.grouping import first_per_key
from topicsieve.operators.qa_records import ReplyLog
from topicsieve.schemas import DOCUMENT_KEY, ENTRY_ORDER, QA_COLUMNS
from topicsieve.sources.keyed_json import RECORDS_PER_FILE, write_keyed_json
from topicsieve.sources.scratch import materialize
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The embedded documents, with the number read and the number actually written to the store."""

    documents: DataFrame
    n_read: int
    n_written: int


def embed_records(records: DataFrame, embedder: Embedder, output: str) -> DataFrame:
    """Write each record's ``status`` and ``embedding`` to the table ``<output>/vectors``."""
    texts_df = qa_records.deliveries(
        records.select("record_id", retrieval_text().alias("rag_text"))
    )
    embedded_df = embedder.documents(texts_df, "rag_text").select(
        "record_id", "status", "embedding"
    )
    return write_table(embedded_df, f"{output}/vectors")


def write_reply_outcomes(
    records: DataFrame, replies: DataFrame, output: str
) -> DataFrame:
    """Write each record's outcome to ``<output>/outcomes``, partitioned by status."""
    outcomes_df = qa_records.reply_outcomes(records, replies)
    return write_table(outcomes_df, f"{output}/outcomes", partition_by="status")


def _prepare_documents(records: DataFrame) -> DataFrame:
    latest_df = qa_records.last_versions(records, *QA_COLUMNS)
    return latest_df.withColumns(columns_with_defaults()).withColumn(
        "rag_text", retrieval_text()
    )


def _add_and_write_rejects(
    documents_df: DataFrame, store: CollectionStore, model_name: str, output: str
) -> int:
    has_vector = col("status") == "embedded"
    rejected_df = documents_df.filter(~has_vector).select(
        *DOCUMENT_KEY, "record_id", "status"
    )
    write_table(rejected_df, f"{output}/rejected")
    entry_columns = {
        "doc_text": col("rag_text"),
        "meta": build_metadata(**encode_record(strip_text=True)),
        "added_at": col("sent_at"),
        "source_id": col("record_id"),
        "model_name": lit(model_name),
    }
    return store.add(documents_df.filter(has_vector).withColumns(entry_columns))


def ingest_records(
    records: DataFrame,
    store: CollectionStore,
    vector_source: Embedder | ReplyLog,
    output: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> IngestResult:
    """Add the latest version of each document to its collection and save them as keyed JSON.

    Writes ``<output>/collections`` in files of about ``records_per_file`` records. Documents that
    are too short or fail to embed are written to ``<output>/rejected`` with the reason. A rerun
    overwrites both.
    """
    store.require_model(vector_source.model_name, records)
    read_metrics = Observation()
    documents_df = vector_source.documents(_prepare_documents(records), "rag_text")
    documents_df = materialize(
        documents_df.observe(read_metrics, count("*").alias("rows")), "documents"
    )
    has_vector = col("status") == "embedded"
    n_written = _add_and_write_rejects(
        store.lacking(documents_df), store, vector_source.model_name, output
    )

    embedded_df = documents_df.filter(has_vector)
    n_files = ceil(count("*") / records_per_file).alias("n_files")
    file_counts_df = materialize(
        embedded_df.groupBy("collection_name").agg(n_files), "collection-sizes"
    )
    part = pmod(xxhash64("doc_id"), col("n_files"))
    write_keyed_json(
        embedded_df.join(file_counts_df, "collection_name").withColumn("part", part),
        f"{output}/collections",
        file_by=["collection_name", "part"],
        key="doc_id",
        record=struct("doc_id", *file_fields(), "rag_text", "embedding"),
        order_by="doc_id",
    )
    log.info("read %d documents, wrote %d", read_metrics.get["rows"], n_written)
    output_cols = [*DOCUMENT_KEY, "record_id", *QA_COLUMNS, "rag_text", "embedding"]
    return IngestResult(
        embedded_df.select(*output_cols), read_metrics.get["rows"], n_written
    )


def resume_ingest(
    records: DataFrame,
    store: CollectionStore,
    vector_source: Embedder | ReplyLog,
    output: str,
) -> DataFrame:
    """Embed and add only the documents that are missing from their collection.

    Returns each document's ``outcome`` ('stored', 'too_short', 'failed' or 'added') with its
    stored text and embedding. Documents left for a later run are written to ``<output>/rejected``.
    """
    store.require_model(vector_source.model_name, records)
    stored_df = store.matching(records)
    missing_df = _prepare_documents(records).join(stored_df, DOCUMENT_KEY, "left_anti")
    attempted_df = materialize(
        vector_source.documents(missing_df, "rag_text"), "documents"
    )
    _add_and_write_rejects(attempted_df, store, vector_source.model_name, output)

    has_vector = col("status") == "embedded"
    new_df = attempted_df.withColumns(
        {
            "outcome": when(has_vector, "added").otherwise(col("status")),
            "doc_text": when(has_vector, col("rag_text")),
        }
    )
    payload_df = stored_df.select(*DOCUMENT_KEY, *ENTRY_ORDER, "doc_text", "embedding")
    existing_df = (
        qa_records.last_versions(records)
        .join(first_per_key(payload_df, DOCUMENT_KEY, ENTRY_ORDER), DOCUMENT_KEY)
        .withColumn("outcome", lit("stored"))
    )
    output_cols = [*DOCUMENT_KEY, "record_id", "outcome", "doc_text", "embedding"]
    return existing_df.select(*output_cols).unionByName(new_df.select(*output_cols))
