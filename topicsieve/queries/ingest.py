"""Queries that read, validate and ingest QA files and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from topicsieve.functions.metadata import encode_record
from topicsieve.functions.qa import retrieval_text, unstripped_retrieval_text
from topicsieve.functions.text import is_embeddable
from topicsieve.operators import qa_files, qa_records
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.qa_records import ReplyLog
from topicsieve.plans.ingest_files import (
    extract_records,
    ingest_qa_files,
    validate_qa_files,
)
from topicsieve.plans.ingest_records import ingest_records, resume_ingest
from topicsieve.plans.reload import (
    load_saved_records,
    read_saved_keyed,
    read_saved_lines,
)
from topicsieve.queries.inputs import create_scratch_store
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import read_table


def qa_file_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse keyed QA files into a typed table with one row per record."""
    return extract_records(
        read_table(spark, sf_dir, "qa_files"), new_scratch_path(spark, "records")
    )


def qa_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each QA file's parse status, record counts and values that ingestion would drop."""
    files = read_table(spark, sf_dir, "qa_files")
    return validate_qa_files(files, new_scratch_path(spark, "validation"))


def qa_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the QA files to detect schema drift."""
    return qa_files.profile_schema(read_table(spark, sf_dir, "qa_files"))


def qa_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed all QA file records, write them to new collections and save them as JSON."""
    output_dir = new_scratch_path(spark, "ingest")
    store = CollectionStore(spark, f"{output_dir}/store")
    return ingest_qa_files(
        read_table(spark, sf_dir, "qa_files"), store, Embedder(), output_dir
    )


def qa_ingest_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents embedded by the service to new collections and to keyed JSON."""
    output_dir = new_scratch_path(spark, "ingest")
    store = CollectionStore(spark, f"{output_dir}/store")
    service = ReplyLog(read_table(spark, sf_dir, "embedding_replies"))
    return ingest_records(
        read_table(spark, sf_dir, "qa_records"), store, service, output_dir
    ).documents


def _reload_entries(saved_records: DataFrame, model_name: str) -> DataFrame:
    store = CollectionStore(
        saved_records.sparkSession,
        new_scratch_path(saved_records.sparkSession, "store"),
    )
    load_saved_records(saved_records, store, model_name)
    return store.entries().select(*DOCUMENT_KEY, "doc_text", "embedding")


def qa_ingest_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the collections from the file ingest's JSON Lines output without re-embedding."""
    output_dir = new_scratch_path(spark, "ingest")
    embedder = Embedder()
    store = CollectionStore(spark, f"{output_dir}/store")
    ingest_qa_files(read_table(spark, sf_dir, "qa_files"), store, embedder, output_dir)
    return _reload_entries(
        read_saved_lines(spark, f"{output_dir}/records"), embedder.model_name
    )


def qa_ingest_keyed_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the collections from the record ingest's keyed JSON output without re-embedding."""
    output_dir = new_scratch_path(spark, "ingest")
    store = CollectionStore(spark, f"{output_dir}/store")
    service = ReplyLog(read_table(spark, sf_dir, "embedding_replies"))
    ingest_records(read_table(spark, sf_dir, "qa_records"), store, service, output_dir)
    return _reload_entries(
        read_saved_keyed(spark, f"{output_dir}/collections"), service.model_name
    )


def qa_ingest_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume ingestion against the existing entries and return each document's outcome."""
    store = create_scratch_store(spark, sf_dir, catalog=False)
    output_dir = new_scratch_path(spark, "ingest")
    service = ReplyLog(read_table(spark, sf_dir, "embedding_replies"))
    return resume_ingest(
        read_table(spark, sf_dir, "qa_records"), store, service, output_dir
    )


def ingest_run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count an ingest run's rows: read, duplicate, superseded, too short, failed and written."""
    records = read_table(spark, sf_dir, "qa_records")
    return qa_records.count_ingest_outcomes(
        records, read_table(spark, sf_dir, "embedding_replies")
    )


def qa_retrieval_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's stripped and unstripped retrieval text and whether it is embeddable."""
    texts = qa_records.deliveries(read_table(spark, sf_dir, "qa_records")).select(
        "record_id",
        "doc_id",
        retrieval_text().alias("rag_text"),
        unstripped_retrieval_text().alias("unstripped_text"),
    )
    return texts.withColumns(
        {"n_chars": length("rag_text"), "embeddable": is_embeddable("rag_text")}
    )


def metadata_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each record to ten string fields for stores that require flat metadata."""
    records = qa_records.deliveries(read_table(spark, sf_dir, "qa_records"))
    return records.withColumns(encode_record(strip_text=True)).select(
        "record_id",
        "id",
        "question",
        "labels",
        "meshes",
        "year",
        "reasoning_required_pred",
        "reasoning_free_pred",
        "final_decision",
        "contexts",
        "long_answer",
    )
