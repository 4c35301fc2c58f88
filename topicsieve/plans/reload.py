"""Jobs that rebuild collections from the JSON output of an ingest without re-embedding.

Both readers accept a target ``collection`` for output that has no collection name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, concat, lit, raise_error

from topicsieve.functions.qa import columns_with_defaults
from topicsieve.functions.vectors import is_usable
from topicsieve.operators import qa_files
from topicsieve.operators.grouping import first_per_key
from topicsieve.plans.ingest_files import records_to_entries
from topicsieve.schemas import (
    DOCUMENT_KEY,
    QA_FILE_FIELDS,
    QA_LIST_COLUMNS,
    UPLOAD_ORDER,
)
from topicsieve.sources.files import read_collection_dump, read_qa_files
from topicsieve.sources.store import CollectionStore


def read_saved_lines(
    spark: SparkSession, path: str, collection: str | None = None
) -> DataFrame:
    """Read the JSON Lines records written by ``ingest_qa_files``, excluding duplicates."""
    qa_fields = [
        f"{field} {'array<string>' if column in QA_LIST_COLUMNS else 'string'}"
        for column, field in QA_FILE_FIELDS.items()
    ]
    schema = (
        f"file_id bigint, collection_name string, doc_id string, {', '.join(qa_fields)}, "
        "rag_text string, embedding array<float>, outcome string"
    )
    return (
        spark.read.schema(schema)
        .json(path, mode="FAILFAST")
        .withColumn("uploaded_at", col("_metadata.file_modification_time"))
        .withColumn("collection_name", coalesce(lit(collection), "collection_name"))
        .filter(~col("outcome").eqNullSafe("duplicate"))
        .withColumnsRenamed({field: column for column, field in QA_FILE_FIELDS.items()})
        .withColumns(columns_with_defaults())
    )


def read_saved_keyed(
    spark: SparkSession, path: str, collection: str | None = None
) -> DataFrame:
    """Read the keyed JSON records written by ``ingest_records``."""
    if collection is None:
        files_df = read_collection_dump(spark, path)
    else:
        files_df = read_qa_files(spark.read, path, collection)
    parsed_df = qa_files.parse_qa_files(files_df, embedded=True)
    # Fail on corrupt files: skipping them would make a partial load look complete.
    status_check = assert_true(
        col("status") == "ok", concat(lit("unreadable: "), "file_path")
    )
    return parsed_df.filter(status_check.isNull())


def load_saved_records(
    records: DataFrame, store: CollectionStore, model_name: str
) -> int:
    """Add saved records that have a usable vector and are not yet stored; return the count."""
    missing_collection_error = raise_error(
        "name the collection that the saved records are meant for"
    )
    validated_df = records.withColumn(
        "collection_name", coalesce("collection_name", missing_collection_error)
    )
    deduplicated_df = first_per_key(
        validated_df.filter(is_usable("embedding")), DOCUMENT_KEY, UPLOAD_ORDER
    )
    return store.add(records_to_entries(store.lacking(deduplicated_df), model_name))
