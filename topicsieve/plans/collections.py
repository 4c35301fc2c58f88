"""Jobs that maintain a collection store."""

import hashlib

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    lit,
    struct,
    when,
)

from topicsieve.functions.qa import file_fields
from topicsieve.functions.text import is_embeddable
from topicsieve.operators import collections
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.grouping import filter_to_id_range, last_per_key
from topicsieve.schemas import ADD_ORDER, DOCUMENT_KEY, MODEL_KEY
from topicsieve.sources.keyed_json import RECORDS_PER_FILE, write_keyed_json
from topicsieve.sources.scratch import materialize
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import write_table


class IncompleteReembeddingError(RuntimeError):
    """Raised when some texts fail to re-embed. The store keeps serving its old vectors."""


def adds_to_entries(adds: DataFrame) -> DataFrame:
    """Convert accepted add requests to the schema expected by ``CollectionStore.add``."""
    return adds.withColumns({"added_at": col("sent_at"), "source_id": col("add_id")})


def append_entries(adds: DataFrame, store: CollectionStore, output: str) -> DataFrame:
    """Append embedded entries to their collections and return each request with its ``outcome``.

    Missing collections are created. Rejected requests are written to ``<output>/quarantine``.
    Rerunning leaves the store unchanged.
    """
    classified_df = materialize(
        collections.classify_adds(adds, store.entries(), store.catalog()), "adds"
    )
    is_accepted = col("outcome") == "added"
    write_table(classified_df.filter(~is_accepted), f"{output}/quarantine")
    store.add(adds_to_entries(classified_df.filter(is_accepted)))
    return classified_df


def upsert_entries(adds: DataFrame, store: CollectionStore, output: str) -> int:
    """Upsert the latest valid add request per id and return the number of entries written.

    Replaces all existing entries with that id and never creates a collection. Invalid requests
    are written to ``<output>/quarantine``. Rerunning leaves the store unchanged.
    """
    validated_df = collections.with_validation_error(adds, store.catalog())
    is_valid = col("fault").isNull()
    write_table(validated_df.filter(~is_valid), f"{output}/quarantine")
    latest_df = adds_to_entries(
        last_per_key(validated_df.filter(is_valid), DOCUMENT_KEY, ADD_ORDER)
    )
    latest_df = materialize(latest_df, "latest-adds")
    version_key = [*DOCUMENT_KEY, "source_id", "added_at"]
    upserts_df = latest_df.join(store.matching(latest_df), version_key, "left_anti")
    return store.add(upserts_df, replacing=store.matching(upserts_df))


def with_collection_size(
    df: DataFrame, store: CollectionStore, output_col: str
) -> DataFrame:
    """Add a column with the current entry count of each row's collection."""
    sizes_df = (
        store.entries().groupBy("collection_name").agg(count("*").alias(output_col))
    )
    joined_df = df.join(
        materialize(sizes_df, "collection-sizes"), "collection_name", "left"
    )
    return joined_df.fillna({output_col: 0})


def drop_other_model_collections(store: CollectionStore, model_name: str) -> DataFrame:
    """Drop collections tagged with another model and report all entry counts before and after."""
    before_df = with_collection_size(store.catalog(), store, "n_entries_before")
    should_drop = coalesce(col("model_name") != model_name, lit(False))
    store.drop_all(store.catalog().filter(should_drop))
    return with_collection_size(before_df, store, "n_entries_after").select(
        "collection_name",
        "model_name",
        should_drop.alias("dropped"),
        "n_entries_before",
        "n_entries_after",
    )


def merge_collections(store: CollectionStore) -> DataFrame:
    """Create a ``merged_<model>_<length>`` collection per model, keeping the first entry per id.

    The source collections are unchanged. Returns the merged entries with their lineage.
    """
    merged_name = concat_ws("_", lit("merged"), *MODEL_KEY)
    sources_df = store.catalog().filter(col("collection_name") != merged_name)
    merged_df = materialize(
        collections.merge_by_model(store.entries(), sources_df), "merged"
    )
    entries_df = merged_df.withColumns(
        {"collection_name": merged_name, "source_id": col("entry_id")}
    )
    existing_df = store.entries().filter(col("collection_name").startswith("merged_"))
    store.add(entries_df.join(existing_df, DOCUMENT_KEY, "left_anti"))
    lineage_cols = ["entry_id", "source_collection", "all_collections", "texts_differ"]
    return merged_df.select(
        *MODEL_KEY, "doc_id", *lineage_cols, "doc_text", "embedding"
    )


def reembed_collections(
    store: CollectionStore, embedder: Embedder, files_per_step: int | None = None
) -> DataFrame:
    """Re-embed all collections with another model and return each entry's outcome and new vector.

    New entries are written to a staging table in batches, so a restart skips completed entries.
    Readers see the old vectors until a final commit atomically switches the entries and model
    tags. Entries whose text is too short to embed are dropped.
    """
    tables = store.tables
    staging_table = (
        f"reembedded-{hashlib.sha256(embedder.model_name.encode()).hexdigest()[:16]}"
    )
    old_entries_df = store.entries()
    old_models_df = store.catalog().select(
        "collection_name", col("model_name").alias("old_model")
    )
    completed_df = tables.read(staging_table, "entry_id bigint")
    n_failed = 0
    parallelism = store.spark.sparkContext.defaultParallelism
    for batch_df in store.entries_in_steps(files_per_step or 4 * parallelism):
        batch_completed_df = filter_to_id_range(completed_df, batch_df, "entry_id")
        pending_df = batch_df.drop("embedding").join(
            batch_completed_df, "entry_id", "left_anti"
        )
        batch_metrics = Observation()
        embedded_df = embedder.documents(pending_df, "doc_text").observe(
            batch_metrics, count_if(col("status") == "failed").alias("failed")
        )
        succeeded_df = embedded_df.filter(col("status") == "embedded").drop("status")
        tables.commit(append={staging_table: tables.stage(staging_table, succeeded_df)})
        n_failed += batch_metrics.get["failed"]
    if n_failed:
        raise IncompleteReembeddingError(
            f"{n_failed} texts failed; run again to retry only those"
        )
    store.switch_model(staging_table, embedder.model_name, embedder.model.vector_length)

    key_cols = ["entry_id", *DOCUMENT_KEY]
    dropped_df = old_entries_df.filter(~is_embeddable("doc_text")).select(*key_cols)
    outcome = when(col("embedding").isNull(), "dropped").otherwise("moved")
    return (
        store.entries()
        .select(*key_cols, "embedding")
        .unionByName(dropped_df, allowMissingColumns=True)
        .join(old_models_df, "collection_name", "left")
        .select(*key_cols, "old_model", outcome.alias("outcome"), "embedding")
    )


def export_collections(
    entries: DataFrame, output: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Dump entries as keyed QA files under ``<output>/collections``, replacing the earlier dump.

    A collection's files are numbered parts that follow the order in which entries were added.
    """
    records_df = collections.build_export_records(entries)
    part = format_string("%08d", floor((col("export_position") - 1) / records_per_file))
    write_keyed_json(
        records_df.withColumn("part", part),
        f"{output}/collections",
        file_by=["collection_name", "part"],
        key="export_id",
        record=struct(*file_fields()),
        order_by="export_position",
    )
    return records_df
