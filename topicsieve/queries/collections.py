"""Queries that inspect and maintain the vector collections."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.metadata import restore_record
from topicsieve.operators import collections
from topicsieve.operators.embedding import Embedder
from topicsieve.plans.collections import (
    append_entries,
    export_collections,
    merge_collections,
    reembed_collections,
    drop_other_model_collections,
    with_collection_size,
)
from topicsieve.queries.inputs import create_scratch_store
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.tables import read_table


def _read_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "collection_entries")


def collection_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each collection's size, model and number of unsearchable entries."""
    catalog = read_table(spark, sf_dir, "collection_catalog")
    return collections.build_inventory(_read_entries(spark, sf_dir), catalog)


def collection_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply pending add requests and return each outcome with the resulting collection size."""
    store = create_scratch_store(spark, sf_dir)
    add_requests = read_table(spark, sf_dir, "entry_adds")
    outcomes = append_entries(add_requests, store, new_scratch_path(spark, "append"))
    outcomes_with_size = with_collection_size(outcomes, store, "n_entries_after")
    return outcomes_with_size.select(
        "add_id", *DOCUMENT_KEY, "outcome", "n_entries_after"
    )


def collection_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop collections whose model is not the most common one; report sizes before and after."""
    store = create_scratch_store(spark, sf_dir)
    return drop_other_model_collections(store, store.commonest_model())


def collection_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each model's collections into one, so that a single search covers them."""
    return merge_collections(create_scratch_store(spark, sf_dir))


def collection_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile source records with the store to find missing, outdated and orphaned entries."""
    return collections.reconcile_entries(
        read_table(spark, sf_dir, "qa_records"), _read_entries(spark, sf_dir)
    )


def collection_reembed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-embed all collections with the hashing model and return each entry's outcome."""
    return reembed_collections(create_scratch_store(spark, sf_dir), Embedder())


def collection_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all entries to keyed QA files, each under a unique key."""
    return export_collections(
        _read_entries(spark, sf_dir), new_scratch_path(spark, "dump")
    )


def metadata_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore typed QA records from flat entry metadata, including legacy list formats."""
    return _read_entries(spark, sf_dir).select("entry_id", *restore_record())


def mesh_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored records per MeSH heading, to show which topics have enough data."""
    return collections.profile_headings(_read_entries(spark, sf_dir))
