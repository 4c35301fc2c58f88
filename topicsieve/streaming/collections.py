"""Streaming ingestion into a collection store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from topicsieve.operators.collections import with_validation_error
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.grouping import first_per_key
from topicsieve.plans.collections import adds_to_entries
from topicsieve.plans.ingest_files import upsert_collections
from topicsieve.schemas import ADD_ORDER, DOCUMENT_KEY
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import write_table
from topicsieve.streaming.running import for_each_batch


def ingest_qa_files(
    files_df: DataFrame, store_root: str, embedder: Embedder, output_dir: str
) -> DataStreamWriter:
    """Upsert keyed QA files into collections as they arrive; later uploads replace earlier ones."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = CollectionStore(batch_df.sparkSession, store_root)
        upsert_collections(batch_df, store, embedder, output_dir, batch_id)

    return for_each_batch(files_df, upsert_batch)


def append_entries(
    adds_df: DataFrame, store_root: str, output_dir: str
) -> DataStreamWriter:
    """Append embedded entries to existing collections, keeping the first valid add request per id.

    Invalid requests are written to ``<output_dir>/quarantine`` with the reason in ``fault``.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = CollectionStore.open(batch_df.sparkSession, store_root)
        validated_df = with_validation_error(batch_df, store.catalog())
        is_valid = col("fault").isNull()
        write_table(
            validated_df.filter(~is_valid), f"{output_dir}/quarantine/load={batch_id}"
        )
        deduplicated_df = first_per_key(
            validated_df.filter(is_valid), DOCUMENT_KEY, ADD_ORDER
        )
        store.add(
            adds_to_entries(
                deduplicated_df.join(
                    store.matching(batch_df), DOCUMENT_KEY, "left_anti"
                )
            )
        )

    return for_each_batch(adds_df, append_batch)
