"""Input helpers shared by multiple queries."""

from pyspark.sql import SparkSession

from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import get_table_path


def create_scratch_store(
    spark: SparkSession, sf_dir: str, *, catalog: bool = True
) -> CollectionStore:
    """Create a store seeded from the entries and catalog in ``sf_dir`` without modifying them."""
    return CollectionStore.adopt(
        spark,
        new_scratch_path(spark, "store"),
        get_table_path(sf_dir, "collection_entries"),
        get_table_path(sf_dir, "collection_catalog") if catalog else None,
    )
