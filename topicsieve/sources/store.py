"""Vector collections stored as Parquet tables."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from topicsieve.schemas import DOCUMENT_KEY, TABLE_SCHEMAS
from topicsieve.sources import paths
from topicsieve.sources.scratch import materialize
from topicsieve.sources.table_set import TableSet
from topicsieve.sources.tables import read_parquet

log = logging.getLogger(__name__)

# ``source_id`` identifies the file, record or add request that an entry came from.
ENTRY_SCHEMA = TABLE_SCHEMAS["collection_entries"] + ", source_id bigint"
NEW_ENTRY_COLUMNS = [
    *DOCUMENT_KEY,
    "doc_text",
    "embedding",
    "meta",
    "added_at",
    "source_id",
    "model_name",
]


class ModelMismatchError(ValueError):
    """Raised when vectors do not match the embedding model that a collection is tagged with."""


def create_collection_name_df(spark: SparkSession, name: str) -> DataFrame:
    """Create a single-row DataFrame for methods that take a DataFrame of collection names."""
    return spark.range(0, 1, 1, 1).select(lit(name).alias("collection_name"))


class CollectionStore:
    """Named collections of entries (id, text, vector, metadata), each tagged with its model.

    The store has three tables: ``catalog``, ``entries`` and ``removed``, which holds tombstones for
    replaced entries. Every change is a single commit that writes only the changed data.
    """

    def __init__(self, spark: SparkSession, root: str):
        """Open the store at ``root``. If it does not exist, the first commit creates it."""
        self.spark = spark
        self.tables = TableSet(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "CollectionStore":
        """Open an existing store, raising an error if there is none."""
        store = cls(spark, root)
        store.require_exists()
        return store

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        root: str,
        entries_path: str,
        catalog_path: str | None = None,
    ) -> "CollectionStore":
        """Create a store from existing Parquet tables, which are never copied or modified."""
        store = cls(spark, root)
        if store.tables.version:
            raise FileExistsError(f"there is a collection store at {root} already")
        table_paths = {"entries": entries_path, "catalog": catalog_path}
        store.tables.commit(
            replace={
                name: [paths.get_qualified_path(spark, path)]
                for name, path in table_paths.items()
                if path
            }
        )
        return store

    def require_exists(self) -> None:
        if not self.tables.version:
            raise FileNotFoundError(
                f"there is no collection store at {self.tables.root}"
            )

    def catalog(self) -> DataFrame:
        return self.tables.read("catalog", TABLE_SCHEMAS["collection_catalog"])

    def commonest_model(self) -> str | None:
        """Return the model used by the most collections, breaking ties alphabetically."""
        return self.catalog().agg(mode("model_name", deterministic=True)).first()[0]

    def entries(
        self, collection: str | None = None, *, must_exist: bool = True
    ) -> DataFrame:
        """Return all entries or one collection's. An unknown collection raises if ``must_exist``."""
        entries_df = self._without_removed(self.tables.read("entries", ENTRY_SCHEMA))
        if collection is None:
            return entries_df
        in_collection = col("collection_name") == collection
        if (
            must_exist
            and self.catalog().filter(in_collection).isEmpty()
            and entries_df.filter(in_collection).isEmpty()
        ):
            raise LookupError(f"the store has no collection {collection!r}")
        return entries_df.filter(in_collection)

    def entries_in_steps(self, files_per_step: int) -> Iterator[DataFrame]:
        """Yield all entries in batches that scan disjoint files, for jobs that checkpoint progress."""
        files = paths.list_input_files(self.tables.read("entries", ENTRY_SCHEMA))
        for start in range(0, len(files), files_per_step):
            batch_df = read_parquet(
                self.spark, ENTRY_SCHEMA, *files[start : start + files_per_step]
            )
            yield self._without_removed(batch_df)

    def _without_removed(self, entries_df: DataFrame) -> DataFrame:
        if not self.tables.has("removed"):
            return entries_df
        return entries_df.join(
            self.tables.read("removed", "entry_id bigint"), "entry_id", "left_anti"
        )

    def matching(self, documents_df: DataFrame) -> DataFrame:
        """Return the stored entries whose collection and id match a row in ``documents_df``."""
        return self.entries().join(
            documents_df.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "semi"
        )

    def lacking(self, documents_df: DataFrame) -> DataFrame:
        """Return the rows of ``documents_df`` whose id is not yet in their collection."""
        # Filter the store first so Spark can broadcast a small batch and avoid shuffling the store.
        return documents_df.join(self.matching(documents_df), DOCUMENT_KEY, "left_anti")

    def require_model(
        self, model_name: str, collections_df: DataFrame | None = None
    ) -> None:
        """Raise if any collection (limited to ``collections_df``, if given) uses another model."""
        if not self.tables.has("catalog"):
            return
        mismatched_df = self.catalog().filter(col("model_name") != model_name)
        if collections_df is not None:
            names_df = collections_df.select("collection_name").distinct()
            mismatched_df = mismatched_df.join(names_df, "collection_name", "left_semi")
        if mismatch := mismatched_df.first():
            raise ModelMismatchError(
                f"collection {mismatch.collection_name!r} holds vectors of {mismatch.model_name!r}, "
                f"not of {model_name!r}"
            )

    def add(self, entries_df: DataFrame, *, replacing: DataFrame | None = None) -> int:
        """Append entries, create any missing collections, and return the number of rows written.

        ``entries_df`` must have ``NEW_ENTRY_COLUMNS``. Its ids must be unique and not already stored
        (see ``lacking``), unless the stored entry's ``entry_id`` is in ``replacing``. Entries without
        a vector are skipped and logged. Vectors of an unexpected length are written and logged.
        """
        input_metrics = Observation()
        output_metrics = Observation()
        has_vector = coalesce(array_size("embedding"), lit(0)) > 0
        # Sort so that Parquet statistics let a scan for one collection skip the others.
        clustered_df = (
            entries_df.observe(input_metrics, count_if(~has_vector).alias("rejected"))
            .filter(has_vector)
            .select(*NEW_ENTRY_COLUMNS, size("embedding").alias("vector_length"))
            .sortWithinPartitions("collection_name")
            .withColumn(
                "entry_id", monotonically_increasing_id() + self._next_entry_id()
            )
            .observe(
                output_metrics,
                count("*").alias("rows"),
                F.max("entry_id").alias("last_id"),
            )
        )
        staged_dirs = {"entries": self.tables.stage("entries", clustered_df)}
        if rejected_count := input_metrics.get["rejected"]:
            log.warning("%d entries have no vector and were not added", rejected_count)
        if not output_metrics.get["rows"]:
            if not self.tables.version:
                self.tables.commit()
            return 0
        if replacing is not None:
            staged_dirs["removed"] = self.tables.stage(
                "removed", replacing.select("entry_id")
            )
        self.tables.commit(
            append=staged_dirs,
            replace={"catalog": [self._stage_catalog(staged_dirs["entries"])]},
            next_entry_id=output_metrics.get["last_id"] + 1,
        )
        log.info("added %d entries to %s", output_metrics.get["rows"], self.tables.root)
        return output_metrics.get["rows"]

    def _next_entry_id(self) -> int:
        if "next_entry_id" in self.tables.properties or not self.tables.has("entries"):
            return self.tables.properties.get("next_entry_id", 1)
        entry_ids_df = self.tables.read("entries", "entry_id bigint")
        return (entry_ids_df.agg(F.max("entry_id")).first()[0] or 0) + 1

    def _stage_catalog(self, entries_dir: str) -> str:
        """Stage a catalog with any new collections, validating each model and vector length."""
        tag_schema = "collection_name string, model_name string, vector_length int"
        staged_df = self.tables.read_staged(entries_dir, tag_schema)
        length_counts_df = staged_df.groupBy(*staged_df.columns).count()
        staged_stats_df = length_counts_df.groupBy("collection_name").agg(
            collect_set("model_name").alias("models"),
            F.max(struct("count", "vector_length"))["vector_length"].alias("length"),
            (F.sum("count") - F.max("count")).alias("off_length"),
        )
        model = coalesce("model_name", array_min("models"))
        length = coalesce("vector_length", "length")
        has_conflict = (col("models") != array(model)) | (col("length") != length)
        metrics = Observation()
        first_conflict = F.min(when(has_conflict, col("collection_name")))
        catalog_df = (
            self.catalog()
            .join(staged_stats_df, "collection_name", "full")
            .observe(
                metrics,
                first_conflict.alias("clash"),
                F.sum("off_length").alias("off_length"),
            )
            .select(
                "collection_name",
                model.alias("model_name"),
                length.alias("vector_length"),
                coalesce("created_at", current_timestamp()).alias("created_at"),
            )
        )
        staged_dir = self.tables.stage("catalog", catalog_df)
        if (conflicting_collection := metrics.get["clash"]) is not None:
            raise ModelMismatchError(
                f"collection {conflicting_collection!r} has another model or vector length"
            )
        if length_mismatch_count := metrics.get["off_length"]:
            log.warning(
                "%d vectors differ in length from their collection's",
                length_mismatch_count,
            )
        return staged_dir

    def switch_model(
        self, pending_table: str, model_name: str, vector_length: int
    ) -> None:
        """Atomically replace all entries with a completed table and retag every collection."""
        names_df = self.entries().select("collection_name").distinct()
        catalog_df = self.catalog().join(names_df, "collection_name", "full")
        catalog_df = catalog_df.withColumns(
            {
                "model_name": lit(model_name),
                "vector_length": lit(vector_length),
                "created_at": coalesce("created_at", current_timestamp()),
            }
        )
        self.tables.commit(
            replace={
                "entries": self.tables.folders.get(pending_table, []),
                "catalog": [self.tables.stage("catalog", catalog_df)],
                pending_table: [],
            },
            next_entry_id=self._next_entry_id(),
        )

    def drop(self, collection: str) -> None:
        """Drop a collection. Its name can then be reused, including with a different model."""
        self.entries(collection, must_exist=True)
        self.drop_all(create_collection_name_df(self.spark, collection))

    def drop_all(self, collections_df: DataFrame) -> None:
        """Drop all collections listed in ``collections_df`` in a single commit.

        Files containing their entries leave the manifest, and appear in ``tables.unused_files`` if
        the store wrote them. Only the remaining entries of those files are rewritten.
        """
        names_df = materialize(
            collections_df.select("collection_name").distinct(), "dropped"
        )
        catalog_df = self.catalog().join(names_df, "collection_name", "left_anti")
        replacements = {"catalog": [self.tables.stage("catalog", catalog_df)]}
        # Pending tables from an unfinished model migration also contain entries.
        for table in self.tables.folders.keys() - {"catalog", "removed"}:
            retained_paths, rewrite_df = self.tables.without(
                table, ENTRY_SCHEMA, names_df
            )
            replacements[table] = [
                *retained_paths,
                self.tables.stage(table, rewrite_df),
            ]
        self.tables.commit(replace=replacements, next_entry_id=self._next_entry_id())

    def compact(self) -> None:
        """Rewrite the live entries, clustered by collection. Useful after many appends or upserts."""
        live_df = self.entries().hint("rebalance", "collection_name")
        staged_dir = self.tables.stage(
            "entries", live_df.sortWithinPartitions(*DOCUMENT_KEY)
        )
        # Also clear pending model migrations, which may hold entries masked only by ``removed``.
        cleared_tables = {
            table: [] for table in self.tables.folders if table != "catalog"
        }
        self.tables.commit(
            replace=cleared_tables | {"entries": [staged_dir]},
            next_entry_id=self._next_entry_id(),
        )
