"""A vector index over a collection store, with incremental sync."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from topicsieve.operators.cell_search import DEFAULT_EFFORT
from topicsieve.operators.collections import get_compatible_entries
from topicsieve.operators.grouping import semi_join
from topicsieve.operators.scoring import Distance
from topicsieve.plans.vector_index import VectorIndex
from topicsieve.sources.store import CollectionStore, ModelMismatchError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreIndex:
    """An index of the entries compatible with their collection's model tag, grouped by that tag.

    Searches within a collection require an index built with ``per_collection``. Selections across
    all collections require one with a single group per model. Higher ``effort`` improves recall.
    """

    store: CollectionStore
    vectors: VectorIndex
    effort: float = DEFAULT_EFFORT

    @classmethod
    def build(
        cls,
        store: CollectionStore,
        root: str,
        *,
        per_collection: bool,
        refinements: int = 0,
    ) -> "StoreIndex":
        store.require_exists()
        group_cols = (
            ["collection_name", "model_name"] if per_collection else ["model_name"]
        )
        key_cols = [
            name
            for name in ("entry_id", "collection_name", "doc_id")
            if name not in group_cols
        ]
        entries_df = get_compatible_entries(store.entries(), store.catalog())
        vector_index = VectorIndex.build(
            entries_df, root, within=group_cols, key=key_cols, refinements=refinements
        )
        vector_index.tables.commit(store_state=_get_store_version(store))
        return cls(store, vector_index)

    @classmethod
    def open(
        cls, store: CollectionStore, root: str, effort: float = DEFAULT_EFFORT
    ) -> "StoreIndex":
        store.require_exists()
        return cls(store, VectorIndex.open(store.spark, root), effort)

    def is_current(self) -> bool:
        return self.vectors.tables.properties.get("store_state") == _get_store_version(
            self.store
        )

    def sync(self) -> None:
        """Remove deleted and replaced entries, add new ones, and refit drifted groups.

        Each step is a single idempotent commit, so an interrupted sync is safe to
        retry.
        """
        if self.is_current():
            return
        entries_df = get_compatible_entries(self.store.entries(), self.store.catalog())
        self.vectors.retain(entries_df)
        self.vectors.add(entries_df)
        self.vectors.refit_drifted()
        self.vectors.tables.commit(store_state=_get_store_version(self.store))

    def search(
        self,
        queries: DataFrame,
        query_key: str,
        k: int,
        model_name: str,
        distance: Distance = Distance(),
    ) -> DataFrame:
        """Return the approximate k nearest neighbours among the entries still in the store.

        Query vectors must come from ``model_name``. Queries must have a ``collection_name`` column
        if and only if the index is per collection.
        """
        per_collection = "collection_name" in self.vectors.group
        if per_collection != ("collection_name" in queries.columns):
            scope = (
                "within one collection" if per_collection else "over all collections"
            )
            raise ValueError(
                f"the index at {self.vectors.tables.root} serves searches {scope}"
            )
        groups_df = self.vectors.groups()
        if per_collection:
            groups_df = semi_join(groups_df, queries, ["collection_name"])
        matches_model = col("model_name") == model_name
        is_compatible, other_model = groups_df.agg(
            bool_and(matches_model) if per_collection else bool_or(matches_model),
            F.min(when(~matches_model, col("model_name"))),
        ).first()
        if is_compatible is False:
            raise ModelMismatchError(
                f"the index holds vectors of {other_model!r}, not of {model_name!r}"
            )

        live_entries_df = None
        if not self.is_current():
            log.warning(
                "the index is behind its store, so new entries are missed until a sync"
            )
            live_entries_df = self.store.entries().select("entry_id", "embedding")
        tagged_queries_df = queries.withColumn(
            "model_name", lit(model_name).cast("string")
        )
        hits_df = self.vectors.search(
            tagged_queries_df,
            query_key,
            k,
            self.effort,
            distance=distance,
            among=live_entries_df,
        )
        return hits_df.select(query_key, "hit_rank", "entry_id", "distance")


def _get_store_version(store: CollectionStore) -> list:
    return [store.tables.root, store.tables.version]
