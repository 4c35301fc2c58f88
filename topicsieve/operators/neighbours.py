"""Exact similarity joins between a table of queries and a table of targets.

Both tables store their vectors in ``embedding``. Only non-empty, finite vectors of the same
dimension are compared; all other rows are ignored.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    exists,
    size,
    sort_array,
    struct,
    when,
)

from topicsieve.functions.vectors import is_usable
from topicsieve.operators.arrow_blocks import (
    iter_record_batches,
    take_first_k_per_key,
    rebatch_into_blocks,
    row_indices_by_key,
    running_totals,
    take_columns,
    to_matrix,
)
from topicsieve.operators.block_join import Combiner, Side, block_join, schema_ddl
from topicsieve.operators.grouping import first_per_key, top_k
from topicsieve.operators.scoring import (
    METRICS,
    Distance,
    Pairs,
    nearest,
    nearest_owners,
    within_radius,
)
from topicsieve.sources.scratch import materialize, scoped_broadcast

# Selects pairs given the query vectors, target vectors and first column of the target key.
PairSelector = Callable[[np.ndarray, np.ndarray, pa.ChunkedArray], Pairs]


def filter_valid_vectors(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with a valid vector, selecting ``columns``, ``vector_length`` and ``embedding``."""
    valid_df = df.filter(is_usable("embedding")).withColumn(
        "vector_length", size("embedding")
    )
    return valid_df.select(*dict.fromkeys([*columns, "vector_length", "embedding"]))


@dataclass(frozen=True)
class SimilarityJoin:
    """A similarity join between queries and targets that match on the join keys in ``on``.

    Create one with ``between``, or directly from the output of ``filter_valid_vectors``.
    Results contain both keys and ``distance``. Ties are broken by the lowest target key.
    """

    queries: Side
    targets: DataFrame
    query_key: list[str]
    target_key: list[str]
    on: list[str]
    distance: Distance = Distance()
    target_counts: DataFrame | None = None

    @classmethod
    def between(
        cls,
        queries: DataFrame,
        targets: DataFrame,
        *,
        query_key: Sequence[str],
        target_key: Sequence[str],
        within: Sequence[str] = (),
        distance: Distance = Distance(),
        carry: Sequence[str] = (),
    ) -> "SimilarityJoin":
        """Create a join that compares each query with the targets matching it on ``within``.

        ``queries`` is scanned more than once, so materialize it first if it is expensive.
        ``carry`` lists additional target columns that can be included in the results.
        """
        if distance.metric not in METRICS:
            raise ValueError(
                f"unknown metric {distance.metric!r}; choose one of {METRICS}"
            )
        on = list(dict.fromkeys([*within, "vector_length"]))
        queries = filter_valid_vectors(queries, *query_key, *on).dropna(subset=on)
        targets = filter_valid_vectors(targets, *target_key, *carry, *on)
        if distance.metric == "cosine":
            is_nonzero = exists("embedding", lambda x: x != 0)
            queries = queries.filter(is_nonzero)
            targets = targets.filter(is_nonzero)
        return cls(
            Side.measure(queries),
            targets,
            list(query_key),
            list(target_key),
            on,
            distance,
        )

    def with_moved_queries(self, queries: DataFrame) -> "SimilarityJoin":
        """Return a copy of this join with updated query vectors of the same dimension."""
        return replace(self, queries=self.queries.successor(queries))

    def _pairs(
        self,
        select_pairs: PairSelector,
        carry: Sequence[str] = (),
        condense: Combiner | None = None,
        keeps: int | None = None,
    ) -> DataFrame:
        query_key = self.query_key
        target_key = self.target_key
        target_columns = [*target_key, *carry]
        sort_keys = [(name, "ascending") for name in target_key]

        def kernel(targets: pa.Table, queries: pa.Table) -> pa.Table:
            # Scoring breaks ties by position, so sort the targets by key first.
            order = pc.sort_indices(targets, sort_keys).to_numpy()
            vectors = (
                to_matrix(queries["embedding"]),
                to_matrix(targets["embedding"])[order],
            )
            pairs = select_pairs(*vectors, targets[target_key[0]].take(order))
            return pa.table(
                take_columns(queries, query_key, pairs.query)
                | take_columns(targets, target_columns, order[pairs.target])
                | {"distance": pairs.distance}
            )

        schema = (
            f"{schema_ddl(self.queries.rows, query_key)}, "
            f"{schema_ddl(self.targets, target_columns)}, distance double"
        )
        hints = {"row_counts": self.target_counts, "condense": condense, "keeps": keeps}
        return block_join(self.targets, self.queries, self.on, kernel, schema, **hints)

    def candidates(self, k: int, carry: Sequence[str] = ()) -> DataFrame:
        """Return each query's k nearest targets per task, a superset of its global top k.

        ``carry`` lists additional target columns to include, such as ``embedding``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        distance = self.distance
        query_key = self.query_key
        sort_keys = [(name, "ascending") for name in ("distance", *self.target_key)]

        def select_pairs(
            queries: np.ndarray, targets: np.ndarray, _: pa.ChunkedArray
        ) -> Pairs:
            return nearest(queries, targets, k, distance)

        def take_top_k(pairs: pa.Table) -> pa.Table:
            return take_first_k_per_key(pairs.sort_by(sort_keys), query_key, k)

        def combine_top_k(results: Iterable[pa.Table]) -> Iterator[pa.Table]:
            return running_totals(
                rebatch_into_blocks(iter_record_batches(results)), [], take_top_k
            )

        return self._pairs(select_pairs, carry, combine_top_k, keeps=k)

    def rank(self, candidates: DataFrame, k: int) -> DataFrame:
        """Keep the top k candidates per query and add their ``hit_rank``."""
        return top_k(candidates, self.query_key, ["distance", *self.target_key], k)

    def nearest(self, k: int, carry: Sequence[str] = ()) -> DataFrame:
        """Return each query's k nearest targets, with ``hit_rank``."""
        return self.rank(self.candidates(k, carry), k)

    def nearest_owners(self, k: int) -> DataFrame:
        """Like ``nearest``, but deduplicate by owner, keeping each owner's nearest target.

        The owner is the first column of the target key, such as a paragraph's parent article.
        """
        owner_col = self.target_key[0]
        distance = self.distance

        def select_pairs(
            queries: np.ndarray, targets: np.ndarray, ids: pa.ChunkedArray
        ) -> Pairs:
            owner_codes = ids.combine_chunks().dictionary_encode().indices.to_numpy()
            return nearest_owners(queries, targets, owner_codes, k, distance)

        order = ["distance", *self.target_key]
        return self.rank(
            first_per_key(
                self._pairs(select_pairs), [*self.query_key, owner_col], order
            ),
            k,
        )

    def within_radius(self, radius: float) -> DataFrame:
        """Return all pairs with a distance of at most ``radius``, unranked."""
        distance = self.distance
        return self._pairs(
            lambda queries, targets, _: within_radius(
                queries, targets, radius, distance
            )
        )


def with_payload(
    hits: DataFrame, targets: DataFrame, key: Sequence[str], *columns: str
) -> DataFrame:
    """Join wide target columns onto the hits after ranking.

    The hits are materialized first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the targets.
    """
    return targets.select(*key, *columns).join(materialize(hits, "hits"), list(key))


def with_nearest(
    df: DataFrame,
    targets: Side,
    k: int,
    *,
    row_key: Sequence[str],
    target_id: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``nearest``: each row's k nearest targets as structs of ``distance`` and ``target_id``.

    Intended for many rows and few targets, such as topics or centroids, in the format returned by
    ``filter_valid_vectors``. All rows are kept; those with no comparable target get null. If the
    targets can be broadcast, there is no shuffle and only the vectors leave the JVM.
    """
    on = list(dict.fromkeys([*within, "vector_length"]))
    if targets.local is None:
        hits = SimilarityJoin.between(
            df, targets.rows, query_key=row_key, target_key=[target_id], within=within
        ).nearest(k)
        sorted_hits = sort_array(collect_list(struct("distance", target_id)))
        nearest_df = hits.groupBy(*row_key).agg(sorted_hits.alias("nearest"))
        return df.join(nearest_df, list(row_key), "left")

    targets_bc = scoped_broadcast(df.sparkSession, targets.local.sort_by(target_id))

    @arrow_udf(
        f"array<struct<distance double, {schema_ddl(targets.rows, [target_id])}>>"
    )
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        target_indices = row_indices_by_key(targets_bc.value, on)
        for batch in batches:
            block = pa.Table.from_struct_array(batch)
            yield _build_neighbour_lists(
                block, targets_bc.value, target_indices, on, target_id, k
            )

    vector_length = when(is_usable("embedding"), size("embedding")).alias(
        "vector_length"
    )
    other_keys = [name for name in on if name != "vector_length"]
    return df.withColumn(
        "nearest", find_nearest(struct(*other_keys, vector_length, "embedding"))
    )


def _build_neighbour_lists(
    block: pa.Table,
    targets: pa.Table,
    target_indices: dict,
    on: list[str],
    target_id: str,
    k: int,
) -> pa.ListArray:
    hit_indices = np.full((len(block), k), -1)
    distances = np.zeros((len(block), k))
    for key, row_indices in row_indices_by_key(block, on).items():
        if key in target_indices:
            vectors = to_matrix(block["embedding"].take(row_indices))
            pairs = nearest(
                vectors, to_matrix(targets["embedding"].take(target_indices[key])), k
            )
            n_hits = min(k, len(target_indices[key]))
            hit_indices[row_indices, :n_hits] = target_indices[key][
                pairs.target
            ].reshape(-1, n_hits)
            distances[row_indices, :n_hits] = pairs.distance.reshape(-1, n_hits)
    is_hit = hit_indices >= 0
    ids = targets[target_id].take(hit_indices[is_hit]).combine_chunks()
    items = pa.StructArray.from_arrays(
        [pa.array(distances[is_hit]), ids], ["distance", target_id]
    )
    offsets = pa.array(np.concatenate([[0], np.cumsum(is_hit.sum(axis=1))]), pa.int32())
    return pa.ListArray.from_arrays(offsets, items, mask=pa.array(~is_hit[:, 0]))
