"""Exact nearest-neighbour search for many queries, using pruning to avoid a full cross join.

The targets are clustered into cells. Each query first probes its nearest cells to get an upper
bound on its k-th distance, then probes only the remaining cells that ``cell_bounds`` cannot prune
with that bound. Identical queries are deduplicated before the search.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    least,
    sha2,
    sqrt,
    struct,
    to_json,
)

from topicsieve.operators.block_join import TILE_ROWS_CONF, Side
from topicsieve.operators.cell_bounds import CellBounds
from topicsieve.operators.cell_search import select_probe_cells
from topicsieve.operators.grouping import top_k
from topicsieve.operators.kmeans import fit_cells, with_nearest_centroid
from topicsieve.operators.neighbours import SimilarityJoin
from topicsieve.operators.scoring import Distance
from topicsieve.sources.scratch import materialize

CELLS_PER_TILE = 16


@dataclass(frozen=True)
class CellCorpus:
    """Targets clustered into materialized cells for repeated squared Euclidean distance searches.

    Targets and queries must come from ``filter_valid_vectors`` and are joined on ``group``.
    """

    members: DataFrame
    cells: DataFrame
    bounds: CellBounds
    key: list[str]
    group: list[str]

    @classmethod
    def divide(
        cls, targets: DataFrame, key: Sequence[str], group: Sequence[str]
    ) -> "CellCorpus":
        """Build about sqrt(n) cells per group, capped so probe overhead stays below search cost."""
        min_cell_rows = (
            int(targets.sparkSession.conf.get(*TILE_ROWS_CONF)) / CELLS_PER_TILE
        )
        centroids = fit_cells(
            targets, group, lambda n: least(sqrt(n), n / min_cell_rows)
        )
        cell_key = [*group, "cell_id"]
        assigned_df = with_nearest_centroid(
            targets, centroids, group=group, row_key=[*dict.fromkeys([*group, *key])]
        )
        members = materialize(
            assigned_df.hint("rebalance", *cell_key).sortWithinPartitions(*cell_key),
            "cells",
        )
        cell_stats_df = members.groupBy(*cell_key).agg(
            count("*").alias("n_rows"),
            avg("distance").alias("spread"),
            F.max("distance").alias("radius"),
        )
        cells = materialize(
            centroids.rows.join(cell_stats_df, cell_key), "cell-extents"
        )
        bounds = CellBounds.measure(members, cells, centroids, group)
        return cls(members.drop("distance"), cells, bounds, list(key), list(group))

    def nearest(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int,
        distance: Distance = Distance(),
    ) -> DataFrame:
        """Return each query's k nearest targets, identical to ``SimilarityJoin.nearest``."""
        hash_cols = [*self.group, "embedding"]
        hashed_df = queries.withColumn(
            "vector_id", sha2(to_json(struct(*hash_cols)), 256)
        )
        vectors = materialize(
            hashed_df.select("vector_id", *hash_cols).distinct(), "distinct-queries"
        )
        _, candidates = self.search(vectors, k, distance)
        hits = materialize(
            top_k(candidates, ["vector_id"], ["distance", *self.key], k), "vector-hits"
        )
        result_df = hashed_df.select("vector_id", *query_key).join(hits, "vector_id")
        return result_df.drop("vector_id")

    def search(
        self, vectors: DataFrame, k: int, distance: Distance
    ) -> tuple[DataFrame, DataFrame]:
        """Return the probed cells and a superset of the k nearest targets per ``vector_id``."""
        initial_probes = Side.fanned_out(
            select_probe_cells(vectors, self.cells, self.group, k, [0]), "visits"
        )
        initial_hits = materialize(
            self._candidates(initial_probes, k, distance), "first-candidates"
        )
        upper_bounds = top_k(initial_hits, ["vector_id"], ["distance"], k).groupBy(
            "vector_id"
        )
        tolerance = 0 if distance.decimals is None else 10.0**-distance.decimals
        upper_bounds = upper_bounds.agg((F.max("distance") + tolerance).alias("limit"))
        probed_df = initial_probes.rows.groupBy("vector_id").agg(
            collect_list("cell_id").alias("visited")
        )
        bounded_df = vectors.join(upper_bounds, "vector_id").join(
            probed_df, "vector_id"
        )
        extra_probes = Side.fanned_out(
            self.bounds.further_visits(materialize(bounded_df, "limits")), "visits"
        )
        extra_hits = (
            self._candidates(extra_probes, k, distance, "limit")
            .filter("distance <= limit")
            .drop("limit")
        )
        probe_key = ["vector_id", *self.group, "cell_id"]
        return initial_probes.rows.select(*probe_key).union(
            extra_probes.rows.select(*probe_key)
        ), initial_hits.unionByName(extra_hits)

    def _candidates(
        self, probes: Side, k: int, distance: Distance, *extra_cols: str
    ) -> DataFrame:
        cell_key = [*self.group, "cell_id"]
        return SimilarityJoin(
            probes,
            self.members,
            ["vector_id", *extra_cols],
            self.key,
            cell_key,
            distance,
            self.cells,
        ).candidates(k)


def exact_nearest(join: SimilarityJoin, k: int) -> DataFrame:
    """Compute ``join.nearest(k)``, pruning by cell for L2 joins that need more than one pass."""
    if join.distance.metric != "l2" or join.queries.stays_whole(join.on):
        return join.nearest(k)
    corpus = CellCorpus.divide(join.targets, join.target_key, join.on)
    return corpus.nearest(join.queries.rows, join.query_key, k, join.distance)
