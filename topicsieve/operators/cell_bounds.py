"""Distance bounds for pruning cells that cannot contain a vector within range of a query.

In high dimensions a cell's radius is a weak bound, because it is comparable to the distance between
centroids. A cell's projection onto any single direction is narrow, however. Each cell is therefore
also bounded along the direction to every other centroid, and a query is tested along the direction
from a cell that contains it, its *home* cell (Ramaswamy and Rose, "Adaptive cluster distance
bounding", 2011).

A vector's *margin* (the ``lead`` column) is its squared distance to the home centroid minus its
squared distance to the cell's centroid. Per unit that the vector moves, the margin changes by at
most twice the distance between the centroids. The gap between a query's margin and a cell's minimum
margin therefore gives a lower bound on the query's distance to every vector in that cell.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    arrays_zip,
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from topicsieve.operators.arrow_blocks import repeat_group_key, to_matrix
from topicsieve.operators.block_join import Side, block_join, schema_ddl
from topicsieve.operators.scoring import (
    BOUND_TOLERANCE_FACTOR,
    estimate,
    balls_within_range,
    measure,
)

# Each cell has one row per bucket of this many home cells, so rows stay small for any cell count.
HOME_CELLS_PER_ROW = 64


def _home_cell_bucket() -> Column:
    return floor(col("home") / HOME_CELLS_PER_ROW).cast("int").alias("home_row")


@dataclass(frozen=True)
class CellBounds:
    """Per-cell distance bounds used to prune a search.

    ``extents`` holds each cell's centroid, squared ``radius`` and minimum margins (``leads``).
    With at most sqrt(n) cells for n vectors, this stores at most one margin per vector.
    """

    cells: DataFrame
    extents: Side
    group: list[str]

    @classmethod
    def measure(
        cls,
        members_df: DataFrame,
        cells_df: DataFrame,
        centroids: Side,
        group_cols: Sequence[str],
    ) -> "CellBounds":
        """Compute bounds in one scan of members with a ``cell_id`` and ``distance`` to its centroid."""
        cell_key = [*group_cols, "cell_id"]
        entry = struct(col("home") % HOME_CELLS_PER_ROW, "lead")
        offsets = sequence(lit(0), lit(HOME_CELLS_PER_ROW - 1))
        margins = transform(
            offsets, lambda offset: zeroifnull(try_element_at("by_place", offset))
        )
        extents_df = (
            _compute_min_margins(members_df, centroids, group_cols)
            .groupBy(*cell_key, _home_cell_bucket())
            .agg(map_from_entries(collect_list(entry)).alias("by_place"))
            .join(cells_df, cell_key)
            .select(
                *cell_key, "home_row", "embedding", "radius", margins.alias("leads")
            )
        )
        return cls(cells_df, Side.written(extents_df, "cell-bounds"), list(group_cols))

    def further_visits(self, queries_df: DataFrame) -> DataFrame:
        """Replace each query's non-empty ``visited`` list with ``visits``, the cells left to probe.

        These are all unvisited cells that may contain a vector within the query's ``limit``, a
        squared distance. A query's visits may be split across several rows.
        """
        home_key = [*self.group, "home"]
        home_cells_df = self.cells.select(*self.group, "cell_id", "embedding").toDF(
            *home_key, "centre"
        )
        with_home_df = queries_df.withColumn("home", array_min("visited")).join(
            home_cells_df, home_key
        )
        columns = queries_df.columns

        def add_candidate_cells(block: pa.Table, cells: pa.Table) -> pa.Table:
            return block.select(columns).append_column(
                "cell_id", _find_candidate_cells(block, cells)
            )

        schema = f"{schema_ddl(queries_df, columns)}, cell_id array<int>"
        join_keys = [*self.group, "home_row"]
        with_home_df = with_home_df.select("*", _home_cell_bucket())
        candidates_df = block_join(
            with_home_df,
            self.extents,
            join_keys,
            add_candidate_cells,
            schema,
            dense=True,
        )
        candidates_df = candidates_df.withColumn(
            "cell_id", array_except("cell_id", "visited")
        )
        return candidates_df.withColumn("visits", arrays_zip("cell_id")).drop(
            "cell_id", "visited"
        )


def _compute_min_margins(
    members_df: DataFrame, centroids: Side, group_cols: Sequence[str]
) -> DataFrame:
    """Return a lower bound (``lead``) on member margins for each ``cell_id`` and ``home`` pair."""

    def compute_block_margins(block: pa.Table, home_cells: pa.Table) -> pa.Table:
        block = block.sort_by("cell_id")
        cell_ids, cell_indices = np.unique(
            block["cell_id"].to_numpy(), return_inverse=True
        )
        centroid_distances = BOUND_TOLERANCE_FACTOR * block["distance"].to_numpy()
        min_margins = np.full((len(cell_ids), len(home_cells)), np.inf)
        matrices = to_matrix(block["embedding"]), to_matrix(home_cells["embedding"])
        for start, home_distances, errors in estimate(*matrices, precision=np.float64):
            chunk = slice(start, start + len(home_distances))
            chunk_cells, offsets = np.unique(cell_indices[chunk], return_index=True)
            margins = np.minimum.reduceat(
                home_distances - (errors + centroid_distances[chunk])[:, None], offsets
            )
            min_margins[chunk_cells] = np.minimum(min_margins[chunk_cells], margins)
        pairs = {
            "cell_id": np.repeat(cell_ids, len(home_cells)),
            "home": np.tile(home_cells["cell_id"].to_numpy(), len(cell_ids)),
            "lead": min_margins.ravel(),
        }
        return pa.table(repeat_group_key(block, group_cols, min_margins.size) | pairs)

    schema = f"{schema_ddl(members_df, group_cols)}, cell_id int, home int, lead double"
    partial_df = block_join(
        members_df, centroids, group_cols, compute_block_margins, schema
    )
    return partial_df.groupBy(*group_cols, "cell_id", "home").agg(
        F.min("lead").alias("lead")
    )


def _find_candidate_cells(queries: pa.Table, cells: pa.Table) -> pa.ListArray:
    """Return, for each query, the ids of the cells not pruned by the radius or margin bound."""
    cell_ids = cells["cell_id"].to_numpy()
    radii = cells["radius"].to_numpy()
    centroids = to_matrix(cells["embedding"])
    min_margins = to_matrix(cells["leads"])
    vectors = to_matrix(queries["embedding"])
    limits = queries["limit"].to_numpy()
    home_ids = queries["home"].to_numpy()
    home_centroids = to_matrix(queries["centre"])
    home_distances = BOUND_TOLERANCE_FACTOR * measure(vectors, home_centroids)
    candidates = [None] * len(queries)
    for home_id in np.unique(home_ids):
        query_indices = np.flatnonzero(home_ids == home_id)
        slopes = (
            2
            * BOUND_TOLERANCE_FACTOR
            * np.sqrt(measure(centroids, home_centroids[query_indices[0]]))
        )
        for start, distances, errors in estimate(
            vectors[query_indices], centroids, precision=np.float64
        ):
            rows = query_indices[start : start + len(distances)]
            distances = distances - errors[:, None]
            max_margins = (
                home_distances[rows, None]
                - distances
                + np.outer(np.sqrt(limits[rows]), slopes)
            )
            within_margin = max_margins >= min_margins[:, home_id % HOME_CELLS_PER_ROW]
            for row, mask in zip(
                rows, within_margin & balls_within_range(distances, radii, limits[rows])
            ):
                candidates[row] = cell_ids[mask]
    return pa.array(candidates, pa.list_(pa.int32()))
