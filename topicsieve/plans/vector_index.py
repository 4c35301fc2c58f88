"""A persistent inverted file (IVF) index for approximate nearest neighbour search."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    sqrt,
    transform,
    xxhash64,
)

from topicsieve.functions.vectors import squared_distance
from topicsieve.operators import kmeans
from topicsieve.operators.block_join import Side, schema_ddl
from topicsieve.operators.cell_search import (
    DEFAULT_EFFORT,
    select_probe_cells,
    compute_cell_stats,
)
from topicsieve.operators.grouping import semi_join, top_k
from topicsieve.operators.neighbours import SimilarityJoin, filter_valid_vectors
from topicsieve.operators.scoring import Distance
from topicsieve.sources.scratch import materialize
from topicsieve.sources.table_set import TableSet

CELLS_PER_FOLDER = 32
REPORT_EFFORTS = (0.0, 0.2, 0.4, DEFAULT_EFFORT, 1.0, 1.5)


def _cell_partition(cell_id: Column) -> Column:
    return floor(cell_id / CELLS_PER_FOLDER).cast("int")


class VectorIndex:
    """An IVF index that clusters each group of n vectors into about sqrt(n) cells.

    The index consists of two Parquet tables. ``cells`` holds the centroids. ``entries`` holds the
    vectors, partitioned and sorted by cell, so that a search reads only the cells it probes.

    A group is the scope of one search: vectors with the same length and the same values in the
    ``within`` columns, such as the collection or the model. Both tables include the group columns.
    """

    def __init__(self, tables: TableSet, layout: dict):
        self.tables = tables
        self.layout = layout
        self.key: list[str] = layout["key"]
        self.group: list[str] = layout["group"]

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "VectorIndex":
        """Open an existing index."""
        tables = TableSet(spark, root)
        if not tables.version:
            raise FileNotFoundError(f"there is no vector index at {root}")
        return cls(tables, tables.properties["layout"])

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        root: str,
        *,
        within: Sequence[str] = (),
        key: Sequence[str] = ("entry_id",),
        refinements: int = 0,
    ) -> "VectorIndex":
        """Build an index of ``entries``, overwriting any existing index at ``root``.

        ``key`` identifies an entry within its group and breaks ties. Centroids are fitted on all
        vectors. ``refinements`` is the number of extra k-means iterations, each costing one scan.
        """
        group = list(dict.fromkeys([*within, "vector_length"]))
        vectors = filter_valid_vectors(entries, *key, *group)
        layout = {
            "key": list(key),
            "group": group,
            "key_types": schema_ddl(vectors, key),
            "group_types": schema_ddl(vectors, group),
            "refinements": refinements,
        }
        index = cls(TableSet(entries.sparkSession, root), layout)
        entries_dir, sums = index._stage_entries(
            index._placed(vectors, index._fit(vectors), load_no=0)
        )
        tables = {"entries": [entries_dir], "cells": [index._stage_cells(sums)]}
        index.tables.commit(replace=tables, layout=layout, load_no=0)
        return index

    def add(self, entries: DataFrame) -> None:
        """Insert new entries into their nearest cells, leaving existing entries unchanged.

        Only groups that are new to the index are clustered.
        """
        row_key = self._row_key()
        incoming = filter_valid_vectors(entries, *row_key)
        existing = semi_join(self.entries(), incoming, row_key)
        new_vectors = incoming.dropDuplicates(row_key).join(
            existing, row_key, "left_anti"
        )
        new_vectors = materialize(new_vectors, "new-vectors")
        if new_vectors.isEmpty():
            return
        cells = self.cells()
        centroids = cells.select(*self.group, "cell_id", "embedding")
        if not (
            unclustered := new_vectors.join(self.groups(), self.group, "left_anti")
        ).isEmpty():
            centroids = centroids.unionByName(
                self._fit(unclustered).rows.select(*centroids.columns)
            )
        load_no = self.tables.properties["load_no"] + 1
        entries_dir, sums = self._stage_entries(
            self._placed(new_vectors, Side.measure(centroids), load_no)
        )
        cells_dir = self._stage_cells(sums.unionByName(cells.select(*sums.columns)))
        self.tables.commit(
            append={"entries": entries_dir},
            replace={"cells": [cells_dir]},
            load_no=load_no,
        )

    def retain(self, entries: DataFrame) -> None:
        """Delete vectors that are missing or changed in ``entries``, without reassigning cells."""
        row_key = self._row_key()
        digest = xxhash64("embedding").alias("digest")
        current = filter_valid_vectors(entries, *row_key).select(*row_key, digest)
        stale = (
            self.entries()
            .select("*", digest)
            .join(current, current.columns, "left_anti")
        )
        if (stale := materialize(stale, "stale-vectors")).isEmpty():
            return
        unchanged_dirs, rows_to_rewrite = self._without(stale.select(*row_key))
        rewritten_dir, _ = self._stage_entries(rows_to_rewrite)
        # Recompute the changed cells' sums, since subtracting a huge vector would lose precision.
        changed_cells = materialize(
            stale.select(*self.group, "cell_id").distinct(), "changed-cells"
        )
        remaining = (
            self.entries()
            .join(changed_cells, changed_cells.columns)
            .join(stale, row_key, "left_anti")
        )
        cells_dir = self._stage_changed_cells(changed_cells, remaining)
        self.tables.commit(
            replace={"entries": [*unchanged_dirs, rewritten_dir], "cells": [cells_dir]}
        )

    def refit_drifted(
        self, min_match_rate: float = 0.85, max_cell_factor: float = 2.5
    ) -> None:
        """Recluster the groups that have drifted. Detecting drift requires a full scan.

        A group has drifted if its cell count differs from sqrt(n) by more than a factor of
        ``max_cell_factor``, or if the fraction of vectors assigned to their nearest centroid is
        below ``min_match_rate``. That fraction is checked separately for the initial load and for
        vectors added later.
        """
        vectors = self.entries().withColumnRenamed("cell_id", "own_cell")
        reassigned = kmeans.with_nearest_centroid(
            vectors,
            Side.measure(self._centres()),
            group=self.group,
            row_key=self._row_key(),
        )
        match_rate = avg((col("own_cell") == col("cell_id")).cast("int")).alias(
            "settled"
        )
        match_rates = reassigned.groupBy(*self.group, col("load_no") > 0).agg(
            match_rate
        )
        cell_factor = (count("*") / sqrt(F.sum("n_rows"))).alias("factor")
        drifted = (
            match_rates.join(
                self.cells().groupBy(*self.group).agg(cell_factor), self.group
            )
            .filter(
                f"settled < {min_match_rate} OR greatest(factor, 1 / factor) > {max_cell_factor}"
            )
            .select(*self.group)
        )
        if (drifted := materialize(drifted.distinct(), "drifted-groups")).isEmpty():
            return
        unchanged_dirs, rows_to_rewrite = self._without(drifted)
        vectors = self.entries().join(drifted, self.group, "left_semi").drop("cell_id")
        entries_dir, _ = self._stage_entries(
            self._placed(vectors, self._fit(vectors)).unionByName(rows_to_rewrite)
        )
        refitted = self.tables.read_staged(entries_dir, self._schema()).join(
            drifted, self.group
        )
        cells_dir = self._stage_changed_cells(drifted, refitted)
        self.tables.commit(
            replace={"entries": [*unchanged_dirs, entries_dir], "cells": [cells_dir]}
        )

    def _row_key(self) -> list[str]:
        return [*self.group, *self.key]

    def _without(self, delete_keys: DataFrame) -> tuple[list[str], DataFrame]:
        return self.tables.without(
            "entries", self._schema(), delete_keys, partitioned=True
        )

    def _fit(self, vectors: DataFrame) -> Side:
        centroids = kmeans.fit_cells(vectors, self.group)
        n_iterations = self.layout["refinements"]
        return kmeans.refine_centroids(
            vectors, centroids, n_iterations, group=self.group, row_key=self._row_key()
        )

    def _placed(
        self, vectors: DataFrame, centroids: Side, load_no: int | None = None
    ) -> DataFrame:
        assigned = kmeans.with_nearest_centroid(
            vectors, centroids, group=self.group, row_key=self._row_key()
        )
        assigned = assigned.drop("distance").withColumn(
            "cell_folder", _cell_partition(col("cell_id"))
        )
        return (
            assigned
            if load_no is None
            else assigned.withColumn("load_no", lit(load_no))
        )

    def _stage_entries(self, assigned: DataFrame) -> tuple[str, DataFrame]:
        """Stage vectors sorted by cell and return the staged folder and per-cell partial sums."""
        assigned = assigned.hint("rebalance", "cell_folder", *self.group)
        assigned = assigned.sortWithinPartitions("cell_folder", *self.group, "cell_id")
        entries_dir = self.tables.stage("entries", assigned, partition_by="cell_folder")
        staged = self.tables.read_staged(entries_dir, self._schema())
        return entries_dir, kmeans.partial_sums(staged, self.group, "cell_id")

    def _stage_cells(self, partial_sums: DataFrame) -> str:
        totals = kmeans.combine_sums(partial_sums, self.group, "cell_id")
        return self.tables.stage("cells", compute_cell_stats(totals))

    def _stage_changed_cells(
        self, changed_keys: DataFrame, cell_vectors: DataFrame
    ) -> str:
        sums = kmeans.partial_sums(cell_vectors, self.group, "cell_id")
        unchanged_cells = self.cells().join(
            changed_keys, changed_keys.columns, "left_anti"
        )
        return self._stage_cells(
            sums.unionByName(unchanged_cells.select(*sums.columns))
        )

    def _schema(self) -> str:
        return (
            f"{self.layout['group_types']}, {self.layout['key_types']}, embedding array<float>, "
            "load_no int, cell_id int, cell_folder int"
        )

    def groups(self) -> DataFrame:
        """Return the distinct group keys in the index."""
        return self.cells().select(*self.group).distinct()

    def entries(self) -> DataFrame:
        """Return the indexed vectors. ``load_no`` is 0 for the build and increments per add."""
        return self.tables.read("entries", self._schema(), partitioned=True)

    def cells(self) -> DataFrame:
        """Return each cell's centroid (as ``embedding``), row count and spread."""
        schema = (
            f"{self.layout['group_types']}, cell_id int, n_rows bigint, spread double, "
            "embedding array<double>, sums array<double>"
        )
        return self.tables.read("cells", schema)

    def read_cell(self, cell_id: int, **group) -> DataFrame:
        """Read one cell's entries, scanning only the partition that contains it."""
        filters = {
            "cell_folder": cell_id // CELLS_PER_FOLDER,
            "cell_id": cell_id,
            **group,
        }
        conditions = (col(name) == value for name, value in filters.items())
        return reduce(DataFrame.where, conditions, self.entries())

    def centre_distances(self) -> DataFrame:
        """Return each entry's cell and its squared distance to that cell's centroid."""
        cell_key = [*self.group, "cell_id"]
        centroids = self.cells().select(*cell_key, col("embedding").alias("centre"))
        distance = squared_distance("embedding", "centre").alias("centre_distance")
        return (
            self.entries()
            .join(centroids, cell_key)
            .select(*self.key, *cell_key, distance)
        )

    def search(
        self,
        queries: DataFrame,
        query_key: str,
        k: int,
        effort: float = DEFAULT_EFFORT,
        *,
        distance: Distance = Distance(),
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's approximate k nearest entries, or all if its group has fewer than k.

        Distances are exact. Higher ``effort`` probes more cells and improves recall. If ``among``
        is given, only entries that match one of its rows are candidates.
        """
        vectors = filter_valid_vectors(queries, query_key, *self.group)
        probes = select_probe_cells(vectors, self._centres(), self.group, k, [effort])
        join = replace(self._join_cells(probes, [query_key]), distance=distance)
        if among is not None:
            join = replace(
                join, targets=join.targets.join(among, among.columns, "left_semi")
            )
        return join.nearest(k)

    def _centres(self) -> DataFrame:
        return self.cells().drop("sums")

    def _join_cells(self, probes: DataFrame, query_key: list[str]) -> SimilarityJoin:
        probe_cells = transform(
            "visits",
            lambda probe: probe.withField(
                "cell_folder", _cell_partition(probe["cell_id"])
            ),
        )
        query_side = Side.fanned_out(probes.withColumn("visits", probe_cells), "visits")
        cell_sizes = self.cells().withColumn(
            "cell_folder", _cell_partition(col("cell_id"))
        )
        target_key = [*self.key, "load_no"]
        cell_key = [*self.group, "cell_folder", "cell_id"]
        return SimilarityJoin(
            query_side,
            self.entries(),
            query_key,
            target_key,
            cell_key,
            target_counts=cell_sizes,
        )

    def recall_report(
        self,
        queries: DataFrame,
        query_key: str,
        k: int,
        efforts: Sequence[float] = REPORT_EFFORTS,
    ) -> DataFrame:
        """Report recall against exact search and the fraction of vectors scanned, per effort.

        A hit counts as correct if it is no farther than the last hit of the exact search.
        """

        def explode_by_effort(df: DataFrame) -> DataFrame:
            """Repeat rows for each effort >= ``least_effort``, so cells are searched only once."""
            exploded = df.withColumn("effort", explode(lit([*map(float, efforts)])))
            return exploded.filter(col("effort") >= col("least_effort"))

        vectors = filter_valid_vectors(queries, query_key, *self.group)
        probes = select_probe_cells(vectors, self._centres(), self.group, k, efforts)
        join = self._join_cells(probes, [query_key, "least_effort"])
        probed_cells = join.queries.rows
        candidates = join.candidates(k)
        exact_hits = SimilarityJoin.between(
            vectors,
            self.entries(),
            query_key=[query_key],
            target_key=self.key,
            within=self.group,
        ).nearest(k)
        max_distances = exact_hits.groupBy(query_key).agg(
            F.max("distance").alias("limit")
        )
        recall = (
            top_k(explode_by_effort(candidates), [query_key, "effort"], ["distance"], k)
            .join(max_distances, query_key)
            .groupBy("effort")
            .agg(avg((col("distance") <= col("limit")).cast("int")).alias("recall"))
        )
        group_sizes = (
            self.cells().groupBy(*self.group).agg(F.sum("n_rows").alias("n_all"))
        )
        scan_stats = (
            explode_by_effort(probed_cells)
            .groupBy("effort", query_key, *self.group)
            .agg(count("*").alias("n_cells"), F.sum("n_rows").alias("n_scanned"))
            .join(materialize(group_sizes, "group-sizes"), self.group)
            .groupBy("effort")
            .agg(
                count("*").alias("n_queries"),
                avg("n_cells").alias("mean_cells_visited"),
                (F.sum("n_scanned") / F.sum("n_all")).alias("scanned_share"),
            )
        )
        return scan_stats.join(recall, "effort")
