"""Principal component analysis for many groups of vectors at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from topicsieve.operators.arrow_blocks import repeat_group_key, to_lists, to_matrix
from topicsieve.operators.block_join import Side, block_join, schema_ddl, map_blocks
from topicsieve.operators.grouping import salt, sum_arrays_by_key
from topicsieve.operators.scoring import squared_norms


def second_moments(vectors: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``moments`` per group: the sum of outer products of vectors augmented with a 1."""

    def compute_moments(block: pa.Table) -> pa.Table:
        augmented = np.column_stack(
            [to_matrix(block["embedding"]), np.ones(len(block))]
        )
        return pa.table(
            repeat_group_key(block, group)
            | {"moments": [(augmented.T @ augmented).ravel()]}
        )

    schema = f"{schema_ddl(vectors, group)}, moments array<double>"
    partials_df = map_blocks(
        vectors.select(*group, "embedding"), group, compute_moments, schema
    )
    # Each block yields one large array, so salt and sum in two stages to distribute the work.
    salted_df = partials_df.withColumn("share", salt(partials_df, spark_partition_id()))
    return sum_arrays_by_key(
        sum_arrays_by_key(salted_df, [*group, "share"], "moments"), group, "moments"
    )


def mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from one group's ``moments``. Runs on executors."""
    averages = moments.reshape(round(len(moments) ** 0.5), -1) / moments[-1]
    mean = averages[-1, :-1]
    return mean, averages[:-1, :-1] - np.outer(mean, mean)


def fit_projection(
    vectors: DataFrame, group: Sequence[str], n_axes: int = 16
) -> DataFrame:
    """Compute each group's ``mean`` and flattened principal ``axes`` in a single scan."""

    def fit_pca(table: pa.Table) -> pa.Table:
        mean, covariance = mean_and_covariance(to_matrix(table["moments"])[0])
        axes = np.linalg.eigh(covariance).eigenvectors.T[::-1][:n_axes]
        # Eigenvector signs are arbitrary; make the largest component positive for reproducibility.
        axes = (
            axes
            * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
        )
        return pa.table(
            repeat_group_key(table, group) | {"mean": [mean], "axes": [axes.ravel()]}
        )

    schema = f"{schema_ddl(vectors, group)}, mean array<double>, axes array<double>"
    return second_moments(vectors, group).groupBy(*group).applyInArrow(fit_pca, schema)


def project(
    vectors: DataFrame, projection: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Replace ``embedding`` with its projection ``reduced`` and the squared error ``residual``."""
    passthrough_cols = vectors.drop("embedding").columns

    def project_block(block: pa.Table, group_projection: pa.Table) -> pa.Table:
        centred = to_matrix(block["embedding"]) - to_matrix(group_projection["mean"])
        axes = to_matrix(group_projection["axes"]).reshape(-1, centred.shape[1])
        # Unlike matmul, einsum gives identical results for equal vectors at any row position.
        reduced = np.einsum("ij,kj->ik", centred, axes)
        residual = np.maximum(squared_norms(centred) - squared_norms(reduced), 0)
        columns = {name: block[name] for name in passthrough_cols}
        return pa.table(columns | {"reduced": to_lists(reduced), "residual": residual})

    schema = f"{schema_ddl(vectors, passthrough_cols)}, reduced array<double>, residual double"
    projected_df = block_join(
        vectors, Side.measure(projection), group, project_block, schema
    )
    return projected_df.withColumn("residual", F.round("residual", 6))
