"""Per-model vector compression and dimensionality reduction jobs.

Both take the output of ``collections.get_compatible_entries``.
"""

from pyspark.sql import DataFrame

from topicsieve.operators import compression, projection
from topicsieve.operators.partitioning import spread
from topicsieve.schemas import MODEL_KEY
from topicsieve.sources.tables import write_table


def compress_vectors(vectors: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/codebooks`` and ``<output>/codes``; return the vectors decoded from them."""
    codebooks_df = write_table(
        compression.fit_codebooks(vectors, MODEL_KEY), f"{output}/codebooks"
    )
    codes_df = compression.compress(spread(vectors), codebooks_df, MODEL_KEY)
    return compression.restore(
        write_table(codes_df, f"{output}/codes"), codebooks_df, MODEL_KEY
    )


def reduce_vectors(
    vectors: DataFrame, output: str, n_components: int = 16
) -> DataFrame:
    """Write each model's mean and components to ``<output>/projection`` and project the vectors.

    Pass that table to ``projection.project`` to project queries into the same space later.
    """
    projection_df = projection.fit_projection(vectors, MODEL_KEY, n_components)
    return projection.project(
        vectors, write_table(projection_df, f"{output}/projection"), MODEL_KEY
    )
