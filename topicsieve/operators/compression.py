"""Product quantization: one byte for every four components (Jégou et al., TPAMI 2011)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from topicsieve.operators.arrow_blocks import to_lists, to_matrix
from topicsieve.operators.block_join import Side, block_join, schema_ddl
from topicsieve.operators.kmeans import fit_cells, refine_centroids
from topicsieve.operators.partitioning import spread
from topicsieve.operators.scoring import measure, nearest

SUBVECTOR_LENGTH = 4
NUM_CODEWORDS = 256


def fit_codebooks(
    vectors: DataFrame, group: Sequence[str], refinements: int = 1
) -> DataFrame:
    """Fit each group's ``codebook``: 256 codewords per subspace, flattened into one array.

    The codewords of all subspaces and groups are fitted together, by k-means over every vector.
    """
    offsets = sequence(lit(0), size("embedding") - 1, lit(SUBVECTOR_LENGTH))
    parent_key = [f"whole_{name}" for name in group]
    subvectors = (
        spread(vectors.select(*group, "entry_id", "embedding"))
        .withColumnsRenamed(dict(zip(group, parent_key)))
        .withColumn("start", explode(offsets))
        .withColumn(
            "embedding", F.slice("embedding", col("start") + 1, SUBVECTOR_LENGTH)
        )
        .withColumn("vector_length", size("embedding"))
    )
    subspace_key = [*parent_key, "start", "vector_length"]
    centroids = fit_cells(subvectors, subspace_key, lambda _: lit(NUM_CODEWORDS))
    centroids = refine_centroids(
        subvectors,
        centroids,
        refinements,
        group=subspace_key,
        row_key=["entry_id", "start"],
    )

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    # If a subspace has too few distinct centroids, repeat them to pad its part of the codebook.
    fitted = col("found")
    indices = sequence(lit(0), lit(NUM_CODEWORDS - 1))
    padded = flatten(transform(indices, lambda i: fitted[i % size(fitted)]))
    return (
        centroids.rows.groupBy(*subspace_key)
        .agg(collect_sorted("cell_id", "embedding").alias("found"))
        .withColumn("codewords", padded.cast("array<float>"))
        .groupBy(*parent_key)
        .agg(flatten(collect_sorted("start", "codewords")))
        .toDF(*group, "codebook")
    )


def _unpack_codebook(codebook: pa.Table) -> list[np.ndarray]:
    """Return a matrix per subspace, one codeword per row. The last may have fewer columns."""
    values = to_matrix(codebook["codebook"])[0]
    step = NUM_CODEWORDS * SUBVECTOR_LENGTH
    return [
        values[i : i + step].reshape(NUM_CODEWORDS, -1)
        for i in range(0, len(values), step)
    ]


def _decode(codes: np.ndarray, codewords: list[np.ndarray]) -> np.ndarray:
    return np.hstack([centroids[code] for centroids, code in zip(codewords, codes.T)])


def compress(
    vectors: DataFrame, codebooks: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Replace ``embedding`` with its quantized ``code`` and the reconstruction ``squared_error``."""
    passthrough_cols = vectors.drop("embedding").columns

    def encode(block: pa.Table, codebook: pa.Table) -> pa.Table:
        matrix = to_matrix(block["embedding"])
        codewords = _unpack_codebook(codebook)
        subvectors = np.split(
            matrix, range(SUBVECTOR_LENGTH, matrix.shape[1], SUBVECTOR_LENGTH), axis=1
        )
        assignments = [
            nearest(subvector, centroids, 1).target
            for subvector, centroids in zip(subvectors, codewords)
        ]
        codes = np.column_stack(assignments).astype(np.uint8)
        return pa.table(
            {name: block[name] for name in passthrough_cols}
            | {
                "code": pa.array(map(bytes, codes), pa.binary()),
                "squared_error": measure(matrix, _decode(codes, codewords)),
            }
        )

    schema = (
        f"{schema_ddl(vectors, passthrough_cols)}, code binary, squared_error double"
    )
    return block_join(vectors, Side.measure(codebooks), group, encode, schema)


def restore(codes: DataFrame, codebooks: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``restored``, the vector reconstructed from each ``code``."""

    def decode(block: pa.Table, codebook: pa.Table) -> pa.Table:
        flat_codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8)
        restored = _decode(
            flat_codes.reshape(len(block), -1), _unpack_codebook(codebook)
        )
        return block.append_column("restored", to_lists(restored))

    schema = f"{schema_ddl(codes, codes.columns)}, restored array<float>"
    return block_join(codes, Side.measure(codebooks), group, decode, schema)
