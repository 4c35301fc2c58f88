"""A small neural text encoder that can be trained on the corpus itself."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from topicsieve.models.hashing import TOKEN_PATTERN
from topicsieve.operators.arrow_blocks import to_lists, to_matrix

# The weights are shipped to every task, so their count is capped regardless of corpus size.
MAX_WEIGHTS = 2**26


def hash_token_indices(text: str, n_rows: int) -> list[int]:
    """Hash a text's tokens to sorted, distinct row indices of the weight matrix."""
    tokens = set(TOKEN_PATTERN.findall(text.lower()))
    return sorted({zlib.crc32(token.encode()) % n_rows for token in tokens})


def check_weight_count(n_weights: int) -> None:
    if n_weights > MAX_WEIGHTS:
        raise ValueError(f"an encoder may have {MAX_WEIGHTS} weights, not {n_weights}")


class TextEncoder:
    """An embedding bag that encodes a text as the L2-normalized sum of its token embeddings.

    Tokens are hashed to rows, so there is no vocabulary and no limit on text length.
    The weights are trained by ``operators.encoder_training``.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.vector_length = weights.shape[1]
        self.name = f"text-encoder-{hashlib.sha256(weights.tobytes()).hexdigest()[:12]}"

    def embed(self, texts: list[str]) -> np.ndarray:
        indices_by_text = (
            hash_token_indices(text, len(self.weights)) for text in texts
        )
        sums = np.array(
            [self.weights[indices].sum(axis=0) for indices in indices_by_text]
        )
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a new Parquet table."""
        table = pa.table(
            {"row": np.arange(len(self.weights)), "weights": to_lists(self.weights)}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextEncoder":
        weights_df = spark.read.schema("row bigint, weights array<float>").parquet(path)
        check_weight_count(weights_df.agg(F.sum(size("weights"))).first()[0])
        return cls(to_matrix(weights_df.toArrow().sort_by("row")["weights"]))
