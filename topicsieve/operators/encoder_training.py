"""Contrastive training of a ``TextEncoder`` on pairs of related texts.

The weights are initialized as a random projection of TF-IDF. They are then trained with in-batch
negatives, so each short text is nearer to its own long text than to the others in its batch
(Henderson et al., 2017). Every epoch trains a replica on each shard of the pairs, and Spark
averages the weight updates (Zinkevich et al., NIPS 2010). Shard assignment and order are
hash-based, so the weights are reproducible on any cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    crc32,
    explode,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from topicsieve.functions.qa import passage_text
from topicsieve.functions.text import tokens
from topicsieve.models.encoder import TextEncoder, check_weight_count
from topicsieve.operators import articles
from topicsieve.operators.arrow_blocks import to_lists, to_matrix
from topicsieve.operators.kmeans import mean_vectors
from topicsieve.operators.qa_records import last_versions
from topicsieve.sources.scratch import materialize

PAIRS_PER_STEP = 128
TEMPERATURE = 0.1
LEARNING_RATE = 0.1
# Shard small datasets too, so that inputs of every size are trained the same way.
MIN_SHARDS = 4


def build_question_pairs(records: DataFrame) -> DataFrame:
    """Return a (question, passage) pair for the latest version of each document."""
    text_cols = [col("question").alias("short_text"), passage_text().alias("long_text")]
    return last_versions(records, *text_cols).select("short_text", "long_text")


def build_title_pairs(article_files: DataFrame) -> DataFrame:
    """Return a (title, body) pair for the latest version of each article."""
    latest = articles.get_latest_versions(
        articles.parse_articles(article_files), "title", "body_text"
    )
    return latest.select(
        col("title").alias("short_text"), col("body_text").alias("long_text")
    )


def token_rows(text: str, n_rows: int) -> Column:
    """Spark expression equivalent of ``models.encoder.hash_token_indices``."""
    indices = transform(
        array_distinct(tokens(text)), lambda token: crc32(token) % n_rows
    )
    return array_distinct(indices.cast("array<int>"))


def _initial_weights(
    examples: DataFrame, n_rows: int, vector_length: int
) -> np.ndarray:
    token_indices = examples.select(
        explode(array_union("short_rows", "long_rows")).alias("row")
    )
    counts = token_indices.groupBy("row").count().toArrow()
    doc_freq = np.bincount(counts["row"].to_numpy(), counts["count"].to_numpy(), n_rows)
    idf = np.log((doc_freq.max() + 2) / (doc_freq + 1))
    projection = np.random.default_rng(0).standard_normal(
        (n_rows, vector_length), np.float32
    )
    return projection * (idf / idf.max() / np.sqrt(vector_length))[:, None].astype(
        np.float32
    )


def _compute_gradient(
    weights: np.ndarray, pairs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight rows that a batch uses and the softmax loss gradient for each of them."""
    token_indices = pa.concat_arrays([pairs["short_rows"], pairs["long_rows"]])
    rows, columns = np.unique(token_indices.flatten().to_numpy(), return_inverse=True)
    multi_hot = np.zeros((len(token_indices), len(rows)), np.float32)
    multi_hot[pc.list_parent_indices(token_indices).to_numpy(), columns] = 1
    sums = multi_hot @ weights[rows]
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    vectors = sums / norms
    short_vectors, long_vectors = np.split(vectors, 2)
    exp_logits = np.exp(short_vectors @ long_vectors.T / TEMPERATURE)
    grad_logits = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(len(short_vectors))
    ).astype(np.float32)
    grad_vectors = np.concatenate(
        [grad_logits @ long_vectors, grad_logits.T @ short_vectors]
    )
    grad_vectors -= vectors * (grad_vectors * vectors).sum(axis=1, keepdims=True)
    return rows, multi_hot.T @ (grad_vectors / norms)


def _iter_minibatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield minibatches of up to ``PAIRS_PER_STEP`` pairs, regardless of Arrow batch boundaries."""
    remainder = []
    for batch in batches:
        pairs = pa.concat_batches([*remainder, batch])
        offsets = range(0, len(pairs), PAIRS_PER_STEP)
        *full_batches, last_batch = (
            pairs.slice(offset, PAIRS_PER_STEP) for offset in offsets
        )
        yield from full_batches
        remainder = [last_batch]
    yield from remainder


def _train_epoch(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    bc_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = bc_weights.value.copy()
        grad_sq_sum = np.zeros(len(bc_weights.value), np.float32)
        for pairs in _iter_minibatches(batches):
            rows, gradient = _compute_gradient(local_weights, pairs)
            # AdaGrad: a row's step size decays as its squared gradients accumulate.
            grad_sq_sum[rows] += (gradient**2).sum(axis=1)
            local_weights[rows] -= (
                LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[rows, None] + 0.1)
            )
        rows = np.flatnonzero(grad_sq_sum)
        yield pa.record_batch(
            {
                "row": rows,
                "embedding": to_lists(local_weights[rows] - bc_weights.value[rows]),
            }
        )

    deltas = examples.mapInArrow(train_shard, "row bigint, embedding array<float>")
    deltas_with_length = deltas.withColumn("vector_length", size("embedding"))
    mean_deltas = (
        mean_vectors(deltas_with_length, ["vector_length"], "row")
        .select("row", "mean")
        .toArrow()
    )
    bc_weights.destroy()
    updated_weights = weights.copy()
    if len(mean_deltas):
        updated_weights[mean_deltas["row"].to_numpy()] += to_matrix(mean_deltas["mean"])
    return updated_weights


def train_encoder(
    pairs: DataFrame,
    *,
    vector_length: int = 64,
    n_rows: int = 2**15,
    epochs: int = 4,
    pairs_per_shard: int = 50_000,
) -> TextEncoder:
    """Train an encoder on all distinct pairs of ``short_text`` and ``long_text``.

    Uses ``MIN_SHARDS`` shards, or more if they would exceed ``pairs_per_shard``.
    Only the ``n_rows`` by ``vector_length`` weights are collected to the driver, never the pairs.
    """
    check_weight_count(n_rows * vector_length)
    examples = pairs.distinct().select(
        xxhash64("short_text", "long_text").alias("draw"),
        token_rows("short_text", n_rows).alias("short_rows"),
        token_rows("long_text", n_rows).alias("long_rows"),
    )
    examples = materialize(examples, "training-pairs")
    examples = examples.filter((size("short_rows") > 0) & (size("long_rows") > 0))
    n_shards = max(MIN_SHARDS, examples.count() // pairs_per_shard + 1)
    shards = examples.repartitionById(n_shards, pmod("draw", lit(n_shards)).cast("int"))
    weights = _initial_weights(examples, n_rows, vector_length)
    for _ in range(epochs):
        weights = _train_epoch(shards.sortWithinPartitions("draw"), weights)
    return TextEncoder(weights)
