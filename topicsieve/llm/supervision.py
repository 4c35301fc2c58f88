"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from topicsieve.llm.batches import to_utf8_bytes, with_text_fields
from topicsieve.llm.shingles import Shingles
from topicsieve.llm.tables import stage

FAMILY_SHINGLE_WORDS = 5
# Log-odds are clipped to this magnitude so that probabilities never round to 0 or 1.
MAX_LOG_ODDS = 30


def _compute_family_hashes(texts: list[bytes]) -> dict:
    shingle_sets = Shingles(texts, FAMILY_SHINGLE_WORDS).sets()
    return {"family": [hashes[:1].view(np.int64).sum() for hashes in shingle_sets]}


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` full texts, as bytes, with ``label`` and ``ticket`` columns.

    ``ticket`` is a pseudo-random sort key. ``labels`` has ``doc_id`` and ``label``. Null ids and
    labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. If an id has several
    texts, the first in byte order is used. Texts are deduplicated per label by their minimum
    shingle hash, so a large cluster of near-duplicates has the weight of a single document. The
    sampled labels are broadcast to avoid shuffling the corpus.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("ticket", xxhash64("doc_id"))
        .orderBy("ticket")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    texts = texts.join(broadcast(stage(sampled_labels, "chosen-labels")), "doc_id")
    texts = texts.groupBy("ticket", "label").agg(F.min("text").alias("text"))
    clusters = with_text_fields(
        texts, "text", _compute_family_hashes, "family long"
    ).groupBy("family", "label")
    examples = clusters.agg(F.min(struct("ticket", "text")).alias("first"))
    return stage(examples.select("label", "first.*"), "examples")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model from features to the probability of label 1 (Platt, 1999)."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.01
    ) -> "Calibration":
        """Fit with Newton's method. Label smoothing keeps the weights finite on separable data.

        With no examples, every predicted probability is 0.5.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        n_positives = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (n_positives + 2), 1 / (len(labels) - n_positives + 2)
        )
        mean = features.mean(0)
        std = features.std(0) + 1e-9
        inputs = np.column_stack(((features - mean) / std, np.ones(len(labels))))

        def compute_loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            penalty = l2_penalty / 2 * weights @ weights
            return (np.logaddexp(0, logits) - targets * logits).sum() + penalty

        weights = np.zeros(inputs.shape[1])
        for _ in range(100):
            probs = sigmoid(inputs @ weights)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + l2_penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, inputs.T @ (targets - probs) - l2_penalty * weights
            )
            while compute_loss(weights + step) > compute_loss(weights):
                step /= 2
            weights = weights + step
            if np.abs(step).max() < 1e-8:
                break
        coefficients = weights[:-1] / std
        return cls(coefficients, float(weights[-1] - coefficients @ mean))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.clip(features @ self.weights + self.bias, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        )
