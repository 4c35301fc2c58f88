"""Predict the probability that an entry belongs to a topic, using subject headings as labels.

Each topic gets a linear discriminant, whose score is then calibrated by a logistic curve (Platt,
1999). That is as accurate here as a logistic regression on the whole vector, and it trains all
topics together in a fixed three scans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, explode, lit, lower

from topicsieve.operators.arrow_blocks import repeat_group_key, take_columns, to_matrix
from topicsieve.operators.block_join import Side, block_join
from topicsieve.operators.heading_suggestion import labelled_vectors
from topicsieve.operators.kmeans import mean_vectors
from topicsieve.operators.neighbours import filter_valid_vectors
from topicsieve.operators.projection import mean_and_covariance, second_moments
from topicsieve.sources.scratch import materialize

_GROUP_KEY = ["vector_length"]
# Histogram bin width for calibration. Scores have a standard deviation of about 1.
SCORE_BIN_WIDTH = 0.02
TOPICS_PER_MATMUL = 32


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _iter_topic_scores(block: pa.Table, topics: pa.Table) -> Iterator[np.ndarray]:
    """Yield, for each topic, the discriminant scores of all entries in the block."""
    features = np.column_stack([to_matrix(block["embedding"]), np.ones(len(block))])
    weights = to_matrix(topics["weights"])
    for start in range(0, len(weights), TOPICS_PER_MATMUL):
        yield from weights[start : start + TOPICS_PER_MATMUL] @ features.T


def _iter_relevance_labels(block: pa.Table, topics: pa.Table) -> Iterator[np.ndarray]:
    """Yield, for each topic, a boolean mask of the block's entries that have its heading."""
    headings = pc.list_flatten(block["headings"])
    row_indices = pc.list_parent_indices(block["headings"])
    for heading in topics["heading"]:
        matching_rows = row_indices.filter(pc.equal(headings, heading)).to_numpy()
        yield np.bincount(matching_rows, minlength=len(block)) > 0


def _fit_discriminants(topics: DataFrame, training: DataFrame) -> DataFrame:
    """Fit ``weights`` per topic, intercept last. Topics with no relevant entries get zeros."""
    positives = training.withColumn("heading", explode("headings")).join(
        topics, [*_GROUP_KEY, "heading"]
    )
    means = mean_vectors(positives, _GROUP_KEY, "topic_id")
    topic_stats = means.join(second_moments(training, _GROUP_KEY), _GROUP_KEY)

    def fit_topic(topic: pa.Table) -> pa.Table:
        mean, covariance = mean_and_covariance(to_matrix(topic["moments"])[0])
        shrinkage = max(np.trace(covariance) / len(mean), 1e-9 * (mean @ mean), 1e-100)
        mean_diff = to_matrix(topic["mean"])[0] - mean
        direction = np.linalg.solve(
            covariance + shrinkage * np.eye(len(mean)), mean_diff
        )
        direction /= np.sqrt(max(direction @ covariance @ direction, 1e-6))
        weights = np.append(direction, -direction @ mean)
        return pa.table(repeat_group_key(topic, ["topic_id"]) | {"weights": [weights]})

    fitted = topic_stats.groupBy("topic_id").applyInArrow(
        fit_topic, "topic_id bigint, weights array<double>"
    )
    zeros = array_repeat(lit(0.0), col("vector_length") + 1)
    weights = coalesce("weights", zeros)
    return topics.join(fitted, "topic_id", "left").withColumn("weights", weights)


def _build_score_histogram(block: pa.Table, topics: pa.Table) -> pa.Table:
    histograms = []
    for topic_id, scores, is_relevant in zip(
        topics["topic_id"],
        _iter_topic_scores(block, topics),
        _iter_relevance_labels(block, topics),
    ):
        bins, bin_indices = np.unique(
            np.round(scores / SCORE_BIN_WIDTH), return_inverse=True
        )
        columns = {
            "topic_id": pa.repeat(topic_id, len(bins)),
            "score": bins * SCORE_BIN_WIDTH,
            "n_all": np.bincount(bin_indices),
            "n_relevant": np.bincount(bin_indices[is_relevant], minlength=len(bins)),
        }
        histograms.append(pa.table(columns))
    return pa.concat_tables(histograms)


def _fit_calibration_curve(bins: pa.Table) -> pa.Table:
    """Fit slope and intercept by Newton's method; a weak L2 penalty keeps them finite."""
    bins = bins.sort_by("score")
    n_all = bins["n_all"].to_numpy()
    n_relevant = bins["n_relevant"].to_numpy()
    features = np.column_stack([bins["score"].to_numpy(), np.ones(len(bins))])
    l2_penalty, coefs = 0.01, np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (n_all * probs - n_relevant) + l2_penalty * coefs
        hessian = (
            features.T * n_all * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return pa.table(
        repeat_group_key(bins, ["topic_id"])
        | {"slope": coefs[:1], "intercept": coefs[1:]}
    )


def fit_relevance(topics: DataFrame, vectors: DataFrame) -> DataFrame:
    """Fit one model row per topic with a vector and a heading, on ``labelled_vectors`` output."""
    labelled_topics = topics.withColumn("heading", lower("mesh_heading")).dropna(
        subset="heading"
    )
    training = vectors.filter("trains").select(*_GROUP_KEY, "embedding", "headings")
    valid_topics = filter_valid_vectors(labelled_topics, "topic_id", "heading").drop(
        "embedding"
    )
    discriminants = materialize(
        _fit_discriminants(valid_topics, training), "discriminants"
    )
    schema = "topic_id bigint, score double, n_all bigint, n_relevant bigint"
    curves = (
        block_join(
            training,
            Side.measure(discriminants),
            _GROUP_KEY,
            _build_score_histogram,
            schema,
        )
        .groupBy("topic_id", "score")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_relevant").alias("n_relevant"))
        .groupBy("topic_id")
        .applyInArrow(
            _fit_calibration_curve, "topic_id bigint, slope double, intercept double"
        )
    )
    return materialize(
        discriminants.join(curves, "topic_id", "left").fillna(0.0), "relevance-models"
    )


def _predict(block: pa.Table, models: pa.Table) -> pa.Table:
    is_unlabelled = pc.list_value_length(block["headings"]).to_numpy() == 0
    predictions = []
    scores_and_labels = zip(
        _iter_topic_scores(block, models), _iter_relevance_labels(block, models)
    )
    for row, (scores, is_relevant) in enumerate(scores_and_labels):
        logits = (
            models["slope"][row].as_py() * scores + models["intercept"][row].as_py()
        )
        columns = take_columns(models, ["topic_id"], np.full(len(block), row)) | {
            "entry_id": block["entry_id"],
            "held_out": block["held_out"],
            "relevant": pa.array(is_relevant, mask=is_unlabelled),
            "probability": _sigmoid(logits),
        }
        predictions.append(pa.table(columns))
    return pa.concat_tables(predictions)


def predict_relevance(topics: DataFrame, entries: DataFrame) -> DataFrame:
    """Train on the labelled entries that aren't held out, and score all others for each topic."""
    vectors = labelled_vectors(entries)
    models = Side.measure(fit_relevance(topics, vectors))
    schema = "topic_id bigint, entry_id bigint, held_out boolean, relevant boolean, probability double"
    return block_join(
        vectors.filter(~col("trains")), models, _GROUP_KEY, _predict, schema
    )
