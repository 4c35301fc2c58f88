"""Queries that train models on the stored vectors and records."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.operators.collections import get_compatible_entries
from topicsieve.operators.decision_model import predict_decisions
from topicsieve.operators.heading_suggestion import suggest_headings
from topicsieve.operators.relevance import predict_relevance
from topicsieve.plans.compact_vectors import compress_vectors, reduce_vectors
from topicsieve.schemas import MODEL_KEY
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.tables import read_table


def _read_compatible_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries = read_table(spark, sf_dir, "collection_entries")
    compatible_entries = get_compatible_entries(
        entries, read_table(spark, sf_dir, "collection_catalog")
    )
    return compatible_entries.select("entry_id", *MODEL_KEY, "embedding")


def vector_compression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each vector to 1/16 of its size and return the stored code and reconstruction."""
    reconstructed = compress_vectors(
        _read_compatible_vectors(spark, sf_dir), new_scratch_path(spark, "compressed")
    )
    return reconstructed.select(
        "entry_id", "model_name", "code", "restored", "squared_error"
    )


def embedding_reduction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project vectors onto 16 principal components per model, for first-pass search and plots."""
    reduced = reduce_vectors(
        _read_compatible_vectors(spark, sf_dir), new_scratch_path(spark, "reduced")
    )
    return reduced.select("entry_id", "model_name", "reduced", "residual")


def decision_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled records and predict yes, no or maybe for every record."""
    return predict_decisions(read_table(spark, sf_dir, "qa_records"))


def mesh_suggestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest three MeSH headings for each entry that has none or is in the holdout set."""
    return suggest_headings(read_table(spark, sf_dir, "collection_entries"))


def topic_relevance_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that an entry belongs to a topic, to filter datasets by relevance."""
    topics = read_table(spark, sf_dir, "topics")
    return predict_relevance(topics, read_table(spark, sf_dir, "collection_entries"))
