"""Strategies for selecting the entries in each topic's dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, zip_with

from topicsieve.functions.qa import answer
from topicsieve.functions.text import strip
from topicsieve.operators.block_join import Side
from topicsieve.operators.grouping import number_rows
from topicsieve.operators.kmeans import (
    mean_vectors,
    refine_centroids,
    with_nearest_centroid,
)
from topicsieve.operators.neighbours import (
    SimilarityJoin,
    filter_valid_vectors,
    with_nearest,
)
from topicsieve.operators.scoring import Distance
from topicsieve.sources.scratch import materialize

DATASET_SIZE = 3000


def build_topic_join(
    topics: DataFrame, entries: DataFrame, **options
) -> SimilarityJoin:
    return SimilarityJoin.between(
        topics, entries, query_key=["topic_id"], target_key=["entry_id"], **options
    )


def nearest_entries(
    topics: DataFrame,
    entries: DataFrame,
    k: int = DATASET_SIZE,
    *,
    payload: Sequence[str] = (),
    distance: Distance = Distance(),
) -> DataFrame:
    """Return each topic's exact k nearest entries, with small ``payload`` columns, in one scan."""
    hits = build_topic_join(topics, entries, distance=distance, carry=payload).nearest(
        k, payload
    )
    return hits.select("topic_id", "hit_rank", "entry_id", "distance", *payload)


def nearest_answered(
    topics: DataFrame, entries: DataFrame, k: int = DATASET_SIZE
) -> DataFrame:
    """Build an evaluation set of the nearest entries with a question and a yes/no/maybe answer."""
    qa_entries = entries.withColumns(
        {
            "question": col("meta.question"),
            "decision": answer(col("meta.final_decision")),
        }
    )
    answered = qa_entries.filter(
        col("decision").isNotNull() & (strip("question") != "")
    )
    return nearest_entries(topics, answered, k, payload=("question", "decision"))


def within_radius(topics: DataFrame, entries: DataFrame, radius: float) -> DataFrame:
    """Rank all entries within ``radius`` of each topic, with no limit on the result size."""
    pairs = materialize(
        build_topic_join(topics, entries).within_radius(radius), "in-radius"
    )
    ranked = number_rows(pairs, ["topic_id"], ["distance", "entry_id"], "hit_rank")
    return ranked.select(
        "topic_id", col("hit_rank").cast("int"), "entry_id", "distance"
    )


def assign_to_topics(topics: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each entry's two nearest topics and their distances, or nulls where there is no match."""
    targets = Side.measure(filter_valid_vectors(topics, "topic_id"))
    assigned = with_nearest(
        entries, targets, 2, row_key=["entry_id"], target_id="topic_id"
    )
    first = get("nearest", 0)
    second = get("nearest", 1)
    return assigned.select(
        *entries.columns,
        first["topic_id"].alias("topic_id"),
        first["distance"].alias("distance"),
        second["topic_id"].alias("second_topic_id"),
        second["distance"].alias("second_distance"),
    )


def _cast_vectors_to_double(topics: DataFrame) -> DataFrame:
    cast_topics = topics.withColumn("embedding", col("embedding").cast("array<double>"))
    return filter_valid_vectors(cast_topics, "topic_id")


def run_seeded_kmeans(
    topics: DataFrame, entries: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run k-means seeded with the topic vectors; return each entry's final and initial topic."""
    seeds = Side.measure(_cast_vectors_to_double(topics))
    vectors = filter_valid_vectors(entries, "entry_id")
    column_args = {
        "group": ["vector_length"],
        "row_key": ["entry_id"],
        "centre_id": "topic_id",
    }
    centroids = refine_centroids(vectors, seeds, iterations, **column_args)
    initial_assignments = with_nearest_centroid(
        vectors, seeds, **column_args
    ).withColumnRenamed("topic_id", "first_topic_id")
    final_assignments = with_nearest_centroid(
        initial_assignments.drop("distance"), centroids, **column_args
    )
    return final_assignments.select(
        "entry_id", "topic_id", "distance", "first_topic_id"
    )


def select_with_feedback(
    topics: DataFrame,
    entries: DataFrame,
    k: int = DATASET_SIZE,
    *,
    feedback: int = 128,
    iterations: int = 3,
) -> DataFrame:
    """Select each topic's nearest entries using Rocchio pseudo-relevance feedback.

    Each iteration sets a topic's vector to the average of its original vector and the mean of its
    ``feedback`` nearest entries. ``first_rank`` is an entry's rank for the original vector.
    """
    original_topics = _cast_vectors_to_double(topics)
    join = build_topic_join(original_topics, entries)
    initial_ranks = (
        join.nearest(k).drop("distance").withColumnRenamed("hit_rank", "first_rank")
    )
    for _ in range(iterations):
        feedback_hits = join.nearest(feedback, carry=["vector_length", "embedding"])
        means = mean_vectors(feedback_hits, ["vector_length"], "topic_id")
        updated_vector = zip_with(
            "embedding", "mean", lambda original, mean: original / 2 + mean / 2
        )
        updated_topics = original_topics.join(
            means, ["vector_length", "topic_id"]
        ).withColumn("embedding", updated_vector)
        join = join.with_moved_queries(updated_topics.select(*original_topics.columns))
    hits = join.nearest(k).join(initial_ranks, ["topic_id", "entry_id"], "left")
    return hits.select("topic_id", "hit_rank", "entry_id", "distance", "first_rank")
