"""Reports on the contents, overlap and retrieval quality of topic datasets.

``hits`` is a ranked hit list with ``topic_id``, ``hit_rank`` and ``entry_id``. Prefer reading it
from a materialized table, since the reports scan it more than once. A *depth* is a rank cutoff:
only each topic's top ``depth`` hits are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    log2,
    lower,
    median,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from topicsieve.functions.metadata import headings, normalize_mesh_terms
from topicsieve.functions.qa import ANSWERS, answer, year_number
from topicsieve.functions.vectors import is_usable
from topicsieve.operators.grouping import top_k
from topicsieve.operators.partitioning import spread

DEPTHS = (100, 1000, 3000)
PREDICTION_COLUMNS = ("reasoning_required_pred", "reasoning_free_pred")


def _explode_by_depth(hits: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return one row for each hit and each depth that includes it."""
    exploded = hits.withColumn("depth", explode(lit(list(depths))))
    return exploded.filter(col("hit_rank") <= col("depth"))


def overlap(hits: DataFrame, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Compute sizes, shared entries and Jaccard index per depth and pair of topics with hits."""
    hits_by_depth = _explode_by_depth(hits, depths)
    # Pre-aggregate entries with the same set of topics before exploding each set into pairs.
    topic_set_counts = (
        hits_by_depth.groupBy("depth", "entry_id")
        .agg(sort_array(collect_list("topic_id")).alias("topics"))
        .filter(size("topics") > 1)
        .groupBy("depth", "topics")
        .count()
    )
    shared_counts = (
        topic_set_counts.withColumn("topic_a", explode("topics"))
        .withColumn(
            "topic_b",
            explode(F.filter("topics", lambda topic_id: topic_id > col("topic_a"))),
        )
        .groupBy("depth", "topic_a", "topic_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    sizes = hits_by_depth.groupBy("depth", "topic_id").count()
    topic_pairs = (
        sizes.toDF("depth", "topic_a", "n_a")
        .join(sizes.toDF("depth", "topic_b", "n_b"), "depth")
        .filter(col("topic_a") < col("topic_b"))
    )
    union_size = col("n_a") + col("n_b") - col("n_shared")
    return (
        topic_pairs.join(shared_counts, ["depth", "topic_a", "topic_b"], "left")
        .fillna({"n_shared": 0})
        .withColumn("jaccard", col("n_shared") / union_size)
    )


def dataset_profile(
    hits: DataFrame, entries: DataFrame, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Summarize answer counts, distinct documents, years and distances per topic and depth."""
    enriched_hits = hits.join(
        entries.select("entry_id", "doc_id", "meta"), "entry_id"
    ).withColumns(
        {
            "answer": answer(col("meta.final_decision")),
            "year": year_number(col("meta.year")),
        }
    )
    return (
        _explode_by_depth(enriched_hits, depths)
        .groupBy("topic_id", "depth")
        .agg(
            count("*").alias("n_records"),
            size(collect_set("doc_id")).cast("long").alias("n_documents"),
            *[
                count_if(col("answer") == label).alias(f"n_{label}")
                for label in ANSWERS
            ],
            count_if(col("answer").isNull()).alias("n_unanswered"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("distance").alias("mean_distance"),
            median("distance").alias("median_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def coverage(
    hits: DataFrame, entries: DataFrame, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Count the entries selected by zero, one or multiple topics, per depth and collection."""
    hits_with_collection = hits.join(
        entries.select("entry_id", "collection_name"), "entry_id"
    )
    selection_counts = (
        _explode_by_depth(hits_with_collection, depths)
        .groupBy("depth", "collection_name", "entry_id")
        .count()
        .groupBy("depth", "collection_name")
        .agg(
            count_if(col("count") == 1).alias("n_once"),
            count_if(col("count") > 1).alias("n_shared"),
        )
    )
    n_selected = col("n_once") + col("n_shared")
    return (
        entries.groupBy("collection_name")
        .agg(count("*").alias("n_entries"))
        .withColumn("depth", explode(lit(list(depths))))
        .join(selection_counts, ["depth", "collection_name"], "left")
        .fillna({"n_once": 0, "n_shared": 0})
        .select(
            "depth",
            "collection_name",
            "n_entries",
            (col("n_entries") - n_selected).alias("n_unselected"),
            "n_once",
            "n_shared",
            (n_selected / col("n_entries")).alias("covered_share"),
        )
    )


def top_headings(
    hits: DataFrame, entries: DataFrame, n_headings: int = 10
) -> DataFrame:
    """Return each dataset's most overrepresented subject headings relative to the corpus."""
    mesh_terms = spread(entries.select("entry_id", struct("meta.meshes").alias("meta")))
    heading = explode(headings()).alias("heading")
    corpus_counts = (
        mesh_terms.select(heading).groupBy("heading").agg(count("*").alias("n_corpus"))
    )
    dataset_counts = (
        hits.join(mesh_terms, "entry_id")
        .select("topic_id", heading)
        .groupBy("topic_id", "heading")
        .agg(count("*").alias("n_selected"))
    )
    sizes = hits.groupBy("topic_id").agg(count("*").alias("size"))
    corpus_size = entries.count()
    # Scale by corpus size so shortfall (expected - observed) is an integer and ranks exactly.
    scaled_expected = col("n_corpus") * col("size")
    heading_stats = (
        dataset_counts.join(corpus_counts, "heading")
        .join(sizes, "topic_id")
        .withColumn("shortfall", scaled_expected - col("n_selected") * corpus_size)
        .withColumn("n_expected", try_divide(scaled_expected, lit(corpus_size)))
    )
    ranked = top_k(
        heading_stats,
        ["topic_id"],
        ["shortfall", "heading"],
        n_headings,
        "heading_rank",
    )
    return ranked.select(
        "topic_id", "heading_rank", "heading", "n_selected", "n_corpus", "n_expected"
    )


def retrieval_quality(
    hits: DataFrame,
    topics: DataFrame,
    entries: DataFrame,
    depths: Sequence[int] = (5, *DEPTHS),
) -> DataFrame:
    """Compute precision, recall and nDCG per depth; relevant entries have the topic's heading."""
    labelled_topics = topics.dropna(subset="mesh_heading").select(
        "topic_id",
        lower("mesh_heading").alias("heading"),
        size("embedding").alias("vector_length"),
    )
    valid_entries = spread(
        entries.filter(is_usable("embedding")).select(
            "entry_id",
            size("embedding").alias("vector_length"),
            struct("meta.meshes").alias("meta"),
        )
    )
    relevant_counts = (
        valid_entries.select(
            "vector_length", explode(normalize_mesh_terms()).alias("heading")
        )
        .groupBy("vector_length", "heading")
        .agg(count("*").alias("n_relevant"))
    )
    topic_counts = labelled_topics.join(
        relevant_counts, ["vector_length", "heading"], "left"
    ).fillna({"n_relevant": 0})
    labelled_hits = (
        hits.join(entries.select("entry_id", "meta"), "entry_id")
        .join(topic_counts, "topic_id")
        .withColumn("found", array_contains(normalize_mesh_terms(), col("heading")))
    )
    gain = 1 / log2(col("hit_rank") + 1)
    # Every relevant entry is a search candidate, so the hits cover all ranks of the ideal ranking.
    ideal_gain = when(col("hit_rank") <= col("n_relevant"), gain)
    return (
        _explode_by_depth(labelled_hits, depths)
        .groupBy("topic_id", "depth", "n_relevant")
        .agg(
            count("*").alias("n_hits"),
            count_if("found").alias("n_found"),
            (F.sum(gain * col("found").cast("int")) / F.sum(ideal_gain)).alias("ndcg"),
        )
        .select(
            "topic_id",
            "depth",
            "n_hits",
            "n_found",
            "n_relevant",
            (col("n_found") / col("n_hits")).alias("hit_precision"),
            try_divide("n_found", "n_relevant").alias("hit_recall"),
            "ndcg",
        )
    )


def prediction_accuracy(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute accuracy and macro F1 of the two stored predictions on each topic's dataset."""
    answers = hits.join(entries.select("entry_id", "meta"), "entry_id").select(
        "topic_id",
        *[
            answer(col("meta")[name]).alias(name)
            for name in ("final_decision", *PREDICTION_COLUMNS)
        ],
    )
    predictions = answers.unpivot(
        ["topic_id", "final_decision"], PREDICTION_COLUMNS, "predictor", "predicted"
    )
    predicted = col("predicted")
    actual = col("final_decision")
    is_correct = (predicted == actual).cast("int")

    def compute_f1(label: str):
        label_matches = (predicted == label).cast("int") + (actual == label).cast("int")
        return try_divide(2 * count_if(label_matches == 2), F.sum(label_matches))

    macro_f1 = try_divide(aggregate("f1", lit(0.0), lambda acc, x: acc + x), size("f1"))
    return (
        predictions.groupBy("topic_id", "predictor")
        .agg(
            count(is_correct).alias("n_scored"),
            avg(is_correct).alias("accuracy"),
            array_compact(array(*map(compute_f1, ANSWERS))).alias("f1"),
        )
        .select(
            "topic_id", "predictor", "n_scored", "accuracy", macro_f1.alias("macro_f1")
        )
    )
