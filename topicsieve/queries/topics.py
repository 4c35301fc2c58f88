"""Queries that select, export and evaluate topic datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicsieve.operators import topic_reports, topic_selection
from topicsieve.operators.collections import classify_adds
from topicsieve.operators.distance_quantiles import distance_quantiles
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.scoring import Distance
from topicsieve.plans import topic_export
from topicsieve.plans.selection_table import SelectionTable
from topicsieve.plans.store_index import StoreIndex
from topicsieve.queries.inputs import create_scratch_store
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources.scratch import materialize, new_scratch_path
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import read_table

SELECTION_RADIUS = 1.0


def _read_topics_and_entries(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "topics"), read_table(
        spark, sf_dir, "collection_entries"
    )


def _compute_hits_and_entries(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    topics, entries = _read_topics_and_entries(spark, sf_dir)
    return (
        materialize(topic_selection.nearest_entries(topics, entries), "hits"),
        entries,
    )


def _run_topic_export(spark: SparkSession, sf_dir: str) -> topic_export.TopicExport:
    store = create_scratch_store(spark, sf_dir, catalog=False)
    output_dir = new_scratch_path(spark, "topic-export")
    return topic_export.export_topic_datasets(
        store, read_table(spark, sf_dir, "topics"), output_dir
    )


def topic_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each topic's 3,000 nearest QA records to its own keyed JSON file and return them."""
    return _run_topic_export(spark, sf_dir).records


def indexed_topic_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each topic's approximate top 3,000 QA records using its model's persisted index."""
    store = create_scratch_store(spark, sf_dir)
    topics = read_table(spark, sf_dir, "topics")
    index = StoreIndex.build(
        store, new_scratch_path(spark, "index"), per_collection=False
    )
    output_dir = new_scratch_path(spark, "topic-export")
    return topic_export.export_topic_datasets(
        store, topics, output_dir, index=index
    ).records


def topic_export_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export manifest, listing each topic's output or the reason it was skipped."""
    return _run_topic_export(spark, sf_dir).manifest


def topic_export_reingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-ingest exported datasets as collections and check that each record's text round-trips."""
    export = _run_topic_export(spark, sf_dir)
    store = CollectionStore(spark, new_scratch_path(spark, "topic-store"))
    reingested = topic_export.ingest_topic_datasets(
        export.datasets_folder, store, Embedder()
    )
    entries = read_table(spark, sf_dir, "collection_entries")
    return topic_export.check_reingested(reingested, export, entries)


def files_to_topic_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one dataset per topic, end to end, from raw QA files and topic descriptions."""
    output_dir = new_scratch_path(spark, "topic-export")
    files = read_table(spark, sf_dir, "qa_files")
    topics = read_table(spark, sf_dir, "topics")
    store = CollectionStore(spark, f"{output_dir}/store")
    export = topic_export.build_topic_datasets(
        files, topics, store, Embedder(), output_dir
    )
    return export.records.drop("doc_id")


def topic_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 3,000 entries per topic as ranked hits without document text."""
    hits = topic_selection.nearest_entries(
        *_read_topics_and_entries(spark, sf_dir), payload=DOCUMENT_KEY
    )
    return hits.select("topic_id", "hit_rank", "entry_id", *DOCUMENT_KEY, "distance")


def topic_knn_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each topic's nearest entries by cosine distance and by inner product."""

    def rank_by_metric(metric: str) -> DataFrame:
        distance = Distance(metric, decimals=9)
        hits = topic_selection.nearest_entries(
            *_read_topics_and_entries(spark, sf_dir), distance=distance
        )
        return hits.select("topic_id", lit(metric).alias("metric"), *hits.columns[1:])

    return rank_by_metric("cosine").unionByName(rank_by_metric("inner_product"))


def topic_labelled_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an evaluation set per topic from its nearest records with a question and an answer."""
    return topic_selection.nearest_answered(*_read_topics_and_entries(spark, sf_dir))


def topic_radius_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select all entries within a fixed radius, so rare topics are not padded with poor matches."""
    return topic_selection.within_radius(
        *_read_topics_and_entries(spark, sf_dir), SELECTION_RADIUS
    )


def topic_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus partitioned by nearest topic and return each entry's two nearest topics."""
    assignments = topic_export.split_by_topic(
        *_read_topics_and_entries(spark, sf_dir), new_scratch_path(spark, "by-topic")
    )
    return assignments.select(
        "entry_id", "topic_id", "distance", "second_topic_id", "second_distance"
    )


def topic_selection_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the pending adds and return the records that enter or leave each stored selection."""
    topics, entries = _read_topics_and_entries(spark, sf_dir)
    selection = SelectionTable(spark, new_scratch_path(spark, "selection"))
    selection.update(topics, entries)
    adds = read_table(spark, sf_dir, "entry_adds")
    classified_adds = classify_adds(
        adds, entries, read_table(spark, sf_dir, "collection_catalog")
    )
    new_entries = classified_adds.filter(col("outcome") == "added").withColumnRenamed(
        "add_id", "entry_id"
    )
    return selection.update(topics, new_entries, generation=1)


def topic_query_refinement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each topic's entries after three rounds of pseudo-relevance feedback on its vector."""
    return topic_selection.select_with_feedback(
        *_read_topics_and_entries(spark, sf_dir)
    )


def topic_seeded_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build compact, disjoint datasets by running k-means seeded with the topic vectors."""
    return topic_selection.run_seeded_kmeans(*_read_topics_and_entries(spark, sf_dir))


def topic_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quantiles of each topic's distances to all entries, to choose a threshold or size."""
    return distance_quantiles(*_read_topics_and_entries(spark, sf_dir))


def topic_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records shared by each pair of topic datasets, at three top-k cutoffs."""
    hits, _ = _compute_hits_and_entries(spark, sf_dir)
    return topic_reports.overlap(hits)


def topic_dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each dataset's class balance, documents, years and distances at three top-k cutoffs."""
    return topic_reports.dataset_profile(*_compute_hits_and_entries(spark, sf_dir))


def topic_top_meshes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most over-represented MeSH headings in each dataset."""
    return topic_reports.top_headings(*_compute_hits_and_entries(spark, sf_dir))


def topic_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fraction of each collection covered by topic datasets, at three top-k cutoffs."""
    return topic_reports.coverage(*_compute_hits_and_entries(spark, sf_dir))


def topic_retrieval_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-topic precision, recall and nDCG against MeSH headings, at four top-k cutoffs."""
    hits, entries = _compute_hits_and_entries(spark, sf_dir)
    return topic_reports.retrieval_quality(
        hits, read_table(spark, sf_dir, "topics"), entries
    )


def topic_prediction_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the two stored predictions on each dataset as baselines for a language model."""
    return topic_reports.prediction_accuracy(*_compute_hits_and_entries(spark, sf_dir))
