"""Jobs that select topic datasets from a store and export them as keyed QA files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    when,
)

from topicsieve.functions.metadata import restore_record, preferred_export_id
from topicsieve.functions.names import file_label
from topicsieve.functions.qa import file_fields, retrieval_text
from topicsieve.functions.text import words_digest
from topicsieve.functions.vectors import is_usable
from topicsieve.operators import export_ids, qa_files
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.neighbours import SimilarityJoin, with_payload
from topicsieve.operators.scoring import Distance
from topicsieve.operators.search import TEXT_DISTANCE
from topicsieve.operators.topic_selection import DATASET_SIZE, assign_to_topics
from topicsieve.plans.ingest_files import records_to_entries, ingest_missing_records
from topicsieve.plans.store_index import StoreIndex
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources import paths
from topicsieve.sources.files import read_qa_files
from topicsieve.sources.keyed_json import write_named_keyed_json
from topicsieve.sources.scratch import materialize
from topicsieve.sources.store import CollectionStore
from topicsieve.sources.tables import write_table

log = logging.getLogger(__name__)

# Run folders are named after the run's UTC start time.
RUN_FOLDER_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class TopicExport:
    """An export result: the run folder, the exported records and a per-topic manifest."""

    run_folder: str
    records: DataFrame
    manifest: DataFrame

    @property
    def datasets_folder(self) -> str:
        return f"{self.run_folder}/datasets"


def _dataset_file_name() -> Column:
    """Build the file name. The topic id prefix prevents collisions and empty or hidden names."""
    return concat(lit("topic"), col("topic_id"), lit("_"), col("file_label"))


def _topic_id_from_path() -> Column:
    return regexp_extract("file_path", r"/topic(-?[0-9]+)_[^/]*\z", 1).cast("long")


def _build_manifest(topics: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("topic_id").agg(
        count("*").alias("n_records"), count_if("renamed").alias("n_renamed")
    )
    is_label_shared = (F.min("topic_id") != F.max("topic_id")).alias("shared")
    is_exported = col("n_records") > 0
    outcome = when(is_exported, "exported").when(is_usable("embedding"), "no_hits")
    return (
        topics.withColumn("file_label", file_label("topic_text"))
        .join(counts, "topic_id", "left")
        .join(records.groupBy("file_label").agg(is_label_shared), "file_label", "left")
        .fillna({"n_records": 0, "n_renamed": 0})
        .select(
            "topic_id",
            "file_label",
            outcome.otherwise("no_vector").alias("outcome"),
            "n_records",
            "n_renamed",
            (is_exported & col("shared")).alias("label_clash"),
        )
    )


def _write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    observation = Observation()
    skipped_metric = count_if(col("outcome") != "exported").alias("skipped")
    manifest.observe(observation, skipped_metric).write.json(path)
    if n_skipped := observation.get["skipped"]:
        log.warning("%d topics got no dataset; see %s", n_skipped, path)
    return manifest.sparkSession.read.schema(manifest.schema).json(paths.literal(path))


def export_topic_datasets(
    store: CollectionStore,
    topics: DataFrame,
    output: str,
    k: int = DATASET_SIZE,
    *,
    collection: str | None = None,
    entry_key: Sequence[str] = ("entry_id",),
    distance: Distance = Distance(),
    wanted_id: Column | None = None,
    index: StoreIndex | None = None,
    model_name: str | None = None,
) -> TopicExport:
    """Select each topic's k nearest entries and write them to a new run folder under ``output``.

    ``datasets/topic<id>_<label>.json`` holds one topic's records in rank order, in the ingest
    input format. ``manifest`` lists every topic, including those skipped because they have no
    valid vector or no hits.

    All collections are searched unless ``collection`` is set. ``entry_key`` identifies entries and
    breaks ties. Records are keyed by ``wanted_id``, which defaults to the metadata id and falls
    back to the rank.

    With an ``index``, the search is approximate and limited to entries embedded with
    ``model_name``. This must be the model that produced the topic vectors, and defaults to the
    store's most common model.
    """
    spark = store.spark
    run_folder = f"{output}/{datetime.now(UTC).strftime(RUN_FOLDER_FORMAT)}"
    store.require_exists()
    if paths.exists(spark, run_folder):
        raise FileExistsError(f"another export started at the same time: {run_folder}")
    entries = store.entries(collection)
    if index:
        queries = topics.select("topic_id", "embedding")
        if collection is not None:
            queries = queries.withColumn("collection_name", lit(collection))
        hits = index.search(
            queries, "topic_id", k, model_name or store.commonest_model(), distance
        )
        hits = with_payload(hits, entries, ["entry_id"], *DOCUMENT_KEY, "meta")
    else:
        join = SimilarityJoin.between(
            topics,
            entries,
            query_key=["topic_id"],
            target_key=entry_key,
            distance=distance,
        )
        hits = with_payload(join.nearest(k), entries, entry_key, "meta")
    wanted_id = preferred_export_id(col("hit_rank")) if wanted_id is None else wanted_id
    hits_with_ids = hits.withColumn("wanted_id", wanted_id)
    labels = topics.select("topic_id", file_label("topic_text").alias("file_label"))
    records = (
        export_ids.assign_in_small_groups(hits_with_ids, "topic_id", "hit_rank")
        .join(labels, "topic_id")
        .select(
            "topic_id",
            "file_label",
            "hit_rank",
            "export_id",
            *entry_key,
            "distance",
            *restore_record(),
            (col("export_id") != col("wanted_id")).alias("renamed"),
        )
    )
    records = materialize(records, "topic-records")
    write_named_keyed_json(
        records,
        f"{run_folder}/datasets",
        name=_dataset_file_name(),
        key="export_id",
        record=struct(*file_fields()),
        order_by="hit_rank",
    )
    manifest = _write_manifest(
        _build_manifest(topics, records), f"{run_folder}/manifest"
    )
    return TopicExport(run_folder, records.drop("renamed"), manifest)


def embed_and_export_topics(
    store: CollectionStore,
    topics: DataFrame,
    embedder: Embedder,
    output: str,
    k: int = DATASET_SIZE,
    collection: str | None = None,
    index: StoreIndex | None = None,
) -> TopicExport:
    """Embed each ``topic_text`` with the store's model, then export the topic datasets."""
    catalog = (
        store.catalog().filter(col("collection_name") == collection)
        if collection
        else None
    )
    store.require_model(embedder.model_name, catalog)
    embedded = materialize(embedder.queries(topics, "topic_text"), "topics")
    return export_topic_datasets(
        store,
        embedded,
        output,
        k,
        collection=collection,
        entry_key=DOCUMENT_KEY,
        distance=TEXT_DISTANCE,
        wanted_id=col("doc_id"),
        index=index,
        model_name=embedder.model_name,
    )


def build_topic_datasets(
    files: DataFrame,
    topics: DataFrame,
    store: CollectionStore,
    embedder: Embedder,
    output: str,
    k: int = DATASET_SIZE,
) -> TopicExport:
    """Ingest raw QA files and export topic datasets. Reruns do not re-embed stored documents."""
    ingest_missing_records(files, store, embedder, output)
    return embed_and_export_topics(store, topics, embedder, output, k)


def ingest_topic_datasets(
    folder: str, store: CollectionStore, embedder: Embedder
) -> DataFrame:
    """Load exported datasets into ``topic_<id>`` collections and return each record's outcome."""
    collection = concat(lit("topic_"), _topic_id_from_path())
    files = read_qa_files(store.spark.read, paths.literal(folder), collection)
    records = qa_files.select_records(
        qa_files.parse_qa_files(files.withColumn("topic_id", _topic_id_from_path()))
    )
    embedded = embedder.documents(
        records.withColumn("rag_text", retrieval_text()), "rag_text"
    )
    embedded = materialize(embedded, "embedded")
    store.add(records_to_entries(store.lacking(embedded), embedder.model_name))
    outcome = when(col("status") == "embedded", "added").otherwise(col("status"))
    return embedded.select("topic_id", "doc_id", "rag_text", outcome.alias("outcome"))


def check_reingested(
    reingested: DataFrame, export: TopicExport, entries: DataFrame
) -> DataFrame:
    """Add ``text_kept``: whether a record's text matches its source entry, ignoring whitespace."""
    originals = export.records.join(entries, "entry_id").select(
        "topic_id",
        col("export_id").alias("doc_id"),
        words_digest("doc_text").alias("words"),
    )
    joined = reingested.join(originals, ["topic_id", "doc_id"], "left")
    text_matches = words_digest("rag_text").eqNullSafe(col("words"))
    return joined.select(*reingested.columns, text_matches.alias("text_kept"))


def split_by_topic(topics: DataFrame, entries: DataFrame, output: str) -> DataFrame:
    """Write entries to ``<output>/entries``, partitioned by nearest topic id or ``unassigned``."""
    partition_value = coalesce(col("topic_id").cast("string"), lit("unassigned"))
    assigned = assign_to_topics(topics, entries).withColumn("topic", partition_value)
    return write_table(assigned, f"{output}/entries", partition_by="topic")
