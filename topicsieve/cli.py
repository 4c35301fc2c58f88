"""Command-line interface with one subcommand per job. Exits with a non-zero status on failure.

The embedding model is configured through ``spark.topicsieve.model.*``. If none is configured,
``HashingModel`` is used as a fallback.
"""

import argparse
import importlib
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.article_fields import CORRECTED_RULES, LEGACY_RULES
from topicsieve.models.configured import get_max_model_tasks, load_configured_model
from topicsieve.models.hashing import HashingModel
from topicsieve.operators.cell_search import DEFAULT_EFFORT
from topicsieve.operators.collections import build_inventory
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.encoder_training import (
    build_question_pairs,
    build_title_pairs,
    train_encoder,
)
from topicsieve.operators.search import DEFAULT_TOP_K
from topicsieve.operators.topic_selection import DATASET_SIZE
from topicsieve.plans import (
    articles,
    collections,
    ingest_files,
    ingest_records,
    topic_export,
)
from topicsieve.plans.reload import (
    load_saved_records,
    read_saved_keyed,
    read_saved_lines,
)
from topicsieve.plans.search import search_text, search_texts
from topicsieve.plans.store_index import StoreIndex
from topicsieve.plans.vector_index import VectorIndex
from topicsieve.schemas import TABLE_SCHEMAS
from topicsieve.session import build_session
from topicsieve.sources.files import (
    read_article_files,
    read_collection_dump,
    read_qa_files,
    read_topics,
)
from topicsieve.sources.scratch import scratch_scope
from topicsieve.sources.store import CollectionStore
from topicsieve.streaming import articles as article_streams
from topicsieve.streaming import collections as collection_streams
from topicsieve.streaming.running import run

Job = Callable[[SparkSession, Namespace], None]

ARGUMENTS = {
    "files": {
        "help": "a file, a folder of files, or a .parquet table with one file per row"
    },
    "records": {"help": "a Parquet table of QA records"},
    "adds": {"help": "a Parquet table of embedded entries"},
    "topics": {
        "help": "a text file with one 'Label: description' per line, or a .parquet table"
    },
    "store": {"help": "the folder of the collection store"},
    "output": {"help": "the folder to write to"},
    "checkpoint": {"help": "the folder where the stream keeps its progress"},
    "collection": {"help": "the name of a collection"},
    "text": {"help": "the question to search for"},
    "name": {
        "help": "a module and function of topicsieve.queries, such as topics.topic_overlap"
    },
    "tables": {"help": "a folder that holds the standard tables as <name>.parquet"},
    "saved": {"help": "the embedded records that an ingest saved as JSON"},
    "model": {"help": "the name of the model that made the vectors"},
    "--keyed": {
        "action": "store_true",
        "help": "the files are keyed JSON, not JSON Lines",
    },
    "dump": {"help": "the output folder of an earlier dump"},
    "index": {"help": "the folder of the vector index"},
    "requests": {"help": "a Parquet table of embedded search requests"},
    "--effort": {
        "type": float,
        "default": DEFAULT_EFFORT,
        "help": "more finds more, but slower",
    },
    "questions": {"help": "a Parquet table of typed search requests"},
    "--index": {"help": "answer approximately through the index in this folder"},
    "--per-model": {
        "action": "store_true",
        "help": "for selections over all collections",
    },
    "--row-tag": {
        "nargs": "?",
        "const": "article",
        "help": "files hold many of this element",
    },
    "--collection": {"help": "the name of a collection"},
    "--articles": {"help": "journal XML files to learn from as well"},
    "--legacy": {
        "action": "store_true",
        "help": "use the older field rules, which lose data",
    },
    "--stored-vectors": {
        "action": "store_true",
        "help": "use the topic table's own vectors",
    },
    "--hits": {
        "type": int,
        "default": DEFAULT_TOP_K,
        "help": "how many documents to return",
    },
    "--size": {
        "type": int,
        "default": DATASET_SIZE,
        "help": "how many records a dataset holds",
    },
    "--every": {"help": "keep running and poll at this interval, such as '1 minute'"},
}

COMMANDS: dict[Job, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job] = arguments
        return job

    return register


def _create_embedder(spark: SparkSession) -> Embedder:
    model = load_configured_model(spark) or HashingModel()
    return Embedder(model, max_tasks=get_max_model_tasks(spark))


def _read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _open_index(store: CollectionStore, args: Namespace) -> StoreIndex | None:
    return StoreIndex.open(store, args.index, args.effort) if args.index else None


def _print_report(report: DataFrame) -> None:
    for line in report.toJSON().toLocalIterator():
        print(line)


@command("files", "output", "--legacy", "--row-tag")
def convert_articles(spark: SparkSession, args: Namespace) -> None:
    """Convert journal XML files to flat JSON records, partitioned by category."""
    files = read_article_files(spark.read, args.files)
    rules = LEGACY_RULES if args.legacy else CORRECTED_RULES
    articles.convert_articles(files, args.output, rules, args.row_tag)


@command("files", "output", "checkpoint", "--every")
def watch_articles(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that converts journal XML files as they arrive."""
    files = read_article_files(spark.readStream, args.files)
    run(
        article_streams.convert_articles(files, args.output),
        args.checkpoint,
        args.every,
    )


@command("files", "output")
def merge_articles(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of journal XML files into the table of current articles."""
    articles.ArticleTable(spark, args.output).merge(
        read_article_files(spark.read, args.files)
    )


@command("files", "store", "collection", "output")
def ingest_articles(spark: SparkSession, args: Namespace) -> None:
    """Embed the current articles and add them to a collection."""
    files = read_article_files(spark.read, args.files)
    store = CollectionStore(spark, args.store)
    result = articles.ingest_articles(
        files, store, args.collection, _create_embedder(spark), args.output
    )
    _print_report(result.groupBy("outcome").count())


@command("files", "store", "output", "--collection")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Embed the records of keyed QA files, add them to their collection and save them as JSON."""
    files = read_qa_files(spark.read, args.files, args.collection)
    store = CollectionStore(spark, args.store)
    result = ingest_files.ingest_qa_files(
        files, store, _create_embedder(spark), args.output
    )
    _print_report(result.groupBy("outcome").count())


@command("files", "store", "output", "checkpoint", "--collection", "--every")
def watch_qa(spark: SparkSession, args: Namespace) -> None:
    """Upsert keyed QA files into their collection as they arrive, keeping the latest upload."""
    files = read_qa_files(spark.readStream, args.files, args.collection)
    job = collection_streams.ingest_qa_files(
        files, args.store, _create_embedder(spark), args.output
    )
    run(job, args.checkpoint, args.every)


@command("records", "store", "output")
def ingest_keyed(spark: SparkSession, args: Namespace) -> None:
    """Embed a table of QA records, add them to their collections and save them as keyed JSON."""
    records = _read_table(spark, "qa_records", args.records)
    store = CollectionStore(spark, args.store)
    result = ingest_records.ingest_records(
        records, store, _create_embedder(spark), args.output
    )
    print(f"wrote {result.n_written} of {result.n_read} documents")


@command("records", "store", "output")
def resume(spark: SparkSession, args: Namespace) -> None:
    """Embed and add only the QA records that are missing from their collection."""
    records = _read_table(spark, "qa_records", args.records)
    store = CollectionStore(spark, args.store)
    result = ingest_records.resume_ingest(
        records, store, _create_embedder(spark), args.output
    )
    _print_report(result.groupBy("outcome").count())


@command("saved", "store", "model", "--keyed", "--collection")
def reload(spark: SparkSession, args: Namespace) -> None:
    """Load records that were saved with their vectors, without re-embedding them."""
    read_records = read_saved_keyed if args.keyed else read_saved_lines
    records = read_records(spark, args.saved, args.collection)
    print(
        f"wrote {load_saved_records(records, CollectionStore(spark, args.store), args.model)} documents"
    )


@command("store", "collection", "text", "--hits", "--index", "--effort")
def search(spark: SparkSession, args: Namespace) -> None:
    """Print the documents nearest to a question, with their distance and metadata."""
    store = CollectionStore.open(spark, args.store)
    embedder = _create_embedder(spark)
    _print_report(
        search_text(
            store,
            args.collection,
            args.text,
            embedder,
            args.hits,
            _open_index(store, args),
        )
    )


@command("store", "questions", "output", "--hits", "--index", "--effort")
def search_many(spark: SparkSession, args: Namespace) -> None:
    """Run a table of text queries and write the hits to a new Parquet directory."""
    store = CollectionStore.open(spark, args.store)
    embedder = _create_embedder(spark)
    requests = _read_table(spark, "search_requests", args.questions)
    hits = search_texts(store, requests, embedder, args.hits, _open_index(store, args))
    hits.write.parquet(args.output)


@command("store", "index", "--per-model")
def build_index(spark: SparkSession, args: Namespace) -> None:
    """Index every collection for approximate nearest neighbor search."""
    store = CollectionStore(spark, args.store)
    StoreIndex.build(store, args.index, per_collection=not args.per_model)


@command("store", "index")
def extend_index(spark: SparkSession, args: Namespace) -> None:
    """Sync an index with the entries inserted, updated and deleted in its store."""
    StoreIndex.open(CollectionStore(spark, args.store), args.index).sync()


@command("index", "requests", "output", "--hits", "--effort")
def search_index(spark: SparkSession, args: Namespace) -> None:
    """Search the index directly, using requests already embedded with their collection's model."""
    requests = _read_table(spark, "search_requests", args.requests).dropDuplicates(
        ["request_id"]
    )
    index = VectorIndex.open(spark, args.index)
    requests_with_group = requests.join(
        index.groups().drop("vector_length").distinct(), "collection_name"
    )
    index.search(
        requests_with_group, "request_id", args.hits, args.effort
    ).write.parquet(args.output)


@command(
    "store",
    "topics",
    "output",
    "--size",
    "--collection",
    "--stored-vectors",
    "--index",
    "--effort",
)
def export_topics(spark: SparkSession, args: Namespace) -> None:
    """Write one QA dataset per topic to a new run directory."""
    store = CollectionStore.open(spark, args.store)
    topics = read_topics(spark, args.topics)
    search_options = {"collection": args.collection, "index": _open_index(store, args)}
    if args.stored_vectors:
        export = topic_export.export_topic_datasets(
            store, topics, args.output, args.size, **search_options
        )
    else:
        export = topic_export.embed_and_export_topics(
            store,
            topics,
            _create_embedder(spark),
            args.output,
            args.size,
            **search_options,
        )
    print(export.run_folder)


@command("files", "topics", "store", "output", "--size", "--collection")
def build_datasets(spark: SparkSession, args: Namespace) -> None:
    """Build one QA dataset per topic from keyed QA files and topic descriptions."""
    files = read_qa_files(spark.read, args.files, args.collection)
    store = CollectionStore(spark, args.store)
    topics = read_topics(spark, args.topics)
    export = topic_export.build_topic_datasets(
        files, topics, store, _create_embedder(spark), args.output, args.size
    )
    print(export.run_folder)


@command("store")
def list_collections(spark: SparkSession, args: Namespace) -> None:
    """Print every collection with its model and size."""
    store = CollectionStore.open(spark, args.store)
    _print_report(
        build_inventory(store.entries(), store.catalog()).orderBy("collection_name")
    )


@command("store", "collection")
def drop_collection(spark: SparkSession, args: Namespace) -> None:
    """Drop a collection from the store."""
    CollectionStore.open(spark, args.store).drop(args.collection)


@command("adds", "store", "output")
def append(spark: SparkSession, args: Namespace) -> None:
    """Append pre-embedded entries, rejecting mismatched models and invalid vectors."""
    new_entries = _read_table(spark, "entry_adds", args.adds)
    store = CollectionStore(spark, args.store)
    _print_report(
        collections.append_entries(new_entries, store, args.output)
        .groupBy("outcome")
        .count()
    )


@command("store")
def merge_collections(spark: SparkSession, args: Namespace) -> None:
    """Merge all collections that share a model into one additional collection."""
    collections.merge_collections(CollectionStore.open(spark, args.store))


@command("store")
def reembed(spark: SparkSession, args: Namespace) -> None:
    """Re-embed all collections with the configured model."""
    collections.reembed_collections(
        CollectionStore.open(spark, args.store), _create_embedder(spark)
    )


@command("store", "output", "--collection")
def dump(spark: SparkSession, args: Namespace) -> None:
    """Export collections as keyed QA files."""
    entries = CollectionStore.open(spark, args.store).entries(args.collection)
    collections.export_collections(entries, args.output)


@command("dump", "store", "output")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Embed the records of a dump and restore them to their original collections."""
    files = read_collection_dump(spark, f"{args.dump}/collections")
    store = CollectionStore(spark, args.store)
    ingest_files.ingest_missing_records(
        files, store, _create_embedder(spark), args.output
    )


@command("store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store by rewriting its live entries after many small changes."""
    CollectionStore.open(spark, args.store).compact()


@command("store")
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the store-managed files that drops and compaction have made safe to delete."""
    for path in CollectionStore.open(spark, args.store).tables.unused_files():
        print(path)


@command("records", "output", "--articles")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a text encoder on QA records and save it to a new directory."""
    pairs = build_question_pairs(_read_table(spark, "qa_records", args.records))
    if args.articles:
        pairs = pairs.unionByName(
            build_title_pairs(read_article_files(spark.read, args.articles))
        )
    train_encoder(pairs).save(spark, args.output)


@command("name", "tables", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and write its result to a new Parquet directory."""
    module_name, _, function_name = args.name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"topicsieve.queries.{module_name}"), function_name
    )
    query_fn(spark, args.tables).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicsieve", description=__doc__)
    parser.add_argument("--master", help="where to run, if not started by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("topicsieve").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with scratch_scope(spark):
        args.job(spark, args)
