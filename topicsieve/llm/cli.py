"""Command-line interface for the training-data operators.

Each command reads one Parquet table and writes its result to a new directory, so commands can be
chained. Document tables have ``doc_id`` and ``text`` columns.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from topicsieve.llm import bpe, compression_classifier, mixing, quality_rules, toxicity
from topicsieve.llm.exact_dedup import DigestIndex
from topicsieve.llm.html_extraction import BlockLabeller
from topicsieve.llm.jaccard_join import jaccard_join
from topicsieve.llm.language_model import LanguageModel
from topicsieve.llm.suffix_dedup import SuffixIndex, remove_repeats
from topicsieve.session import build_session
from topicsieve.sources import paths
from topicsieve.sources.scratch import new_scratch_path, scratch_scope

Job = Callable[[DataFrame, Namespace], DataFrame]

ARGUMENTS = {
    "table": {"help": "the Parquet table to read"},
    "output": {"help": "a new folder for the resulting Parquet table"},
    "--index": {"help": "a folder that remembers the documents of earlier runs"},
    "--labels": {
        "required": True,
        "help": "a Parquet table of doc_id and label (0 or 1)",
    },
    "--weights": {"required": True, "help": "a Parquet table of source and weight"},
    "--corpus": {"help": "a Parquet table to learn from, in place of the scored one"},
    "--ranks": {
        "help": "a file of base64 tokens and ranks; by default from TOKENIZER_DIR"
    },
    "--min-quality": {
        "type": float,
        "default": 0.5,
        "help": "the least posterior that stays",
    },
    "--shingle-words": {"type": int, "default": 5, "help": "the words in a shingle"},
    "--threshold": {
        "type": float,
        "default": 0.8,
        "help": "the least similarity that links",
    },
    "--length": {"type": int, "default": 100, "help": "the bytes that make a repeat"},
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "the size of the mix against the corpus",
    },
    "--max-epochs": {
        "type": float,
        "default": 2.0,
        "help": "how often a source may be read",
    },
    "--seed": {"type": int, "default": 0, "help": "equal seeds give equal mixes"},
}

COMMANDS: dict[Job, Sequence[str]] = {}


def command(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job] = ("table", "output", *options)
        return job

    return register


@command()
def extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main content of each page's HTML into a text column."""
    return BlockLabeller.fit(pages).extract(pages)


@command("--min-quality")
def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.filter_by_quality(docs, args.min_quality)


@command("--labels")
def score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's probability of being high quality."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return compression_classifier.fit(docs, labels).score(docs)


@command("--labels")
def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's probability of being toxic, and its toxic passages."""
    return toxicity.fit(docs, docs.sparkSession.read.parquet(args.labels)).score(docs)


@command("--corpus")
def score_language(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on the corpus."""
    corpus = docs.sparkSession.read.parquet(args.corpus) if args.corpus else docs
    return LanguageModel.fit(corpus).score(docs)


@command("--index")
def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    spark = docs.sparkSession
    return DigestIndex(
        spark, args.index or new_scratch_path(spark, "digest-index")
    ).keep_new(docs)


@command("--shingle-words", "--threshold")
def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return jaccard_join(docs, args.shingle_words, args.threshold).representatives()


@command("--length", "--index")
def cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove previously seen substrings from each text; a split character becomes U+FFFD."""
    if args.index:
        deduplicated_df = SuffixIndex(docs.sparkSession, args.index, args.length).add(
            docs
        )
    else:
        deduplicated_df = remove_repeats(docs, args.length)
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    ).drop("kept")


@command("--weights", "--share", "--max-epochs", "--seed")
def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mix the sources according to their weights, writing one shuffled file per shard."""
    weights = docs.sparkSession.read.parquet(args.weights)
    return mixing.plan_mix(
        docs, weights, args.share, args.max_epochs, seed=args.seed
    ).documents()


@command("--ranks")
def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its token ids."""
    return bpe.encode(docs, bpe.Tokenizer.load(args.ranks)).drop("text")


@command("--ranks")
def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Replace each row's token ids with the decoded bytes."""
    return bpe.decode(encoded, bpe.Tokenizer.load(args.ranks)).drop("token_ids")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicsieve.llm", description=__doc__)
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
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    # Fail fast: Spark also rejects an existing path, but only after the job has updated its index.
    if paths.exists(spark, args.output):
        raise FileExistsError(args.output)
    with scratch_scope(spark):
        args.job(spark.read.parquet(args.table), args).write.parquet(args.output)
