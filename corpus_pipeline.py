"""Pipeline from raw documents to training tokens: filter, exact and near dedup, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and
read back as the next stage's ``docs``, so losing an executor only requires rerunning its own tasks.
All stages but the last preserve their input columns. Each handles nulls, duplicate rows and empty
tables the same way as its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.llm import bpe, quality_rules
from topicsieve.llm.exact_dedup import TABLE_PARTS, DigestIndex
from topicsieve.llm.jaccard_join import jaccard_join
from topicsieve.llm.queries import read_table, plan_standard_mix
from topicsieve.llm.tables import stage
from topicsieve.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, under 50 words, mostly repetitive, or fail the quality rules."""
    return quality_rules.filter_by_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row: the longest, then the lowest id."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).keep_new(
        docs, TABLE_PARTS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(docs, shingle_words=5, threshold=0.8).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match source weights, with one shuffled file per shard."""
    return plan_standard_mix(docs).documents()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text yields no tokens."""
    return bpe.encode(docs, bpe.Tokenizer.load()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
