"""Queries that run each training-data operator with production settings on Parquet tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from topicsieve.llm import bpe, compression_classifier, mixing, quality_rules, toxicity
from topicsieve.llm.exact_dedup import TABLE_PARTS, DigestIndex
from topicsieve.llm.html_extraction import BlockLabeller
from topicsieve.llm.jaccard_join import jaccard_join
from topicsieve.llm.language_model import LanguageModel
from topicsieve.llm.suffix_dedup import remove_repeats
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.tables import read_parquet, get_table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, TABLES[name], get_table_path(sf_dir, name))


def in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` in a deterministic split into ``of`` folds."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the words, with cyclic source weights 3, 1, 2 and at most 2 epochs."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words sampled by the mix."""
    return (
        plan_standard_mix(read_table(spark, sf_dir, "documents"))
        .report()
        .drop("shards")
    )


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, of=10)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    audit_df = bpe.audit_round_trip(
        read_table(spark, sf_dir, "documents"), bpe.Tokenizer.load()
    )
    return audit_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _classify(
    spark: SparkSession,
    sf_dir: str,
    fit: Callable,
    label_col: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    train_labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .withColumnRenamed(label_col, "label")
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored_df = fit(docs, train_labels).score(docs)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, training on two thirds of the labels."""
    return _classify(spark, sf_dir, toxicity.fit, "toxic", in_fold(1, of=3), 0.7)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 80% of the labels."""
    return _classify(
        spark, sf_dir, compression_classifier.fit, "quality", in_fold(0, of=5), 0.3
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return index.add(read_table(spark, sf_dir, "documents"), TABLE_PARTS).drop("key")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base counts, rule-based quality posterior and filter decision."""
    return quality_rules.assess_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and edges at 0.9 Jaccard on 3-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_join(docs, shingle_words=3, threshold=0.9).components()


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return per-document statistics and a digest of what remains."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeats(read_table(spark, sf_dir, "documents"), length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's main content as plain text, with its length in characters."""
    pages = read_table(spark, sf_dir, "pages")
    n_chars = length("text").cast("long").alias("n_chars")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", n_chars)
    )
