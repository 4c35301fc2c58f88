"""Queries that embed texts, and that train and evaluate embedding models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicsieve.functions.qa import is_held_out
from topicsieve.models.configured import get_max_model_tasks, load_configured_model
from topicsieve.models.encoder import TextEncoder
from topicsieve.models.hashing import HashingModel
from topicsieve.operators import search
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.encoder_training import (
    build_question_pairs,
    build_title_pairs,
    train_encoder,
)
from topicsieve.plans.ingest_records import embed_records, write_reply_outcomes
from topicsieve.sources.scratch import new_scratch_path
from topicsieve.sources.tables import read_table


def embed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each record's retrieval text with the hashing model and return the stored vectors."""
    records = read_table(spark, sf_dir, "qa_records")
    return embed_records(records, Embedder(), new_scratch_path(spark, "vectors"))


def embed_queries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed all search texts and topic descriptions, with no minimum length check."""
    searches = read_table(spark, sf_dir, "search_requests").select(
        "request_id", "query_text"
    )
    topics = read_table(spark, sf_dir, "topics").select(
        lit("topic"), "topic_id", "topic_text"
    )
    texts = searches.distinct().select(lit("search"), "*").union(topics)
    embedded = Embedder().queries(texts.toDF("query_kind", "query_id", "text"), "text")
    return embedded.select("query_kind", "query_id", "status", "embedding")


def embed_reply_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce raw service replies to one outcome per record; store vectors and errors separately."""
    records = read_table(spark, sf_dir, "qa_records")
    replies = read_table(spark, sf_dir, "embedding_replies")
    return write_reply_outcomes(
        records, replies, new_scratch_path(spark, "reply-outcomes")
    )


def embed_with_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each record with a neural model, using a 30-second timeout and up to three attempts.

    The model and its concurrency limit come from ``spark.topicsieve.model.*``. If no model is
    configured, a ``TextEncoder`` is trained on the records first.
    """
    records = read_table(spark, sf_dir, "qa_records")
    model = load_configured_model(spark) or train_encoder(build_question_pairs(records))
    embedder = Embedder(
        model, timeout=30.0, attempts=3, max_tasks=get_max_model_tasks(spark)
    )
    vectors = embed_records(records, embedder, new_scratch_path(spark, "vectors"))
    return vectors.withColumn("model_name", lit(model.name))


def train_text_embedder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save an encoder, then compare it with the hashing model on held-out retrieval."""
    records = read_table(spark, sf_dir, "qa_records")
    training_pairs = build_question_pairs(
        records.filter(~is_held_out("doc_id"))
    ).unionByName(build_title_pairs(read_table(spark, sf_dir, "article_files")))
    model_path = new_scratch_path(spark, "text-encoder")
    train_encoder(training_pairs).save(spark, model_path)
    held_out = records.filter(is_held_out("doc_id"))
    models = {
        "trained": TextEncoder.load(spark, model_path),
        "stand_in": HashingModel(),
    }
    scores = [
        search.evaluate_self_retrieval(held_out, Embedder(model)).select(
            lit(label).alias("model"), "*"
        )
        for label, model in models.items()
    ]
    return reduce(DataFrame.unionByName, scores)


def question_self_retrieval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often the hashing model ranks a question's own passage in the top five."""
    return search.evaluate_self_retrieval(
        read_table(spark, sf_dir, "qa_records"), Embedder()
    )
