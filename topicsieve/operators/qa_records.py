"""Deduplicate ingested QA records and join them with logged embedding service replies."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from topicsieve.functions.qa import retrieval_text
from topicsieve.functions.replies import MAX_ATTEMPTS, reply_vector
from topicsieve.functions.text import is_embeddable
from topicsieve.operators.grouping import last_per_key
from topicsieve.operators.partitioning import spread
from topicsieve.schemas import DELIVERY_ORDER, DOCUMENT_KEY


def deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id``; rows with the same ID are identical."""
    return records.dropDuplicates(["record_id"])


def last_versions(
    records: DataFrame, *columns: Column | str, **aggregations: Column
) -> DataFrame:
    """Return the latest version of each document, with ``columns`` and ``aggregations``."""
    versions = records.select(*DOCUMENT_KEY, *DELIVERY_ORDER, *columns)
    return last_per_key(versions, DOCUMENT_KEY, DELIVERY_ORDER, **aggregations)


def summarize_replies(replies: DataFrame) -> DataFrame:
    """Return each record's first valid ``attempt`` and ``embedding``, and ``n_bad_replies``."""
    eligible_replies = spread(replies.filter(col("attempt").between(1, MAX_ATTEMPTS)))
    is_valid = col("embedding").isNotNull()
    first_valid_reply = min_by(
        struct("attempt", "embedding"), when(is_valid, struct("attempt", "reply_id"))
    )
    return (
        eligible_replies.withColumn("embedding", reply_vector())
        .groupBy("record_id")
        .agg(
            first_valid_reply.alias("first_good"),
            count_distinct(when(~is_valid, col("reply_id"))).alias("n_bad_replies"),
        )
        .select(
            "record_id", "first_good.attempt", "n_bad_replies", "first_good.embedding"
        )
    )


def reply_outcomes(records: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the embedding status of each record: 'embedded', 'failed' or 'not_called'."""
    status = (
        when(col("embedding").isNotNull(), "embedded")
        .when(col("n_bad_replies") > 0, "failed")
        .otherwise("not_called")
    )
    return (
        deliveries(records.select("record_id"))
        .join(summarize_replies(replies), "record_id", "left")
        .fillna({"n_bad_replies": 0})
        .select(
            "record_id", status.alias("status"), "attempt", "n_bad_replies", "embedding"
        )
    )


def _with_logged_vectors(
    documents: DataFrame, replies: DataFrame, embeddable: Column
) -> DataFrame:
    vectors = summarize_replies(replies).select("record_id", "embedding")
    status = (
        when(~embeddable, "too_short")
        .when(col("embedding").isNull(), "failed")
        .otherwise("embedded")
    )
    return documents.join(vectors, "record_id", "left").withColumns(
        {"status": status, "embedding": when(embeddable, col("embedding"))}
    )


@dataclass(frozen=True)
class ReplyLog:
    """A substitute for ``Embedder`` that looks up embeddings in the service's reply log."""

    replies: DataFrame
    model_name: str = "embedding-service"

    def documents(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding`` and ``status`` like ``Embedder.documents``, joined on ``record_id``."""
        return _with_logged_vectors(df, self.replies, is_embeddable(text_col))


def count_ingest_outcomes(records: DataFrame, replies: DataFrame) -> DataFrame:
    """Count the rows of an ingest run by outcome for each collection, and append a total row."""
    documents = last_versions(
        records,
        is_embeddable(retrieval_text()).alias("embeddable"),
        n_rows=F.count("*"),
        n_versions=count_distinct("record_id"),
    )
    status = col("status")
    counts = {
        "n_read": F.sum("n_rows"),
        "n_repeated": F.sum(col("n_rows") - col("n_versions")),
        "n_replaced": F.sum(col("n_versions") - 1),
        "n_too_short": count_if(status == "too_short"),
        "n_failed": count_if(status == "failed"),
        "n_written": count_if(status == "embedded"),
    }
    by_collection = (
        _with_logged_vectors(documents, replies, col("embeddable"))
        .groupBy("collection_name")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    total = by_collection.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in counts]
    )
    return by_collection.unionByName(total, allowMissingColumns=True)
