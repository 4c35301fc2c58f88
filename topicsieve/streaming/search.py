"""Streaming jobs that answer search requests and incrementally update topic selections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from topicsieve.operators.search import (
    DEFAULT_TOP_K,
    build_search_responses,
    partition_entries,
)
from topicsieve.operators.topic_selection import DATASET_SIZE
from topicsieve.plans.selection_table import SelectionTable
from topicsieve.sources.scratch import materialize
from topicsieve.sources.table_set import TableSet
from topicsieve.streaming.running import for_each_batch, unseen

_REPLY_SCHEMA = (
    "request_id bigint, status string, doc_ids array<string>, doc_texts array<string>, "
    "distances array<double>"
)


def read_replies(spark: SparkSession, output_dir: str) -> DataFrame:
    return TableSet(spark, output_dir).read("replies", _REPLY_SCHEMA)


def reply_to_requests(
    requests_df: DataFrame,
    entries_df: DataFrame,
    output_dir: str,
    k: int = DEFAULT_TOP_K,
) -> DataStreamWriter:
    """Append exactly one reply per request to the table read by ``read_replies``.

    Entries are partitioned into cells once, so each micro-batch scans only cells that may match.
    """
    partitioned_entries = partition_entries(entries_df)

    def reply_to_batch(batch_df: DataFrame, _: int) -> None:
        tables = TableSet(batch_df.sparkSession, output_dir)
        new_requests_df = unseen(
            batch_df, tables.read("replies", _REPLY_SCHEMA), "request_id"
        )
        replies_df = build_search_responses(
            materialize(new_requests_df, "requests"), entries_df, k, partitioned_entries
        )
        staged_dir = tables.stage("replies", replies_df)
        tables.commit(
            replace={"replies": tables.extended("replies", staged_dir, _REPLY_SCHEMA)}
        )

    return for_each_batch(requests_df, reply_to_batch)


def select_for_topics(
    entries_df: DataFrame, topics_df: DataFrame, output_dir: str, k: int = DATASET_SIZE
) -> DataStreamWriter:
    """Keep the ``SelectionTable`` at ``output_dir`` up to date with all entries seen so far."""

    def update_selections(batch_df: DataFrame, _: int) -> None:
        SelectionTable(batch_df.sparkSession, output_dir, k).update(topics_df, batch_df)

    return for_each_batch(entries_df, update_selections)
