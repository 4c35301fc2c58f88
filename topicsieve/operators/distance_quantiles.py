"""Approximate quantiles of the distances from each topic to all corpus entries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicsieve.operators.arrow_blocks import repeat_group_key, to_lists, to_matrix
from topicsieve.operators.block_join import Side, block_join
from topicsieve.operators.grouping import salt
from topicsieve.operators.neighbours import filter_valid_vectors
from topicsieve.operators.scoring import estimate, measure

QUANTILES_PER_MILLE = (5, 10, 50, 100, 250, 500)

_SUMMARY_SCHEMA = (
    "topic_id bigint, block_id bigint, distances array<double>, weights array<bigint>"
)


def _sample_positions(total: int, error: float) -> np.ndarray:
    """Return evenly spaced ranks from 1 to ``total``, with gaps of at most ``error * total``."""
    step = int(total * error) + 1
    return np.append(np.arange(step, total, step), total)


def _merge_and_sample_summaries(
    summaries: pa.Table, select_ranks
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge summaries; return the distances at the selected ranks, the ranks and the total count."""
    distances = summaries["distances"].combine_chunks().flatten().to_numpy()
    order = np.argsort(distances)
    cum_weights = np.cumsum(
        summaries["weights"].combine_chunks().flatten().to_numpy()[order]
    )
    ranks = select_ranks(int(cum_weights[-1]))
    return (
        distances[order[np.searchsorted(cum_weights, ranks)]],
        ranks,
        int(cum_weights[-1]),
    )


def distance_quantiles(
    topics: DataFrame,
    entries: DataFrame,
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each topic's distance quantiles, with a relative rank error of at most ``rank_error``.

    Each block is downsampled to a few thousand distances at evenly spaced ranks, each weighted by
    the number it represents. These summaries are merged in two stages, so the topic-entry cross
    join is never materialized and each task reads only a subset of the blocks. The error budget is
    split evenly between the two downsampling steps.
    """

    def summarize_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = to_matrix(queries["embedding"])
        targets = to_matrix(block["embedding"])
        ranks = _sample_positions(len(block), rank_error / 2)
        samples = np.empty((len(vectors), len(ranks)))
        for start, estimates, _ in estimate(vectors, targets, precision=np.float64):
            for row, order in enumerate(np.argsort(estimates, axis=1), start):
                samples[row] = measure(
                    vectors[row : row + 1], targets[order[ranks - 1]]
                )
        weights = np.broadcast_to(np.diff(ranks, prepend=0), samples.shape)
        return pa.table(
            {
                "topic_id": queries["topic_id"],
                "block_id": np.full(len(samples), block["entry_id"].to_numpy().min()),
                "distances": to_lists(samples),
                "weights": to_lists(weights),
            }
        )

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        samples, ranks, _ = _merge_and_sample_summaries(
            summaries, lambda n: _sample_positions(n, rank_error / 2)
        )
        return pa.table(
            repeat_group_key(summaries, ["topic_id", "block_id"])
            | {"distances": [samples], "weights": [np.diff(ranks, prepend=0)]}
        )

    def extract_quantiles(summaries: pa.Table) -> pa.Table:
        quantiles, _, total = _merge_and_sample_summaries(
            summaries, lambda n: [q * n // 1000 for q in per_mille]
        )
        return pa.table(
            repeat_group_key(summaries, ["topic_id"], len(quantiles))
            | {
                "per_mille": pa.array(per_mille, pa.int32()),
                "n_compared": [total] * len(quantiles),
                "distance": quantiles,
            }
        )

    queries = Side.measure(filter_valid_vectors(topics, "topic_id"))
    vectors = filter_valid_vectors(entries, "entry_id")
    summary_size = 2 / rank_error if rank_error else np.inf
    summaries = block_join(
        vectors,
        queries,
        ["vector_length"],
        summarize_block,
        _SUMMARY_SCHEMA,
        keeps=summary_size,
    )
    salted_groups = summaries.groupBy("topic_id", salt(summaries, col("block_id")))
    schema = "topic_id bigint, per_mille int, n_compared bigint, distance double"
    return (
        salted_groups.applyInArrow(merge_summaries, _SUMMARY_SCHEMA)
        .groupBy("topic_id")
        .applyInArrow(extract_quantiles, schema)
    )
