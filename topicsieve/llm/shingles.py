"""Word shingling, rarest-first prefix filtering and batched set intersection sizes."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicsieve.llm.batches import iter_text_slices, sum_dense_array, to_utf8_bytes
from topicsieve.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    sorted_unique,
    run_start_mask,
)
from topicsieve.operators.partitioning import spread

# Pads short texts to one full shingle. Invalid in UTF-8, so it cannot match a real word.
_PADDING_TOKEN = b" \xff"
# Number of distinct items processed per chunk when computing intersection sizes.
ITEMS_PER_STEP = 4096


class Shingles:
    """Hashed word shingles for a batch of texts, with ASCII letters lowercased."""

    def __init__(self, texts: Sequence[bytes], width: int):
        pad_counts = (
            -min(len(text.split(None, width)), width) % width for text in texts
        )
        self.words = TokenizedTexts(
            [text.lower() + _PADDING_TOKEN * n for text, n in zip(texts, pad_counts)]
        )
        self.first_words, self.hashes = self.words.windows(width)
        self.bounds = counts_to_offsets(np.maximum(self.words.counts - width + 1, 0))

    def sets(self, values: np.ndarray | None = None) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes, or per-shingle ``values`` if given."""
        values = self.hashes if values is None else values
        return [
            sorted_unique(values[start:end])
            for start, end in zip(self.bounds, self.bounds[1:])
        ]


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_buckets - 1)


@dataclass(frozen=True)
class RarityOrder:
    """Global rarest-first shingle ordering, estimated from hashed counts over the whole corpus.

    The ordering does not affect which pairs match, but a better one yields fewer candidates.
    Shingles are ranked by how far their bucket count exceeds the hash-collision noise floor, then
    by the frequency of their words.
    """

    width: int
    shingle_levels: np.ndarray
    word_levels: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, width: int, counter_bits: int) -> "RarityOrder":
        n_buckets = 2**counter_bits
        n_word_buckets = 2 ** (counter_bits - 2)

        def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            for texts in iter_text_slices(batch.column(0)):
                shingles = Shingles(texts, width)
                word_buckets = n_buckets + _hash_to_buckets(
                    shingles.words.hashes, n_word_buckets
                )
                np.add.at(
                    counters, _hash_to_buckets(shingles.hashes, n_buckets), np.uint32(1)
                )
                np.add.at(counters, word_buckets, np.uint32(1))

        texts_df = spread(docs.select(to_utf8_bytes("text").alias("text")))
        counters = sum_dense_array(
            texts_df, update_counters, (n_buckets + n_word_buckets,), np.uint32
        )
        shingle_counts = counters[:n_buckets]
        p16, median = np.quantile(shingle_counts, [0.16, 0.5]).tolist()
        shingle_counts -= max(1, median + 3 * (median - p16)) - 1
        np.log2(np.maximum(counters, 1, out=counters), out=counters)
        return cls(
            width,
            *np.split(np.ceil(counters, out=counters).astype(np.uint8), [n_buckets])
        )

    def prefixes(
        self, shingles: Shingles, sizes: list[int], threshold: Fraction
    ) -> list:
        """Return the ranks of each text's rarest shingles, for prefix filtering.

        Each prefix is long enough that any set meeting ``threshold`` shares one of its shingles.
        """
        word_levels = self.word_levels[
            _hash_to_buckets(shingles.words.hashes, len(self.word_levels))
        ]
        cum_levels = counts_to_offsets(word_levels)
        starts = shingles.first_words
        word_level_sums = np.minimum(
            cum_levels[starts + self.width] - cum_levels[starts], 255
        )
        shingle_levels = self.shingle_levels[
            _hash_to_buckets(shingles.hashes, len(self.shingle_levels))
        ]
        tie_break = (shingles.hashes >> np.uint64(15)).view(np.int64)
        ranks = (
            shingle_levels.astype(np.int64) << 57 | word_level_sums << 49 | tie_break
        )
        max_distance = 1 - threshold
        prefix_lengths = (
            size * max_distance.numerator // max_distance.denominator + 1
            for size in sizes
        )
        return [
            text_ranks[:length]
            for text_ranks, length in zip(shingles.sets(ranks), prefix_lengths)
        ]


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every left-right pair by multiplying incidence matrices."""
    items = np.concatenate([*left, *right])
    set_ids = np.repeat(
        np.arange(len(left) + len(right)),
        [len(item_set) for item_set in (*left, *right)],
    )
    order = np.argsort(items)
    set_ids = set_ids[order]
    item_ids = np.cumsum(run_start_mask(items[order])) - 1
    left_counts = np.bincount(item_ids, set_ids < len(left))
    on_both_sides = (left_counts > 0) & (left_counts < np.bincount(item_ids))
    is_shared = on_both_sides[item_ids]
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(on_both_sides) - 1)[item_ids[is_shared]]
    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(on_both_sides.sum())
    for start in range(0, n_columns, ITEMS_PER_STEP):
        end = min(start + ITEMS_PER_STEP, n_columns)
        chunk = slice(*np.searchsorted(columns, [start, end]))
        incidence = np.zeros((len(left) + len(right), end - start), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts
