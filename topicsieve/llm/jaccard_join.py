"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros et al., 2012).

1. Identical shingle sets are deduplicated, and sets with the same size and prefix are grouped.
2. Two groups are candidates if their prefixes share a shingle at positions that allow enough
   overlap. Candidate pairs can be very numerous, so they are never materialized. Instead, each
   group is assigned to a block (``home``) keyed by its most frequent prefix shingle, and is
   compared against the blocks that contain its candidates (``host``).
3. Both sides of each block pair are split into tiles of bounded size. A task takes a pair of tiles,
   filters their group pairs, expands those to their member sets and computes exact overlaps. It
   returns a spanning forest and link counts instead of the full edge list.

Shingles are compared by 64-bit fingerprint. A text shorter than the shingle width forms a single
shingle. Null and blank texts have no shingles and match nothing. Duplicate rows match each other,
and a null ``doc_id`` sorts last. Only ``doc_id`` and ``text`` are read, and empty input gives empty
output.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from topicsieve.llm.batches import (
    to_list_array,
    share,
    iter_text_slices,
    to_utf8_bytes,
    rebatch_by_key,
    with_text_fields,
)
from topicsieve.llm.components import connected_components
from topicsieve.llm.shingles import RarityOrder, Shingles, compute_intersection_sizes
from topicsieve.llm.tables import (
    KEY_TYPE,
    document_key,
    salted_join,
    filter_documents_by_key,
    stage,
    stage_with_cleanup,
)

# Fixed overhead added to each set's shingle count when sizing tiles, to also bound sets per tile.
SET_WEIGHT = 256
_TILE_PAIR_COLUMNS = ("low_home", "low_tile", "high_home", "high_tile")


@dataclass(frozen=True)
class JaccardJoinResult:
    """The join result. ``sets`` has one row per distinct shingle set, with its ``root``."""

    docs: DataFrame
    signatures: DataFrame
    sets: DataFrame

    def components(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` (lowest reachable id) and ``n_links`` per row."""
        signatures_df = self.signatures.select("key", "size", "digest", "row_no")
        set_components_df = self.sets.select("digest", "root", "n_links")
        non_blank_df = salted_join(
            signatures_df.filter("size > 0"), set_components_df, "digest", "row_no"
        )
        blank_df = signatures_df.filter("size = 0").withColumns(
            {"root": col("key"), "n_links": lit(0)}
        )
        return non_blank_df.unionByName(blank_df).select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            col("root.doc_id").alias("component_id"),
            "n_links",
        )

    def representatives(self) -> DataFrame:
        """Return the original row with the lowest ``doc_id`` in each component."""
        root_keys_df = self.sets.filter("key = root").select("key")
        blank_keys_df = self.signatures.filter("size = 0").select("key")
        return filter_documents_by_key(self.docs, root_keys_df.union(blank_keys_df))


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 2**18,
    counter_bits: int = 22,
) -> JaccardJoinResult:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``tile_weight`` bounds memory use per task, and ``counter_bits`` sets the size of the broadcast
    frequency table. Neither affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**4)
    rarity_order = RarityOrder.count(docs, shingle_words, counter_bits)
    signatures_df = stage(
        _compute_signatures(docs, rarity_order, exact_threshold), "signatures"
    )
    by_digest = signatures_df.filter("size > 0").groupBy("digest", "size")
    sets_df = by_digest.agg(
        F.min("key").alias("key"),
        first("prefix").alias("prefix"),
        count("*").alias("copies"),
    )
    sets_df = stage(sets_df.withColumn("group", _group_label()), "shingle-sets")

    spark = docs.sparkSession
    candidates_df = stage_with_cleanup(
        spark, lambda: _find_candidate_sets(sets_df, exact_threshold), "guests"
    )
    verify_fn = partial(_verify_candidates, shingle_words, exact_threshold)
    verified_df = stage_with_cleanup(
        spark,
        lambda: _verify_tile_pairs(
            docs, sets_df, candidates_df, tile_weight, verify_fn
        ),
        "links",
    )

    roots_df = connected_components(
        verified_df.select("key", "lowest")
    ).withColumnRenamed("node", "key")
    link_counts_df = verified_df.groupBy("key").agg(F.sum("links").alias("links"))
    components_df = sets_df.join(roots_df, "key", "left").join(
        link_counts_df, "key", "left"
    )
    components_df = components_df.select(
        "digest",
        "key",
        coalesce("root", "key").alias("root"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    return JaccardJoinResult(docs, signatures_df, components_df)


def _compute_signatures(
    docs: DataFrame, rarity_order: RarityOrder, threshold: Fraction
) -> DataFrame:
    broadcast_order = share(docs.sparkSession, rarity_order)

    def compute_batch_signatures(texts: list[bytes]) -> dict:
        shingles = Shingles(texts, broadcast_order.value.width)
        sets = shingles.sets()
        sizes = [len(shingle_set) for shingle_set in sets]
        prefixes = broadcast_order.value.prefixes(shingles, sizes, threshold)
        return {
            "size": sizes,
            "digest": [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in sets
            ],
            "prefix": to_list_array(
                np.concatenate(prefixes), [len(prefix) for prefix in prefixes]
            ),
        }

    df = docs.select(document_key().alias("key"), "text")
    df = with_text_fields(
        df,
        "text",
        compute_batch_signatures,
        "size long, digest binary, prefix array<long>",
    )
    return df.drop("text").withColumn("row_no", monotonically_increasing_id())


def _group_label() -> Column:
    """Hash size and prefix into a group id. Collisions only cause extra candidate comparisons."""
    return xxhash64("size", "prefix")


def _find_candidate_sets(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with its group's block (``home``) and each block with candidates (``host``)."""
    groups_df = sets_df.groupBy("size", "prefix").agg(count("*").alias("members"))
    postings_df = stage(groups_df, "prefix-groups").select(
        _group_label().alias("group"), "size", "members", "prefix"
    )
    postings_df = postings_df.select(
        "*", posexplode("prefix").alias("place", "shingle")
    )
    # Positional filter: if two sets first match at this position, only the remaining shingles can
    # overlap. That bounds the size of a matching set, and at position 0 it is the length filter.
    remaining = col("size") - col("place")
    numerator = threshold.numerator
    max_match_size = call_function(
        "div", remaining * (numerator + threshold.denominator), lit(numerator)
    ) - col("size")
    postings_df = postings_df.select(
        "shingle", "group", "members", "size", max_match_size.alias("reach")
    )

    def aggregate_postings(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum("members").alias("holders"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )

    size_filter = "least_size <= reach AND size <= most_reach"
    shared_shingles_df = aggregate_postings(postings_df, "shingle").filter(
        "holders > 1 AND least_size <= most_reach"
    )
    filtered_df = postings_df.join(
        stage(shared_shingles_df, "shared-shingles"), "shingle"
    ).filter(size_filter)
    filtered_df = stage(filtered_df.drop("least_size", "most_reach"), "shared-postings")
    group_blocks_df = filtered_df.groupBy("group").agg(
        F.max(struct("holders", "shingle")).shingle.alias("home")
    )
    block_postings_df = stage(
        filtered_df.drop("holders").join(group_blocks_df, "group"), "housed-postings"
    )
    block_stats_df = stage(
        aggregate_postings(block_postings_df, "shingle", "home").withColumnRenamed(
            "home", "host"
        ),
        "hosts",
    )
    return (
        block_postings_df.join(block_stats_df, "shingle")
        .filter(f"{size_filter} AND (host != home OR holders > 1)")
        .select("group", "home", "host")
        .distinct()
        .join(sets_df.select("group", "key", "size"), "group")
    )


def _verify_tile_pairs(
    docs: DataFrame,
    sets_df: DataFrame,
    candidates_df: DataFrame,
    tile_weight: int,
    verify_fn: Callable,
) -> DataFrame:
    """Join the candidates to their texts and apply ``verify_fn`` to each tile pair."""
    assignments_df = _assign_tile_pairs(candidates_df, tile_weight).join(
        sets_df.select("key", "prefix", "copies"), "key"
    )
    texts_df = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    assigned_texts_df = stage(
        texts_df.dropDuplicates(["key"]).join(stage(assignments_df, "seats"), "key"),
        "seated-texts",
    )
    partitioned_df = assigned_texts_df.repartition(
        *_TILE_PAIR_COLUMNS
    ).sortWithinPartitions(*_TILE_PAIR_COLUMNS, "key")
    return partitioned_df.mapInArrow(
        verify_fn, f"key {KEY_TYPE}, lowest {KEY_TYPE}, links long"
    )


def _assign_tile_pairs(candidates_df: DataFrame, tile_weight: int) -> DataFrame:
    """Replicate each candidate to every pairing of its own tile with a tile of the other block."""
    num_tiles = ceil(F.sum(col("size") + SET_WEIGHT) / tile_weight).alias("tiles")
    tile_counts_df = candidates_df.groupBy("home", "host").agg(num_tiles)
    tile_counts_df = tile_counts_df.join(
        tile_counts_df.toDF("host", "home", "host_tiles"), ["home", "host"]
    )
    replicated_df = candidates_df.join(
        stage(tile_counts_df, "meeting-sides"), ["home", "host"]
    ).withColumn("host_tile", explode(sequence(lit(0), col("host_tiles") - 1)))
    own_tile = struct("home", pmod(xxhash64("key"), "tiles").alias("tile"))
    other_tile = struct(col("host").alias("home"), col("host_tile").alias("tile"))
    low = least(own_tile, other_tile)
    high = greatest(own_tile, other_tile)
    assignments_df = replicated_df.select(
        low.home,
        low.tile,
        high.home,
        high.tile,
        own_tile == low,
        own_tile == high,
        "key",
    )
    return assignments_df.toDF(*_TILE_PAIR_COLUMNS, "is_low", "is_high", "key")


def _verify_candidates(
    shingle_words: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched set's lowest reachable key and link count within each tile pair."""
    for batch, offsets in rebatch_by_key(batches, _TILE_PAIR_COLUMNS):
        shingle_batches = (
            Shingles(texts, shingle_words) for texts in iter_text_slices(batch["text"])
        )
        sets = [
            shingle_set
            for shingles in shingle_batches
            for shingle_set in shingles.sets()
        ]
        prefixes, copies, is_low, is_high = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("prefix", "copies", "is_low", "is_high")
        )
        labels = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for pair_rows in map(np.arange, offsets, offsets[1:]):
            low = pair_rows[is_low[pair_rows]]
            high = pair_rows[is_high[pair_rows]]
            if len(low) and len(high) and len(pair_rows) > 1:
                src, dst = _links(low, high, sets, prefixes, threshold)
                # A tile paired with itself yields every link twice, plus a self-match for each set.
                dedup_mask = (src < dst) | ~is_high[src]
                src, dst = src[dedup_mask], dst[dedup_mask]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                _merge_components(
                    labels[pair_rows[0] : pair_rows[-1] + 1],
                    src - pair_rows[0],
                    dst - pair_rows[0],
                )
        columns = {
            "key": batch["key"],
            "lowest": batch["key"].take(labels),
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _links(
    low: np.ndarray,
    high: np.ndarray,
    sets: list,
    prefixes: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Find matching pairs between two tiles by filtering group pairs, then verifying members."""

    def group_by_size_and_prefix(
        tile: np.ndarray,
    ) -> tuple[np.ndarray, list, np.ndarray]:
        id_by_key: dict[tuple, int] = {}
        group_ids = [
            id_by_key.setdefault((len(sets[n]), bytes(prefixes[n])), len(id_by_key))
            for n in tile
        ]
        sizes, packed_prefixes = zip(*id_by_key)
        return (
            np.array(sizes),
            [np.frombuffer(prefix, np.int64) for prefix in packed_prefixes],
            np.array(group_ids),
        )

    def meets_threshold(
        overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        union = np.add.outer(sizes, other_sizes) - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    low_sizes, low_prefixes, low_group_ids = group_by_size_and_prefix(low)
    high_sizes, high_prefixes, high_group_ids = group_by_size_and_prefix(high)
    candidate_mask = meets_threshold(
        np.minimum.outer(low_sizes, high_sizes), low_sizes, high_sizes
    )
    candidate_mask &= compute_intersection_sizes(low_prefixes, high_prefixes) > 0
    low_mask = candidate_mask.any(1)[low_group_ids]
    high_mask = candidate_mask.any(0)[high_group_ids]
    low, high = low[low_mask], high[high_mask]
    if not len(low):
        return low, high
    overlap = compute_intersection_sizes(
        [sets[n] for n in low], [sets[n] for n in high]
    )
    is_match = meets_threshold(
        overlap,
        low_sizes[low_group_ids[low_mask]],
        high_sizes[high_group_ids[high_mask]],
    )
    low_idx, high_idx = np.nonzero(is_match)
    return low[low_idx], high[high_idx]


def _merge_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Relabel each connected component in place with the label of its lowest-indexed node."""
    root = np.arange(len(labels))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    labels[:] = labels[root]
