"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source's documents are hashed into blocks of roughly equal size. Blocks are sampled in a new
permutation each epoch until the source reaches its target, which gives it an exact block quota.
A splitting tree distributes the quotas across shards, and rows are shuffled within each shard.
Documents are never split, so a source deviates from its target by at most half a document.

A null text has no words, and a null source is treated as a regular source. Sources with no words or
no positive weight are excluded. Rows with the same id and text count as one document and are
sampled together; different texts with the same ``doc_id``, including null, are sampled separately.
Output rows keep all input columns, regardless of name, and an empty input gives an empty mix. The
mix is deterministic for a given seed, regardless of input partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from topicsieve.llm.splitting_tree import assign_draws_to_shards
from topicsieve.llm.tables import stage
from topicsieve.llm.words import WORD_PATTERN
from topicsieve.operators.grouping import number_rows
from topicsieve.operators.partitioning import spread

_NO_CUTOFF = 2**63 - 1
# A source's draws are numbered in parallel, in ranges of about this many blocks.
BLOCKS_PER_RANGE = 2048


def _source_key() -> Column:
    """Encode the source as a non-null string join key, so equi-joins keep the null source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _random_sort_key(seed: int) -> Column:
    """Return the seeded hash that determines a document's block and its order within it."""
    return xxhash64(lit(seed), "doc_id", "text")


def _assign_blocks(keyed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    return keyed_docs.join(sources, "source").withColumn(
        "block", pmod("ticket", "n_blocks")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, null last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    numbered = number_rows(sources, [], ["is_null", "source"], "number")
    weight = lit([float(weight) for weight in cycle])[(col("number") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``draws`` has one row per assignment of a block to a shard."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame
    n_shards: int
    seed: int

    def documents(self) -> DataFrame:
        """Return the mixed rows, including repeats. Partition n holds shard n in shuffled order."""
        keyed_docs = self.docs.select(
            struct("*").alias("row"),
            _source_key().alias("source"),
            _random_sort_key(self.seed).alias("ticket"),
        )
        sampled = _assign_blocks(keyed_docs, self.sources).join(
            self.draws, ["source", "block"]
        )
        return (
            sampled.filter(col("ticket") <= col("last_ticket"))
            .repartitionById(self.n_shards, "shard")
            .sortWithinPartitions(xxhash64("ticket", "epoch"))
            .select("row.*")
        )

    def report(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target`` and the words ``taken`` for each input row.

        ``shards`` lists the shard of each sampled copy of the row.
        """
        draw_list = collect_list(struct("shard", "last_ticket")).alias("uses")
        block_draws = self.draws.groupBy("source", "block").agg(draw_list)
        rows = _assign_blocks(self.sizes, self.sources).join(
            block_draws, ["source", "block"], "left"
        )
        matching_draws = F.filter(
            "uses", lambda draw: col("ticket") <= draw.last_ticket
        )
        rows = rows.withColumn(
            "shards", coalesce(sort_array(matching_draws.shard), array())
        )
        sampled_words = (col("size") * F.size("shards")).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_words, "shards"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2**14,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count from ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the other
    sources by weight. Planning scans the texts once and never shuffles them.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = spread(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        _source_key().alias("source"),
        _random_sort_key(seed).alias("ticket"),
        size.alias("size"),
    )
    sizes = stage(sizes, "sizes")
    # Count each empty text as one word so that the row count of a block is also bounded.
    n_blocks = ceil(F.sum(greatest("size", lit(1))) / block_words).alias("n_blocks")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), n_blocks)
    weights = weights.groupBy(_source_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    weighted_sources = stage(totals.join(weights, "source", "left"), "sources")
    sources = _with_targets(weighted_sources, share, max_epochs)

    doc_blocks = _assign_blocks(sizes, sources.select("source", "n_blocks"))
    draws = stage(_sample_blocks(doc_blocks, sources, seed), "block-draws")
    quotas = draws.groupBy("source").agg(count("*").alias("quota"))
    n_sources, n_draws = quotas.agg(count("*"), F.sum("quota")).first()
    n_shards = max(1, math.ceil((n_draws or 0) / shard_blocks))
    sharded_draws = (
        draws.join(
            assign_draws_to_shards(quotas, n_sources, n_shards, seed),
            ["source", "draw"],
        )
        .join(_compute_block_cutoffs(doc_blocks, draws), ["source", "draw"], "left")
        .withColumn(
            "last_ticket",
            when(col("words") <= col("room"), _NO_CUTOFF).otherwise(col("last_ticket")),
        )
        .select("source", "block", "epoch", "shard", "last_ticket")
    )
    return MixPlan(
        docs, sizes, sources, stage(sharded_draws, "dealt-blocks"), n_shards, seed
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add word targets by water-filling, until the budget is spent or every source is capped."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget, uncapped_weight = sources.agg(
            share * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight


def _sample_blocks(doc_blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Sample each source's blocks up to its target, numbering them in order as ``draw``.

    ``room`` is the number of words still needed to reach the target before the block is added.
    """
    blocks = doc_blocks.groupBy("source", "block").agg(F.sum("size").alias("words"))
    last_epoch = (ceil(try_divide("target", "source_size")) - 1).cast("int")
    sort_key = (
        shiftrightunsigned(xxhash64(lit(seed), "source", "epoch", "block"), 11)
        / 2.0**53
    )
    epoch_blocks = (
        blocks.join(sources.filter("target > 0"), "source")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", sort_key)
        .withColumn("stretch", floor(col("turn") * col("n_blocks") / BLOCKS_PER_RANGE))
    )
    epoch_blocks = stage(epoch_blocks, "block-turns")

    def exclusive_cumsum(column: str, window: Window) -> Column:
        return F.sum(column).over(window) - col(column)

    range_keys = ["source", "epoch", "stretch"]
    source_window = Window.partitionBy("source").orderBy("epoch", "stretch")
    range_window = Window.partitionBy(*range_keys).orderBy("turn", "block")
    range_offsets = epoch_blocks.groupBy(*range_keys).agg(
        F.sum("words").alias("words"), count("*").alias("n")
    )
    range_offsets = range_offsets.select(
        *range_keys,
        exclusive_cumsum("words", source_window).alias("first_word"),
        exclusive_cumsum("n", source_window).alias("first_draw"),
    )
    draw_index = col("first_draw") + row_number().over(range_window) - 1
    remaining_words = (
        col("target") - col("first_word") - exclusive_cumsum("words", range_window)
    )
    return (
        epoch_blocks.join(range_offsets, range_keys)
        .select(
            "source",
            "block",
            "epoch",
            "words",
            draw_index.alias("draw"),
            remaining_words.alias("room"),
        )
        .filter("room > 0")
    )


def _compute_block_cutoffs(doc_blocks: DataFrame, draws: DataFrame) -> DataFrame:
    """Find the last sort key to include from the one block per source that exceeds its target."""
    partial_draws = draws.filter(col("words") > col("room"))
    candidates = doc_blocks.join(partial_draws, ["source", "block"])
    candidates = candidates.groupBy("source", "draw", "room", "ticket").agg(
        F.sum("size").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source", "draw").orderBy("ticket")
    )
    within_target = candidates.withColumn(
        "middle", running_total - col("size") / 2
    ).filter("middle <= room")
    return within_target.groupBy("source", "draw").agg(
        F.max("ticket").alias("last_ticket")
    )
