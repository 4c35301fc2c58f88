"""Random assignment of exact per-source quotas to shards, without permuting individual draws.

Each tree node holds a range of shards and, per source, a run of consecutively numbered draws. It
assigns a multivariate hypergeometric sample of the runs to its left child and the remainder to its
right child (Sanders et al., "Efficient parallel random sampling", 2018). The implementation uses
only Column expressions and hash-based randomness, so task retries produce the same assignment.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Above this many sources, they are split across several trees so that a node always fits in a row.
SOURCES_PER_TREE = 1024
LEVELS_PER_SHUFFLE = 8
# Tail cutoff in standard deviations. Probabilities beyond it are negligible at double precision.
REACH = 10


def _random_uniform(*seeds: Column) -> Column:
    return shiftrightunsigned(xxhash64(*seeds), 11) / 2.0**53


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many ``successes`` occur in ``draws`` from ``total`` items without replacement.

    Uses single-pass weighted reservoir sampling over the possible values, computing each value's
    probability from the previous one by recurrence.
    """
    mean = draws * (successes / total)
    margin = REACH * (sqrt(mean * (1 - successes / total) * (1 - draws / total)) + 2)
    lower_bound = greatest(lit(0), draws + successes - total, floor(mean - margin))
    upper_bound = least(successes, draws, ceil(mean + margin))

    def make_state(weight: Column, cum_weight: Column, sample: Column) -> Column:
        return struct(
            weight.alias("weight"), cum_weight.alias("seen"), sample.alias("pick")
        )

    def update_reservoir(acc: Column, value: Column) -> Column:
        cum_weight = acc.seen + acc.weight
        pmf_ratio = (successes - value) / (value + 1) * (draws - value)
        pmf_ratio /= total - successes - draws + value + 1
        is_selected = _random_uniform(seed, value) * cum_weight < acc.weight
        return make_state(
            acc.weight * pmf_ratio,
            cum_weight,
            when(is_selected, value).otherwise(acc.pick),
        )

    initial_state = make_state(lit(1.0), lit(0.0), lower_bound)
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    ).pick


def _sample_left_counts(seed: int) -> Column:
    """Sample each run's count for the left child, using sequential conditional draws."""
    total = aggregate("runs.count", lit(0).cast("long"), lambda acc, count: acc + count)
    n_shards = col("n_shards")
    left_capacity = call_function("div", total * shiftright(n_shards, 1), n_shards)

    def make_state(
        remaining_items: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            remaining_items.alias("total"),
            remaining_draws.alias("draws"),
            counts.alias("counts"),
        )

    def sample_run(acc: Column, run: Column) -> Column:
        run_seed = xxhash64(lit(seed), "first_shard", "n_shards", run.source)
        count = sample_hypergeometric(acc.total, run["count"], acc.draws, run_seed)
        return transform(
            array(count),
            lambda n: make_state(
                acc.total - run["count"], acc.draws - n, array_append(acc.counts, n)
            ),
        )[0]

    return aggregate(
        "runs",
        make_state(total, left_capacity, array().cast("array<long>")),
        sample_run,
    ).counts


def _make_run(source: Column, first_draw: Column, count: Column) -> Column:
    return struct(
        source.alias("source"), first_draw.alias("first"), count.alias("count")
    )


def _split_node() -> Column:
    def make_node(first_shard: Column, n_shards: Column, runs: Column) -> Column:
        return struct(
            first_shard.alias("first_shard"),
            n_shards.alias("n_shards"),
            F.filter(runs, lambda run: run["count"] > 0).alias("runs"),
        )

    first_shard = col("first_shard")
    n_shards = col("n_shards")
    n_left = shiftright(n_shards, 1)
    left_runs = zip_with(
        "runs", "left", lambda run, n: _make_run(run.source, run.first, n)
    )
    right_runs = zip_with(
        "runs",
        "left",
        lambda run, n: _make_run(run.source, run.first + n, run["count"] - n),
    )
    return array(
        make_node(first_shard, n_left, left_runs),
        make_node(first_shard + n_left, n_shards - n_left, right_runs),
    )


def assign_draws_to_shards(
    quotas: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign each draw from 0 to ``quota`` - 1 of every ``source`` to exactly one ``shard``.

    Returns ``source``, ``draw`` and ``shard``. Within a tree, shard sizes differ by at most one.
    """
    tree_id = pmod(
        xxhash64("source"), lit(max(1, math.ceil(n_sources / SOURCES_PER_TREE)))
    )
    zero = lit(0).cast("long")
    runs = sort_array(collect_list(_make_run(col("source"), zero, col("quota"))))
    nodes = (
        quotas.filter("quota > 0")
        .groupBy(tree_id.alias("tree"))
        .agg(runs.alias("runs"))
        .withColumns({"first_shard": zero, "n_shards": lit(n_shards).cast("long")})
    )
    left_counts = _sample_left_counts(seed)
    children = _split_node()
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("left", left_counts).select("tree", inline(children))
        nodes = nodes.filter(size("runs") > 0)
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("tree", "first_shard")
    # Offset shard ids by tree so that the remainders of different trees don't skew the same shards.
    shard = pmod(col("first_shard") + col("tree"), lit(n_shards)).cast("int")
    draws = sequence("first", col("first") + col("count") - 1)
    leaves = nodes.select(shard.alias("shard"), inline("runs"))
    return leaves.select("source", explode(draws).alias("draw"), "shard")
