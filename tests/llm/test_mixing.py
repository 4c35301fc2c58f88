import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from topicsieve.llm import mixing, queries
from topicsieve.llm.splitting_tree import assign_draws_to_shards, sample_hypergeometric

from ..helpers import make_df, read_parquet_rows
from .brute_force import split_words
from .made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    collect_sorted_tuples,
)


def compute_expected_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source
                for source, allocation in allocations.items()
                if allocation > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | allocations
        for source in over_cap:
            capped_targets[source], _ = 2 * source_sizes[source], weights.pop(source)


def assert_valid_report(report_df, docs: list[tuple]) -> None:
    actual = collect_sorted_tuples(
        report_df, "doc_id", "size", "source_size", "target", "taken"
    )
    assert [row[:2] for row in actual] == [
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    ]
    rows_by_source = defaultdict(list)
    for (_, _, source), row in zip(docs, actual):
        rows_by_source[source].append(row[1:])
    targets = compute_expected_targets(
        {
            source: sum(r[0] for r in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        size, source_size, target, taken = np.array(source_rows).T
        assert set(source_size) == {size.sum()} and target == pytest.approx(
            targets[source]
        )
        assert ((taken == 0) | (taken == size) | (taken == 2 * size)).all()
        assert abs(taken.sum() - targets[source]) <= size.max() / 2 + 1e-6


def test_query_meets_source_targets(spark, sf_dir):
    docs = sorted(
        (d["doc_id"], d["text"], d["source"])
        for d in read_parquet_rows(sf_dir, "documents")
    )
    assert_valid_report(queries.source_mix(spark, sf_dir), docs)


def test_edge_case_rows(spark):
    sources = ["", "blank", "blank", "blank", "é", "\U0001f642", "\uffff", *[None] * 6]
    docs = [
        (*doc, source) for doc, source in zip(EDGE_CASE_DOCUMENTS, sources, strict=True)
    ]
    docs_df = documents(spark, docs, "ticket", "block", "shard")
    mix = queries.plan_standard_mix(docs_df)
    assert_valid_report(mix.report(), docs)
    assert mix.documents().columns == docs_df.columns


def test_shards_match_report_and_are_shuffled_deterministically(spark):
    docs_df = documents(
        spark, [(n, generate_prose(5 + n % 11, n), "aabc"[n % 4]) for n in range(2400)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 3.0), ("c", None)], ["source", "weight"]
    )
    runs = []
    for input_df in docs_df.coalesce(1), docs_df.repartition(5):
        mix = mixing.plan_mix(
            input_df, weights_df, share=0.6, block_words=30, shard_blocks=96
        )
        runs.append(
            mix.documents().select("doc_id", spark_partition_id(), "source").collect()
        )
    assert runs[0] == runs[1]
    report_rows = collect_sorted_tuples(mix.report(), "doc_id", "shards")
    reported_assignments = [
        (doc_id, shard) for doc_id, shards in report_rows for shard in shards
    ]
    assert sorted(row[:2] for row in runs[0]) == reported_assignments
    assert mix.n_shards >= 4 and {row.source for row in runs[0]} == {"a", "b"}
    for shard in range(mix.n_shards):
        is_source_b = np.array(
            [row.source == "b" for row in runs[0] if row[1] == shard]
        )
        assert 0.5 < is_source_b.mean() < 0.95 and np.diff(is_source_b).sum() > 5


def test_empty_input(spark):
    mix = queries.plan_standard_mix(documents(spark, []))
    assert mix.report().isEmpty() and mix.documents().isEmpty()


def sample(
    spark, distribution_params: tuple[int, int, int], n_samples: int
) -> np.ndarray:
    sample_col = sample_hypergeometric(
        *(lit(param).cast("long") for param in distribution_params), col("id")
    )
    return spark.range(n_samples).select(sample_col).toArrow().column(0).to_numpy()


def test_small_draws_follow_hypergeometric_distribution(spark):
    expected_pmf = [
        math.comb(7, n) * math.comb(13, 9 - n) / math.comb(20, 9) for n in range(8)
    ]
    frequencies = np.bincount(sample(spark, (20, 7, 9), 20_000), minlength=8) / 20_000
    assert frequencies == pytest.approx(expected_pmf, abs=0.01)


@pytest.mark.parametrize("share", [1e-9, 0.3, 0.999])
def test_large_draws_have_expected_mean_and_std(spark, share):
    samples = sample(spark, (10**9, round(share * 10**9), 10**8), 40)
    expected_std = math.sqrt(10**8 * share * (1 - share) * 0.9)
    assert samples.mean() == pytest.approx(share * 10**8, abs=expected_std / 2)
    assert samples.std() == pytest.approx(expected_std, rel=0.4, abs=0.3)


@pytest.mark.parametrize("n_sources, n_trees", [(5, 1), (1500, 2)])
def test_each_draw_is_assigned_once_and_shards_are_balanced(spark, n_sources, n_trees):
    quotas = [
        {"source": str(n), "quota": 400 if n == 1 else n % 4} for n in range(n_sources)
    ]
    quotas_df = make_df(spark, "source string, quota long", quotas)
    assignments = assign_draws_to_shards(quotas_df, n_sources, 11, 0).collect()
    expected = [(row["source"], draw) for row in quotas for draw in range(row["quota"])]
    assert sorted(row[:2] for row in assignments) == sorted(expected)
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        set(shard_sizes) == set(range(11))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= n_trees
    )


def test_documents_with_duplicate_or_null_ids_are_sampled_and_sharded(spark):
    docs_df = documents(
        spark, [((None, 7)[n % 2], generate_prose(10, n), "a") for n in range(400)]
    )
    weights_df = make_df(
        spark, "source string, weight double", [{"source": "a", "weight": 1.0}]
    )
    mix = mixing.plan_mix(
        docs_df, weights_df, share=0.3, block_words=50, shard_blocks=16
    )
    report_rows = collect_sorted_tuples(mix.report(), "taken", "shards")
    assert sum(taken for taken, _ in report_rows) == 1200
    assert {shard for _, shards in report_rows for shard in shards} == {0, 1}
